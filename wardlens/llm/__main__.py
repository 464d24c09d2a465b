"""Corpus job entry point for ``python -m wardlens.llm`` and ``spark-submit``."""

from wardlens import catalogue
from wardlens.cli import main
from wardlens.llm import jobs

if __name__ == "__main__":
    main(offered=catalogue.discover_jobs([jobs]))
