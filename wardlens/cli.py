"""Run a job on a folder of source tables."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.catalogue import discover_jobs
from wardlens.session import build_session
from wardlens.sources.views import register_published_views, register_source_views

FOLDER_PARAMETERS = ("warehouse", "output")
RESULT_FORMATS = ("parquet", "csv", "json")


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose each job parameter of a supported type as a CLI argument of the same name."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            subparser.add_argument(parameter.name)
        elif parameter.name in FOLDER_PARAMETERS:
            subparser.add_argument(
                option, help="folder of stored tables; without it, none are kept"
            )
        elif default is None:
            subparser.add_argument(option)
        elif isinstance(default, bool):
            subparser.add_argument(option, action="store_true")
        elif isinstance(default, tuple):
            subparser.add_argument(option, nargs="*", default=default)
        elif isinstance(default, (str, int, float)):
            subparser.add_argument(
                option, type=type(default), default=default, help="[%(default)s]"
            )


def sql(
    spark: SparkSession, source: str, query: str, warehouse: str | None = None
) -> DataFrame:
    """Run a Spark SQL query over the source tables and the tables published in ``warehouse``."""
    register_source_views(spark, source)
    if warehouse:
        register_published_views(spark, warehouse)
    return spark.sql(query)


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text.

    ``offered`` maps subcommand names to jobs and defaults to the registry jobs plus ``sql``.
    """
    parser = argparse.ArgumentParser(prog="wardlens", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (offered or {**discover_jobs(), "sql": sql}).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.split("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="folder that holds the source tables")
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save", help="new folder for the result, which is otherwise shown"
        )
        subparser.add_argument(
            "--format", choices=RESULT_FORMATS, default=RESULT_FORMATS[0]
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named on the command line, then save its result or show the first rows."""
    options = vars(build_parser(offered).parse_args(argv))
    job, output_path, file_format = (
        options.pop(key) for key in ("job", "save", "format")
    )
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.format(file_format).option("header", True).save(output_path)
    else:
        result_df.show(truncate=False)
