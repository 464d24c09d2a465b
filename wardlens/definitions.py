"""Build the reference SQL that defines each job's expected output.

The ``.sql`` files next to the jobs are DuckDB queries over the source tables, written for clarity
rather than scale. They document a job's exact semantics, and the tests compare the job's output
against them. A file may select from other files, declared as dependencies in ``-- uses:`` lines,
and may use the ``uuid_of([...])`` macro for the surrogate key of a list of strings.
"""

import functools
import re
from pathlib import Path

from wardlens.catalogue import discover_jobs

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_UUID_MACRO_PATTERN = re.compile(r"uuid_of\((\[.*?\])\)", re.DOTALL)
_UUID_SQL_TEMPLATE = r"""regexp_replace(
    md5(array_to_string([coalesce(replace(part, '|', '||'), '|-') FOR part IN PARTS], '|,')),
    '(.{8})(.{4}).(.{3}).(.{3})', '\1-\2-3\3-8\4-'
)"""


@functools.cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [
        *dict.fromkeys(
            cte for dep in direct_deps for cte in _resolve_dependencies(dep)
        ),
        name,
    ]


def build_sql_statement(name: str) -> str:
    """Build a self-contained statement from the named ``.sql`` file, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    statement = f"WITH {ctes}\nSELECT * FROM {name}"
    return _UUID_MACRO_PATTERN.sub(
        lambda match: _UUID_SQL_TEMPLATE.replace("PARTS", match[1]), statement
    )


def load_sql_definitions() -> dict[str, str]:
    """Return the reference SQL for each job that has an exact definition, keyed by job name."""
    return {
        name: build_sql_statement(name)
        for name in discover_jobs()
        if name in _load_sql_files()
    }
