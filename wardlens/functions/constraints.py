"""Row-level constraints: required columns and length limits."""

from collections.abc import Mapping
from dataclasses import dataclass, field


def max_length_condition(column: str, limit: int) -> str:
    """Return a SQL check that the column has at most ``limit`` characters after ``rtrim``."""
    return f"length(rtrim({column})) <= {limit}"


@dataclass(frozen=True)
class Constraints:
    """NOT NULL and maximum-length constraints that every row of a table must satisfy."""

    required: tuple[str, ...] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)

    def breach(self) -> str:
        """Return a SQL expression describing the row's first constraint violation; null if none."""
        cases = [
            f"WHEN {name} IS NULL THEN '{name} is missing'" for name in self.required
        ]
        for name, limit in self.lengths.items():
            cases.append(
                f"WHEN NOT {max_length_condition(name, limit)} THEN '{name} is longer than {limit}'"
            )
        return f"CASE {' '.join(cases)} END" if cases else "string(NULL)"

    def on_source(self, source_columns: Mapping[str, str]) -> "Constraints":
        """Map the constraints from target columns to source columns, dropping unmapped ones."""
        return Constraints(
            tuple(
                source_columns[name] for name in self.required if name in source_columns
            ),
            {
                source_columns[name]: limit
                for name, limit in self.lengths.items()
                if name in source_columns
            },
        )
