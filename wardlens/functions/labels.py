"""Helpers for the registry's yes/no flags and sentinel labels."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnLike, as_column

# The registry's values for "yes", "no" and "not found", and the warehouse's value for "unknown".
YES = "Sim"
NO = "Não"
NOT_FOUND = "NÃO ACHOU"
UNKNOWN = "DESCONHECIDO"

_COMPARISONS = {"<": operator.lt, "=": operator.eq}


def is_yes(flag: ColumnLike, yes_value: str = YES) -> Column:
    """Return true if the flag equals ``yes_value``; any other value, including null, is false."""
    return as_column(flag).eqNullSafe(yes_value)


def is_valid_flag(flag: ColumnLike) -> Column:
    """Check whether the flag is exactly ``YES`` or ``NO``."""
    return as_column(flag).isin(YES, NO)


def recode_unknown(
    label: ColumnLike,
    op: str = "<",
    marker: str = NOT_FOUND,
    replacement: str = UNKNOWN,
) -> Column:
    """Replace labels for which ``label <op> marker`` is true with ``replacement``.

    The warehouse's convention is ``"<"``: every label that sorts before the not-found marker
    becomes unknown. ``"="`` replaces only the marker itself. Nulls are preserved.
    """
    if op not in _COMPARISONS:
        raise ValueError(f"op must be one of {sorted(_COMPARISONS)}, not {op!r}")
    label = as_column(label)
    return F.when(_COMPARISONS[op](label, marker), replacement).otherwise(label)
