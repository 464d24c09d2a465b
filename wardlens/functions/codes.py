"""Facility code parsing. The first six characters are the municipality, the first two the state."""

import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnLike

MUNICIPALITY_LENGTH = 6
STATE_LENGTH = 2
MUNICIPALITY_BUCKETS = 16


def extract_municipality_code(code: ColumnLike = "co_unidade") -> Column:
    """Return the code of the municipality in which the facility is registered."""
    return F.substring(code, 1, MUNICIPALITY_LENGTH)


def extract_state_code(code: ColumnLike = "co_unidade") -> Column:
    """Return the code of the state in which the facility is registered."""
    return F.substring(code, 1, STATE_LENGTH)


def municipality_bucket(code: ColumnLike = "co_unidade") -> Column:
    """Return the hash bucket, as a string, shared by a municipality and all its facilities."""
    return (F.crc32(extract_municipality_code(code)) % MUNICIPALITY_BUCKETS).cast(
        "string"
    )


def bucket_name(municipality: str) -> str:
    """Compute :func:`municipality_bucket` in Python for a single municipality code."""
    return str(
        zlib.crc32(municipality[:MUNICIPALITY_LENGTH].encode()) % MUNICIPALITY_BUCKETS
    )
