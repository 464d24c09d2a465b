"""Deterministic surrogate keys derived from natural keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Overlays that format 32 hex digits as a name-based UUID: (text, position, digits replaced).
# The 3 and the 8 are the UUID version and variant digits.
_UUID_OVERLAYS = (("-", 21, 0), ("-8", 17, 1), ("-3", 13, 1), ("-", 9, 0))


def surrogate_key(namespace: str, *parts: str) -> Column:
    """Return a name-based UUID for a natural key made of column names or SQL expressions.

    The key is deterministic across executors and runs, so task retries, resumed loads and reloads
    all agree without a lookup. Pipes within a part are escaped by doubling, which reserves ``|,``
    as the separator and ``|-`` as the null marker, so distinct natural keys never share an
    encoding.
    """
    encoded = ", ".join(
        f"coalesce(replace(string({part}), '|', '||'), '|-')" for part in parts
    )
    key = f"md5(concat_ws('|,', '{namespace}', {encoded}))"
    for text, position, length in _UUID_OVERLAYS:
        key = f"overlay({key}, '{text}', {position}, {length})"
    return F.expr(key)
