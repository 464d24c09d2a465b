"""Document fingerprinting by winnowing, using only built-in Spark functions.

Implements Schleimer, Wilkerson and Aiken (2003) over word tokens. Each n-gram of ``gram_size``
tokens is hashed, and the minimum of every ``window_size`` consecutive hashes (rightmost on ties) is
kept with its position as a fingerprint, or "mark". Two texts with ``gram_size + window_size - 1``
consecutive tokens in common therefore share a fingerprint, while a common run of fewer than
``gram_size`` tokens produces no match.

All steps are element-wise array operations, so the cost is linear in text length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_SIZE = 3
WINDOW_SIZE = 8

# A token is up to 32 characters without ASCII whitespace, or one Chinese or Japanese character.
TOKEN_PATTERN = r"[^\s⺀-鿿]{1,32}|\S"

# A fingerprint packs the hash into the high bits and the inverted position into the low bits, so
# the minimum fingerprint is the rightmost minimum hash.
POSITION_BITS = 28
_POSITION_MASK = (1 << POSITION_BITS) - 1


def fingerprint_documents(
    docs: DataFrame, gram_size: int = GRAM_SIZE, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Add ``marks``: the ``hash`` and token ``position`` of each selected n-gram, in text order.

    Fingerprints depend only on the text, so duplicate rows and null ids need no special handling.
    Null texts and texts without tokens have no fingerprints. A text shorter than one n-gram or
    window gets a single fingerprint from the available tokens. An existing ``marks`` column is
    overwritten. Empty input returns no rows. A very long text needs roughly 30 times its size in
    task memory.
    """

    def unpack(mark: Column) -> Column:
        position = _POSITION_MASK - mark.bitwiseAND(_POSITION_MASK)
        return F.struct(
            _extract_hash(mark).alias("hash"), position.cast("int").alias("position")
        )

    return docs.withColumn(
        "marks", F.transform(winnow(F.col("text"), gram_size, window_size), unpack)
    )


def winnow(
    text: Column, gram_size: int = GRAM_SIZE, window_size: int = WINDOW_SIZE
) -> Column:
    """Return a text's fingerprints in order, each a hash and position packed into one long."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return select_window_minima(
        rolling_gram_hashes(F.transform(tokens, lambda x: F.xxhash64(x)), gram_size),
        window_size,
    )


def rolling_gram_hashes(token_hashes: Column, gram_size: int) -> Column:
    """Compute the cyclic-polynomial rolling hash of every ``gram_size`` consecutive tokens.

    Each step rotates the hash by one bit and XORs in the next token's hash. An expression cannot
    carry state along an array, so all positions are advanced together.
    """

    def update_hash(state: Column, token: Column) -> Column:
        rotated = F.shiftleft(state, 1).bitwiseOR(F.shiftrightunsigned(state, 63))
        return F.coalesce(rotated.bitwiseXOR(token), state)

    def hash_ngrams(tokens: Column) -> Column:
        states = tokens
        for offset in range(1, gram_size):
            states = F.zip_with(states, _drop_first(tokens, offset), update_hash)
        return _keep_complete_spans(states, tokens, gram_size)

    return _evaluate_once(token_hashes, hash_ngrams)


def select_window_minima(hashes: Column, window_size: int) -> Column:
    """Select the rightmost minimum hash of each window and return the distinct fingerprints."""

    def pack(hash_value: Column, position: Column) -> Column:
        return hash_value.bitwiseOR(_POSITION_MASK) - position

    def sliding_min(minima: Column, width: int) -> Column:
        if width == window_size:
            return minima
        step = min(width, window_size - width)
        next_minima = _evaluate_once(
            minima,
            lambda x: F.zip_with(x, _drop_first(x, step), lambda a, b: F.least(a, b)),
        )
        return sliding_min(next_minima, width + step)

    minima = sliding_min(F.transform(hashes, pack), 1)
    return F.array_distinct(
        _evaluate_once(minima, lambda x: _keep_complete_spans(x, x, window_size))
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two :func:`winnow` results' hashes; 1 if both are empty."""

    def compute_similarity(hash_sets: Column) -> Column:
        intersection_size = F.size(F.array_intersect(hash_sets[0], hash_sets[1]))
        union_size = F.size(hash_sets[0]) + F.size(hash_sets[1]) - intersection_size
        return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))

    hash_sets = [
        F.array_distinct(F.transform(side, _extract_hash)) for side in (left, right)
    ]
    return _evaluate_once(F.array(*hash_sets), compute_similarity)


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as space-separated hex; the last seven digits encode the position."""
    return F.array_join(F.transform(fingerprints, lambda mark: F.hex(mark)), " ")


def _extract_hash(mark: Column) -> Column:
    return F.shiftright(mark, POSITION_BITS)


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, F.size(values))


def _keep_complete_spans(results: Column, inputs: Column, span: int) -> Column:
    """Keep results whose span fits within the inputs, or the first if there are too few inputs."""
    return F.slice(results, 1, F.greatest(F.size(inputs) - (span - 1), F.lit(1)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
