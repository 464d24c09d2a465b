"""Mines frequent phrases per language and ranks them by association strength.

Phrases are mined with the Partition algorithm of Savasere, Omiecinski and Navathe (1995). Documents
are split into shards, and each shard is mined with the support threshold scaled by its share of the
corpus. A globally frequent phrase must be frequent in at least one shard, so the union of the local
results has no false negatives. A second pass counts these candidates exactly across all shards.

With one shard per task, the local support would drop to 1 and every phrase would be a candidate.
The shard count is therefore fixed, and each shard is mined by many tasks:
:mod:`wardlens.llm.phrase_cells` partitions it into cells with disjoint phrases. Each candidate is
routed to one cell per shard and is never broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm import phrase_cells
from wardlens.llm.workers import Batches, map_batches, slice_text_batches, sanitize_text
from wardlens.operators.joins import lookup
from wardlens.operators.relational import get_shuffle_partitions
from wardlens.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
NUM_SHARDS = 3
# Approximate bytes of input text per cell. Each task processes a few cells sequentially.
CELL_BYTES = 2 << 20
CELLS_PER_TASK = 4
# Estimated text bytes per entry. A word is common if its entries could fill a tenth of a section.
BYTES_PER_WORD = 6

SCORE_SCALE = 2_000_000

_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame, support: int = 30, max_words: int = 4, nested_percent: int = 80
) -> DataFrame:
    """Return collocations per ``lang``: :func:`find_frequent_phrases`, then :func:`score_phrases`."""
    return score_phrases(
        find_frequent_phrases(docs, support, max_words), nested_percent
    )


def find_frequent_phrases(
    docs: DataFrame,
    support: int = 30,
    max_words: int = 4,
    num_shards: int = NUM_SHARDS,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Return each ``phrase`` of up to ``max_words`` words with ``count >= support`` in a ``lang``.

    ``n`` is the total word count of that language. ASCII letters are lowercased, words are split on
    spaces and tabs, and phrases never cross a line break or any of ``.,;:!?``. Overlapping
    occurrences are counted.

    A null language becomes ``und``. Null or empty texts have no words, duplicate rows are counted
    separately, and empty input returns no rows. A very long text needs roughly 50 times its size in
    task memory. Columns other than ``lang`` and ``text`` are ignored.
    """
    sharded = docs.select(
        F.coalesce(F.make_valid_utf8("lang"), F.lit(UNDETERMINED_LANGUAGE)).alias(
            "lang"
        ),
        F.pmod(F.xxhash64("text"), F.lit(num_shards)).alias("shard"),
        sanitize_text(),
    )
    shard_sizes = dict(
        sharded.groupBy("shard").agg(F.sum(F.octet_length("text"))).collect()
    )
    local_supports = compute_local_supports(
        support, [shard_sizes.get(shard, 0) for shard in range(num_shards)]
    )
    num_sections = sum(shard_sizes.values()) // (num_shards * cell_bytes) + 1
    num_sections = max(num_sections, -(-get_shuffle_partitions(docs) // num_shards))
    num_partitions = max(
        get_shuffle_partitions(docs), num_sections * num_shards // CELLS_PER_TASK
    )

    word_counts = materialize(_count_words(sharded))
    common_word_filter = docs.sparkSession.sparkContext.broadcast(
        build_common_word_filter(
            word_counts, num_shards * cell_bytes // (10 * BYTES_PER_WORD)
        )
    )

    def partition_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield phrase_cells.partition_entries(
                batch, common_word_filter.value, max_words, num_sections, num_shards
            )

    # Both passes reuse the output files of this shuffle.
    cells = map_batches(
        sharded, partition_batches, "cell long, entries binary, counts binary"
    )
    cells = cells.repartition(num_partitions, "cell")
    capacity = 12 * cell_bytes
    candidates = _find_local_candidates(cells, local_supports, capacity).distinct()
    probes = candidates.selectExpr(
        f"explode(sequence(section * {num_shards}, (section + 1) * {num_shards} - 1)) AS cell",
        "entry AS entries",
        "X'00000000' AS counts",
    )
    phrase_counts = _count_candidates(
        cells.unionByName(probes.repartition(num_partitions, "cell")), capacity
    )

    language_totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent_phrases = word_counts.unionByName(phrase_counts).filter(
        F.col("count") >= support
    )
    return materialize(lookup(frequent_phrases, language_totals, ["lang"]))


def compute_local_supports(support: int, shard_sizes: list[int]) -> list[int]:
    """Scale ``support`` by each shard's share of the corpus, rounding up to a minimum of 1."""
    return [
        max(-(-support * size // max(sum(shard_sizes), 1)), 1) for size in shard_sizes
    ]


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        return map(phrase_cells.count_words, slice_text_batches(batches, CELL_BYTES))

    partial_counts = map_batches(
        docs.drop("shard"), count_partition, "lang string, phrase string, count long"
    )
    return partial_counts.groupBy(*_PHRASE_KEY).agg(F.sum("count").alias("count"))


def build_common_word_filter(word_counts: DataFrame, threshold: int) -> np.ndarray:
    """Build a hash filter of words whose count exceeds ``threshold``.

    The filter has a fixed size, which also bounds the data collected to the driver.
    """
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(phrase_cells.COMMON_WORD_FILTER_SIZE))
    common_buckets = (
        word_counts.filter(F.col("count") > threshold)
        .select(bucket)
        .distinct()
        .toArrow()
    )
    is_common = np.zeros(phrase_cells.COMMON_WORD_FILTER_SIZE, bool)
    is_common[common_buckets[0].to_numpy()] = True
    return is_common


def _find_local_candidates(
    cells: DataFrame, local_supports: list[int], capacity: int
) -> DataFrame:
    """First pass: return each multi-word ``entry`` that meets its shard's local support."""

    def mine_cell(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        section, shard = divmod(key[0].as_py(), len(local_supports))
        entries = phrase_cells.merge_entries(batches, capacity)
        phrases, _ = phrase_cells.count_phrases(entries, "count", local_supports[shard])
        yield pa.record_batch(
            {"section": np.full(len(phrases), section), "entry": phrases}
        )

    candidates = cells.groupBy("cell").applyInArrow(
        mine_cell, "section long, entry binary"
    )
    return candidates.filter(F.col("entry").cast("string").rlike("\t[^\t ]++[\t ]"))


def _count_candidates(cells: DataFrame, capacity: int) -> DataFrame:
    """Second pass: return the ``count`` of each candidate ``phrase`` across all shards."""

    def count_cell(batches: Batches) -> Batches:
        entries = phrase_cells.merge_entries(batches, capacity)
        phrases, counts = phrase_cells.count_phrases(entries, "asked", 1)
        yield pa.record_batch({"entry": phrases.cast(pa.string()), "count": counts})

    entry_parts = F.split(F.substr("entry", F.lit(2)), "\t", 2)
    return (
        cells.groupBy("cell")
        .applyInArrow(count_cell, "entry string, count long")
        .groupBy("entry")
        .agg(F.sum("count").alias("count"))
        .select(
            F.unhex(entry_parts[0]).cast("string").alias("lang"),
            F.replace(entry_parts[1], F.lit("\t"), F.lit(" ")).alias("phrase"),
            "count",
        )
        .filter(F.col("phrase").contains(" "))
    )


def score_phrases(frequent_phrases: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Score :func:`find_frequent_phrases` output by the minimum Dice coefficient over all splits.

    ``a`` is the phrase count, and ``l`` and ``r`` are the counts of the left and right parts of the
    lowest-scoring split. ``score`` is 2a / (l + r) in integer millionths, with ties going to the
    first split. A phrase is dropped if a longer phrase containing it accounts for at least
    ``nested_percent`` percent of its occurrences.
    """
    phrases = frequent_phrases.selectExpr(
        *_PHRASE_KEY, "count AS a", "n", "split(phrase, ' ') AS words"
    )
    splits = (
        phrases.filter("size(words) > 1")
        .selectExpr("*", "explode(sequence(1, size(words) - 1)) AS k")
        .selectExpr(
            *_PHRASE_KEY,
            *("a", "n", "k"),
            "array_join(slice(words, 1, k), ' ') AS l_part",
            "array_join(slice(words, k + 1, size(words)), ' ') AS r_part",
        )
    )
    for side in "lr":
        part_counts = frequent_phrases.selectExpr(
            "lang", f"phrase AS {side}_part", f"count AS {side}"
        )
        splits = lookup(splits, part_counts, ["lang", f"{side}_part"], "inner")
    score_expr = f"{_cast_to_decimal('a')} * {SCORE_SCALE} DIV ({_cast_to_decimal('l')} + r) AS score"
    scored = splits.groupBy(*_PHRASE_KEY, "a", "n").agg(
        F.expr(f"min(struct({score_expr}, k, l, r)) AS cut")
    )

    # Checking one-word extensions is enough: no longer containing phrase can be more frequent.
    subphrases_expr = "transform(array(1, 2), at -> array_join(slice(words, at, size(words) - 1), ' '))"
    superphrase_counts = (
        phrases.filter("size(words) > 2")
        .selectExpr("lang", f"explode({subphrases_expr}) AS phrase", "a")
        .groupBy(*_PHRASE_KEY)
        .agg(F.max("a").alias("around"))
    )
    return (
        scored.join(superphrase_counts, _PHRASE_KEY, "left")
        .filter(
            f"around IS NULL OR {_cast_to_decimal('around')} * 100 < {_cast_to_decimal('a')} * {nested_percent:d}"
        )
        .select(*_PHRASE_KEY, "a", "cut.l", "cut.r", "n", "cut.score")
    )


def _cast_to_decimal(column: str) -> str:
    return f"CAST({column} AS decimal(19, 0))"


def select_top_collocations(scored: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` phrases per language, with a ``rank`` by score, then ``a``, then phrase.

    Phrases are first pruned within hash buckets so that no single task sorts a whole language.
    """
    num_partitions = get_shuffle_partitions(scored)
    for num_buckets in (num_partitions, math.isqrt(num_partitions), 1):
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        )
        rank = F.row_number().over(
            window.orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        scored = scored.withColumn("rank", rank.cast("long")).filter(
            F.col("rank") <= top_k
        )
    return scored
