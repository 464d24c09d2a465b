"""Traces which rules fire on each row, as diagnostics for rule maintainers.

The ``way`` column is a rule input: a struct of spelling and street number. The rulebook gives the
name each input has on entering each block of rules, so all blocks can be replayed in parallel.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.joins import lookup
from wardlens.operators.relational import spread
from wardlens.operators.rule_forest import (
    BLOCK_KEY,
    ForestQuery,
    RuleForest,
    query_forests,
)
from wardlens.operators.rulebook import Rulebook, normalize_rule_columns

_OUTCOME_SCHEMA = "seq long, name string, firings int, fires boolean"


def explode_block_visits(rulebook: Rulebook, inputs: DataFrame) -> DataFrame:
    """Explode each row into one per ``block`` visited, with ``way`` as it is on entering the block.

    A visit to a merged block expands into a visit to its first half and a visit to its second half
    under the name that the first half outputs. Halves that do not reference the name are skipped.
    """
    if rulebook.finer is None:
        return inputs.withColumn("block", F.expr("0L"))
    inputs = inputs.selectExpr("*", "0L AS block", "way.*").drop("way")
    while rulebook := rulebook.finer:
        first_half = inputs.withColumn("block", F.expr("2 * block"))
        halves = (
            rulebook.resolve(first_half, BLOCK_KEY, "spelling", "number")
            .selectExpr("*", "posexplode(array(spelling, outcome)) AS (half, arrival)")
            .withColumns(
                {"block": F.expr("block + half"), "spelling": F.col("arrival")}
            )
        )
        referenced_names = rulebook.entries.select(*BLOCK_KEY, "spelling")
        inputs = halves.join(referenced_names, [*BLOCK_KEY, "spelling"]).select(
            *inputs.columns
        )
    return inputs.withColumn("way", F.struct("spelling", "number")).drop(
        "spelling", "number"
    )


def compute_rule_outcomes(rules: DataFrame, rulebook: Rulebook) -> DataFrame:
    """For each rule, compute the outcome for a row with that rule's spelling and street number."""

    def evaluate_probes(
        forest: RuleForest, query_rows: Iterator[tuple]
    ) -> Iterator[tuple]:
        return (
            (seq, *forest.fate(**rule_input, seq=seq)) for rule_input, seq in query_rows
        )

    probes = normalize_rule_columns(rules).selectExpr(
        "municipio", "struct(spelling, number) AS way", "seq AS own"
    )
    return (
        _query_forests(
            rules,
            rulebook,
            explode_block_visits(rulebook, probes).select(*BLOCK_KEY, "way", "own"),
            evaluate_probes,
            _OUTCOME_SCHEMA,
        )
        .groupBy("municipio", "seq")
        .agg(
            F.expr("max(struct(block, name)).name AS final_name"),
            F.expr("int(sum(firings)) AS rules_fired"),
            F.expr("NOT bool_or(fires) AS shadowed"),
        )
    )


def with_fired_rules(
    rules: DataFrame, rulebook: Rulebook, inputs: DataFrame
) -> DataFrame:
    """Add ``fired``, the rules that fire in order, to distinct rows with ``municipio`` and ``way``."""

    def trace_chains(
        forest: RuleForest, query_rows: Iterator[tuple]
    ) -> Iterator[tuple]:
        return (
            (row, list(forest.chain(**rule_input))) for rule_input, row in query_rows
        )

    wrapped = inputs.select("municipio", "way", F.struct("*").alias("row"))
    result_schema = (
        f"row {wrapped.schema['row'].dataType.simpleString()}, fired array<long>"
    )
    return (
        _query_forests(
            rules,
            rulebook,
            explode_block_visits(rulebook, wrapped).select(*BLOCK_KEY, "way", "row"),
            trace_chains,
            result_schema,
        )
        .groupBy("row")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(block, fired))).fired) AS fired"
            )
        )
        .select("row.*", "fired")
    )


def count_rule_hits(
    rules: DataFrame, rulebook: Rulebook, input_counts: DataFrame
) -> DataFrame:
    """Compute ``rows_hit`` and ``facilities_hit`` per rule from each facility's input counts.

    Counts are propagated through the forest. Facilities with the same inputs to a block are counted
    together, and rule chains are enumerated only for those with several inputs to the block.
    """

    def count_hits(forest: RuleForest, query_rows: Iterator[tuple]) -> Iterator[tuple]:
        row_counts = Counter()
        single_input_counts = Counter()
        multi_input_hits = Counter()
        for inputs, row_count, facility_count in query_rows:
            keys = [
                (rule_input["spelling"], rule_input["number"]) for rule_input in inputs
            ]
            if len(keys) == 1:
                row_counts[keys[0]] += row_count
                single_input_counts[keys[0]] += facility_count
            else:
                for seq in {seq for key in keys for seq in forest.chain(*key)}:
                    multi_input_hits[seq] += facility_count
        single_input_hits = forest.carry(single_input_counts)
        return (
            (seq, rows_hit, single_input_hits[seq] + multi_input_hits[seq])
            for seq, rows_hit in forest.carry(row_counts).items()
        )

    input_groups = (
        explode_block_visits(rulebook, input_counts)
        .groupBy("co_unidade", *BLOCK_KEY)
        .agg(F.expr("sort_array(collect_list(struct(way, count))) AS own"))
        .selectExpr(
            *BLOCK_KEY,
            """inline(
                transform(own, one -> struct(array(one.way) AS ways, one.count AS rows, 0 AS whole))
                || array(struct(own.way AS ways, 0L AS rows, 1 AS whole))
            )""",
        )
        .groupBy(*BLOCK_KEY, "ways")
        .agg(F.sum("rows").alias("rows"), F.sum("whole").alias("facilities"))
    )
    return _query_forests(
        rules,
        rulebook,
        input_groups,
        count_hits,
        "seq long, rows_hit long, facilities_hit long",
    )


def _query_forests(
    rules: DataFrame,
    rulebook: Rulebook,
    query_rows: DataFrame,
    query: ForestQuery,
    result_schema: str,
) -> DataFrame:
    """Run ``query`` on the forest of each lowest-level block, with that block's ``query_rows``."""
    combined = _assign_rules_to_blocks(
        normalize_rule_columns(rules), rulebook
    ).unionByName(query_rows, allowMissingColumns=True)
    sorted_df = spread(combined, *BLOCK_KEY).sortWithinPartitions(
        *BLOCK_KEY, F.asc_nulls_last("seq")
    )
    return query_forests(sorted_df, query, result_schema)


def _assign_rules_to_blocks(rules: DataFrame, rulebook: Rulebook) -> DataFrame:
    while rulebook.finer:
        rulebook = rulebook.finer
    if rulebook.blocks is None:
        return rules.withColumn("block", F.expr("0L"))
    next_seq = F.lead("first_seq").over(
        Window.partitionBy("municipio").orderBy("block")
    )
    return (
        lookup(
            rules,
            rulebook.blocks.withColumn("next_seq", next_seq),
            ["municipio"],
            "inner",
        )
        .filter("seq >= first_seq AND coalesce(seq < next_seq, true)")
        .select(*rules.columns, "block")
    )
