"""Compiles an ordered list of name correction rules into a lookup table.

A rule belongs to a municipality, matches one spelling and optionally one street number, and either
renames the neighbourhood or deletes the row. Rules are evaluated once each, in ascending ``seq``,
so a later rule sees the output of earlier ones and cycles terminate.

The *rulebook* stores the combined result of all rules in at most four entries per rule. A general
entry maps a ``spelling`` to its ``family`` name (null for a deletion) and assigns it the position
``first`` within that family. An override entry maps the position interval [``first``, ``end``) to
a different ``name`` for rows that match its ``number``. Compilation reads only the rules, so the
registry is scanned once regardless of the length of the rule chains.

The list is split into *blocks* of consecutive rules, regardless of the names they reference, and
each block is compiled independently. An outcome of one block then acts as a pointer into the next.
Pointer jumping replaces it with the outcome it points to, for all entries in parallel. Each pass
doubles the number of blocks an entry covers, until it covers all blocks of its municipality.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.joins import lookup, lookup_interval
from wardlens.operators.rule_forest import BLOCK_KEY, RuleForest, query_forests
from wardlens.operators.running import running_total, with_next_value
from wardlens.sources.scratch import materialize

RULES_PER_BLOCK = 100_000

_ENTRY_SCHEMA = (
    "spelling string, number string, family string, first long, end long, name string"
)

# Marker kinds, in the order they are processed at the same position of a family.
_CLOSES, _OPENS, _LEAF = range(3)


@dataclass(frozen=True)
class Rulebook:
    """The compiled ``entries`` of each block; ``longest`` is their maximum interval length.

    In a merged rulebook, block n combines blocks 2n and 2n + 1 of the ``finer`` rulebook. At the
    finest level, ``blocks`` lists each block's ``first_seq``, unless all rules fit in one block.
    """

    entries: DataFrame
    longest: int
    finer: "Rulebook | None" = None
    blocks: DataFrame | None = None

    def resolve(
        self, df: DataFrame, join_keys: list[str], spelling_col: str, number_col: str
    ) -> DataFrame:
        """Add the ``outcome`` of each row's spelling and number, joining entries on ``join_keys``.

        ``is_known`` flags spellings found in the entries, and ``is_diverted`` flags rows matched by
        a number-specific rule. The joins are stateless, so ``df`` may be a streaming DataFrame.
        """
        general_entries = self.entries.filter("number IS NULL").selectExpr(
            *join_keys,
            f"spelling AS {spelling_col}",
            "family AS _family",
            "first AS _position",
        )
        override_entries = self.entries.filter("number IS NOT NULL").selectExpr(
            *join_keys,
            "family AS _family",
            f"number AS {number_col}",
            "first",
            "end",
            "struct(name) AS found",
        )
        positioned_df = df.join(general_entries, [*join_keys, spelling_col], "left")
        override_keys = [*join_keys, "_family", number_col]
        return lookup_interval(
            positioned_df, override_entries, override_keys, "_position", self.longest
        ).selectExpr(
            *df.columns,
            "_position IS NOT NULL AS is_known",
            "found IS NOT NULL AS is_diverted",
            f"if(_position IS NULL, {spelling_col}, if(found IS NULL, _family, found.name)) AS outcome",
        )


def normalize_rule_columns(rules: DataFrame) -> DataFrame:
    """Rename the source rule columns to the names that rule forests expect."""
    return rules.selectExpr(
        "co_municipio AS municipio",
        "seq",
        "bairro_origem AS spelling",
        "nu_endereco AS number",
        "bairro_destino AS target",
    )


def compile_rules(rules: DataFrame, rules_per_block: int = RULES_PER_BLOCK) -> Rulebook:
    """Compile a rulebook with one block per municipality. No task holds more than one block."""
    sorted_rules = (
        normalize_rule_columns(rules)
        .repartitionByRange("municipio", "seq")
        .sortWithinPartitions("municipio", "seq")
        .withColumn(
            "block", F.expr(f"monotonically_increasing_id() DIV {rules_per_block}")
        )
    )

    def get_entries(forest: RuleForest, _) -> list[tuple]:
        return [(*entry, forest.first_seq) for entry in forest.entries()]

    entries = materialize(
        query_forests(sorted_rules, get_entries, f"{_ENTRY_SCHEMA}, first_seq long")
    )
    stats = entries.selectExpr(
        "min(block) < max(block)", "coalesce(max(end - first), 1)"
    )
    has_multiple_blocks, max_interval_length = stats.first()
    if not has_multiple_blocks:
        return Rulebook(entries.withColumn("block", F.expr("0L")), max_interval_length)

    municipality_window = Window.partitionBy("municipio")
    blocks = materialize(
        entries.select("municipio", "first_seq")
        .distinct()
        .withColumn(
            "block",
            F.row_number().over(municipality_window.orderBy("first_seq")).cast("long")
            - 1,
        )
        .withColumn("last_block", F.count("*").over(municipality_window) - 1)
    )
    renumbered_entries = (
        entries.drop("block").join(blocks, ["municipio", "first_seq"]).drop("first_seq")
    )
    rulebook = Rulebook(
        materialize(renumbered_entries), max_interval_length, blocks=blocks
    )
    for _ in range(blocks.agg(F.max("block")).first()[0].bit_length()):
        rulebook = _merge_adjacent_blocks(rulebook)
    return rulebook


def _merge_adjacent_blocks(rulebook: Rulebook) -> Rulebook:
    """Merge each even block with the next. Single-block municipalities are not rewritten.

    Each family of the earlier block is inserted after the later block's entry for its name, and
    subsequent positions are shifted by its width. Its override entries are resolved through the
    later block, and split any of the later block's override intervals that now enclose them.
    """
    multi_block_entries = rulebook.entries.filter("last_block > 0")
    earlier_entries, later_entries = (
        multi_block_entries.filter(f"block % 2 = {parity}").withColumns(
            {column: F.expr(f"{column} DIV 2") for column in ("block", "last_block")}
        )
        for parity in (0, 1)
    )
    family_widths = earlier_entries.groupBy(
        F.expr(f"{_tree_key('family')} AS graft")
    ).agg(F.expr("max(end) + 1 AS width"))
    later_markers = _entries_to_markers(later_entries).selectExpr(
        "*", f"if(kind = {_LEAF}, {_tree_key('spelling')}, NULL) AS graft"
    )
    inserted_width = F.expr("coalesce(width, 0)")
    shifted_markers = running_total(
        lookup(later_markers, family_widths, ["graft"]),
        ["tree"],
        ["at", "kind", "number"],
        inserted_width,
    ).withColumn("at", F.expr("at + before"))

    insertion_points = shifted_markers.filter("width > 0").selectExpr(
        "graft AS tree", "struct(tree, at) AS hook"
    )
    inserted_markers = lookup(
        _entries_to_markers(earlier_entries), insertion_points, ["tree"]
    ).withColumns(
        {
            "tree": F.expr("coalesce(hook.tree, tree)"),
            "at": F.expr("coalesce(hook.at + 1, 0) + at"),
        }
    )
    marker_cols = _entries_to_markers(earlier_entries).columns
    markers = materialize(
        inserted_markers.select(*marker_cols, F.lit(0).alias("half")).union(
            shifted_markers.select(*marker_cols, F.lit(1))
        )
    )

    general_entries = (
        markers.filter(f"kind = {_LEAF}")
        .groupBy(*BLOCK_KEY, "last_block", "spelling")
        .agg(
            F.expr(
                "min_by(struct(tree.name AS family, at AS first, at + 1 AS end), half) AS own"
            )
        )
        .select(*BLOCK_KEY, "last_block", "spelling", "own.*")
    )
    bounds = markers.filter(f"kind != {_LEAF}").withColumn(
        "fires", F.col("kind") == _OPENS
    )
    resolved_bounds = (
        Rulebook(later_entries, rulebook.longest)
        .resolve(bounds.filter("half = 0"), BLOCK_KEY, "name", "number")
        .withColumns(
            {"name": F.col("outcome"), "fires": F.expr("fires OR is_diverted")}
        )
    )
    bounds = resolved_bounds.select(*bounds.columns).union(bounds.filter("half = 1"))
    override_entries = (
        with_next_value(materialize(bounds), ["tree", "number"], ["at", "kind"], "at")
        .filter("fires AND at < following")
        .selectExpr(
            *(*BLOCK_KEY, "last_block", "number", "name"),
            *("tree.name AS family", "at AS first", "following AS end"),
        )
    )
    merged_entries = materialize(
        general_entries.unionByName(override_entries, allowMissingColumns=True)
    )
    max_interval_length = max(
        rulebook.longest, merged_entries.agg(F.expr("max(end - first)")).first()[0]
    )
    return Rulebook(
        rulebook.entries.filter("last_block = 0").unionByName(merged_entries),
        max_interval_length,
        rulebook,
    )


def _tree_key(name_col: str) -> str:
    """Return SQL for a family's join key within a block. The struct makes the join null-safe."""
    return f"struct(municipio, block, {name_col} AS name)"


def _entries_to_markers(entries: DataFrame) -> DataFrame:
    """Explode entries into leaf and interval boundary markers, located by ``tree`` and ``at``.

    A boundary marker carries the ``name`` that applies from its position onwards.
    """
    markers_sql = f"""inline(if(
        number IS NULL,
        array(struct(first AS at, {_LEAF} AS kind, family AS name)),
        array(
            struct(first AS at, {_OPENS} AS kind, name),
            struct(end AS at, {_CLOSES} AS kind, family AS name)
        )
    ))"""
    tree_sql = f"{_tree_key('family')} AS tree"
    return entries.selectExpr(
        *BLOCK_KEY, "last_block", tree_sql, "spelling", "number", markers_sql
    )
