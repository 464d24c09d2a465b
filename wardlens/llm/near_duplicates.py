"""Group near-duplicate documents using SuperMinHash LSH and exact Jaccard verification.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH bucket are
candidates. They are partitioned into tiles of bounded size; a task runs union-find over a tile,
compares only nodes that are not yet connected, and returns a spanning forest. There are two passes:

1. Each node joins the tiles of up to three leaders: two sampled from all its buckets, and one from
   its smallest. This is linear, and connects both huge duplicate groups and isolated pairs in large
   buckets.
2. Where a bucket still holds several components, an exact filter prunes nodes with too many private
   shingles to reach the threshold, such as pages that share only a template. The remaining nodes
   are split into blocks, which are paired to cover every cross-component candidate pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import (
    matrix_to_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from wardlens.llm.superminhash import (
    SIGNATURE_SIZE,
    compute_band_keys,
    choose_rows_per_band,
    build_shingle_sets,
    compute_signatures,
)
from wardlens.llm.workers import (
    Batches,
    GroupBatcher,
    map_batches,
    slice_text_batches,
    sanitize_text,
)
from wardlens.operators.graphs import connected_components
from wardlens.operators.joins import lookup, with_group_totals
from wardlens.operators.relational import spread
from wardlens.sources.scratch import materialize, materialize_all

# Target number of shingles per block. Each node counts for an extra SIGNATURE_SIZE as overhead.
SHINGLES_PER_BLOCK = 120_000
# Broadcast key tables of up to this many rows (about 30 bytes each) to avoid shuffling texts.
BROADCAST_KEYS = 2_000_000

_ROW_KEY_COLUMNS = ["id_key", "text_key"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in ``words``, and minimum Jaccard similarity in ``percent`` for a match."""

    words: int = 5
    percent: int = 80


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the smallest ``doc_id`` in the connected component, and that document is
    kept. Null texts and texts without words match nothing. Rows with the same id are matched on
    their own texts. A null id is chosen only if the group has no other id. Other columns are
    dropped. An empty table produces no rows. A task needs memory for about thirty times the size of
    the longest text.
    """
    return _assign_groups(docs, likeness, block_shingles).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, with its columns unchanged.

    If that row has exact duplicates, only one copy is kept.
    """
    is_representative = _representative_sort_key() == F.col("first")
    duplicate_keys = materialize(
        _assign_groups(docs, likeness, SHINGLES_PER_BLOCK)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(F.count("*").alias("repeats"), F.max(is_representative).alias("stays"))
        .filter("repeats > 1 OR NOT stays")
        .drop("repeats")
    )
    flagged = docs.select(*_build_row_key(), F.struct("*").alias("doc")).join(
        _broadcast_if_small(duplicate_keys), _ROW_KEY_COLUMNS, "left"
    )
    deduplicated = flagged.filter("stays").dropDuplicates(_ROW_KEY_COLUMNS)
    return flagged.filter("stays IS NULL").unionByName(deduplicated).select("doc.*")


def _build_row_key() -> list[Column]:
    """Return two non-null join key columns that identify a row by its id and text."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("id_key"),
        F.xxhash64(doc_id.isNull(), "text").alias("text_key"),
    ]


def _representative_sort_key() -> Column:
    """Return the sort key whose minimum identifies a group's representative row."""
    return F.struct(F.isnull("doc_id").alias("anonymous"), "doc_id", "text_key")


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _assign_groups(
    docs: DataFrame, likeness: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_shingles`` and group's minimum sort key (``first``)."""
    rows = materialize(
        _compute_signatures(docs, likeness).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    nodes = materialize(
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"),
            F.min(_representative_sort_key()).alias("first"),
            F.first("buckets").alias("buckets"),
        )
    )
    representatives = nodes.drop("buckets")
    candidate_buckets = materialize(_find_candidate_buckets(nodes))
    if not candidate_buckets.isEmpty():
        components = _find_components(
            docs, rows, candidate_buckets, likeness, block_shingles
        )
        labelled_nodes = lookup(representatives, components, ["node"]).withColumn(
            "component", F.coalesce("component", "node")
        )
        representatives = with_group_totals(
            labelled_nodes, ["component"], F.min("first").alias("least")
        ).select("digest", F.col("least").alias("first"))
    return lookup(rows, representatives, ["digest"]).withColumn(
        "first", F.coalesce("first", _representative_sort_key())
    )


def _compute_signatures(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's key, the size and 128-bit digest of its shingle set, and its LSH buckets."""
    rows_per_band = choose_rows_per_band(likeness.percent / 100)

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], likeness.words)
            yield pa.record_batch(
                {
                    **{
                        column: batch[column]
                        for column in ("doc_id", *_ROW_KEY_COLUMNS)
                    },
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": matrix_to_list_array(
                        compute_band_keys(
                            compute_signatures(shingle_sets), rows_per_band
                        )
                    ),
                }
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), *_build_row_key(), sanitize_text()),
        sketch_batches,
        "doc_id long, id_key long, text_key long, n_shingles long, digest binary,"
        " buckets array<long>",
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and two random ``leaders`` for multi-node buckets.

    Near-duplicates collide in most bands, which makes many buckets redundant. Buckets with the same
    members are deduplicated using two XOR checksums of the member hashes.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    node_hashes = [F.xxhash64("node", F.lit(seed)) for seed in (0, 1)]
    multi_node_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
        .select("bucket")
    )
    candidates = materialize(lookup(members, multi_node_buckets, ["bucket"], "inner"))
    distinct_buckets = (
        candidates.groupBy("bucket")
        .agg(
            F.array(*(F.bit_xor(node_hash) for node_hash in node_hashes)).alias(
                "members"
            ),
            F.array(*(F.min_by("node", node_hash) for node_hash in node_hashes)).alias(
                "leaders"
            ),
            F.count("*").alias("size"),
        )
        .groupBy("members", "leaders", "size")
        .agg(F.min("bucket").alias("bucket"))
    )
    return lookup(candidates, distinct_buckets.drop("members"), ["bucket"], "inner")


def _find_components(
    docs: DataFrame,
    rows: DataFrame,
    candidate_buckets: DataFrame,
    likeness: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that shares a bucket."""
    leaders = [F.col("leaders")[i] for i in (0, 1)]
    selected_leaders = [
        F.min_by(leader, F.xxhash64(leader, F.lit(seed)))
        for seed, leader in enumerate(leaders)
    ]
    selected_leaders.append(
        F.min_by(leaders[0], F.shiftleft("size", 24) + F.pmod("bucket", F.lit(1 << 24)))
    )
    weighted_nodes = rows.selectExpr(
        "row AS node", *_ROW_KEY_COLUMNS, f"n_shingles + {SIGNATURE_SIZE} AS weight"
    )
    candidates = materialize(
        candidate_buckets.groupBy("node")
        .agg(F.array(*selected_leaders).alias("leaders"))
        .join(weighted_nodes, "node")
    )
    texts, tiles = materialize_all(
        docs.select(*_build_row_key(), sanitize_text())
        .join(
            _broadcast_if_small(candidates.select("node", *_ROW_KEY_COLUMNS)),
            _ROW_KEY_COLUMNS,
        )
        .select("node", "text")
        .distinct(),
        _build_leader_tiles(candidates, block_shingles),
    )
    initial_components = connected_components(_confirm(tiles, texts, likeness))
    labelled_nodes = materialize(
        lookup(candidates, initial_components, ["node"]).withColumn(
            "component", F.coalesce("component", "node")
        )
    )

    weighted_nodes = with_group_totals(
        labelled_nodes, ["component"], F.sum("weight").alias("mass")
    )
    members = candidate_buckets.select("bucket", "node").join(
        weighted_nodes.drop("leaders", *_ROW_KEY_COLUMNS), "node"
    )
    unresolved = _filter_multi_component_buckets(members).drop("heaviest")
    unresolved = _filter_multi_component_buckets(
        _prune_by_rare_shingles(unresolved, texts, likeness)
    )
    tiles = materialize(
        _build_cross_component_tiles(unresolved, labelled_nodes, block_shingles)
    )
    component_edges = materialize(_confirm(tiles, texts, likeness))
    if component_edges.isEmpty():
        return labelled_nodes.select("node", "component")
    merged = connected_components(component_edges).selectExpr(
        "component AS merged", "node AS component"
    )
    return lookup(labelled_nodes, merged, ["component"]).select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def _assign_blocks(
    nodes: DataFrame, group_cols: list[str], block_shingles: int
) -> DataFrame:
    """Add a ``block`` id per group, salting oversized groups to split them into several blocks."""
    num_parts = F.ceil(F.sum("weight") / block_shingles).alias("parts")
    salt = F.pmod(F.xxhash64("node", *group_cols), "parts")
    return with_group_totals(nodes, group_cols, num_parts).withColumn(
        "block", F.xxhash64(*group_cols, salt)
    )


def _build_leader_tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Build one tile per block of a leader's followers, including the leader itself."""
    followers = candidates.withColumn("leader", F.explode(F.array_distinct("leaders")))
    return (
        _assign_blocks(followers.filter("node != leader"), ["leader"], block_shingles)
        .selectExpr("block AS tile", "explode(array(node, leader)) AS node")
        .distinct()
        .selectExpr("tile", "node", "node AS component", "0 AS side")
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding each bucket's ``heaviest`` component."""
    multi_component_buckets = (
        members.groupBy("bucket")
        .agg(
            F.expr("max(struct(mass, component)) AS heaviest"),
            F.expr("min(component) < max(component) AS divided"),
        )
        .filter("divided")
    )
    return materialize(
        lookup(members, multi_component_buckets.drop("divided"), ["bucket"], "inner")
    )


def _prune_by_rare_shingles(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop bucket members with too many private shingles to match another component in the bucket.

    A shingle is *private* if no other component has it. For two nodes in different components,
    private shingles add to the union but never to the intersection. Only those held by a single
    node or by its whole component are counted, which needs just one aggregation. ``seeks`` flags
    nodes that could reach the threshold against a node with as many private shingles; every
    matching pair includes at least one such node.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], likeness.words)
            row_indices = np.repeat(
                np.arange(len(shingle_sets)),
                [len(shingles) for shingles in shingle_sets],
            )
            exploded = batch.select(["node", "component"]).take(row_indices)
            yield exploded.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    nodes = materialize(members.select("node", "component").distinct())
    shingles = map_batches(
        texts.join(_broadcast_if_small(nodes), "node"),
        explode_shingles,
        "node long, component long, shingle long",
    )
    shingle_counts = materialize(
        shingles.groupBy("shingle")
        .agg(
            F.expr(
                "if(min(component) = max(component), min(component), NULL) AS component"
            ),
            F.expr("if(count(*) = 1, min(node), NULL) AS node"),
            F.expr("count(*) AS holders"),
        )
        .groupBy("component", "node", "holders")
        .count()
    )
    common_counts = shingle_counts.filter("holders > 1").selectExpr(
        "component", "holders", "count AS common"
    )
    with_component_size = with_group_totals(
        nodes, ["component"], F.count("*").alias("holders")
    )
    private_counts = (
        lookup(with_component_size, common_counts, ["component", "holders"])
        .join(
            shingle_counts.filter("holders = 1").selectExpr("node", "count AS sole"),
            "node",
            "left",
        )
        .selectExpr("node", "coalesce(common, 0) + coalesce(sole, 0) AS private")
    )

    def can_reach_threshold(other_private_col: str) -> Column:
        size = F.col("weight") - SIGNATURE_SIZE
        return 100 * (size - F.col("private")) >= likeness.percent * (
            size + F.col(other_private_col)
        )

    with_private_counts = materialize(members.join(private_counts, "node"))
    return (
        with_group_totals(
            with_private_counts, ["bucket"], F.min("private").alias("least_private")
        )
        .filter(can_reach_threshold("least_private"))
        .select(*members.columns, can_reach_threshold("private").alias("seeks"))
    )


def _build_cross_component_tiles(
    unresolved: DataFrame, labelled_nodes: DataFrame, block_shingles: int
) -> DataFrame:
    """Build a tile for each pair of blocks with nodes in the same bucket but different components.

    A large component gets dedicated blocks, while the smaller ones around it share blocks. Only
    blocks with nodes outside the bucket's heaviest component (``has_outsiders``) drive the join, so
    a huge component is paired with a few such blocks and never with itself. Nodes flagged ``seeks``
    also get separate blocks, and every pair includes at least one of those. Blocks are paired per
    bucket, and each contributes only its nodes from the buckets the two share.
    """
    is_heavy = F.col("mass") > block_shingles / 2
    anchor_component = F.when(is_heavy, F.col("component")).otherwise(
        F.max("heaviest")["component"]
    )
    grouped_nodes = unresolved.groupBy(
        "node", "component", "weight", "mass", "seeks"
    ).agg(is_heavy.alias("heavy"), anchor_component.alias("clan"))
    blocks = _assign_blocks(
        grouped_nodes, ["heavy", "clan", "seeks"], block_shingles
    ).select("node", "block")
    bucket_blocks = (
        unresolved.join(blocks, "node")
        .groupBy("bucket", "block", "seeks")
        .agg(
            F.expr("collect_list(node) AS nodes"),
            F.expr("if(min(component) = max(component), min(component), NULL) AS sole"),
            F.expr("bool_or(component != heaviest.component) AS has_outsiders"),
        )
    )
    sides_expr = """stack(2,
        int(a.block > b.block) - int(a.block < b.block), a.nodes,
        int(b.block > a.block) - int(b.block < a.block), b.nodes
    ) AS (side, nodes)"""
    return (
        bucket_blocks.filter("has_outsiders")
        .withColumn("seeks", F.expr("explode(array_distinct(array(true, NOT seeks)))"))
        .alias("a")
        .join(bucket_blocks.alias("b"), ["bucket", "seeks"])
        .filter(
            "coalesce(a.sole != b.sole, true) AND (a.block <= b.block OR NOT b.has_outsiders)"
        )
        .selectExpr(
            "xxhash64(least(a.block, b.block), greatest(a.block, b.block)) AS tile",
            sides_expr,
        )
        .groupBy("tile", "side")
        .agg(F.expr("array_distinct(flatten(collect_list(nodes))) AS nodes"))
        .selectExpr("tile", "side", "explode(nodes) AS node")
        .join(labelled_nodes.select("node", "component"), "node")
    )


def _confirm(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Verify each tile's candidates and return ``node``-``other`` edges between matching components."""

    def verify_tiles(batches: Batches) -> Batches:
        for batch in GroupBatcher("tile").regroup(batches):
            shingle_sets = build_shingle_sets(batch["text"], likeness.words)
            components = np.asarray(batch["component"])
            sides = np.asarray(batch["side"])
            roots = components.copy()
            bounds = [
                *find_run_starts(np.asarray(batch["tile"])).tolist(),
                len(shingle_sets),
            ]
            for tile in map(slice, bounds, bounds[1:]):
                union_similar_sets(
                    shingle_sets[tile], roots[tile], sides[tile], likeness.percent
                )
            is_relabelled = roots != components
            yield pa.record_batch(
                {"node": components[is_relabelled], "other": roots[is_relabelled]}
            )

    partitioned = spread(texts.join(_broadcast_if_small(tiles), "node"), "tile")
    return map_batches(
        partitioned.sortWithinPartitions("tile", "node"),
        verify_tiles,
        "node long, other long",
    )


def union_similar_sets(
    shingle_sets: list[np.ndarray], roots: np.ndarray, sides: np.ndarray, percent: int
) -> None:
    """Run union-find over one tile, updating ``roots`` in place to each component's smallest root.

    Pairs on the same non-zero side are skipped because another tile compares them. Other pairs are
    compared exactly, unless either set shares too few shingles with the rest of the tile to reach
    the threshold.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, codes, frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    shared_codes = [
        set_codes[frequencies[set_codes] > 1]
        for set_codes in np.split(codes, np.cumsum(sizes)[:-1])
    ]
    shared_counts = np.array([len(set_codes) for set_codes in shared_codes])
    in_current = np.zeros(len(frequencies), bool)
    for i in range(1, len(shingle_sets)):
        candidates = np.flatnonzero(
            (roots[:i] != roots[i]) & (sides[:i] * sides[i] <= 0)
        )
        max_overlap = np.minimum(shared_counts[candidates], shared_counts[i])
        candidates = candidates[
            100 * max_overlap >= percent * (sizes[i] + sizes[candidates] - max_overlap)
        ]
        if not len(candidates):
            continue
        in_current[shared_codes[i]] = True
        hits = in_current[
            np.concatenate([shared_codes[j] for j in candidates.tolist()])
        ]
        in_current[shared_codes[i]] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(shared_counts[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= percent * (sizes[i] + sizes[candidates] - overlap)
        ]
        if len(matches):
            merged_roots = np.append(roots[matches], roots[i])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
