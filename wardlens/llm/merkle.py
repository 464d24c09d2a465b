"""Merkle tree manifest of a corpus, with inclusion proofs and versioning by path copying.

Each row is a leaf. The leaves of each language, ordered by ``doc_id``, form a tree with a fan-out
of eight, and a top-level tree combines the per-language roots (subroots) in the same way. Digests
are lower-case hex SHA-256, and a parent's digest is the hash of its children's concatenated digests.

The tree is persistent in the sense of Driscoll et al., "Making Data Structures Persistent" (1989).
Changing a leaf overwrites nothing: it creates a version with its own copies of the leaf's ancestors
that shares every other node with the original.

Trees are stored as tiers of aligned blocks, each a few levels high, so a language of any size is
built in parallel. Each block is joined once with its path to the root (``spine``). A version copies
the ancestors within its block and then those on that shared path, all in the task that holds the
block. This avoids skew on the upper nodes, which every version passes through.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import evaluate_once
from wardlens.functions.measures import sum_columns
from wardlens.operators.relational import spread
from wardlens.operators.running import running_total
from wardlens.sources.scratch import materialize

FAN_OUT = 8
BLOCK_LEVELS = 3
DIGEST_CHARS = 64
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# ID of the top-level tree. A language tree's ID is ":" plus the language code, or "-" for null.
TOP_TREE_ID = "*"

_NODE_KEY = ["tree", "level", "position"]
_PROOF_PATH_TYPE = "array<struct<tree: string, level: int, position: long, slot: int, children: string>>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """Hash the values, encoding each as ``<byte length>:<value>``, or ``-`` if null."""
    strings = [value.cast("string") for value in values]
    length_prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in strings
    ]
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored as materialized ``tiers`` of blocks, ordered from leaves to root."""

    tiers: Sequence[DataFrame]

    def root(self) -> str | None:
        """Return the root digest of the corpus, or None if the corpus is empty."""
        root_row = self.tiers[-1].select("digest").first()
        return root_row and root_row.digest

    def nodes(self) -> DataFrame:
        """Return the ``tree``, ``level``, ``position`` and ``digest`` of every original node.

        Leaves are level 0. The top-level tree starts at level 1, as its leaves are the subroots.
        """
        all_nodes = (
            self.tiers[0]
            .selectExpr("tree", "0 AS level", "inline(members)")
            .drop("carried")
        )
        for blocks in self.tiers:
            parents = blocks.selectExpr("tree", "inline(levels)").selectExpr(
                "*", "posexplode(runs) AS (place, children)"
            )
            all_nodes = all_nodes.union(
                parents.selectExpr(
                    "tree", "level", "first + place", "sha2(children, 256)"
                )
            )
        return all_nodes

    def audit(self) -> DataFrame:
        """Build each row's inclusion proof and verify its presented values against the root.

        For each level from the ``leaf`` through the ``subroot`` to the ``root``, ``proof`` holds
        the ``siblings`` and the ``slot`` of the path node among them. ``copies`` holds the nodes of
        the ``version`` with the presented leaf, and ``folded_root`` is the digest of the last one.
        The row is ``verified`` if that digest equals the root.
        """
        top_tier = self.tiers[-1].selectExpr(
            "*", "digest AS root", f"CAST(array() AS {_PROOF_PATH_TYPE}) AS spine"
        )
        with_paths = _explode_members_with_paths(top_tier)
        for blocks in reversed(self.tiers[:-1]):
            block_paths = with_paths.selectExpr("carried.*", "root", "path AS spine")
            with_paths = _explode_members_with_paths(
                spread(blocks, "tree", "block").join(block_paths, ["tree", "block"])
            )

        offset_expr = f"step.slot * {DIGEST_CHARS} + 1"
        copies_expr = f"""aggregate(
            path,
            array(struct(tree, 0 AS level, position, carried.presented AS digest)),
            (below, step) -> array_append(below, struct(
                step.tree, step.level, step.position,
                sha2(overlay(step.children, element_at(below, -1).digest, {offset_expr}), 256) AS digest
            ))
        )"""
        siblings_expr = (
            f"overlay(step.children, '', {offset_expr}, {DIGEST_CHARS}) AS siblings"
        )
        top_step_expr = (
            f"filter(path, step -> step.tree = '{TOP_TREE_ID}' AND step.level = 1)"
        )
        subroot_expr = f"transform({top_step_expr}, step -> substr(step.children, {offset_expr}, {DIGEST_CHARS}))"
        return with_paths.withColumn(
            "copies", evaluate_once(F.expr(copies_expr))
        ).selectExpr(
            "carried.doc_id",
            "digest AS leaf",
            f"coalesce(get({subroot_expr}, 0), root) AS subroot",
            "root",
            f"transform(path, step -> struct(step.slot, {siblings_expr})) AS proof",
            "struct(tree, position) AS version",
            "copies",
            "element_at(copies, -1).digest AS folded_root",
            "element_at(copies, -1).digest = root AS verified",
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf`` and ``proof`` for use in :func:`verify_delivery`."""
        return self.audit().select("doc_id", "leaf", "proof")

    def versions(self) -> DataFrame:
        """Return the nodes copied for each changed leaf's ``version``, one per level."""
        changed = self.audit().filter("copies[0].digest != leaf")
        return changed.selectExpr("doc_id", "version", "inline(copies)")


def resolve_version_nodes(nodes: DataFrame, copies: DataFrame) -> DataFrame:
    """Return all nodes of one version by upserting its ``copies`` into the original ``nodes``."""
    return nodes.join(copies, _NODE_KEY, "left_anti").unionByName(
        copies.select(*nodes.columns)
    )


def verify_delivery(docs: DataFrame, proofs: DataFrame, root: str | None) -> DataFrame:
    """Verify a delivered corpus against its :meth:`Manifest.proofs`, trusting only the root.

    For each ``doc_id``, including null, count the rows ``listed`` by a proof that hashes to the
    root, the rows ``received``, and the received rows that are ``intact``. The ``status`` is
    ``intact``, ``missing``, ``unlisted`` or ``altered``. Proofs are deduplicated and each covers
    one row, so an extra copy of a row counts as an alteration. A row omitted together with its
    proof is not detected; that requires comparing the root of a new manifest. Empty inputs produce
    no rows, and other columns are ignored. Texts are read once and never shuffled.
    """
    offset_expr = f"step.slot * {DIGEST_CHARS}L"
    computed_root_expr = f"""aggregate(proof, leaf, (below, step) -> if(
        {offset_expr} BETWEEN 0 AND length(step.siblings),
        sha2(overlay(step.siblings, below, int({offset_expr}) + 1, 0), 256),
        NULL
    ))"""
    proven_leaves = (
        proofs.filter(F.expr(computed_root_expr) == F.lit(root))
        .select("doc_id", "leaf", "proof.slot")
        .distinct()
        .selectExpr("doc_id", "leaf", "1 AS listed", "0 AS received")
    )
    leaf = leaf_digest([F.col(name) for name in LEAF_COLUMNS])
    status_expr = """CASE
        WHEN intact = greatest(listed, received) THEN 'intact'
        WHEN received = 0 THEN 'missing'
        WHEN listed = 0 THEN 'unlisted'
        ELSE 'altered'
    END"""
    return (
        proven_leaves.union(docs.select("doc_id", leaf, F.lit(0), F.lit(1)))
        .groupBy("doc_id", "leaf")
        .agg(*sum_columns("listed", "received"))
        .withColumn("intact", F.least("listed", "received"))
        .groupBy("doc_id")
        .agg(*sum_columns("listed", "received", "intact"))
        .withColumn("status", F.expr(status_expr))
    )


def build_manifest(
    docs: DataFrame,
    overrides: Mapping[str, Column] | None = None,
    block_levels: int = BLOCK_LEVELS,
) -> Manifest:
    """Hash every row's ``LEAF_COLUMNS`` into a manifest, reading texts once without shuffling them.

    ``overrides`` maps any of these columns to the value presented for verification in place of the
    original. A row whose leaf digest changes as a result gets its own version of the tree.

    Any column may be null. The null language's tree sorts first, as do null ids within a tree. Rows
    with the same id are ordered by leaf digest, and duplicate rows are separate leaves. A single
    leaf is its own root and has an empty proof. An empty table has no root and no rows. A task needs
    memory for a few copies of a text. Other columns are ignored.
    """
    original_cols = {name: F.col(name) for name in LEAF_COLUMNS}
    presented_cols = original_cols | dict(overrides or {})
    is_changed = ~F.struct(*original_cols.values()).eqNullSafe(
        F.struct(*(value.alias(name) for name, value in presented_cols.items()))
    )
    leaves = materialize(
        docs.select(
            F.coalesce(F.concat(F.lit(":"), "lang"), F.lit("-")).alias("tree"),
            "doc_id",
            leaf_digest(list(original_cols.values())).alias("digest"),
            F.when(is_changed, leaf_digest(list(presented_cols.values()))).alias(
                "changed"
            ),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    payload_expr = "struct(doc_id, coalesce(changed, digest) AS presented)"
    tiers = _build_tiers(
        leaves, ["doc_id", "digest", "row"], payload_expr, block_levels
    )
    subroots = tiers[-1].selectExpr(
        f"'{TOP_TREE_ID}' AS tree", "tree AS language", "block", "digest"
    )
    top_tiers = _build_tiers(
        subroots, ["language"], "struct(language AS tree, block)", block_levels
    )
    return Manifest([*tiers, *top_tiers])


def _build_tiers(
    leaves: DataFrame, order_by: list[str], payload_expr: str, block_levels: int
) -> list[DataFrame]:
    """Build tiers over each ``tree``'s ordered leaves. The last tier has one block per tree."""
    members = running_total(leaves, ["tree"], order_by, F.lit(1)).selectExpr(
        "tree",
        "total AS width",
        "before AS position",
        "digest",
        f"{payload_expr} AS carried",
    )
    tiers, block_size = [], FAN_OUT**block_levels
    while not tiers or not tiers[-1].filter("block > 0").isEmpty():
        blocks = members.groupBy(
            "tree", "width", F.expr(f"position DIV {block_size} AS block")
        ).agg(
            F.expr(
                "sort_array(collect_list(struct(position, digest, carried))) AS members"
            )
        )
        tiers.append(
            materialize(_hash_blocks(blocks, len(tiers) * block_levels, block_levels))
        )
        members = tiers[-1].selectExpr(
            "tree",
            "width",
            "block AS position",
            "digest",
            "struct(tree, block) AS carried",
        )
    return tiers


def _hash_blocks(blocks: DataFrame, base_level: int, block_levels: int) -> DataFrame:
    """Hash each block's members into its ``digest``, and reduce the tree's ``width`` to match.

    Each entry in ``levels`` holds the position of its ``first`` parent and each parent's
    concatenated child digests (``runs``). No level is added once a tree is down to one node.
    """
    runs_expr = f"""transform(
        sequence(1, size(nodes), {FAN_OUT}), at -> array_join(slice(nodes, at, {FAN_OUT}), '')
    )"""
    blocks = blocks.withColumn("nodes", F.col("members.digest"))
    for height in range(1, block_levels + 1):
        first_expr = f"block * {FAN_OUT ** (block_levels - height)} AS first"
        level_expr = f"if(width > 1, struct({base_level + height} AS level, {first_expr}, {runs_expr} AS runs), NULL)"
        parents_expr = (
            f"coalesce(transform(level_{height}.runs, run -> sha2(run, 256)), nodes)"
        )
        blocks = blocks.withColumn(f"level_{height}", F.expr(level_expr)).withColumns(
            {
                "nodes": F.expr(parents_expr),
                "width": F.expr(f"(width + {FAN_OUT - 1}) DIV {FAN_OUT}"),
            }
        )
    levels = F.array_compact(
        F.array(*(f"level_{h}" for h in range(1, block_levels + 1)))
    )
    block_digest = F.col("nodes")[0].alias("digest")
    return blocks.select(
        "tree", "block", "width", "members", levels.alias("levels"), block_digest
    )


def _explode_members_with_paths(blocks: DataFrame) -> DataFrame:
    """Explode blocks into members, each with a ``path`` to the root via its block's ``spine``."""
    child_index_expr = f"shiftright(place, height * {FAN_OUT.bit_length() - 1})"
    steps_expr = f"""transform(levels, (one, height) -> struct(
        tree, one.level, one.first + {child_index_expr} DIV {FAN_OUT} AS position,
        {child_index_expr} % {FAN_OUT} AS slot, one.runs[int({child_index_expr} DIV {FAN_OUT})] AS children
    ))"""
    return blocks.selectExpr(
        "tree", "root", "levels", "spine", "posexplode(members) AS (place, member)"
    ).selectExpr("tree", "root", "member.*", f"{steps_expr} || spine AS path")
