"""Exact nearest-neighbour joins, at any distance and any density.

Targets are sorted along a Z-order curve and packed into fixed-size blocks, which are packed
recursively into a tree. Each origin runs a branch-and-bound search from the root, descending only
into bounding boxes that could contain a target nearer than one already seen. Block size does not
depend on density, so the work per origin is logarithmic in the number of targets and no group
needs an all-pairs comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.sphere import (
    bounding_box,
    chord_distance,
    min_chord_to_box,
    haversine,
    haversine_to_km,
    z_order,
)
from wardlens.operators.joins import lookup
from wardlens.operators.relational import spread, union_all
from wardlens.operators.running import running_total
from wardlens.sources.scratch import materialize

BLOCK_BITS = 5
BLOCK_SIZE = 2**BLOCK_BITS

# Tolerance added to the pruning bound so that floating-point error can never hide a tie.
EPSILON_KM = 1e-9


def nearest(
    origins: DataFrame,
    targets: DataFrame,
    within: Sequence[str] = (),
    each: Sequence[str] = (),
) -> DataFrame:
    """Return the nearest ``target`` and its ``distance_km`` for every origin.

    Both inputs need a ``point`` column. An origin is keyed by its other columns; if it has several
    points, the nearest pair is used. Only targets that match the origin on the ``within`` columns
    are considered, with one result per distinct value of the ``each`` columns. Origins without a
    target are omitted. Ties go to the smallest ``target``. Every tied target has to be scanned, so
    deduplicate targets at the same location first.
    """
    search_keys = [*_origin_key_columns(origins), *each]
    return (
        _find_candidates(origins, targets, within, each, 1)
        .groupBy(*search_keys)
        .agg(F.expr("min(struct(haversine, target)) AS best"))
        .selectExpr(
            *search_keys,
            "best.target",
            f"{haversine_to_km('best.haversine')} AS distance_km",
        )
    )


def k_nearest(
    origins: DataFrame,
    targets: DataFrame,
    count: int,
    within: Sequence[str] = (),
    each: Sequence[str] = (),
) -> DataFrame:
    """Return each origin's ``count`` nearest targets as ``rank``, ``target`` and ``distance_km``.

    Like :func:`nearest`, but each origin must have one row and one point. Ranks start at 1, and
    fewer rows are returned if there are fewer targets. Any number of targets may share a location,
    since only the ``count`` smallest ``target`` values there can be selected.
    """
    if count < 1:
        raise ValueError("`count` must be at least 1")

    def top_k_per_group(df: DataFrame, keys: list[str], *order_by: str) -> DataFrame:
        # Spark applies this limit in each task before the shuffle, so large groups stay cheap.
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(F.col("rank") <= count)

    search_keys = [*_origin_key_columns(origins), *each]
    eligible = top_k_per_group(
        targets, [*within, *each, "point.north", "point.east"], "target"
    )
    candidates = _find_candidates(origins, eligible, within, each, count)
    return top_k_per_group(candidates, search_keys, "haversine", "target").selectExpr(
        *search_keys, "rank", "target", f"{haversine_to_km('haversine')} AS distance_km"
    )


def _origin_key_columns(origins: DataFrame) -> list[str]:
    return [column for column in origins.columns if column != "point"]


def _find_candidates(
    origins: DataFrame,
    targets: DataFrame,
    within: Sequence[str],
    each: Sequence[str],
    count: int,
) -> DataFrame:
    """Return ``target`` and ``haversine`` for a small superset of the ``count`` nearest targets."""
    if each and not within:
        raise ValueError(
            "without `within`, `each` would pair every origin with every kind"
        )
    group_keys = [*within, *each]
    origin_keys = _origin_key_columns(origins)
    search_keys = [*origin_keys, *each]
    origins = spread(origins, *origin_keys).withColumn("bound", F.lit(float("inf")))

    levels = [materialize(_build_leaf_blocks(targets, group_keys))]
    heights = {
        row.height for row in levels[0].select("height").distinct().collect()
    } or {0}
    for level in range(1, max(heights) + 1):
        levels.append(
            _build_parent_blocks(levels[-1].filter(f"height >= {level}"), group_keys)
        )

    frontier = None
    for level, blocks in reversed(list(enumerate(levels))):
        visits = []
        if level in heights:
            roots = blocks.filter(f"height = {level}").select(*group_keys, "entries")
            if within:
                visits.append(lookup(origins, roots, within, "inner"))
            else:
                visits.append(origins.withColumn("entries", roots.scalar()))
        if frontier is not None:
            children = blocks.filter(f"height > {level}").select(
                *group_keys, "block", "entries"
            )
            visits.append(
                lookup(frontier, children, [*group_keys, "block"], "inner").drop(
                    "block"
                )
            )
        bounded = _tighten_bounds(
            union_all(visits), "witness" if level else "point", count
        )
        entries = bounded.selectExpr(
            *search_keys, "point", "bound", "explode(entries) AS e"
        )
        if level:
            frontier = _prune_blocks(entries, origin_keys, each, count)

    return entries.filter(f"{chord_distance('point', 'e.point')} <= bound").selectExpr(
        *search_keys, "e.target", f"{haversine('point', 'e.point')} AS haversine"
    )


def _tighten_bounds(visits: DataFrame, point_field: str, count: int) -> DataFrame:
    """Lower each ``bound`` to a radius that contains ``count`` targets of the visited block.

    Most of the block's entries can then be filtered out before any sort or shuffle.
    """
    distances = f"sort_array(transform(entries, e -> {chord_distance('point', f'e.{point_field}')}))"
    kth_distance = f"get({distances}, {count - 1}) + {EPSILON_KM}D"
    return visits.withColumn("bound", F.expr(f"least(bound, {kth_distance})"))


def _build_leaf_blocks(targets: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Pack targets into leaf blocks. ``height`` is the group's number of levels above them."""
    ranked = running_total(
        targets.selectExpr(
            *group_keys, "point", "target", f"{z_order('point')} AS curve"
        ),
        group_keys,
        ["curve", "point", "target"],
        F.lit(1),
    )
    return ranked.groupBy(
        *group_keys,
        F.expr(f"(length(bin(total - 1)) - 1) DIV {BLOCK_BITS} AS height"),
        F.expr(f"before DIV {BLOCK_SIZE} AS block"),
    ).agg(
        F.expr("collect_list(struct(point, target)) AS entries"),
        F.expr("min(point) AS witness"),
        *bounding_box("point", "point"),
    )


def _build_parent_blocks(blocks: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Build the next level, with each child's bounding box and one target point (``witness``)."""
    return (
        blocks.groupBy(
            *group_keys, "height", F.expr(f"block DIV {BLOCK_SIZE} AS parent")
        )
        .agg(
            F.expr("collect_list(struct(block, low, high, witness)) AS entries"),
            F.expr("min(witness) AS witness"),
            *bounding_box("low", "high"),
        )
        .withColumnRenamed("parent", "block")
    )


def _prune_blocks(
    entries: DataFrame, origin_keys: list[str], each: Sequence[str], count: int
) -> DataFrame:
    """Keep blocks whose box is within ``bound``, a radius containing ``count`` witness points."""
    distances = entries.selectExpr(
        *origin_keys,
        *each,
        "point",
        "bound",
        "e.block",
        f"{min_chord_to_box('point', 'e.low', 'e.high')} AS gap",
        f"{chord_distance('point', 'e.witness')} AS witness",
    )
    by_distance = Window.partitionBy(*origin_keys, *each).orderBy("witness")
    full_window = by_distance.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    kth_distance = F.nth_value("witness", count).over(full_window) + EPSILON_KM
    return (
        spread(distances.filter("gap <= bound"), *origin_keys)
        .withColumn("bound", F.least("bound", kth_distance))
        .filter("gap <= bound")
        .drop("gap", "witness")
    )
