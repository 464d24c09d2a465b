"""Point-in-polygon join that tests each point against only a subset of nearby rings' edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import lookup
from wardlens.sources.scratch import materialize

_CROSS_PRODUCT = "(x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)"
_CROSSES_RAY = f"(y1 > y) != (y2 > y) AND ({_CROSS_PRODUCT} > 0) = (y2 > y1)"
_ON_EDGE = (
    f"{_CROSS_PRODUCT} = 0"
    " AND x BETWEEN least(x1, x2) AND greatest(x1, x2)"
    " AND y BETWEEN least(y1, y2) AND greatest(y1, y2)"
)


def find_enclosing_rings(
    points: DataFrame,
    edges: DataFrame,
    join_keys: Sequence[str],
    ring_keys: Sequence[str],
) -> DataFrame:
    """Join each point to the rings that strictly contain it and match on ``join_keys``.

    Points are distinct rows with ``x`` and ``y``. Edges run from ``x1``, ``y1`` to ``x2``, ``y2``
    along closed rings identified by ``ring_keys``. ``edges`` is read twice.

    Two equi-joins prune the search. Each ring is indexed in a grid with cells of about its own
    size, so a point joins only nearby rings, however small or large. Each ring is then split into
    horizontal bands about two edges high, so ray casting tests only the edges in the point's band.
    An odd number of crossings means the point is inside.
    """
    keys = [*join_keys, *ring_keys]
    bounding_boxes = materialize(
        edges.groupBy(*keys)
        .agg(
            *(
                F.expr(f"{bound}({i}1) AS {bound}_{i}")
                for bound in ("min", "max")
                for i in "xy"
            ),
            F.expr("2 * avg(abs(y2 - y1)) AS band_height"),
        )
        .filter("band_height > 0")
        .withColumn(
            "cell", F.expr("pow(2, ceil(log2(greatest(max_x - min_x, max_y - min_y))))")
        )
    )
    grid_index = bounding_boxes
    for axis in "xy":
        cells = f"sequence(floor(min_{axis} / cell), floor(max_{axis} / cell))"
        grid_index = grid_index.selectExpr("*", f"explode({cells}) AS cell_{axis}")

    def band_expr(y: str) -> str:
        return f"floor(({y} - min_y) / band_height)"

    candidates = (
        lookup(
            points,
            bounding_boxes.select(*join_keys, "cell").distinct(),
            join_keys,
            "inner",
        )
        .selectExpr("*", "floor(x / cell) AS cell_x", "floor(y / cell) AS cell_y")
        .join(grid_index, [*join_keys, "cell", "cell_x", "cell_y"])
        .filter("x > min_x AND x < max_x AND y > min_y AND y < max_y")
        .selectExpr(*points.columns, *ring_keys, f"{band_expr('y')} AS band")
    )
    banded_edges = edges.join(bounding_boxes, keys).selectExpr(
        *keys,
        "x1",
        "y1",
        "x2",
        "y2",
        f"explode(sequence({band_expr('y1')}, {band_expr('y2')})) AS band",
    )
    return (
        candidates.join(banded_edges, [*keys, "band"])
        .groupBy(*points.columns, *ring_keys)
        .agg(
            F.expr(
                f"count_if({_CROSSES_RAY}) % 2 = 1 AND NOT bool_or({_ON_EDGE}) AS inside"
            )
        )
        .filter("inside")
        .drop("inside")
    )
