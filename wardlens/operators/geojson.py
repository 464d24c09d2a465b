"""Converts decoded rings to GeoJSON (RFC 7946), with each shell followed by its holes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators import topology
from wardlens.operators.topology import POLYGON_KEY, RING_KEY
from wardlens.sources.scratch import materialize

PROPERTIES = ("municipio", "regiao_nome", "regiao_descricao", *POLYGON_KEY)


def orient_rings(decoded_rings: DataFrame) -> DataFrame:
    """Return each closed ring's ``role``, parent ``shell_ring`` and oriented ``coordinates``.

    A hole belongs to its smallest enclosing shell, and may have none if rings intersect. Shells are
    oriented counter-clockwise and holes clockwise; zero-area rings are left unchanged.
    ``decoded_rings`` is read several times.
    """
    edges = topology.extract_closed_ring_edges(decoded_rings)
    ring_metrics = topology.measure_rings(edges)
    enclosures = materialize(topology.enclosures(ring_metrics, edges))
    rings = materialize(topology.mark_holes(ring_metrics, enclosures))
    shells = rings.filter("NOT is_hole").selectExpr(
        *POLYGON_KEY, "ring_index AS outer_ring", "area"
    )
    parent_shells = (
        enclosures.join(shells, [*POLYGON_KEY, "outer_ring"])
        .groupBy(*RING_KEY)
        .agg(F.expr("min(struct(area, outer_ring)).outer_ring AS outer_ring"))
    )
    needs_reversal = "if(is_hole, signed_area > 0, signed_area < 0)"
    return (
        topology.get_ring_coordinates(decoded_rings)
        .join(rings.join(parent_shells, list(RING_KEY), "left"), list(RING_KEY))
        .selectExpr(
            *RING_KEY,
            "if(is_hole, 'hole', 'shell') AS role",
            "if(is_hole, outer_ring, ring_index) AS shell_ring",
            f"if({needs_reversal}, reverse(coordinates), coordinates) AS coordinates",
        )
    )


def build_features(rings: DataFrame, polygons: DataFrame) -> DataFrame:
    """Serialize :func:`orient_rings` output as one MultiPolygon ``feature`` per polygon with a shell.

    Each polygon comes from a single source row, so its feature also fits in one row.
    """
    part_expr = "sort_array(collect_list(struct(role = 'hole', ring_index, coordinates))).coordinates"
    feature_expr = f"""named_struct(
        'type', 'Feature',
        'properties', struct({", ".join(PROPERTIES)}),
        'geometry', named_struct('type', 'MultiPolygon', 'coordinates', parts)
    )"""
    return (
        rings.filter("shell_ring IS NOT NULL")
        .groupBy(*POLYGON_KEY, "shell_ring")
        .agg(F.expr(part_expr).alias("part"))
        .groupBy(*POLYGON_KEY)
        .agg(F.expr("sort_array(collect_list(struct(shell_ring, part))).part AS parts"))
        .join(polygons, list(POLYGON_KEY))
        .select(
            F.to_json(F.expr(feature_expr), {"ignoreNullFields": "false"}).alias(
                "feature"
            )
        )
    )
