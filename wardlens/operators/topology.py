"""Reads TopoJSON documents into tables of polygons, arcs, vertices and edges.

Only parsing processes a whole document at once. Later steps are keyed by arc or by ring, so
decoding a very large map is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import evaluate_once
from wardlens.operators.containment import find_enclosing_rings
from wardlens.operators.relational import spread
from wardlens.sources.scratch import materialize

POLYGON_KEY = ("doc_id", "object_name", "feature_index")
RING_KEY = (*POLYGON_KEY, "ring_index")
EDGE_ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")

# Polygon properties that hold the region name and description.
NAME_PROPERTY = "Nome da Região"
DESCRIPTION_PROPERTY = "Descrição da Região"

# Fields declared as strings keep their raw JSON. Geometry types nest arcs to different depths, so
# each level is parsed separately and a line or multi-polygon does not invalidate its document.
DOCUMENT_SCHEMA = """struct<
    objects: map<string, string>,
    arcs: array<array<array<bigint>>>,
    transform: struct<scale: array<double>, translate: array<double>>
>"""
OBJECT_SCHEMA = "geometries array<string>"
GEOMETRY_SCHEMA = "type string, arcs string, properties string"
PROPERTIES_SCHEMA = f"`{NAME_PROPERTY}` string, `{DESCRIPTION_PROPERTY}` string"
RINGS_SCHEMA = "array<array<int>>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_pair_sql(array_sql: str) -> str:
    return f"size({array_sql}) = 2 AND isnotnull(get({array_sql}, 0)) AND isnotnull(get({array_sql}, 1))"


def deduplicate_maps(maps: DataFrame) -> DataFrame:
    """Deduplicate maps by municipality and content, using a hash of both as ``doc_id``.

    Intended for jobs where duplicate documents add no information.
    """
    content_hash = F.sha2(F.concat(F.sha2("co_municipio", 256), "topojson"), 256)
    return (
        maps.select("co_municipio", "topojson")
        .distinct()
        .withColumn("doc_id", content_hash)
    )


def parse_maps(maps: DataFrame) -> DataFrame:
    """Parse each document into one row with a ``readable`` flag, its objects, arcs and ``grid``.

    ``grid`` holds the scale and translation that convert quantized positions to coordinates. The
    result is materialized so each map is parsed once. Only unreadable maps keep their ``topojson``.
    """
    # Spark ignores trailing content after a JSON value; wrapping it in an array validates that too.
    wrapped_json = F.concat(F.lit("["), "topojson", F.lit(", null]"))
    parsed = F.from_json(wrapped_json, f"array<{DOCUMENT_SCHEMA}>", STRICT_JSON_OPTIONS)
    readable_sql = f"""
        size(parsed) = 2 AND document.objects IS NOT NULL
        AND {_is_pair_sql("document.transform.scale")} AND {_is_pair_sql("document.transform.translate")}
        AND forall(flatten(document.arcs), delta -> {_is_pair_sql("delta")})"""
    documents = (
        spread(maps, "doc_id")
        .withColumn("parsed", evaluate_once(parsed))
        .withColumn("document", F.get("parsed", 0))
        .selectExpr(
            "doc_id",
            "co_municipio AS municipio",
            "topojson",
            f"coalesce({readable_sql}, false) AS readable",
            "document.objects",
            "document.arcs",
            """named_struct(
                'scale_x', get(document.transform.scale, 0),
                'scale_y', get(document.transform.scale, 1),
                'shift_x', get(document.transform.translate, 0),
                'shift_y', get(document.transform.translate, 1)
            ) AS grid""",
        )
    )
    return materialize(
        documents.withColumn("topojson", F.expr("if(readable, NULL, topojson)"))
    )


def get_unreadable_documents(documents: DataFrame) -> DataFrame:
    """Return the raw documents that are malformed or lack their objects, arcs or transform."""
    return documents.filter("NOT readable").select("doc_id", "municipio", "topojson")


def decode_coordinate_sql(position: str, axis: str) -> str:
    """Return SQL that converts a quantized position to a coordinate on the ``x`` or ``y`` axis."""
    return f"{position} * grid.scale_{axis} + grid.shift_{axis}"


def extract_polygons(documents: DataFrame) -> DataFrame:
    """Return one row per polygon in readable documents, with its region and arc index rings."""
    geometries = F.from_json("object", OBJECT_SCHEMA)["geometries"]
    properties = F.from_json("properties", PROPERTIES_SCHEMA)
    rings = F.coalesce(F.from_json("arcs", RINGS_SCHEMA), F.array().cast(RINGS_SCHEMA))
    return (
        documents.filter("readable")
        .select(
            "doc_id", "municipio", F.explode("objects").alias("object_name", "object")
        )
        .select("*", F.posexplode(geometries).alias("feature_index", "geometry"))
        .select(
            *POLYGON_KEY,
            "municipio",
            F.inline(F.array(F.from_json("geometry", GEOMETRY_SCHEMA))),
        )
        .filter("type = 'Polygon'")
        .select(
            *POLYGON_KEY,
            "municipio",
            properties[NAME_PROPERTY].alias("regiao_nome"),
            properties[DESCRIPTION_PROPERTY].alias("regiao_descricao"),
            F.size(rings).alias("ring_count"),
            rings.alias("rings"),
        )
    )


def extract_arcs(documents: DataFrame) -> DataFrame:
    """Return one row per ``arc`` in readable documents, with its ``deltas`` and ``grid``."""
    return documents.filter("readable").selectExpr(
        "doc_id", "grid", "posexplode(arcs) AS (arc, deltas)"
    )


def explode_arc_references(polygons: DataFrame) -> DataFrame:
    """Explode rings into one row per ``step``, with its ``arc`` index and a ``backwards`` flag.

    An empty ring produces one row with a null step.
    """
    detail_cols = ["municipio", "regiao_nome", "ring_count"]
    return (
        polygons.selectExpr(
            *POLYGON_KEY, *detail_cols, "posexplode(rings) AS (ring_index, ring)"
        )
        .selectExpr(*RING_KEY, *detail_cols, "posexplode_outer(ring) AS (step, listed)")
        .selectExpr(
            "*", "if(listed < 0, ~listed, listed) AS arc", "listed < 0 AS backwards"
        )
        .drop("listed")
    )


def _prefix_sums_sql(array_sql: str) -> str:
    """Return SQL for an array's prefix sums, using a scan that doubles its stride on each pass."""
    strides_sql = f"transform(sequence(0, length(bin(size({array_sql}))) - 1), bit -> shiftleft(1, bit))"
    scan_step_sql = (
        "transform(sums, (sum, at) -> sum + coalesce(get(sums, at - stride), 0))"
    )
    return f"aggregate({strides_sql}, {array_sql}, (sums, stride) -> {scan_step_sql})"


def decode_arcs(documents: DataFrame) -> DataFrame:
    """Delta-decode each arc into grid positions ``xs`` and ``ys``, once for all rings using it."""
    delta_exprs = [
        f"transform(deltas, delta -> delta[{i}]) AS d{axis}"
        for i, axis in enumerate("xy")
    ]
    key_cols = ["doc_id", "arc", "grid"]
    position_exprs = [f"{_prefix_sums_sql('d' + axis)} AS {axis}s" for axis in "xy"]
    return (
        extract_arcs(documents)
        .selectExpr(*key_cols, *delta_exprs)
        .selectExpr(*key_cols, *position_exprs)
    )


def decode_rings(documents: DataFrame) -> DataFrame:
    """Return one row per ring with positions ``xs`` and ``ys``, ``state`` and polygon attributes.

    A ring concatenates its arcs, dropping the first position of every arc after the first, so only
    arcs are sorted, never vertices. Its state is ``broken``, with null positions, if it references
    a missing arc; ``closed`` if it has at least four vertices and ends at its start; and ``open``
    otherwise.
    """
    slice_exprs = [
        f"slice(if(backwards, reverse({column}), {column}), 1 + int(step > 0), size({column})) AS {column}"
        for column in ("xs", "ys")
    ]
    segment_sql = f"if(xs IS NULL, NULL, struct(step, {', '.join(slice_exprs)}))"
    state_sql = """CASE
        WHEN broken THEN 'broken'
        WHEN size(xs) < 4 THEN 'open'
        WHEN xs[0] = element_at(xs, -1) AND ys[0] = element_at(ys, -1) THEN 'closed'
        ELSE 'open'
    END AS state"""
    group_cols = [*RING_KEY, "municipio", "regiao_nome", "ring_count"]
    return (
        explode_arc_references(extract_polygons(documents))
        .join(decode_arcs(documents), ["doc_id", "arc"], "left")
        .groupBy(*group_cols)
        .agg(
            F.expr("bool_or(step IS NOT NULL AND xs IS NULL) AS broken"),
            F.expr("any_value(grid, true) AS grid"),
            F.expr(f"sort_array(collect_list({segment_sql})) AS parts"),
        )
        .withColumns(
            {
                column: F.expr(f"if(broken, NULL, flatten(parts.{column}))")
                for column in ("xs", "ys")
            }
        )
        .selectExpr(*group_cols, "grid", "xs", "ys", state_sql)
    )


def explode_vertices(rings: DataFrame) -> DataFrame:
    """Explode :func:`decode_rings` output into one row per vertex, with ``x`` and ``y``."""
    vertices = rings.selectExpr(
        *RING_KEY, "grid", "posexplode(arrays_zip(xs, ys)) AS (vertex_index, at)"
    )
    coordinate_exprs = [
        f"{decode_coordinate_sql(f'at.{axis}s', axis)} AS {axis}" for axis in "xy"
    ]
    return vertices.selectExpr(*RING_KEY, "vertex_index", *coordinate_exprs)


def extract_closed_ring_edges(rings: DataFrame) -> DataFrame:
    """Return one row per edge of the closed rings from :func:`decode_rings`.

    An edge runs from (``x1``, ``y1``) to (``x2``, ``y2``), and (``x0``, ``y0``) is the ring's first
    vertex. All are quantized grid positions.
    """
    endpoints_sql = ", ".join(
        f"slice({axis}s, {start}, size(xs) - 1)"
        for axis, start in EDGE_ENDPOINT_COLUMNS
    )
    ring_cols = [*RING_KEY, "municipio", "regiao_nome", "grid"]
    return (
        rings.filter("state = 'closed'")
        .selectExpr(*ring_cols, "xs", "ys", "get(xs, 0) AS x0", "get(ys, 0) AS y0")
        .selectExpr(
            *ring_cols,
            "x0",
            "y0",
            f"inline(arrays_zip({endpoints_sql})) AS ({', '.join(EDGE_ENDPOINT_COLUMNS)})",
        )
    )


def measure_rings(edges: DataFrame, *aggregations: Column) -> DataFrame:
    """Compute each closed ring's ``area``, ``signed_area`` and any extra edge ``aggregations``.

    The sign is positive if the decoded ring runs counter-clockwise. Areas are summed exactly on the
    map's integer grid before scaling.
    """
    twice_area_sql = "sum(CAST(x1 + x2 - 2 * x0 AS decimal(19, 0)) * (y2 - y1))"
    signed_area = F.expr(
        f"double({twice_area_sql}) / 2 * max(grid.scale_x * grid.scale_y) AS signed_area"
    )
    rings = edges.groupBy(*RING_KEY, "x0", "y0").agg(signed_area, *aggregations)
    return rings.withColumn("area", F.abs("signed_area"))


def enclosures(rings: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair each measured ring with every ``outer_ring`` of its polygon that contains its start."""
    start_points = rings.selectExpr(*RING_KEY, "double(x0) AS x", "double(y0) AS y")
    candidate_edges = edges.selectExpr(
        *POLYGON_KEY,
        "ring_index AS outer_ring",
        *(f"double({column}) AS {column}" for column in EDGE_ENDPOINT_COLUMNS),
    )
    return find_enclosing_rings(
        start_points, candidate_edges, POLYGON_KEY, ["outer_ring"]
    ).drop("x", "y")


def mark_holes(rings: DataFrame, enclosure_pairs: DataFrame) -> DataFrame:
    """Add ``is_hole``, which is true for rings with an odd number of :func:`enclosures`."""
    hole_flags = enclosure_pairs.groupBy(*RING_KEY).agg(
        F.expr("count(*) % 2 = 1 AS is_hole")
    )
    return rings.join(hole_flags, list(RING_KEY), "left").fillna({"is_hole": False})


def closed_rings(edges: DataFrame, *aggregations: Column) -> DataFrame:
    """Compute each closed ring's ``area``, ``is_hole`` flag and any extra edge ``aggregations``.

    Ring order and winding direction are ignored: a hole is a ring whose first vertex lies inside an
    odd number of the polygon's other rings. ``edges`` is scanned several times.
    """
    rings = measure_rings(edges, *aggregations)
    return mark_holes(rings, enclosures(rings, edges))


def get_ring_coordinates(rings: DataFrame) -> DataFrame:
    """Return ``coordinates`` as [x, y] pairs for each non-empty ring from :func:`decode_rings`."""
    pairs_sql = f"zip_with(xs, ys, (x, y) -> array({decode_coordinate_sql('x', 'x')}, {decode_coordinate_sql('y', 'y')}))"
    return rings.filter("size(xs) > 0").selectExpr(
        *RING_KEY, "state", f"{pairs_sql} AS coordinates"
    )


def find_shared_borders(documents: DataFrame) -> DataFrame:
    """Find region pairs whose polygons share arcs, with the shared arc count and total length.

    The self-join is keyed by arc, and an arc has two sides, so only adjacent regions are paired.
    """
    arc_key = ["doc_id", "arc"]
    arc_regions = (
        explode_arc_references(extract_polygons(documents))
        .select(*arc_key, "municipio", F.col("regiao_nome").alias("region_a"))
        .dropna()
        .distinct()
    )
    arc_lengths = extract_arcs(documents).selectExpr(
        *arc_key,
        """aggregate(
            slice(deltas, 2, size(deltas)), 0D,
            (total, delta) -> total + hypot(delta[0] * grid.scale_x, delta[1] * grid.scale_y)
        ) AS arc_length""",
    )
    return (
        arc_regions.join(
            arc_regions.withColumnRenamed("region_a", "region_b"),
            [*arc_key, "municipio"],
        )
        .filter("region_a < region_b")
        .join(arc_lengths, arc_key)
        .groupBy("doc_id", "region_a", "region_b", "municipio")
        .agg(
            F.count("*").alias("shared_arcs"),
            F.sum("arc_length").alias("border_length"),
        )
    )


def build_outlines(documents: DataFrame) -> DataFrame:
    """Return each polygon's ``vertex_count`` and ``outline``, an array of rings in drawing order.

    Each ring has a ``ring_index``, a ``role`` and ``coordinates`` as [x, y] pairs. The role is
    ``shell``, ``hole`` or ``open``. Larger rings come first, so a hole follows its enclosing shell.
    A polygon comes from a single source row, so its outline also fits in one row.
    """
    rings = materialize(decode_rings(documents))
    # A polygon's only ring cannot be a hole, so skip its area calculation and containment test.
    classified_rings = closed_rings(
        extract_closed_ring_edges(rings.filter("ring_count > 1"))
    )
    ring_sql = """struct(
        ring_index,
        CASE WHEN is_hole THEN 'hole' WHEN state = 'closed' THEN 'shell' ELSE 'open' END AS role,
        coordinates
    ) AS ring"""
    return (
        get_ring_coordinates(rings)
        .join(classified_rings, list(RING_KEY), "left")
        .groupBy(*POLYGON_KEY)
        .agg(
            F.expr("sum(size(coordinates)) AS vertex_count"),
            F.expr(
                f"sort_array(collect_list(struct(coalesce(-area, 1), {ring_sql}))).ring AS outline"
            ),
        )
    )


def attach_boundaries(report: DataFrame, polygons: DataFrame) -> DataFrame:
    """Left-join polygons to the report rows for their region, keeping unmatched polygons."""
    return polygons.join(report, ["municipio", "regiao_nome"], "left")
