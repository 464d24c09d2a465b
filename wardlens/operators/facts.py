"""Builds the capacity fact and its two detail facts.

The facts preserve the row multiplicity of a plain join over the sources: two identical registry
rows double a facility's beds and its detail rows. Duplicates are aggregated to counts before any
join and multiplied back in afterwards, so they are never shuffled individually.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wardlens.functions.codes import extract_municipality_code
from wardlens.functions.keys import surrogate_key
from wardlens.functions.measures import sum_columns
from wardlens.operators.beds import join_period_left
from wardlens.operators.dimensions import FACILITY_SOURCES, with_period_columns
from wardlens.operators.joins import join_case_insensitive, lookup, lookup_dimensions
from wardlens.operators.relational import (
    decode_flags,
    repeat_rows,
    get_shuffle_partitions,
    spread,
)
from wardlens.sources import star
from wardlens.sources.schemas import CARE_FLAGS
from wardlens.sources.scratch import materialize, materialize_bucketed

VERSIONS_PER_SALT = 50
# A capacity row's details stay co-located, except for those with more copies than this.
MAX_LOCAL_COPIES = 100

# Dimensions the capacity fact joins to for its foreign keys. The period key is computed instead.
MATCHED_DIMENSIONS = (star.DIM_LOCALITIES, star.DIM_FACILITIES, *star.TYPE_DIMENSIONS)

DimensionFrames = Mapping[star.Table, DataFrame]

_TYPE_COLUMNS = {
    "tipo_estabelecimento": star.DIM_FACILITY_TYPES,
    "tipo_prestador": star.DIM_PROVIDER_TYPES,
}
_GROUP_COLUMNS = ("co_unidade", "bairro_nome", *_TYPE_COLUMNS, "atende_sus")
_PARENT_KEY = "id_estabelecimento_capacidade"


def fact_capacity(
    registry: DataFrame,
    beds: DataFrame,
    dimensions: DimensionFrames,
    months: Sequence[str],
) -> DataFrame:
    """Build one row per month, locality, facility version, both types and raw SUS flag.

    Registry rows with no matching locality, version or type are dropped. Facilities without bed
    rows are kept, with null bed counts.
    """
    rows = _join_localities(
        _group_registry(registry).count(), dimensions[star.DIM_LOCALITIES]
    )
    for column, table in _TYPE_COLUMNS.items():
        members = dimensions[table].withColumnRenamed("id", f"id_{column}")
        rows = join_case_insensitive(rows, members, column, "nome").drop("nome")
    join_versions = partial(
        _join_facility_versions, facilities=dimensions[star.DIM_FACILITIES]
    )
    rows = join_period_left(rows, beds, months, join_versions)
    key = surrogate_key(
        star.FACT_CAPACITY.name, *star.FACT_CAPACITY.parents, "atende_sus"
    )
    return _finalize_capacity_rows(with_period_columns(rows, months), key)


def summarise_registry(registry: DataFrame) -> DataFrame:
    """Aggregate the cleaned registry for reporting in a single scan.

    Returns one row per capacity fact group, with its ``count`` of registry rows, the minimum
    spelling of each type, and its facility's total ``versions`` and ``registry_rows``.
    """
    violation_expr = star.DIM_FACILITIES.constraints.on_source(
        FACILITY_SOURCES
    ).breach()
    facility_window = Window.partitionBy("co_unidade")
    return (
        _group_registry(registry.groupBy(*registry.columns).count())
        .agg(
            *sum_columns("count"),
            F.count_if(F.expr(violation_expr).isNull()).alias("versions"),
            *(F.min(column).alias(f"least_{column}") for column in _TYPE_COLUMNS),
        )
        .withColumns(
            {
                "versions": F.sum("versions").over(facility_window),
                "registry_rows": F.sum("count").over(facility_window),
            }
        )
    )


def build_report_capacity(
    summary: DataFrame, beds: DataFrame, localities: DataFrame, month: str
) -> DataFrame:
    """Build denormalized :func:`fact_capacity` rows from :func:`summarise_registry` output.

    The rows have locality columns and both type names instead of foreign keys, so reports need no
    facility dimension. ``id`` is unique but is not a UUID.
    """
    rows = _join_localities(summary, localities)
    for column in _TYPE_COLUMNS:
        type_names = summary.groupBy(column).agg(F.min(f"least_{column}").alias("nome"))
        rows = lookup(rows.filter(F.col(column) != ""), type_names, [column], "inner")
        rows = rows.drop(column).withColumnRenamed("nome", column)
    bed_totals = (
        beds.filter(F.col("competencia") == month)
        .groupBy("co_unidade")
        .agg(F.sum("qt_exist").alias("leitos"), F.sum("qt_sus").alias("leitos_sus"))
    )
    repeated = repeat_rows(
        rows.join(bed_totals, "co_unidade", "left"), "versions", *_GROUP_COLUMNS[:2]
    )
    return _finalize_capacity_rows(
        repeated, F.struct("bairro_cod_correios", *_GROUP_COLUMNS, "copy")
    )


def _group_registry(registry: DataFrame) -> GroupedData:
    """Group the registry by facility code, neighbourhood, lower-cased types and raw SUS flag."""
    type_cols = (F.lower(column).alias(column) for column in _TYPE_COLUMNS)
    neighbourhood_name = F.col("no_bairro").alias("bairro_nome")
    return registry.groupBy("co_unidade", neighbourhood_name, *type_cols, "atende_sus")


def _join_localities(groups: DataFrame, localities: DataFrame) -> DataFrame:
    renames = {"id": "id_localidade", "municipio_cod_correios": "municipio"}
    return groups.withColumn("municipio", extract_municipality_code()).join(
        localities.withColumnsRenamed(renames), ["municipio", "bairro_nome"]
    )


def _finalize_capacity_rows(rows: DataFrame, key: Column) -> DataFrame:
    """Add the key, multiply beds by the group's registry row count and decode the SUS flag."""
    scaled_beds = {
        column: F.expr(f"{column} * count") for column in ("leitos", "leitos_sus")
    }
    keyed = rows.withColumns({"id": key, **scaled_beds}).withColumnRenamed(
        "co_unidade", "codigo_unidade"
    )
    return decode_flags(keyed, ["atende_sus"]).withColumnRenamed("count", "repeticoes")


def _join_facility_versions(rows: DataFrame, facilities: DataFrame) -> DataFrame:
    """Join each row to every version of its facility, salting skewed keys.

    A code with many versions also has many rows, so the join output is far larger than the input
    sizes Spark uses to detect skew. Each version is therefore assigned a salt (``lane``), and the
    rows are replicated for every salt value.
    """
    versions = facilities.selectExpr(
        "id AS id_estabelecimento", "codigo_unidade AS co_unidade"
    )
    num_salts = F.ceil(F.count("*") / VERSIONS_PER_SALT).alias("lanes")
    # Materialize so the planner sees that this table is small and joins it without a shuffle.
    skewed_keys = materialize(
        versions.groupBy("co_unidade").agg(num_salts).filter("lanes > 1")
    )
    salted_versions, replicated_rows = (
        lookup(side, skewed_keys, ["co_unidade"])
        .withColumn("lane", F.expr(salt_expr))
        .drop("lanes")
        for side, salt_expr in (
            (versions, "1 + pmod(xxhash64(id_estabelecimento), coalesce(lanes, 1))"),
            (rows, "explode(sequence(1L, coalesce(lanes, 1)))"),
        )
    )
    return (
        spread(replicated_rows, "co_unidade", "lane")
        .join(salted_versions, ["co_unidade", "lane"])
        .drop("lane")
    )


def denormalize_capacity(fact: DataFrame, dimensions: DimensionFrames) -> DataFrame:
    """Join stored capacity rows to the period, locality, facility and both type dimensions."""
    return lookup_dimensions(
        fact,
        {
            "id_estabelecimento": dimensions[star.DIM_FACILITIES].select(
                "id", "codigo_unidade", "nome_fantasia"
            ),
            "id_localidade": dimensions[star.DIM_LOCALITIES].withColumnRenamed(
                "municipio_cod_correios", "municipio"
            ),
            "id_tempo": dimensions[star.DIM_PERIODS],
            **{
                f"id_{column}": dimensions[table].withColumnRenamed("nome", column)
                for column, table in _TYPE_COLUMNS.items()
            },
        },
    )


class BucketedParents(NamedTuple):
    """Capacity ``rows`` bucketed by facility and salt, with skewed keys' salt counts in ``crowded``.

    Both detail facts join to these buckets without shuffling them. A bucket cannot be split later,
    so facilities with many registry rows are salted (``lane``) before bucketing.
    """

    rows: DataFrame
    crowded: DataFrame


def bucket_parents(capacity: DataFrame) -> BucketedParents:
    """Salt and bucket capacity rows, which must have ``codigo_unidade`` and ``registry_rows``."""
    num_salts = f"ceil(registry_rows / {VERSIONS_PER_SALT})"
    salted = capacity.withColumn("lane", F.expr(f"1 + pmod(xxhash64(id), {num_salts})"))
    rows = materialize_bucketed(salted, "codigo_unidade", "lane")
    skewed_keys = rows.filter(f"registry_rows > {VERSIONS_PER_SALT}").selectExpr(
        "codigo_unidade AS co_unidade", f"{num_salts} AS lanes"
    )
    return BucketedParents(rows, materialize(skewed_keys.distinct()))


def bucket_stored_parents(
    capacity: DataFrame, facilities: DataFrame, registry: DataFrame
) -> BucketedParents:
    """Apply :func:`bucket_parents` to stored capacity rows, keeping their ``id_localidade``."""
    with_code = lookup_dimensions(capacity, {"id_estabelecimento": facilities})
    registry_counts = (
        registry.groupBy("co_unidade").count().toDF("codigo_unidade", "registry_rows")
    )
    rows = with_code.select("id", "id_localidade", "codigo_unidade")
    return bucket_parents(lookup(rows, registry_counts, ["codigo_unidade"], "inner"))


def attach_parent_fact(details: DataFrame, parents: BucketedParents) -> DataFrame:
    """Join each distinct detail row to its facility's capacity rows.

    ``copies`` is the number of times a join of the raw rows would have produced the pair.
    """
    parent_rows = parents.rows.selectExpr(
        "codigo_unidade AS co_unidade", "lane", f"id AS {_PARENT_KEY}", "registry_rows"
    )
    detail_counts = details.groupBy(*details.columns).agg(F.count("*").alias("copies"))
    return (
        lookup(detail_counts, parents.crowded, ["co_unidade"])
        .withColumn("lane", F.expr("explode(sequence(1L, coalesce(lanes, 1)))"))
        .repartition(get_shuffle_partitions(details), "co_unidade", "lane")
        .join(parent_rows, ["co_unidade", "lane"])
        .selectExpr(*details.columns, _PARENT_KEY, "copies * registry_rows AS copies")
    )


def with_detail_counts(capacity: DataFrame, details: DimensionFrames) -> DataFrame:
    """Add the number of rows in each detail fact that reference each capacity row."""
    for name, table in star.DETAIL_COUNTS.items():
        counts = details[table].groupBy(_PARENT_KEY).count().toDF("id", name)
        capacity = capacity.join(counts, "id", "left").fillna(0, [name])
    return capacity


def _link_details(
    table: star.Table, details: DataFrame, parents: BucketedParents, members: DataFrame
) -> DataFrame:
    """Join details, which must have a lower-cased ``code``, to capacity rows and dimension members."""
    (member_key,) = set(table.parents) - {_PARENT_KEY}
    members = members.selectExpr(f"id AS {member_key}", "codigo")
    links = join_case_insensitive(
        attach_parent_fact(details, parents), members, "code", "codigo"
    )
    return links.select("co_unidade", *table.fields, "copies")


def service_links(
    services: DataFrame, parents: BucketedParents, members: DataFrame
) -> DataFrame:
    """Return the distinct services fact rows, each with its facility and number of ``copies``."""
    details = services.selectExpr(
        "co_unidade",
        "lower(co_servico) AS code",
        "ds_servico_especializado",
        *CARE_FLAGS,
    )
    return _link_details(
        star.FACT_SERVICES, decode_flags(details, CARE_FLAGS), parents, members
    )


def accreditation_links(
    held: DataFrame, parents: BucketedParents, members: DataFrame
) -> DataFrame:
    """Return the distinct accreditations fact rows, like :func:`service_links`."""
    details = held.selectExpr("co_unidade", "lower(co_habilitacao) AS code")
    return _link_details(star.FACT_ACCREDITATIONS, details, parents, members)


def build_detail_fact(
    table: star.Table, links: DataFrame, dedupe: bool = False
) -> DataFrame:
    """Build a keyed detail fact with ``copies`` rows per link, or one if ``dedupe`` is set.

    Links arrive grouped by facility and are exploded within their partitions. Only those with more
    than ``MAX_LOCAL_COPIES`` copies are shuffled.
    """
    if dedupe:
        rows = links.withColumn("copy", F.lit(1))
    else:
        is_frequent = F.col("copies") > MAX_LOCAL_COPIES
        local_rows = links.filter(~is_frequent).selectExpr(
            "*", "explode(sequence(1L, copies)) copy"
        )
        shuffled_rows = repeat_rows(links.filter(is_frequent), "copies", *table.fields)
        rows = shuffled_rows.unionByName(local_rows.drop("copies"))
    return table.conform(
        rows.withColumn("id", surrogate_key(table.name, *table.fields, "copy"))
    )


def fact_services(
    services: DataFrame,
    parents: BucketedParents,
    members: DataFrame,
    dedupe: bool = False,
) -> DataFrame:
    """Link capacity rows to their facility's services; ``dedupe`` drops duplicate rows."""
    return build_detail_fact(
        star.FACT_SERVICES, service_links(services, parents, members), dedupe
    )


def fact_accreditations(
    held: DataFrame, parents: BucketedParents, members: DataFrame, dedupe: bool = False
) -> DataFrame:
    """Link capacity rows to their facility's accreditations; ``dedupe`` drops duplicate rows."""
    links = accreditation_links(held, parents, members)
    return build_detail_fact(star.FACT_ACCREDITATIONS, links, dedupe)
