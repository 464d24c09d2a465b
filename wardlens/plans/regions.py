"""Regional reports and dashboard aggregates built from the gazetteer and monthly capacity rows."""

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.defaults import DEFAULT_MONTH
from wardlens.functions.measures import per_10k, safe_divide, sum_columns
from wardlens.operators import reports
from wardlens.operators.facilities import (
    distinct_accreditations,
    aggregate_service_offers,
)
from wardlens.operators.facts import denormalize_capacity
from wardlens.operators.joins import lookup, with_group_totals
from wardlens.plans.study import Study
from wardlens.sources import star
from wardlens.sources.schemas import CARE_FLAGS
from wardlens.sources.scratch import materialize
from wardlens.sources.store import Store

CUBE_TABLE = "capacity_cube"
CUBE_DIMENSIONS = (
    "regiao_nome",
    "tipo_estabelecimento",
    "tipo_prestador",
    "atende_sus",
)

_REGION_KEY = ["municipio", "regiao_nome"]


def _get_capacity_rows(study: Study, warehouse: str | None) -> DataFrame:
    """Return the month's capacity rows from ``warehouse`` if given, otherwise from the sources."""
    if warehouse is None:
        return study.capacity
    fact = star.FACT_CAPACITY
    published = Store(study.spark, warehouse).latest()
    if study.month not in published.slices(fact.name):
        raise LookupError(f"{study.month} has not been loaded into {warehouse}")
    dimensions = {table: published.read(table.name) for table in fact.parents.values()}
    capacity_df = denormalize_capacity(
        published.read(fact.name, [study.month]), dimensions
    )
    return study.in_scope(capacity_df, "municipio")


def region_profile(
    spark: SparkSession,
    source: str,
    municipality: str | None = None,
    weighted: bool = False,
) -> DataFrame:
    """Return a sorted report of each region's area, population, mean income and purchasing power.

    Income is the simple mean across neighbourhoods. Set ``weighted`` to weight it by population.
    """
    study = Study(spark, source, municipality=municipality)
    return reports.region_profile(study.neighbourhoods, weighted)


def region_provider_profile(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    month: str = DEFAULT_MONTH,
    municipality: str | None = None,
    once_per_locality: bool = False,
) -> DataFrame:
    """Profile the neighbourhoods served by each provider type in each region.

    A neighbourhood is counted once per capacity row, unless ``once_per_locality`` is set.
    Capacity rows are read from ``warehouse`` if given, otherwise derived from the sources.
    """
    capacity_df = _get_capacity_rows(
        Study(spark, source, month, municipality), warehouse
    )
    return reports.region_provider_profile(capacity_df, once_per_locality)


def region_provider_counts(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    month: str = DEFAULT_MONTH,
    municipality: str | None = None,
) -> DataFrame:
    """Return a sorted report of capacity row counts by region and provider type.

    Capacity rows are read from ``warehouse`` if given, otherwise derived from the sources.
    """
    capacity_df = _get_capacity_rows(
        Study(spark, source, month, municipality), warehouse
    )
    return reports.region_provider_counts(capacity_df)


def weighted_region_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Profile each region, counting each neighbourhood once and weighting income by population.

    The row with a null provider type covers the whole region; the others cover the neighbourhoods
    in which that provider type is present.
    """
    study = Study(spark, source)
    group_cols = [*_REGION_KEY, "tipo_prestador"]
    measure_cols = [
        "neighbourhoods",
        "area_ha",
        "populacao",
        "poder_aquisitivo",
        "renda_media",
    ]
    return (
        reports.served_localities(study.capacity, group_cols)
        .unionByName(study.neighbourhoods, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("neighbourhoods"),
            *reports.profile_measures(weighted=True),
        )
        .select(*group_cols, *measure_cols)
    )


def capacity_cube(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """Publish a cube of municipal totals by region, facility type, provider type and SUS flag.

    A null in one of those four columns means "all". Distinct facility counts are exact. Nearly all
    facilities fall in a single cell at the finest grain, so their counts are additive; only the
    rest need a distinct count by facility code across the sixteen grouping sets.
    """
    grouping_sets = [
        ["municipio", *dimension_cols]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dimension_cols in itertools.combinations(CUBE_DIMENSIONS, size)
    ]
    grain_cols = ["municipio", *CUBE_DIMENSIONS]
    measure_cols = ("capacity_rows", "leitos", "leitos_sus")
    is_single_cell = F.count("*").over(Window.partitionBy("codigo_unidade")) == 1
    cube_df = (
        Study(spark, source, month)
        .capacity.groupBy("codigo_unidade", *grain_cols)
        .agg(F.count("*").alias("capacity_rows"), *sum_columns("leitos", "leitos_sus"))
        .withColumn("is_single", is_single_cell)
        .groupBy(*grain_cols, F.expr("if(is_single, NULL, codigo_unidade) AS shared"))
        .agg(F.count_if("is_single").alias("singles"), *sum_columns(*measure_cols))
        .groupingSets(grouping_sets, *grain_cols)
        .agg(
            *sum_columns(*measure_cols),
            (F.sum("singles") + F.count_distinct("shared")).alias("facilities"),
        )
        .select(*grain_cols, "capacity_rows", "facilities", "leitos", "leitos_sus")
    )
    return Store(spark, output).publish(CUBE_TABLE, cube_df)


def _get_details_by_region(
    study: Study, details_df: DataFrame, code_col: str, catalogue: star.Table
) -> DataFrame:
    """Join detail rows to each region of their facility, keeping only codes in ``catalogue``.

    Facilities without capacity rows are dropped. The result matches the distinct rows of a detail
    fact, but avoids the join fan-out caused by duplicates.
    """
    facility_regions_df = study.capacity.groupBy(
        F.col("codigo_unidade").alias("co_unidade"), *_REGION_KEY
    ).agg(F.bool_or("atende_sus").alias("atende_sus"))
    codes_df = (
        study.dimension(catalogue)
        .members.select(F.lower("codigo").alias(code_col))
        .distinct()
    )
    return lookup(
        lookup(details_df, facility_regions_df, ["co_unidade"], "inner"),
        codes_df,
        [code_col],
        "inner",
    )


def region_service_availability(spark: SparkSession, source: str) -> DataFrame:
    """Count each service's providers in each region, by care type and per 10,000 residents."""
    study = Study(spark, source)
    provider_counts_df = (
        _get_details_by_region(
            study,
            aggregate_service_offers(study.services),
            "co_servico",
            star.DIM_SERVICES,
        )
        .groupBy(*_REGION_KEY, "co_servico")
        .agg(
            F.count("*").alias("facilities"),
            *(F.count_if(flag).alias(flag) for flag in CARE_FLAGS),
        )
    )
    return lookup(provider_counts_df, study.region_populations, _REGION_KEY).select(
        *provider_counts_df.columns, per_10k("facilities").alias("facilities_per_10k")
    )


def region_accreditation_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count facilities by region and accreditation, with their share of the municipal total.

    A facility with versions in two regions is counted in both, so shares may sum to more than 1.
    """
    study = Study(spark, source)
    accreditations_df = distinct_accreditations(study.accreditations)
    accredited_df = with_group_totals(
        materialize(
            _get_details_by_region(
                study, accreditations_df, "co_habilitacao", star.DIM_ACCREDITATIONS
            )
        ),
        ["municipio", "co_habilitacao"],
        F.count_distinct("co_unidade").alias("in_municipality"),
    )
    return accredited_df.groupBy(*_REGION_KEY, "co_habilitacao").agg(
        F.count("*").alias("facilities"),
        F.count_if("atende_sus").alias("sus_facilities"),
        safe_divide(F.count("*"), F.max("in_municipality")).alias("municipal_share"),
    )
