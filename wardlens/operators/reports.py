"""Regional reports over localities and over capacity rows enriched with locality columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.measures import exact_mean, safe_divide
from wardlens.operators.relational import sort_report

REGION = ("municipio", "regiao_nome", "regiao_descricao")
REGION_AND_PROVIDER = (*REGION, "tipo_prestador")

_LOCALITY_COLUMNS = (
    "bairro_cod_correios",
    "bairro_area_ha",
    "bairro_populacao",
    "bairro_renda_media",
)


def profile_measures(weighted: bool = False) -> list[Column]:
    """Return aggregate expressions for area, population, mean income and purchasing power.

    By default, income is the unweighted mean over the rows, and purchasing power is population
    times that mean. With ``weighted``, income is weighted by population, so that a small, wealthy
    neighbourhood cannot inflate its region's figures.
    """
    population = F.col("bairro_populacao")
    income = F.col("bairro_renda_media")
    if weighted:
        purchasing_power = F.sum(population * income).cast("double")
        mean_income = safe_divide(
            purchasing_power, F.sum(F.when(income.isNotNull(), population))
        )
    else:
        mean_income = exact_mean(income)
        purchasing_power = F.sum(population) * mean_income
    return [
        F.sum("bairro_area_ha").alias("area_ha"),
        F.sum(population).alias("populacao"),
        mean_income.alias("renda_media"),
        purchasing_power.alias("poder_aquisitivo"),
    ]


def served_localities(capacity: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count the capacity rows per group and locality."""
    return capacity.groupBy(*group_keys, *_LOCALITY_COLUMNS).agg(
        F.count("*").alias("capacity_rows")
    )


def region_profile(localities: DataFrame, weighted: bool = False) -> DataFrame:
    """Compute the :func:`profile_measures` for each region."""
    return sort_report(
        localities.groupBy(*REGION).agg(*profile_measures(weighted)), REGION
    )


def region_provider_profile(
    capacity: DataFrame, once_per_locality: bool = False
) -> DataFrame:
    """Compute the :func:`profile_measures` and capacity row count per region and provider type.

    A locality is counted once per capacity row, unless ``once_per_locality`` is set.
    """
    if once_per_locality:
        df = served_localities(capacity, REGION_AND_PROVIDER)
    else:
        df = capacity.withColumn("capacity_rows", F.lit(1))
    report = df.groupBy(*REGION_AND_PROVIDER).agg(
        *profile_measures(), F.sum("capacity_rows").alias("capacity_rows")
    )
    return sort_report(report, REGION_AND_PROVIDER)


def region_provider_counts(capacity: DataFrame) -> DataFrame:
    """Count the capacity rows per region and provider type, omitting combinations with none."""
    report = capacity.groupBy(*REGION_AND_PROVIDER).agg(
        F.count("*").alias("capacity_rows")
    )
    return sort_report(report, REGION_AND_PROVIDER)
