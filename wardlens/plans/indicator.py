"""Composite indicator of health care availability and accessibility per region.

Each component is scored against a fixed planning target rather than against other regions, so a
region's score changes only when its own inputs do, and scores are comparable across months.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.defaults import DEFAULT_MONTH
from wardlens.functions.measures import per_10k, safe_divide, zero_if_null
from wardlens.operators.facilities import (
    distinct_accreditations,
    distinct_public_offers,
)
from wardlens.operators.joins import lookup
from wardlens.operators.nearest import nearest
from wardlens.operators.proximity import LOCATION_COLUMNS, aggregate_by_location
from wardlens.operators.reach import compute_catchment_access
from wardlens.operators.relational import union_all
from wardlens.plans.study import Study
from wardlens.sources.scratch import materialize

_REGION_KEY = ["municipio", "regiao_nome"]


@dataclass(frozen=True)
class PlanningTargets:
    """Planning assumptions for the indicator. The defaults are a starting point, not a standard."""

    # Supply levels that earn a full score; rates are per 10,000 SUS-dependent residents.
    sus_facilities_per_10k: float = 5.0
    sus_beds_per_10k: float = 25.0
    sus_services: int = 30
    accreditations: int = 10
    # Distances at which the proximity score decays to 0.5.
    half_score_km_to_facility: float = 1.0
    half_score_km_to_beds: float = 5.0
    # Radius of the catchment area that shares a hospital's beds.
    catchment_km: float = 10.0
    # The mean income, in minimum wages, at which half of the residents depend on SUS.
    half_dependence_income: float = 5.0


def health_access_indicator(
    spark: SparkSession,
    source: str,
    month: str = DEFAULT_MONTH,
    goals: PlanningTargets = PlanningTargets(),
) -> DataFrame:
    """Score each region from 0 to 100 on health care access for its SUS-dependent residents.

    Demand is population weighted by SUS dependence, which decreases with income; where income is
    unknown, all residents count. ``availability`` is the mean attainment of the targets for SUS
    facilities, SUS beds in the catchment, services and accreditations. ``accessibility`` is the
    dependent residents' mean proximity score for SUS facilities and SUS beds. The ``indicator`` is
    their geometric mean, so high availability cannot compensate for zero accessibility. It is null
    for a region with no residents or no neighbourhood coordinates.
    """
    study = Study(spark, source, month)
    facilities = materialize(
        study.current.select(
            "co_unidade", *_REGION_KEY, *LOCATION_COLUMNS, "atende_sus", "leitos_sus"
        )
    )
    regions = (
        _compute_regional_demand(study.neighbourhoods, facilities, goals)
        .join(_compute_regional_supply(study, facilities), _REGION_KEY, "left")
        .fillna(0, ["sus_facilities", "sus_services", "accreditations"])
        .withColumn(
            "sus_facilities_per_10k", per_10k("sus_facilities", "sus_dependents")
        )
    )
    supply_columns = (
        "sus_facilities_per_10k",
        "sus_beds_per_10k",
        "sus_services",
        "accreditations",
    )
    target_ratios = [
        F.col(column) / getattr(goals, column) for column in supply_columns
    ]
    availability = sum(
        F.when(ratio > 1, 1.0).otherwise(ratio) for ratio in target_ratios
    ) / len(target_ratios)
    return regions.select(
        *_REGION_KEY,
        "populacao",
        "sus_dependents",
        *supply_columns,
        "km_to_facility",
        "km_to_beds",
        availability.alias("availability"),
        "accessibility",
        (100 * F.sqrt(availability * F.col("accessibility"))).alias("indicator"),
    )


def _compute_regional_supply(study: Study, facilities: DataFrame) -> DataFrame:
    """Count SUS facilities, distinct SUS services and distinct accreditations per region."""
    facilities_with_region = facilities.filter("regiao_nome IS NOT NULL")
    codes = distinct_public_offers(study.services).unionByName(
        distinct_accreditations(study.accreditations), allowMissingColumns=True
    )
    code_counts = (
        lookup(codes, facilities_with_region, ["co_unidade"], "inner")
        .select(*_REGION_KEY, "co_servico", "co_habilitacao")
        .distinct()
        .groupBy(*_REGION_KEY)
        .agg(
            F.count("co_servico").alias("sus_services"),
            F.count("co_habilitacao").alias("accreditations"),
        )
    )
    facility_counts = facilities_with_region.groupBy(*_REGION_KEY).agg(
        F.count_if("atende_sus").alias("sus_facilities")
    )
    return facility_counts.join(code_counts, _REGION_KEY, "left")


def _compute_nearest_distances(
    neighbourhoods: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return each neighbourhood location's distance to the nearest SUS facility and SUS beds."""
    filters = {"km_to_facility": "atende_sus", "km_to_beds": "leitos_sus > 0"}
    tagged_facilities = union_all(
        facilities.filter(filters[k]).withColumn("kind", F.lit(k)) for k in filters
    )
    targets = aggregate_by_location(tagged_facilities, keys=["kind"])
    origins = aggregate_by_location(neighbourhoods).withColumn(
        "kind", F.explode(F.lit(list(filters)))
    )
    matches = nearest(origins, targets.withColumn("target", F.lit(0)), within=["kind"])
    return matches.groupBy(*LOCATION_COLUMNS).agg(
        *(
            F.min(F.when(F.col("kind") == kind, F.col("distance_km"))).alias(kind)
            for kind in filters
        )
    )


def _compute_regional_demand(
    neighbourhoods: DataFrame, facilities: DataFrame, goals: PlanningTargets
) -> DataFrame:
    """Return each region's population and its access metrics, weighted by SUS dependents."""
    bed_access = compute_catchment_access(
        neighbourhoods, facilities, goals.catchment_km
    )
    neighbourhood_access = lookup(
        lookup(
            neighbourhoods,
            _compute_nearest_distances(neighbourhoods, facilities),
            LOCATION_COLUMNS,
        ),
        bed_access,
        LOCATION_COLUMNS,
    )

    residents = F.greatest("bairro_populacao", F.lit(0))
    income_ratio = zero_if_null("bairro_renda_media") / goals.half_dependence_income
    dependents = residents / (1 + income_ratio * income_ratio)

    def weighted_mean(value: Column) -> Column:
        weight = F.when(F.isnotnull("latitude") & value.isNotNull(), dependents)
        return safe_divide(F.sum(weight * value), F.sum(weight))

    def proximity_score(distance_column: str, half_score_km: float) -> Column:
        return zero_if_null(F.pow(0.5, F.col(distance_column) / half_score_km))

    facility_score = proximity_score("km_to_facility", goals.half_score_km_to_facility)
    beds_score = proximity_score("km_to_beds", goals.half_score_km_to_beds)
    # The catchment rate is per resident; rescale it because only SUS dependents use the beds.
    beds_per_dependent = safe_divide(
        zero_if_null("access_per_10k") * residents, dependents
    )
    return neighbourhood_access.groupBy(*_REGION_KEY).agg(
        F.sum(residents).alias("populacao"),
        F.sum(dependents).alias("sus_dependents"),
        weighted_mean(beds_per_dependent).alias("sus_beds_per_10k"),
        weighted_mean(F.col("km_to_facility")).alias("km_to_facility"),
        weighted_mean(F.col("km_to_beds")).alias("km_to_beds"),
        weighted_mean((facility_score + beds_score) / 2).alias("accessibility"),
    )
