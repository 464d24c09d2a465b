"""Indicators of residents' geographic access to care. Distances are great-circle.

If ``points`` is set to the output directory of ``geocode_facilities``, jobs use those coordinates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.defaults import DEFAULT_MONTH
from wardlens.functions.codes import extract_municipality_code
from wardlens.functions.measures import safe_divide, sum_columns
from wardlens.functions.sphere import haversine, haversine_to_km, z_order
from wardlens.operators import closures, reach, topology
from wardlens.operators.auction import assign_residents
from wardlens.operators.facilities import (
    SUPPLY,
    distinct_public_offers,
    supply_measures,
)
from wardlens.operators.graphs import hops_to_nearest_source
from wardlens.operators.joins import lookup
from wardlens.operators.nearest import nearest
from wardlens.operators.proximity import (
    LOCATION_COLUMNS,
    aggregate_by_location,
    cluster_by_distance,
    join_within_distance,
    sum_within_distance,
    with_point,
)
from wardlens.plans.study import Study
from wardlens.sources.scratch import materialize

_NEIGHBOURHOOD_KEY = ("bairro_cod_correios", "municipio")


def nearest_sus_beds(
    spark: SparkSession,
    source: str,
    month: str = DEFAULT_MONTH,
    points: str | None = None,
) -> DataFrame:
    """Find each neighbourhood's nearest facility with SUS beds, in any municipality at any range."""
    study = Study(spark, source, month, points=points)
    neighbourhoods = with_point(study.neighbourhoods).select(
        *_NEIGHBOURHOOD_KEY, "point"
    )
    lowest_code_facility = F.expr("min(struct(co_unidade, leitos_sus)) AS target")
    hospitals = aggregate_by_location(study.hospitals, lowest_code_facility)
    return neighbourhoods.join(
        nearest(neighbourhoods, hospitals), list(_NEIGHBOURHOOD_KEY), "left"
    ).select(
        *_NEIGHBOURHOOD_KEY,
        "target.co_unidade",
        "distance_km",
        "target.leitos_sus",
        (extract_municipality_code("target.co_unidade") == F.col("municipio")).alias(
            "same_municipality"
        ),
    )


def nearest_service_provider(
    spark: SparkSession, source: str, points: str | None = None
) -> DataFrame:
    """For each neighbourhood and service, find the nearest SUS provider in the municipality."""
    study = Study(spark, source, points=points)
    providers = lookup(
        distinct_public_offers(study.services), study.latest, ["co_unidade"], "inner"
    )
    nearest_providers = nearest(
        with_point(study.neighbourhoods).select(*_NEIGHBOURHOOD_KEY, "point"),
        aggregate_by_location(
            providers,
            F.min("co_unidade").alias("target"),
            keys=["municipio", "co_servico"],
        ),
        within=["municipio"],
        each=["co_servico"],
    )
    return nearest_providers.selectExpr(
        "bairro_cod_correios",
        "co_servico",
        "municipio",
        "target AS co_unidade",
        "distance_km",
    )


def facilities_within_reach(
    spark: SparkSession,
    source: str,
    month: str = DEFAULT_MONTH,
    distance_km: float = 2.0,
    points: str | None = None,
) -> DataFrame:
    """Count facilities, facility types and beds within ``distance_km`` of each neighbourhood."""
    study = Study(spark, source, month, points=points)
    type_key = ["tipo_estabelecimento"]
    supply = materialize(
        aggregate_by_location(study.latest, *supply_measures(), keys=type_key)
    )
    nearby_supply = (
        sum_within_distance(
            aggregate_by_location(study.neighbourhoods),
            supply,
            distance_km,
            SUPPLY,
            each=type_key,
        )
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            *sum_columns(*SUPPLY),
            F.count_distinct("tipo_estabelecimento").alias("facility_types"),
        )
    )
    count_cols = [
        "facilities",
        "sus_facilities",
        "facility_types",
        "leitos",
        "leitos_sus",
    ]
    neighbourhood_supply = reach.join_to_neighbourhoods(
        study.neighbourhoods, nearby_supply
    )
    return neighbourhood_supply.select(*_NEIGHBOURHOOD_KEY, *count_cols).fillna(
        0, count_cols
    )


def catchment_bed_access(
    spark: SparkSession,
    source: str,
    month: str = DEFAULT_MONTH,
    distance_km: float = 10.0,
    points: str | None = None,
) -> DataFrame:
    """Score each neighbourhood's SUS bed access, sharing beds across each hospital's catchment."""
    study = Study(spark, source, month, points=points)
    inhabited = study.neighbourhoods.filter("bairro_populacao > 0")
    access = reach.compute_catchment_access(inhabited, study.hospitals, distance_km)
    score_cols = ["hospitals", "access_per_10k"]
    neighbourhood_scores = reach.join_to_neighbourhoods(inhabited, access)
    return neighbourhood_scores.select(*_NEIGHBOURHOOD_KEY, *score_cols).fillna(
        0, score_cols
    )


def assign_referral_areas(
    spark: SparkSession,
    source: str,
    month: str = DEFAULT_MONTH,
    distance_km: float = 10.0,
    residents_per_bed: int = 400,
    unserved_km: float = 20.0,
    tolerance: float = 0.05,
    points: str | None = None,
) -> DataFrame:
    """Assign residents to SUS hospitals within ``distance_km``, subject to hospital capacity.

    Total travel distance, with a penalty of ``unserved_km`` per unassigned resident, is at most
    ``tolerance`` above the optimum. A neighbourhood's unserved residents get a row with a null
    hospital, which occurs only when no hospital in its range has spare capacity.
    """
    study = Study(spark, source, month, points=points)
    neighbourhoods = with_point(
        study.neighbourhoods.filter("bairro_populacao > 0")
    ).selectExpr(
        "bairro_cod_correios AS home",
        "municipio",
        "bigint(bairro_populacao) AS residents",
        "point",
    )
    capacity_sql = f"leitos_sus * {residents_per_bed} AS room"
    hospitals = with_point(study.hospitals).selectExpr(
        "co_unidade AS hospital", capacity_sql, "point AS site", "point"
    )
    candidate_pairs = join_within_distance(
        neighbourhoods, hospitals.filter("room > 0"), distance_km
    ).selectExpr(
        *("home", "residents", "hospital", "room"),
        f"{haversine_to_km(haversine('point', 'site'))} AS km",
        f"{z_order('site')} AS curve",
    )
    assignments = assign_residents(candidate_pairs, unserved_km, tolerance)
    unserved = neighbourhoods.join(
        assignments.groupBy("home").agg(*sum_columns("taken")), "home", "left"
    ).selectExpr("home", "residents - coalesce(taken, 0) AS taken")
    return (
        assignments.unionByName(unserved.filter("taken > 0"), allowMissingColumns=True)
        .join(neighbourhoods, "home")
        .select("home", "hospital", "municipio", "taken", "km")
        .toDF(
            "bairro_cod_correios", "co_unidade", "municipio", "residents", "distance_km"
        )
    )


def hospital_closure_impact(
    spark: SparkSession,
    source: str,
    month: str = DEFAULT_MONTH,
    distance_km: float = 10.0,
    points: str | None = None,
) -> DataFrame:
    """Estimate the impact on residents of closing each SUS hospital individually.

    ``neighbourhoods`` and ``residents`` count the inhabited neighbourhoods, in any municipality,
    for which it is the nearest hospital. ``mean_extra_km`` is their added distance to the next
    nearest, ``main_fallback`` is the hospital that would receive the most of them, and
    ``residents_cut_off`` would no longer have one within ``distance_km``. Hospitals that are not
    nearest to any neighbourhood have counts of 0; those without valid coordinates are omitted.
    """
    study = Study(spark, source, month, points=points)
    neighbourhoods = with_point(
        study.neighbourhoods.filter("bairro_populacao > 0")
    ).selectExpr("bairro_cod_correios", "bairro_populacao AS residents", "point")
    located_hospitals = with_point(study.hospitals).withColumnRenamed(
        "co_unidade", "target"
    )
    hospitals = materialize(
        located_hospitals.select("target", "municipio", "leitos_sus", "point")
    )
    impact = closures.compute_closure_impact(
        closures.find_two_nearest_hospitals(neighbourhoods, hospitals), distance_km
    )
    return (
        hospitals.drop("point")
        .join(impact, "target", "left")
        .fillna(0, closures.IMPACT_MEASURES)
        .withColumnRenamed("target", "co_unidade")
    )


def care_hubs(
    spark: SparkSession,
    source: str,
    month: str = DEFAULT_MONTH,
    distance_km: float = 0.1,
    min_facilities: int = 5,
) -> DataFrame:
    """Find medical districts by single-linkage clustering of facilities, regardless of address.

    A hub is identified by its lowest facility code and located at the centroid of its members.
    """
    locations = aggregate_by_location(
        Study(spark, source, month).latest,
        F.min("co_unidade").alias("code"),
        *supply_measures(),
    )
    centroid_exprs = [
        safe_divide(F.expr(f"sum({column} * facilities)"), F.sum("facilities")).alias(
            column
        )
        for column in LOCATION_COLUMNS
    ]
    return (
        cluster_by_distance(materialize(locations), distance_km)
        .groupBy("cluster")
        .agg(
            F.min("code").alias("hub_code"),
            *sum_columns("facilities", "sus_facilities", "leitos"),
            *centroid_exprs,
        )
        .filter(F.col("facilities") >= min_facilities)
        .drop("cluster")
    )


def service_region_hops(spark: SparkSession, source: str) -> DataFrame:
    """Count the region borders residents must cross to reach each service in their municipality.

    Borders come from the maps. ``hops`` and ``nearest_region`` are null where no path through
    adjacent regions leads to the service.
    """
    study = Study(spark, source)
    regions = study.neighbourhoods.selectExpr(
        "municipio", "regiao_nome AS node"
    ).distinct()
    borders = (
        topology.find_shared_borders(
            topology.parse_maps(topology.deduplicate_maps(study.maps))
        )
        .selectExpr("municipio", "region_a AS node", "region_b AS other")
        .join(regions, ["municipio", "node"])
        .join(regions.withColumnRenamed("node", "other"), ["municipio", "other"])
    )
    facility_regions = study.placed.selectExpr(
        "co_unidade", "municipio", "regiao_nome AS node"
    )
    region_services = lookup(
        distinct_public_offers(study.services),
        facility_regions,
        ["co_unidade"],
        "inner",
    )
    routes = hops_to_nearest_source(
        region_services, borders, ["municipio"], ["co_servico"]
    )
    municipality_services = (
        routes.filter("hops = 0").select("municipio", "co_servico").distinct()
    )
    return (
        lookup(regions, municipality_services, ["municipio"], "inner")
        .join(routes, ["municipio", "node", "co_servico"], "left")
        .withColumnsRenamed({"node": "regiao_nome", "source": "nearest_region"})
    )


def site_new_facilities(
    spark: SparkSession,
    source: str,
    month: str = DEFAULT_MONTH,
    distance_km: float = 2.0,
    sites: int = 5,
    points: str | None = None,
) -> DataFrame:
    """Propose the sites in each municipality that bring the most residents close to SUS beds.

    Selection is greedy: each site covers as many of the remaining uncovered residents as possible.
    A municipality gets fewer than ``sites`` proposals if no residents remain uncovered.
    """
    study = Study(spark, source, month, points=points)
    return reach.select_sites_greedily(
        study.neighbourhoods, study.hospitals, distance_km, sites
    )
