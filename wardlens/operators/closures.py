"""Computes how closing each hospital individually would affect residents' access.

A closure affects only the neighbourhoods whose nearest hospital closes, and reassigns them to their
second nearest. A single k-nearest search with k = 2 therefore covers every closure scenario.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.measures import safe_divide, sum_columns
from wardlens.operators.nearest import k_nearest

IMPACT_MEASURES = ("neighbourhoods", "residents", "residents_cut_off")


def find_two_nearest_hospitals(homes: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Return each home's ``nearest`` and ``next`` hospital, as ``target`` and ``distance_km``.

    ``next`` is null if there is only one hospital, and the result is empty if there are none.
    """
    rank_columns = [
        F.expr(f"max(if(rank = {rank}, struct(target, distance_km), NULL)) AS {name}")
        for rank, name in enumerate(("nearest", "next"), 1)
    ]
    return (
        k_nearest(homes, hospitals, 2)
        .groupBy(*homes.drop("point").columns)
        .agg(*rank_columns)
    )


def compute_closure_impact(
    nearest_hospitals: DataFrame, distance_km: float
) -> DataFrame:
    """Aggregate :func:`find_two_nearest_hospitals` rows with ``residents`` by nearest ``target``.

    Residents are cut off if that hospital is the only one within ``distance_km`` of them.
    ``main_fallback`` is the hospital that receives the most residents; ties go to the lowest id.
    """
    extra_km = "next.distance_km - nearest.distance_km"
    too_far = f"coalesce(next.distance_km > {distance_km}, true)"
    cut_off = f"nearest.distance_km <= {distance_km} AND {too_far}"
    reassignments = nearest_hospitals.groupBy(
        "nearest.target", F.expr("next.target AS fallback")
    ).agg(
        F.expr("count(*) AS neighbourhoods"),
        F.expr("sum(residents) AS residents"),
        F.expr(f"sum(if({cut_off}, residents, 0)) AS residents_cut_off"),
        F.expr(f"sum(residents * ({extra_km})) AS resident_km"),
        F.expr(f"max({extra_km}) AS max_extra_km"),
    )
    main_fallback = (
        "min(if(fallback IS NULL, NULL, struct(-residents AS lead, fallback)))"
    )
    return reassignments.groupBy("target").agg(
        *sum_columns(*IMPACT_MEASURES),
        safe_divide(F.sum("resident_km"), F.sum("residents")).alias("mean_extra_km"),
        F.expr("max(max_extra_km) AS max_extra_km"),
        F.expr(f"{main_fallback}.fallback AS main_fallback"),
        F.expr(f"-{main_fallback}.lead AS fallback_residents"),
    )
