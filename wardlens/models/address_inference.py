"""Infers a facility's neighbourhood from other facilities with similar addresses.

Each address feature, such as postcode, street or block, votes for the most common neighbourhood
among the other facilities that share it. Counts exclude the facility's own label (leave-one-out),
so predictions for labelled facilities can be used for evaluation without label leakage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.joins import lookup
from wardlens.operators.nearest import nearest
from wardlens.operators.proximity import aggregate_by_location, with_point
from wardlens.sources.scratch import materialize

BLOCKS_PER_DEGREE = 400

# Vote weight of the nearest neighbourhood centre. Feature vote weights range from 0 to 1.
NEAREST_CENTRE_WEIGHT = 0.8

# Smoothing term added to the total vote weight, so that a single weak vote gets a low score.
VOTE_SMOOTHING = 0.5

_POSTCODE_EXPR = (
    "nullif(regexp_extract(replace(trim(co_cep), '-'), '^[0-9]{8}$', 0), '')"
)
# Drop the first word: it is the street type, which is abbreviated inconsistently.
_STREET_EXPR = "nullif(regexp_replace(lower(trim(no_logradouro)), '^[^ ]+ +', ''), '')"
_ADDRESS_FEATURES = (
    _POSTCODE_EXPR,
    _STREET_EXPR,
    f"{_STREET_EXPR} || ' ' || nu_endereco",
    f"floor(latitude * {BLOCKS_PER_DEGREE}) || ' ' || floor(longitude * {BLOCKS_PER_DEGREE})",
    # Postcodes are assigned sequentially, so those differing only in the last digit are nearby.
    f"string(bigint({_POSTCODE_EXPR}) DIV 10)",
)


def infer_neighbourhoods(facilities: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Return each facility's ``known_bairro``, ``predicted_bairro`` and a ``score`` from 0 to 1.

    A facility with no usable features falls back to its municipality's most populous neighbourhood
    with score 0. Facilities in municipalities without neighbourhoods are dropped.
    """
    facilities = materialize(
        facilities.selectExpr(
            "co_unidade",
            "municipio",
            "bairro_cod_correios AS known_bairro",
            "latitude",
            "longitude",
            f"array({', '.join(_ADDRESS_FEATURES)}) AS clues",
        )
    )
    centre_votes = nearest(
        with_point(facilities).select("co_unidade", "municipio", "point"),
        aggregate_by_location(
            neighbourhoods,
            F.min("bairro_cod_correios").alias("target"),
            keys=["municipio"],
        ),
        within=["municipio"],
    ).selectExpr(
        "co_unidade", "target AS bairro", f"{NEAREST_CENTRE_WEIGHT}D AS weight"
    )
    # Decimal sums do not depend on row order, which keeps tie-breaking deterministic.
    predictions = (
        _compute_feature_votes(facilities)
        .unionByName(centre_votes)
        .groupBy("co_unidade", "bairro")
        .agg(F.expr("sum(CAST(weight AS decimal(8, 6))) AS weight"))
        .groupBy("co_unidade")
        .agg(
            F.expr("min(struct(-weight, bairro)).bairro AS winner"),
            F.expr(f"double(max(weight)) / (sum(weight) + {VOTE_SMOOTHING}) AS score"),
        )
    )
    most_populous = neighbourhoods.groupBy("municipio").agg(
        F.expr(
            "max(struct(bairro_populacao, bairro_cod_correios)).bairro_cod_correios AS largest"
        )
    )
    scored_facilities = facilities.join(predictions, "co_unidade", "left")
    return lookup(scored_facilities, most_populous, ["municipio"], "inner").selectExpr(
        "co_unidade",
        "municipio",
        "known_bairro",
        "coalesce(winner, largest) AS predicted_bairro",
        "coalesce(score, 0D) AS score",
    )


def _compute_feature_votes(facilities: DataFrame) -> DataFrame:
    """Return the leave-one-out most common neighbourhood and its weight per facility and feature.

    Excluding one label can only promote the runner-up, so the top two neighbourhoods per feature
    value are enough. This avoids a self-join of facilities that share a feature value.
    """
    feature_keys = ["municipio", "kind", "clue"]
    features = facilities.selectExpr(
        "co_unidade", "municipio", "known_bairro", "posexplode(clues) AS (kind, clue)"
    ).filter("clue IS NOT NULL")
    label_counts = (
        features.dropna()
        .groupBy(*feature_keys, F.col("known_bairro").alias("bairro"))
        .count()
    )
    rank_window = Window.partitionBy(*feature_keys).orderBy(F.desc("count"), "bairro")
    top_two = label_counts.withColumn("place", F.row_number().over(rank_window)).filter(
        "place <= 2"
    )
    totals = label_counts.groupBy(*feature_keys).agg(F.sum("count").alias("labelled"))
    # Share of other facilities that agree. A denominator pseudocount of 1 discounts small samples.
    share_expr = "(count - int(known_bairro <=> bairro)) / (labelled + int(isnull(known_bairro)))"
    return (
        lookup(features, top_two.join(totals, feature_keys), feature_keys, "inner")
        .selectExpr("co_unidade", "kind", "bairro", f"{share_expr} AS share")
        .filter("share > 0")
        .groupBy("co_unidade", "kind")
        .agg(
            F.expr("min(struct(-share, bairro)).bairro AS bairro"),
            F.max("share").alias("weight"),
        )
        .drop("kind")
    )
