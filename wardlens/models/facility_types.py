"""Predicts a facility's type from its names, provider, beds, services and accreditations.

The model is multinomial naive Bayes, stored as a table of counts by token and type and applied with
a join, so rare tokens and types need no pruning. Most rare tokens are uninformative proper names,
so each token is weighted by the probability that it discriminates between types. Predictions are
out-of-fold: each facility is scored using counts from the other folds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.text import words
from wardlens.operators.joins import lookup
from wardlens.operators.relational import spread
from wardlens.sources.scratch import materialize, materialize_all

FOLDS = 3

# Dirichlet smoothing: pseudocounts added to each type, in proportion to overall token frequencies.
SMOOTHING = 30.0

# Approximate number of discriminative tokens expected in the vocabulary a priori.
EFFECTIVE_TOKENS = 20.0


def predict_types(facilities: DataFrame) -> DataFrame:
    """Return each facility's ``known_type``, ``predicted_type`` and a ``score`` from 0 to 1.

    ``facilities`` must include the ``services`` and ``accreditations`` arrays. A facility that
    shares no token with any labelled facility in another fold falls back to the minimum
    ``known_type`` value with score 0.
    """
    features = materialize(_build_feature_tokens(facilities))
    labelled = features.filter("known_type IS NOT NULL")
    other_folds_expr = f"explode(array_remove(sequence(0, {FOLDS - 1}), fold)) AS fold"
    training = labelled.selectExpr("known_type AS type", "tokens", other_folds_expr)
    type_counts, token_counts = materialize_all(
        training.groupBy("fold", "type").agg(
            F.expr("count(*) AS cases"), F.expr("sum(size(tokens)) AS type_tokens")
        ),
        training.selectExpr("fold", "type", "explode(tokens) AS token")
        .groupBy("fold", "token", "type")
        .count(),
    )
    token_weights = _compute_token_weights(token_counts, type_counts)

    # A token adds evidence only to types it occurred with; its other term is equal for all types.
    facility_tokens = features.selectExpr(
        "co_unidade", "fold", "explode(tokens) AS token"
    )
    facility_window = Window.partitionBy("co_unidade")
    evidence = (
        spread(facility_tokens.join(token_weights, ["fold", "token"]), "co_unidade")
        .withColumn("length", F.sum("weight").over(facility_window))
        .selectExpr("*", "inline(by_type)")
        .groupBy("co_unidade", "fold", "length", "type")
        .agg(F.expr("sum(weight * lift) AS evidence"))
    )
    log_odds = F.expr(
        f"ln(cases) + evidence - length * log1p(type_tokens / {SMOOTHING}D)"
    )
    predictions = (
        evidence.join(type_counts, ["fold", "type"])
        .withColumn("odds", F.exp(log_odds - F.max(log_odds).over(facility_window)))
        .groupBy("co_unidade")
        .agg(
            F.expr("max(struct(odds, type)).type AS type"),
            F.expr("1 / sum(odds) AS score"),
        )
    )
    return lookup(features, predictions, ["co_unidade"]).select(
        "co_unidade",
        "known_type",
        F.coalesce("type", labelled.agg(F.min("known_type")).scalar()).alias(
            "predicted_type"
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _compute_token_weights(
    token_counts: DataFrame, type_counts: DataFrame
) -> DataFrame:
    """Compute each token's ``weight`` and its ``lift`` for each type it occurs with.

    The weight is based on the leave-one-out log-likelihood gain: how much better the token's other
    occurrences predict the type of each occurrence than the types' base rates do.
    """
    token_window = Window.partitionBy("fold", "token")
    fold_totals = token_counts.groupBy("fold").agg(
        F.sum("count").alias("all_tokens"),
        F.count_distinct("token").alias("vocabulary"),
    )
    gain_expr = f"""count * ln(
        ((count - 1) * (all_tokens / type_tokens) + {SMOOTHING}D) / (uses - 1 + {SMOOTHING}D)
    )"""
    lift_expr = f"log1p(count * (all_tokens / uses) / {SMOOTHING}D) AS lift"
    return materialize(
        token_counts.join(type_counts, ["fold", "type"])
        .transform(lookup, fold_totals, ["fold"])
        .withColumn("uses", F.sum("count").over(token_window))
        .groupBy("fold", "token", "vocabulary")
        .agg(
            F.expr(
                f"1 / (1 + vocabulary / {EFFECTIVE_TOKENS}D * exp(-sum({gain_expr}))) AS weight"
            ),
            F.expr(f"collect_list(struct(type, {lift_expr})) AS by_type"),
        )
        .drop("vocabulary")
    )


def _build_feature_tokens(facilities: DataFrame) -> DataFrame:
    """Encode each facility's attributes, except its type, as a bag of tokens and assign a fold."""
    code_tokens = F.expr(
        "transform(services, c -> 'service ' || c) || transform(accreditations, c -> 'holds ' || c)"
    )
    attribute_tokens = F.expr("""array(
            'provider ' || coalesce(tipo_prestador, ''),
            'sus ' || atende_sus,
            'beds ' || ceil(log2(1 + leitos)),
            'codes ' || ceil(log2(1 + size(services) + size(accreditations)))
        )""")
    return facilities.select(
        "co_unidade",
        F.col("tipo_estabelecimento").alias("known_type"),
        F.pmod(F.xxhash64("co_unidade"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.concat(
            words("no_fantasia"),
            words("no_razao_social"),
            attribute_tokens,
            code_tokens,
        ).alias("tokens"),
    )
