"""Identifies the language of web pages by combining independent signals with Bayes' rule.

* Text: a naive Bayes likelihood over character n-grams.
* The language declared in the markup, weighted by how well declarations match text in the corpus.
* The URL suffix (TLD), where a country code suggests a language.
* A hierarchical prior from the host's other pages, smoothed towards the domain, then the suffix,
  then the whole corpus.

Long texts outweigh the other signals, which in turn decide short or empty texts. A text is
*foreign* (outside the model) if uniformly random n-grams explain it better than any known language.
Its language can then only come from a markup or suffix hint.
"""

import html
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm import web
from wardlens.llm.arrays import matrix_to_list_array
from wardlens.llm.training import sigmoid, softmax
from wardlens.llm.words import SubwordHasher, split_words
from wardlens.llm.workers import Batches, map_batches, slice_text_batches, sanitize_text
from wardlens.operators.joins import lookup
from wardlens.sources.scratch import materialize

SUBWORDS = SubwordHasher(shortest=2, longest=4, bits=15)
MAX_LANGUAGES = 256
UNDETERMINED_LANGUAGE = "und"

# Number of n-grams covering each character. Corrects for treating overlapping n-grams as independent.
NGRAM_OVERLAP_FACTOR = 9
# Pseudo-count, in pages, given to the parent level when smoothing a host, domain or suffix.
SMOOTHING_PAGES = 5.0
# Likelihood ratio of a country suffix for pages in that country's language versus any other.
SUFFIX_ODDS = 5.0
# Prior odds that a page is in none of the model's languages.
FOREIGN_ODDS = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram buckets, with one column per entry in ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's normalized likelihoods, probability of being foreign and n-gram count."""
        log_likelihoods, ngram_counts = SUBWORDS.totals(
            split_words(pc.utf8_lower(texts)), self.log_probabilities
        )
        log_ratio = (
            -np.log(SUBWORDS.buckets) * ngram_counts - log_likelihoods.max(axis=1)
        ) / NGRAM_OVERLAP_FACTOR
        foreign_prob = sigmoid(log_ratio + np.log(FOREIGN_ODDS)) * (ngram_counts > 0)
        return (
            softmax(log_likelihoods / NGRAM_OVERLAP_FACTOR),
            foreign_prob,
            ngram_counts,
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` by ``lang``, ignoring unlabelled rows.

    Counts are pre-aggregated within each task. The model has a fixed size per language and supports
    at most 256 languages. If there are no counts, its only language is ``und`` (undetermined).
    """

    def count_ngrams(batches: Batches) -> Batches:
        counts_by_language = {}
        for batch in slice_text_batches(batches):
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                words = split_words(pc.utf8_lower(texts))
                buckets, offsets = SUBWORDS.of(words.vocabulary)
                frequencies = np.bincount(
                    words.codes, minlength=len(offsets) - 1
                ).repeat(np.diff(offsets))
                counts = np.bincount(buckets, frequencies, SUBWORDS.buckets).astype(
                    np.int64
                )
                counts_by_language[language] = (
                    counts_by_language.get(language, 0) + counts
                )
        for language, counts in counts_by_language.items():
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "uses": counts[nonzero_buckets],
                }
            )

    labelled = docs.filter(F.col("lang") != "").select("lang", sanitize_text())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"the lang column has more than {MAX_LANGUAGES} different values"
        )
    bucket_counts = (
        map_batches(labelled, count_ngrams, "lang string, bucket long, uses long")
        .groupBy("lang", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = sorted(bucket_counts["lang"].unique().to_pylist()) or [
        UNDETERMINED_LANGUAGE
    ]
    counts = np.zeros((len(languages), SUBWORDS.buckets))
    language_indices = pc.index_in(
        bucket_counts["lang"], pa.array(languages)
    ).to_numpy()
    counts[language_indices, bucket_counts["bucket"].to_numpy()] = bucket_counts[
        "uses"
    ].to_numpy()
    # Use one probability floor for all languages so unseen n-grams do not favour the smallest one.
    probabilities = (
        counts / counts.sum(axis=1, keepdims=True).clip(1) + 0.01 / SUBWORDS.buckets
    )
    return LanguageModel(languages, np.log(probabilities).astype(np.float32).T)


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``language`` and ``confidence`` for each row of ``page_id``, ``url`` and ``html``.

    Also returns the input signals: ``text_language``, ``declared_language``, ``host`` and ``suffix``.
    Null, empty or malformed values are ignored, and a page with no signals gets the most common
    language in the corpus. Ties are broken alphabetically. A foreign text gets the first language
    outside the model that is indicated by its markup or its suffix, falling back to ``und``.

    Duplicate rows are counted separately, and empty input returns no rows. A very long page needs
    roughly 20 times its size in task memory. Other input columns are dropped.
    """
    signals = materialize(_extract_language_signals(pages, model))
    num_languages = len(model.languages)
    is_foreign = F.col("foreign_chance") > 0.5
    has_known_text = F.col("has_text") & ~is_foreign
    votes = [
        F.when(has_known_text, F.col("likelihood")[i]).otherwise(0)
        for i in range(num_languages)
    ]
    page_votes = signals.withColumn("votes", F.array(*votes))

    declared_position = F.array_position(
        F.lit(model.languages), F.col("declared_language")
    )
    agreement = F.when(
        has_known_text, F.get("likelihood", (declared_position - 1).cast("int"))
    )
    corpus_votes, total_agreement, num_declared = page_votes.agg(
        _sum_votes(num_languages), F.sum(agreement), F.count(agreement)
    ).first()
    declared_accuracy = ((total_agreement or 0) + 1.5) / (num_declared + 2)
    declared_odds = max(
        declared_accuracy / (1 - declared_accuracy) * (num_languages - 1), 1.0
    )

    prior = F.lit(
        [(votes + 1) / (sum(corpus_votes) + num_languages) for votes in corpus_votes]
    )
    for level in ("suffix", "domain", "host"):
        prior = _leave_one_out_posterior(F.col(f"{level}_votes"), prior)
    hints = [
        (F.col("declared_language"), declared_odds),
        (F.col("suggested"), SUFFIX_ODDS),
    ]
    joint = F.zip_with(prior, "likelihood", lambda a, b: a * b)
    for hint, odds in hints:
        joint = _apply_language_hint(joint, model.languages, hint, odds)

    def make_prediction(language: Column, confidence: Column) -> Column:
        return F.struct(language.alias("language"), confidence.alias("confidence"))

    foreign_prob = F.col("foreign_chance")
    max_posterior = F.array_max("joint") / _array_sum(F.col("joint"))
    best_language, text_language = (
        _most_likely_language(column, model.languages)
        for column in ("joint", "likelihood")
    )
    prediction = F.when(
        ~is_foreign, make_prediction(best_language, (1 - foreign_prob) * max_posterior)
    )
    for (hint, _), reliability in zip(
        hints, (declared_accuracy, SUFFIX_ODDS / (1 + SUFFIX_ODDS))
    ):
        prediction = prediction.when(
            ~hint.isin(model.languages),
            make_prediction(hint, foreign_prob * reliability),
        )

    return (
        lookup(
            page_votes, _aggregate_votes_by_host(page_votes, num_languages), ["host"]
        )
        .withColumn("suggested", web.infer_language_from_tld(F.col("suffix")))
        .withColumn("joint", joint)
        .withColumn(
            "found",
            prediction.otherwise(
                make_prediction(F.lit(UNDETERMINED_LANGUAGE), foreign_prob)
            ),
        )
        .withColumn(
            "text_language",
            F.when(is_foreign, UNDETERMINED_LANGUAGE).when(
                has_known_text, text_language
            ),
        )
        .select(
            "page_id", "found.*", "text_language", "declared_language", "host", "suffix"
        )
    )


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's host, domain, suffix, declared language and text likelihoods."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            texts = pa.array(map(html.unescape, batch["text"].to_pylist()), pa.string())
            likelihoods, foreign_prob, ngram_counts = broadcast_model.value.likelihoods(
                texts
            )
            scored = batch.drop_columns("text").append_column(
                "likelihood", matrix_to_list_array(likelihoods)
            )
            scored = scored.append_column("foreign_chance", pa.array(foreign_prob))
            yield scored.append_column("has_text", pa.array(ngram_counts > 0))

    parsed = pages.select(
        F.col("page_id").cast("long"),
        web.extract_host(F.col("url")).alias("host"),
        web.declared_language(F.col("html")).alias("declared_language"),
        web.extract_visible_text(F.col("html")).alias("text"),
    ).withColumn("text", sanitize_text())
    schema = (
        "page_id long, host string, declared_language string,"
        " likelihood array<double>, foreign_chance double, has_text boolean"
    )
    return map_batches(parsed, score_batches, schema).withColumns(
        {
            "domain": web.extract_domain(F.col("host")),
            "suffix": web.extract_tld(F.col("host")),
        }
    )


def _aggregate_votes_by_host(page_votes: DataFrame, num_languages: int) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and suffix levels."""
    pages_with_host = page_votes.filter(F.col("host").isNotNull())
    host_votes = materialize(
        pages_with_host.groupBy("suffix", "domain", "host").agg(
            _sum_votes(num_languages)
        )
    )
    vote_totals = host_votes.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        level_votes = host_votes.groupBy(level).agg(
            _sum_votes(num_languages).alias(f"{level}_votes")
        )
        vote_totals = lookup(vote_totals, level_votes, [level])
    return vote_totals.drop("domain", "suffix")


def _sum_votes(num_languages: int) -> Column:
    sums = (
        F.coalesce(F.sum(F.col("votes")[i]), F.lit(0.0)) for i in range(num_languages)
    )
    return F.array(*sums).alias("votes")


def _leave_one_out_posterior(group_votes: Column, prior: Column) -> Column:
    """Return the Dirichlet posterior over a group's languages, excluding the page's own vote."""
    other_votes = F.zip_with(
        F.coalesce(group_votes, "votes"), "votes", lambda total, own: F.abs(total - own)
    )
    smoothed_counts = F.zip_with(
        other_votes, prior, lambda votes, prob: votes + SMOOTHING_PAGES * prob
    )
    return F.aggregate(
        other_votes,
        F.lit(SMOOTHING_PAGES),
        lambda total, votes: total + votes,
        lambda total: F.transform(smoothed_counts, lambda votes: votes / total),
    )


def _apply_language_hint(
    joint: Column, languages: list[str], hint: Column, odds: float
) -> Column:
    """Multiply the probability of the hinted language, if there is one, by ``odds``."""
    factors = F.array(
        *(F.when(hint == language, odds).otherwise(1.0) for language in languages)
    )
    return F.zip_with(joint, factors, lambda a, b: a * b)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _most_likely_language(column: str, languages: list[str]) -> Column:
    max_position = F.array_position(column, F.array_max(column))
    return F.element_at(F.lit(languages), max_position.cast("int"))
