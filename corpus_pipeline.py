"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the source table directory. All
stages except the last preserve the input columns. Every stage returns empty output for empty input
and loads each text in full, so task memory must be many times the size of the longest text.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import jobs, mixing
from wardlens.llm.near_duplicates import drop_near_duplicates
from wardlens.llm.repeated_spans import remove_repeated_spans
from wardlens.llm.toxicity import drop_toxic
from wardlens.sources.scratch import materialize_result


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Nothing is dropped if there are no labels. Null and empty texts are scored as having no words.
    Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% five-word shingle similarity).

    Null and empty texts never match other documents and are kept. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a lower id.

    Recomputes ``n_chars`` if present. Documents left empty are dropped, while those that were
    already null or empty pass through unchanged. Duplicate rows share an id, so they are not
    deduplicated against each other.
    """
    doc_without_text = F.struct("*").withField("text", F.lit("")).alias("doc")
    deduped_text = F.col("kept").cast("string")
    deduped_doc = F.col("doc").withField("text", deduped_text)
    if "n_chars" in docs.columns:
        deduped_doc = deduped_doc.withField(
            "n_chars", F.length(deduped_text).cast(docs.schema["n_chars"].dataType)
        )
    return (
        remove_repeated_spans(
            docs.select("doc_id", "text", doc_without_text), whole_characters=True
        )
        .filter("n_bytes = 0 OR length(kept) > 0")
        .select(deduped_doc.alias("doc"))
        .select("doc.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to meet each source's target share.

    Copies keep the original id. A null source is treated as a separate source, and a null text
    counts as zero words. Duplicate rows are sampled individually.
    """
    nested_df = docs.select("doc_id", "source", F.struct("*").alias("doc"))
    mixed_df = jobs.mix_documents(nested_df, mixing.word_count("doc.text"))
    return mixing.explode_copies(mixed_df).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences. Null text yields only the EOS token."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("suffix_dedup", deduplicate_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's result.

    Returns the position of each document piece in the packed sequences. If ``output`` is set, also
    writes the cleaned and mixed ``documents``, the padded ``sequences`` and the ``pieces`` there.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1] if output else STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return jobs.write_training_data(docs, output) if output else docs
