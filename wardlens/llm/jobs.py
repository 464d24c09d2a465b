"""Runs each corpus operator with its production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import best_fit, language, mixing, packing, quality, toxicity
from wardlens.llm.collocations import select_top_collocations, mine_collocations
from wardlens.llm.merkle import build_manifest
from wardlens.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from wardlens.llm.neighbours import find_nearest_neighbours
from wardlens.llm.repeated_spans import remove_repeated_spans
from wardlens.llm.token_files import read_token_files, write_token_files
from wardlens.llm.tokenization import resolve_tokenizer_path
from wardlens.llm.winnowing import fingerprint_documents
from wardlens.sources.scratch import materialize, new_scratch_path
from wardlens.sources.store import Store

TOKENIZER_FILE = "word_bpe_49k.json"

_PIECE_COLUMNS = ("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from ``folder``, stored as either a file or a directory."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.PackedModel:
    """Train the toxicity model on two thirds of the labels, holding out the rest."""
    labels = _read_training_labels(spark, folder, "toxic", _held_out_flag(3, 1))
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out for evaluation."""
    docs = read_table(spark, source, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, source))
    return scored.select("doc_id", _held_out_flag(3, 1), "score", "predicted")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality and flag whether it is in the 20% holdout set."""
    docs = read_table(spark, source, "documents")
    model = quality.train_quality_model(
        docs, _read_training_labels(spark, source, "quality", _held_out_flag(5, 0))
    )
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id", _held_out_flag(5, 0), "score", "predicted", "strength"
    )


def page_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each web page's language using an n-gram model trained on ``documents``."""
    model = language.train_language_model(read_table(spark, source, "documents"))
    return language.identify_languages(read_table(spark, source, "pages"), model)


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity of three-word shingles and flag those to keep."""
    docs = read_table(spark, source, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(words=3, percent=85))


def repeated_span_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - coalesce(length(kept), 0) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(coalesce(kept, X''), 256) AS kept_sha256",
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    return fingerprint_documents(read_table(spark, source, "documents")).select(
        "doc_id", "marks"
    )


def mix_documents(docs: DataFrame, words: Column) -> DataFrame:
    """Apply the production mix: cyclic weights 3, 1, 2, a 150% word budget and at most two epochs."""
    return mixing.mix_sources(docs, words, (3, 1, 2), budget=1.5, max_repeats=2)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_table(spark, source, "documents")
    doc_sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    return mix_documents(doc_sizes, F.col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER_FILE, tokenizers), end_id=2
    )
    return packing.place_pieces(pieces.selectExpr(*_PIECE_COLUMNS))


def write_training_data(
    docs: DataFrame, output: str, tokenizers: str | None = None
) -> DataFrame:
    """Publish the ``documents``, ``sequences`` and ``pieces`` tables, and return ``pieces``.

    ``pieces`` holds the packing layout. Its ``copy`` column distinguishes repeats of a document.
    """
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER_FILE, tokenizers), end_id=2
    )
    placed_pieces = materialize(packing.place_pieces(pieces))
    with Store(docs.sparkSession, output).release() as release:
        release.replace("documents", docs)
        release.replace("sequences", packing.assemble_sequences(placed_pieces))
        layout = placed_pieces.selectExpr(*_PIECE_COLUMNS, "sequence_id", "offset")
        return release.replace("pieces", packing.add_copy_index(layout))


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the layout of all documents packed into training sequences."""
    return pack_documents(read_table(spark, source, "documents"), tokenizers)


def training_sequences(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack the token ids into padded training sequences."""
    docs = read_table(spark, source, "documents")
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER_FILE, tokenizers), end_id=2
    )
    return packing.assemble_sequences(packing.place_pieces(pieces))


def best_fit_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into as few sequences as possible and return the layout with piece checksums."""
    docs = read_table(spark, source, "documents")
    pieces = best_fit.split_into_numbered_pieces(
        docs, resolve_tokenizer_path(TOKENIZER_FILE, tokenizers), end_id=1
    )
    return best_fit.place_pieces_best_fit(
        pieces.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def top_collocations(spark: SparkSession, source: str, count: int = 2_000) -> DataFrame:
    """Return each language's top-scoring phrases of two to four words with at least 30 occurrences."""
    top_phrases = select_top_collocations(
        mine_collocations(read_table(spark, source, "documents")), count
    )
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def audit_documents(
    docs: DataFrame, presented: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return each document's manifest digests and whether its ``presented`` values verify."""
    proof_digest_expr = "sha2(array_join(proof.siblings, ''), 256) AS proof_sha256"
    audited = build_manifest(docs, presented).audit()
    return audited.selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest_expr,
        "folded_root",
        "verified",
    )


def manifest_proofs(spark: SparkSession, source: str) -> DataFrame:
    """Build the Merkle manifest and return the root with each document's leaf and inclusion proof."""
    manifest = build_manifest(read_table(spark, source, "documents"))
    return manifest.audit().select("doc_id", "leaf", "subroot", "root", "proof")


def token_file_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to compressed files, then read them back to build an index."""
    output = output or new_scratch_path(spark)
    docs = read_table(spark, source, "documents")
    write_token_files(
        docs, output, resolve_tokenizer_path(TOKENIZER_FILE, tokenizers), end_id=1
    )
    stored_tokens = read_token_files(spark, output)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours, among all rows, of each row whose id is divisible by 50."""
    embeddings = read_table(spark, source, "embeddings")
    return find_nearest_neighbours(embeddings, F.col("vec_id") % 50 == 0, k=5)


def _held_out_flag(num_folds: int, held_out: int) -> Column:
    fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return fold.eqNullSafe(held_out).alias("held_out")


def _read_training_labels(
    spark: SparkSession, source: str, column: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, source, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(column).alias("label"))
