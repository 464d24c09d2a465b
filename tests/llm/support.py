"""Helpers for small test corpora. All words, texts and URLs here and in the tests are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlens.llm.jobs import TOKENIZER_FILE
from wardlens.llm.tokenization import resolve_tokenizer_path

SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeioué"]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """score predicted strength size target copies row draw doc rank bucket turn others kept
    spans n_bytes node component first digest start length offset ids marks shard before total
    name weight stays id_key text_key host domain language curve place""".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def make_edge_case_rows(seed: int = 0) -> list[tuple]:
    """Build rows with edge-case texts and ids.

    Covers null, blank, tiny, huge and non-Latin texts, and null, negative, huge and duplicate ids.
    """
    rng = random.Random(seed)
    duplicate_text = random_text(rng, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "x"),
        (5, random_text(rng, 30_000)),
        (6, "漢字のテキスト 😀 ΟΔΟΣ İ é a b \x00 it's <|endoftext|> " * 8),
        (7, "z" * 5_000),
        (8, duplicate_text),
        (8, duplicate_text),
        (8, random_text(rng, 40)),
        (None, duplicate_text),
        (None, random_text(rng, 40)),
        (None, None),
        (-9, random_text(rng, 40)),
        (2**62, random_text(rng, 40)),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names could collide with an operator's own or need quoting."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        ),
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    texts: list[str | None], eos_id: int, tokenizer_file: str = TOKENIZER_FILE
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append the EOS token id."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
