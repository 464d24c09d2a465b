"""Test language identification: by content for long texts, otherwise by markup, TLD and host."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows, get_sample_folder
from wardlens.llm import jobs, web
from wardlens.llm.language import identify_languages, train_language_model

# All sentences and URLs are synthetic.
SENTENCES = {
    "de": "der hund und die katze schlafen nicht weil es zwischen den häusern zu laut ist",
    "en": "the dog and the cat would rather sleep through the night than watch the birds",
    "fr": "le chien et le chat dorment quand les oiseaux chantent dans la forêt voisine",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SENTENCES.items(), (None, "ignored"), ("", "ignored"), ("en", None)]
    return train_language_model(spark.createDataFrame(rows, "lang string, text string"))


def make_pages_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_page_html(language: str) -> str:
    return f"<html><body><p>{SENTENCES[language]}</p></body></html>"


def test_identifies_held_out_texts_without_hints(spark):
    docs = jobs.read_table(spark, get_sample_folder("sf0.01"), "documents")
    holdout_df = docs.where("doc_id % 2 = 1").selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html", "lang"
    )
    result_df = identify_languages(
        holdout_df, train_language_model(docs.where("doc_id % 2 = 0"))
    )
    result_pdf = result_df.join(holdout_df, "page_id").toPandas()
    assert (result_pdf.language == result_pdf.lang).mean() >= 0.98


def test_sample_page_predictions_match_declared_language(spark):
    result_pdf = jobs.page_languages(spark, get_sample_folder("sf0.01")).toPandas()
    assert (
        len(result_pdf)
        == jobs.read_table(spark, get_sample_folder("sf0.01"), "pages").count()
    )
    assert (result_pdf.language == result_pdf.declared_language).mean() >= 0.98


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    background_rows = [
        (100 + i, f"http://site{i}.test/", make_page_html("en")) for i in range(12)
    ]
    background_rows += [
        (200 + i, f"http://www.chez.test/{i}", make_page_html("fr")) for i in range(10)
    ]
    background_rows += [
        (300 + i, f"http://berlin.chez.test/{i}", make_page_html("de"))
        for i in range(6)
    ]
    cases = [
        (1, "http://new.invalid/", "", "en"),
        (2, "http://new.example.fr/", "", "fr"),
        (3, "http://other.invalid/", "<HTML class='a' LANG='de-AT'>", "de"),
        (4, "https://user@BERLIN.chez.test:8080/x", "<p></p>", "de"),
        (5, "http://new.chez.test/", None, "fr"),
        (6, "http://berlin.chez.test/", "<html lang=de>" + SENTENCES["en"], "en"),
    ]
    result_df = identify_languages(
        make_pages_df(spark, background_rows + [case[:3] for case in cases]), model
    )
    assert collect_sorted_rows(result_df, "page_id", "language")[:6] == [
        (case[0], case[3]) for case in cases
    ]


def test_posterior_matches_worked_example(spark, model):
    rows = [(1, "http://a.test/", make_page_html("fr")), (2, "http://a.test/", "")]
    french_prob = (1 + 1) / (1 + 3)
    for _ in ("suffix", "domain", "host"):
        french_prob = (1 + 5 * french_prob) / (1 + 5)
    result_df = identify_languages(make_pages_df(spark, rows), model).where(
        "page_id = 2"
    )
    assert collect_sorted_rows(result_df, "language", "confidence") == [
        ("fr", pytest.approx(french_prob))
    ]


def test_extracts_url_parts_and_visible_text(spark):
    rows = [
        (
            "HTTPS://me:pw@A.b.Example.co.uk.:80/?//x",
            "<script>'</p>'</script>a&amp;<!-- <b> -->b",
        ),
        ("localhost/path", "<nav>menu</nav>1 < 2<style>never closed"),
        ("http:///", "<" * 50_000),
    ]
    host = web.extract_host(F.col("url"))
    parsed_df = spark.createDataFrame(rows, ["url", "html"]).select(
        host,
        web.extract_domain(host),
        web.extract_tld(host),
        web.extract_visible_text(F.col("html")),
    )
    assert [(*row[:3], row[3].split()) for row in parsed_df.collect()] == [
        ("a.b.example.co.uk", "example.co.uk", "uk", ["a&amp;", "b"]),
        ("localhost", "localhost", "localhost", ["1", "<", "2"]),
        (None, None, None, ["<" * 50_000]),
    ]


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    rows = [(None, None, None), (1, "", ""), (1, "", ""), (2, "::", "<html lang='xx'>")]
    result_df = identify_languages(
        with_conflicting_columns(make_pages_df(spark, rows)), model
    )
    assert collect_sorted_rows(result_df, "page_id", "language", "confidence") == [
        (page_id, "de", pytest.approx(1 / 3)) for page_id, *_ in rows
    ]
    large_page_df = make_pages_df(spark, [(1, None, make_page_html("fr") * 20_000)])
    assert collect_sorted_rows(
        identify_languages(large_page_df, model), "language", "confidence"
    ) == [("fr", 1)]
    assert identify_languages(make_pages_df(spark, []), model).count() == 0
    empty_model = train_language_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert collect_sorted_rows(
        identify_languages(large_page_df, empty_model), "language"
    ) == [("und",)]


def test_preserves_text_in_custom_elements_unclosed_nav_tags_and_entities(spark, model):
    german = SENTENCES["de"]
    bodies = [
        f"<nav-bar>x</nav-bar><style-guide><p>{german}</p>",
        f"<nav><a>x</a><p>{german}</p>",
        "<nav>" * 20_000 + german,
        "".join(f"&#{ord(char)};" for char in german) + "&#" + "9" * 5_000,
        f"1 < 2 {german} 3 > 2<footer class='a'><p>{SENTENCES['en'] * 3}</p></footer>",
    ]
    result_df = identify_languages(
        make_pages_df(spark, [(1, None, body) for body in bodies]), model
    )
    assert collect_sorted_rows(result_df, "text_language") == [("de",)] * len(bodies)


def test_unknown_language_falls_back_to_hints_or_undetermined(spark, model):
    russian = "собака и кошка не спят потому что между домами слишком шумно"
    japanese = "家の間がうるさいので犬と猫は眠れません。鳥は近くの森で歌っています。"
    rows = [
        (1, "http://a.example.de/", f"<html lang='ru'>{russian}"),
        (2, "http://b.example.jp/", japanese),
        (3, "http://c.example.fr/", f"<html lang='fr'>{russian}"),
    ]
    result_df = identify_languages(make_pages_df(spark, rows), model)
    expected = [(1, "ru", "und"), (2, "ja", "und"), (3, "und", "und")]
    assert (
        collect_sorted_rows(result_df, "page_id", "language", "text_language")
        == expected
    )


def test_posteriors_match_reference_calculation_on_random_hosts(spark, model):
    rng = random.Random(0)
    words = " ".join(SENTENCES.values()).split()
    hosts = [
        tuple(map(rng.choice, ("abc", "xy", ["de", "fr", "test"]))) for _ in range(90)
    ]
    declared_langs = [rng.choice([*model.languages, None]) for _ in hosts]
    texts = [" ".join(rng.choices(words, k=rng.randrange(3))) for _ in hosts]
    likelihoods, unknown_probs, ngram_counts = model.likelihoods(pa.array(texts))
    votes = likelihoods * (ngram_counts > 0)[:, None]
    agreements = [
        vote[model.languages.index(lang)]
        for vote, lang in zip(votes, declared_langs)
        if lang and vote.any()
    ]
    declared_accuracy = (sum(agreements) + 1.5) / (len(agreements) + 2)
    expected = []
    for i, host in enumerate(hosts):
        joint = (votes.sum(axis=0) + 1) / (votes.sum() + 3)
        for level in (2, 1, 0):
            peer_votes = (
                sum(votes[[other[level:] == host[level:] for other in hosts]])
                - votes[i]
            )
            joint = (peer_votes + 5 * joint) / (peer_votes.sum() + 5)
        for hint, odds in (
            (
                declared_langs[i],
                max(2 * declared_accuracy / (1 - declared_accuracy), 1),
            ),
            (host[2], 5),
        ):
            joint *= [odds if language == hint else 1 for language in model.languages]
        joint *= likelihoods[i]
        confidence = pytest.approx(joint.max() / joint.sum() * (1 - unknown_probs[i]))
        expected.append((i, model.languages[joint.argmax()], confidence))
    bodies = [
        f"<html lang='{lang or ''}'>{text}" for lang, text in zip(declared_langs, texts)
    ]
    pages_df = make_pages_df(
        spark, [(i, ".".join(host), bodies[i]) for i, host in enumerate(hosts)]
    )
    result_df = identify_languages(pages_df, model)
    assert (
        collect_sorted_rows(result_df, "page_id", "language", "confidence") == expected
    )
