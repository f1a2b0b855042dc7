"""Tests for language identification: held-out accuracy and the weighting of each signal."""

import re
from collections import Counter
from math import prod
from random import Random

import pytest
from pyspark.sql import functions as F

from boutbook.llm.language import FusionConfig, fit_text_model, identify_languages
from boutbook.llm.queries import read_corpus_table
from tests.llm.support import with_conflicting_columns
from tests.support.frames import to_multiset, make_df, rows

# Two synthetic languages that share the word "tak".
GERMAN = "brum brim bram"
FRENCH = "zolo zelo zilo"
EITHER = "tak"
SCHEMA = "doc_id bigint, text string, url string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        ("de", f"{GERMAN} {EITHER}"),
        ("fr", f"{FRENCH} {EITHER}"),
        (None, "x"),
        ("es", None),
    ]
    return fit_text_model(make_df(spark, "lang string, text string", labelled))


def run_language_identification(spark, model, docs: list[tuple]):
    input_df = with_conflicting_columns(make_df(spark, SCHEMA, docs).repartition(3))
    return identify_languages(input_df, model, address="url", declared="declared")


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    trained_model = fit_text_model(
        docs_df.filter("doc_id % 2 = 0"), texts_per_language=20
    )
    result_df = identify_languages(
        docs_df.filter("doc_id % 2 = 1"), trained_model, ["lang"], "source"
    )
    accuracy, keep_rate = result_df.agg(
        F.expr("avg(int(language = lang))"), F.expr("avg(int(kept))")
    ).first()
    assert accuracy >= 0.99 and keep_rate >= 0.99


def test_metadata_determines_language_of_short_texts_only(spark, model):
    background_docs = [
        (-1, GERMAN, "https://a.one.example/"),
        (-1, FRENCH, "http://u@B.two.example:80/x"),
    ]
    cases = [
        (EITHER, "https://a.one.example/new", None, "de"),
        (EITHER, "b.two.example", None, "fr"),
        (EITHER, "https://unseen.two.example/", None, "fr"),
        (EITHER, "https://unseen.one.example/", None, "de"),
        (EITHER, "https://example.fr/", None, "fr"),
        (EITHER, "https://example.at/", None, "de"),
        (EITHER, None, "FR-ca", "fr"),
        (EITHER, None, "de", "de"),
        (f"{GERMAN} " * 50_000, "https://b.two.example/", "fr", "de"),
    ]
    result_df = run_language_identification(
        spark,
        model,
        background_docs * 20 + [(n, *case[:3]) for n, case in enumerate(cases)],
    )
    actual = sorted(
        rows(result_df.filter("doc_id >= 0").select("doc_id", "language", "kept"))
    )
    assert actual == [(n, case[3], True) for n, case in enumerate(cases)]


def test_posterior_uses_smoothed_leave_one_out_hierarchical_prior(spark, model):
    docs = [
        (0, f"{EITHER} " * 9, "a.one.example"),
        *[(1, f"{FRENCH} " * 9, "a.one.example")] * 3,
    ]
    docs += [(2, f"{GERMAN} " * 9, "b.one.example")] * 2 + [
        (3, f"{GERMAN} " * 9, "other.test")
    ]
    prior, smoothing = [1 / 3, 1 / 3], FusionConfig().smoothing
    for votes in ([3, 3], [2, 3], [2, 3], [0, 3]):
        prior = [
            (vote + smoothing * parent) / (sum(votes) + smoothing)
            for vote, parent in zip(votes, prior)
        ]
    result = (
        run_language_identification(spark, model, docs).filter("doc_id = 0").first()
    )
    assert (result.language, result.confidence) == (
        "fr",
        pytest.approx(prior[1] / sum(prior)),
    )


def compute_expected_posteriors(docs: list[tuple]) -> list[dict[str, float]]:
    """Compute reference posteriors for (id, text, host, declared language) with default weights."""

    def extract_trigrams(text: str) -> list[str]:
        return re.findall("(?=(.[a-z].))", f" {text} ")

    def normalise(odds: dict[str, float]) -> dict[str, float]:
        return {lang: value / sum(odds.values()) for lang, value in odds.items()}

    def compute_likelihood(
        lang: str, text: str, host: str, declared: str | None
    ) -> float:
        counts = Counter(
            extract_trigrams({"de": GERMAN, "fr": FRENCH}.get(lang, "") + f" {EITHER}")
        )
        noise = 1 if lang == "und" else 0.02
        probs = (
            (1 - noise) * counts[t] / counts.total() + noise / 65536
            for t in extract_trigrams(text)
        )
        declared_factor = 2 * 0.9 / 0.1 if declared == lang else 1
        tld_factor = 2 * 0.7 / 0.3 if host.endswith(lang) else 1
        return prod(probs) ** (1 / 3) * declared_factor * tld_factor

    likelihoods = [
        {lang: compute_likelihood(lang, *doc[1:]) for lang in ("de", "fr", "und")}
        for doc in docs
    ]
    host_labels = [doc[2].split(".")[::-1] for doc in docs]
    posteriors = []
    for doc_index, odds in enumerate(likelihoods):
        prior = dict.fromkeys(odds, 1 / 3)
        for depth in range(4):
            peers = [
                n
                for n in range(len(docs))
                if host_labels[n][:depth] == host_labels[doc_index][:depth]
            ]
            votes = [normalise(likelihoods[n]) for n in peers if n != doc_index]
            vote_totals = {lang: sum(vote[lang] for vote in votes) for lang in odds}
            prior = normalise(
                {lang: vote_totals[lang] + 8 * prior[lang] for lang in odds}
            )
        posteriors.append(normalise({lang: odds[lang] * prior[lang] for lang in odds}))
    return posteriors


def test_posteriors_match_reference_implementation(spark, model):
    choose = Random(1).choice
    words = [EITHER] * 6 + ["brum", "zolo", "brum zilo", "qwx"]
    hosts = [
        f"{choose('ab')}.{choose(['one', 'two'])}.{choose(['de', 'fr', 'test'])}"
        for _ in range(60)
    ]
    docs = [
        (n, choose(words), host, choose([None, None, "de", "fr"]))
        for n, host in enumerate(hosts)
    ]
    actual = sorted(
        rows(
            run_language_identification(spark, model, docs).select(
                "doc_id", "language", "confidence"
            )
        )
    )
    assert actual == [
        (
            n,
            max(posterior, key=posterior.get),
            pytest.approx(max(posterior.values()), abs=1e-5),
        )
        for n, posterior in enumerate(compute_expected_posteriors(docs))
    ]


def test_learns_language_when_all_training_texts_are_duplicates(spark):
    labelled_df = make_df(
        spark, "lang string, text string", [("de", GERMAN), ("fr", FRENCH)] * 5000
    )
    assert fit_text_model(labelled_df, texts_per_language=2).languages == [
        "de",
        "fr",
        "und",
    ]


def test_edge_case_rows_are_undetermined_and_ties_are_not_kept(spark, model):
    docs = [
        (1, None, "x.fr", "fr"),
        (2, ""),
        (None, "12 ?"),
        (4, "qwxj 李明 hgfd " * 9, "://", "xx"),
    ]
    result_df = run_language_identification(spark, model, docs * 2).select(
        "doc_id", "language", "kept"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc[0], "und", False) for doc in docs * 2
    )
    tie = run_language_identification(spark, model, [(1, f"{EITHER} " * 9)]).first()
    assert (tie.language, tie.confidence, tie.kept) == ("de", pytest.approx(0.5), False)


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert rows(run_language_identification(spark, model, [])) == []
    untrained_model = fit_text_model(make_df(spark, "lang string, text string", []))
    assert (
        run_language_identification(spark, untrained_model, [(1, GERMAN)])
        .first()
        .language
        == "und"
    )
