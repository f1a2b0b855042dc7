"""Bayesian language identification that combines a document's text with its source metadata.

    posterior ~ P(text | lang) P(declared language | lang) P(address suffix | lang) P(lang | host)

The text likelihood comes from byte trigrams. The host prior is estimated from the other documents
in the corpus with hierarchical smoothing: a host with few documents backs off to its domain, the
domain to its suffix, and the suffix to the whole corpus. A long text dominates the other signals,
so an incorrect declared language is harmless, while a two-word text is classified by its metadata.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutbook.llm import arrays
from boutbook.llm.arrays import Batches
from boutbook.llm.stages import store
from boutbook.llm.words import SPACE, encode_utf8
from boutbook.operators.skew import skew_join

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country TLDs, grouped by the predominant language of their sites.
TLDS_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au edu gov ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else SPACE for b in range(256)
).lower()
# Fraction of a text's trigrams assumed to be language-independent: names, quotations, noise.
_NOISE = 0.02
# Each byte appears in three trigrams, so each trigram is weighted by one third.
_OVERLAP = 3
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and trigram hashes, with one trigram centred on each letter byte."""
    contents = encode_utf8(texts)
    data = b" ".join([b"", *contents, b"  "]).translate(_LETTER_TRANSLATION_TABLE)
    starts = np.flatnonzero(np.frombuffer(data, np.uint8)[1:] != SPACE)
    trigrams = (
        np.ndarray(len(data) - 2, "<u4", data + b" ", strides=(1,))[starts] & 0xFFFFFF
    )
    text_starts = arrays.counts_to_offsets([len(content) + 1 for content in contents])
    return np.searchsorted(starts, text_starts), trigrams * 0x9E3779B1 >> (
        32 - _FEATURE_BITS
    )


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of the hashed trigrams, one row per language.

    The last language is ``UNDETERMINED``, which has a uniform trigram distribution. It scores
    highest for texts that match none of the other languages.
    """

    languages: list[str]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class FusionConfig:
    """Weights for combining the language signals.

    Each trust value is the probability that the declared language or country TLD gives the true
    language. ``smoothing`` is the weight, in documents, of each level's parent in the host prior.
    """

    declared_trust: float = 0.9
    suffix_trust: float = 0.7
    smoothing: float = 8.0
    min_confidence: float = 0.65

    def __post_init__(self):
        if not (
            0 < self.declared_trust < 1
            and 0 < self.suffix_trust < 1
            and self.smoothing > 0
        ):
            raise ValueError(
                "trusts must lie strictly between 0 and 1, and smoothing above 0"
            )


def _sample_training_texts(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes for each language.

    Only about twice the required number pass the scan filter, however large a language is.
    Duplicates share a hash, so sampling rates are based on distinct text counts.
    """
    labelled = labelled.select("lang", "text").filter(
        f"lang NOT IN ('', '{UNDETERMINED}')"
    )
    text_counts = (
        labelled.filter("text <> ''")
        .groupBy("lang")
        .agg(F.approx_count_distinct("text", 0.2))
    )
    text_counts = text_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    rates_json = json.dumps(
        {lang: 2 * texts_per_language / count for lang, count in text_counts}
    )
    sample_rate = F.from_json(F.lit(rates_json), "map<string, double>")[F.col("lang")]
    hash_fraction = F.xxhash64("text") / 2.0**64 + 0.5
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(hash_fraction))
    sampled = (
        labelled.filter(hash_fraction <= sample_rate).filter("text <> ''").distinct()
    )
    return sampled.withColumn("place", rank).filter(
        F.col("place") <= texts_per_language
    )


def fit_text_model(labelled: DataFrame, texts_per_language: int = 1000) -> TextModel:
    """Fit the model on at most ``texts_per_language`` full texts per ``lang``, sampled by hash.

    Rows without a text or a label are ignored. The model has a fixed size per language.
    """

    def count_trigrams(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            offsets, features = _hash_trigrams(batch["text"])
            labels = batch["lang"].dictionary_encode()
            lang_indices = np.repeat(
                np.asarray(labels.indices, np.int64), np.diff(offsets)
            )
            flat_indices, counts = np.unique_counts(
                lang_indices * _NUM_FEATURES + features
            )
            languages = labels.dictionary.take(flat_indices // _NUM_FEATURES)
            yield pa.record_batch(
                {
                    "lang": languages,
                    "feature": flat_indices % _NUM_FEATURES,
                    "n": counts,
                }
            )

    sample = _sample_training_texts(labelled, texts_per_language)
    partial_counts = sample.mapInArrow(
        count_trigrams, "lang string, feature bigint, n bigint"
    )
    table = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages, lang_indices = np.unique_inverse(table["lang"].to_pylist())
    counts = np.zeros((len(languages) + 1, _NUM_FEATURES))
    counts[lang_indices, np.asarray(table["feature"])] = np.asarray(table["n"])
    counts[-1] = 1
    probabilities = (1 - _NOISE) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _NOISE / _NUM_FEATURES
    return TextModel(
        [*languages.tolist(), UNDETERMINED], np.log(probabilities).astype(np.float32)
    )


def _with_text_log_likelihoods(rows: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text`` with its ``letters`` count and per-language log likelihoods."""
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_partition(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            offsets, features = _hash_trigrams(batch["text"])
            letter_counts = np.diff(offsets)
            features = features.astype(np.intp)
            scores = np.zeros((len(batch), len(broadcast_weights.value)))
            for lang_index, weights in enumerate(broadcast_weights.value):
                sums = np.add.reduceat(
                    weights.take(features), offsets[:-1][letter_counts > 0]
                )
                scores[letter_counts > 0, lang_index] = sums / _OVERLAP
            log_likelihoods = arrays.to_lists(
                np.arange(len(batch) + 1) * scores.shape[1], scores.ravel()
            )
            scored = batch.drop_columns("text").append_column(
                "letters", pa.array(letter_counts)
            )
            yield scored.append_column("evidence", log_likelihoods)

    schema = (
        f"{rows.drop('text').schema.toDDL()}, letters bigint, evidence array<double>"
    )
    return rows.mapInArrow(score_partition, schema)


def _compute_signal_log_likelihoods(
    signal: Column, languages: list[str], trust: float
) -> Column:
    """Return log likelihoods, up to a constant, for a signal correct with probability ``trust``."""
    log_odds = log(trust * max(len(languages) - 1, 1) / (1 - trust))
    return F.transform(
        F.lit(languages), lambda lang: F.when(lang == signal, log_odds).otherwise(0.0)
    )


def _sum_vectors(*vectors: Column) -> Column:
    first, *rest = vectors
    return F.zip_with(first, _sum_vectors(*rest), lambda a, b: a + b) if rest else first


def _with_posterior(rows: DataFrame, output_column: str, log_odds: Column) -> DataFrame:
    """Add a column of probabilities computed as the softmax of ``log_odds``."""
    steps = [
        ("odds", log_odds),
        ("scale", F.array_max("odds")),
        ("odds", F.expr("transform(odds, x -> exp(x - scale))")),
        ("scale", F.expr("aggregate(odds, 0D, (total, x) -> total + x)")),
        (output_column, F.expr("transform(odds, x -> x / scale)")),
    ]
    for column, value in steps:
        # Exploding a single-element array stops Spark from inlining each step into every reference
        # in the next step, as it would when pushing down a filter on the result.
        rows = rows.withColumn(column, F.explode(F.array(value)))
    return rows.drop("odds", "scale")


def _aggregate_host_votes(
    doc_votes: DataFrame, num_languages: int
) -> tuple[DataFrame, list[float]]:
    """Return vote totals for each host, its domain and its suffix, plus the corpus-wide totals."""

    def sum_elementwise(column: str, alias: str) -> Column:
        return F.array(*(F.sum(F.col(column)[i]) for i in range(num_languages))).alias(
            alias
        )

    host_votes = store(
        doc_votes.groupBy("host", "domain", "suffix").agg(
            sum_elementwise("vote", "host_votes")
        )
    )
    corpus_votes = host_votes.agg(sum_elementwise("host_votes", "votes")).first().votes
    level_votes = host_votes.filter("host <> ''")
    for level in ("domain", "suffix"):
        grouped = host_votes.filter(f"{level} <> ''").groupBy(level)
        level_votes = skew_join(
            level_votes,
            grouped.agg(sum_elementwise("host_votes", f"{level}_votes")),
            level,
            "left",
        )
    return level_votes.drop("domain", "suffix"), [
        votes or 0.0 for votes in corpus_votes
    ]


def _with_host_prior(
    doc_votes: DataFrame, num_languages: int, smoothing: float
) -> DataFrame:
    """Add a leave-one-out ``prior``, excluding each row's vote to avoid double-counting its text."""
    host_votes, corpus_votes = _aggregate_host_votes(doc_votes, num_languages)
    rows = skew_join(doc_votes, host_votes, "host", "left").withColumns(
        {
            "corpus_votes": F.lit(corpus_votes),
            "prior": F.lit([1 / num_languages] * num_languages),
        }
    )
    for level in ("corpus", "suffix", "domain", "host"):
        other_votes = f"coalesce(greatest({level}_votes[i] - vote[i], 0D), 0D)"
        smoothed = (
            f"transform(prior, (parent, i) -> ln({other_votes} + {smoothing} * parent))"
        )
        rows = _with_posterior(rows, "prior", F.expr(smoothed))
    return rows


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("doc_id",),
    address: str | None = None,
    declared: str | None = None,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Predict the most probable language of each ``text``.

    ``address`` names a column of URLs, hosts or other source names, and ``declared`` a column of
    language tags such as "de-AT". Returns one row per input row, with its ``keys``, ``language``,
    ``confidence`` (the posterior probability), ``text_language`` (the text-only prediction) and
    ``kept`` (whether the language is known and meets ``min_confidence``).

    A null, empty or letterless text is ``UNDETERMINED`` with confidence 0. Texts are never
    truncated. A null or unknown address or tag contributes no evidence. Ties go to the language
    that sorts first. Duplicate rows each vote and each get a result, including rows with null keys.
    Other columns are ignored, and empty input produces an empty result.
    """

    def normalize_column(name: str | None) -> Column:
        return F.lower(F.trim(F.coalesce(name, F.lit("")) if name else F.lit("")))

    host = F.regexp_extract(normalize_column(address), _HOST_PATTERN, 1)
    rows = docs.select(
        F.struct(*keys).alias("key"),
        F.regexp_extract(normalize_column(declared), "^[a-z]*", 0).alias("declared"),
        F.regexp_replace(host, r"\.$", "").alias("host"),
        "text",
    )
    rows = _with_text_log_likelihoods(rows, model).withColumns(
        {
            "domain": F.regexp_extract("host", _DOMAIN_PATTERN, 1),
            "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1),
        }
    )

    def predict_language(column: str) -> Column:
        argmax = F.expr(f"int(array_position({column}, array_max({column})))")
        prediction = F.element_at(F.lit(model.languages), argmax)
        return F.when(F.col("letters") > 0, prediction).otherwise(UNDETERMINED)

    pairs = [
        (suffix, lang)
        for lang, suffixes in TLDS_BY_LANGUAGE.items()
        for suffix in suffixes.split()
    ]
    lang_by_tld = F.create_map(*(F.lit(part) for pair in pairs for part in pair))
    declared_lang = F.nullif("declared", F.lit(UNDETERMINED))
    log_likelihoods = _sum_vectors(
        F.col("evidence"),
        _compute_signal_log_likelihoods(
            declared_lang, model.languages, fusion.declared_trust
        ),
        _compute_signal_log_likelihoods(
            F.try_element_at(lang_by_tld, "suffix"),
            model.languages,
            fusion.suffix_trust,
        ),
    )
    rows = rows.withColumn("text_language", predict_language("evidence")).withColumn(
        "evidence", log_likelihoods
    )
    rows = _with_posterior(rows, "vote", F.col("evidence"))
    doc_votes = store(
        rows.withColumn("vote", F.expr("transform(vote, v -> if(letters > 0, v, 0D))"))
    )

    rows = _with_host_prior(doc_votes, len(model.languages), fusion.smoothing)
    log_posterior = _sum_vectors(
        F.col("evidence"), F.transform("prior", lambda prob: F.ln(prob))
    )
    confidence = F.expr("if(letters > 0, array_max(posterior), 0D)")
    language = predict_language("posterior")
    return _with_posterior(rows, "posterior", log_posterior).select(
        "key.*",
        language.alias("language"),
        confidence.alias("confidence"),
        "text_language",
        ((language != UNDETERMINED) & (confidence >= fusion.min_confidence)).alias(
            "kept"
        ),
    )
