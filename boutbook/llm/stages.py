"""Helpers for materializing intermediate results and joining them back to the documents."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from boutbook.llm.arrays import to_lists
from boutbook.operators.skew import skew_join
from boutbook.sources.buckets import BucketSpec
from boutbook.sources.scratch import materialize
from boutbook.sources.store import create_scratch_store

# The text hash distinguishes rows that share an id.
DOCUMENT_KEY = ("doc_id", "text_hash")

_STEP_SETTINGS = {
    # Upstream shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep text batches small: each has several off-heap copies across the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def _use_step_settings(frame: DataFrame) -> Iterator[None]:
    conf = frame.sparkSession.conf
    with ExitStack() as stack:
        for name, value in _STEP_SETTINGS.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        yield


def store(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared scratch space with ``_STEP_SETTINGS`` applied, and read it back."""
    with _use_step_settings(frame):
        return materialize(frame)


def store_bucketed(frame: DataFrame, buckets: BucketSpec) -> DataFrame:
    """Materialize ``frame`` as a bucketed table so downstream joins need not shuffle it."""
    spark = frame.sparkSession
    with _use_step_settings(frame):
        return (
            create_scratch_store(spark, "step")
            .write("rows", frame, buckets=buckets)
            .read(spark)
        )


def store_with_metrics(
    frame: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, int | None]]:
    """Materialize ``frame`` and compute the given global aggregates in the same pass."""
    observation = Observation()
    metric_cols = [F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]
    return store(frame.observe(observation, *metric_cols)), observation.get


def store_with_totals(
    frame: DataFrame, **totals: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``frame`` and sum the given expressions in the same pass."""
    return store_with_metrics(
        frame, **{name: f"coalesce(sum({totals[name]}), 0)" for name in totals}
    )


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of 64-bit hashes, with no false negatives and few false positives.

    Its size is capped at ``MAX_WORDS`` (8 MB), so it is safe to collect and broadcast. Beyond about
    ten million hashes it returns increasingly many false positives, which the join must discard.
    """

    words: np.ndarray

    MAX_WORDS = 1 << 20
    _BIT_FIELDS = (40, 46, 52, 58)

    @classmethod
    def of(cls, rows: DataFrame, key: Column) -> "Sieve":
        word_idx = key.bitwiseAND(cls.MAX_WORDS - 1).cast("int")
        word_masks = rows.groupBy(word_idx).agg(F.bit_or(cls._bits(key))).toArrow()
        indices, bits = map(np.asarray, word_masks.columns)
        words = np.zeros(min(4 << len(indices).bit_length(), cls.MAX_WORDS), np.int64)
        np.bitwise_or.at(words, indices % len(words), bits)
        return cls(words)

    @classmethod
    def _bits(cls, key: Column) -> Column:
        bits = F.lit(0)
        for shift in cls._BIT_FIELDS:
            bit = F.shiftright(key, shift).bitwiseAND(63).cast("int")
            bits = bits.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit)
            )
        return bits

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that the filter might contain."""
        words = self.words[keys & (len(self.words) - 1)]
        indices = np.flatnonzero(words)
        for shift in self._BIT_FIELDS:
            indices = indices[
                (words[indices] >> ((keys[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices

    def condition(self, rows: DataFrame, key: Column) -> Column:
        """Build a membership predicate for ``rows``. A subquery keeps the bits out of the plan."""
        table = pa.table(
            {"words": to_lists(np.array([0, len(self.words)]), self.words)}
        )
        words = rows.sparkSession.createDataFrame(table).scalar()
        word = F.get(words, key.bitwiseAND(len(self.words) - 1).cast("int"))
        return F.bitwise_not(word).bitwiseAND(self._bits(key)) == 0


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str] = DOCUMENT_KEY,
    how: str = "inner",
) -> DataFrame:
    """Join wide rows to a sparse, materialized lookup table.

    A Bloom filter keeps most unmatched rows out of the shuffle. ``how`` is "inner", "left" or
    "left_anti".
    """
    key_hash = F.xxhash64(join_keys[0])
    might_match = Sieve.of(lookup, key_hash).condition(rows, key_hash)
    joined = skew_join(rows.filter(might_match), lookup, join_keys, how)
    if how == "inner":
        return joined
    return joined.unionByName(rows.filter(~might_match), allowMissingColumns=True)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``DOCUMENT_KEY`` and ``text`` to avoid conflicts with other columns."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "hash(text) AS text_hash", "text"
    )


def transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that filters rows or rewrites their text, preserving all columns.

    ``transform`` receives the same columns as ``select_keyed_texts`` returns. The others are passed
    through under temporary aliases to avoid name collisions.
    """
    aliases = [
        name if name == "text" else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
    doc_id = F.col(aliases[docs.columns.index("doc_id")]).cast("long")
    keyed_docs = docs.toDF(*aliases).withColumns(
        {"doc_id": doc_id, "text_hash": F.hash("text")}
    )
    return transform(keyed_docs).select(*aliases).toDF(*docs.columns)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is not in ``rejected``."""
    rejected = store(rejected.select(*DOCUMENT_KEY).distinct())
    return transform_texts(
        docs, lambda keyed_docs: sparse_join(keyed_docs, rejected, how="left_anti")
    )


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, given one flag and ``DOCUMENT_KEY`` per input row.

    Duplicates by id and text are reduced to one arbitrary row. Rows with null ids are all retained.
    """
    flag_counts = keep_flags.groupBy(*DOCUMENT_KEY, "kept").count()
    affected_keys = store(flag_counts.filter("NOT kept OR count > 1").drop("count"))

    def filter_and_deduplicate(keyed_docs: DataFrame) -> DataFrame:
        duplicates = sparse_join(keyed_docs, affected_keys.filter("kept").drop("kept"))
        unaffected_docs = sparse_join(keyed_docs, affected_keys, how="left_anti")
        return unaffected_docs.unionByName(duplicates.dropDuplicates(DOCUMENT_KEY))

    return transform_texts(docs, filter_and_deduplicate)
