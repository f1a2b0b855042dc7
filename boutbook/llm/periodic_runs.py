"""Detect periodic runs of words and collapse each run to its first period.

Every run has a rotation of its period that is a Lyndon word and that, under either the word
ordering or its reverse, is the longest Lyndon word at its position (Bannai et al., "The Runs
Theorem"). This gives two candidates per word. Each is extended right using the document's suffix
tree and left using that of the reversed document, so the cost does not depend on the periods.

Documents are processed independently, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from boutbook.llm import arrays
from boutbook.llm.arrays import Batches
from boutbook.llm.suffix_tree import SuffixTree
from boutbook.llm.words import WordBatch

_RUN_FIELDS = ("start", "period", "length")
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_dropped bigint, "
    "runs array<struct<start: bigint, period: bigint, length: bigint>>, text string"
)


@dataclass(frozen=True)
class RepetitionConfig:
    """Run thresholds: at least ``min_words`` words and ``min_turns`` full periods."""

    min_words: int = 6
    min_turns: int = 4

    def __post_init__(self):
        if self.min_turns < 2 or self.min_words < 1:
            raise ValueError(
                "a run has at least one word and repeats its period at least twice"
            )

    def least_length(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_turns * periods)

    @property
    def overlap(self) -> int:
        """The minimum number of words that any run repeats one period later."""
        periods = np.arange(1, self.min_words + 1)
        return int((self.least_length(periods) - periods).min())


def _find_lyndon_ends(ranks: np.ndarray) -> list[int]:
    """Return the end of the longest Lyndon word at each position: the next smaller suffix."""
    ends = [len(ranks)] * len(ranks)
    stack = []
    ranks = ranks.tolist()
    for position, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            ends[stack.pop()] = position
        stack.append(position)
    return ends


def _extend_lyndon_roots(symbols: np.ndarray, config: RepetitionConfig) -> np.ndarray:
    """Extend each Lyndon root to the right and return its position, period and end.

    A run's first root lies within one period of its start. A root that would still be too short
    after extending a full period to the left cannot be a run's first root, so it is pruned.
    """
    tree, candidates = SuffixTree(symbols), []
    for ranks in (tree.visits, -tree.visits):
        ends = np.array(_find_lyndon_ends(ranks))
        roots = np.flatnonzero(ends <= len(symbols))
        periods = ends[roots] - roots
        ends = ends[roots] + tree.common_prefix(roots, ends[roots])
        is_candidate = ends - roots + periods >= config.least_length(periods)
        candidates.append(
            [roots[is_candidate], periods[is_candidate], ends[is_candidate]]
        )
    return np.hstack(candidates)


def find_periodic_runs(symbols: np.ndarray, config: RepetitionConfig) -> np.ndarray:
    """Return one (start, period, length) row per run, sorted by start and then period.

    Only one of the two suffix trees is held in memory at a time.
    """
    size, (roots, periods, ends) = len(symbols), _extend_lyndon_roots(symbols, config)
    if not len(roots):
        return np.empty((0, len(_RUN_FIELDS)), np.int64)
    starts = roots - SuffixTree(symbols[::-1]).common_prefix(
        size - roots, size - roots - periods
    )
    valid_idx = np.flatnonzero(ends - starts >= config.least_length(periods))
    unique_idx = valid_idx[
        np.unique(starts[valid_idx] * size + periods[valid_idx], return_index=True)[1]
    ]
    return np.column_stack(
        [starts[unique_idx], periods[unique_idx], ends[unique_idx] - starts[unique_idx]]
    )


def _find_texts_with_repeats(words: WordBatch, shingle_size: int) -> np.ndarray:
    """Return indices of texts with a repeated shingle. Hash collisions only add false positives."""
    counts = np.maximum(words.counts - shingle_size + 1, 0)
    mask = (1 << len(counts).bit_length()) - 1
    shingles = words.shingles(shingle_size)[
        arrays.concat_ranges(words.offsets[:-1], counts)
    ]
    keys = np.sort(
        shingles & ~mask
        | arrays.offsets_to_row_indices(arrays.counts_to_offsets(counts))
    )
    return arrays.distinct(keys[1:][keys[1:] == keys[:-1]] & mask)


def _collapse_batch(batch: pa.RecordBatch, config: RepetitionConfig) -> pa.RecordBatch:
    words = WordBatch(batch["text"])
    word_bytes = np.frombuffer(words.data, np.uint8)[words.in_word]
    word_array = arrays.to_binary(
        arrays.counts_to_offsets(words.ends - words.starts), word_bytes
    )
    runs_by_doc = [np.empty((0, len(_RUN_FIELDS)), np.int64)] * len(batch)
    # Only build suffix trees for texts that repeat a span as long as the minimum run overlap.
    for doc_idx in _find_texts_with_repeats(words, config.overlap):
        doc_words = word_array.slice(words.offsets[doc_idx], words.counts[doc_idx])
        runs_by_doc[doc_idx] = find_periodic_runs(
            np.asarray(doc_words.dictionary_encode().indices), config
        )

    run_offsets = arrays.counts_to_offsets(list(map(len, runs_by_doc)))
    fields = np.concatenate(runs_by_doc).T.copy()
    starts, periods, lengths = fields
    batch_starts = words.offsets[arrays.offsets_to_row_indices(run_offsets)] + starts
    n_positions = len(word_array) + 1
    n_opened, n_closed = (
        np.bincount(batch_starts + shift, minlength=n_positions)
        for shift in (periods, lengths)
    )
    keep_mask = np.cumsum(n_opened - n_closed)[:-1] == 0
    output_offsets = arrays.counts_to_offsets(keep_mask)[words.offsets]
    collapsed_texts = pc.binary_join(
        arrays.to_lists(output_offsets, word_array.filter(keep_mask)), pa.scalar(b" ")
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_dropped": words.counts - np.diff(output_offsets),
            "runs": arrays.to_lists(
                run_offsets, pa.StructArray.from_arrays(fields, _RUN_FIELDS)
            ),
            "text": collapsed_texts.view(pa.string()),
        }
    )


def collapse_periodic_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Find every periodic run in each text and drop the run's words after its first period.

    A run is a span of words that repeats with some minimal period, meets the thresholds in
    ``config``, and cannot be extended in either direction. Words are split on ASCII whitespace and
    compared without normalization. Returns one row per input row, with ``doc_id``, ``n_words``,
    ``n_dropped``, ``runs`` (zero-based ``start``, ``period`` and ``length`` in words, sorted by
    start and then period) and ``text`` (the remaining words, joined by single spaces).

    Runs may overlap and nest; all are reported, and a word is dropped if any run drops it. Null or
    empty texts have no words, and long texts are never truncated. Null ids and duplicate rows get
    no special handling. Other columns are ignored, and empty input produces an empty result.
    """

    def collapse_batches(batches: Batches) -> Batches:
        return (
            _collapse_batch(batch, config) for batch in arrays.split_batches(batches)
        )

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        collapse_batches, _RESULT_SCHEMA
    )
