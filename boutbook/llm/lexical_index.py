"""One shard of a BM25 inverted index whose terms are token ids.

Each posting stores its impact: its score contribution, quantized to an integer. Integer sums are
exact, so a document's score does not depend on its shard or on summation order.

Search returns the exact top k but uses pruning to avoid fully scoring every document. Queries are
clustered by vocabulary. Rare terms are scored from the posting lists. Terms that are common in a
cluster are scored only for documents that could reach a query's top k if the query contained all
of those terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from boutbook.llm import arrays
from boutbook.llm.memo import Ragged

IMPACT_SCALE = 2048
# A match packs the score above these low bits, which hold the reversed document index in the shard.
DOCUMENT_BITS = 16
LAST_DOCUMENT = (1 << DOCUMENT_BITS) - 1

_QUERIES_AT_ONCE, _DOCUMENTS_AT_ONCE = 256, 256
_MAX_GROUPS = 8
_GROUPING_STEPS = 4
_SKETCH_SIZE = 251
# A term contributing to this fraction of all scores is cheaper as a dense row than a posting list.
_COMMON_SHARE = 0.002


class Postings:
    """The sorted distinct ``terms`` of each document, with their term frequencies in ``counts``."""

    def __init__(self, offsets: np.ndarray, ids: np.ndarray):
        self.lengths = np.diff(offsets)
        sorted_ids = ids.astype(np.uint32)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            sorted_ids[start:end].sort()
        is_boundary = np.r_[True, sorted_ids[1:] != sorted_ids[:-1], True]
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        self.terms = sorted_ids[run_offsets[:-1]].astype(ids.dtype)
        self.counts = np.diff(run_offsets)
        self.offsets = np.searchsorted(run_offsets, offsets)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with the corpus-wide ``idf`` of each term and mean document length."""

    idf: np.ndarray
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def impacts(self, postings: Postings) -> np.ndarray:
        """Return each posting's impact, omitting the ``k1 + 1`` factor, which doesn't affect ranking."""
        length_norm = self.k1 * (
            1 - self.b + self.b * postings.lengths / self.mean_length
        )
        saturated_tf = postings.counts / (
            postings.counts + length_norm.repeat(np.diff(postings.offsets))
        )
        return np.ceil(IMPACT_SCALE * self.idf[postings.terms] * saturated_tf).astype(
            np.uint16
        )


@dataclass(frozen=True)
class ShardIndex:
    """Posting lists of ``sizes[term]`` entries, each a document index (``holders``) and an impact."""

    sizes: np.ndarray
    holders: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(cls, postings: Postings, bm25: Bm25) -> "ShardIndex":
        by_term = np.argsort(postings.terms, kind="stable")
        sizes = np.bincount(postings.terms, minlength=len(bm25.idf))
        parts = (
            sizes,
            arrays.offsets_to_row_indices(postings.offsets)[by_term],
            bm25.impacts(postings)[by_term],
        )
        return cls(*(part.astype("<u2") for part in parts))

    @classmethod
    def from_bytes(cls, *parts: bytes) -> "ShardIndex":
        return cls(*(np.frombuffer(part, "<u2") for part in parts))

    def scores(
        self, offsets: np.ndarray, terms: np.ndarray, wanted: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield full scores for the documents in the ``wanted`` mask, one query block at a time."""
        (scorer,) = _InvertedLists(self, wanted).scorers([(offsets, terms)])
        for block in _iter_query_blocks(offsets, terms):
            yield scorer.scores(*block, depth=len(wanted))[0][:, scorer.places]

    def search(
        self, offsets: np.ndarray, terms: np.ndarray, wanted: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return one row per query with its top ``depth`` matches, the lowest-ranked in column 0.

        Matches compare by score, with ties broken in favour of the earlier document.
        """
        tags = LAST_DOCUMENT - np.flatnonzero(wanted)
        clusters = _cluster_queries(offsets, terms)
        depth, query_groups = min(depth, len(tags)), [
            _take_queries(offsets, terms, cluster) for cluster in clusters
        ]
        top_matches = np.empty((len(offsets) - 1, depth), np.int64)
        for cluster, queries, scorer in zip(
            clusters, query_groups, _InvertedLists(self, wanted).scorers(query_groups)
        ):
            results = (
                scorer.scores(*block, depth) for block in _iter_query_blocks(*queries)
            )
            top_matches[cluster] = np.vstack(
                [_best(*result, tags[scorer.order], depth) for result in results]
            )
        return top_matches


def _cluster_queries(offsets: np.ndarray, terms: np.ndarray) -> list[np.ndarray]:
    """Cluster queries with similar terms using spherical k-means. Affects speed, not results."""
    num_queries = len(offsets) - 1
    sketches = np.zeros((num_queries, _SKETCH_SIZE), np.float32)
    sketches[arrays.offsets_to_row_indices(offsets), terms % _SKETCH_SIZE] = 1
    sketches -= sketches.mean(axis=1, keepdims=True)
    num_clusters = min(num_queries // _QUERIES_AT_ONCE + 1, _MAX_GROUPS)
    labels = np.arange(num_queries) % num_clusters
    for _ in range(_GROUPING_STEPS):
        centroids = (labels == np.arange(num_clusters)[:, None]).astype(
            np.float32
        ) @ sketches
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(1)
        labels = (sketches @ centroids.T).argmax(axis=1)
    return [np.flatnonzero(labels == label) for label in np.unique(labels)]


def _take_queries(
    offsets: np.ndarray, terms: np.ndarray, query_indices: np.ndarray
) -> Ragged:
    counts = np.diff(offsets)[query_indices]
    return arrays.counts_to_offsets(counts), terms.take(
        arrays.concat_ranges(offsets[query_indices], counts)
    )


def _iter_query_blocks(offsets: np.ndarray, terms: np.ndarray) -> Iterator[Ragged]:
    """Yield offsets and terms in blocks of up to ``_QUERIES_AT_ONCE`` queries."""
    for start in range(0, len(offsets) - 1, _QUERIES_AT_ONCE):
        bounds = offsets[start : start + _QUERIES_AT_ONCE + 1]
        yield bounds - bounds[0], terms[bounds[0] : bounds[-1]]


def _best(
    scores: np.ndarray, bars: np.ndarray, tags: np.ndarray, depth: int
) -> np.ndarray:
    """Return the top ``depth`` matches of each row.

    ``bars`` holds a threshold per row, which at least ``depth`` of the row's scores must reach.
    """
    rows, columns = np.divmod(np.flatnonzero(scores >= bars[:, None]), len(tags))
    counts = np.bincount(rows)
    matches = np.full((len(scores), counts.max()), -1, np.int64)
    candidates = scores[rows, columns].astype(np.int64) << DOCUMENT_BITS | tags[columns]
    matches[rows, arrays.concat_ranges(0, counts)] = candidates
    matches.partition(-depth)
    return matches[:, -depth:].copy()


class _InvertedLists:
    """Posting lists filtered to the ``wanted`` documents, renumbered from 0 in ``columns``."""

    def __init__(self, index: ShardIndex, wanted: np.ndarray):
        posting_indices = np.flatnonzero(wanted.take(index.holders))
        offsets = np.searchsorted(
            posting_indices, arrays.counts_to_offsets(index.sizes)
        )
        self.starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self.documents = int(wanted.sum())
        self.columns = (
            (np.cumsum(wanted) - 1)
            .astype(np.uint16)
            .take(index.holders.take(posting_indices))
        )
        self.impacts = index.impacts.take(posting_indices)
        # float32 represents integers exactly below 2 ** 24.
        max_score = np.bincount(self.columns, self.impacts).max()
        self.dtype = np.float32 if max_score < 1 << 24 else np.float64

    def _common(self, offsets: np.ndarray, terms: np.ndarray) -> np.ndarray:
        num_queries = len(offsets) - 1
        num_docs = self.documents
        query_freqs = np.bincount(terms, minlength=len(self.sizes))
        return query_freqs * self.sizes > max(
            _COMMON_SHARE * num_queries * num_docs, num_queries + num_docs
        )

    def scorers(self, query_groups: list[Ragged]) -> Iterator["_Scorer"]:
        """Build a scorer for each query group, reading shared posting lists only once."""
        common_masks = [self._common(*group) for group in query_groups]
        common_terms = np.flatnonzero(np.logical_or.reduce(common_masks))
        matrix = np.zeros((len(common_terms), self.documents), self.impacts.dtype)
        posting_indices = arrays.concat_ranges(
            self.starts[common_terms], self.sizes[common_terms]
        )
        row_offsets = np.repeat(
            np.arange(len(common_terms)) * self.documents, self.sizes[common_terms]
        )
        matrix.reshape(-1)[row_offsets + self.columns.take(posting_indices)] = (
            self.impacts.take(posting_indices)
        )
        return (
            _Scorer(self, mask, matrix[mask[common_terms]]) for mask in common_masks
        )


class _Scorer:
    """Scores one query group, using a dense matrix with one row per common term.

    ``order`` sorts documents by descending upper bound: their total impact over all common terms.
    """

    def __init__(
        self, posting_lists: _InvertedLists, common_mask: np.ndarray, matrix: np.ndarray
    ):
        upper_bounds = matrix.sum(axis=0, dtype=posting_lists.dtype)
        self.order = np.argsort(-upper_bounds)
        self.places, self._reach = np.argsort(self.order), upper_bounds[self.order]
        self._lists = posting_lists
        self._common = common_mask
        self._rows = np.cumsum(common_mask) - 1
        self._matrix = matrix.take(self.order, axis=1).astype(posting_lists.dtype)

    def scores(
        self, offsets: np.ndarray, terms: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's scores and a threshold that all of its top ``depth`` documents reach.

        Documents that cannot reach the threshold may be only partially scored.
        """
        posting_lists = self._lists
        query_indices = arrays.offsets_to_row_indices(offsets)
        is_dense = self._common[terms]
        scores = np.zeros(
            (len(offsets) - 1, posting_lists.documents), posting_lists.dtype
        )
        counts = posting_lists.sizes[terms[~is_dense]]
        posting_indices = arrays.concat_ranges(
            posting_lists.starts[terms[~is_dense]], counts
        )
        flat_indices = np.repeat(
            query_indices[~is_dense] * posting_lists.documents, counts
        )
        flat_indices += self.places.take(posting_lists.columns.take(posting_indices))
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            posting_lists.impacts.take(posting_indices).astype(posting_lists.dtype),
        )
        max_sparse_scores = scores.max(axis=1)

        query_matrix = np.zeros((len(scores), len(self._matrix)), posting_lists.dtype)
        query_matrix[query_indices[is_dense], self._rows[terms[is_dense]]] = 1
        num_seed_docs = min(depth + _DOCUMENTS_AT_ONCE, posting_lists.documents)
        scores[:, :num_seed_docs] += query_matrix @ self._matrix[:, :num_seed_docs]
        kth = max(num_seed_docs - depth, 0)
        thresholds = np.partition(scores[:, :num_seed_docs], kth)[:, kth]
        required_dense_scores = thresholds - max_sparse_scores
        for start in range(num_seed_docs, posting_lists.documents, _DOCUMENTS_AT_ONCE):
            doc_block = slice(start, start + _DOCUMENTS_AT_ONCE)
            active_queries = np.flatnonzero(required_dense_scores <= self._reach[start])
            scores[active_queries, doc_block] += (
                query_matrix[active_queries] @ self._matrix[:, doc_block]
            )
        return scores, thresholds
