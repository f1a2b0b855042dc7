"""Group near-duplicate documents using bottom-k sketches of word shingles.

A single hash function is applied to a document's shingles, and its sketch keeps the k smallest.

1. Documents with identical shingle sets are deduplicated into one node.
2. An inverted index is keyed by bands (``streaks``): a sketch value and the two that follow it.
   Unrelated texts share single values more often as a corpus grows, but rarely a whole band, while
   near duplicates share many. Each node is indexed under its rarest bands (prefix filtering): just
   enough that any two sketches with sufficient overlap share a posting list.
3. Parity bitmaps (``outline``) prune candidate pairs that cannot overlap enough.
4. The remaining pairs are filtered by the similarity estimated from their union's sketch, then
   verified on the full sets.

No posting list is expanded into all its pairs. First, each node is compared with the leader (the
most representative member) of a few of its lists, which connects a large group of duplicates in
linear time. Then only members that are still in different groups are compared, block by block, so
that no link between groups is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.graph.components import compute_component_labels, relabel
from boutbook.llm import arrays
from boutbook.llm.arrays import Batches
from boutbook.llm.stages import DOCUMENT_KEY, select_keyed_texts, sparse_join, store
from boutbook.llm.words import LOWERCASE_TABLE, WordBatch, hash_ngrams
from boutbook.operators.skew import skew_join, with_group_size

# Approximate number of nodes per tile (nodes with the same smallest shared value), and of probe
# nodes per verification batch (``turn``). A text is shuffled once per tile or batch, not per pair.
_TILE = 128
# Long posting lists are compared in blocks with about this many members on each side.
_BLOCK = 256
# Each node is compared with the leaders of this many of its posting lists.
_LEADERS = 4
_LONGEST_STREAK = 3
_PAIRS_AT_ONCE = 1 << 17
# Parity bitmap sizes, in 64-bit words. A bitmap has one bit per hash bucket, set if the bucket
# holds an odd number of values. The Hamming distance between two bitmaps is a lower bound on the
# size of their sets' symmetric difference.
_SKETCH_WORDS, _SET_WORDS = 4, 8

_TURN = ("tile", "turn")
_ALL_PARTNERS = "array_distinct(flatten(collect_set(partners))) AS partners"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard index >= ``percent``.

    ``miss_rate`` bounds the sketches' false negative rate for a pair at exactly that threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self):
        if (
            min(self.shingle_words, self.sketch_size, self.percent) < 1
            or self.percent > 100
        ):
            raise ValueError("sizes must be positive, and percent between 1 and 100")
        if not self.least_overlap:
            raise ValueError("this threshold and miss rate need a larger sketch")

    def _least_streaks(self, length: int) -> int:
        """Return a lower bound on the bands of ``length`` values that a linked pair shares.

        Bands are counted among the k smallest values of the pair's union. The bound fails with
        probability at most ``miss_rate / 2``, since two steps rely on it.
        """
        k, p = self.sketch_size, self.percent / 100
        # Joint probability of the trailing run length of shared values and the band count so far.
        probs = np.zeros((length, k + 1))
        probs[0, 0] = 1
        for _ in range(k):
            completed = p * np.roll(probs[-1], 1)
            probs = np.vstack([(1 - p) * probs.sum(axis=0), p * probs[:-1]])
            probs[-1] += completed
        return int(np.sum(np.cumsum(probs.sum(axis=0)) <= self.miss_rate / 2))

    @cached_property
    def least_overlap(self) -> int:
        """Minimum number of values that linked sets share among their union's k smallest."""
        return self._least_streaks(1)

    @cached_property
    def streak(self) -> int:
        """Band length for index keys: the longest run of values that linked sets reliably share."""
        lengths = range(1, _LONGEST_STREAK + 1)
        return max(
            n
            for n in lengths
            if n * (100 - self.percent) < 100 and self._least_streaks(n)
        )

    def streaks_sql(self, size: str) -> str:
        """Return SQL for the minimum bands a set of ``size`` shingles shares with any linked set.

        Small sets have a deterministic bound: only a limited number of shingles can differ, and
        each breaks only the bands that span it. Bands at the end of a sketch are shorter.
        """
        intact = f"({size} * {100 - self.streak * (100 - self.percent)} + 99) DIV 100"
        max_diff = f"{size} * {100 - self.percent} DIV {self.percent}"
        guaranteed = f"{self.sketch_size + 1} - {self.streak} * ({max_diff} + 1)"
        return f"least({intact}, greatest({self._least_streaks(self.streak)}, {guaranteed}))"

    def leave_room(
        self, sizes: np.ndarray, bitmaps: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the row index pairs (one per column) that pass the size and bitmap filters."""
        pairs = pairs[
            :, 100 * sizes[pairs].min(axis=0) >= self.percent * sizes[pairs].max(axis=0)
        ]
        pair_sizes = sizes[pairs]
        diff_bits = np.bitwise_count(
            bitmaps.take(pairs[0], 0) ^ bitmaps.take(pairs[1], 0)
        )
        sketch_diff, set_diff = np.add.reduceat(
            diff_bits, [0, _SKETCH_WORDS], 1, np.int64
        ).T
        min_shared = -(-pair_sizes.sum(axis=0) * self.percent // (100 + self.percent))
        max_diff = pair_sizes.sum(axis=0) - 2 * min_shared
        overlap = np.minimum(
            min_shared, np.maximum(self.least_overlap, self.sketch_size - max_diff)
        )
        sketch_total = pair_sizes.clip(max=self.sketch_size).sum(axis=0)
        return pairs[
            :, (set_diff <= max_diff) & (sketch_diff <= sketch_total - 2 * overlap)
        ]

    def estimate_passes(
        self, sketch: np.ndarray, others: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the ``others`` whose estimated similarity to ``sketch`` is high enough."""
        k = self.sketch_size
        is_valid = np.arange(len(sketch) + k) < np.array(
            [[len(sketch) + len(other)] for other in others]
        )
        merged = np.full(is_valid.shape, np.iinfo(np.int64).max)
        merged[:, : len(sketch)] = sketch
        merged[:, len(sketch) :][is_valid[:, len(sketch) :]] = np.concatenate(others)
        merged.sort()
        is_duplicate = (merged[:, 1:] == merged[:, :-1]) & is_valid[:, 1:]
        rank = 1 + np.cumsum(~is_duplicate & is_valid[:, 1:], axis=1)
        n_shared = (is_duplicate & (rank <= k)).sum(axis=1)
        n_union = rank[:, -1]
        # A union with fewer than k values fits entirely in the sketch, so its estimate is exact.
        return 100 * n_shared >= np.where(
            n_union < k, self.percent * n_union, 100 * self.least_overlap
        )

    def are_linked(self, one: np.ndarray, other: np.ndarray) -> bool:
        """Check whether the exact Jaccard index of two full, sorted sets meets the threshold."""
        n_shared = np.count_nonzero(
            one.take(one.searchsorted(other), mode="clip") == other
        )
        return 100 * n_shared >= self.percent * (len(one) + len(other) - n_shared)


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = WordBatch(texts, LOWERCASE_TABLE)
    shingles = words.shingles(width)
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if end - start >= width:
            yield arrays.distinct(shingles[start : end - width + 1])
        else:
            yield hash_ngrams(words.hashes[start:end], width)[:1].view(np.int64)


def _compute_parity_bitmaps(sets: list[np.ndarray], words: int) -> np.ndarray:
    n_bits = 64 * words
    buckets = np.concatenate(sets) & (n_bits - 1)
    buckets += np.repeat(np.arange(len(sets)) * n_bits, list(map(len, sets)))
    return np.packbits(np.bincount(buckets, minlength=len(sets) * n_bits) & 1).reshape(
        len(sets), -1
    )


def _hash_sketch_bands(sketches: list[np.ndarray], length: int) -> pa.ListArray:
    """Hash the window of ``length`` values starting at each position of each sketch."""
    offsets = arrays.counts_to_offsets(list(map(len, sketches)))
    # Zero-pad between sketches so that a band cannot extend into the next one.
    positions = np.arange(offsets[-1]) + length * arrays.offsets_to_row_indices(offsets)
    padded = np.zeros(offsets[-1] + length * len(sketches), np.uint64)
    padded[positions] = np.concatenate(sketches).view(np.uint64)
    return arrays.to_lists(
        offsets, hash_ngrams(padded, length)[positions].view(np.int64)
    )


def compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Compute the sketch columns for each document.

    These are ``n_shingles``, the sketch's band hashes (``streaks``), the parity bitmaps of the
    sketch and the full set (``outline``), and a 128-bit ``fingerprint`` of the set.
    """

    def sketch_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            sets = list(_iter_shingle_sets(batch["text"], similarity.shingle_words))
            sketches = [values[: similarity.sketch_size] for values in sets]
            bitmaps = np.hstack(
                [
                    _compute_parity_bitmaps(sketches, _SKETCH_WORDS),
                    _compute_parity_bitmaps(sets, _SET_WORDS),
                ]
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOCUMENT_KEY},
                    "n_shingles": [len(values) for values in sets],
                    "streaks": _hash_sketch_bands(sketches, similarity.streak),
                    "outline": list(map(bytes, bitmaps)),
                    "fingerprint": [
                        blake2b(values, digest_size=16).hexdigest() for values in sets
                    ],
                }
            )

    sketch_schema = (
        "n_shingles long, streaks array<long>, outline binary, fingerprint string"
    )
    return select_keyed_texts(docs).mapInArrow(
        sketch_batches, f"doc_id long, text_hash int, {sketch_schema}"
    )


def _deduplicate_by_fingerprint(sketches: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``fingerprint``, taking ``columns`` from its lowest-id document."""
    first_doc = F.min(F.struct("doc_id", "node", *columns)).alias("first")
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    return (
        linkable.groupBy("fingerprint").agg(first_doc).select("fingerprint", "first.*")
    )


def _build_postings(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the inverted index, with one row per ``node`` and indexed band hash (``value``).

    Two sketches that share t bands share one among the rarest k - t + 1 of each, so only those are
    indexed. Bands unique to one sketch (counted in ``private``) are the rarest and need no posting
    list. Each row also has the node's ``tile``, the band's position among the node's indexed bands
    (``place``), and hashes of the two preceding ones (``earlier``).
    """
    bands = _deduplicate_by_fingerprint(sketches, "streaks").select(
        "node", F.explode("streaks").alias("value")
    )
    shared_bands = bands.groupBy("value").count().filter("count > 1")
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "value"))).alias(
        "by_rarity"
    )
    min_band = F.min(F.struct("value", "count")).alias("smallest")
    # A node's values (at most k) span partitions, so partial aggregation would bloat the shuffle.
    with_counts = skew_join(bands, shared_bands, "value").repartition("node")
    ranked = with_counts.groupBy("node").agg(by_rarity, min_band)
    prefix_length = f"int(greatest(0, size(by_rarity) - {similarity.streaks_sql('n_shingles')} + 1))"
    nodes = ranked.join(sketches, "node").selectExpr(
        f"sort_array(slice(by_rarity.value, 1, {prefix_length})) AS posted",
        "node",
        f"least(n_shingles, {similarity.sketch_size}) - size(by_rarity) AS private",
        f"xxhash64(smallest.value, pmod(hash(node), ceil(smallest.count / {_TILE}))) AS tile",
    )
    lag1_hash, lag2_hash = (
        f"bigint(hash(coalesce(get(posted, place - {lag}), node)))" for lag in (1, 2)
    )
    return nodes.selectExpr("*", "posexplode(posted) AS (place, value)").selectExpr(
        "* EXCEPT (posted)",
        f"shiftleft({lag1_hash}, 32) | ({lag2_hash} & {2**32 - 1}) AS earlier",
    )


def _assign_grid_blocks(members: DataFrame) -> DataFrame:
    """Add each posting list member's block ids as ``seats``.

    A list's blocks form a grid, sized by its build-side (``waiters``) and probe-side
    (``searchers``) counts. A build member is replicated to every block of one row. A probe member
    (``searching``) is replicated to every block of one column, where it is compared with the build
    members of lower ``rank``. This keeps block size independent of list length.
    """
    n_rows, n_cols = (f"ceil({side} / {_BLOCK})" for side in ("waiters", "searchers"))
    column_blocks = (
        f"sequence(pmod(xxhash64(node), {n_cols}), {n_rows} * {n_cols} - 1, {n_cols})"
    )
    row_start = f"pmod(hash(tile), {n_rows}) * {n_cols}"
    row_blocks = f"sequence({row_start}, {row_start} + {n_cols} - 1)"
    return members.selectExpr(
        "*", f"IF(searching, {column_blocks}, {row_blocks}) AS seats"
    )


def _block_by_leader(postings: DataFrame) -> DataFrame:
    """Assign blocks that pair list members with their leader, which has the fewest unique bands."""
    # Break ties with a per-list hash, so that one poor leader can't fail a whole group.
    leader = F.expr("min(struct(private, xxhash64(node, value), node)).node AS leader")
    members = postings.filter(f"place < {_LEADERS}")
    list_stats = members.groupBy("value").agg(
        leader, F.expr("count(*) - 1 AS searchers")
    )
    role_exprs = [
        "node <> leader AS searching",
        "bigint(node <> leader) AS rank",
        "1 AS waiters",
    ]
    members = skew_join(members, list_stats.filter("searchers > 0"), "value")
    return _assign_grid_blocks(members.selectExpr("*", *role_exprs))


def _block_across_groups(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign blocks that pair members with different component labels.

    The largest group in each posting list appears only on the build side.
    """
    labelled = relabel(postings.withColumn("label", F.col("node")), "label", labels)
    group_sizes = labelled.groupBy("value", "label").count()
    list_stats = group_sizes.groupBy("value").agg(
        F.expr("max(struct(count, label)).label AS largest"),
        F.expr("sum(count) AS waiters"),
        F.expr("sum(count) - max(count) AS searchers"),
    )
    role_expr = (
        "explode(IF(label = largest, array(false), array(false, true))) AS searching"
    )
    members = skew_join(labelled, list_stats.filter("searchers > 0"), "value")
    return _assign_grid_blocks(
        members.selectExpr("*", role_expr, "IF(label = largest, -1, label) AS rank")
    )


def _deduplicate_pairs(earlier: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Drop pairs known to share an earlier posting list, since that list also generates them."""
    left, right = (earlier[side].view(np.int32).reshape(-1, 2) for side in pairs)
    return pairs[:, (left[:, :, None] != right[:, None, :]).all(axis=(1, 2))]


def _group_pairs_by_tile(members: pa.RecordBatch, pairs: np.ndarray) -> pa.RecordBatch:
    """Group pairs by probe ``node`` and build-side ``tile``, listing candidates in ``partners``."""
    tiles = np.asarray(members["tile"])
    nodes = np.asarray(members["node"])
    probe_rows, build_rows = pairs[:, np.lexsort([tiles[pairs[1]], pairs[0]])]
    offsets = arrays.find_run_offsets(probe_rows, tiles[build_rows])
    return pa.record_batch(
        {
            "tile": tiles[build_rows[offsets[:-1]]],
            "node": nodes[probe_rows[offsets[:-1]]],
            "partners": arrays.to_lists(offsets, nodes[build_rows]),
        }
    )


def _generate_candidate_pairs(
    assignments: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs that share a block and could link, grouped by tile and node."""

    def generate_pairs(batches: Batches) -> Batches:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            is_probe = np.asarray(batch["searching"])
            ranks = np.asarray(batch["rank"])
            sizes = np.asarray(batch["n_shingles"])
            earlier = np.asarray(batch["earlier"])
            bitmaps = arrays.from_binary(batch["outline"], np.uint64)[1].reshape(
                len(batch), -1
            )
            block_offsets = arrays.find_run_offsets(
                np.asarray(batch["value"]), np.asarray(batch["block"])
            )
            build_counts = np.add.reduceat(
                ~is_probe, block_offsets[:-1], dtype=np.int64
            )
            # Keep the last block's build rows, as its probe rows may continue in the next batch.
            carryover = [batch.slice(block_offsets[-2], build_counts[-1])]
            block_indices = arrays.offsets_to_row_indices(block_offsets)
            pair_counts = build_counts[block_indices] * is_probe
            chunk_offsets = arrays.find_run_offsets(
                arrays.counts_to_offsets(pair_counts)[:-1] // _PAIRS_AT_ONCE
            )
            for rows in np.split(np.arange(len(batch)), chunk_offsets[1:-1]):
                build_rows = arrays.concat_ranges(
                    block_offsets[block_indices[rows]], pair_counts[rows]
                )
                pairs = np.stack([np.repeat(rows, pair_counts[rows]), build_rows])
                ordered_pairs = pairs[:, ranks[pairs[1]] < ranks[pairs[0]]]
                candidates = _deduplicate_pairs(
                    earlier, similarity.leave_room(sizes, bitmaps, ordered_pairs)
                )
                if candidates.size:
                    yield _group_pairs_by_tile(batch, candidates)

    node_features = sketches.select("node", "n_shingles", "outline")
    assignments = assignments.select(
        "value", "node", "tile", "earlier", "searching", "rank", "seats"
    )
    return (
        skew_join(assignments, node_features, "node")
        .selectExpr("* EXCEPT (seats)", "explode(seats) AS block")
        .repartition("value", "block")
        .sortWithinPartitions("value", "block", "searching")
        .mapInArrow(generate_pairs, "tile long, node long, partners array<long>")
        .groupBy("tile", "node")
        .agg(F.expr(_ALL_PARTNERS))
    )


def _batch_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Split each tile's probe rows into batches, adding a row for each build node a batch needs.

    ``candidates`` should already be materialized with ``store``.
    """
    batch_id_expr = f"pmod(xxhash64(node), ceil(visitors / {_TILE})) AS turn"
    with_counts = with_group_size(candidates, "tile", "visitors")
    probe_rows = with_counts.selectExpr(
        "tile", batch_id_expr, "node", "true AS visiting", "partners"
    )
    build_nodes = probe_rows.groupBy(*_TURN).agg(F.expr(_ALL_PARTNERS))
    build_rows = build_nodes.selectExpr(
        *_TURN, "explode(partners) AS node", "false AS visiting"
    )
    return probe_rows.unionByName(build_rows, allowMissingColumns=True)


def _verify_candidate_pairs(
    assignments: DataFrame,
    sketches: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify candidates and return enough edges ``(a_id, b_id)`` to preserve connected components.

    A task holds one tile's shingle sets in memory while streaming the probe rows of one
    verification batch. Pairs already connected within that batch are skipped.
    """
    k = similarity.sketch_size

    def verify(batches: Batches) -> Batches:
        current_key = None
        for batch in arrays.split_batches(batches):
            edges = []
            sets = _iter_shingle_sets(batch["text"], similarity.shingle_words)
            for row, shingles in zip(batch.drop_columns("text").to_pylist(), sets):
                if current_key != (row["tile"], row["turn"]):
                    current_key, build_sets, components = (
                        (row["tile"], row["turn"]),
                        {},
                        {},
                    )
                if not row["visiting"]:
                    build_sets[row["node"]], components[row["node"]] = shingles, {
                        row["node"]
                    }
                    continue
                candidates, connected = row["partners"], set()
                passes_estimate = similarity.estimate_passes(
                    shingles[:k], [build_sets[c][:k] for c in candidates]
                )
                for candidate in compress(candidates, passes_estimate):
                    if candidate not in connected and similarity.are_linked(
                        shingles, build_sets[candidate]
                    ):
                        edges.append((row["node"], candidate))
                        connected |= components[candidate]
                components.update(dict.fromkeys(connected, connected))
            if edges:
                yield pa.record_batch(
                    list(map(list, zip(*edges))), names=["a_id", "b_id"]
                )

    batched = _batch_candidate_pairs(
        store(_generate_candidate_pairs(assignments, sketches, similarity))
    )
    with_doc_keys = store(
        skew_join(batched, sketches.select("node", *DOCUMENT_KEY), "node")
    )
    texts = sparse_join(select_keyed_texts(docs), with_doc_keys).drop(*DOCUMENT_KEY)
    sorted_texts = texts.repartition(*_TURN).sortWithinPartitions(*_TURN, "visiting")
    return store(sorted_texts.mapInArrow(verify, "a_id long, b_id long"))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to its connected component in the near-duplicate graph.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a
    shingle forms a single shingle. Returns one row per row of ``docs``, with ``doc_id``,
    ``text_hash``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (whether
    ``doc_id`` equals ``component_id``).

    Null, empty and blank texts are never linked, and texts of any length are processed in full.
    Rows with a null id are also never linked, and are kept. Rows with duplicate ids are each
    matched on their own text. Other columns are ignored, and empty input produces an empty result.
    """
    sketches = store(
        compute_sketches(docs, similarity).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    postings = store(_build_postings(sketches, similarity))
    leader_edges = _verify_candidate_pairs(
        _block_by_leader(postings), sketches, docs, similarity
    )
    cross_group_edges = _verify_candidate_pairs(
        _block_across_groups(postings, compute_component_labels(leader_edges)),
        sketches,
        docs,
        similarity,
    )
    labels = compute_component_labels(leader_edges.union(cross_group_edges))

    labelled = relabel(
        _deduplicate_by_fingerprint(sketches).withColumnRenamed("node", "label"),
        "label",
        labels,
    )
    min_doc_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    groups = skew_join(labelled, min_doc_ids, "label").select("fingerprint", "smallest")
    component_expr = "if(smallest < doc_id, smallest, doc_id) AS component_id"
    return (
        skew_join(sketches, groups, "fingerprint", "left")
        .selectExpr(*DOCUMENT_KEY, "n_shingles", component_expr)
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )
