"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by its ranking of a fixed set of pivots, and is added to the posting
lists of the nearest few. Similar vectors rank the pivots similarly, so a query probes the posting
lists of its own nearest pivots and ranks their entries by Spearman's footrule: the total difference
in pivot ranks. Posting lists hold no vectors. Only the query's shortlist, its top distinct entries
across all probed lists, is looked up and reranked by the exact inner product.

Entries are centred before their pivots are ranked. This shifts all scores of a query by the same
amount, so the neighbours stay the same, while vectors that lie in a narrow cone spread out.

The required number of probes and shortlist length depend on how clustered the vectors are, so both
are tuned by first running a brute-force search on a sample of the queries.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutbook.llm import arrays
from boutbook.llm.arrays import Batches
from boutbook.llm.stages import store, store_with_metrics
from boutbook.tables import union_all

# A posting list and the queries that probe it are cogrouped in blocks of about this many rows.
BLOCK_ROWS = 2048
# Number of queries compared with a block at once.
_STRIP = 128
_REFINEMENTS = 4
_MIN_PIVOTS, _MAX_PIVOTS = 256, 16_384
# Each search round multiplies the cumulative number of postings scanned by this factor.
_WAVE_GROWTH = 16
# Candidates sort by ascending ``cost``, then by id. Single precision is enough for estimates.
_CANDIDATE = np.dtype([("cost", "<f4"), ("vec_id", "<i8")])
_SCORED = np.dtype([("cost", "<f8"), ("vec_id", "<i8")])
_MAX_RADIUS = 1e30
_LISTED = "vec_id bigint, candidates binary"
_FOUND = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexConfig:
    """Each vector stores its nearest ``prefix`` pivots and is indexed under the first ``posts``.

    ``pivots`` defaults to the square root of the number of vectors, clamped between 256 and 16,384.
    The pivots are fitted on ``sample_per_pivot`` vectors each, sampled by id hash.
    """

    pivots: int | None = None
    prefix: int = 96
    posts: int = 4
    sample_per_pivot: int = 16

    def __post_init__(self):
        if not (
            1 <= self.posts <= self.prefix <= 255
            and 0 <= (self.pivots or 0) <= _MAX_PIVOTS
        ):
            raise ValueError(
                f"need 1 <= posts <= prefix <= 255, and at most {_MAX_PIVOTS} pivots"
            )


@dataclass(frozen=True)
class PermutationIndex:
    """An index whose stored ``entries`` hold each vector, its permutation and its posting list ids.

    The ``pivots`` are unit vectors relative to the ``centre``.
    """

    centre: np.ndarray
    pivots: np.ndarray
    prefix: int
    posts: int
    entries: DataFrame


@dataclass(frozen=True)
class SearchParams:
    """Each query scans ``probes`` posting lists and reranks ``shortlist`` candidates exactly."""

    probes: int
    shortlist: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return arrays.from_lists(column)[1].astype(np.float64).reshape(len(column), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length, leaving zero vectors unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.where(max_abs > 0, max_abs, 1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash each id for block assignment."""
    return (arrays.splitmix64(ids) >> 33).astype(np.int32)


def _rebatch(batches: Batches, rows: int = 1024) -> Batches:
    return (chunk for batch in batches for chunk in pa.table(batch).to_batches(rows))


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id"), "embedding").limit(size).toArrow()


def _estimate_centre(points: np.ndarray) -> np.ndarray:
    """Return the median of one point per orthant around the mean, so near-duplicates count once."""
    unique_indices = np.unique(points > points.mean(axis=0), axis=0, return_index=True)[
        1
    ]
    return np.median(points[unique_indices], axis=0)


def _fit_pivots(
    vectors: DataFrame, config: IndexConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate a sample's centre, then fit pivots to the centred sample with spherical k-means."""
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return np.zeros(1), np.ones((1, 1))
    same_dim_df = vectors.where(F.size("embedding") == most_common.length)
    num_pivots = config.pivots or min(
        max(isqrt(most_common["count"]), _MIN_PIVOTS), _MAX_PIVOTS
    )
    sample_table = _sample_vectors(same_dim_df, num_pivots * config.sample_per_pivot)
    centre = _estimate_centre(points := _matrix(sample_table["embedding"]))
    sample = np.unique(_l2_normalize(points - centre), axis=0)
    pivots = np.random.default_rng(0).permutation(sample)[:num_pivots]
    for _ in range(_REFINEMENTS):
        cluster_sums = np.zeros_like(pivots)
        for chunk in np.array_split(sample, ceil(len(sample) / 1024)):
            np.add.at(cluster_sums, (chunk @ pivots.T).argmax(axis=1), chunk)
        pivots = _l2_normalize(
            np.where(cluster_sums.any(axis=1, keepdims=True), cluster_sums, pivots)
        )
    return centre, pivots


def _rank_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return all pivot indices for each vector, nearest first."""
    return np.argsort(-_l2_normalize(vectors) @ pivots.T, kind="stable")


def _with_permutations(
    vectors: DataFrame,
    origin: np.ndarray | float,
    pivots: np.ndarray,
    prefix: int,
    count_posting_lists: Callable[[np.ndarray], np.ndarray | int],
) -> DataFrame:
    """Add the ``permutation`` of the pivots nearest to each vector's direction from ``origin``.

    The first few pivots become its posting list ids (``files``); ``count_posting_lists`` determines
    how many from the full rankings. ``radius`` is the vector's distance from the origin.
    """
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    def add_permutations(batches: Batches) -> Batches:
        for batch in _rebatch(batches):
            centred = _matrix(batch["embedding"]) - origin
            rankings = _rank_pivots(centred, broadcast_pivots.value).astype(np.int32)
            batch = batch.append_column(
                "radius", pa.array(np.hypot.reduce(centred, 1, initial=0))
            )
            prefixes = rankings[:, :prefix].astype("<u2").ravel()
            permutation = arrays.to_binary(np.arange(len(batch) + 1) * prefix, prefixes)
            counts = np.broadcast_to(count_posting_lists(rankings), len(batch))
            is_selected = np.arange(rankings.shape[1]) < counts[:, None]
            list_ids = arrays.to_lists(
                arrays.counts_to_offsets(is_selected.sum(axis=1)), rankings[is_selected]
            )
            batch = batch.append_column("permutation", permutation).append_column(
                "files", list_ids
            )
            yield batch.append_column(
                "lot", pa.array(_hash_ids(np.asarray(batch["vec_id"])))
            )

    same_dim_df = vectors.where(F.size("embedding") == pivots.shape[1])
    same_dim_df = same_dim_df.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding")
    )
    added_columns = "radius double, permutation binary, files array<int>, lot int"
    return store(
        same_dim_df.mapInArrow(
            add_permutations, f"{vectors.schema.toDDL()}, {added_columns}"
        )
    )


def build_index(
    vectors: DataFrame, config: IndexConfig = IndexConfig()
) -> PermutationIndex:
    """Build a permutation index over ``vectors`` (``vec_id``, ``embedding``).

    Rows are dropped if their id is null, or their vector is null, zero, has a null or non-finite
    component, or is not of the most common dimension. Rows are deduplicated by id, keeping the
    vector that sorts last. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    centre, pivots = _fit_pivots(vectors, config)
    prefix = min(config.prefix, len(pivots))
    entries = _with_permutations(
        vectors, centre, pivots, prefix, lambda _: config.posts
    )
    return PermutationIndex(centre, pivots, prefix, config.posts, entries)


def footrule(queries: np.ndarray, rank_weights: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule distance between every query prefix and every entry prefix.

    ``rank_weights[pivot, entry]`` counts down from the prefix length to 1, and is 0 for pivots
    beyond the prefix, which all share the next rank. Since |a - b| = a + b - 2 min(a, b), only the
    query's own pivots need to be read. Terms are accumulated in uint8 and flushed before overflow.
    """
    prefix = queries.shape[1]
    shape = (len(queries), rank_weights.shape[1])
    overlap = np.zeros(shape, np.uint16)
    subtotal = np.zeros(shape, np.uint8)
    headroom = 255
    for query_weight, pivots in zip(range(prefix, 0, -1), queries.T):
        if query_weight > headroom:
            overlap += subtotal
            subtotal[:], headroom = 0, 255
        terms = rank_weights.take(pivots, axis=0)
        subtotal += np.minimum(
            terms, np.full_like(rank_weights[0], query_weight), out=terms
        )
        headroom -= query_weight
    overlap += subtotal
    return prefix * (prefix + 1) - 2 * overlap


def _decode_permutations(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return arrays.from_binary(rows["permutation"], "<u2")[1].reshape(len(rows), -1)


def _make_cost_estimator(entries: pa.Table | pa.RecordBatch, pivots: int) -> Callable:
    """Return a function that maps query permutations to the estimated cost of each entry."""
    permutations = _decode_permutations(entries)
    radii = np.minimum(entries["radius"], _MAX_RADIUS).astype("<f4")
    prefix = permutations.shape[1]
    rank_weights = np.zeros((pivots, len(permutations)), np.uint8)
    rank_weights[permutations, np.arange(len(permutations))[:, None]] = np.arange(
        prefix, 0, -1
    )
    random_baseline = np.float32(
        max(prefix * (prefix + 1) * (1 - (2 * prefix + 1) / (3 * pivots)), 1)
    )
    # The footrule grows like the distance between directions; vectors with larger norms score higher.
    return (
        lambda queries: ((footrule(queries, rank_weights) / random_baseline) ** 2 - 1)
        * radii
    )


def _is_within_cutoff(
    costs: np.ndarray, ids: np.ndarray, cutoff: np.ndarray
) -> np.ndarray:
    """Return a mask of the entries that sort at or before ``cutoff`` by cost, then id."""
    return (costs < cutoff["cost"]) | (costs == cutoff["cost"]) & (
        ids <= cutoff["vec_id"]
    )


def _best(candidates: np.ndarray, count: int) -> np.ndarray:
    """Deduplicate candidates by id and return the top ``count``, sorted by cost, then id."""
    by_id = candidates["vec_id"].argsort()
    by_id = by_id[arrays.find_run_offsets(candidates["vec_id"][by_id])[:-1]]
    if len(by_id) > count:
        costs = candidates["cost"][by_id]
        by_id = by_id.compress(~(costs > np.partition(costs, count - 1)[count - 1]))
    return candidates.take(
        by_id[candidates["cost"][by_id].argsort(kind="stable")[:count]]
    )


def _pack_candidates(costs: np.ndarray, ids: np.ndarray, dtype: np.dtype) -> np.ndarray:
    candidates = np.empty(len(ids), dtype)
    candidates["cost"], candidates["vec_id"] = costs, ids
    return candidates


def _build_candidate_table(
    queries: pa.Table, candidate_lists: Iterable[np.ndarray]
) -> pa.Table:
    packed = pa.array(
        [candidates.tobytes() or None for candidates in candidate_lists], pa.binary()
    )
    return pa.table(
        {"vec_id": queries["vec_id"][: len(packed)], "candidates": packed}
    ).drop_null()


def _rank_block(
    pivots: int, posts: int, shortlist: int, queries: pa.Table, entries: pa.Table
) -> pa.Table:
    """Select each query's shortlist candidates from one block of entries by footrule cost.

    If the shortlist is already full, entries must beat its ``last`` candidate. Entries that also
    appear in one of the query's nearer posting lists are handled there and skipped here.
    """

    def generate_candidates() -> Iterable[np.ndarray]:
        estimate_costs = _make_cost_estimator(entries, pivots)
        no_cutoff = _pack_candidates([np.inf], [0], _CANDIDATE).tobytes()
        ids = np.asarray(entries["vec_id"])
        list_ids = _decode_permutations(entries)[:, :posts]
        for batch in queries.combine_chunks().to_batches(_STRIP):
            permutations = _decode_permutations(batch)
            is_nearer = np.zeros((len(batch), pivots), bool)
            precedes_pivot = (
                np.cumsum(permutations == entries["pivot"][0].as_py(), axis=1) == 0
            )
            np.put_along_axis(is_nearer, permutations, precedes_pivot, axis=1)
            is_eligible = ~is_nearer.T[list_ids].any(axis=1).T & (
                ids != np.asarray(batch["vec_id"])[:, None]
            )
            cutoffs = b"".join(
                cutoff or no_cutoff for cutoff in batch["last"].to_pylist()
            )
            costs = estimate_costs(permutations)
            is_candidate = is_eligible & _is_within_cutoff(
                costs, ids, np.frombuffer(cutoffs, _CANDIDATE)[:, None]
            )
            flat_indices = np.flatnonzero(is_candidate)
            candidates = _pack_candidates(
                costs.take(flat_indices), ids[flat_indices % len(ids)], _CANDIDATE
            )
            for query_candidates in np.split(
                candidates, np.count_nonzero(is_candidate, axis=1).cumsum()[:-1]
            ):
                yield (
                    _best(query_candidates, shortlist)
                    if len(query_candidates) > shortlist
                    else query_candidates
                )

    return _build_candidate_table(
        queries, generate_candidates() if len(queries) and len(entries) else []
    )


def _score_block(k: int, queries: pa.Table, entries: pa.Table) -> pa.Table:
    """Return each query's top k ``candidates`` in a block by inner product (null scores all)."""

    def score_candidates() -> Iterable[np.ndarray]:
        vectors = _matrix(entries["embedding"])
        ids = np.asarray(entries["vec_id"])
        rows = zip(queries["vec_id"].to_pylist(), queries["candidates"].to_pylist())
        for (query_id, packed_ids), query in zip(rows, _matrix(queries["embedding"])):
            candidate_ids = (
                np.frombuffer(packed_ids, np.int64)
                if packed_ids
                else ids[ids != query_id]
            )
            products = vectors.take(
                indices := ids.searchsorted(np.sort(candidate_ids)), axis=0
            )
            products *= query
            yield _best(
                _pack_candidates(-products.sum(axis=1), ids[indices], _SCORED), k
            )

    entries = entries.sort_by("vec_id")
    return _build_candidate_table(
        queries, score_candidates() if len(queries) and len(entries) else []
    )


def _merged(
    candidate_lists: DataFrame, count: int, dtype: np.dtype = _CANDIDATE
) -> DataFrame:
    """Merge each query's lists of ``candidates``, keeping the top ``count``."""

    def merge(group: pa.Table) -> pa.Table:
        return _build_candidate_table(
            group, [_best(arrays.from_binary(group["candidates"], dtype)[1], count)]
        )

    return store(candidate_lists.groupBy("vec_id").applyInArrow(merge, _LISTED))


def _cogroup_blocks(
    queries: DataFrame, entries: DataFrame, compare: Callable, *keys: str
) -> DataFrame:
    blocks = (
        df.groupBy(*keys, "entry_block", "query_block") for df in (queries, entries)
    )
    return (
        next(blocks)
        .cogroup(next(blocks))
        .applyInArrow(lambda left, right: compare(left, right), _LISTED)
    )


def _explode_block_ids(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def _count_rows_per_pivot(rows: DataFrame, pivots: int) -> np.ndarray:
    """Count the rows assigned to each pivot. Collects one count per pivot to the driver."""
    sizes = dict(rows.select(F.explode("files")).groupBy("col").count().collect())
    return np.array([sizes.get(pivot, 0) for pivot in range(pivots)])


def _count_blocks_per_pivot(sizes: np.ndarray, block_rows: int) -> Column:
    """Return a column with the number of blocks needed for each row's ``pivot``."""
    block_counts = [ceil(size / block_rows) for size in sizes.tolist()]
    return F.from_json(F.lit(str(block_counts)), "array<int>")[F.col("pivot")]


def tune_search_params(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    target: float = 0.985,
    sample_size: int = 128,
) -> SearchParams:
    """Estimate the probe count and shortlist length that each reach the ``target`` recall at k.

    Recall is measured on ``sample_size`` queries, each of which is compared with every entry.
    """
    valid_queries = _filter_valid_vectors(queries).where(
        F.size("embedding") == index.pivots.shape[1]
    )
    if not (sample := _sample_vectors(valid_queries, sample_size)):
        return SearchParams(1, k)
    ids = np.asarray(sample["vec_id"])
    vectors = _matrix(sample["embedding"])
    rankings = _rank_pivots(vectors, index.pivots)
    num_pivots = len(index.pivots)
    prefixes = rankings[:, : index.prefix]
    probe_ranks = 1 + rankings.argsort().astype(np.int16)

    def find_exact_neighbours(batches: Batches) -> Batches:
        for batch in _rebatch(batches):
            batch = batch.sort_by("vec_id")
            scores = vectors @ _matrix(batch["embedding"]).T
            top_indices = np.argsort(-scores, kind="stable")[:, : k + 1]
            query_idx = np.repeat(np.arange(len(ids)), top_indices.shape[1])
            entry_idx = top_indices.ravel()
            list_ids = arrays.from_lists(batch["files"])[1].reshape(len(batch), -1)
            matches = {
                "query": query_idx,
                "vec_id": np.asarray(batch["vec_id"])[entry_idx],
                "score": scores[query_idx, entry_idx],
                "cost": _make_cost_estimator(batch, num_pivots)(prefixes)[
                    query_idx, entry_idx
                ],
                "probes": probe_ranks[query_idx[:, None], list_ids[entry_idx]].min(
                    axis=1
                ),
            }
            yield pa.record_batch(matches).filter(matches["vec_id"] != ids[query_idx])

    schema = "query bigint, vec_id bigint, score double, cost float, probes short"
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    neighbours = index.entries.mapInArrow(find_exact_neighbours, schema).withColumn(
        "rank", rank
    )
    neighbours = neighbours.where(F.col("rank") <= k).toArrow().to_pandas().to_records()
    if not len(neighbours):
        return SearchParams(1, k)

    def count_within_cutoff(batches: Batches) -> Batches:
        """Count the entries ranked at or before each true neighbour by footrule cost."""
        counts = np.zeros(len(neighbours), np.int64)
        for batch in _rebatch(batches):
            costs = _make_cost_estimator(batch, num_pivots)(prefixes)[
                neighbours["query"]
            ]
            counts += _is_within_cutoff(
                costs, np.asarray(batch["vec_id"]), neighbours[:, None]
            ).sum(axis=1)
        yield pa.record_batch({"pair": np.arange(len(neighbours)), "rivals": counts})

    partial_counts = index.entries.mapInArrow(
        count_within_cutoff, "pair bigint, rivals bigint"
    )
    footrule_ranks = partial_counts.groupBy("pair").sum("rivals").toArrow().column(1)
    return SearchParams(
        *(
            ceil(np.quantile(ranks, target))
            for ranks in (neighbours["probes"], footrule_ranks)
        )
    )


def _build_shortlists(
    index: PermutationIndex,
    probes: DataFrame,
    sizes: np.ndarray,
    length: int,
    block_rows: int,
) -> DataFrame:
    """Return each query's top ``length`` distinct ``candidates`` by footrule across its probes.

    Postings are scanned in rounds, nearest posting lists first. The last candidate on the current
    shortlist is the cutoff for the next round, so the blocks emit only a few shortlists' worth of
    candidates, however many blocks there are.
    """
    query_counts = _count_rows_per_pivot(probes, len(sizes))
    entry_blocks, query_blocks = (
        _count_blocks_per_pivot(n, block_rows) for n in (sizes, query_counts)
    )
    postings = (
        index.entries.withColumn("pivot", F.explode("files"))
        .drop("embedding", "files")
        .where(query_blocks > 0)
        .withColumn("entry_block", F.pmod("lot", entry_blocks))
        .withColumn("query_block", _explode_block_ids(query_blocks))
    )

    def add_scan_offsets(batches: Batches) -> Batches:
        for batch in batches:
            offsets, list_ids = arrays.from_lists(batch["files"])
            cumulative_sizes = arrays.counts_to_offsets(sizes[list_ids])
            scan_offsets = cumulative_sizes[:-1] - np.repeat(
                cumulative_sizes[offsets[:-1]], np.diff(offsets)
            )
            yield batch.append_column("earlier", arrays.to_lists(offsets, scan_offsets))

    probes = probes.select("vec_id", "lot", "permutation", "files")
    probes = probes.mapInArrow(
        add_scan_offsets, f"{probes.schema.toDDL()}, earlier array<bigint>"
    )
    probes, metrics = store_with_metrics(
        probes, earlier="coalesce(max(array_max(earlier)), 0)"
    )
    rank_block = partial(_rank_block, len(sizes), index.posts, length)
    shortlists, start, end = None, 0, 3 * length
    while start <= metrics["earlier"] + sizes.max() // block_rows * block_rows:
        with_cutoffs = probes.withColumn("last", F.lit(b""))
        if shortlists:
            cutoff_expr = (
                f"substr(candidates, {(length - 1) * _CANDIDATE.itemsize + 1}) AS last"
            )
            with_cutoffs = probes.join(
                shortlists.selectExpr("vec_id", cutoff_expr), "vec_id", "left"
            )
        round_probes = (
            with_cutoffs.selectExpr(
                "* EXCEPT (files, earlier)", "inline(arrays_zip(files, earlier))"
            )
            .withColumnRenamed("files", "pivot")
            .where(entry_blocks > 0)
            .withColumn("query_block", F.pmod("lot", query_blocks))
            .withColumn("entry_block", _explode_block_ids(entry_blocks))
            .where(
                f"earlier + bigint(entry_block) * {block_rows} BETWEEN {start} AND {end - 1}"
            )
        )
        candidates = _cogroup_blocks(round_probes, postings, rank_block, "pivot")
        shortlists = _merged(
            candidates.union(shortlists) if shortlists else candidates, length
        )
        start, end = end, end * _WAVE_GROWTH
    return shortlists


def _split_candidates_by_block(blocks: int, batches: Batches) -> Batches:
    """Split each list of ``candidates`` by entry block, keeping only the ids."""
    for batch in arrays.split_batches(batches, "candidates"):
        offsets, candidates = arrays.from_binary(batch["candidates"], _CANDIDATE)
        group_keys = (
            arrays.offsets_to_row_indices(offsets) * blocks
            + _hash_ids(candidates["vec_id"]) % blocks
        )
        order = np.argsort(group_keys)
        group_offsets = arrays.find_run_offsets(group_keys[order])
        query_indices, block_ids = np.divmod(
            group_keys[order[group_offsets[:-1]]], blocks
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"].take(query_indices),
                "candidates": arrays.to_binary(
                    group_offsets, candidates["vec_id"][order]
                ),
                **{
                    name: batch[name].take(query_indices)
                    for name in ("lot", "embedding")
                },
                "entry_block": block_ids.astype(np.int32),
            }
        )


def _select_top_k(
    entries: DataFrame,
    queries: DataFrame,
    shortlists: DataFrame | None,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Score each query's shortlist, or all entries if ``shortlists`` is None, and keep the top k."""
    entry_blocks, query_blocks = (
        df.count() // block_rows + 1 for df in (entries, queries)
    )
    entries, queries = (
        df.select("vec_id", "lot", "embedding") for df in (entries, queries)
    )
    if shortlists:
        requests = shortlists.join(queries, "vec_id")
        schema = f"{requests.schema.toDDL()}, entry_block int"
        requests = requests.mapInArrow(
            partial(_split_candidates_by_block, entry_blocks), schema
        )
    else:
        requests = queries.withColumn("candidates", F.lit(None).cast("binary"))
        requests = requests.withColumn(
            "entry_block", _explode_block_ids(F.lit(entry_blocks))
        )
    blocked_entries = entries.withColumn(
        "entry_block", F.pmod("lot", F.lit(entry_blocks))
    )
    scored = _cogroup_blocks(
        requests.withColumn("query_block", F.pmod("lot", F.lit(query_blocks))),
        blocked_entries.withColumn(
            "query_block", _explode_block_ids(F.lit(query_blocks))
        ),
        partial(_score_block, k),
    )

    def explode_results(batches: Batches) -> Batches:
        for batch in batches:
            offsets, neighbours = arrays.from_binary(batch["candidates"], _SCORED)
            yield pa.record_batch(
                {
                    "query_id": batch["vec_id"].take(
                        arrays.offsets_to_row_indices(offsets)
                    ),
                    "rank": arrays.concat_ranges(1, np.diff(offsets)).astype(np.int32),
                    "vec_id": neighbours["vec_id"].copy(),
                    "score": -neighbours["cost"],
                }
            )

    return _merged(scored, k, _SCORED).mapInArrow(explode_results, _FOUND)


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    effort: SearchParams | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` entries by inner product, excluding its own id.

    ``effort`` defaults to the result of ``tune_search_params``; a query whose posting lists are
    nearly empty probes more of them. The output columns are ``query_id``, ``rank`` (1-based, ties
    broken by the smaller id), ``vec_id`` and ``score`` (double precision).

    Each query gets ``k`` rows, or all other entries if there are fewer. Queries that
    ``build_index`` would drop get no rows.
    """
    effort = effort or tune_search_params(index, queries, k)
    sizes = _count_rows_per_pivot(index.entries, len(index.pivots))
    # This many postings guarantee at least k distinct entries besides the query itself.
    min_postings = (k + 1) * index.posts

    def count_probes(rankings: np.ndarray) -> np.ndarray:
        return np.maximum(
            effort.probes,
            1 + (sizes[rankings].cumsum(axis=1) < min_postings).sum(axis=1),
        )

    probes = _with_permutations(
        _filter_valid_vectors(queries), 0.0, index.pivots, index.prefix, count_probes
    )
    shortlists = _build_shortlists(
        index, probes, sizes, max(effort.shortlist, k), block_rows
    )
    return _select_top_k(index.entries, probes, shortlists, k, 4 * block_rows)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Index ``vectors`` and ``search`` them, matching each query to vectors of the same dimension.

    A table that mixes embeddings from several models gets one index per dimension, so no row is
    dropped because of its dimension. Collects one row per dimension to the driver.
    """
    dim_col = F.size("embedding")
    query_dims = sorted(
        dim
        for (dim,) in _filter_valid_vectors(queries)
        .select(dim_col)
        .distinct()
        .collect()
    )
    return union_all(
        search(
            build_index(vectors.where(dim_col == dim), config),
            queries.where(dim_col == dim),
            k,
        )
        for dim in query_dims or [0]
    )


def exact_search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Run a brute-force ``search``, comparing every query block with every entry block."""
    index = build_index(vectors, IndexConfig(pivots=1, prefix=1, posts=1))
    prepared_queries = _with_permutations(
        _filter_valid_vectors(queries), 0.0, index.pivots, 1, lambda _: 1
    )
    return _select_top_k(index.entries, prepared_queries, None, k, BLOCK_ROWS)


def compute_recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that a search found, or 1 if there are none."""
    hits = found.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1D)")).first()[0]
