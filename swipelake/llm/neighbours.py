"""Approximate nearest neighbour search using a random-projection forest with exact reranking.

The forest is fitted on a bounded sample and broadcast. Each vector is then shuffled once, along
with its leaf id in each tree. The upper nodes of the first tree define regions, which are
concatenated and split into cells of bounded size; this coalesces small regions and splits skewed
ones. A query is routed only to the regions that have vectors in the leaves it probes. Each
candidate is scored once, even if several trees return it, and the per-cell top-k are merged.

The number of leaves to probe is tuned at runtime. A bounded sample of queries is answered by brute
force, and the search depth that reaches the target recall on that sample is used for all queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    col,
    exists,
    forall,
    lit,
    mode,
    nvl,
    row_number,
)

from swipelake.functions.hashing import uniform_hash
from swipelake.llm.arrays import (
    to_list_array,
    expand_runs,
    mix64,
    sizes_to_offsets,
    run_offsets,
    sorted_distinct,
)
from swipelake.llm.projection_forest import ProjectionForest
from swipelake.llm.tasks import Columns, map_partitions, get_shuffle_partitions

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_ROUTED_SCHEMA = "cell long, is_query boolean, vec_id long, leaves array<int>, opened binary, vector {}"
_NUM_REGIONS = 1024
_MIN_CELL_ROWS, _MAX_CELL_VALUES = 1024, 1 << 21
_VALUES_AT_ONCE, _CACHED_VALUES = 1 << 18, 1 << 15


@dataclass(frozen=True)
class ForestOptions:
    """Settings for fitting the forest and tuning the search depth.

    The forest is fitted on at most ``sample_values`` vector components, down to ``leaf_size``
    sample vectors per leaf. Up to ``trial_queries`` queries are used to tune for ``recall``.
    """

    trees: int = 6
    leaf_size: int = 32
    sample_values: int = 1 << 21
    recall: float = 0.96
    trial_queries: int = 128
    seed: int = 0


@dataclass(frozen=True)
class _CellLayout:
    """Assignment of regions to fixed-size cells, used to route vectors and queries.

    Region ``i`` covers positions ``starts[i]:starts[i + 1]``, and each cell has ``size`` positions.
    Leaf ``j`` has ``leaf_rows[j]`` vectors, and ``reached[j]`` is a bitmap of their regions.
    """

    starts: np.ndarray
    size: int
    leaf_rows: np.ndarray
    reached: np.ndarray

    def of_rows(self, regions: np.ndarray, ids: np.ndarray) -> np.ndarray:
        region_sizes = np.maximum(self.starts[regions + 1] - self.starts[regions], 1)
        return (
            self.starts[regions]
            + mix64(ids.view(np.uint64)).view(np.int64) % region_sizes
        ) // self.size

    def of_leaves(self, probe_mask: np.ndarray) -> np.ndarray:
        region_bitmap = np.bitwise_or.reduce(self.reached[probe_mask]).view(np.uint8)
        regions = np.flatnonzero(np.unpackbits(region_bitmap, bitorder="little"))
        first = self.starts[regions] // self.size
        last = (self.starts[regions + 1] - 1) // self.size
        region_idx, cell_offset = expand_runs(last - first + 1)
        return sorted_distinct(first[region_idx] + cell_offset)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    options: ForestOptions = ForestOptions(),
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the exact Euclidean distance. Ties are broken by the smaller id, and
    vectors with the same id as the query are excluded.

    Rows are dropped if their id is null, or their vector is null, is all zeros, has a null or
    non-finite component, or does not match the most common dimension in ``vectors``. Duplicate ids
    count once, at their minimum distance. Other columns are ignored. Empty input returns no rows.
    """
    spark = vectors.sparkSession
    queries, vectors, dimension = _prepare_vectors(queries, vectors)
    _, sample = _sample_vectors(
        vectors, max(2, options.sample_values // dimension), options.seed
    )
    if not len(sample):
        return _global_top_k(spark.createDataFrame([], _CANDIDATE_SCHEMA), k)
    fitted_forest = ProjectionForest.grow(
        sample, options.trees, options.leaf_size, options.seed
    )
    forest = spark.sparkContext.broadcast(fitted_forest)

    layout = spark.sparkContext.broadcast(
        _build_cell_layout(vectors, forest, dimension)
    )
    depth = _tune_search_depth(queries, vectors, forest, k, options)
    min_rows = options.trees * (k + 1)

    def route_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, matrix in _iter_matrices(batches):
            leaves = forest.value.leaves_of(matrix)
            regions = _leaf_to_region(leaves[:, 0], forest.value)
            yield {
                "cell": layout.value.of_rows(regions, batch["vec_id"].to_numpy()),
                "is_query": np.zeros(len(batch), bool),
                "vec_id": batch["vec_id"],
                "leaves": to_list_array(
                    np.arange(len(batch) + 1) * options.trees, leaves.ravel()
                ),
                "opened": pa.nulls(len(batch)),
                "vector": batch["vector"],
            }

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, matrix in _iter_matrices(batches):
            for row, query in enumerate(matrix):
                probe_mask = _build_probe_mask(
                    forest.value, query, depth, layout.value.leaf_rows, min_rows
                )
                cells = layout.value.of_leaves(probe_mask)
                bitmap = np.packbits(probe_mask).tobytes()
                chunk_size = max(1, _VALUES_AT_ONCE // (dimension + len(bitmap)))
                for cell_chunk in np.split(
                    cells, range(chunk_size, len(cells), chunk_size)
                ):
                    replicas = batch.take(np.full(len(cell_chunk), row))
                    yield {
                        "cell": cell_chunk,
                        "is_query": np.ones(len(cell_chunk), bool),
                        "vec_id": replicas["vec_id"],
                        "leaves": pa.nulls(len(cell_chunk)),
                        "opened": [bitmap] * len(cell_chunk),
                        "vector": replicas["vector"],
                    }

    vector_schema = _ROUTED_SCHEMA.format(dict(vectors.dtypes)["vector"])
    query_schema = _ROUTED_SCHEMA.format(dict(queries.dtypes)["vector"])
    routed_df = map_partitions(vectors, route_vectors, vector_schema).unionByName(
        map_partitions(queries, route_queries, query_schema)
    )
    num_partitions = get_shuffle_partitions(spark)
    partitioned_df = routed_df.repartitionById(
        num_partitions, (col("cell") % num_partitions).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("cell", "is_query")
    return _global_top_k(
        map_partitions(
            sorted_df, lambda batches: _rerank(batches, k), _CANDIDATE_SCHEMA
        ),
        k,
    )


def measure_recall(
    neighbours: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    sample_size: int = 1000,
) -> float:
    """Estimate the recall@k of ``neighbours`` on at most ``sample_size`` random queries."""
    queries, vectors, _ = _prepare_vectors(queries, vectors)
    exact_df = _brute_force_search(
        *_sample_vectors(queries, sample_size, seed=1), vectors, k
    )
    hits_df = neighbours.select("query_id", "vec_id", lit(1.0).alias("hit"))
    recall_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left").agg(
        avg(nvl("hit", lit(0.0)))
    )
    recall = recall_df.first()[0]
    return 1.0 if recall is None else recall


def _prepare_vectors(
    queries: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the valid rows of both inputs as ``vec_id`` and ``vector``, plus their dimension."""

    def filter_valid(df: DataFrame) -> DataFrame:
        projected_df = df.select(
            col("vec_id").cast("long"), col("embedding").alias("vector")
        )
        is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
        is_nonzero = exists("vector", lambda value: value != 0)
        return projected_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)

    queries = filter_valid(queries)
    vectors = filter_valid(vectors)
    dimension = vectors.agg(mode(F.size("vector"), deterministic=True)).first()[0] or 1
    matches_dimension = F.size("vector") == dimension
    return (
        queries.filter(matches_dimension),
        vectors.filter(matches_dimension),
        dimension,
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(float)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _iter_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        chunk_size = max(1, _VALUES_AT_ONCE // len(batch["vector"][0]))
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, _to_matrix(chunk["vector"])


def _sample_vectors(
    df: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most ``size`` ids and vectors. A hash prefilter keeps each task's output small."""
    sample_key = uniform_hash("vec_id", seed=seed)
    prefiltered_df = df.filter(sample_key * df.count() < 2 * size + 100)
    sample = prefiltered_df.orderBy(sample_key, "vector").limit(size).toArrow()
    return sample["vec_id"].to_numpy(), _to_matrix(sample["vector"].combine_chunks())


def _leaf_to_region(
    first_tree_leaves: np.ndarray, forest: ProjectionForest
) -> np.ndarray:
    return first_tree_leaves * _NUM_REGIONS // forest.leaves_per_tree


def _build_cell_layout(
    vectors: DataFrame, forest: Broadcast[ProjectionForest], dimension: int
) -> _CellLayout:
    """Aggregate row counts and region bitmaps per leaf. The result is bounded by forest size."""
    words_per_leaf = _NUM_REGIONS // 64

    def compute_leaf_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts, bitmaps = np.zeros((2, forest.value.leaves * words_per_leaf), np.int64)
        for _, matrix in _iter_matrices(batches):
            leaves = forest.value.leaves_of(matrix)
            word, bit = np.divmod(_leaf_to_region(leaves[:, :1], forest.value), 64)
            np.add.at(counts, leaves * words_per_leaf + word, 1)
            np.bitwise_or.at(bitmaps, leaves * words_per_leaf + word, 1 << bit)
        slots = np.flatnonzero(counts)
        yield {"slot": slots, "rows": counts[slots], "marks": bitmaps[slots]}

    partial_df = map_partitions(
        vectors, compute_leaf_stats, "slot long, rows long, marks long"
    )
    stats = partial_df.groupBy("slot").agg(F.sum("rows"), bit_or("marks")).toArrow()
    slots, *totals = (column.to_numpy() for column in stats.columns)
    table = np.zeros((2, forest.value.leaves * words_per_leaf), "<i8")
    table[:, slots] = totals
    counts, region_bitmaps = table.reshape(2, -1, words_per_leaf)

    leaf_rows = counts.sum(axis=1)
    first_tree = np.arange(forest.value.leaves_per_tree)
    region_rows = np.bincount(
        _leaf_to_region(first_tree, forest.value), leaf_rows[first_tree], _NUM_REGIONS
    )
    starts = sizes_to_offsets(region_rows.astype(np.int64))
    rows_per_partition = max(
        _MIN_CELL_ROWS, ceil(starts[-1] / get_shuffle_partitions(vectors.sparkSession))
    )
    cell_size = min(rows_per_partition, max(1, _MAX_CELL_VALUES // dimension))
    return _CellLayout(starts, cell_size, leaf_rows, region_bitmaps)


def _tune_search_depth(
    queries: DataFrame,
    vectors: DataFrame,
    forest: Broadcast[ProjectionForest],
    k: int,
    options: ForestOptions,
) -> int:
    """Return the number of leaves to probe to reach the target recall on sampled queries."""
    ids, trial_queries = _sample_vectors(queries, options.trial_queries, options.seed)
    if not len(ids):
        return 0
    exact_df = _brute_force_search(ids, trial_queries, vectors, k).select(
        "query_id", "vec_id"
    )
    neighbours = (
        vectors.join(broadcast(exact_df), "vec_id")
        .dropDuplicates(exact_df.columns)
        .toArrow()
    )
    if not len(neighbours):
        return 0
    leaf_ids = forest.value.leaves_of(_to_matrix(neighbours["vector"].combine_chunks()))
    query_ids = neighbours["query_id"].to_numpy()
    depths = []
    for query_id, query in zip(ids, trial_queries, strict=True):
        leaf_ranks = np.argsort(list(forest.value.nearest_leaves(query)))
        depths.append(leaf_ranks[leaf_ids[query_ids == query_id]].min(axis=1) + 1)
    return int(np.quantile(np.concatenate(depths), options.recall, method="higher"))


def _build_probe_mask(
    forest: ProjectionForest,
    query: np.ndarray,
    depth: int,
    leaf_sizes: np.ndarray,
    min_rows: int,
) -> np.ndarray:
    """Return a mask of the ``depth`` nearest leaves, adding more until they cover ``min_rows``."""
    leaves = forest.nearest_leaves(query)
    probed_leaves = list(islice(leaves, depth))
    row_count = leaf_sizes[probed_leaves].sum()
    while row_count < min_rows and (leaf := next(leaves, None)) is not None:
        probed_leaves.append(leaf)
        row_count += leaf_sizes[leaf]
    mask = np.zeros(forest.leaves, bool)
    mask[probed_leaves] = True
    return mask


def _brute_force_search(
    ids: np.ndarray, queries: np.ndarray, vectors: DataFrame, k: int
) -> DataFrame:
    """Find the exact nearest neighbours of a small set of queries in a single scan."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, matrix in _iter_matrices(batches):
            vec_ids, rows = batch["vec_id"].to_numpy(), np.arange(len(batch))
            scored = zip(
                ids, (_compute_distances(query, matrix, rows) for query in queries)
            )
            yield _joined(
                [
                    _local_top_k(query_id, vec_ids, distances, k)
                    for query_id, distances in scored
                ]
            )

    return _global_top_k(map_partitions(vectors, scan_partition, _CANDIDATE_SCHEMA), k)


def _rerank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    """Rerank candidates, buffering one cell's vectors at a time and streaming its queries."""
    for _, chunks in groupby(
        _split_by_cell_and_role(batches), lambda chunk: chunk["cell"][0].as_py()
    ):
        cell_batch = None
        for is_query, group in groupby(
            chunks, lambda chunk: chunk["is_query"][0].as_py()
        ):
            if not is_query:
                cell_batch = pa.concat_batches(list(group))
            elif cell_batch is not None:
                yield from _search_cell(cell_batch, group, k)


def _split_by_cell_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = run_offsets(np.asarray(batch["cell"]), np.asarray(batch["is_query"]))
        yield from (batch.slice(start, end - start) for start, end in pairwise(offsets))


def _search_cell(
    cell_batch: pa.RecordBatch, query_batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[Columns]:
    ids = cell_batch["vec_id"].to_numpy()
    matrix = _to_matrix(cell_batch["vector"])
    leaf_ids = (
        cell_batch["leaves"]
        .flatten()
        .to_numpy()
        .reshape(len(cell_batch), -1)
        .T.astype(np.intp, order="C")
    )
    for batch, queries in _iter_matrices(query_batches):
        results = []
        for query_id, query, bitmap in zip(
            batch["vec_id"].to_numpy(), queries, batch["opened"]
        ):
            probe_mask = np.unpackbits(np.frombuffer(bitmap.as_py(), np.uint8)).view(
                bool
            )
            rows = np.flatnonzero(probe_mask[leaf_ids].any(axis=0))
            results.append(
                _local_top_k(
                    query_id, ids[rows], _compute_distances(query, matrix, rows), k
                )
            )
        yield _joined(results)


def _compute_distances(
    query: np.ndarray, matrix: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute the Euclidean distance to each of ``rows``, in chunks that fit in the CPU cache."""
    squared_distances = np.empty(len(rows))
    chunk_size = max(1, _CACHED_VALUES // len(query))
    for start in range(0, len(rows), chunk_size):
        diffs = matrix.take(rows[start : start + chunk_size], axis=0)
        diffs -= query
        squared_distances[start : start + chunk_size] = np.einsum(
            "nd,nd->n", diffs, diffs
        )
    return np.sqrt(squared_distances)


def _local_top_k(
    query_id: int, ids: np.ndarray, distances: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """Return the ``k`` nearest distinct ids and their distances, excluding ``query_id``.

    Only the nearest rows and their ties are sorted, unless they have fewer than ``k`` distinct ids.
    """
    rows = np.flatnonzero(ids != query_id)
    if len(rows) > k:
        top_rows = rows[distances[rows] <= np.partition(distances[rows], k)[k]]
        rows = top_rows if len(sorted_distinct(ids[top_rows])) >= k else rows
    nearest = {}
    for row in rows[np.lexsort((ids[rows], distances[rows]))]:
        if len(nearest) == k:
            break
        nearest.setdefault(ids[row], distances[row])
    return [(query_id, vec_id, distance) for vec_id, distance in nearest.items()]


def _joined(results: list[list[tuple[int, int, float]]]) -> Columns:
    names = "query_id", "vec_id", "score"
    return {
        name: [row[i] for rows in results for row in rows]
        for i, name in enumerate(names)
    }


def _global_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
