"""Exact top-k inner product search using score-at-a-time traversal of impact-ordered indexes.

Rows are partitioned into shards and queries into blocks; a task searches one shard for one block. Its index groups
vector components into segments, one per dimension and quantized impact (Anh and Moffat, "Pruned Query Evaluation
Using Pre-Computed Impacts", SIGIR 2006). Segments are added to the accumulators in descending impact order. The error
in a row's partial score is bounded by the query norm times the norm of the row's unprocessed residual. A query
terminates early once these bounds prune all but a few top-k candidates, which are then rescored exactly. Each shard
emits only k rows per query, and nothing is broadcast or collected.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.functions.columns import column
from policymill.llm.batches import concat_ranges, find_run_starts, ship_package
from policymill.operators.frames import require_columns
from policymill.operators.ranking import top_n_per_group
from policymill.sources.scratch import stage

_IMPACT_LEVELS = 64
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 16_384
# A query terminates early once at most this many candidates remain per requested result.
_RESCORED_PER_RESULT = 16
_BIGINT = np.iinfo(np.int64)


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null, non-finite or overflows bigint."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    is_valid = F.forall(
        scaled, lambda x: x.isNotNull() & (x >= -(2.0**63)) & (x < 2.0**63)
    )
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    matrix = np.zeros((len(vectors), width), np.int64)
    flat_indices = concat_ranges(
        np.arange(len(vectors)) * width, pc.list_value_length(vectors).to_numpy()
    )
    matrix.flat[flat_indices] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _compute_row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, rounded up. Falls back to Python integers if any norm overflows int64."""
    norms = np.ceil(np.linalg.norm(matrix, axis=1) * (1 + 1e-9))
    return (
        norms.astype(np.int64)
        if norms.max(initial=0) < 2.0**63
        else np.frompyfunc(int, 1, 1)(norms)
    )


def _clamp_to_bigint(values: np.ndarray) -> np.ndarray:
    """Clamp Python integers to the bigint range. Clamping is monotonic, so bounds remain valid."""
    return (
        values.clip(_BIGINT.min, _BIGINT.max).astype(np.int64)
        if values.dtype == object
        else values
    )


def _kth_largest_lower_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each column's k-th largest value, or its minimum if there are fewer than k rows.

    Rows are split into groups, and the bound is the k-th largest group maximum.
    """
    group_size = max(len(values) // (_RESCORED_PER_RESULT * k), 1)
    num_groups = len(values) // group_size
    group_maxima = (
        values[: num_groups * group_size]
        .reshape(num_groups, group_size, -1)
        .max(axis=1)
    )
    return np.sort(group_maxima, axis=0)[max(num_groups - k, 0)]


class ImpactIndex:
    """An inverted index over one shard, with posting segments in descending impact order."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        magnitudes = np.abs(vectors).astype(np.uint64)
        step = max(ceil(int(magnitudes.max(initial=0)) / _IMPACT_LEVELS), 1)
        levels = (magnitudes // step).astype(np.int64)
        impacts = np.sign(vectors) * levels * step
        dimensions, rows = np.nonzero(levels.T)
        order = np.lexsort((impacts[rows, dimensions], -levels[rows, dimensions]))
        dimensions, rows = dimensions[order], rows[order]
        starts = find_run_starts(
            impacts[rows, dimensions] * vectors.shape[1] + dimensions
        )
        segments = [
            (
                int(impacts[rows[start], dimensions[start]]),
                dimensions[start],
                rows[start:end],
            )
            for start, end in zip(starts, [*starts[1:], len(rows)])
        ]
        # Early termination is checked each time the impact halves. A tier holds its segments and the rows' residual
        # norms after those segments are processed.
        self.tiers = []
        for min_level in (
            2**power for power in reversed(range(_IMPACT_LEVELS.bit_length()))
        ):
            tier = [
                segment
                for segment in segments
                if min_level <= abs(segment[0]) // step < 2 * min_level
            ]
            if tier or min_level == 1:
                self.tiers.append(
                    (
                        tier,
                        _compute_row_norms(
                            vectors - np.where(levels >= min_level, impacts, 0)
                        ),
                    )
                )
        self.longest = int(_compute_row_norms(vectors).max(initial=1))
        self.postings_read = 0

    def _extreme(self, queries: np.ndarray) -> int:
        """Return an upper bound on the magnitude of any accumulator, error bound or difference of the two."""
        return 2 * int(_compute_row_norms(queries).max(initial=1)) * self.longest

    def possible_members(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate (query, row) pairs covering each query's top k. `excluded[row, query]` masks out a pair."""
        query_norms = _compute_row_norms(queries)
        score_bound = self._extreme(queries)
        dtype = np.min_scalar_type(-score_bound - 1)
        active, weights = np.arange(len(queries)), np.ascontiguousarray(
            queries.T, dtype
        )
        scores = np.zeros((len(self.vectors), len(queries)), dtype)

        for tier_num, (segments, residual_norms) in enumerate(self.tiers, start=1):
            for impact, dimension, rows in segments:
                scores[rows] += weights[dimension] * impact
                self.postings_read += len(rows) * len(active)
            max_error = np.outer(
                residual_norms.astype(dtype), query_norms[active].astype(dtype)
            )
            cutoff = _kth_largest_lower_bound(
                _clamp_to_bigint(np.where(excluded, -score_bound, scores - max_error)),
                k,
            )
            candidates = (_clamp_to_bigint(scores + max_error) >= cutoff) & ~excluded
            done = (
                candidates.sum(axis=0, dtype=np.int32) <= _RESCORED_PER_RESULT * k
            ) | (tier_num == len(self.tiers))
            if done.any():
                rows, active_idx = np.divmod(
                    np.flatnonzero(candidates & done), len(active)
                )
                yield np.stack([active[active_idx], rows])
                if done.all():
                    return
                active = active[~done]
                weights, scores, excluded = (
                    matrix.compress(~done, axis=1)
                    for matrix in (weights, scores, excluded)
                )

    def search(self, queries: np.ndarray, k: int, excluded: np.ndarray) -> np.ndarray:
        """Return each query's top k as a 3 x n array of query index, row index and exact score.

        Ties are broken by the lower row index.
        """
        query_idx, rows = np.hstack(list(self.possible_members(queries, k, excluded)))
        scores = np.zeros(len(rows), np.int64)
        queries = (
            queries.astype(object) if self._extreme(queries) > _BIGINT.max else queries
        )
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            scores[batch] = _clamp_to_bigint(
                np.einsum(
                    "ij,ij->i", queries[query_idx[batch]], self.vectors[rows[batch]]
                )
            )
        results = np.stack([query_idx, rows, scores])[
            :, np.lexsort((rows, ~scores, query_idx))
        ]
        return results[
            :, np.arange(len(rows)) - np.searchsorted(results[0], results[0]) < k
        ]


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if shard.num_rows and query_block.num_rows:
        shard = shard.sort_by("id")
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (shard, query_block)
        )
        index = ImpactIndex(_to_padded_matrix(shard["vector"], width))
        row_ids = shard["id"].to_numpy()
        for start in range(0, query_block.num_rows, _QUERY_BATCH_SIZE):
            batch = query_block.slice(start, _QUERY_BATCH_SIZE)
            query_ids = batch["id"].to_numpy()
            excluded = np.equal.outer(row_ids, query_ids) & skip_own_id
            query_idx, rows, scores = index.search(
                _to_padded_matrix(batch["vector"], width), k, excluded
            )
            results.append(np.stack([query_ids[query_idx], row_ids[rows], scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = column(vector_column).cast("array<bigint>")
    valid_vector = F.when(
        column(id_column).isNotNull() & F.forall(vector, lambda x: x.isNotNull()),
        F.array(vector),
    )
    input_df = require_columns(df, [id_column, vector_column])
    return stage(
        input_df.select(
            column(id_column).cast("bigint").alias("id"),
            F.explode(valid_vector).alias("vector"),
        ).distinct()
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = 8192,
    block_queries: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return each query's top k rows by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both tables must have an integer id and an integer vector; see `quantize`. Ties are broken by the smaller id, and a
    query returns all rows if there are fewer than k. With `skip_own_id`, rows with the query's own id are excluded.

    Rows with a null id, vector or component are dropped. Inner products are exact for components of any size; scores
    outside the bigint range are clamped to it. Short or empty vectors are zero-padded. Rows are deduplicated, and the
    results of different queries that share an id are ranked together. Other columns are ignored, and the result is
    empty if either table is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(vectors.sparkSession)
    vector_df, query_df = (
        _select_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    num_shards = max(ceil(vector_df.count() / shard_rows), 1)
    num_blocks = max(ceil(query_df.count() / block_queries), 1)
    num_partitions = min(
        num_shards * num_blocks,
        max(
            num_shards,
            int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
    )

    def replicate(
        df: DataFrame,
        num_buckets: int,
        bucket_stride: int,
        num_copies: int,
        copy_stride: int,
    ) -> DataFrame:
        first_cell = F.pmod(F.hash("id", "vector"), F.lit(num_buckets)) * bucket_stride
        cells = F.sequence(
            first_cell, first_cell + (num_copies - 1) * copy_stride, F.lit(copy_stride)
        )
        return df.withColumn("cell", F.explode(cells)).repartitionById(
            num_partitions, "cell"
        )

    top_k_per_shard = (
        replicate(vector_df, num_shards, num_blocks, num_blocks, 1)
        .groupBy("cell")
        .cogroup(
            replicate(query_df, num_blocks, 1, num_shards, num_blocks).groupBy("cell")
        )
        .applyInArrow(
            lambda shard, query_block: _search_shard(
                shard, query_block, k, skip_own_id
            ),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    top_k = top_n_per_group(
        top_k_per_shard, k, [F.desc("score"), "vec_id"], ["query_id"]
    )
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
