import numpy as np
import pytest
from pyspark.sql import functions as F

from policymill.llm.impact_search import ImpactIndex, quantize, search_top_k
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


@pytest.mark.parametrize("spread", [0.6, 8, 5000, 30_000_000])
def test_top_k_matches_brute_force(table, spread):
    vectors = (
        np.random.default_rng(6).normal(0, spread, (1200, 12)).round().astype(np.int64)
    )
    vectors[::3] = vectors[7]
    vectors[14] = 0
    vectors_df = table(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    top_k_df = search_top_k(
        vectors_df,
        vectors_df.where("vec_id % 7 = 0"),
        k=5,
        shard_rows=500,
        block_queries=60,
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(
        vectors, range(0, 1200, 7), 5
    )


def test_search_terminates_early_when_high_impact_postings_determine_top_k():
    rng = np.random.default_rng(7)
    vectors = rng.integers(-40, 41, (3000, 32)) + 1000 * (rng.random((3000, 32)) < 0.05)
    index = ImpactIndex(vectors)
    queries = rng.integers(0, 100, (10, 32))
    _, _, scores = index.search(queries, 5, np.zeros((3000, 10), bool))
    assert scores.tolist() == np.sort(queries @ vectors.T)[:, :-6:-1].ravel().tolist()
    assert index.postings_read < 0.1 * vectors.size * len(queries)


def test_handles_edge_case_vectors(table):
    nan, inf = float("nan"), float("inf")
    embeddings = [
        [1.0, -0.01],
        [0.5],
        [],
        None,
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1e30, 1.0],
        [1e9, 0.0],
    ]
    embeddings_df = table(
        [*enumerate(embeddings), (1, [0.5]), (None, [1.0, 1.0])],
        "vec_id bigint, embedding array<float>",
    )
    vectors_df = embeddings_df.withColumn("vector", quantize(F.col("embedding"), 64))
    assert collect_sorted_rows(
        search_top_k(vectors_df, vectors_df.where("vec_id != 1"), k=20)
    ) == [
        (0, 1, 8, 64 * 64 * 10**9),
        (0, 2, 1, 64 * 32),
        (0, 3, 2, 0),
        (2, 1, 0, 0),
        (2, 2, 1, 0),
        (2, 3, 8, 0),
        (8, 1, 0, 64 * 64 * 10**9),
        (8, 2, 1, 32 * 64 * 10**9),
        (8, 3, 2, 0),
    ]
    with_self_match_df = search_top_k(
        vectors_df, vectors_df.where("vec_id = 0"), 2, skip_own_id=False
    )
    assert collect_sorted_rows(with_self_match_df) == [
        (0, 1, 8, 64 * 64 * 10**9),
        (0, 2, 0, 64 * 64 + 1),
    ]


def test_large_components_are_included_and_scores_clamp_to_bigint_range(table):
    int64_min, int64_max = -(2**63), 2**63 - 1
    extreme_vectors = [
        [int64_max] * 3,
        [int64_min] * 3,
        [2**62, -(2**62), 1],
        [2**40, 2**40, 7],
        [int64_min, 0, 0],
        [-(2**50)] * 3,
    ]
    vectors = np.array(
        extreme_vectors + np.random.default_rng(8).integers(-3, 4, (200, 3)).tolist(),
        object,
    )
    expected = []
    for query_id in range(20):
        scores = (vectors @ vectors[query_id]).clip(int64_min, int64_max)
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:3], start=1)
        ]
    vectors_df = table(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    assert (
        collect_sorted_rows(
            search_top_k(
                vectors_df,
                vectors_df.where("vec_id < 20"),
                k=3,
                shard_rows=70,
                block_queries=7,
            )
        )
        == expected
    )


def test_returns_no_rows_without_candidates_or_queries(table):
    single_row_df = table([(1, [])], VECTORS_SCHEMA)
    empty_df = table([], VECTORS_SCHEMA)
    assert [
        search_top_k(vectors_df, queries_df, 3).count()
        for vectors_df, queries_df in [
            (single_row_df, single_row_df),
            (single_row_df, empty_df),
            (empty_df, single_row_df),
        ]
    ] == [0, 0, 0]
