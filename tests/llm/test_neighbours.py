"""Test nearest neighbour search against a brute-force reference."""

import numpy as np

from order_insights.llm import plans
from order_insights.llm.neighbours import build_index, nearest_neighbours
from order_insights.llm.vantage_tree import VantageTree
from tests.llm.support import read_arrow_table, with_conflicting_columns
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    normalized = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
    }
    for query_id in query_ids:
        candidates = [
            vec_id
            for vec_id in normalized
            if vec_id != query_id
            and len(normalized[vec_id]) == len(normalized[query_id])
        ]
        ranked = sorted(
            (-float(sum(normalized[query_id] * normalized[vec_id])), vec_id)
            for vec_id in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_plan_reaches_90_percent_recall_with_exact_scores(spark, sample):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_arrow_table(sample, "embeddings").to_pylist()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    ground_truth = {
        (query_id, vec_id): (rank, score)
        for query_id, rank, vec_id, score in brute_force_neighbours(
            vectors, query_ids, 500
        )
    }
    rows = plans.similar_embeddings(spark, sample).collect()
    ranks, scores = np.array([ground_truth[row.query_id, row.vec_id] for row in rows]).T
    assert len(rows) == 5 * len(query_ids) and np.mean(ranks <= 5) >= 0.9
    assert np.allclose([row.score for row in rows], scores, rtol=0, atol=1e-12)


def test_unrelaxed_search_is_exact_across_shards_blocks_ties_and_edge_cases(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(200, 3)).tolist()))
    vectors |= dict.fromkeys(range(200, 300), vectors[0])
    vectors |= {300: [1.0, 2.0], 301: [-2.0, -1.0], 302: [5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, np.nan, 1.0],
        [-np.inf, 1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        (5, vectors[5]),
        (None, vectors[1]),
        *enumerate(invalid_vectors, 400),
    ]
    df = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    index = build_index(df, shard_numbers=300, leaf_size=4)
    result = nearest_neighbours(index, df, k=5, block_numbers=400)
    assert_same_rows(
        result.collect(), list(brute_force_neighbours(vectors, vectors, 5))
    )
    assert nearest_neighbours(index, df.limit(0), k=5).isEmpty()


def test_empty_shards_and_blocks_do_not_drop_neighbours(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(12, 3)).tolist()))
    df = make_df(spark, VECTORS_SCHEMA, list(vectors.items()))
    index = build_index(df, shard_numbers=3)
    assert index.count() < len(vectors)
    result = nearest_neighbours(index, df, k=2, block_numbers=3)
    assert_same_rows(
        result.collect(), list(brute_force_neighbours(vectors, vectors, 2))
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert nearest_neighbours(build_index(empty_df), empty_df, k=5).isEmpty()


def test_relaxed_search_reduces_comparisons_within_approximation_bound():
    vectors = np.random.default_rng(1).normal(size=(8000, 6))
    ids = np.arange(8000)
    tree = VantageTree.build(ids, vectors, leaf_size=16)
    exact, relaxed = (
        tree.search(ids[:100], vectors[:100], 5, relaxation) for relaxation in (1, 2)
    )
    assert relaxed.comparisons < 0.6 * exact.comparisons < 0.6 * 0.2 * 100 * 8000
    assert np.all(np.sqrt(1 - relaxed.scores) <= 2 * np.sqrt(1 - exact.scores))
    assert (
        np.mean([np.isin(*pair) for pair in zip(relaxed.neighbours, exact.neighbours)])
        >= 0.9
    )
