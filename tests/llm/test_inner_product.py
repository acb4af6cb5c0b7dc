"""Tests for top-k inner-product search against a brute-force reference."""

import numpy as np
import pyarrow as pa

from tests.support import assert_same_rows, make_df, rows
from vitalake.llm.inner_product import (
    Rotation,
    SearchSettings,
    quantize,
    search_block,
    top_inner_products,
)
from vitalake.llm.queries import nearest_embeddings


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_k = sorted(
            (-score, item_id)
            for item_id, score in enumerate(scores)
            if item_id != query_id
        )[:k]
        results += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(top_k, 1)
        ]
    return results


def make_anisotropic_vectors(count):
    """Generate vectors with widely varying norms and most of their variance in a few non-axis-aligned directions."""
    rng = np.random.default_rng(0)
    rotation, _ = np.linalg.qr(rng.normal(size=(16, 16)))
    samples = (
        rng.normal(size=(count, 16))
        * 0.7 ** np.arange(16)
        * rng.lognormal(4, 0.5, (count, 1))
    )
    return (samples @ rotation).astype(np.int64)


def test_query_matches_reference_sql(spark, data_dir, expected):
    expected.check(nearest_embeddings(spark, data_dir), "nearest_embeddings")


def test_multi_block_search_handles_ties_and_zero_vectors(spark):
    vectors = make_anisotropic_vectors(2400)
    vectors[::3], vectors[7::100] = 9 * vectors[1], 0
    items_df = make_df(
        spark,
        id=range(len(vectors)),
        vector=vectors.tolist(),
        score=["extra"] * len(vectors),
    )
    settings = SearchSettings(block_items=900, block_queries=150, longest=20)

    result = top_inner_products(items_df.filter("id % 7 = 0"), items_df, 4, settings)

    assert_same_rows(
        rows(result), brute_force_top_k(vectors, range(0, len(vectors), 7), 4)
    )


def test_score_bounds_prune_most_pairs():
    vectors = make_anisotropic_vectors(20_000)
    items = pa.table({"id": range(len(vectors)), "vector": vectors.tolist()})
    queries = items[:30].append_column("floor", [[-np.inf] * 30])
    axes = np.linalg.svd(vectors.astype(float), full_matrices=False)[2].T

    result, num_scored_pairs = search_block(queries, items, 5, Rotation(axes, head=4))

    assert num_scored_pairs < 0.05 * len(queries) * len(items)
    expected_rows = [
        (query_id, item_id, score)
        for query_id, _, item_id, score in brute_force_top_k(vectors, range(30), 5)
    ]
    assert_same_rows([tuple(row.values()) for row in result.to_pylist()], expected_rows)


def test_invalid_vectors_are_excluded_and_short_vectors_are_padded(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
    ]
    embeddings = [
        [1.0, -0.1],
        [1.0, -0.1],
        [-1.0],
        [],
        [2.0, 0.0, 5.0],
        [9.0],
        *invalid_embeddings,
    ]
    embeddings_df = make_df(
        spark,
        key=[0, 0, 1, 2, 3, None, 4, 5, 6, 7, 8],
        id=["extra"] * 11,
        embedding=embeddings,
    )
    vectors_df = quantize(embeddings_df, "key", "embedding", scale=4)

    result = top_inner_products(vectors_df.filter("id = 0 OR id > 3"), vectors_df, 5)

    assert sorted(rows(result)) == [(0, 1, 3, 32), (0, 2, 2, 0), (0, 3, 1, -16)]


def test_scores_beyond_floating_point_precision_are_exact(spark):
    vectors = np.array([[2**30, 1], [2**30, 1], [2**30, 3], [2**30, 2]])
    items_df = make_df(spark, id=range(4), vector=vectors.tolist())
    assert sorted(
        rows(top_inner_products(items_df.filter("id = 0"), items_df, 2))
    ) == brute_force_top_k(vectors, [0], 2)


def test_empty_queries_or_items_return_no_rows(spark):
    items_df = make_df(spark, id=[1], vector=[[1]])
    assert rows(top_inner_products(items_df, items_df.filter("false"), 1)) == []
    assert rows(top_inner_products(items_df.filter("false"), items_df, 1)) == []
