import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablevet.llm import queries
from tablevet.llm.search import (
    BlockIndex,
    VectorSearchConfig,
    Vectors,
    find_nearest_vectors,
)
from tests.llm.corpora import sort_rows, read_table_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def clamp_to_long(number):
    return max(-(2**63), min(2**63 - 1, number))


def brute_force_search(rows, is_query, k=10):
    quantized_vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in sorted(
            (row for row in rows if None not in (*row, *(row[1] or ()))), reverse=True
        )
        if all(map(math.isfinite, vector))
    }
    for query_id in filter(is_query, quantized_vectors):
        scores = [
            (
                -clamp_to_long(
                    sum(map(int.__mul__, quantized_vectors[query_id], vector))
                ),
                vec_id,
            )
            for vec_id, vector in quantized_vectors.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    "search",
    [
        VectorSearchConfig(),
        VectorSearchConfig(k=3, block_vectors=4, shard_vectors=50, batch_queries=9),
    ],
)
def test_results_match_brute_force(spark, search):
    # Use few distinct component values to produce many tied scores.
    rows = list(
        enumerate(
            np.random.default_rng(0).choice([-0.5, 0, 0.3], (300, 4)).tolist(), -20
        )
    )
    edge_cases = [
        None,
        [],
        [0.7],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [0.0] * 9,
        [1e30, 1.0],
        [-1e30],
    ]
    rows += [
        *zip(range(1000, 2000, 10), edge_cases),
        (None, [9.0] * 4),
        rows[20],
        (10, [-0.9] * 4),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS shard"
    )
    neighbors_df = find_nearest_vectors(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, search
    )
    assert sort_rows(neighbors_df.collect()) == sort_rows(
        brute_force_search(rows, lambda vec_id: vec_id % 10 == 0, search.k)
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_prunes_most_blocks_for_clustered_vectors(shuffled):
    rng = np.random.default_rng(1)
    embeddings = np.repeat(rng.integers(-900, 900, (50, 16)), 64, axis=0)
    embeddings += rng.integers(-9, 9, embeddings.shape)
    ids = rng.permutation(len(embeddings)) if shuffled else np.arange(len(embeddings))
    index = BlockIndex(Vectors(ids, embeddings), block_vectors=32)
    neighbors = index.top(Vectors(-1 - ids[::100], embeddings[::100]), 10)
    expected_scores = np.sort(embeddings[::100] @ embeddings.T)[:, :-11:-1]
    assert neighbors["score"].to_pylist() == expected_scores.ravel().tolist()
    assert index.blocks_scored < 0.05 * len(expected_scores) * len(index.ids)


def test_breaks_ties_between_duplicate_vectors_by_lowest_id():
    ids = np.random.default_rng(2).permutation(6000)
    embeddings = np.ones((6000, 4))
    index = BlockIndex(Vectors(ids, embeddings), block_vectors=32)
    neighbors = index.top(Vectors(np.arange(1000), embeddings[:1000]), 3)
    expected = [
        [vec_id for vec_id in range(4) if vec_id != query_id][:3]
        for query_id in range(1000)
    ]
    assert neighbors["vec_id"].to_numpy().reshape(-1, 3).tolist() == expected
    assert index.blocks_scored < 0.25 * 1000 * len(index.ids)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1, max_size=40
    ),
    st.integers(1, 6),
    st.integers(1, 6),
)
def test_pruning_preserves_exact_top_k(vectors, k, block_vectors):
    all_vectors = Vectors(np.arange(len(vectors)), 1024 * np.array(vectors))
    neighbors = BlockIndex(all_vectors, block_vectors).top(all_vectors, k)
    expected = brute_force_search(enumerate(vectors), lambda _: True, k)
    assert sort_rows(zip(*neighbors.to_pydict().values())) == sort_rows(
        (q, v, s) for q, _, v, s in expected
    )


def test_fewer_rows_than_k_and_empty_tables(spark):
    vectors_df = spark.createDataFrame([(1, [1.0]), (2, [-0.0001])], SCHEMA)
    assert sort_rows(find_nearest_vectors(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, -1024),
        (2, 1, 1, -1024),
    ]
    assert find_nearest_vectors(vectors_df, vectors_df.limit(0)).count() == 0
    assert find_nearest_vectors(vectors_df.limit(0), vectors_df).count() == 0


def test_job_matches_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    neighbors_df = queries.nearest_embeddings(spark, data_dir)
    assert dict(neighbors_df.dtypes)["rank"] == "int"
    assert sort_rows(neighbors_df.collect()) == sort_rows(
        brute_force_search(rows, lambda vec_id: vec_id % 100 == 0)
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        assert sort_rows(neighbors_df.collect()) == sort_rows(
            conn.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
        )
