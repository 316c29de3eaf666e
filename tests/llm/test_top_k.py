from __future__ import annotations

from math import inf, nan

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallyhouse.llm import definitions, queries
from tallyhouse.llm.top_k import HIGHEST, LOWEST, SortedLists, quantize, top_k
from tests.comparing import assert_same_table
from tests.frames import create_df, collect_tuples
from tests.llm.samples import run_sql, with_conflicting_columns

SMALL_MATRICES = arrays(
    np.int64,
    st.tuples(st.integers(1, 40), st.integers(1, 3)),
    elements=st.integers(-3, 3),
)


def brute_force_top_k(query_rows, rows, k):
    for query_id, query in query_rows:
        scores = [
            (
                -min(max(sum(a * b for a, b in zip(query, vector)), LOWEST), HIGHEST),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def vectors(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, vector array<long>", rows)
    )


@settings(deadline=None, database=None)
@given(SMALL_MATRICES, st.integers(1, 5))
def test_threshold_search_matches_brute_force(matrix, k):
    ids = np.arange(len(matrix))
    rows = list(enumerate(matrix.tolist()))
    actual = SortedLists(ids, matrix).search(ids[:2], matrix[:2], k)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:2], rows, k)
    ]
    assert list(zip(*actual.to_pydict().values())) == expected


def test_low_dimensional_search_terminates_early():
    matrix = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    index = SortedLists(np.arange(len(matrix)), matrix)
    index.search(np.array([-1]), np.array([[3, -2]]), 5)
    assert index.scored < len(matrix) / 10


def test_tiled_search_matches_brute_force_on_ties_and_edge_cases(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (300, 4)).tolist()))
    rows += [(400 + i, [1, 1, 1, 1]) for i in range(150)]
    rows += [
        (-20, [0, 0, 0, 0]),
        (-40, []),
        (-60, [5]),
        (600, [2**55 + 1, 1]),
        (601, [-(2**62)]),
        (7, rows[7][1]),
    ]
    query_rows = [row for row in rows if row[0] % 20 == 0]
    vectors_df = vectors(spark, [*rows, (None, [9, 9]), (620, None), (640, [9, None])])
    result_df = top_k(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 7, tile_components=300
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        brute_force_top_k(query_rows, rows, 7)
    )


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, None),
        (2, [nan, 0.0]),
        (3, [-inf, 0.0]),
        (4, [None, 1.0]),
        (5, [1.0, 1.0]),
    ]
    quantized_df = quantize(
        create_df(spark, "vec_id long, embedding array<float>", rows), 64
    )
    assert collect_tuples(quantized_df) == [(0, [32, -1]), (5, [64, 64])]
    assert sorted(collect_tuples(top_k(quantized_df, quantized_df, 20))) == [
        (0, 1, 5, 1984),
        (5, 1, 0, 1984),
    ]


def test_empty_input_returns_empty_result(spark):
    assert top_k(vectors(spark, [(0, [1])]), vectors(spark, []), 3).isEmpty()
    assert top_k(vectors(spark, []), vectors(spark, []), 3).isEmpty()


def test_nearest_vectors_match_sql_definition(spark, corpus):
    expected = run_sql(corpus, "embeddings", definitions.NEAREST_VECTORS_SQL)
    assert_same_table(queries.query_nearest_vectors(spark, corpus), expected)
