"""Retrying a task that failed after producing all its output must not change the result."""

from __future__ import annotations

from collections import Counter
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.llm import queries
from tests.frames import collect_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.packed_pieces,
        queries.similar_documents,
        queries.token_counts,
    ],
)
def test_result_is_unchanged_when_every_map_task_fails_once(
    spark, small_ledger, monkeypatch, tmp_path, query
):
    expected = Counter(collect_tuples(query(spark, small_ledger)))
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / uuid4().hex).touch()
                raise OSError("this loss is made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
    assert Counter(collect_tuples(query(spark, small_ledger))) == expected
    assert expected and any(tmp_path.iterdir())
