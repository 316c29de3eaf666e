"""The junk written out here is made up for the tests."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.crf import forward_backward
from tallyhouse.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from tests.frames import create_df, collect_dict, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df

PROSE = "The river rose in the night, and by morning the lower road was gone. Nobody in the village was surprised."
JUNK = "BUY!!! NOW$$$ CLICK### HERE%%% WIN*** FREE&&& PRIZE!!! CHEAP$$$ PILLS### BEST%%% DEAL*** EVER&&& WOW!!!"


@pytest.fixture(scope="module")
def model(spark, large_ledger):
    return queries.train_corpus_quality_model(spark, large_ledger)


def test_forward_backward_matches_brute_force_enumeration():
    random = np.random.default_rng(0)
    emissions = random.normal(size=13)
    transitions = random.normal(size=(2, 2))
    offsets = np.array([0, 4, 5, 11, 13])
    forward, backward, log_partition = forward_backward(emissions, offsets, transitions)
    for start, end in pairwise(offsets):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        weights = np.exp(
            paths @ emissions[start:end]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        assert 1 / (1 + np.exp(-forward - backward))[start:end] == pytest.approx(
            weights @ paths / weights.sum()
        )
        log_partition -= np.log(weights.sum())
    assert log_partition == pytest.approx(0, abs=1e-9)


def test_held_out_recall_is_high_for_both_classes(spark, large_ledger):
    labels_df = queries.read_table(spark, large_ledger, "labels")
    predictions_df = (
        queries.query_quality_scores(spark, large_ledger)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall_df = (
        predictions_df.selectExpr("quality", "int(predicted = quality) AS right")
        .groupBy("quality")
        .avg("right")
    )
    recall = dict(collect_tuples(recall_df))
    assert recall[1] > 0.99 and recall[0] > 0.95


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    lines = [f"{PROSE} It was day {day}." for day in range(6)] + [
        f"{JUNK} {word}!!!" for word in "ABCD"
    ]
    [row] = score_quality(
        create_documents_df(spark, [(1, "\n".join(lines))]), model
    ).collect()
    assert min(row.line_scores[:4]) > 0.5 > max(row.line_scores[-3:])
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(line) + 1 for line in lines])
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (50, PROSE),
            (50, PROSE),
            (None, PROSE),
            (51, JUNK),
        ],
    )
    scores = collect_tuples(score_quality(docs_df, model).select("doc_id", "score"))
    scores_by_id = dict(scores)
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert scores_by_id[0] == pytest.approx(scores_by_id[1]) and scores_by_id[
        50
    ] == pytest.approx(scores_by_id[None])
    filtered_df = filter_by_quality_score(docs_df, model, 0.3)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and scores_by_id[51] < 0.3 < scores_by_id[50]
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id, score in scores if score >= 0.3
    }


def test_model_fits_training_labels_and_ignores_invalid_ones(spark):
    docs_df = create_documents_df(
        spark,
        [(doc_id, JUNK if doc_id % 2 else PROSE) for doc_id in range(40)]
        + [(40, None)],
    )
    rows = [(doc_id, doc_id % 2) for doc_id in range(30)] + [
        (31, None),
        (None, 0),
        (99, 0),
        (40, 0),
        (1, 1),
    ]
    labels_df = create_df(spark, "doc_id long, quality int", rows)
    scores = collect_dict(
        score_quality(
            docs_df, fit_quality_model(docs_df, labels_df, sample_documents=20)
        ),
        "doc_id",
        "score",
    )
    assert scores[39] > 0.8 and scores[38] < 0.2


def test_scores_are_neutral_without_training_labels(spark):
    docs_df = create_documents_df(spark, [(1, PROSE), (2, JUNK)])
    labels_df = create_df(spark, "doc_id long, quality int", [])
    model = fit_quality_model(docs_df, labels_df)
    assert collect_dict(score_quality(docs_df, model), "doc_id", "score") == {
        1: 0.5,
        2: 0.5,
    }
    assert score_quality(create_documents_df(spark, []), model).isEmpty()
