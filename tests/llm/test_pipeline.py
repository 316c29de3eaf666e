"""Tests for the corpus pipeline. The injected duplicates and spam are synthetic."""

from __future__ import annotations

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.sources.scratch import materialize
from tests.frames import create_df
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_removes_only_targeted_documents(spark, corpus):
    labels_df = queries.read_table(spark, corpus, "labels")
    labelled_df = queries.read_table(spark, corpus, "documents").join(
        labels_df, "doc_id"
    )
    clean_rows = (
        labelled_df.filter("quality = 1 AND n_chars > 2000")
        .groupBy("lang")
        .agg({"text": "min"})
        .sort("lang")
        .collect()
    )
    texts = [text for _, text in clean_rows]
    injected_docs = {
        10: "CLICK!! HERE### NOW$$$ " * 40,
        11: texts[0],
        12: f"{texts[1]} And one more sentence.",
    }
    rows = [
        (doc_id, text, None, "web", len(text))
        for doc_id, text in [*enumerate(texts), *injected_docs.items()]
    ]
    docs_df = with_conflicting_columns(create_df(spark, COLUMNS, rows))
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{10}, {11}, {12}, set()], strict=True
    ):
        output_df = materialize(stage(spark, docs_df, corpus))
        assert ids(output_df) == ids(docs_df) - removed_ids
        assert output_df.dtypes == docs_df.dtypes or not removed_ids
        docs_df = output_df


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, corpus):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    ]
    edge_case_df = with_conflicting_columns(create_df(spark, COLUMNS, rows))
    empty_df = create_df(spark, COLUMNS, [])
    results = {
        name: ids(stage(spark, edge_case_df, corpus))
        for name, stage in corpus_pipeline.STAGES
    }
    assert results.pop("quality_classifier") <= ids(edge_case_df)
    assert results == {
        "exact_dedup": ids(edge_case_df) - {1},
        "jaccard_join": ids(edge_case_df),
        "packing": ids(edge_case_df),
    }
    assert all(
        stage(spark, empty_df, corpus).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


def test_pipeline_packs_high_quality_deduplicated_documents(spark, corpus):
    packed_ids_df = corpus_pipeline.run(spark, corpus).select("doc_id").distinct()
    retained_df = queries.read_table(spark, corpus, "documents").join(
        packed_ids_df, "doc_id"
    )
    assert retained_df.count() == retained_df.select("text").distinct().count() > 600
    assert (
        retained_df.join(queries.read_table(spark, corpus, "labels"), "doc_id")
        .selectExpr("avg(quality)")
        .first()[0]
        > 0.98
    )
