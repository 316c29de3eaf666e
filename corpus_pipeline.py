"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, and sequence packing.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory. Its
result is materialized as Parquet, so losing an executor recomputes at most part of one stage.

    spark-submit corpus_pipeline.py corpus/ pieces/
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import exact_dedup, jaccard, quality, queries
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import short_lived_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels."""
    return quality.filter_by_quality_score(
        docs,
        queries.train_corpus_quality_model(spark, sf_dir),
        queries.MIN_QUALITY_SCORE,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the smallest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs, fold_case=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into full sequences, each with a proportional mix of all sources."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with short_lived_tables(spark) as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate and pack a corpus.")
    parser.add_argument("corpus", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet table for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
