"""Predefined jobs that run each operator on a full table with production settings.

Each job takes a SparkSession and a folder containing the Parquet tables `documents`, `labels`, `pages`,
`embeddings` and `conversations`. Vocabulary files are loaded from TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import (
    chat,
    exact_dedup,
    jaccard,
    packing,
    quality,
    sentence_pieces,
    top_k,
    url_filter,
    warc,
)
from tallyhouse.llm.crf import LinearChainCRF
from tallyhouse.llm.runtime import get_tokenizer_path
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.url_filter import Rule
from tallyhouse.sources.scratch import new_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MAX_TOKENS = 1024
EOS_TOKEN_ID = 1
MIN_QUALITY_SCORE = 0.3
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet corpus table from `folder`."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed a 1024-token context."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {MAX_TOKENS} AS over_limit",
        "n_rows",
    )


def compute_conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations as training windows, then compute each conversation's digest from its windows."""
    return chat.digest_windows(
        chat.format_windows(turns_df, get_tokenizer_path(BYTE_TOKENIZER))
    )


def archived_pages(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read them back, and return each page's payload and record metadata."""
    archive_path = output_folder or new_output_folder(spark, "archive")
    index_df = warc.write_archive(read_table(spark, folder, "pages"), archive_path)
    return warc.read_pages(index_df, archive_path).selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.85 on 4-word shingles."""
    return jaccard.find_near_duplicate_groups(
        read_table(spark, folder, "documents"), width=4, threshold=0.85
    )


def query_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the latest document in each group as the one to keep."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, folder, "documents"), keep="largest", fold_case=True
    )


def query_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, after quantizing to steps of 1/64."""
    vectors_df = top_k.quantize(read_table(spark, folder, "embeddings"), 64)
    return top_k.top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20)


def train_corpus_quality_model(spark: SparkSession, folder: str) -> LinearChainCRF:
    """Train the quality model for a corpus, holding out a fifth of the labels for evaluation."""
    train_labels_df = read_table(spark, folder, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return quality.fit_quality_model(
        read_table(spark, folder, "documents"), train_labels_df
    )


def query_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it is in the holdout set."""
    scores_df = quality.score_quality(
        read_table(spark, folder, "documents"),
        train_corpus_quality_model(spark, folder),
    )
    return scores_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}D) predicted",
    )


def query_sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether decoding round-trips to the text."""
    encoded_df = sentence_pieces.encode_documents(
        read_table(spark, folder, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "round_trip", "ids"
    )


def query_url_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the URL rules or the models trained on them."""
    return url_filter.classify_urls(read_table(spark, folder, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences matching the corpus mixture, and return each chunk's position."""
    return pack_with_checksums(read_table(spark, folder, "documents"))


def pack_with_checksums(docs_df: DataFrame) -> DataFrame:
    """Pack the given documents, replacing each chunk's token ids with their checksum."""
    return packing.pack_documents(
        docs_df, get_tokenizer_path(BYTE_TOKENIZER), end_id=EOS_TOKEN_ID
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
