from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.queries import BYTE_TOKENIZER
from tallyhouse.llm.runtime import get_tokenizer_path
from tallyhouse.operators.skew import BROADCAST_BYTES_SETTING


@pytest.fixture(scope="session")
def corpus(medium_ledger: str) -> str:
    return medium_ledger


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path: str):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that small tests exercise the join strategies used for large tables."""
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(BROADCAST_BYTES_SETTING, "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original_threshold)
    spark.conf.unset(BROADCAST_BYTES_SETTING)
