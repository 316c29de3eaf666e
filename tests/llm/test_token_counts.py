from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.byte_pairs import BytePairEncoder, load_encoder
from tallyhouse.llm.runtime import get_tokenizer_path
from tallyhouse.llm.token_counts import count_tokens
from tests.frames import collect_dict, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df

BOUNDARY_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "re",
    "ll",
    "'s",
    "a",
    "7",
    "!",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "\x1c",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(BOUNDARY_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        max_size=6,
    )
)
def test_batch_encoding_matches_reference_tokenizer(tokenizer_path, library_ids, texts):
    ids, offsets = load_encoder(tokenizer_path).encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("broadcast", [0, 20, 100_000])
def test_edge_case_counts_are_independent_of_broadcast_size(
    spark, tokenizer_path, library_ids, broadcast
):
    counts_df = count_tokens(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)),
        tokenizer_path,
        broadcast,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert sorted(collect_tuples(counts_df.drop("n_rows"))) == expected


@pytest.mark.parametrize("broadcast", [0, 100_000])
def test_duplicate_rows_and_ids_do_not_inflate_counts(spark, tokenizer_path, broadcast):
    docs_df = create_documents_df(
        spark,
        [
            (1, "the cat"),
            (1, "the cat"),
            (1, "the"),
            (None, "the"),
            (None, None),
            (None, ""),
        ],
    )
    expected = [(1, 7, 2, 2), (1, 3, 1, 1), (None, 3, 1, 1), (None, 0, 0, 2)]
    assert Counter(
        collect_tuples(count_tokens(docs_df, tokenizer_path, broadcast))
    ) == Counter(expected)


def test_empty_input_returns_empty_result(spark, tokenizer_path):
    assert count_tokens(create_documents_df(spark, []), tokenizer_path).isEmpty()


def test_corpus_counts_match_reference_tokenizer(spark, corpus, library_ids):
    texts = collect_dict(
        queries.read_table(spark, corpus, "documents"), "doc_id", "text"
    )
    counts = {doc_id: len(library_ids(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 1024)
        for doc_id, text in texts.items()
    ]
    assert sorted(collect_tuples(queries.token_counts(spark, corpus))) == sorted(
        (*row, 1) for row in expected
    )
