from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyhouse.llm import queries
from tallyhouse.llm.piece_models import load_piece_model
from tallyhouse.llm.runtime import get_tokenizer_path
from tallyhouse.llm.sentence_pieces import (
    decode,
    decode_documents,
    encode,
    encode_documents,
)
from tallyhouse.llm.suffix_arrays import Patterns
from tests.frames import create_df, collect_dict, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df

TEXT_FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "\n",
    "▁",
    "a",
    "aaa",
    "the",
    "ing",
    "tion",
    "=",
    "---",
    "*",
    "1",
    "пр",
    "漢",
    "😀",
]


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@settings(deadline=None, database=None)
@given(
    st.text("ab\x00", max_size=60),
    st.lists(st.text("ab\x00", min_size=1, max_size=3), max_size=5),
)
def test_suffix_array_finds_all_occurrences(text, short_patterns):
    text = text * 2
    patterns = [*short_patterns, text[:20] + "a", "a" * 11]
    matches = Patterns([pattern.encode() for pattern in patterns]).find_in(
        np.frombuffer(text.encode(), np.uint8)
    )
    expected = [
        (pos, i)
        for pos in range(len(text))
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]
    assert sorted(zip(*matches)) == expected


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=15
        ).map("".join),
        max_size=8,
    )
)
def test_batch_encode_and_decode_match_sentencepiece(model_path, library, texts):
    model = load_piece_model(model_path)
    ids = encode(pa.array(texts, pa.string()), model)
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert decode(ids, model).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def test_piece_pair_encoding_matches_sentencepiece(model_path, library):
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    texts = [
        left + right
        for left, right in zip(pieces, np.random.default_rng(0).permutation(pieces))
    ]
    assert encode(
        pa.array(texts), load_piece_model(model_path)
    ).to_pylist() == library.encode(texts)


def test_edge_case_documents_round_trip(spark, model_path, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")]
    encoded_df = encode_documents(
        create_documents_df(spark, [*rows, (99, "a▁b")]), model_path
    ).cache()
    assert {row.doc_id for row in encoded_df.filter("NOT round_trip").collect()} == {99}
    lossless_df = encoded_df.filter("round_trip")
    assert dict(collect_tuples(lossless_df.select("doc_id", "ids"))) == {
        doc_id: library.encode(text or "") for doc_id, text in rows
    }
    assert Counter(
        collect_tuples(decode_documents(lossless_df, model_path))
    ) == Counter((doc_id, text or "") for doc_id, text in rows)


def test_decoding_external_ids_matches_sentencepiece(spark, model_path, library):
    id_lists = [[1, *library.encode("Hello there"), 2], [0, 272], [35, 272], [200], []]
    ids_df = create_df(
        spark,
        "doc_id long, ids array<int>",
        [*enumerate(id_lists), (8, None), (9, [None, 272])],
    )
    expected = {
        doc_id: library.decode(ids) if ids else ""
        for doc_id, ids in enumerate(id_lists)
    } | {8: "", 9: "the"}
    assert (
        collect_dict(decode_documents(ids_df, model_path), "doc_id", "text") == expected
    )


def test_empty_input_returns_empty_result(spark, model_path):
    assert decode_documents(
        encode_documents(create_documents_df(spark, []), model_path), model_path
    ).isEmpty()


@pytest.mark.parametrize(
    "kind", [TrainerSpec.BPE, TrainerSpec.UNIGRAM], ids=["bpe", "unigram"]
)
@pytest.mark.parametrize(
    "byte_fallback, normalises", [(True, False), (False, False), (False, True)]
)
def test_model_variants_match_sentencepiece(
    model_path, tmp_path, kind, byte_fallback, normalises
):
    # The variants are synthetic. Their unigram scores often tie, and sum exactly in single precision.
    proto = ModelProto.FromString(Path(model_path).read_bytes())
    rng = np.random.default_rng(0)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        kind,
        byte_fallback,
    )
    if not byte_fallback:
        del proto.pieces[3:259]
    if kind == TrainerSpec.UNIGRAM:
        for piece, score in zip(
            proto.pieces, rng.integers(-12, -1, len(proto.pieces)).tolist()
        ):
            piece.score = score
    if normalises:
        rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        proto.normalizer_spec.precompiled_charsmap = ModelProto.FromString(
            rules
        ).normalizer_spec.precompiled_charsmap
        proto.normalizer_spec.remove_extra_whitespaces = True
    (path := tmp_path / "variant.model").write_bytes(proto.SerializeToString())

    fragments = [
        *TEXT_FRAGMENTS,
        "ﬁ",
        "Ａ",
        "\U00013000",
        "\U00013001",
        "international",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "\U00013000",
        "\U00013000",
        *("".join(rng.choice(fragments, 9)) for _ in range(2000)),
    ]
    model = load_piece_model(str(path))
    reference = SentencePieceProcessor(model_file=str(path))
    ids = encode(pa.array(texts), model)
    for text, token_ids, decoded in zip(
        texts, ids.to_pylist(), decode(ids, model).to_pylist(), strict=True
    ):
        assert token_ids == reference.encode(text)
        assert decoded.decode() == (reference.decode(token_ids) if token_ids else "")


def test_rejects_unsupported_model_type(model_path, tmp_path):
    proto = ModelProto.FromString(Path(model_path).read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.WORD
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="neither a BPE nor a unigram model"):
        load_piece_model(str(tmp_path / "other.model"))


def test_corpus_encoding_matches_sentencepiece(spark, corpus, library):
    texts = collect_dict(
        queries.read_table(spark, corpus, "documents"), "doc_id", "text"
    )
    ids_by_doc = dict(zip(texts, library.encode(list(texts.values()))))
    expected = [
        (doc_id, len(ids), True, ids) for doc_id, ids in sorted(ids_by_doc.items())
    ]
    assert (
        sorted(collect_tuples(queries.query_sentencepiece_ids(spark, corpus)))
        == expected
    )
