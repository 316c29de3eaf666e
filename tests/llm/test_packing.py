from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.round_robin import DeficitRoundRobin
from tests.frames import create_df, collect_dict, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns


def create_sourced_documents_df(spark, rows, num_partitions=3):
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", rows).repartition(
            num_partitions
        )
    )


def group_pieces(pieces, key_col, offset_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group),
        ][:-1]
    return groups


def assert_full_sequences(pieces, length):
    sequences = group_pieces(pieces, "sequence_id", "offset")
    lengths = [
        sum(piece.length for piece in sequences[sequence_id])
        for sequence_id in range(len(sequences))
    ]
    assert set(lengths[:-1]) <= {length} and 0 < lengths[-1] <= length


def test_scheduler_state_matches_round_by_round_simulation():
    totals, length = [1002, 14, 50_003, 7778], 64
    scheduler = DeficitRoundRobin(totals, totals, length)
    states = [
        scheduler.state(queue, np.arange(1, scheduler.windows + 1))
        for queue in range(len(totals))
    ]
    deficits = [Fraction(0)] * len(totals)
    sent = [0] * len(totals)
    for window in range(scheduler.windows):
        capacity = min(length, sum(totals) - sum(sent))
        remaining_weight = sum(totals)
        for queue in np.argsort(totals):
            deficits[queue] += Fraction(capacity * totals[queue], remaining_weight)
            tokens = round(deficits[queue])
            deficits[queue] -= tokens
            sent[queue], capacity, remaining_weight = (
                sent[queue] + tokens,
                capacity - tokens,
                remaining_weight - totals[queue],
            )
            assert states[queue].sent[window] == sent[queue]
            assert states[queue].deficit[window] == pytest.approx(
                float(deficits[queue]), abs=1e-6
            )
    assert sent == totals


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10**13), st.floats(0.001, 1000)),
        min_size=1,
        max_size=6,
    ),
    st.floats(0, 1),
)
def test_scheduler_fills_windows_and_drains_queues_at_scale(queues, progress):
    totals, weights = zip(*queues)
    scheduler = DeficitRoundRobin(totals, weights, 2048)
    windows = np.append(
        np.minimum(
            int(progress * scheduler.windows) + np.arange(50), scheduler.windows
        ),
        scheduler.windows,
    )
    sent = np.array(
        [scheduler.state(queue, windows).sent for queue in range(len(totals))]
    )
    assert (np.diff(sent) >= 0).all() and tuple(sent[:, -1]) == totals
    assert sent.sum(axis=0).tolist() == np.minimum(2048 * windows, sum(totals)).tolist()


def test_sequences_match_target_mixture_until_a_source_is_exhausted(
    spark, tokenizer_path
):
    random = Random(0)
    rows = [
        (i, " word" * random.randrange(120), ("web", "web", "books", None)[i % 4])
        for i in range(200)
    ]
    targets = {"web": 0.5, "books": 0.3, None: 0.2}

    def run_packing(num_partitions):
        return pack_documents(
            create_sourced_documents_df(spark, rows, num_partitions),
            tokenizer_path,
            end_id=1,
            length=64,
            targets=targets,
        )

    pieces = run_packing(5).collect()
    assert sorted(pieces, key=str) == sorted(run_packing(1).collect(), key=str)
    assert_full_sequences(pieces, 64)
    sequences = group_pieces(pieces, "sequence_id", "offset")
    tokens_by_source = Counter()
    for sequence_id in range(
        min(
            max(piece.sequence_id for piece in pieces if piece.source == name)
            for name in targets
        )
    ):
        for piece in sequences[sequence_id]:
            tokens_by_source[piece.source] += piece.length
        assert all(
            abs(tokens_by_source[name] - share * 64 * (sequence_id + 1)) <= 1
            for name, share in targets.items()
        )
    assert tokens_by_source.total() > 5000


def test_edge_case_rows_are_packed_and_assembled_without_token_loss(
    spark, tokenizer_path, library_ids
):
    rows = [
        (i, text, (None, "it's", "b", "c")[i % 4])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, "no id", "rare"), (4, "one", None)]
    packed_df = pack_documents(
        create_sourced_documents_df(spark, rows),
        tokenizer_path,
        end_id=70_000,
        length=100,
        own_queues=3,
    ).cache()
    pieces = packed_df.collect()
    assert_full_sequences(pieces, 100)
    packed_tokens = Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    expected = (
        (doc_id, *token)
        for doc_id, text, _ in rows
        for token in enumerate([*library_ids(text), 70_000])
    )
    assert packed_tokens == Counter(expected)
    sequences = group_pieces(pieces, "sequence_id", "offset")
    for sequence_id, n_tokens, offsets, input_ids in collect_tuples(
        assemble_sequences(packed_df, pad_id=-1, length=100)
    ):
        sequence_pieces = sequences.pop(sequence_id)
        assert offsets == [piece.offset for piece in sequence_pieces]
        assert (
            input_ids[:n_tokens]
            == np.frombuffer(
                b"".join(piece.ids for piece in sequence_pieces), "<u4"
            ).tolist()
        )
        assert input_ids[n_tokens:] == [-1] * (
            0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        )
    assert not sequences


def test_rejects_source_without_target(spark, tokenizer_path):
    with pytest.raises(ValueError, match="without a target"):
        pack_documents(
            create_sourced_documents_df(spark, [(1, "text", "news")]),
            tokenizer_path,
            end_id=1,
            targets={"web": 1},
        )


def test_packed_corpus_matches_reference_tokenizer(spark, corpus, library_ids):
    pieces = queries.packed_pieces(spark, corpus).collect()
    assert_full_sequences(pieces, 2048)
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in collect_dict(
        queries.read_table(spark, corpus, "documents"), "doc_id", "text"
    ).items():
        token_ids = np.array([*library_ids(text), 1], "<u4")
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(token_ids)
        for piece in pieces_by_doc[doc_id]:
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(token_ids),
                crc32(token_ids[piece.start :][: piece.length]),
            )
