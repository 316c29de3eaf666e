"""Tests for event log decoding. The malformed logs are synthetic."""

from __future__ import annotations

import pytest

from tallyhouse.operators import decode
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.sources.raw import RawLedger
from tallyhouse.sources.settings import SettingsError
from tests.chain import HUB, V1_FACTORY, Chain, address, signature, encode_word
from tests.frames import collect_dict, collect_tuples

ALICE, POOL, TOKEN = map(address, ["alice", "pool", "token"])


def test_classifies_each_log_defect(spark, tmp_path):
    staked_signature = signature("Staked")
    topic = "0x" + encode_word(1)
    cases = [
        ({}, None),
        ({"data": "0x" + encode_word(1) * 2000}, None),
        ({"topics": []}, None),
        ({"address": None, "data": None}, "no_address"),
        ({"topics": [staked_signature], "data": None}, "bad_topics"),
        ({"topics": [staked_signature, None]}, "bad_topics"),
        ({"topics": [staked_signature, topic, topic]}, "bad_topics"),
        ({"topics": [staked_signature, topic[:-1] + "x"]}, "bad_topics"),
        ({"data": None}, "bad_data"),
        ({"data": "0x"}, "bad_data"),
        ({"data": topic + "00"}, "bad_data"),
    ]
    chain = Chain()
    for overrides, _ in cases:
        chain.emit(POOL, "Staked", ALICE, 5, **overrides)
    raw = RawLedger(spark, chain.write(tmp_path))
    defects = collect_dict(
        decode.classify_logs(raw.logs, raw.layouts), "log_index", "defect"
    )
    assert defects == {log_index: defect for log_index, (_, defect) in enumerate(cases)}
    decoded_df = decode.decode_events(
        raw.logs, raw.layouts, {"Staked": {"size": "amount"}}
    )
    assert collect_dict(decoded_df, "log_index", "size") == {
        0: encode_word(5),
        1: encode_word(1),
    }


def test_decodes_event_defined_only_in_layouts_table(spark, tmp_path):
    chain = Chain()
    for offset, *tail in [
        (64, 2, 0xBEEF << 240),
        (64, 0),
        (64, 33, 1),
        (65, 0),
        (2**255,),
    ]:
        chain.emit(POOL, "Noted", offset, 2**200 + int(ALICE, 16), 2**256 - 1, *tail)
    raw = RawLedger(spark, chain.write(tmp_path))
    fields = collect_dict(
        decode.decoded_fields(raw.logs, raw.layouts),
        "(log_index, input_name)",
        "input_value",
    )
    assert [fields[log_index, "note"] for log_index in range(5)] == [
        "0xbeef",
        "0x",
        None,
        None,
        None,
    ]
    assert (fields[0, "author"], fields[0, "grade"]) == (ALICE, str(2**256 - 1))


def test_missing_layout_raises_settings_error(spark, awkward_ledger):
    raw = RawLedger(spark, awkward_ledger)
    with pytest.raises(SettingsError, match="Unheard"):
        decode.decode_events(raw.logs, raw.layouts, {"Unheard": {}})


def test_uses_only_first_pool_creation_event_from_matching_factory(spark, tmp_path):
    chain = Chain()
    chain.at(20).v2_pool(POOL, HUB, TOKEN)
    chain.at(10).v1_pool(POOL, TOKEN)
    chain.at(0).emit(V1_FACTORY, "PairCreated", HUB, TOKEN, POOL, 1).emit(
        ALICE, "NewExchange", HUB, POOL
    )
    history = HistoryPlan(spark, chain.write(tmp_path))
    assert collect_tuples(history.v1_pools) == [(POOL, TOKEN)]
    assert history.v2_pools.isEmpty()
