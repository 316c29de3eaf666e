"""Decode raw event logs into typed rows.

A log's first topic is its event signature. The other topics hold the indexed inputs, and `data`
holds the non-indexed inputs, one ABI word each. A log is decodable if it has an emitter, exactly one
well-formed topic per indexed input, and word-aligned data with at least one word per non-indexed input.
All layouts come from the `event_abis` table, so supporting a new event only requires a new row there.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import words
from tallyhouse.functions.sql import is_in, quote, case_when
from tallyhouse.functions.words import WORD_HEX_DIGITS
from tallyhouse.sources.schemas import CHAIN_ORDER
from tallyhouse.sources.settings import EventLayout, SettingsError

SIGNATURE = "get(topics, 0)"
LOG_POSITION_COLUMNS = ("block_number", "log_index", "block_timestamp")

_LAYOUTS_TYPE = """ARRAY<STRUCT<signature STRING, event_name STRING, topic_words INT, data_words INT,
    fields ARRAY<STRUCT<name STRING, input_type STRING, is_indexed BOOLEAN, slot INT>>>>"""


def decode_events(
    logs: DataFrame,
    layouts: Sequence[EventLayout],
    events: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Decode logs matching one of `events` into a common schema, without deduplicating them.

    `events` maps each event name to {column: input name}. The result has the log position columns,
    transaction_hash, emitter and event, plus one ABI word per mapped column (null if the event lacks it).
    """
    selected_layouts = [layout for layout in layouts if layout.event_name in events]
    if missing_events := set(events) - {
        layout.event_name for layout in selected_layouts
    }:
        raise SettingsError(
            f"event_abis has no layout for {', '.join(sorted(missing_events))}"
        )

    def input_word_expr(layout: EventLayout, column: str) -> str:
        if column not in events[layout.event_name]:
            return "CAST(NULL AS STRING)"
        field = layout.inputs[events[layout.event_name][column]]
        return (
            words.topic_word(field.slot)
            if field.is_indexed
            else words.data_word(field.slot)
        )

    def signature_case_expr(values: Sequence[object]) -> str:
        return case_when(
            SIGNATURE,
            {
                layout.signature: value
                for layout, value in zip(selected_layouts, values)
            },
        )

    columns = dict.fromkeys(column for fields in events.values() for column in fields)
    return logs.filter(
        f"""{is_in(SIGNATURE, [layout.signature for layout in selected_layouts])}
        AND address IS NOT NULL
        AND {_has_valid_topics(signature_case_expr([layout.topic_words for layout in selected_layouts]), selected_layouts)}
        AND {_has_valid_data(signature_case_expr([layout.data_words for layout in selected_layouts]))}"""
    ).selectExpr(
        *LOG_POSITION_COLUMNS,
        "transaction_hash",
        "address AS emitter",
        f"{signature_case_expr([quote(layout.event_name) for layout in selected_layouts])} AS event",
        *(
            f"{signature_case_expr([input_word_expr(layout, column) for layout in selected_layouts])} AS {column}"
            for column in columns
        ),
    )


def select_events(
    decoded_logs: DataFrame, events: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Select the rows and columns for `events` from logs that `decode_events` decoded for a superset of them."""
    columns = dict.fromkeys(column for fields in events.values() for column in fields)
    return decoded_logs.filter(is_in("event", events)).select(
        *LOG_POSITION_COLUMNS, "transaction_hash", "emitter", "event", *columns
    )


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Drop duplicate logs. Repartitioning by log position also removes skew left by a join on pool."""
    return logs.repartition(*CHAIN_ORDER).distinct()


def classify_logs(logs: DataFrame, layouts: Sequence[EventLayout]) -> DataFrame:
    """Add each log's signature, event_name and defect (the reason it cannot be decoded).

    event_name is null for unknown signatures. defect is null for unknown signatures and decodable
    logs; otherwise it is 'no_address', 'bad_topics' or 'bad_data'.
    """
    return (
        logs.selectExpr("*", f"{SIGNATURE} AS signature")
        .join(_build_layout_table(logs.sparkSession, layouts), "signature", "left")
        .selectExpr(
            *logs.columns,
            "signature",
            "event_name",
            f"""CASE WHEN event_name IS NULL THEN NULL
                     WHEN address IS NULL THEN 'no_address'
                     WHEN NOT {_has_valid_topics("topic_words", layouts)} THEN 'bad_topics'
                     WHEN {_has_valid_data("data_words")} IS NOT TRUE THEN 'bad_data'
                END AS defect""",
        )
    )


def filter_decodable_logs(classified_logs: DataFrame) -> DataFrame:
    """Return the classified logs that have a known event and no defect."""
    return classified_logs.filter("event_name IS NOT NULL AND defect IS NULL")


def with_decoded_inputs(
    decodable_logs: DataFrame, layouts: Sequence[EventLayout]
) -> DataFrame:
    """Return each log's position, address, event_name and `inputs`, an array of (input_name, input_value) structs.

    All values are strings. A bytes input is null if its length word or content lies outside the log's data.
    """
    word_expr = f"IF(field.is_indexed, {words.topic_word('field.slot')}, {words.data_word('field.slot')})"
    value_expr = f"""CASE field.input_type
                    WHEN 'address' THEN {words.word_to_address("word")}
                    WHEN 'bytes' THEN {words.word_to_bytes("word")}
                    ELSE {words.word_to_text("word")}
                END"""
    event_fields = _build_layout_table(decodable_logs.sparkSession, layouts).selectExpr(
        "signature", "fields"
    )
    return decodable_logs.join(event_fields, "signature").selectExpr(
        *LOG_POSITION_COLUMNS,
        "address",
        "event_name",
        f"""zip_with(fields, transform(fields, field -> {word_expr}),
                     (field, word) -> struct(field.name AS input_name, {value_expr} AS input_value)) AS inputs""",
    )


def decoded_fields(logs: DataFrame, layouts: Sequence[EventLayout]) -> DataFrame:
    """Deduplicate the decodable logs and return one row per event input."""
    decodable_logs = filter_decodable_logs(classify_logs(logs, layouts)).drop(
        "transaction_hash", "defect"
    )
    # With a plain `inline`, Spark would decode each log a second time just to check whether it has inputs.
    return (
        with_decoded_inputs(decodable_logs.distinct(), layouts)
        .selectExpr(
            *LOG_POSITION_COLUMNS, "address", "event_name", "inline_outer(inputs)"
        )
        .filter("input_name IS NOT NULL")
    )


def _build_layout_table(
    spark: SparkSession, layouts: Sequence[EventLayout]
) -> DataFrame:
    """Build a layout lookup table keyed by signature. It is always broadcast because settings are size-limited."""
    rows = [
        {
            "signature": layout.signature,
            "event_name": layout.event_name,
            "topic_words": layout.topic_words,
            "data_words": layout.data_words,
            "fields": [asdict(field) for field in layout.inputs.values()],
        }
        for layout in layouts
    ]
    return spark.sql(
        f"SELECT inline(from_json({quote(json.dumps(rows))}, '{_LAYOUTS_TYPE}'))"
    ).hint("broadcast")


def _has_valid_topics(topic_count_expr: str, layouts: Sequence[EventLayout]) -> str:
    """Build a predicate that validates each topic by index, since higher-order functions do not support codegen."""
    topics = [
        f"get(topics, {slot + 1})"
        for slot in range(max(layout.topic_words for layout in layouts))
    ]
    checks = (
        f"({topic_count_expr} <= {slot} OR (octet_length({topic}) = {2 + WORD_HEX_DIGITS} AND {words.is_hex(topic)}) IS TRUE)"
        for slot, topic in enumerate(topics)
    )
    return "(" + " AND ".join([f"size(topics) = 1 + {topic_count_expr}", *checks]) + ")"


def _has_valid_data(word_count_expr: str) -> str:
    length_expr = "octet_length(data)"
    return f"({length_expr} % {WORD_HEX_DIGITS} = 2 AND {length_expr} >= 2 + {WORD_HEX_DIGITS} * {word_count_expr} AND {words.is_hex('data')})"
