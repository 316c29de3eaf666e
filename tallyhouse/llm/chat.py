r"""Format conversations as training windows with a bounded token count.

Each turn is rendered as `<turn>role<text>text</turn>` plus a newline. Within roles and texts, these
markers and `<|` (the prefix of special tokens) are escaped by inserting a backslash after the `<`.
One is added even if backslashes are already present, so escaping is always reversible.

Window boundaries come from prefix sums of per-turn token counts. Each window holds the system turn,
some history and as many new turns as fit. The loss mask covers only new assistant turns, so each
target is trained on once. Long conversations are first split into *segments* of several token
budgets and windowed independently, so no task holds more than one segment at a time. Conversations
whose byte size guarantees a single segment take a fast path that produces the same windows with one
shuffle and no intermediate table.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.sql import exprs, quote
from tallyhouse.llm.arrays import iter_block_slices, byte_lengths
from tallyhouse.llm.byte_pairs import load_encoder
from tallyhouse.llm.runtime import (
    BLOCK_BYTES,
    VALID_UTF8_TEXT,
    Columns,
    map_batches,
    map_blocks,
    store,
)
from tallyhouse.operators.scan import RunningSum, with_sliced_running_aggregates
from tallyhouse.operators.skew import broadcast_if_small, find_skewed_groups

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
SYSTEM_ROLE, TARGET_ROLE = "system", "assistant"
BUDGETS_PER_SEGMENT = 32
# Length of the text prefix used to slice turns that share a turn number and role.
SLICING_CHARACTERS = 32
ROWS_PER_BATCH = 256

_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*(?:turn>|text>|/turn>|\|))"
_ESCAPE_PATTERN = re.compile(rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}")
_TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)
_TURN_ORDER = ("number", "role", "said")
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_WINDOWS_SCHEMA = f"""conv_id long, first_turn long, repeated_turns int, n_tokens long, over_budget boolean, text string,
    loss_spans {_SPANS_TYPE}, stands_alone boolean"""
_WINDOW_TYPE = f"struct<repeated_turns: int, text: string, loss_spans: {_SPANS_TYPE}>"
_DIGEST_TYPE = """struct<n_turns: long, turns_sha256: binary, loss_chars: long, loss_sha256: binary,
    formatted_chars: long, n_windows: long>"""


def format_windows(
    turns: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 512
) -> DataFrame:
    """Build training windows from `turns` (`conv_id`, `turn`, `role`, `text`).

    Every row is a turn, including duplicates. Turns are ordered by `turn` (nulls last), then by role
    and text. A null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. The system turn is the first turn, if it has that role. Turns are never split: one
    that does not fit alongside the system turn gets its own window, flagged `over_budget`.

    Args:
        budget: Maximum tokens per window, including markers.
        history: Maximum tokens of earlier turns to repeat as context, excluding the system turn.

    Returns:
        One row per window with `conv_id`, `text`, `n_tokens`, `repeated_turns` (number of leading
        context turns), `first_turn` (zero-based index of the first new turn), `over_budget`,
        `loss_spans` (code point ranges to train on) and `stands_alone` (whether this is the only
        window of a short conversation).
    """
    if not 0 <= history < budget:
        raise ValueError("the history must be shorter than the budget")
    normalized_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"ifnull(bigint(turn), {2**63 - 1}) AS number",
        "make_valid_utf8(ifnull(role, '')) AS role",
        f"{VALID_UTF8_TEXT} AS said",
    )
    # Every token is at least one byte, so byte size is an upper bound on the token count.
    sizes_df = normalized_df.groupBy("conv_id").agg(
        *exprs(f"sum(octet_length({_render_turn_expr()})) AS size")
    )
    long_ids_df = store(
        sizes_df.filter(f"size > {BUDGETS_PER_SEGMENT * budget}").selectExpr(
            "conv_id AS long_id"
        )
    )
    if long_ids_df.isEmpty():
        return _short_windows(normalized_df, tokenizer_path, budget, history)
    long_ids_df = broadcast_if_small(long_ids_df)
    short_df, long_df = (
        normalized_df.join(long_ids_df, *exprs("conv_id <=> long_id"), how)
        for how in ("anti", "semi")
    )
    return _short_windows(short_df, tokenizer_path, budget, history).union(
        _build_segmented_windows(long_df, tokenizer_path, budget, history)
    )


def unescape(text: str) -> str:
    """Undo the marker escaping in a role or text."""
    return _ESCAPE_PATTERN.sub("<", text)


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into unescaped (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(window_text)
    ]


def digest_windows(windows_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from the windows, to verify that formatting dropped or duplicated nothing.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` hashes
    the unescaped text under the loss mask. Standalone windows are hashed before the shuffle. Hashing
    is sequential, so the windows of any other conversation are streamed in order through one task,
    without being held in memory together.
    """

    def digest_if_standalone(window: dict) -> tuple:
        payload = (
            (None, _digest_conversation([window]))
            if window["stands_alone"]
            else (window, None)
        )
        return window["conv_id"], window["first_turn"], *payload

    def iter_digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, has_digest), group in groupby(
            rows, lambda row: (row["conv_id"], row["window"] is None)
        ):
            if has_digest:
                yield from ((conv_id, tuple(row["digest"].values())) for row in group)
            else:
                yield conv_id, _digest_conversation(row["window"] for row in group)

    schema = (
        f"conv_id long, first_turn long, window {_WINDOW_TYPE}, digest {_DIGEST_TYPE}"
    )
    partial_df = map_batches(
        windows_df,
        lambda batches: _to_column_batches(
            map(digest_if_standalone, _iter_rows(batches))
        ),
        schema,
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return (
        map_batches(
            sorted_df,
            lambda batches: _to_column_batches(iter_digests(_iter_rows(batches))),
            f"conv_id long, digest {_DIGEST_TYPE}",
        )
        .select("conv_id", "digest.*")
        .withColumns(
            {
                name: expr(f"lower(hex({name}))")
                for name in ("turns_sha256", "loss_sha256")
            }
        )
    )


def _render_turn_expr() -> str:
    """Return SQL that renders a turn in the chat template. Turns end on pre-token boundaries, so token counts are additive."""

    def escape_expr(column: str) -> str:
        return f"regexp_replace({column}, {quote('<' + _CONTROL_TOKEN_LOOKAHEAD)}, {quote(r'<\\')})"

    return f"concat({quote(TURN_START)}, {escape_expr('role')}, {quote(TEXT_START)}, {escape_expr('said')}, {quote(TURN_END)})"


def _tokens(block: pa.RecordBatch, tokenizer_path: str) -> np.ndarray:
    return np.diff(load_encoder(tokenizer_path).encode(block["text"])[1])


def _short_windows(
    said: DataFrame, tokenizer_path: str, budget: int, history: int
) -> DataFrame:
    """Build windows for single-segment conversations, counting tokens after the shuffle."""

    def with_token_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(byte_lengths(batch["text"]), BLOCK_BYTES):
                yield batch[block].append_column(
                    "tokens", pa.array(_tokens(batch[block], tokenizer_path))
                )

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in groupby(
            _iter_rows(with_token_counts(batches)), itemgetter("conv_id")
        ):
            turns = [
                turn | {"place": position, "new": True}
                for position, turn in enumerate(group)
            ]
            windows = list(
                _iter_windows(
                    {"conv_id": conv_id, "segment": 0, "turns": turns, "system": None},
                    budget,
                    history,
                )
            )
            yield from ((*window, len(windows) == 1) for window in windows)

    sorted_df = said.repartition("conv_id").sortWithinPartitions(
        "conv_id", *_TURN_ORDER
    )
    rendered_df = sorted_df.selectExpr(
        "conv_id", "role", f"{_render_turn_expr()} AS text"
    )
    return map_batches(
        rendered_df,
        lambda batches: _to_column_batches(build_windows(batches)),
        _WINDOWS_SCHEMA,
    )


def _build_segmented_windows(
    said: DataFrame, tokenizer_path: str, budget: int, history: int
) -> DataFrame:
    """Build windows for conversations of any length, one segment at a time."""
    indexed_df = store(_with_prefix_sums(said, tokenizer_path))
    segment_size = BUDGETS_PER_SEGMENT * budget
    is_system = f"place = 0 AND role = {quote(SYSTEM_ROLE)}"
    # Copy each segment's trailing turns into the next segment as its history.
    segments_df = (
        indexed_df.selectExpr(
            "*",
            f"explode(sequence(before div {segment_size}, (before + {history}) div {segment_size})) AS segment",
        )
        .selectExpr(
            "conv_id",
            "segment",
            f"struct(place, before div {segment_size} = segment AS new, role, text, tokens) turn",
        )
        .groupBy("conv_id", "segment")
        .agg(*exprs("sort_array(collect_list(turn)) AS turns"))
    )
    system_turns_df = indexed_df.filter(is_system).selectExpr(
        "conv_id AS owner", "struct(text, tokens) AS system"
    )
    later_segments_df = (
        segments_df.filter("segment > 0")
        .join(system_turns_df, *exprs("conv_id <=> owner"), "left")
        .drop("owner")
    )

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        windows = (
            window
            for segment in _iter_rows(batches)
            for window in _iter_windows(segment, budget, history)
        )
        return _to_column_batches((*window, False) for window in windows)

    return map_batches(
        segments_df.filter("segment = 0").unionByName(
            later_segments_df, allowMissingColumns=True
        ),
        build_windows,
        _WINDOWS_SCHEMA,
    )


def _with_prefix_sums(said: DataFrame, tokenizer_path: str) -> DataFrame:
    """Render each turn and add its index (`place`), token count (`tokens`) and token offset (`before`) in the conversation."""

    def with_token_counts(block: pa.RecordBatch) -> Columns:
        return *block.columns[:-1], _tokens(block, tokenizer_path)

    keyed_df = said.selectExpr("*", f"left(said, {SLICING_CHARACTERS}) AS lead")
    schema = (
        "conv_id long, number long, role string, said string, lead string, tokens long"
    )
    token_counts_df = map_blocks(
        keyed_df.selectExpr("*", f"{_render_turn_expr()} AS text"),
        with_token_counts,
        schema,
    )
    if skewed_groups := find_skewed_groups(
        keyed_df, ["conv_id"], ["number", "role", "lead"]
    ):
        token_counts_df = store(token_counts_df)
    prefix_sums_df = with_sliced_running_aggregates(
        token_counts_df,
        ["conv_id"],
        _TURN_ORDER,
        skewed_groups,
        seen=RunningSum("1L"),
        end=RunningSum("tokens"),
    )
    return prefix_sums_df.selectExpr(
        "conv_id",
        "seen - 1 AS place",
        "end - tokens AS before",
        "role",
        f"{_render_turn_expr()} AS text",
        "tokens",
    )


def _iter_windows(segment: dict, budget: int, history: int) -> Iterator[tuple]:
    turns, system_turn = segment["turns"], segment["system"]
    if turns[0]["place"] == 0 and turns[0]["role"] == SYSTEM_ROLE:
        system_turn, turns = turns[0], turns[1:]
    prefix = [system_turn] if system_turn else []
    available_tokens = budget - sum(turn["tokens"] for turn in prefix)
    offsets = [0, *accumulate(turn["tokens"] for turn in turns)]
    first_new = sum(not turn["new"] for turn in turns)
    if not turns:
        yield _build_window_row(segment["conv_id"], [], prefix, budget)
    while first_new < len(turns):
        start = min(
            first_new,
            bisect_left(
                offsets,
                max(
                    offsets[first_new] - history,
                    offsets[first_new + 1] - available_tokens,
                ),
            ),
        )
        end = max(
            first_new + 1, bisect_right(offsets, offsets[start] + available_tokens) - 1
        )
        if segment["segment"] == first_new == 0:
            yield _build_window_row(
                segment["conv_id"], [], prefix + turns[:end], budget
            )
        else:
            yield _build_window_row(
                segment["conv_id"],
                prefix + turns[start:first_new],
                turns[first_new:end],
                budget,
            )
        first_new = end


def _build_window_row(
    conv_id: int | None, context: list[dict], new: list[dict], budget: int
) -> tuple:
    starts = accumulate(
        (len(turn["text"]) for turn in new),
        initial=sum(len(turn["text"]) for turn in context),
    )
    loss_spans = [
        (
            start + turn["text"].index(TEXT_START) + len(TEXT_START),
            start + len(turn["text"]) - len(TURN_END),
        )
        for turn, start in zip(new, starts)
        if turn["role"] == TARGET_ROLE
    ]
    n_tokens = sum(turn["tokens"] for turn in context + new)
    text = "".join(turn["text"] for turn in context + new)
    return (
        conv_id,
        new[0]["place"],
        len(context),
        n_tokens,
        n_tokens > budget,
        text,
        loss_spans,
    )


def _digest_conversation(windows: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in parse_turns(window["text"])[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    return (
        n_turns,
        turns_hash.digest(),
        loss_chars,
        loss_hash.digest(),
        formatted_chars,
        n_windows,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(offset, ROWS_PER_BATCH).to_pylist()


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    return (list(zip(*batch)) for batch in batched(rows, ROWS_PER_BATCH))
