"""Exact deduplication by tree-merging sorted runs of digests, using only built-in Spark functions.

Fingerprints are partitioned into sorted *runs* of bounded length. Each round merges groups of
`fan_in` runs, as in a binomial tree: every run is split into `fan_in` digest ranges, and matching
ranges are merged across the group. Each round therefore leaves fewer runs over more ranges, and no
task holds more than one run's worth of entries, even at the root. A hot key, such as a text shared
by a third of all rows, takes only one entry per run.

Entries with the same SHA-256 are merged, keeping the smallest id, only if their length and a second,
independent hash also match. After the final merge, the texts in each group are compared directly.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.llm.runtime import store
from tallyhouse.llm.text import lower_ascii
from tallyhouse.operators.skew import broadcast_if_small

RUN_ENTRIES = 16_384
MERGE_FAN_IN = 8
# Number of leading digest bits used for range partitioning.
POSITION_BITS = 60

_FINGERPRINT_COLUMNS = ["digest", "length", "witness"]


def find_exact_duplicates(
    docs_df: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    fold_case: bool = False,
    fan_in: int = MERGE_FAN_IN,
    run_entries: int = RUN_ENTRIES,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs_df` (`doc_id`, `text`).

    Null text is treated as empty. Duplicate rows all count towards `group_size`, and are all marked
    `kept` if their id is kept. A null id is kept only if its group has no non-null id.

    Args:
        keep: Which id to keep from each group of identical texts.
        fold_case: Whether to lowercase ASCII letters before comparing.
        fan_in: Number of runs merged together per round. Must be a power of two.
        run_entries: Target number of entries per run.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("the fan-in must be a power of two")
    # The merge keeps the smallest rank. Bitwise NOT reverses the id order and cannot overflow.
    rank_op = {"smallest": "", "largest": "~"}[keep]
    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", f"{_normalised_text_expr(fold_case)} AS text"
    )
    fingerprints_df = store(_fingerprinted(texts_df).drop("text"))
    n_rows, n_rounds = fingerprints_df.count(), 1
    while fan_in**n_rounds * run_entries < n_rows:
        n_rounds += 1

    runs_df = _build_initial_runs(
        fingerprints_df.selectExpr("*", f"{rank_op}doc_id AS rank"), fan_in**n_rounds
    )
    for level in range(1, n_rounds + 1):
        runs_df = _merge_round(runs_df, level, fan_in)
    duplicate_groups_df = store(
        runs_df.selectExpr(
            "inline(filter(entries, entry -> entry.copies > 1))"
        ).selectExpr(
            *(f"key.{name}" for name in _FINGERPRINT_COLUMNS),
            f"{rank_op}rank AS group_id",
            "copies",
        )
    )
    annotated_df = fingerprints_df.join(
        broadcast_if_small(duplicate_groups_df), _FINGERPRINT_COLUMNS, "left"
    )
    _check_fingerprint_collisions(
        texts_df, store(annotated_df.filter("copies > 1").select("doc_id"))
    )
    return annotated_df.selectExpr(
        "doc_id",
        "ifnull(group_id, doc_id) AS keep_id",
        "ifnull(copies, 1) AS group_size",
        "ifnull(group_id, doc_id) <=> doc_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    fold_case: bool = False,
) -> DataFrame:
    """Return one row of `docs_df` per distinct text, with all columns. Fully identical rows are deduplicated too."""
    annotated_df = store(
        find_exact_duplicates(docs_df, keep=keep, fold_case=fold_case).selectExpr(
            "doc_id id", "kept", "text_sha256"
        )
    )
    flagged_ids_df = store(
        annotated_df.groupBy("id")
        .agg(*exprs("count(*) > 1 OR NOT any(kept) AS contested"))
        .filter("contested")
        .select("id")
    )
    rows_df = docs_df.selectExpr("struct(*) AS row", "doc_id", "text")
    ids_df = broadcast_if_small(flagged_ids_df)
    unflagged_df = rows_df.join(ids_df, *exprs("doc_id <=> id"), "anti").select("row.*")
    # When several rows share an id, the digest is needed to identify which one to keep.
    shared_ids_df = store(
        annotated_df.filter("kept")
        .join(ids_df.toDF("other"), *exprs("id <=> other"), "semi")
        .distinct()
    )
    if shared_ids_df.isEmpty():
        return unflagged_df
    retained_df = rows_df.join(
        shared_ids_df,
        *exprs(
            f"doc_id <=> id AND sha2({_normalised_text_expr(fold_case)}, 256) = text_sha256"
        ),
    )
    return unflagged_df.union(
        retained_df.groupBy("text_sha256")
        .agg(*exprs("first(row) AS row"))
        .select("row.*")
    )


def _normalised_text_expr(fold_case: bool) -> str:
    return lower_ascii("ifnull(text, '')") if fold_case else "ifnull(text, '')"


def _fingerprinted(texts_df: DataFrame) -> DataFrame:
    return texts_df.selectExpr(
        "*",
        "unhex(sha2(text, 256)) AS digest",
        "octet_length(text) AS length",
        "xxhash64(text) AS witness",
    )


def _build_initial_runs(ranked_df: DataFrame, n_runs: int) -> DataFrame:
    """Build sorted runs over the full digest range. Hash partitioning by id spreads a hot key across all runs."""
    position_expr = (
        f"bigint(conv(left(hex(digest), {POSITION_BITS // 4}), 16, 10)) AS place"
    )
    return (
        ranked_df.groupBy(
            *exprs(f"pmod(xxhash64(doc_id, witness), {n_runs}) AS run"),
            *_FINGERPRINT_COLUMNS,
        )
        .agg(*exprs("min(rank) AS rank", "count(*) AS copies"))
        .selectExpr(
            "run",
            f"struct(struct({position_expr}, {', '.join(_FINGERPRINT_COLUMNS)}) AS key, rank, copies) AS entry",
        )
        .groupBy("run")
        .agg(*exprs("0L AS part", "sort_array(collect_list(entry)) AS entries"))
    )


def _merge_round(runs_df: DataFrame, level: int, fan_in: int) -> DataFrame:
    """Split runs into narrower digest ranges and merge each range across groups of `fan_in` adjacent runs."""
    shift = POSITION_BITS - level * (fan_in.bit_length() - 1)
    subranges_expr = f"""transform(sequence(part * {fan_in}, part * {fan_in} + {fan_in - 1}), narrower ->
        struct(narrower AS part, filter(entries, entry -> shiftright(entry.key.place, {shift}) = narrower) entries))"""
    # Spark's struct sort detects and merges presorted subsequences, so this sort effectively merges the runs.
    merged_df = (
        runs_df.selectExpr(f"run div {fan_in} AS run", f"inline({subranges_expr})")
        .groupBy("run", "part")
        .agg(*exprs("sort_array(flatten(collect_list(entries))) AS merged"))
    )
    # Keys are unique within a run, so all duplicates of an entry are among the next `fan_in - 1` entries.
    next_entries = (f"get(merged, i + {step})" for step in range(1, fan_in))
    duplicates = [
        f"IF({next_entry}.key = entry.key, {next_entry}, NULL)"
        for next_entry in next_entries
    ]
    dedup_expr = f"""CASE WHEN get(merged, i - 1).key = entry.key THEN NULL
        WHEN get(merged, i + 1).key = entry.key THEN struct(
            entry.key AS key,
            least(entry.rank, {", ".join(f"{duplicate}.rank" for duplicate in duplicates)}) AS rank,
            entry.copies + {" + ".join(f"ifnull({duplicate}.copies, 0)" for duplicate in duplicates)} AS copies)
        ELSE entry END"""
    return merged_df.selectExpr(
        "run",
        "part",
        f"array_compact(transform(merged, (entry, i) -> {dedup_expr})) AS entries",
    )


def _check_fingerprint_collisions(
    texts_df: DataFrame, duplicate_ids_df: DataFrame
) -> None:
    """Fail rather than lose a document, should two different texts ever have the same fingerprint."""
    ids_df = broadcast_if_small(duplicate_ids_df.toDF("id"))
    duplicates_df = _fingerprinted(
        texts_df.join(ids_df, *exprs("doc_id <=> id"), "semi")
    )
    if (
        duplicates_df.select(*_FINGERPRINT_COLUMNS, "text")
        .distinct()
        .groupBy(*_FINGERPRINT_COLUMNS)
        .count()
        .filter("count > 1")
        .count()
    ):
        raise RuntimeError(
            "two different texts have the same SHA-256, length and second hash"
        )
