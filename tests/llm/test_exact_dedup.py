from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tallyhouse.llm import definitions, exact_dedup, queries
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_same_table
from tests.frames import collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, run_sql

ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    *((100 + i, "HOT text" if i % 3 == 0 else f"Text {i % 200}") for i in range(600)),
    *(
        (30, "École"),
        (31, "école"),
        (32, "ÉCOLE"),
        (33, "hot text"),
        (40, "twice"),
        (40, "twice"),
    ),
    *((None, "one"), (None, "nameless"), (-(2**63), "edge"), (2**63 - 1, "edge")),
]


@pytest.mark.parametrize(
    "keep, fold_case, fan_in", [("smallest", False, 2), ("largest", True, 4)]
)
def test_multi_round_merge_matches_brute_force_groups(
    spark, no_broadcasts, keep, fold_case, fan_in
):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[
            (text or "").encode().lower() if fold_case else (text or "").encode()
        ].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep_id = {"smallest": min, "largest": max}[keep](
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text).hexdigest())
            for doc_id in ids
        )
    actual_df = find_exact_duplicates(
        create_documents_df(spark, ROWS),
        keep=keep,
        fold_case=fold_case,
        fan_in=fan_in,
        run_entries=30,
    )
    assert Counter(collect_tuples(actual_df)) == expected


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "c"),
        (3, "c"),
        (4, None),
        (5, ""),
        (None, "d"),
        (6, "e"),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, "a"), (2, "b"), (3, "c"), (4, None), (None, "d"), (6, "e")]
    assert Counter(collect_tuples(deduplicated_df.select("doc_id", "text"))) == Counter(
        expected
    )


def test_colliding_digests_never_merge_different_texts(spark, monkeypatch):
    def make_colliding_fingerprint(secondary_hash_expr):
        fingerprint_exprs = (
            "unhex(sha2('', 256)) AS digest",
            "1 AS length",
            f"{secondary_hash_expr} AS witness",
        )
        return lambda df: df.selectExpr("*", *fingerprint_exprs)

    docs_df = create_documents_df(spark, [(1, "a"), (2, "b"), (3, "a")])
    monkeypatch.setattr(
        exact_dedup, "_fingerprinted", make_colliding_fingerprint("xxhash64(text)")
    )
    assert sorted(
        collect_tuples(find_exact_duplicates(docs_df).select("doc_id", "keep_id"))
    ) == [(1, 1), (2, 2), (3, 1)]
    monkeypatch.setattr(exact_dedup, "_fingerprinted", make_colliding_fingerprint("0L"))
    with pytest.raises(RuntimeError, match="different texts"):
        find_exact_duplicates(docs_df)


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_corpus_duplicates_match_reference_sql(spark, corpus):
    assert_same_table(
        queries.query_exact_duplicates(spark, corpus),
        run_sql(corpus, "documents", definitions.EXACT_COPIES_SQL),
    )
