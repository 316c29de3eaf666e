from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from tallyhouse.llm import definitions, queries
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.shingles import count_shared_shingles
from tests.comparing import assert_same_table
from tests.frames import create_df, collect_dict, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, run_sql


def generate_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate texts of varying length, applying successive small edits to form chains and loose clusters."""
    random = Random(seed)
    texts = [*EDGE_CASE_TEXTS, "ONE", " one ", EDGE_CASE_TEXTS[-1] + " more"]
    for num_words, num_variants in [
        (2, 8),
        (4, 10),
        (7, 12),
        (12, 12),
        (20, 15),
        (35, 15),
        (60, 70),
        (200, 10),
    ]:
        variants = [[f"w{random.randrange(40)}" for _ in range(num_words)]]
        for _ in range(num_variants):
            words = list(random.choice(variants))
            edit_index = random.choice(
                [0, len(words), random.randrange(len(words) + 1)]
            )
            words[edit_index : edit_index + random.randrange(2)] = [
                f"W{random.randrange(60)}"
            ] * random.randrange(2)
            variants.append(words)
        texts += [random.choice(" \t\n\x0b").join(words) for words in variants]
    return dict(zip(random.sample(range(-500, 500), len(texts)), texts))


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


@pytest.mark.parametrize(
    "width, threshold, boundary, block_shingles",
    [
        (4, "0.85", None, 200_000),
        (2, "0.8", 0, 3000),
        (3, "0.7", 30, 3000),
        (2, "0.3", 256, 5000),
    ],
)
def test_edges_and_components_match_brute_force(
    spark, width, threshold, boundary, block_shingles
):
    texts = generate_near_duplicates(width)
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    edges = [
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a & b and len(a & b) >= Fraction(threshold) * len(a | b)
    ]
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _, _ in edges:
        components.update(
            dict.fromkeys(merged := components[left_id] | components[right_id], merged)
        )
    canonical_ids = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(shingle_sets.items())
    }.values()

    docs_df = create_documents_df(spark, texts.items())
    join = JaccardJoin(
        docs_df,
        width,
        float(threshold),
        boundary=boundary,
        block_shingles=block_shingles,
    )
    assert sorted(collect_tuples(join.components())) == [
        (key, len(shingle_sets[key]), min(components[key])) for key in shingle_sets
    ]
    assert sorted(collect_tuples(join.links())) == [
        edge for edge in edges if edge[0] in canonical_ids and edge[1] in canonical_ids
    ]


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(
    spark, no_broadcasts
):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (2, make_text("a", 17)),
        (3, make_text("b", 19)),
        (4, make_text("b", 16)),
    ]
    rows += [
        (5, make_text("c", 9)),
        (5, "d"),
        (6, "d"),
        (7, make_text("c", 9)),
        (None, "d"),
    ]
    actual_df = JaccardJoin(create_documents_df(spark, rows), 1, 0.85).components()
    assert sorted(collect_tuples(actual_df)) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 19, 3),
        (4, 16, 4),
        (5, 9, 5),
        (6, 1, 6),
        (7, 9, 5),
    ]


def test_shared_shingles_are_counted_across_blocks_and_buckets(spark):
    texts = generate_near_duplicates(0)
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    docs_df = create_documents_df(spark, texts.items()).selectExpr(
        "doc_id", "binary(ifnull(text, '')) AS text"
    )
    counts_df = count_shared_shingles(docs_df, 3, bucket_text_bytes=900)
    expected = [
        (
            doc_id,
            len(shingle_set),
            sum(doc_freq[shingle] > 1 for shingle in shingle_set),
        )
        for doc_id, shingle_set in shingle_sets.items()
    ]
    assert sorted(collect_tuples(counts_df)) == sorted(expected)


def test_component_root_is_smallest_node_in_path_and_star_graphs(spark):
    path = Random(1).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((9999, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    roots = collect_dict(
        find_connected_components(create_df(spark, "a long, b long", edges)),
        "node",
        "root",
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1200), 9999], 1000
    )


def test_corpus_near_duplicates_match_reference_sql(spark, corpus):
    expected = run_sql(corpus, "documents", definitions.SIMILAR_DOCUMENTS_SQL)
    assert_same_table(queries.similar_documents(spark, corpus), expected)
