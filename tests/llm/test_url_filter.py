"""Tests for URL filtering. All inline URLs are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import log
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import ALPHABET_SIZE, Rule, apply_rules, classify_urls
from tests.frames import create_df, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns

URL_RULE_CASES = {
    "https://WWW.Example.com/en/a?x=/#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "ftp://net/fr/\nx://y": ("net", "/fr/\nx://y", "net/fr/", "block"),
    "http://example.com?to=/en/": ("example.com", "", None, None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "http://ÉA.net/es#/es/": ("Éa.net", "/es", None, None),
    "example.com/en/": ("", "", None, None),
    None: ("", "", None, None),
}


def create_pages_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "page_id long, url string", rows))


def fit_markov_model(urls, order):
    """Return a function that computes a URL's mean log-likelihood under Witten-Bell smoothing."""

    def extract_ngrams(url):
        padded = " " * (order - 1) + url + " "
        return [padded[i : i + order] for i in range(len(url) + 1)]

    transition_counts = defaultdict(Counter)
    for ngram in (ngram for url in set(urls) for ngram in extract_ngrams(url)):
        for start in range(order):
            transition_counts[ngram[start:-1]][ngram[-1]] += 1

    def estimate_probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        counts = transition_counts[ngram[:-1]]
        backoff_prob = estimate_probability(ngram[1:])
        return (
            (counts[ngram[-1]] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    return lambda url: sum(
        log(estimate_probability(ngram)) for ngram in extract_ngrams(url)
    ) / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(
        create_pages_df(spark, enumerate(URL_RULE_CASES)), queries.URL_RULES
    )
    assert {
        url: tuple(rest) for _, url, *rest in collect_tuples(result_df)
    } == URL_RULE_CASES


def test_unmatched_urls_are_classified_by_markov_models(spark, no_broadcasts):
    rng = Random(0)
    topics = {
        "allow": ["library", "science", "garden", "history"],
        "block": ["casino", "jackpot", "pills", "bets77"],
    }
    rows = [
        (
            f"http://{rng.choice(words)}.{host}/{'-'.join(rng.choices(words, k=3))}",
            verdict,
        )
        for verdict, words in topics.items()
        for host in (f"{verdict}.test", "unknown.test")
        for _ in range(100)
    ]
    rules = [Rule("allow", "allow.test", "/"), Rule("block", "block.test", "/")]
    results = (
        classify_urls(
            create_pages_df(spark, enumerate(url for url, _ in rows)), rules, order=3
        )
        .sort("page_id")
        .collect()
    )
    normalized_urls = [re.sub("[0-9]", "0", url) for url, _ in rows]
    allow_model, block_model = (
        fit_markov_model([url for url in normalized_urls if f"{name}.test" in url], 3)
        for name in topics
    )
    assert [row.score for row in results] == pytest.approx(
        [block_model(url) - allow_model(url) for url in normalized_urls], abs=1e-5
    )
    assert [row.verdict for row in results] == [verdict for _, verdict in rows]
    assert sum(row.rule is None for row in results) == 200


def test_edge_case_urls_are_allowed_when_no_rule_matches(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "http://a.org/")]
    result_df = classify_urls(create_pages_df(spark, rows), queries.URL_RULES)
    assert Counter(collect_tuples(result_df.select("page_id", "verdict"))) == Counter(
        (page_id, "allow") for page_id, _ in rows
    )


def test_empty_input_returns_empty_result(spark):
    assert classify_urls(create_pages_df(spark, []), []).isEmpty()


def test_model_predictions_agree_with_rules_on_sample_pages(spark, large_ledger):
    results = queries.query_url_decisions(spark, large_ledger).collect()
    assert len(results) == queries.read_table(spark, large_ledger, "pages").count()
    agreements = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in results
        if row.rule
    ]
    assert sum(agreements) > 0.9 * len(agreements)
