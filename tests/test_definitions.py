"""Tests that every query expressible in SQL returns the same result as its SQL definition."""

from __future__ import annotations

from functools import partial
from importlib.resources import files

import pytest

from tallyhouse.operators.skew import GROUP_ROWS_SETTING
from tallyhouse.queries import payouts, upkeep
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.definitions import build_definition_sql
from tests.background import run_cases
from tests.comparing import assert_same_table, run_sql

SQL_DIR = files("tallyhouse.queries") / "sql"
SQL_DEFINITIONS = {
    name: build_definition_sql(name)
    for name in QUERIES
    if (SQL_DIR / f"{name}.sql").is_file()
} | {
    "payout_scenarios": payouts.SCENARIO_PAYOUTS_SQL,
    "price_floor_sensitivity": payouts.POOL_REWARDS_BY_FLOOR_SQL,
    "payouts_merge": upkeep.PAYOUT_CHANGES_SQL,
}
END_TO_END_QUERIES = [
    "decoded_fields",
    "valued_ledger",
    "position_credits",
    "address_payouts",
    "payout_audit",
    "token_balances",
]
SCAN_QUERIES = [
    "provider_earnings",
    "valued_ledger",
    "stake_balances",
    "holding_spells",
    "running_token_totals",
    "daily_transfer_value",
    "daily_price_bars",
    "liquidity_migrations",
    "token_holder_snapshots",
    "user_retention",
]


def compare(spark, ledger, name):
    expected = run_sql(ledger, SQL_DEFINITIONS[name])
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, ledger), expected)


@pytest.fixture(scope="module")
def awkward_cases(request, spark, awkward_ledger):
    return run_cases(request, partial(compare, spark, awkward_ledger))


@pytest.fixture(scope="module")
def realistic_cases(request, spark, medium_ledger):
    return run_cases(request, partial(compare, spark, medium_ledger))


@pytest.fixture(scope="module")
def cluster_cases(request, spark, awkward_ledger):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return run_cases(request, partial(compare, session, awkward_ledger))


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_edge_case_ledger(awkward_cases, name):
    awkward_cases[name].result()


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_sql_on_realistic_ledger(realistic_cases, name):
    realistic_cases[name].result()


@pytest.mark.parametrize("name", SCAN_QUERIES)
def test_matches_sql_with_skew_splitting_shuffle_joins_and_non_utc_time_zone(
    cluster_cases, name
):
    cluster_cases[name].result()
