"""Input validation that quarantines the raw rows the reward jobs would silently skip."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions import amounts
from tallyhouse.functions.sql import exprs, quote
from tallyhouse.operators.decode import classify_logs
from tallyhouse.operators.ledger import share_amount_expr
from tallyhouse.operators.transfers import HAS_ADDRESSES
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.sources.schemas import CHAIN_ORDER, EVENT_LOGS, TOKEN_TRANSFERS
from tallyhouse.sources.settings import EventLayout
from tallyhouse.sources.stages import StageStore


class RowCountMismatchError(RuntimeError):
    """Raised when the accepted and rejected row counts do not add up to the distinct input row count."""


def flag_invalid_logs(logs: DataFrame, layouts: Sequence[EventLayout]) -> DataFrame:
    """Add a rejection `reason` for logs that have a known signature but fail to decode; null otherwise."""
    return classify_logs(logs, layouts).selectExpr(*logs.columns, "defect AS reason")


def flag_invalid_transfers(
    transfers: DataFrame, pools: DataFrame, trimmed_pools: Sequence[str]
) -> DataFrame:
    """Add a rejection `reason` for transfers that are malformed or too large for the pool ledger; null otherwise."""
    return transfers.join(
        pools.selectExpr("pool AS token_address", "pool"), "token_address", "left"
    ).selectExpr(
        *transfers.columns,
        f"""CASE WHEN NOT {HAS_ADDRESSES} THEN 'no_address'
                 WHEN ({amounts.is_amount("value")}) IS NOT TRUE THEN 'bad_value'
                 WHEN pool IS NOT NULL AND NOT {amounts.fits_amount(share_amount_expr(trimmed_pools))} THEN 'oversized_shares'
            END AS reason""",
    )


def rejected_rows(flagged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct rejected rows from all tables, with their `table_name`, raw columns and occurrence count."""
    rejected_dfs = (
        df.filter("reason IS NOT NULL")
        .groupBy(*exprs(f"{quote(table_name)} AS table_name", *df.columns))
        .agg(*exprs("count(*) AS copies"))
        for table_name, df in flagged_tables.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rejected_dfs
    )


def validate(history: HistoryPlan, output_folder: str) -> DataFrame:
    """Write valid logs and transfers to `accepted_<table>` and rejected rows to `quarantine`; return the quarantine."""
    raw = history.raw
    input_tables = {EVENT_LOGS.name: raw.logs, TOKEN_TRANSFERS.name: raw.transfers}
    flagged_tables = {
        EVENT_LOGS.name: flag_invalid_logs(raw.logs, raw.layouts),
        TOKEN_TRANSFERS.name: flag_invalid_transfers(
            raw.transfers, history.all_pools, raw.deployment.trimmed_pools
        ),
    }
    store = StageStore(raw.spark, output_folder)
    quarantine = store.write("quarantine", rejected_rows(flagged_tables))

    def write_accepted_rows(table_name: str) -> None:
        accepted_rows = store.write(
            f"accepted_{table_name}",
            flagged_tables[table_name]
            .filter("reason IS NULL")
            .drop("reason")
            .distinct(),
        )
        actual_count = (
            accepted_rows.count()
            + quarantine.filter(f"table_name = {quote(table_name)}").count()
        )
        expected_count = (
            input_tables[table_name].selectExpr(*CHAIN_ORDER).distinct().count()
        )
        if actual_count != expected_count:
            raise RowCountMismatchError(
                f"{table_name} has {expected_count} distinct rows, but {actual_count} were accepted or rejected"
            )

    map_concurrently(raw.spark, write_accepted_rows, flagged_tables)
    return quarantine
