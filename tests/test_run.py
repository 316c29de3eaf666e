"""End-to-end tests for distribution runs: stage tables, validation errors and resuming."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.operators.skew import GROUP_ROWS_SETTING
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.plans.publishing import read_claims
from tallyhouse.plans.run import STAGES, run_distribution
from tallyhouse.queries import stages
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.definitions import build_definition_sql
from tallyhouse.sources.raw import RawLedger, SchemaError
from tallyhouse.sources.settings import SettingsError
from tallyhouse.sources.stages import ParameterMismatchError, StageExistsError
from tallyhouse.terms import Terms
from tests.chain import Chain
from tests.comparing import assert_same_table, run_sql
from tests.frames import collect_dict


def get_modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.fixture(scope="module")
def resumed(spark, small_ledger, tmp_path_factory):
    """Return the output directory and stage report of a run that was interrupted and resumed."""
    output_dir = str(tmp_path_factory.mktemp("run"))
    return output_dir, stages.distribution_resume(spark, small_ledger, output_dir)


def test_resume_reuses_stages_completed_before_interruption(resumed):
    output_dir, report_df = resumed
    assert collect_dict(report_df, "stage", "reused") == {
        name: i < 7 for i, name in enumerate(STAGES)
    }
    (unfinished_dir,) = Path(output_dir, "_unfinished").iterdir()
    interrupted_at = min(get_modification_times(unfinished_dir).values())
    assert all(
        max(get_modification_times(Path(output_dir, name)).values()) <= interrupted_at
        for name in STAGES[:7]
    )


@pytest.mark.parametrize("stage", [name for name in STAGES if name != "payouts_hex"])
def test_stored_stage_matches_reference_sql(spark, small_ledger, resumed, stage):
    output_dir, report_df = resumed
    expected = run_sql(small_ledger, build_definition_sql(stage))
    assert_same_table(
        spark.read.parquet(f"{output_dir}/{stage}").select(expected.column_names),
        expected,
    )
    assert report_df.filter(f"stage = '{stage}'").first().row_count == expected.num_rows


def test_payouts_are_bitwise_identical_under_different_partitioning(
    spark, small_ledger, resumed
):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "4")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    recomputed_df = Distribution.open(session, small_ledger).payouts_hex
    assert sorted(recomputed_df.collect()) == sorted(
        spark.read.parquet(f"{resumed[0]}/payouts_hex").collect()
    )


def test_resuming_completed_run_is_noop(small_ledger, resumed):
    output_dir, _ = resumed
    mtimes_before = get_modification_times(output_dir)
    assert (
        cli.main(
            [
                "run",
                small_ledger,
                output_dir,
                "--cutoff",
                "2020-09-01",
                "--user-reward",
                "400",
                "--resume",
            ]
        )
        == 0
    )
    assert get_modification_times(output_dir) == mtimes_before


def test_published_claims_match_total_reward_within_rounding_tolerance(
    spark, resumed, tmp_path
):
    assert cli.main(["publish", resumed[0], str(tmp_path)]) == 0
    root = spark.read.parquet(str(tmp_path / "claim_root")).first()
    assert root.claims == read_claims(spark, str(tmp_path)).count()
    assert (
        0 <= Terms.total_reward * 10**18 - int(root.total_units) < root.claims * 10**12
    )


def test_new_run_does_not_overwrite_existing_stages(spark, small_ledger, resumed):
    with pytest.raises(StageExistsError):
        run_distribution(spark, small_ledger, resumed[0])


def test_resume_rejects_different_terms(spark, small_ledger, resumed):
    with pytest.raises(ParameterMismatchError):
        run_distribution(
            spark, small_ledger, resumed[0], Terms(user_reward=401), resume=True
        )


def test_stage_without_metadata_is_quarantined_and_rebuilt(
    spark, small_ledger, tmp_path
):
    (tmp_path / "v1_pools").mkdir()
    (tmp_path / "v1_pools" / "part-0.parquet").write_text("made up: half a file")
    run = run_distribution(
        spark, small_ledger, str(tmp_path), stages=["v1_pools"], resume=True
    )
    assert_same_table(
        run.tables["v1_pools"], run_sql(small_ledger, build_definition_sql("v1_pools"))
    )
    assert len(list(tmp_path.glob("_unfinished/*/part-0.parquet"))) == 1


def test_single_stage_reuses_upstream_stages_in_same_directory(
    spark, small_ledger, tmp_path, monkeypatch
):
    stages.v2_pools(spark, small_ledger, str(tmp_path))
    monkeypatch.delattr(HistoryPlan, "registry")
    syncs_df = stages.v2_syncs(spark, small_ledger, str(tmp_path))
    assert_same_table(syncs_df, run_sql(small_ledger, build_definition_sql("v2_syncs")))
    with pytest.raises(StageExistsError):
        stages.v2_syncs(spark, small_ledger, str(tmp_path))


def test_failed_audit_is_reported_without_aborting_run(spark, awkward_ledger, caplog):
    payouts_df = stages.distribution_run(spark, awkward_ledger)
    assert payouts_df.columns == [
        "address",
        "earnings",
        "earnings_hex",
        "reasons",
        "audit_passed",
    ]
    assert set(collect_dict(payouts_df, "address", "audit_passed").values()) == {False}
    assert "no_contracts FAILED" in caplog.text


def test_rejects_missing_and_mistyped_columns(spark, tmp_path):
    ledger_dir = Chain().write(tmp_path)
    path = tmp_path / "event_logs.parquet"
    logs = pq.read_table(path).drop_columns("data")
    pq.write_table(
        logs.set_column(1, "log_index", logs["log_index"].cast("string")), path
    )
    expected_error = (
        "log_index should be bigint but is string; data should be string but is missing"
    )
    with pytest.raises(SchemaError, match=expected_error):
        run_distribution(spark, ledger_dir, str(tmp_path / "out"))


def test_rejects_incomplete_settings(spark, tmp_path):
    ledger_dir = Chain().write(tmp_path)
    path = tmp_path / "known_addresses.parquet"
    pq.write_table(pq.read_table(path).slice(1), path)
    with pytest.raises(SettingsError, match="hub_token"):
        assert RawLedger(spark, ledger_dir).deployment


def test_cli_lists_and_runs_queries(spark, small_ledger, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert cli.main(["query", "v2_pools", small_ledger, str(tmp_path / "pools")]) == 0
    assert_same_table(
        spark.read.parquet(str(tmp_path / "pools")),
        run_sql(small_ledger, build_definition_sql("v2_pools")),
    )
