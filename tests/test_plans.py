"""Physical plan tests for pruning, predicate pushdown, shuffles and Python execution."""

import re

import pytest

from claimlake.operators.declarations import (
    explode_contributors,
    validate_declarations,
    read_declarations,
    explode_recordings,
)
from claimlake.operators.deliveries import prune_archive
from claimlake.reports import gold, integrity, quality
from claimlake.reports.parity import build_comparison
from claimlake.sources import schemas
from claimlake.sources.extract import Extract
from claimlake.sources.lake import Lake
from claimlake.sources.tables import LotPartitionedTable
from claimlake.streaming.deliveries import DeclarationStatusJob
from claimlake.streaming.recordings import ContinuousLoad, ShadowParityJob
from claimlake.workspace import checkpoint, session_settings
from tests.support.tables import make_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_read_lots_prunes_partitions(spark, tmp_path, plan_of):
    table = LotPartitionedTable(spark, str(tmp_path), "lot string, n int")
    table.append(make_df(spark, "lot string, n int", [("a", 1), ("b", 2), ("c", 3)]))
    assert re.search(
        r"PartitionFilters: \[lot#\d+ IN \(a,b\)", plan_of(table.read_lots(["a", "b"]))
    )


def test_path_range_filter_is_pushed_down_to_archive_scan(spark, sample_dir, plan_of):
    files_df = make_df(
        spark,
        schemas.FILE_INDEX,
        [{"lot": "a", "raw_path": path} for path in ("raw/a/1", "raw/a/9")],
    )
    plan = plan_of(prune_archive(Extract(spark, sample_dir)["raw_archive"], files_df))
    assert (
        "GreaterThanOrEqual(raw_path,raw/a/1), LessThanOrEqual(raw_path,raw/a/9)"
        in plan
    )


def test_files_are_parsed_once_and_validated_without_a_shuffle(
    spark, sample_dir, plan_of
):
    files_df = validate_declarations(
        read_declarations(Extract(spark, sample_dir)["raw_archive"])
    )
    plan = plan_of(
        explode_contributors(
            explode_recordings(files_df, "raw_path").where("reason IS NULL")
        )
    )
    assert plan.count(") MapInArrow") == 1 and "Exchange" not in plan


def test_scan_prunes_unused_columns(spark, sample_dir, plan_of):
    assert "ReadSchema: struct<duration_iso:string>" in plan_of(
        quality.duration_seconds(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "report", [gold.gold_recordings, gold.gold_contributors, integrity.reconcile_layers]
)
def test_rules_and_checks_use_no_python_operators(spark, sample_dir, plan_of, report):
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", plan_of(report(spark, sample_dir))
    )


def test_archive_integrity_check_does_not_shuffle_payloads(spark, sample_dir, plan_of):
    exchanges = re.findall(
        r"Exchange\nInput.*",
        plan_of(integrity.raw_archive_integrity(spark, sample_dir)),
    )
    assert exchanges and not any("payload" in exchange for exchange in exchanges)


@pytest.fixture
def plans_of_batch(spark, monkeypatch, capsys):
    """Capture the plan of every DataFrame a job checkpoints for one batch, with auto-broadcast disabled."""

    def capture_plans(job, batch_df, mode):
        batch_df, original_checkpoint = checkpoint(batch_df), type(batch_df).checkpoint
        monkeypatch.setattr(
            type(batch_df),
            "checkpoint",
            lambda df: df.explain(mode) or original_checkpoint(df),
        )
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job.store(batch_df, 0)
        return capsys.readouterr().out

    return capture_plans


def assert_scans_are_filtered_before_any_shuffle(plans, num_scans):
    pre_shuffle_plans = [
        part.rpartition("Exchange")[2] for part in plans.split("FileScan parquet")[:-1]
    ]
    assert [
        bool(re.search("BroadcastHashJoin.*LeftSemi", plan))
        for plan in pre_shuffle_plans
    ] == [True] * num_scans


def test_small_load_filters_target_ledger_and_registry_before_shuffle(
    spark, sample_dir, tmp_path, plans_of_batch
):
    tables = Extract(spark, sample_dir)
    seed_tables = {
        "target_recordings": "target_keys",
        "ledger": "load_ledger",
        "registry_snapshot": "registered_isrcs",
    }
    job = ContinuousLoad(
        Lake(
            spark,
            str(tmp_path),
            **{name: tables[table] for name, table in seed_tables.items()}
        )
    )
    assert_scans_are_filtered_before_any_shuffle(
        plans_of_batch(job, tables["recordings"].limit(20), "simple"), 3
    )


def test_small_legacy_batch_filters_new_side_before_shuffle(
    spark, sample_dir, tmp_path, plans_of_batch
):
    tables = Extract(spark, sample_dir)
    job = ShadowParityJob(spark, str(tmp_path), build_comparison(tables).new)
    batch_df = tables["legacy_recordings"].limit(20)
    assert_scans_are_filtered_before_any_shuffle(
        plans_of_batch(job, batch_df, "simple"), 1
    )


def test_status_job_does_not_shuffle_payloads(
    spark, sample_dir, tmp_path, plans_of_batch
):
    tables = Extract(spark, sample_dir)
    job = DeclarationStatusJob(spark, str(tmp_path), tables["registered_isrcs"])
    exchanges = re.findall(
        r"Exchange\nInput.*",
        plans_of_batch(job, tables["delivered_files"], "formatted"),
    )
    assert exchanges and not any("payload" in exchange for exchange in exchanges)
