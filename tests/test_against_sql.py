"""Test every job expressible in SQL against its reference query on typical, edge-case and empty tables."""

import pytest

from claimlake.estimates import similar_files
from claimlake.operators.sizing import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING
from claimlake.plans import drills, shadow
from claimlake.reports import (
    deliveries,
    gold,
    integrity,
    operations,
    parity,
    quality,
    returns,
    rights,
    target,
    versions,
)
from claimlake.sources import schemas
from claimlake.streaming.deliveries import stream_upload_sessions
from claimlake.streaming.recordings import stream_shadow_parity
from claimlake.streaming.states import (
    stream_file_states,
    stream_overdue_files,
    stream_stage_throughput,
)
from claimlake.workspace import session_settings
from tests.support.documents import recording
from tests.support.fixtures import on_every_extract
from tests.support.tables import (
    assert_same_rows,
    at,
    run_reference_sql,
    to_dicts,
    make_df,
    read_rows,
    to_sorted_tuples,
    write_extract,
)

# Jobs that switch to skew handling when a group is too large for a single task.
SKEW_AWARE_JOBS = [
    operations.stage_transition_times,
    parity.parity_cells,
    parity.parity_unexplained_report,
    returns.status_items,
    rights.claim_history,
    shadow.compare_with_legacy,
    similar_files.approx_repeated_declarations,
    versions.quarantine_resolution,
    versions.redeclaration_diff,
]
JOBS = [
    *SKEW_AWARE_JOBS,
    deliveries.resent_files,
    drills.load_recover_lost_ledger,
    gold.gold_contributors,
    gold.gold_recordings,
    gold.gold_rejections,
    gold.gold_stage_summary,
    gold.holder_catalog_totals,
    gold.lot_funnel,
    gold.recording_credits,
    integrity.ledger_gaps,
    integrity.raw_archive_integrity,
    integrity.reconcile_layers,
    integrity.return_integrity,
    operations.daily_backlog,
    operations.file_state_counts,
    operations.lot_work_queue,
    parity.lot_parity_signoff,
    parity.parity_one_sided,
    quality.duration_seconds,
    quality.lot_quality_drift,
    quality.reference_dates,
    quality.repeated_keys_in_file,
    quality.sender_scorecard,
    quality.silver_column_profile,
    quality.silver_contributors,
    returns.stale_returns,
    rights.holder_dispute_groups,
    rights.overclaimed_isrcs,
    rights.recording_identity_clusters,
    rights.upsert_current_claims,
    shadow.apply_gold_rules,
    shadow.audit_silver,
    shadow.generate_status_returns,
    shadow.ingest_deliveries,
    shadow.load_file_completion,
    shadow.merge_file_states,
    shadow.quality_gate,
    shadow.restore_target_contributors,
    stream_file_states,
    stream_overdue_files,
    stream_shadow_parity,
    stream_stage_throughput,
    stream_upload_sessions,
    target.ignored_corrections,
    target.target_lineage,
    target.target_value_drift,
]

# Simulate a large table with a few hundred rows: many partitions, no broadcasts and skewed groups.
LARGE_DATA_SETTINGS = {
    GROUP_LIMIT_SETTING: "2",
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("job", JOBS)
@on_every_extract
def test_job_matches_reference_sql(spark, folder, job):
    assert_same_rows(job(spark, folder), run_reference_sql(folder, job.__name__))


@pytest.mark.parametrize("job", SKEW_AWARE_JOBS)
def test_splitting_skewed_groups_preserves_results(spark, awkward_dir, job):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            job(spark, awkward_dir), run_reference_sql(awkward_dir, job.__name__)
        )


@on_every_extract
def test_parity_families_have_expected_counts_ranks_and_descriptions(spark, folder):
    families = parity.parity_families(spark, folder).toArrow()
    assert_same_rows(
        families.drop_columns("description"),
        run_reference_sql(folder, "verdict_counts"),
    )
    assert all(
        bool(row["description"]) == bool(row["family_rank"])
        for row in to_dicts(families)
    )


def test_drift_alert_requires_ten_failures_and_more_than_twice_baseline_rate(spark):
    def get_alerts(failures_per_lot):
        rows = [
            recording(
                lot=f"lote_{lot}", holder_id=None if n < failure_count else "PA-1"
            )
            for lot, failure_count in enumerate(failures_per_lot)
            for n in range(30)
        ]
        return to_sorted_tuples(
            quality.detect_quality_drift(
                make_df(spark, schemas.RECORDINGS, rows)
            ).where("is_alert"),
            "lot",
            "reason",
        )

    assert get_alerts([5, 10]) == get_alerts([0, 9]) == get_alerts([30]) == []
    assert get_alerts([30, 5, 5, 5, 5, 11]) == [("lote_5", "NO_HOLDER")]


def assert_ids_match_keys(rows, folder):
    entries = {
        (row["target_id"], row["message_id"], row["isrc"])
        for row in rows + read_rows(folder, "target_keys")
    }
    assert (
        len(entries)
        == len({entry[0] for entry in entries} - {None})
        == len({entry[1:] for entry in entries})
    )


@on_every_extract
def test_load_assigns_expected_outcomes_and_one_id_per_key(spark, folder):
    outcomes_df = shadow.load_target(spark, folder)
    assert_same_rows(
        outcomes_df.drop("target_id"), run_reference_sql(folder, "load_outcomes")
    )
    rows = to_dicts(outcomes_df)
    assert all(
        (row["target_id"] is None) == (row["outcome"] in ("SKIPPED", "FAILED"))
        for row in rows
    )
    assert_ids_match_keys([row for row in rows if row["target_id"] is not None], folder)


def test_deleted_target_id_is_not_reused(spark, tmp_path):
    folder = write_extract(
        tmp_path,
        file_index=[("f", "f.xml", "lote_01", 1, "raw/f", "RULED", at(), at())],
        recordings=[recording(lot="lote_01", file_id="f", message_id="M1")],
        target_keys=[(7, "M0", "kept")],
        load_ledger=[("e", "M0", "deleted", 8, at())],
    )
    (row,) = to_dicts(shadow.load_target(spark, folder))
    assert row["outcome"] == "INSERTED" and row["target_id"] > 8


@on_every_extract
def test_loaded_contributors_reference_new_recording_id(spark, folder):
    contributors = target.load_contributors(spark, folder).toArrow()
    assert_same_rows(
        contributors.drop_columns("target_id"),
        run_reference_sql(folder, "inserted_contributors"),
    )
    assert_ids_match_keys(to_dicts(contributors), folder)
