"""Streaming results match batch results regardless of micro-batch boundaries, arrival order, and restarts."""

import time
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimlake.plans.shadow import create_shadow_lake
from claimlake.reports.parity import build_comparison
from claimlake.sources.extract import Extract
from claimlake.sources.inbox import ArrivalJournal
from claimlake.sources.lake import Lake
from claimlake.streaming import deliveries as delivery_jobs
from claimlake.streaming import recordings as recording_jobs
from claimlake.streaming import states as state_jobs
from tests.support.documents import read, sha256
from tests.support.fixtures import on_every_extract
from tests.support.row_by_row import deliveries, status
from tests.support.tables import (
    assert_same_rows,
    at,
    run_reference_sql,
    to_dicts,
    read_rows,
    to_sorted_tuples,
    write_extract,
)


@pytest.fixture
def bumpy_run(spark, awkward_dir, tmp_path):
    """Stream a shuffled table in three batches, restarting the job for each; the second fails and is replayed."""

    def run(table, job_factory):
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        shuffled_indices = Random(4).sample(range(len(rows)), len(rows))
        source_dir = Path(tmp_path, "arrivals", f"{table}.parquet")
        source_dir.mkdir(parents=True)
        stream_df = Extract(spark, str(source_dir.parent)).stream(table)
        for part in range(3):
            pq.write_table(
                rows.take(shuffled_indices[part::3]), source_dir / f"{part}.parquet"
            )
            job = job_factory(str(tmp_path / "job"))
            if part == 1:
                job.store = make_interrupting_writer(job.store)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    job.catch_up(stream_df)
            else:
                job.catch_up(stream_df)
        return job

    return run


def make_interrupting_writer(write_batch):
    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise InterruptedError

    return write_then_fail


@pytest.mark.parametrize(
    ("kind", "table", "statement"),
    [
        (state_jobs.FileStateJob, "state_changes", "stream_file_states"),
        (state_jobs.StageThroughputJob, "state_changes", "stream_stage_throughput"),
        (state_jobs.OverdueFileJob, "state_changes", "stream_overdue_files"),
        (delivery_jobs.UploadSessionJob, "delivered_files", "stream_upload_sessions"),
    ],
)
def test_output_matches_reference_with_late_and_replayed_rows(
    spark, awkward_dir, bumpy_run, kind, table, statement
):
    job = bumpy_run(table, lambda folder: kind(spark, folder))
    assert_same_rows(job.result(), run_reference_sql(awkward_dir, statement))


def test_state_store_uses_rocksdb(spark, awkward_dir, tmp_path):
    changes_df = Extract(spark, awkward_dir).stream("state_changes")
    query = state_jobs.FileStateJob(spark, str(tmp_path)).start(
        changes_df, availableNow=True
    )
    query.awaitTermination()
    assert all(
        "rocksdbSstFileSize" in operator.customMetrics
        for operator in query.lastProgress.stateOperators
    )


def test_file_is_overdue_unless_completed_within_one_day_of_receipt_inclusive(
    spark, tmp_path
):
    offsets = {
        "before": -1,
        "at once": 0,
        "just in time": 86_400_000_000,
        "too late": 86_400_000_001,
    }
    received_events = [
        (n, name, "RECEIVED", at(hours=30), at()) for n, name in enumerate(offsets)
    ]
    loaded_events = [
        (n, name, "LOADED", at(hours=30, microseconds=offsets[name]), at())
        for n, name in enumerate(offsets, 9)
    ]
    alerts_df = state_jobs.stream_overdue_files(
        spark, write_extract(tmp_path, state_changes=received_events + loaded_events)
    )
    assert to_sorted_tuples(alerts_df, "file_id") == [("before",), ("too late",)]


def test_session_spans_gap_of_exactly_30_minutes(spark, tmp_path):
    timestamps = [at(minutes=10), at(minutes=40), at(minutes=70, microseconds=1)]
    folder = write_extract(
        tmp_path,
        delivered_files=[
            (f"lote_01/{n}.xml", b"x", ts) for n, ts in enumerate(timestamps)
        ],
    )
    sessions_df = delivery_jobs.stream_upload_sessions(spark, folder)
    assert to_sorted_tuples(sessions_df, "last_at", "files") == [
        (timestamps[1], 2),
        (timestamps[2], 1),
    ]


def test_parity_counts_and_differences_accumulate_across_batches(
    spark, awkward_dir, bumpy_run
):
    new_df = build_comparison(Extract(spark, awkward_dir)).new
    job = bumpy_run(
        "legacy_recordings",
        lambda folder: recording_jobs.ShadowParityJob(spark, folder, new_df),
    )
    assert_same_rows(
        job.result(), run_reference_sql(awkward_dir, "stream_shadow_parity")
    )
    report_rows = to_dicts(
        run_reference_sql(awkward_dir, "parity_unexplained_report").drop_columns(
            "line_no"
        )
    )
    stored_rows = [
        row
        for row in to_dicts(job.unexplained.read().drop("batch_id"))
        for _ in range(row.pop("weight"))
    ]
    assert_same_rows(
        stored_rows, [row for row in report_rows if row["new_value"] != "ONLY_NEW"]
    )


def assert_indexed_once(inserted_df, folder):
    existing_ids = {row["file_id"] for row in read_rows(folder, "file_index")}
    candidate_entries = {
        (
            file["file_id"],
            len(file["payload"]),
            "RECEIVED",
            file["lot"],
            file["file_name"],
        )
        for file in deliveries(read_rows(folder, "delivered_files"))
    }
    rows = to_sorted_tuples(inserted_df)
    assert [row[0] for row in rows] == sorted(
        {entry[0] for entry in candidate_entries} - existing_ids
    ) and candidate_entries.issuperset(rows)


def test_each_distinct_payload_is_archived_and_indexed_once(
    spark, awkward_dir, bumpy_run
):
    lake = create_shadow_lake(Extract(spark, awkward_dir))
    inserted_df = bumpy_run(
        "delivered_files", lambda _: delivery_jobs.ContinuousIngest(lake)
    ).result()
    assert_indexed_once(inserted_df, awkward_dir)
    assert sorted(
        (sha256(row["payload"]),) for row in to_dicts(lake.raw_archive.read())
    ) == to_sorted_tuples(inserted_df, "file_id")


@on_every_extract
def test_full_table_ingest_indexes_each_file_once(spark, folder):
    assert_indexed_once(delivery_jobs.stream_ingest_files(spark, folder), folder)


def test_files_are_ingested_incrementally_from_lot_folders(spark, tmp_path):
    job = delivery_jobs.ContinuousIngest(Lake(spark, str(tmp_path)))
    file_names = ["own file.xml", "_a.xml", ".a.xml", "10:00.xml"]
    for lot in ("lote_01", "lote_02"):
        (tmp_path / "inbox" / lot).mkdir(parents=True)
        (tmp_path / "inbox" / lot / "empty.xml").touch()
        for name in file_names:
            (tmp_path / "inbox" / lot / name).write_text(lot + name)
        inserted_df = job.catch_up(
            ArrivalJournal(spark, str(tmp_path / "inbox"), str(tmp_path / "journal"))
            .look()
            .stream()
        )
    expected = [
        ("lote_01", "empty.xml"),
        *((lot, name) for lot in ("lote_01", "lote_02") for name in file_names),
    ]
    assert to_sorted_tuples(inserted_df, "lot", "file_name") == sorted(expected)


def test_running_job_ingests_new_files_without_restart(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lot_dir = tmp_path / "inbox" / "lote_01"
    lot_dir.mkdir(parents=True)
    job = delivery_jobs.ContinuousIngest(lake)
    journal = ArrivalJournal(spark, lake.inbox, str(tmp_path / "journal"))
    watcher = journal.watch("1 second")
    query = job.start(journal.stream(), processingTime="1 second")
    try:
        (lot_dir / "late.part").write_text("<Late/>")
        (lot_dir / "late.part").rename(lot_dir / "late.xml")
        deadline = time.monotonic() + 120
        while (
            not any(progress.numInputRows for progress in query.recentProgress)
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        watcher.stop()
        query.stop()
    assert to_sorted_tuples(job.result(), "file_name") == [("late.xml",)]


def parse_delivered_files(folder):
    return {
        file["file_id"]: read(file["payload"])
        for file in deliveries(read_rows(folder, "delivered_files"))
    }


def get_expected_statuses(folder):
    registry = {row["isrc"] for row in read_rows(folder, "registered_isrcs")}
    return sorted(
        (
            file_id,
            position,
            parsed.header["message_id"],
            recording["isrc"],
            *status(recording, registry),
        )
        for file_id, parsed in parse_delivered_files(folder).items()
        for position, recording in enumerate(parsed.recordings, 1)
    )


def test_statuses_or_quarantine_record_are_written_once_per_distinct_payload(
    spark, awkward_dir, bumpy_run
):
    registry_df = Extract(spark, awkward_dir)["registered_isrcs"]
    job = bumpy_run(
        "delivered_files",
        lambda folder: delivery_jobs.DeclarationStatusJob(spark, folder, registry_df),
    )
    assert to_sorted_tuples(job.result()) == get_expected_statuses(awkward_dir)
    expected_quarantine = sorted(
        (file_id, parsed.reason)
        for file_id, parsed in parse_delivered_files(awkward_dir).items()
        if parsed.reason
    )
    assert (
        to_sorted_tuples(job.file_quarantine.read(), "file_id", "reason")
        == expected_quarantine
    )


@on_every_extract
def test_full_table_statuses_match_reference(spark, folder):
    assert to_sorted_tuples(
        delivery_jobs.stream_declaration_statuses(spark, folder)
    ) == get_expected_statuses(folder)


def get_gold_recordings_with_duration(folder):
    return [
        row
        for row in to_dicts(run_reference_sql(folder, "gold_recordings"))
        if row["duration_sec"] is not None
    ]


def assert_loaded_once(inserted_df, folder):
    columns = inserted_df.drop("target_id").columns
    source_rows = {
        tuple(row[name] for name in columns)
        for row in get_gold_recordings_with_duration(folder)
    }
    existing_ids_by_key = {
        (row["message_id"], row["isrc"]): row["target_id"]
        for row in read_rows(folder, "target_keys")
    }
    inserted_rows = to_sorted_tuples(inserted_df, *columns, "target_id")
    assert [row[:2] for row in inserted_rows] == sorted(
        {row[:2] for row in source_rows} - existing_ids_by_key.keys()
    )
    assert source_rows.issuperset(row[:-1] for row in inserted_rows)
    assert len(
        {row[-1] for row in inserted_rows} - {None, *existing_ids_by_key.values()}
    ) == len(inserted_rows)


def test_load_deduplicates_keys_records_sources_in_ledger_and_is_idempotent(
    spark, awkward_dir, bumpy_run
):
    keys_df = Extract(spark, awkward_dir)["target_keys"]
    job = bumpy_run(
        "recordings",
        lambda base_dir: recording_jobs.ContinuousLoad(
            Lake(spark, base_dir, target_recordings=keys_df)
        ),
    )
    assert_loaded_once(job.result(), awkward_dir)
    ledger = job.lake.ledger
    target = job.lake.target_recordings
    ledger_rows = to_sorted_tuples(
        ledger.read().join(target.read(), ["target_id", "message_id", "isrc"], "semi"),
        "file_id",
        "isrc",
    )
    assert set(ledger_rows) == {
        (row["file_id"], row["isrc"])
        for row in get_gold_recordings_with_duration(awkward_dir)
    }

    counts_before_replay = len(ledger_rows), target.read().count()
    job.store(Extract(spark, awkward_dir)["recordings"], batch_id=3)
    assert (ledger.read().count(), target.read().count()) == counts_before_replay


@on_every_extract
def test_full_table_load_inserts_each_key_once(spark, folder):
    assert_loaded_once(recording_jobs.stream_load_once(spark, folder), folder)
