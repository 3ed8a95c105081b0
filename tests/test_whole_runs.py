"""Compare the XML parsing stages and end-to-end runs with the row-by-row reference implementation."""

from collections import Counter, defaultdict

from claimlake.plans import drills, shadow
from tests.support.fixtures import on_every_extract
from tests.support.row_by_row import ReferenceLake, files_to_parse
from tests.support.tables import assert_same_rows, read_rows, to_sorted_tuples


@on_every_extract
def test_parse_rebuilds_all_files_in_lots_with_a_received_file(spark, folder):
    expected = [
        {
            "file_id": file.file_id,
            "lot": file.lot,
            "new_state": (
                "QUARANTINED"
                if file.reading.reason
                else file.state.replace("RECEIVED", "PARSED")
            ),
            "reason": file.reading.reason,
            "message_id": file.message_id,
            "passed": len(file.silver),
            "quarantined": len(file.quarantined),
            "credits": len(file.credits),
        }
        for file in files_to_parse(
            read_rows(folder, "file_index"), read_rows(folder, "raw_archive")
        )
    ]
    assert_same_rows(shadow.parse_received_lots(spark, folder), expected)


@on_every_extract
def test_restarted_parse_matches_uninterrupted_run(spark, folder):
    counts_by_lot = defaultdict(Counter)
    for file in files_to_parse(
        read_rows(folder, "file_index"), read_rows(folder, "raw_archive")
    ):
        counts_by_lot[file.lot].update(
            received_at_stop=int(file.state == "RECEIVED"),
            received_at_end=0,
            message_rows=int(not file.reading.reason),
            silver_rows=len(file.silver),
            contributor_rows=len(file.credits),
            refused_files=int(bool(file.reading.reason)),
            quarantined_rows=len(file.quarantined),
        )
    expected = [{"lot": lot, **counts} for lot, counts in counts_by_lot.items()]
    assert_same_rows(drills.parse_restart_after_stop(spark, folder), expected)


@on_every_extract
def test_full_run_advances_each_file_to_its_final_state(spark, folder):
    registry = {row["isrc"] for row in read_rows(folder, "registered_isrcs")}
    expected = [
        {
            "file_id": file.file_id,
            "lot": file.lot,
            "file_name": file.file_name,
            "final_state": file.state,
            "reason": file.reading.reason,
            "message_id": file.message_id,
            "quarantined": len(file.quarantined),
            "rejected": len(file.rejected),
            "accepted": len(file.gold),
            "inserted": file.inserted,
            "return_sha256": file.return_sha256(registry),
        }
        for file in ReferenceLake().run(read_rows(folder, "delivered_files"))
    ]
    assert_same_rows(shadow.run_all_stages(spark, folder), expected)


def test_edge_case_files_cover_all_final_states(awkward_dir):
    files = ReferenceLake().run(read_rows(awkward_dir, "delivered_files"))
    assert {file.state for file in files} == {"LOADED", "RULED", "QUARANTINED"}


@on_every_extract
def test_rerun_adds_no_rows_to_any_layer(spark, folder):
    reference_lake = ReferenceLake()
    files = reference_lake.run(read_rows(folder, "delivered_files"))
    loaded_files = [file for file in files if file.state == "LOADED"]
    expected_counts = {
        "file_index": len(files),
        "silver_messages": sum(not file.reading.reason for file in files),
        "silver_recordings": sum(len(file.silver) for file in files),
        "silver_contributors": sum(len(file.credits) for file in files),
        "file_quarantine": sum(bool(file.reading.reason) for file in files),
        "record_quarantine": sum(len(file.quarantined) for file in files),
        "registry_snapshot": len(
            {
                row["isrc"]
                for row in read_rows(folder, "registered_isrcs")
                if row["isrc"]
            }
        ),
        "gold_recordings": sum(len(file.gold) for file in files),
        "gold_contributors": sum(len(file.gold_credits) for file in files),
        "gold_rejections": sum(len(file.rejected) for file in files),
        "ledger": sum(len(file.ledger) for file in files),
        "target_recordings": len(reference_lake.target),
        "return_items": sum(len(file.reading.recordings) for file in loaded_files),
        "returns": len(loaded_files),
    }
    assert to_sorted_tuples(shadow.rerun_layer_totals(spark, folder)) == sorted(
        (name, n, n) for name, n in expected_counts.items()
    )
