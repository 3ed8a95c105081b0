"""Report edge cases (ties, nulls and boundaries) with hand-computed expected results. All test data is synthetic."""

import json
from datetime import date

import pytest

from claimlake.learning.difference_families import discover_difference_families
from claimlake.operators.pairing import DIFFERENCE_COLUMNS
from claimlake.reports import (
    deliveries,
    integrity,
    operations,
    parity,
    returns,
    rights,
    target,
    versions,
)
from claimlake.sources.extract import Extract
from tests.support.documents import ROOT, declaration_xml, recording
from tests.support.tables import at, to_sorted_tuples, write_extract

ISRC = recording()["isrc"]


def indexed(file_id, received_at=at(), state="LOADED", name="a.xml", lot="lote_01"):
    return file_id, name, lot, 1, f"raw/{file_id}", state, received_at, received_at


def message(file_id, message_id="M1", lot="lote_01", sender=None):
    return file_id, lot, message_id, sender, None


def declared(file_id, number=1, message_id="M1", **changes):
    return recording(
        number, lot="lote_01", file_id=file_id, message_id=message_id, **changes
    )


def legacy(message_id, title="Song 1", holder="PA-1"):
    return message_id, ISRC, title, "200", "2024-06-01", holder


def test_claim_history_starts_new_period_when_share_reverts(spark, tmp_path):
    day_offsets = {"a": 0, "b": 0, "c": 1, "d": 2, "e": 3, "f": 4}
    shares = zip("abbcdefx", [99.0, 10.0, 50.0, 50.0, 20.0, float("nan"), 50.0, 1.0])
    index = [indexed(file_id, at(days=day)) for file_id, day in day_offsets.items()]
    folder = write_extract(
        tmp_path,
        file_index=index,
        recordings=[declared(f, share_pct=share) for f, share in shares],
    )
    assert to_sorted_tuples(
        rights.claim_history(spark, folder).drop("isrc", "holder_id")
    ) == [
        (1, 50.0, at(), at(days=2), "b", 2),
        (2, 20.0, at(days=2), at(days=4), "d", 1),
        (3, 50.0, at(days=4), None, "f", 1),
    ]


def test_redeclaration_diff_compares_distinct_rows_per_resource_ref(spark, tmp_path):
    v1_rows = [
        declared("a", 1, title=None),
        declared("a", 2),
        declared("a", 3),
        declared("a", resource_ref=None),
    ]
    v2_rows = [
        *[declared("b", 1, title=None)] * 2,
        declared("b", 2),
        declared("b", 2, share_pct=5.0),
        declared("b", 4),
    ]
    folder = write_extract(
        tmp_path,
        file_index=[indexed("b"), indexed("a"), indexed("0", at(days=1))],
        messages=map(message, "ab0x"),
        recordings=v1_rows + v2_rows,
    )
    assert to_sorted_tuples(
        versions.redeclaration_diff(spark, folder).drop("message_id")
    ) == [
        (2, "A2", "b", "a", "CHANGED"),
        (2, "A3", "b", "a", "REMOVED"),
        (2, "A4", "b", "a", "ADDED"),
        *(
            (3, resource_ref, "0", "b", "REMOVED")
            for resource_ref in ("A1", "A2", "A4")
        ),
    ]


def test_quarantine_resolution_requires_strictly_later_file_and_resource_ref(
    spark, tmp_path
):
    invalid_rows = [
        *[declared("a", title=None)] * 2,
        declared("a", resource_ref=None, holder_id=None),
    ]
    folder = write_extract(
        tmp_path,
        file_index=[
            indexed("a"),
            indexed("b"),
            indexed("d", at(seconds=1.9)),
            indexed("c", at(seconds=1.9)),
        ],
        recordings=[
            *invalid_rows,
            *map(declared, "bcd"),
            declared("c", resource_ref=None),
        ],
    )
    assert to_sorted_tuples(versions.quarantine_resolution(spark, folder)) == [
        ("a", "M1", None, "NO_HOLDER", 1, None, None),
        ("a", "M1", "A1", "TITLE_MISSING", 2, "c", 1),
    ]


def test_transition_times_are_floored_and_quantiles_are_not_interpolated(
    spark, tmp_path
):
    log = [(n, f"f{n}", "RECEIVED", at(), at()) for n in range(4)]
    log += [
        (10 + n, f"f{n}", "PARSED", at(seconds=delay), at())
        for n, delay in enumerate([0, 2.9, 7, 30])
    ]
    folder = write_extract(
        tmp_path, state_changes=[*log, log[0], (20, "f0", "PARSED", at(), at())]
    )
    assert to_sorted_tuples(operations.stage_transition_times(spark, folder)) == [
        ("PARSED", "PARSED", 1, 1, 0, 0, 0, False),
        ("RECEIVED", "PARSED", 4, 4, 2, 30, 30, True),
    ]


def test_daily_backlog_is_measured_at_end_of_each_utc_day(spark, tmp_path):
    end_of_day = at(days=1, microseconds=-1)
    log = [
        (2, "a", "PARSED", end_of_day),
        (1, "a", "RECEIVED", end_of_day),
        (3, "b", "RECEIVED", at(days=2)),
    ]
    folder = write_extract(
        tmp_path, state_changes=[(*change, at()) for change in log * 2]
    )
    assert to_sorted_tuples(operations.daily_backlog(spark, folder)) == [
        (date(2025, 3, 7), "PARSED", 1),
        (date(2025, 3, 8), "PARSED", 1),
        (date(2025, 3, 9), "PARSED", 1),
        (date(2025, 3, 9), "RECEIVED", 1),
    ]


def test_lineage_uses_earliest_ledger_entry_with_matching_target_id(spark, tmp_path):
    entries = [
        ("c", 1, at()),
        ("b", 1, at()),
        ("b", 1, at()),
        ("a", 1, at(days=1)),
        ("0", 2, at(days=-1)),
    ]
    folder = write_extract(
        tmp_path,
        target_keys=[(1, "M1", ISRC), (2, "M2", ISRC)],
        load_ledger=[
            (file_id, "M1", ISRC, target_id, loaded_at)
            for file_id, target_id, loaded_at in entries
        ],
        messages=[message("b", sender="S")],
    )
    assert to_sorted_tuples(target.target_lineage(spark, folder)) == [
        (1, "M1", ISRC, 3, "b", at(), None, None, "S"),
        (2, "M2", ISRC, 0, None, None, None, None, None),
    ]


def test_stale_returns_requires_three_integer_status_counts(spark, tmp_path):
    counts = {"a": (1, 0, 0), "b": (0, 1, 0), "c": (1.0, 0, 0), "d": (0, 0, 1)}
    statuses = ("Accepted", "PotentialConflict", "Rejected")
    folder = write_extract(
        tmp_path,
        file_index=map(indexed, counts),
        messages=map(message, counts),
        recordings=map(declared, "abc"),
        registered_isrcs=[(ISRC,)],
        sent_returns=[
            (
                f,
                "x",
                "x",
                None,
                json.dumps({"by_status": dict(zip(statuses, counts[f]))}),
            )
            for f in counts
        ],
    )
    assert to_sorted_tuples(returns.stale_returns(spark, folder)) == [
        ("a", "lote_01", "M1", 1, 0, 0, 0, 1, 0),
        ("d", "lote_01", "M1", 0, 0, 1, 0, 0, 0),
    ]


def test_parity_signoff_counts_message_in_each_lot_and_marks_pending_lot_incomplete(
    spark, tmp_path
):
    folder = write_extract(
        tmp_path,
        file_index=[
            indexed("a", lot="1"),
            indexed("b", lot="2", state="RULED"),
            indexed("c", lot="3", state="PARSED"),
        ],
        messages=[
            message("a", "M1", "1"),
            message("b", "M2", "2"),
            message("c", "M2", "3"),
        ],
        recordings=[declared("a"), declared("b", message_id="M2")],
        legacy_recordings=[
            legacy("M1", "SONG 1"),
            legacy("M2", holder="PA-2"),
            legacy("unknown"),
        ],
    )
    assert to_sorted_tuples(parity.lot_parity_signoff(spark, folder)) == [
        ("1", 0, 1, 0, 0, 0, "PASSED"),
        ("2", 0, 1, 1, 0, 0, "FAILED"),
        ("3", 1, 1, 1, 0, 0, "INCOMPLETE"),
    ]


@pytest.mark.parametrize("rows_per_key", [64, 65, 5000])
def test_difference_family_is_discovered_and_reported_regardless_of_key_skew(
    spark, tmp_path, rows_per_key
):
    message_ids = ("M1", "M2", "M3")
    copies = rows_per_key - 1
    folder = write_extract(
        tmp_path,
        recordings=[
            declared(message_id, message_id=message_id) for message_id in message_ids
        ],
        legacy_recordings=[legacy(message_id, "song 1") for message_id in message_ids]
        * copies,
    )
    actual = to_sorted_tuples(
        discover_difference_families(spark, folder),
        "proposed_family",
        "cells",
        "example_legacy",
    )
    assert actual == [("LOWER_CASE", 3 * copies, "song 1")]
    unexplained_df = parity.build_comparison(Extract(spark, folder)).first_unexplained(
        1
    )
    assert to_sorted_tuples(unexplained_df, *DIFFERENCE_COLUMNS) == [
        ("M1", ISRC, "title", "Song 1", "song 1")
    ]


def test_ignored_corrections_breaks_load_time_ties_by_file_name(spark, tmp_path):
    titles = {"m": "Original", "z": "Corrected 2", "a": "Corrected 3"}
    folder = write_extract(
        tmp_path,
        file_index=[
            indexed(file_id, name=f"{position}.xml")
            for position, file_id in enumerate(titles)
        ],
        recordings=[
            declared(file_id, title=title) for file_id, title in titles.items()
        ],
        load_ledger=[(file_id, "M1", ISRC, 1, at()) for file_id in titles],
    )
    actual = to_sorted_tuples(target.ignored_corrections(spark, folder))
    assert actual == [("M1", ISRC, "m", "a", "title", "Original", "Corrected 3")]


def test_root_tag_is_detected_before_invalid_byte_in_any_encoding(spark, tmp_path):
    format_prolog = '<?xml version="1.0" encoding="{}"?>'.format
    payloads = [
        format_prolog("windows-1252").encode() + b"<Revocation>\x81</Revocation>",
        (format_prolog("Shift_JIS") + "<Revocation>日本").encode("shift_jis")[:-1],
        format_prolog("windows-1252").encode() + declaration_xml("M1") + b"\x81",
        format_prolog("windows-1252").encode() + b"<\x81" + ROOT.encode() + b"/>",
    ]
    files = [(f"lote_01/{n}.xml", xml, at()) for n, xml in enumerate(payloads)]
    quarantine_df = deliveries.xml_file_quarantine(
        spark, write_extract(tmp_path, delivered_files=files)
    )
    actual = [
        row[1:]
        for row in to_sorted_tuples(quarantine_df, "file_path", "reason", "root_tag")
    ]
    assert (
        actual == [("UNSUPPORTED_TYPE", "Revocation")] * 2 + [("INVALID_XML", None)] * 2
    )


def test_verify_silver_against_archive_counts_duplicate_rows(spark, tmp_path):
    xml = declaration_xml("M1", recording(title=None, contributors=[("Ana", None)]))
    archived_payloads = {"same": xml, "more": xml, "cut": xml[:-1], "unread": xml}
    folder = write_extract(
        tmp_path,
        file_index=map(indexed, [*archived_payloads, "lost"]),
        raw_archive=[
            (f"raw/{file_id}", "x", payload)
            for file_id, payload in archived_payloads.items()
        ],
        messages=map(message, ["same", "more", "cut", "lost"]),
        recordings=[
            declared(file_id, title=None)
            for file_id in ["same", "more", "more", "more", "unindexed"]
        ],
        contributors=[
            ("x", "same", "M1", "A1", "Ana", None),
            ("x", "more", "M1", "A1", "ana", None),
        ],
    )
    assert to_sorted_tuples(integrity.verify_silver_against_archive(spark, folder)) == [
        ("cut", "lote_01", "REFUSED", 1, 0, 0, 0, 0, 0),
        ("lost", "lote_01", "NO_COPY", 1, 0, 0, 0, 0, 0),
        ("more", "lote_01", "DIFFERS", 0, 0, 2, 0, 1, 1),
        ("same", "lote_01", "MATCHES", 0, 0, 0, 0, 0, 0),
        ("unindexed", None, "NO_COPY", 0, 0, 1, 0, 0, 0),
    ]
