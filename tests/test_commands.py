"""End-to-end CLI tests against a base directory on disk, covering the happy path and each failure mode.

All declarations, including the malformed and tampered ones, are synthetic.
"""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimlake.cli import COMMANDS, execute, parse_arguments
from claimlake.operators.families import FAMILIES
from claimlake.plans.full_run import STAGES, get_layer_totals
from claimlake.plans.load import load
from claimlake.plans.stage import merge_state_log
from claimlake.sources import schemas
from claimlake.sources.lake import Lake
from claimlake.workspace import checkpoint
from tests.support.documents import declaration_xml, recording, sha256
from tests.support.tables import at, data_file_mtimes, make_df, to_sorted_tuples

FIRST_XML = declaration_xml(
    "M1",
    recording(10, contributors=[("Ana", "Composer"), ("Bo", "Mixer")]),
    recording(2),
    recording(3, title=None, contributors=[("Cy", "Producer")]),
    recording(4, holder_id="PA-9999"),
)
SECOND_XML = declaration_xml("../M2", recording(5))
LATE_XML = declaration_xml(
    "M3",
    recording(6, contributors=[("Di", "Mixer")] * 2),
    recording(7, contributors=[("Ed", None)]),
)
LEGACY_CSV = (
    "message_id,isrc,title,duration_sec,reference_date,holder_id\n"
    "M1,ZZTST2500010,SONG 10,180,2024-01-15,PA-1\n"
    "M1,ZZTST2500002,SONG 2,180,2024-06-01,PA-1\n"
    "../M2,ZZTST2500005,SONG 5,200,2024-06-01,PA-1\n"
)
INBOX = {
    "lote_01/first.xml": FIRST_XML,
    "lote_01/cut.xml": FIRST_XML[:200],
    "lote_01/revocation.xml": b"<Revocation/>",
    "lote_02/again.xml": FIRST_XML,
    "lote_02/empty.xml": b"",
    "lote_02/second file.xml": SECOND_XML,
    "registry.csv": b"isrc\nZZTST2500002\nZZTST2500002\n",
    "legacy.csv": LEGACY_CSV.encode(),
}


class CliHarness:
    """Runs CLI commands against a base directory and exposes the lake stored in it."""

    def __init__(self, spark, base):
        self.base = Path(base)
        self.lake = Lake(spark, str(base))

    def deliver(self, files):
        for name, content in files.items():
            path = self.base / "inbox" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)

    def command(self, *arguments):
        return execute(
            self.lake.spark, parse_arguments([*arguments, "--base", str(self.base)])
        )

    def stages(self, *names):
        assert [self.command(name) for name in names] == [0] * len(names)

    def states(self):
        return dict(
            to_sorted_tuples(self.lake.file_index.read(), "file_name", "file_state")
        )

    def files(self, substring):
        return {
            path: mtime
            for path, mtime in data_file_mtimes(self.base).items()
            if substring in str(path.relative_to(self.base))
        }

    def copy_to(self, folder):
        return CliHarness(self.lake.spark, shutil.copytree(self.base, folder / "base"))


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    site = CliHarness(spark, tmp_path_factory.mktemp("finished"))
    site.deliver(INBOX)
    assert site.command("run") == 0
    return site


@pytest.fixture
def site(finished, tmp_path):
    return finished.copy_to(tmp_path)


@pytest.fixture(scope="module")
def ruled(finished, tmp_path_factory):
    site = finished.copy_to(tmp_path_factory.mktemp("ruled"))
    site.deliver({"lote_02/late.xml": LATE_XML})
    site.stages("ingest", "parse", "rules")
    return site


def stop(*_):
    raise InterruptedError


def test_every_stage_is_a_command():
    assert list(COMMANDS)[: len(STAGES)] == list(STAGES)


def test_run_populates_every_layer(finished):
    assert dict(to_sorted_tuples(get_layer_totals(finished.lake))) == {
        "file_index": 5,
        "silver_messages": 2,
        "silver_recordings": 4,
        "silver_contributors": 2,
        "file_quarantine": 3,
        "record_quarantine": 1,
        "registry_snapshot": 1,
        "gold_recordings": 3,
        "gold_contributors": 2,
        "gold_rejections": 1,
        "ledger": 3,
        "target_recordings": 3,
        "return_items": 5,
        "returns": 2,
    }
    assert to_sorted_tuples(
        finished.lake.file_quarantine.read(), "file_name", "reason"
    ) == [
        ("cut.xml", "INVALID_XML"),
        ("empty.xml", "INVALID_XML"),
        ("revocation.xml", "UNSUPPORTED_TYPE"),
    ]
    assert (
        f"raw/lote_01/{sha256(FIRST_XML)}.xml",
        "lote_01",
        FIRST_XML,
    ) in to_sorted_tuples(finished.lake.raw_archive.read())
    assert to_sorted_tuples(finished.lake.target_control.read(), "message_id") == [
        ("../M2",),
        ("M1",),
    ]


def test_exports_document_and_manifest_inside_partner_lot_directory(finished):
    stems = ["lote_01/M1", f"lote_02/{sha256(SECOND_XML)}"]
    paths = [
        finished.base / "partners" / f"{stem}.{suffix}"
        for stem in stems
        for suffix in ("manifest.json", "xml")
    ]
    assert sorted(data_file_mtimes(finished.base / "partners")) == paths
    assert json.loads(paths[0].read_text()) == {
        "file": paths[1].name,
        "sha256": sha256(paths[1].read_bytes()),
        "items": 4,
        "by_status": {"Accepted": 1, "PotentialConflict": 1, "Rejected": 2},
    }


def test_reports_read_live_lake_without_modifying_it(finished, tmp_path):
    mtimes_before = finished.files("")
    spark = finished.lake.spark
    for name in ("lot_funnel", "reconcile_layers", "resent_files"):
        assert finished.command("report", name, "--output", str(tmp_path / name)) == 0
    funnel_df = spark.read.parquet(str(tmp_path / "lot_funnel"))
    assert to_sorted_tuples(funnel_df) == [
        ("lote_01", 1, 4, 1, 1, 2, 1, 2, 1.0),
        ("lote_02", 1, 1, 0, 0, 1, 0, 1, 1.0),
    ]
    assert spark.read.parquet(str(tmp_path / "reconcile_layers")).isEmpty()
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "resent_files")), "kept_name", "places"
    ) == [("first.xml", 2)]
    assert finished.files("") == mtimes_before


def test_rerun_writes_only_registry_snapshot_and_new_reports(site):
    mtimes_before = site.files("")
    site.stages("rerun")
    changed_dirs = {
        path.relative_to(site.base).parts[:2]
        for path, _ in site.files("").items() ^ mtimes_before.items()
    }
    assert changed_dirs == {
        ("registry", "snapshot"),
        ("reports", "audit"),
        ("reports", "reconciliation"),
    }
    audits = [
        json.loads(path.read_text().splitlines()[0])
        for path in site.files("reports/audit")
    ]
    assert len(audits) == 2 and all(
        audit["generated_at"].endswith("+00:00") for audit in audits
    )


def test_run_regenerates_missing_and_modified_outbox_documents(site, capsys):
    outbox = site.lake.outbox
    export_mtimes = site.files("partners")
    outbox.replace(
        checkpoint(
            outbox.read_lots(["lote_01"]).withColumn("status_xml", F.lit("<Edited/>"))
        )
    )
    site.stages("run")
    lines = capsys.readouterr().out.splitlines()
    assert {
        "returns: ok (messages 2, written 2, exported 0)",
        "reconcile: ok (gaps 0)",
    } <= set(lines)
    assert site.files("partners") == export_mtimes


@pytest.mark.parametrize(
    ("name", "damage", "gap"),
    [
        ("M1.xml", Path.unlink, "RETURN_MISSING"),
        ("M1.xml", lambda path: path.write_bytes(b""), "RETURN_ALTERED"),
        (
            "M1.manifest.json",
            lambda path: path.write_text(path.read_text().replace('s":4', 's":3')),
            "RETURN_COUNT",
        ),
    ],
)
def test_corrupted_partner_file_fails_reconciliation_until_reexported(
    site, capsys, name, damage, gap
):
    path = site.base / "partners" / "lote_01" / name
    content = path.read_bytes()
    other_lot_mtimes = site.files("partners/lote_02")
    damage(path)
    assert (
        site.command("reconcile") == 1
        and f"{gap} {sha256(FIRST_XML)}" in capsys.readouterr().out
    )
    site.stages("returns")
    assert (path.read_bytes(), site.files("partners/lote_02")) == (
        content,
        other_lot_mtimes,
    )


def test_send_back_reprocesses_lot_with_current_registry(site, capsys):
    totals = to_sorted_tuples(get_layer_totals(site.lake))
    other_lot_mtimes = site.files("lot=lote_01")
    target_mtimes = site.files("target/recordings")
    site.deliver({"registry.csv": b"isrc\nZZTST2500005\n"})
    assert site.command("send-back", sha256(SECOND_XML), "unknown") == 0
    assert site.states()["second file.xml"] == "RECEIVED"
    site.stages("parse", "registry", "rules", "load", "returns")
    assert capsys.readouterr().out.splitlines()[-3:] == [
        "rules: ok (loadable 1, ISRC_ALREADY_REGISTERED 1)",
        "load: ok (files 1, skipped 1, inserted 0, recovered 0, failed 0, resumed 0)",
        "returns: ok (messages 2, written 1, exported 1)",
    ]
    assert to_sorted_tuples(
        site.lake.outbox.read_lots(["lote_02"]), "revision", "conflicts"
    ) == [(1, 0), (2, 1)]
    assert (
        to_sorted_tuples(get_layer_totals(site.lake)) == totals
        and site.lake.target_control.read().count() == 2
    )
    assert (site.files("lot=lote_01"), site.files("target/recordings")) == (
        other_lot_mtimes,
        target_mtimes,
    )


def test_missing_registry_export_empties_snapshot(site, capsys):
    assert site.command("registry", "--registry", str(site.base / "absent.csv")) == 0
    assert (
        site.lake.registry_snapshot.read().isEmpty()
        and "isrcs 0" in capsys.readouterr().out
    )


def test_ingest_interrupted_before_indexing_reuses_archived_file(
    site, monkeypatch, capsys
):
    site.deliver({"lote_03/late.xml": LATE_XML})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("claimlake.cli.Lake", lambda *_: site.lake)
        patch.setattr(site.lake.file_index, "append", stop)
        site.command("ingest")
    archive_mtimes = site.files("raw_archive")
    site.stages("ingest")
    assert "new 1, repeated 6" in capsys.readouterr().out
    assert (
        site.files("raw_archive") == archive_mtimes
        and site.states()["late.xml"] == "RECEIVED"
    )


def test_file_index_recovers_from_interrupted_partition_overwrite(site):
    states = site.states()
    index_dir = Path(site.lake.file_index.path)
    # Simulate a crash between drop and rename for the first partition, before the second was swapped.
    (index_dir / ".spark-staging-1" / "lot=lote_02").mkdir(parents=True)
    (index_dir / "lot=lote_01").rename(index_dir / ".spark-staging-1" / "lot=lote_01")
    assert site.states() != states
    site.stages("reconcile")
    assert site.states() == states


def assert_late_file_is_loaded_once(site):
    lake = site.lake
    joined_df = lake.target_recordings.read().join(
        lake.target_contributors.read(), ["target_id", "message_id", "isrc"]
    )
    contributors = to_sorted_tuples(
        joined_df.where("message_id = 'M3'"), "title", "party_name"
    )
    assert contributors == [("Song 6", "Di"), ("Song 6", "Di"), ("Song 7", "Ed")]
    keys = to_sorted_tuples(lake.target_recordings.read(), "target_id", "isrc")
    assert (
        to_sorted_tuples(lake.ledger.read(), "target_id", "isrc") == keys
        and len(dict(keys)) == 5
    )
    assert (
        lake.target_contributors.read().count(),
        lake.target_control.read().count(),
    ) == (5, 3)
    assert site.states()["late.xml"] == "LOADED"


@pytest.mark.parametrize(
    ("table", "write"),
    [
        ("target_contributors", "append"),
        ("ledger", "append"),
        ("file_index", "replace_lots"),
    ],
)
def test_load_interrupted_before_write_completes_on_retry(
    ruled, tmp_path, monkeypatch, table, write
):
    site = ruled.copy_to(tmp_path)
    monkeypatch.setattr(site.lake.tables[table], write, stop)
    with pytest.raises(InterruptedError):
        load(site.lake)
    assert site.states()["late.xml"] == "RULED"
    site.stages("load")
    assert_late_file_is_loaded_once(site)


@pytest.mark.parametrize(
    "table", ["target_recordings", "target_contributors", "target_control", "ledger"]
)
def test_load_interrupted_mid_append_completes_on_retry(
    ruled, tmp_path, monkeypatch, table
):
    site = ruled.copy_to(tmp_path)
    append = site.lake.tables[table].append
    monkeypatch.setattr(
        site.lake.tables[table],
        "append",
        lambda df: stop(append(df.sort(*df.columns).limit(1))),
    )
    with pytest.raises(InterruptedError):
        load(site.lake)
    assert site.lake.target_control.read().count() == (
        3 if table in ("target_control", "ledger") else 2
    )
    site.stages("load")
    assert_late_file_is_loaded_once(site)


def test_restore_adds_missing_contributors_idempotently(site, capsys):
    table = site.lake.target_contributors
    original_rows = to_sorted_tuples(table.read())
    checkpoint(table.read().where("party_name = 'Ana'")).write.parquet(
        table.path, mode="overwrite"
    )
    site.stages("restore", "restore")
    assert [
        line.rpartition(", ")[2] for line in capsys.readouterr().out.splitlines()
    ] == ["added 1)", "added 0)"]
    assert to_sorted_tuples(table.read()) == original_rows


def test_failed_row_leaves_file_pending_and_other_rows_committed(ruled, tmp_path):
    site = ruled.copy_to(tmp_path)
    report = load(site.lake, held_back=F.col("title") == "Song 7")
    assert (
        report.ok,
        report.counts["inserted"],
        report.counts["failed"],
        report.counts["files"],
    ) == (False, 1, 1, 0)
    tables = (
        site.lake.target_recordings,
        site.lake.target_contributors,
        site.lake.ledger,
        site.lake.target_control,
    )
    assert [table.read().where("message_id = 'M3'").count() for table in tables] == [
        1,
        2,
        1,
        0,
    ]
    retry_report = load(site.lake)
    assert (
        retry_report.ok,
        retry_report.counts["skipped"],
        retry_report.counts["inserted"],
    ) == (True, 1, 1)
    assert_late_file_is_loaded_once(site)


def test_row_rejected_by_target_fails_run_without_skipping_downstream_stages(
    site, capsys
):
    site.deliver(
        {
            "lote_03/endless.xml": declaration_xml(
                "M4", recording(8, duration_iso="PT999999H")
            )
        }
    )
    assert site.command("run") == 1
    statuses = dict(
        line.split()[:2]
        for line in capsys.readouterr().out.splitlines()
        if not line.startswith(" ")
    )
    assert list(statuses) == [f"{stage}:" for stage in STAGES]
    assert [stage for stage, status in statuses.items() if status != "ok"] == [
        "load:",
        "reconcile:",
        "compare:",
    ]


def test_file_modified_during_ingest_is_not_indexed(site, monkeypatch):
    site.deliver({"lote_03/late.xml": LATE_XML})

    def overwrite_inbox_file(index_df, *_):
        site.deliver({"lote_03/late.xml": LATE_XML.replace(b"M3", b"M9")})
        return index_df

    monkeypatch.setattr("claimlake.plans.ingest.narrowed", overwrite_inbox_file)
    with pytest.raises(PySparkException, match="changed while it was being ingested"):
        site.command("ingest")
    assert "late.xml" not in site.states()


def test_reconciliation_detects_every_gap_type(site, capsys):
    lake = site.lake
    in_first_lot = F.col("lot") == "lote_01"
    corrupted_dfs = {
        lake.raw_archive: lake.raw_archive.read()
        .where(in_first_lot)
        .withColumn("payload", F.lit(FIRST_XML)),
        lake.file_index: lake.file_index.read().replace("QUARANTINED", "PARSED"),
        lake.gold_rejections: lake.gold_rejections.read().limit(0),
        lake.outbox: lake.outbox.read()
        .where(in_first_lot)
        .withColumn("manifest", F.lit('{"items": 3}')),
    }
    for table, df in corrupted_dfs.items():
        table.replace(checkpoint(df))
    bad_ledger_df = (
        lake.ledger.read()
        .where("message_id = 'M1'")
        .withColumn("target_id", F.lit(-1).cast("bigint"))
    )
    checkpoint(bad_ledger_df).write.parquet(lake.ledger.path, mode="overwrite")
    assert site.command("reconcile") == 1
    report_df = lake.spark.read.json(capsys.readouterr().out.split()[-1])
    assert dict(to_sorted_tuples(report_df.groupBy("gap").sum("amount"))) == {
        "RAW_MISSING": 2,
        "RAW_ALTERED": 2,
        "STUCK": 3,
        "NO_DESTINATION": 1,
        "NOT_IN_LEDGER": 1,
        "ONLY_IN_LEDGER": 1,
        "ONLY_IN_TARGET": 3,
        "RETURN_MISSING": 1,
        "RETURN_ALTERED": 1,
        "RETURN_COUNT": 1,
    }
    assert site.command("returns") == 0 and "written 2" in capsys.readouterr().out


def test_reconciliation_checks_only_selected_lots(site):
    site.lake.raw_archive.replace_lots(
        site.lake.raw_archive.read().limit(0), ["lote_02"]
    )
    assert [
        site.command("reconcile", "--lots", lot) for lot in ("lote_01", "lote_02")
    ] == [0, 1]


def test_compare_fails_on_unexplained_difference_and_missing_row(site, capsys):
    site.deliver(
        {
            "legacy.csv": LEGACY_CSV.replace("2024-01-15,PA-1", "2024-01-15,PA-2")
            .partition("../M2")[0]
            .encode()
        }
    )
    assert site.command("compare") == 1
    title_family, duration_family, date_family = FAMILIES
    assert [line.strip() for line in capsys.readouterr().out.splitlines()[1:]] == [
        f"2 x DURATION_IN_MINUTES: {duration_family.description}",
        f"2 x TITLE_UPPER_CUT: {title_family.description}",
        f"1 x LEGACY_PREFERS_CREATION: {date_family.description}",
        "unexplained ../M2 ZZTST2500005 presence: new 'ONLY_NEW', legacy ''",
        "unexplained M1 ZZTST2500010 holder_id: new 'PA-1', legacy 'PA-2'",
    ]


def test_merge_state_log_rewrites_only_changed_partitions(spark, site):
    far_future = at(days=99_999)
    rows = [
        (1, sha256(FIRST_XML), "PARSED", at(), at()),
        (2, sha256(SECOND_XML), "RULED", far_future, far_future),
    ]
    log_df = make_df(spark, schemas.STATE_CHANGES, rows)
    other_lot_mtimes = site.files("lot=lote_01")
    assert merge_state_log(site.lake, log_df).counts == {"merged": 1}
    assert (
        site.states()["second file.xml"] == "RULED"
        and site.files("lot=lote_01") == other_lot_mtimes
    )
    mtimes_after_merge = site.files("")
    assert (
        merge_state_log(site.lake, log_df).counts == {"merged": 0}
        and site.files("") == mtimes_after_merge
    )
