"""Tests for table storage, CSV exports, the inbox reader and workspace utilities."""

import csv
from datetime import date, datetime, timezone
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from claimlake.sources import schemas
from claimlake.sources.csv_exports import (
    read_legacy_export,
    read_registry_export,
    write_export,
)
from claimlake.sources.inbox import read_inbox
from claimlake.sources.lake import Lake
from claimlake.sources.tables import (
    BatchTable,
    KeyedTable,
    LotPartitionedTable,
    SnapshotTable,
    Table,
)
from claimlake.workspace import (
    checkpoint,
    scratch,
    session_settings,
    get_shared_folder,
    run_concurrently,
)
from tests.support.tables import (
    arrow_table,
    assert_same_rows,
    at,
    data_file_mtimes,
    make_df,
    to_sorted_tuples,
)

ROW_SCHEMA = "lot string, n int"


@pytest.fixture
def lots(spark, tmp_path):
    table = LotPartitionedTable(spark, str(tmp_path / "by lot [1]"), ROW_SCHEMA)
    table.append(
        make_df(spark, ROW_SCHEMA, [("007", 1), ("b", 2), ("b", 2), ("it's 50%/=é", 3)])
    )
    return table


def test_replace_lots_overwrites_or_clears_only_listed_partitions(spark, lots):
    original_mtimes = data_file_mtimes(f"{lots.path}/lot=007")
    for _ in range(2):
        assert (
            lots.replace_lots(
                make_df(spark, ROW_SCHEMA, [("b", 9)]),
                ["b", "it's 50%/=é", "never stored"],
            )
            == 1
        )
        assert to_sorted_tuples(lots.read()) == [("007", 1), ("b", 9)]
    assert data_file_mtimes(f"{lots.path}/lot=007") == original_mtimes != {}


@pytest.mark.parametrize("scope", [["b"], []])
def test_replace_lots_rejects_out_of_scope_rows_without_modifying_table(
    spark, lots, scope
):
    original_mtimes = data_file_mtimes(lots.path)
    with pytest.raises(PySparkException, match="not among the lots being replaced"):
        lots.replace_lots(
            make_df(spark, ROW_SCHEMA, [("b", 9), ("007", 9)]).repartition(2), scope
        )
    assert data_file_mtimes(lots.path) == original_mtimes


def test_full_overwrite_clears_partitions_missing_from_input(spark, lots):
    lots.replace(make_df(spark, ROW_SCHEMA, [("c", 4)]))
    assert to_sorted_tuples(lots.read()) == [("c", 4)]


def test_snapshot_survives_failed_refresh_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "_notes.txt").write_text("not the table's")
    table = SnapshotTable(spark, str(tmp_path), ROW_SCHEMA)
    df = make_df(spark, ROW_SCHEMA, [("a", 1)])
    table.replace(df)
    aqe_disabled = session_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    with aqe_disabled, pytest.raises(PySparkException, match="broken"):
        table.replace(
            spark.range(1).selectExpr("'b' AS lot", "raise_error('broken') AS n")
        )
    assert to_sorted_tuples(table.read()) == [("a", 1)]
    assert table.replace(df.limit(0)) == 0 and table.read().isEmpty()
    assert (tmp_path / "_notes.txt").exists()


def test_seed_rows_are_visible_until_their_partition_is_overwritten(spark, tmp_path):
    table = LotPartitionedTable(
        spark,
        str(tmp_path),
        ROW_SCHEMA,
        make_df(spark, ROW_SCHEMA, [("a", 1), ("b", 2), ("c", 3)]),
    )
    table.append(make_df(spark, ROW_SCHEMA, [("a", 4)]))
    table.replace_lots(make_df(spark, ROW_SCHEMA, [("b", 5)]), ["b", "c"])
    assert to_sorted_tuples(table.read()) == [("a", 1), ("a", 4), ("b", 5)]


def test_missing_timestamps_default_to_write_time(spark, tmp_path):
    table = Table(spark, str(tmp_path), "n int, given timestamp, absent timestamp")
    start_time = datetime.now(timezone.utc)
    assert table.read().isEmpty()
    table.append(make_df(spark, "n int, given timestamp", [(1, at()), (2, None)]))
    (_, provided_ts, first_default_ts), (_, filled_ts, second_default_ts) = (
        to_sorted_tuples(table.read())
    )
    assert (
        provided_ts == at()
        and start_time <= first_default_ts == filled_ts == second_default_ts
    )


def test_replayed_batch_overwrites_previous_attempt(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ROW_SCHEMA)
    for batch_id in (0, 1, 1):
        table.write_batch(make_df(spark, ROW_SCHEMA, [("a", batch_id)]), batch_id)
    assert to_sorted_tuples(table.read(), "n") == [(0,), (1,)]
    assert to_sorted_tuples(table.read_before(1)) == [("a", 0)]


def test_upsert_rewrites_only_partitions_containing_its_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["lot"])
    table.upsert(make_df(spark, ROW_SCHEMA, [("a", 1)]), date(2025, 1, 1))
    original_mtimes = data_file_mtimes(tmp_path)
    table.upsert(make_df(spark, ROW_SCHEMA, [("b", 2), ("c", 3)]), date(2025, 1, 2))
    table.upsert(make_df(spark, ROW_SCHEMA, [("b", 4), ("d", 5)]), date(2025, 1, 3))
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 4), ("c", 3), ("d", 5)]
    assert data_file_mtimes(tmp_path / "first_stored=2025-01-01") == original_mtimes


def test_upsert_recovers_from_interrupted_partition_swap_without_data_loss(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["lot"])
    partition_dir = "first_stored=2025-01-01"
    table.upsert(make_df(spark, ROW_SCHEMA, [("a", 1), ("b", 2)]), date(2025, 1, 1))
    (tmp_path / ".spark-staging-1").mkdir()
    (tmp_path / partition_dir).rename(tmp_path / ".spark-staging-1" / partition_dir)
    table.upsert(make_df(spark, ROW_SCHEMA, [("b", 2)]))
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as materialize:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))


def test_lake_rejects_seed_rows_for_unknown_table(spark, tmp_path):
    with pytest.raises(ValueError, match="bronze"):
        Lake(spark, str(tmp_path), bronze=spark.range(1))


def make_edge_case_csv_rows():
    characters = [",", '"', "\\", "\n", "\r", " ", "#", "é😀", "0"]
    texts = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(characters, repeat=size)
    ]
    return [(text, None, text, text, None, text) for text in texts] + [(None,) * 6]


def test_csv_export_round_trips(spark, tmp_path):
    df = make_df(spark, schemas.LEGACY_RECORDINGS, make_edge_case_csv_rows())
    write_export(df, str(tmp_path / "export"))
    assert_same_rows(read_legacy_export(spark, str(tmp_path / "export")), df)


def test_registry_export_preserves_whitespace_only_codes(spark, tmp_path):
    codes_df = make_df(
        spark,
        schemas.REGISTRY,
        [row[:1] for row in make_edge_case_csv_rows()] + [("\t",), ("isrc",)],
    )
    write_export(codes_df, str(tmp_path / "export"))
    assert_same_rows(
        read_registry_export(spark, str(tmp_path / "export")).dropna(),
        codes_df.dropna(),
    )


@pytest.mark.parametrize(
    ("line_end", "quoting"),
    [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)],
)
def test_reads_externally_written_csv_losslessly(spark, tmp_path, line_end, quoting):
    rows = make_edge_case_csv_rows()
    if quoting == csv.QUOTE_MINIMAL:
        # With minimal quoting, a trailing CR in the last field is indistinguishable from the line terminator's CR.
        rows = [(*row[:-1], row[-1] and f"{row[-1]}1") for row in rows]
    expected = arrow_table(schemas.LEGACY_RECORDINGS, rows)
    with open(tmp_path / "legacy.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
            [expected.column_names, *rows]
        )
    assert_same_rows(read_legacy_export(spark, str(tmp_path / "legacy.csv")), expected)


@pytest.mark.parametrize(
    ("content", "codes"),
    [
        ('\ufeffnote,isrc\r\nx, padded \r\ny,"a,""b"""\r\n', [" padded ", 'a,"b"']),
        ("\ufeffisrc\nisrc\n", ["isrc"]),
        ("isrc\n", []),
        ("", []),
        (None, []),
    ],
)
def test_registry_column_is_resolved_by_header_name(spark, tmp_path, content, codes):
    if content is not None:
        (tmp_path / "registry.csv").write_bytes(content.encode())
    assert to_sorted_tuples(
        read_registry_export(spark, str(tmp_path / "registry.csv"))
    ) == [(code,) for code in codes]


def test_inbox_reads_xml_files_in_lot_folders_regardless_of_name_or_size(
    spark, tmp_path
):
    assert read_inbox(spark, str(tmp_path)).isEmpty()
    expected_files = {
        "lote_01/a b+%20.xml": b"<a/>",
        "lote_01/empty +%41.xml": b"",
        "lote_2 x/b.xml": b"\xff",
    }
    expected_files |= dict.fromkeys(
        ["lote_01/_a.xml", "lote_01/.a.xml", "lote_01/2025-01-06T10:00.xml"], b"<b/>"
    )
    ignored_files = dict.fromkeys(
        ["lote_01/a.XML", "lote_01/a.tmp", "lote_01/deep/a.xml", "trial/a.xml"], b"<a/>"
    )
    for name, content in {**expected_files, **ignored_files}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    assert to_sorted_tuples(
        read_inbox(spark, str(tmp_path)), "file_path", "payload"
    ) == sorted(expected_files.items())


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )


def test_checkpoint_can_be_joined_with_its_source(spark):
    source_df = (
        spark.range(3)
        .selectExpr("string(id) AS lot")
        .union(make_df(spark, "lot string", [("a",)]))
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            source_df.join(checkpoint(source_df.where("lot <> '0'")), "lot").count()
            == 3
        )


def test_cluster_without_checkpoint_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_raises_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
