"""Tests that pipeline stages parallelize their work and avoid unnecessary shuffles.

All files and rows used here are synthetic.
"""

import re

import pytest
from pyspark.sql import functions as F

from claimlake.functions.codes import rows_digest
from claimlake.operators.loading import get_load_candidates, plan_load
from claimlake.operators.reconciliation import find_unmatched_silver
from claimlake.operators.returns import build_status_documents
from claimlake.operators.rules import count_rule_decisions
from claimlake.operators.sizing import BROADCAST_LIMIT_SETTING
from claimlake.plans.full_run import STAGES, run_stages
from claimlake.plans.reconcile import read_reconciliation_inputs
from claimlake.plans.stage import StageReport
from claimlake.sources import schemas
from claimlake.sources.lake import Lake
from claimlake.workspace import checkpoint, session_settings
from tests.support.tables import assert_same_rows, make_df, to_sorted_tuples

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

SONG = {
    "file_id": "f",
    "message_id": "M",
    "title": "T",
    "duration_sec": 1,
    "reference_date": "d",
    "holder_id": "h",
}
OUTPUT_TABLE_SCHEMAS = {
    "silver_recordings": schemas.RECORDINGS,
    "gold_recordings": schemas.GOLD_RECORDINGS,
    "gold_rejections": schemas.REJECTED_RECORDINGS,
}


@pytest.fixture
def shuffles_of(spark, capsys):
    """Capture the input columns of each shuffle in a DataFrame's plan, with auto-broadcast disabled."""

    def get_shuffle_columns(df):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain("formatted")
        return re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)

    return get_shuffle_columns


def test_single_lot_archive_scan_is_split_across_tasks(spark, tmp_path):
    payload = F.expr(
        "array_join(transform(sequence(1, 64), n -> sha2(concat(id, '-', n), 256)), '')"
    )
    files_df = spark.range(0, 3000, 1, 1).select(
        F.col("id").alias("raw_path"), payload.alias("payload")
    )
    archive = Lake(spark, str(tmp_path)).raw_archive
    archive.append(files_df.withColumn("lot", F.lit("a")))
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "2m"}):
        rows_per_task = [
            row["count"]
            for row in archive.read().groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == 3000 and max(rows_per_task) < 1500


def test_run_stages_applies_temporary_defaults_only_to_unset_configs(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.unset(HASH_JOIN_THRESHOLD_KEY)
    session.conf.set(MAX_PARTITION_BYTES_KEY, "7m")

    def get_settings():
        return {
            key: session.conf.get(key, None)
            for key in (HASH_JOIN_THRESHOLD_KEY, MAX_PARTITION_BYTES_KEY)
        }

    monkeypatch.setitem(
        STAGES,
        "audit",
        lambda *_: StageReport("audit", get_settings(), session.range(0)),
    )
    reports = run_stages(Lake(session, str(tmp_path)), None, ["audit"])
    assert reports["audit"].counts == {
        HASH_JOIN_THRESHOLD_KEY: "64m",
        MAX_PARTITION_BYTES_KEY: "7m",
    }
    assert get_settings() == {
        HASH_JOIN_THRESHOLD_KEY: None,
        MAX_PARTITION_BYTES_KEY: "7m",
    }


def test_load_shuffles_recordings_once(spark, shuffles_of):
    gold_df = checkpoint(
        make_df(
            spark,
            schemas.GOLD_RECORDINGS,
            [{**SONG, "isrc": isrc} for isrc in [*"abcc", None]],
        )
    )
    files_df = F.broadcast(
        make_df(spark, schemas.FILE_INDEX, [{"file_id": "f", "file_name": "f.xml"}])
    )
    existing_rows = [
        {"file_id": "f", "message_id": "M", "isrc": isrc, "target_id": n}
        for n, isrc in enumerate([*"ab", None])
    ]
    target_df = make_df(spark, schemas.TARGET_RECORDINGS, existing_rows)
    ledger_df = make_df(spark, schemas.LEDGER, existing_rows[:1] * 2)
    candidates_df = get_load_candidates(gold_df, files_df, ledger_df)
    outcomes_df = plan_load(candidates_df, target_df, ledger_df)
    assert (
        sum(
            "title" in columns
            for df in (candidates_df, outcomes_df)
            for columns in shuffles_of(df)
        )
        == 1
    )
    assert to_sorted_tuples(
        outcomes_df.fillna("none", ["isrc"]), "isrc", "outcome"
    ) == [
        ("a", "SKIPPED"),
        ("b", "RECOVERED"),
        ("c", "INSERTED"),
        ("c", "RECOVERED"),
        ("none", "FAILED"),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_large_load_processes_conflicting_keys_separately(spark, broadcast_limit):
    unique_isrcs = [f"z{number:02}" for number in range(20)]
    recordings = [
        {**SONG, "isrc": isrc} for isrc in [*"abcch", None, None, *unique_isrcs]
    ]
    recordings += [{**SONG, "isrc": isrc, "duration_sec": None} for isrc in "cd"]
    gold_df = checkpoint(
        make_df(spark, schemas.GOLD_RECORDINGS, recordings).coalesce(1)
    )
    files_df = F.broadcast(
        make_df(spark, schemas.FILE_INDEX, [{"file_id": "f", "file_name": "f.xml"}])
    )
    existing_rows = [
        {"file_id": "f", "message_id": "M", "isrc": isrc, "target_id": n}
        for n, isrc in enumerate([*"ab", None])
    ]
    target_df = make_df(spark, schemas.TARGET_RECORDINGS, existing_rows)
    ledger_df = make_df(spark, schemas.LEDGER, existing_rows[:1])
    candidates_df = get_load_candidates(gold_df, files_df, ledger_df)
    is_excluded = F.col("isrc") == "h"
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(broadcast_limit)}):
        outcomes_df = plan_load(candidates_df, target_df, ledger_df, is_excluded)
    assert_same_rows(
        outcomes_df, plan_load(candidates_df, target_df, ledger_df, is_excluded)
    )
    partitions = (
        outcomes_df.groupBy(F.spark_partition_id())
        .agg(F.collect_set("isrc").alias("isrcs"))
        .collect()
    )
    assert not any(
        {"a", "b", "c"} & set(partition.isrcs)
        and set(unique_isrcs) & set(partition.isrcs)
        for partition in partitions
    )


def test_rule_decisions_are_aggregated_before_exploding_flags(spark, shuffles_of):
    decisions_df = checkpoint(
        make_df(
            spark,
            "reason string, flags string",
            [(None, None), (None, "X,Y"), ("R", "X")] * 2,
        )
    )
    expected = [
        ("ACCEPTED", "loadable", 4),
        ("FLAGGED", "X", 2),
        ("FLAGGED", "Y", 2),
        ("REJECTED", "R", 2),
    ]
    assert to_sorted_tuples(count_rule_decisions(decisions_df)) == expected
    assert "flags" in shuffles_of(count_rule_decisions(decisions_df))[0]


def test_unmatched_silver_recordings_are_counted_in_one_shuffle(spark, shuffles_of):
    def make_refs_df(*refs):
        return checkpoint(
            make_df(
                spark,
                "file_id string, resource_ref string",
                [("f", ref) for ref in refs],
            )
        )

    unmatched_df = find_unmatched_silver(
        make_refs_df(*"aabcc", None),
        make_refs_df("a", "z", None),
        make_refs_df("b", "b"),
    )
    assert len(shuffles_of(unmatched_df)) == 1
    assert to_sorted_tuples(unmatched_df.fillna("none")) == [
        ("f", "c", 2),
        ("f", "none", 1),
    ]


def create_lake_with_labels(spark, folder, **table_specs):
    """Create a lake from space-separated rows: one character each for lot, file_id and optional resource_ref."""
    lake = Lake(spark, str(folder))
    for name, spec in table_specs.items():
        rows = [
            {"lot": token[0], "file_id": token[1], "resource_ref": token[2:] or None}
            for token in spec.split()
        ]
        lake.tables[name].append(make_df(spark, OUTPUT_TABLE_SCHEMAS[name], rows))
    return lake


def test_resource_refs_of_fully_matched_lots_are_not_shuffled(spark, tmp_path):
    table_specs = {
        "silver_recordings": "1fa 1fa 1fb 1f 2ga",
        "gold_recordings": "1fa 1f 2ga",
        "gold_rejections": "1fa 1fb",
    }
    lake = create_lake_with_labels(spark, tmp_path, **table_specs)
    unmatched_df = read_reconciliation_inputs(lake).unanswered_silver
    assert to_sorted_tuples(unmatched_df) == [("f", None, 1)]
    assert set(unmatched_df.inputFiles()) <= set(
        lake.silver_recordings.read().inputFiles()
    )


def test_missing_substituted_and_wrong_lot_gold_rows_are_reconciled_by_key(
    spark, tmp_path
):
    table_specs = {
        "silver_recordings": "1fa 1fb 2ga 2ga 3ha 4ia 4i",
        "gold_recordings": "1fa 1fa 4ia 5ha",
    }
    unmatched_df = read_reconciliation_inputs(
        create_lake_with_labels(spark, tmp_path, **table_specs)
    ).unanswered_silver
    assert to_sorted_tuples(unmatched_df) == [
        ("f", "b", 1),
        ("g", "a", 2),
        ("i", None, 1),
    ]


def test_status_items_are_shuffled_before_rendering(spark, shuffles_of):
    messages_df = make_df(
        spark,
        "file_id string, lot string, message_id string, stem string",
        [("f", "a", "M", "M")],
    )
    items_df = checkpoint(
        make_df(spark, schemas.RETURN_ITEMS, [{"file_id": "f", "resource_ref": "A1"}])
    )
    shuffles = shuffles_of(build_status_documents(messages_df, items_df))
    assert sum("resource_ref" in columns for columns in shuffles) == 1
    assert not any("buf#" in columns or "entry#" in columns for columns in shuffles)


def test_status_lines_are_rendered_before_collect_list(spark, capsys):
    messages_df = make_df(
        spark,
        "file_id string, lot string, message_id string, stem string",
        [("f", "a", "M", "M")],
    )
    items_df = checkpoint(
        make_df(spark, schemas.RETURN_ITEMS, [{"file_id": "f", "resource_ref": "A1"}])
    )
    build_status_documents(messages_df, items_df).explain("formatted")
    arguments = re.findall(r"partial_collect_list\(([^,]*),", capsys.readouterr().out)
    assert arguments and all(
        re.fullmatch(r"\w+#\d+", argument) for argument in arguments
    )


def test_digests_distinguish_rows_without_json_serialization(spark, capsys):
    groups = [
        [("a", None)],
        [(None, "a")],
        [("a", "")],
        [("", "a")],
        [("a", None)] * 2,
        [("a", "b"), ("c", "d")],
    ]
    rows = [
        (n, *row)
        for n, group in enumerate([*groups, groups[-1][::-1]])
        for row in group
    ]
    digests_df = (
        checkpoint(make_df(spark, "n int, x string, y string", rows))
        .groupBy("n")
        .agg(rows_digest("x", "y"))
    )
    *group_digests, reordered_digest = [
        tuple(digest) for _, digest in sorted(digests_df.collect())
    ]
    assert (
        len(set(group_digests)) == len(groups) and reordered_digest == group_digests[-1]
    )
    digests_df.explain("formatted")
    assert "json" not in capsys.readouterr().out.lower()
