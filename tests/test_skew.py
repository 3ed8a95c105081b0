"""Tests that the skew-handling operators return correct results and split hot keys across tasks."""

from random import Random

import pytest
from pyspark.sql import functions as F

from claimlake.operators.components import component_roots
from claimlake.operators.families import FAMILIES, DifferenceFamily
from claimlake.operators.joins import (
    drop_matching,
    first_per_key,
    flag_matching,
    join_in_blocks,
    keep_matching,
)
from claimlake.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    repeat_rows,
    sum_following,
    sum_preceding,
)
from claimlake.operators.parity import (
    ParityComparison,
    prepare_new_side,
    summarize_parity,
)
from claimlake.operators.rules import accepted, build_gold_contributors
from claimlake.operators.sizing import (
    BROADCAST_LIMIT_SETTING,
    GROUP_LIMIT_SETTING,
    broadcast_if_small,
    narrowed,
)
from claimlake.reports.parity import build_comparison
from claimlake.sources.extract import Extract
from claimlake.sources.tables import LotPartitionedTable
from claimlake.workspace import checkpoint, session_settings
from tests.support.tables import (
    assert_same_rows,
    data_file_mtimes,
    make_df,
    to_sorted_tuples,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SMALL_TASKS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 101)) AS lot", "id"
    )


def final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "join", [keep_matching, drop_matching, lambda *args: flag_matching(*args, "known")]
)
def test_hot_join_key_is_split_across_tasks(spark, skewed, join, capsys):
    with session_settings(spark, SMALL_TASKS):
        joined_df = join(skewed, skewed.where("id < 50"), ["lot"])
        assert "skew=true" in final_plan(
            joined_df.agg(*map(F.max, joined_df.columns)), capsys
        )


def test_block_join_splits_one_key_across_tasks(spark):
    left_df, right_df = (
        spark.range(60).selectExpr(
            "nullif(greatest(id, 50), 59) AS key", f"id AS {side}"
        )
        for side in "ab"
    )
    with session_settings(spark, NO_COALESCING):
        pairs = to_sorted_tuples(
            join_in_blocks(left_df, right_df, ["key"], block_rows=5).select(
                "a", "b", F.spark_partition_id()
            )
        )
    assert [pair[:2] for pair in pairs] == [
        (a, b) for a in range(60) for b in range(60) if max(a, 50) == max(b, 50)
    ]
    assert len({partition_id for a, _, partition_id in pairs if a == 0}) > 2


def test_duplicate_contributors_with_null_resource_ref_are_split_across_tasks(spark):
    key_exprs = "'f' AS file_id", "string(NULL) AS resource_ref"
    gold_df = spark.range(30).selectExpr(
        *key_exprs, "'lote_01' AS lot", "'M1' AS message_id", "string(id) AS isrc"
    )
    contributors_df = spark.range(7000).selectExpr(
        *key_exprs, "'Ana' AS party_name", "'Producer' AS party_role"
    )
    result_df = build_gold_contributors(
        checkpoint(gold_df), checkpoint(contributors_df)
    ).withColumn("task", F.spark_partition_id())
    rows_per_task = [
        count for _, count in to_sorted_tuples(result_df.groupBy("task").count())
    ]
    assert sum(rows_per_task) == 30 * 7000 and max(rows_per_task) < 30 * 7000 / 2


def test_first_per_key_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "row_number(), 1, Partial" in final_plan(
        first_per_key(skewed, ["lot"], ["id"]), capsys
    )


def test_skewed_lot_is_written_by_multiple_tasks_and_small_lot_by_one(
    spark, skewed, tmp_path
):
    with session_settings(spark, SMALL_TASKS):
        LotPartitionedTable(spark, str(tmp_path), "lot string, id bigint").append(
            skewed.where("lot IN ('hot', '1')")
        )
    assert (
        len(data_file_mtimes(tmp_path / "lot=hot")) > 2
        and len(data_file_mtimes(tmp_path / "lot=1")) == 1
    )


@pytest.mark.parametrize(("counted", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_within_row_limit(spark, counted, is_broadcast, capsys):
    with session_settings(spark, {**SMALL_TASKS, BROADCAST_LIMIT_SETTING: "10"}):
        joined_df = spark.range(99).join(
            broadcast_if_small(spark.range(counted), counted), "id"
        )
        assert ("BroadcastHashJoin" in final_plan(joined_df, capsys)) == is_broadcast


@pytest.mark.parametrize(("counted", "left"), [(10, 10), (11, 99)])
def test_prefilters_large_table_only_when_batch_is_within_broadcast_limit(
    spark, counted, left
):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "10"}):
        assert (
            narrowed(spark.range(99), spark.range(counted), ["id"], counted).count()
            == left
        )


@pytest.mark.parametrize("limit", ["5", "1000"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_python_reference(spark, keys, limit):
    rng = Random(2)
    rows = [
        (rng.choice(["hot", "hot", None, str(n % 40)]), n, rng.choice([None] * 9 + [n]))
        for n in range(400)
    ]
    expected = []
    for key, position, _ in rows:
        group = [
            (n, value)
            for other_key, n, value in rows
            if value is not None and (other_key == key or not keys)
        ]
        preceding = [v for n, v in group if n < position]
        following = [v for n, v in group if n > position]
        expected.append(
            (
                position,
                sum(preceding),
                sum(following),
                (preceding or [None])[-1],
                (following or [None])[0],
            )
        )

    value = F.col("value")
    with session_settings(spark, {GROUP_LIMIT_SETTING: limit, **NO_COALESCING}):
        groups = OrderedGroups.of(
            make_df(spark, "key string, place int, value int", rows), keys, ["place"]
        )
        scanned = groups.scan(
            a=sum_preceding(value),
            b=sum_following(value),
            c=previous_non_null(value),
            d=next_non_null(value),
        )
        assert to_sorted_tuples(scanned.rows(), "place", *"abcd") == expected


def test_duplicate_rows_of_a_hot_key_are_numbered_across_tasks(spark):
    with session_settings(spark, {GROUP_LIMIT_SETTING: "5", **NO_COALESCING}):
        duplicates = OrderedGroups.of(
            spark.range(900).selectExpr("'hot' AS key", "1 AS place"),
            ["key"],
            ["place"],
        )
        numbered = to_sorted_tuples(
            duplicates.scan(n=sum_preceding(F.lit(1)))
            .rows()
            .select("n", F.spark_partition_id())
        )
    assert [n for n, _ in numbered] == list(range(900)) and len(
        {partition_id for _, partition_id in numbered}
    ) > 2


def test_repeat_rows_splits_large_counts_across_tasks(spark):
    with session_settings(spark, {GROUP_LIMIT_SETTING: "7"}):
        repeated_df = repeat_rows(
            make_df(spark, "key string, copies bigint", [("many", 100), ("one", 1)]),
            "copies",
        )
        rows = to_sorted_tuples(
            repeated_df.select("key", "copy_no", F.spark_partition_id())
        )
    assert [row[:2] for row in rows] == [
        *(("many", n) for n in range(1, 101)),
        ("one", 1),
    ]
    assert len({partition_id for *_, partition_id in rows}) > 2


@pytest.mark.parametrize("shape", ["chain", "shuffled chain", "random"])
def test_connected_components_match_python_reference(spark, shape):
    rng = Random(3)
    nodes = rng.sample(range(70), 70) if shape == "shuffled chain" else list(range(70))
    random_groups = [rng.sample(nodes, rng.randint(1, 3)) for _ in range(40)]
    groups = random_groups if shape == "random" else list(zip(nodes, nodes[1:]))
    component_by_node = {node: {node} for node in nodes}
    for group in groups:
        merged = set().union(*(component_by_node[node] for node in group))
        component_by_node.update(dict.fromkeys(merged, merged))
    memberships_df = make_df(
        spark,
        "link int, node int",
        [(n, node) for n, group in enumerate(groups) for node in group],
    )
    expected = sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert (
        to_sorted_tuples(component_roots(memberships_df, "node", ["link"])) == expected
    )


def test_counts_a_trillion_pairs_without_materializing_them(spark):
    n = 10_000
    common_exprs = [
        "'M1' AS message_id",
        "'XX0000000000' AS isrc",
        "'PA-1' AS holder_id",
    ]
    silver_df = spark.range(n).selectExpr(
        *common_exprs,
        "'lote_01' AS lot",
        "'f' AS file_id",
        "string(NULL) AS resource_ref",
        "concat('take ', id) AS title",
        "'PT61S' AS duration_iso",
        "string(date_from_unix_date(int(id) + 1)) AS release_date",
        "string(date_from_unix_date(-int(id))) AS creation_date",
        "100d AS share_pct",
    )
    legacy_exprs = [
        "upper(title) AS title",
        "'60' AS duration_sec",
        "creation_date AS reference_date",
    ]
    silver_df, legacy_df = checkpoint(silver_df), checkpoint(
        silver_df.selectExpr(*common_exprs, *legacy_exprs)
    )
    comparison = ParityComparison(
        prepare_new_side(accepted(silver_df), silver_df), legacy_df
    )
    summary = summarize_parity(comparison.tally()).first()
    assert (summary.common_rows, summary.equal_cells, summary.explained_cells) == (
        n**3,
        n**3,
        n**3 + n**2 + n,
    )
    assert summary.unexplained_cells == (n**3 - n) + (n**3 - n**2)
    unexplained = to_sorted_tuples(
        comparison.first_unexplained(2),
        "column_name",
        "new_value",
        "legacy_value",
        "weight",
    )
    assert {row[:3] for row in unexplained} == {
        ("reference_date", "1970-01-02", "1942-08-17")
    }
    assert sum(row[3] for row in unexplained) == n


def test_pairwise_and_frequency_counts_match_for_overlapping_families(
    spark, awkward_dir
):
    families = (
        *FAMILIES,
        DifferenceFamily(
            "SAME_START",
            "title",
            "Starts alike.",
            lambda new: new.substr(1, 1),
            lambda legacy: legacy.substr(1, 1),
        ),
        DifferenceFamily("SAME_LENGTH", "title", "Is as long.", F.length, F.length),
    )
    base_comparison = build_comparison(Extract(spark, awkward_dir))
    with session_settings(spark, {GROUP_LIMIT_SETTING: "1"}):
        comparison = ParityComparison(
            base_comparison.new, base_comparison.legacy, families
        )
        frequency_counts_df = (
            comparison.family_ranking(comparison.tally())
            .dropna()
            .select("verdict", "cells")
        )
    cells_df = (
        ParityComparison(base_comparison.new, base_comparison.legacy, families)
        .differing_cells()
        .dropna(subset="family")
    )
    pairwise_counts = (
        cells_df.groupBy(F.col("family").alias("verdict"))
        .agg(F.sum("weight").alias("cells"))
        .toArrow()
    )
    assert len(pairwise_counts) == len(families)
    assert_same_rows(frequency_counts_df, pairwise_counts)
