"""Check that approximate results are within their error bounds of the exact results."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from claimlake.estimates.distincts import DistinctCountSketches, approx_audit_distincts
from claimlake.estimates.frequent import approx_frequent_keys, frequent_values
from claimlake.estimates.quantiles import approx_duration_quantiles
from claimlake.estimates.registry_screen import (
    RegistryBloomFilter,
    approx_registry_screen,
)
from claimlake.estimates.similar_files import find_similar_files
from tests.support.fixtures import on_every_extract
from tests.support.tables import (
    run_reference_sql,
    data_file_mtimes,
    to_dicts,
    make_df,
    read_rows,
    to_sorted_tuples,
)


def codes(spark, start, end):
    return spark.range(start, end).select(
        "id", F.format_string("ZZTST%07d", "id").alias("isrc")
    )


@on_every_extract
def test_distinct_counts(spark, folder):
    silver = to_dicts(run_reference_sql(folder, "silver"))
    seen_isrcs = set()
    estimates = to_sorted_tuples(approx_audit_distincts(spark, folder))
    assert [row[:2] for row in estimates] == sorted(
        Counter(row["lot"] for row in silver).items()
    )
    for lot, _, *approx_counts in estimates:
        isrcs, holders = (
            {row[column] for row in silver if row["lot"] == lot}
            for column in ("isrc", "holder_id")
        )
        seen_isrcs |= isrcs
        assert approx_counts == pytest.approx(
            [len(isrcs), len(holders), len(seen_isrcs)], rel=0.05, abs=2
        )


def test_incremental_sketch_refresh_leaves_existing_partitions_unchanged(
    spark, tmp_path
):
    sketches = DistinctCountSketches(spark, str(tmp_path))
    sketches.refresh(
        codes(spark, 0, 200_000).selectExpr("isrc", "'a' AS lot", "'h' AS holder_id")
    )
    mtimes = data_file_mtimes(tmp_path)
    sketches.refresh(
        codes(spark, 100_000, 300_000).selectExpr(
            "isrc", "'b' AS lot", "'h' AS holder_id"
        ),
        ["b"],
    )
    running_estimates = [
        estimate
        for (estimate,) in to_sorted_tuples(
            sketches.estimates(), "running_isrc_estimate"
        )
    ]
    assert running_estimates == pytest.approx([200_000, 300_000], rel=0.05)
    assert (
        data_file_mtimes(tmp_path / "lot=a") == mtimes
        and sum(path.stat().st_size for path in mtimes) < 50_000
    )


@on_every_extract
def test_duration_quantiles(spark, folder):
    durations = defaultdict(list)
    for row in to_dicts(run_reference_sql(folder, "gold")):
        if row["duration_sec"] is not None:
            durations[row["holder_id"]].append(row["duration_sec"])
    stats = to_sorted_tuples(approx_duration_quantiles(spark, folder))
    assert [row[:4] for row in stats] == sorted(
        (holder, len(v), min(v), max(v)) for holder, v in durations.items()
    )
    for holder, count, _, _, *estimates in stats:
        assert estimates == sorted(estimates) and set(estimates) <= set(
            durations[holder]
        )
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert (
                sum(value < estimate for value in durations[holder]) / count
                <= quantile + 0.01
            )
            assert (
                sum(value <= estimate for value in durations[holder]) / count
                >= quantile - 0.01
            )


@on_every_extract
def test_frequent_keys(spark, folder):
    actual = to_sorted_tuples(approx_frequent_keys(spark, folder))
    for table, column in (
        ("recordings", "isrc"),
        ("recordings", "holder_id"),
        ("contributors", "party_name"),
    ):
        exact = Counter(
            row[column] for row in read_rows(folder, table) if row[column] is not None
        )
        estimates = {
            value: (estimate, total)
            for name, value, estimate, total in actual
            if name == column
        }
        assert estimates.keys() >= {
            value for value, count in exact.items() if count * 500 >= exact.total()
        }
        for value, (estimate, total) in estimates.items():
            assert (
                total == exact.total()
                and abs(estimate - exact[value]) <= total / 1000 <= exact[value]
            )


def test_frequent_values_includes_value_at_threshold_in_high_cardinality_data(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN 'just' WHEN id % 1002 = 1 THEN 'short' ELSE string(id) END AS key_value"
    df = spark.range(500_000).selectExpr("'c' AS column_name", value_expr)
    ((_, value, estimate, total),) = to_sorted_tuples(frequent_values(df))
    assert (value, total) == ("just", 500_000) and 1000 <= estimate <= 1500


@on_every_extract
def test_registry_screen(spark, folder):
    registry = {row["isrc"] for row in read_rows(folder, "registered_isrcs")}
    actual = to_sorted_tuples(approx_registry_screen(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        Counter(run_reference_sql(folder, "silver")["isrc"].to_pylist()).items()
    )
    assert all(
        maybe_registered for isrc, _, maybe_registered in actual if isrc in registry
    )
    false_positive_flags = [
        maybe_registered for isrc, _, maybe_registered in actual if isrc not in registry
    ]
    assert sum(false_positive_flags) <= max(5, len(false_positive_flags) / 100)


@pytest.mark.parametrize("size", [0, 100_000])
def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path, size
):
    RegistryBloomFilter(spark, str(tmp_path)).build(codes(spark, 0, size))
    hits_df = (
        RegistryBloomFilter(spark, str(tmp_path))
        .screen(codes(spark, 0, 200_000))
        .where("maybe_registered")
    )
    true_positives, false_positives = hits_df.agg(
        F.count_if(F.col("id") < size), F.count_if(F.col("id") >= size)
    ).first()
    assert true_positives == size and false_positives <= size * 0.003
    assert (
        sum(path.stat().st_size for path in data_file_mtimes(tmp_path))
        < 3 * size + 2000
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_find_similar_files_matches_brute_force_jaccard(spark, threshold):
    rng = Random(5)
    base_samples = [rng.sample(range(60), size) for size in (2, 3, 4, 5, 9, 10, 20, 40)]
    files = {
        f"f{n:03}": {
            *rng.choice(base_samples)[rng.randrange(2) :],
            *rng.sample(range(200), rng.randrange(3)),
        }
        for n in range(150)
    }
    overlaps = [
        (a, b, len(files[a] & files[b]), len(files[a] | files[b]))
        for a, b in combinations(files, 2)
    ]
    expected = [
        (a, b, shared, shared / union)
        for a, b, shared, union in overlaps
        if 3 <= shared >= threshold * union
    ]
    silver_df = make_df(
        spark,
        "file_id string, isrc string",
        [(name, str(n)) for name in files for n in files[name]] * 2,
    )
    assert (
        to_sorted_tuples(find_similar_files(silver_df, threshold)) == expected
        and len({row[3] for row in expected}) > 5
    )


def test_isrcs_common_to_all_files_produce_no_similar_pairs(spark):
    isrc_expr = "if(id % 12 < 10, string(id % 12), concat('own ', id)) AS isrc"
    assert find_similar_files(
        spark.range(12 * 20_000).selectExpr("string(id div 12) AS file_id", isrc_expr)
    ).isEmpty()
