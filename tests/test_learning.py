"""Tests that the models beat simple baselines on held-out lots, avoid label leakage, and are deterministic."""

import math
from collections import defaultdict
from random import Random
from statistics import fmean, median

import pytest

from claimlake.learning.difference_families import (
    discover_difference_families,
    propose_families,
)
from claimlake.learning.durations import (
    DEFAULT_DURATION_SECONDS,
    DurationModel,
    learn_duration_estimates,
)
from claimlake.learning.quarantine_risk import (
    RiskModel,
    learn_quarantine_risk,
    estimate_prior_strength,
)
from claimlake.learning.sender_segments import (
    RATE_REASONS,
    learn_sender_segments,
    with_segments,
)
from claimlake.sources import schemas
from tests.support.fixtures import on_every_extract
from tests.support.tables import (
    assert_same_rows,
    run_reference_sql,
    to_dicts,
    make_df,
    read_rows,
    to_sorted_tuples,
    write_extract,
)


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def last_lots(rows):
    return sorted({row["lot"] for row in rows})[-8:]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def get_loss_datasets(folder):
    """Return the training and held-out files, each with a quarantine flag per recording."""
    messages = read_rows(folder, "messages")
    labels_by_file = group_by_key(
        (row["file_id"], bool(row["gate_reason"]))
        for row in to_dicts(run_reference_sql(folder, "gated_recordings"))
    )
    files = [
        {**row, "fails": labels_by_file[row["file_id"]]}
        for row in messages
        if row["file_id"] in labels_by_file
    ]
    held_out_lots = last_lots(messages)
    return [file for file in files if file["lot"] not in held_out_lots], [
        file for file in files if file["lot"] in held_out_lots
    ]


@on_every_extract
def test_every_held_out_file_gets_a_risk_score(spark, folder):
    scored = to_sorted_tuples(learn_quarantine_risk(spark, folder))
    expected = [
        (file["file_id"], file["sender_id"], len(file["fails"]), sum(file["fails"]))
        for file in get_loss_datasets(folder)[1]
    ]
    assert [row[:4] for row in scored] == sorted(expected) and all(
        0 <= row[4] <= 1 for row in scored
    )


def test_risk_model_matches_or_beats_sender_rate_baseline(spark, large_dir):
    training, held_out = get_loss_datasets(large_dir)
    outcomes = [
        (file["sender_id"], label) for file in training for label in file["fails"]
    ]
    global_rate = fmean(label for _, label in outcomes)
    sender_rates = {
        sender: fmean(labels)
        for sender, labels in group_by_key(outcomes).items()
        if sender is not None
    }
    risks = dict(
        to_sorted_tuples(learn_quarantine_risk(spark, large_dir), "file_id", "risk")
    )

    def brier_score(predict):
        return fmean(
            (predict(file) - label) ** 2 for file in held_out for label in file["fails"]
        )

    model_score = brier_score(lambda file: risks[file["file_id"]])
    assert model_score <= 1.005 * brier_score(
        lambda file: sender_rates.get(file["sender_id"], global_rate)
    )
    assert model_score < brier_score(lambda _: global_rate)


def test_prior_is_strong_only_when_sender_rates_are_similar():
    def prior_strength(*failure_counts):
        num_senders = len(failure_counts)
        return estimate_prior_strength(
            num_senders,
            100 * num_senders,
            sum(failure_counts),
            100**2 * num_senders,
            sum(k * k for k in failure_counts) / 100,
        )

    assert (
        prior_strength(10, 10, 10)
        == 300
        > prior_strength(5, 10, 15)
        > prior_strength(0, 10, 90)
        == prior_strength(0, 0)
        == 1
    )


def test_saved_risk_model_smooths_rates_and_falls_back_for_unknown_senders(
    spark, tmp_path
):
    history = [("clean", 1000, 10), ("faulty", 1000, 400), ("new", 2, 2), (None, 58, 0)]
    RiskModel(spark, str(tmp_path)).fit(
        make_df(spark, "sender_id string, declared bigint, quarantined bigint", history)
    )
    senders_df = make_df(
        spark, "sender_id string", [row[:1] for row in history] + [("unseen",)]
    )
    risks = dict(to_sorted_tuples(RiskModel(spark, str(tmp_path)).score(senders_df)))
    assert risks[None] == risks["unseen"] == 0.2 < risks["new"] < 0.9
    assert (risks["clean"], risks["faulty"]) == pytest.approx((0.01, 0.4), abs=0.005)


def test_saved_duration_model_combines_title_holder_and_version(spark, tmp_path):
    history = [
        (holder, f"Song {n}{version}", base * factor)
        for holder, base in (("short", 100), ("middle", 200), ("long", 400))
        for version, factor, count in (("", 1, 30), (" (Live at Home)", 2, 10))
        for n in range(count)
    ]
    history += [
        ("short", "Odd One", 77),
        ("short", "Mistyped", 86_000),
        ("short", None, 100),
    ]
    expected = {
        ("short", "Odd One"): 77,
        ("short", "Unheard (LIVE"): 200,
        ("long", "Odd One"): 400,
        ("long", None): 400,
        ("unseen", "Unheard (live)"): 400,
        (None, "("): 200,
    }
    input_df = make_df(spark, "holder_id string, title string", expected)
    model = DurationModel(spark, str(tmp_path))
    assert set(to_sorted_tuples(model.estimate(input_df), "estimate_sec")) == {
        (DEFAULT_DURATION_SECONDS,)
    }
    model.fit(
        make_df(spark, "holder_id string, title string, declared_sec int", history)
    )
    estimates = {
        row[:2]: row[2]
        for row in to_sorted_tuples(
            DurationModel(spark, str(tmp_path)).estimate(input_df)
        )
    }
    assert estimates == pytest.approx(expected, rel=0.002)


def get_duration_datasets(folder):
    """Split recordings into training rows (valid duration, not in a held-out lot) and all remaining rows."""
    rows = to_dicts(run_reference_sql(folder, "gated_recordings"))
    held_out_lots = last_lots(rows)
    for row in rows:
        row["declared_sec"] = (
            row["duration_sec"] if 1 <= (row["duration_sec"] or 0) <= 86_400 else None
        )
    splits = group_by_key(
        (bool(row["declared_sec"]) and row["lot"] not in held_out_lots, row)
        for row in rows
    )
    return splits[True], splits[False]


@on_every_extract
def test_every_non_training_row_gets_a_duration_estimate(spark, folder):
    estimates = learn_duration_estimates(spark, folder).toArrow()
    passthrough = estimates.drop_columns("estimate_sec")
    assert_same_rows(
        passthrough,
        [
            {name: row[name] for name in passthrough.column_names}
            for row in get_duration_datasets(folder)[1]
        ],
    )
    assert all(
        0 < estimate < math.inf for estimate in estimates["estimate_sec"].to_pylist()
    )


def test_duration_model_beats_holder_median_baseline(spark, large_dir):
    training, held_out = get_duration_datasets(large_dir)
    global_median = median(row["declared_sec"] for row in training)
    durations_by_holder = group_by_key(
        (row["holder_id"], row["declared_sec"])
        for row in training
        if row["holder_id"] is not None
    )
    holder_medians = {
        holder: median(values) for holder, values in durations_by_holder.items()
    }
    labelled_rows = [row for row in held_out if row["declared_sec"]]
    baseline_mae = fmean(
        abs(row["declared_sec"] - holder_medians.get(row["holder_id"], global_median))
        for row in labelled_rows
    )
    predictions = to_sorted_tuples(
        learn_duration_estimates(spark, large_dir), "declared_sec", "estimate_sec"
    )
    assert (
        fmean(
            abs(declared - estimate) for declared, estimate in predictions if declared
        )
        < 0.7 * baseline_mae
    )


@pytest.mark.parametrize(
    ("job", "answer"),
    [(learn_duration_estimates, "estimate_sec"), (learn_quarantine_risk, "risk")],
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, sample_dir, tmp_path, job, answer
):
    rows = read_rows(sample_dir, "recordings")
    held_out_lots = last_lots(rows)
    masked_rows = [
        {**row, "duration_iso": None} if row["lot"] in held_out_lots else row
        for row in reversed(rows)
    ]
    masked_dir = write_extract(
        tmp_path, recordings=masked_rows, messages=read_rows(sample_dir, "messages")
    )
    assert to_sorted_tuples(
        job(spark, masked_dir), "file_id", answer
    ) == to_sorted_tuples(job(spark, sample_dir), "file_id", answer)


def assert_clusters_converged(senders):
    assignments = [
        (row["segment"], tuple(row[rate] for rate in RATE_REASONS)) for row in senders
    ]
    points = {point for _, point in assignments}
    centroids = {
        segment: list(map(fmean, zip(*members)))
        for segment, members in group_by_key(assignments).items()
    }
    assert sorted(centroids) == list(range(min(5, len(points)))) and len(
        set(assignments)
    ) == len(points)
    for segment, point in assignments:
        assert (
            math.dist(point, centroids[segment])
            <= min(math.dist(point, centroid) for centroid in centroids.values())
            + 0.005
        )


@on_every_extract
def test_computes_sender_rates_and_assigns_nearest_segment(spark, folder):
    sender_by_file = {
        row["file_id"]: row["sender_id"] for row in read_rows(folder, "messages")
    }
    validated_rows = to_dicts(run_reference_sql(folder, "gated_recordings"))
    reasons_by_sender = group_by_key(
        (sender_by_file.get(row["file_id"]), row["gate_reason"] or "")
        for row in validated_rows
    )
    expected = [
        {"sender_id": sender, "declared": len(reasons)}
        | {
            rate: fmean(
                rate.removesuffix("_rate") in reason.lower() for reason in reasons
            )
            for rate in RATE_REASONS
        }
        for sender, reasons in reasons_by_sender.items()
        if sender is not None
    ]
    senders = learn_sender_segments(spark, folder).toArrow()
    assert_same_rows(senders.drop_columns("segment"), expected)
    assert_clusters_converged(to_dicts(senders))


@pytest.mark.parametrize("distinct_points", [1, 3, 60])
def test_segments_are_independent_of_partitioning(spark, distinct_points):
    rng = Random(6)
    points = [
        tuple(rng.random() ** 3 for _ in RATE_REASONS) for _ in range(distinct_points)
    ] * 2
    senders_df = make_df(
        spark, ", ".join(f"{rate} double" for rate in RATE_REASONS), points
    )
    coalesced = to_dicts(with_segments(senders_df.coalesce(1)))
    repartitioned = to_dicts(with_segments(senders_df.repartition(5)))
    assert_clusters_converged(coalesced)
    assert_same_rows(coalesced, repartitioned)


def test_proposes_families_for_injected_patterns_but_not_noise(spark):
    patterns = {
        "ACCENTS_DROPPED": ("title", "Café Olé", "CAFE OLE"),
        "CUT_AT_4": ("title", "Long Song", "LONG"),
        "NEAREST_MINUTE": ("duration_sec", "175", "180"),
        "CLOCK_FORMAT": ("duration_sec", "185", "3:05"),
        "CREATION_DATE_DAY_FIRST": ("reference_date", "2024-06-01", "15/01/2024"),
        "BOOKED_DATE_YEAR_ONLY": ("reference_date", "2024-06-01", "2024-01-01"),
        "WITHOUT_PREFIX(PA-)": ("holder_id", "PA-17", "17"),
        "LEFT_EMPTY": ("holder_id", "PA-17", None),
        "REPLACED_BY(N/A)": ("holder_id", "PA-17", "N/A"),
    }
    pattern_rows = [
        (f"M{n}", "I", *cell, 20 - index)
        for index, cell in enumerate(patterns.values())
        for n in range(3)
    ]
    noise_values = ["240", "x:", "1e999", "NaN"] * 3
    noise_rows = [
        (f"M{n}", "I", "duration_sec", "200", text, 1)
        for n, text in enumerate(noise_values)
    ]
    ddl = "message_id string, isrc string, column_name string, new_value string, legacy_value string, weight bigint"
    source_rows = [
        {"message_id": f"M{n}", "isrc": "I", "creation_date": "2024-01-15T10:00"}
        for n in range(3)
    ]
    proposals_df = propose_families(
        make_df(spark, ddl, pattern_rows + noise_rows),
        make_df(spark, schemas.RECORDINGS, source_rows),
    )
    assert to_sorted_tuples(proposals_df, "proposal_rank", "proposed_family") == [
        (None, "NO_PATTERN"),
        *enumerate(patterns, 1),
    ]


@on_every_extract
def test_proposals_account_for_every_unexplained_cell(spark, folder):
    total_cells = sum(
        count
        for (count,) in to_sorted_tuples(
            discover_difference_families(spark, folder), "cells"
        )
    )
    assert (
        total_cells
        == to_dicts(run_reference_sql(folder, "compare_with_legacy"))[0][
            "unexplained_cells"
        ]
    )
