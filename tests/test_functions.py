"""Test column expressions against known cases and pure Python reference implementations."""

from random import Random

import pytest
from pyspark.sql import functions as F

from claimlake.functions.codes import is_isrc, role_class
from claimlake.functions.dates import reference_date, valid_date
from claimlake.functions.durations import floor_to_minute, whole_seconds
from claimlake.functions.logic import any_of
from claimlake.functions.manifests import is_json_object, parse_manifest
from claimlake.functions.text import (
    integer_value,
    natural_sort_key,
    upper_truncate,
    xml_escape,
)
from claimlake.operators.rules import exclusion_reason
from claimlake.sources import schemas
from tests.support import row_by_row
from tests.support.documents import recording
from tests.support.tables import make_df


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression(F.col("value"))).collect())


KNOWN_CASES = {
    is_isrc: {
        "ZZA122500001": True,
        "ZZ-A12-25-00001": False,
        "zza122500001": False,
        "ZZA12250000": False,
        "ZZA122500001\n": False,
        "ZZA12250000١": False,
        None: False,
    },
    whole_seconds: {
        "PT4M7.250S": 247,
        "PT1H2M3S": 3723,
        "PT2H": 7200,
        "PT1H5S": 3605,
        "PT90M": 5400,
        "PT0.5S": 1,
        "PT2.5S": 3,
        "PT0.49999999999999999999S": 0,
        "PT" + "0" * 40 + "7S": 7,
        "PT2147483647.4S": 2147483647,
        "PT2147483647.5S": None,
        "PT" + "9" * 400 + "H": None,
        "PT": None,
        "3:12": None,
        None: None,
    },
    valid_date: {
        "2024-02-29": "2024-02-29",
        "2024-05-10T23:00:00-09:00": "2024-05-10",
        "2024-05-109": "2024-05-10",
        "1582-10-10": "1582-10-10",
        "1900-02-29": None,
        "0000-01-01": None,
        "20240510": None,
        "2024-W19-5": None,
        " 2024-05-10": None,
        None: None,
    },
    role_class: {
        "ComposerLyricist": "AUTHOR",
        "FeaturedArtist": "PERFORMER",
        "Producer": "PRODUCER",
        "Producer ": "OTHER",
        "composer": "OTHER",
        None: "OTHER",
    },
    xml_escape: {
        "a & <b>": "a &amp; &lt;b&gt;",
        "&amp;": "&amp;amp;",
        "\"'": "\"'",
        None: "",
    },
    integer_value: {
        " +180 ": 180,
        "-0": 0,
        "0180": 180,
        "180.0": None,
        "1_80": None,
        "\t180": None,
        "9" * 30: None,
    },
    is_json_object: {
        '{"a": 1, "a": [2], "end": {}}': True,
        " {}\n": True,
        '{"a": 1} x': False,
        '{"a": 1}]': False,
        "{},{}": False,
        "{'a': 1}": False,
        '{"a": NaN}': False,
        '{"a": 1': False,
        "[{}]": False,
        "": False,
        None: False,
    },
}


@pytest.mark.parametrize("expression", KNOWN_CASES)
def test_known_cases(spark, expression):
    assert (
        evaluate_expression(spark, expression, KNOWN_CASES[expression])
        == KNOWN_CASES[expression]
    )


def test_random_durations_match_exact_arithmetic(spark):
    rng = Random(1)
    tokens = [
        "1H",
        "07H",
        "59M",
        "600M",
        "3S",
        "8.5S",
        "0.049S",
        "1.",
        "9",
        "S",
        " ",
        "596523H",
    ]
    texts = {
        "PT" + "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3000)
    }
    exact = {text: row_by_row.seconds(text) for text in texts}
    assert evaluate_expression(spark, whole_seconds, texts) == {
        text: n if (n or 0) < 2**31 else None for text, n in exact.items()
    }


def test_valid_date_matches_reference_for_valid_and_invalid_dates(spark):
    texts = [
        f"{y:04}-{m:02}-{d:02}"
        for y in (0, 1, 1500, 2000, 2023, 9999)
        for m in range(14)
        for d in range(33)
    ]
    assert evaluate_expression(spark, valid_date, texts) == {
        text: text if row_by_row.is_date(text) else None for text in texts
    }


def test_reference_date_uses_release_date_unless_invalid_or_null(spark):
    actual = evaluate_expression(
        spark,
        lambda col: reference_date(col, F.lit("2020-01-01")),
        ["2024-05-10", "2024-02-31", None],
    )
    assert actual == {
        "2024-05-10": "2024-05-10",
        "2024-02-31": "2020-01-01",
        None: "2020-01-01",
    }


def test_upper_truncate_uppercases_before_truncating(spark):
    texts = ["Straße", "ﬁŉ😀😀😀", "İıi"]
    assert evaluate_expression(spark, lambda col: upper_truncate(col, 5), texts) == {
        text: text.upper()[:5] for text in texts
    }


def test_floor_to_minute_rounds_seconds_down(spark):
    assert evaluate_expression(spark, floor_to_minute, [0, 59, 60, 193], "int") == {
        0: 0,
        59: 0,
        60: 60,
        193: 180,
    }


def test_natural_sort_key_orders_by_number_then_text(spark):
    labels = [
        None,
        "",
        "A0",
        "B",
        "A2",
        "A007",
        "A7",
        "A10",
        "D1T7",
        "A" + "9" * 30,
        "A1" + "0" * 30,
    ]
    df = make_df(spark, "label string", [(label,) for label in reversed(labels)])
    assert [
        row.label for row in df.orderBy(natural_sort_key(F.col("label"))).collect()
    ] == labels


def test_parse_manifest_accepts_only_integer_item_counts(spark):
    cases = {
        '{"items": 3}': 3,
        '{"items": 3.0}': None,
        '{"items": "3"}': None,
        '{"sha256": [], "items": 3}': 3,
    }
    assert (
        evaluate_expression(spark, lambda col: parse_manifest(col)["items"], cases)
        == cases
    )


def test_any_of_handles_many_predicates_without_planner_stack_overflow(spark):
    assert (
        spark.range(5000)
        .where(any_of([F.col("id") == 3 * n for n in range(1000)]))
        .count()
        == 1000
    )


def test_exclusion_reason_reports_first_failed_rule(spark):
    violations = [
        (None, {"title": "😀" * 100, "duration_iso": "PT0S", "resource_ref": None}),
        ("NO_DATE", {"release_date": None, "creation_date": "soon"}),
        ("TEST_RESOURCE", {"holder_id": "PA-9999"}),
        ("NO_HOLDER", {"holder_id": ""}),
        ("DURATION_INVALID", {"duration_iso": "3:00"}),
        ("ISRC_INVALID", {"isrc": None}),
        ("TITLE_TOO_LONG", {"title": "x" * 101}),
        ("TITLE_MISSING", {"title": ""}),
    ]
    rows = [recording()]
    for _, overrides in violations:
        rows.append({**rows[-1], **overrides})
    reasons = (
        make_df(spark, schemas.RECORDINGS, rows[1:])
        .select(exclusion_reason())
        .collect()
    )
    assert [reason for (reason,) in reasons] == [reason for reason, _ in violations]
