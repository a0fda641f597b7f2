"""Unit tests for column expressions."""

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from tests.samples import MALFORMED_JSON_BODIES
from tests.support import create_df, collect_rows
from trendloom.functions.numbers import random_bit, random_laplace, uniform
from trendloom.functions.parsing import parse_json_object, parse_counter
from trendloom.functions.tags import (
    extract_hashtags,
    is_ascii_tag,
    lower_case,
    or_placeholder,
)
from trendloom.functions.times import parse_instant, utc_day, utc_hour
from trendloom.operators.messages import decode_messages


def assert_function_cases(spark, function, cases, input_type="STRING"):
    input_df = create_df(spark, ({"x": value} for value, _ in cases), f"x {input_type}")
    actual = collect_rows(input_df.withColumn("y", function(F.col("x"))))
    assert [(row["x"], row["y"]) for row in actual] == cases


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_extract_hashtags_matches_letters_numbers_and_underscores(spark):
    cases = [
        ("#a #A #a", ["a", "A", "a"]),
        ("a#b ##c #d-e #_1 #", ["b", "c", "d", "_1"]),
        ("#café #日本語 #x² #𠀋", ["café", "日本語", "x²", "𠀋"]),
        ("#हिन्दी #a😀b ＃wide", ["ह", "a"]),
        ("x" * 50_000 + "#" + "y" * 50_000, ["y" * 50_000]),
        ("", []),
        (None, None),
    ]
    assert_function_cases(spark, extract_hashtags, cases)


def test_is_ascii_tag_requires_full_match(spark):
    cases = [
        ("aZ_9", True),
        ("", False),
        ("a\n", False),
        ("café", False),
        ("a-b", False),
    ]
    assert_function_cases(spark, is_ascii_tag, cases)


def test_lower_case_handles_unicode(spark):
    assert_function_cases(
        spark,
        lower_case,
        [(text, text.lower()) for text in ("MUSIC", "ÉI", "ΟΔΟΣ", "İ", "ẞ", "Ｚ")],
    )


def test_placeholder_replaces_only_arrays_without_tags(spark):
    cases = [
        (None, ["none"]),
        ([], ["none"]),
        ([None], ["none"]),
        ([None, ""], [None, ""]),
    ]
    assert_function_cases(spark, or_placeholder, cases, "ARRAY<STRING>")


def test_parse_counter_requires_64_bit_decimal_integer(spark):
    valid_cases = [
        (None, 0),
        (" +7 ", 7),
        ("-3", -3),
        ("007", 7),
        (str(2**63 - 1), 2**63 - 1),
    ]
    invalid_inputs = ["", "n/a", "1.5", "1.0", "1,204", "1e3", "7\n", "٣", str(2**63)]
    assert_function_cases(
        spark, parse_counter, valid_cases + [(text, None) for text in invalid_inputs]
    )


def test_parse_json_object_requires_exactly_one_object(spark):
    texts = [
        ' {"items": [1], "extra": {}}\n',
        "{}",
        '{"items": [NaN]}',
        *MALFORMED_JSON_BODIES,
    ]
    parsed_df = create_df(
        spark, ({"x": text} for text in texts), "x STRING"
    ).withColumn("y", parse_json_object(F.col("x"), "items ARRAY<DOUBLE>"))
    actual = collect_rows(
        parsed_df.select(F.col("y").isNotNull().alias("is_object"), "y.items")
    )
    assert actual[:2] == [
        {"is_object": True, "items": [1.0]},
        {"is_object": True, "items": None},
    ]
    assert actual[2:] == [{"is_object": False, "items": None}] * (len(texts) - 2)


def test_decode_messages_allows_any_field_name_and_isolates_invalid_counters(spark):
    expected_reasons = {
        '"video_id": "v", "views": 1, "_seal": "y", "text": 1, "pair": 2, "error": 3': None,
        '"video_id": "v", "views": {"a": 1, "a": 2}': "bad_counter",
        '"views": {"a": 1, "a": 2}': "no_video_id",
    }
    rows = (
        {"payload": f'{{{fields}, "likes": 1, "comments": 1}}'.encode()}
        for fields in expected_reasons
    )
    decoded = collect_rows(decode_messages(create_df(spark, rows, "payload BINARY")))
    assert [row["reject_reason"] for row in decoded] == list(expected_reasons.values())


def test_parse_instant_requires_valid_date_and_time_zone(spark):
    valid_cases = [
        ("2025-05-05T15:30:00+05:30", utc_datetime(2025, 5, 5, 10)),
        ("2024-02-29T00:00:00.000001Z", utc_datetime(2024, 2, 29, 0, 0, 0, 1)),
    ]
    invalid_inputs = [
        "2025-02-29T00:00:00Z",
        "2025-05-05T24:00:00Z",
        "2025-05-05T10:00:00",
        "2025-05-05",
        None,
    ]
    assert_function_cases(
        spark, parse_instant, valid_cases + [(text, None) for text in invalid_inputs]
    )


def test_utc_hour_and_day_ignore_session_time_zone(spark):
    end_of_day = utc_datetime(2025, 5, 5, 23, 59, 59, 999_999)
    pre_epoch = utc_datetime(1969, 12, 31, 23, 59, 59, 500_000)
    assert_function_cases(
        spark,
        utc_hour,
        [
            (end_of_day, utc_datetime(2025, 5, 5, 23)),
            (pre_epoch, utc_datetime(1969, 12, 31, 23)),
        ],
        "TIMESTAMP",
    )
    assert_function_cases(
        spark,
        utc_day,
        [(end_of_day, end_of_day.date()), (pre_epoch, pre_epoch.date())],
        "TIMESTAMP",
    )


def test_random_columns_have_expected_distributions_and_are_uncorrelated(spark):
    num_samples = 40_000
    columns = [
        uniform(1, "a", "id"),
        uniform(1, "b", "id"),
        uniform(2, "a", "id"),
        uniform(1, "a", F.col("id") + 1),
        random_laplace(2.0, 1, "c", "id"),
        random_bit(1, "d", "id"),
    ]
    samples = np.array(spark.range(num_samples).select(*columns).collect()).T
    tolerance = 5 / np.sqrt(num_samples)
    assert 0 < samples[0].min() and samples[0].max() < 1
    assert np.abs(np.corrcoef(samples) - np.eye(len(samples))).max() < tolerance
    assert (
        abs(samples[4].mean()) < 3 * tolerance
        and abs(np.abs(samples[4]).mean() - 2) < 2 * tolerance
    )
    assert abs(samples[5].mean() - 0.5) < tolerance / 2
