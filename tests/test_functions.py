"""Tests for column expressions."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from strongroom.functions.json import with_parsed_json
from strongroom.functions.keys import (
    clean_name,
    hash_key,
    hashdiff,
    name_key,
    row_digest,
)
from strongroom.functions.values import iso_month, split_list, utc_time
from tests.samples import make_df


def apply_column_function(spark, function, inputs):
    df = make_df(spark, [(value,) for value in inputs], "x string")
    return dict(df.select("x", function("x")).collect())


def test_clean_name_trims_only_ascii_spaces(spark):
    padded = "\tTerra\u00a0"
    expected = {" Terra ": "Terra", padded: padded, "  ": "unknown", None: "unknown"}
    assert apply_column_function(spark, clean_name, expected) == expected


def test_name_key_lowercases_without_unicode_normalization(spark):
    expected = {
        " \u00c4L": "\u00e4l",
        "A\u0308L": "a\u0308l",
        "ЖУК": "жук",
        "Unknown": "unknown",
    }
    assert apply_column_function(spark, name_key, expected) == expected


def test_hashes_match_known_digests(spark):
    hashes_df = make_df(
        spark, [(1, " TERRA", None)], "id long, place string, url string"
    ).select(
        hash_key("character", "id"),
        hash_key("character_origin", "id", name_key("place")),
        hashdiff(clean_name("url"), "url"),
    )
    assert tuple(hashes_df.first()) == (
        "3356c880d8ba5e3079ccae2fb627fc4a",
        "ebe6a3a448bfe6fe4d1b4cd577fdee94",
        "98b2de4cbcc6b642901948f1fffa2299",
    )


def test_row_digest_distinguishes_rows_with_colliding_hashdiffs(spark):
    rows = [("a|", None), ("a|", ""), ("a", "|")]
    counts_df = make_df(spark, rows, "x string, y string").agg(
        F.count_distinct(hashdiff("x", "y")), F.count_distinct(row_digest("x", "y"))
    )
    assert tuple(counts_df.first()) == (1, 3)


def test_split_list_returns_distinct_trimmed_items(spark):
    expected = {"a, b ,,a, ,A": ["a", "b", "A"], "": [], None: []}
    assert apply_column_function(spark, split_list, expected) == expected


def test_iso_month_is_null_for_invalid_timestamps(spark):
    expected = {
        "2024-02-29T23:59:59.999Z": "2024-02",
        "2023-02-29T00:00:00.000Z": None,
        "2024-03-01T24:00:00.000Z": None,
        "2024-03-01T10:00:00.000Z\n": None,
        "2024-03-01": None,
    }
    assert apply_column_function(spark, iso_month, expected) == expected


def test_utc_time_ignores_session_time_zone(spark):
    naive = datetime(2026, 3, 8, 2, 30, 0, 7)
    aware = datetime(2026, 3, 8, 5, 30, 0, 7, timezone(timedelta(hours=3)))
    assert tuple(spark.range(1).select(utc_time(naive), utc_time(aware)).first()) == (
        naive,
        naive,
    )


def test_json_parsing_requires_a_single_complete_value(spark):
    # Synthetic malformed JSON inputs.
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        "1,2",
        "[1]]",
        "{'a':1}",
        "NaN",
        " ",
        "",
        None,
    ]
    expected = {
        **dict.fromkeys(malformed),
        ' {"a":1,"a":2}\n': '{"a":2}',
        "null": "null",
    }
    parsed_df = with_parsed_json(
        make_df(spark, [(text,) for text in expected], "x string"), "x", "value"
    )
    assert dict(parsed_df.select("x", F.to_json("value")).collect()) == expected
