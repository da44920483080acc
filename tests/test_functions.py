from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from lapledger.functions.dates import (
    parse_date,
    parse_timestamp,
    utc_day,
    utc_month,
    utc_week,
    whole_seconds_between,
)
from lapledger.functions.identifiers import composite_id, request_url, set_fingerprint
from lapledger.schemas import EFFORT
from tests.builders import START, make_dataframe
from tests.comparing import collect_sorted_rows


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_requires_strict_format_and_valid_value(
    spark, like_a_cluster, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "2024-02-29T23:59:59Z": utc(2024, 2, 29, 23, 59, 59),
        "2024-01-01T01:00:00+05:30": utc(2023, 12, 31, 19, 30),
        "2024-01-01T20:00:00-08:00": utc(2024, 1, 2, 4),
        "2024-01-01T00:00:00-00:30": utc(2024, 1, 1, 0, 30),
        "2024-01-02T00:00:00+23:59": utc(2024, 1, 1, 0, 1),
        "1970-01-01T00:00:00Z": utc(1970, 1, 1),
    }
    invalid = [
        *(
            None,
            "",
            "now",
            "2024-01-01",
            "2024-01-01T10:00:00",
            "2024-01-01 10:00:00Z",
            "2024-01-01T10:00:00.5Z",
        ),
        *(
            "2023-02-29T10:00:00Z",
            "2024-01-01T24:00:00Z",
            "2024-01-01T10:00:60Z",
            "0000-01-01T00:00:00Z",
        ),
        *(
            " 2024-01-01T10:00:00Z",
            "2024-01-01T10:00:00Z\n",
            "2024-01-01T10:00:00+0200",
            "2024-01-01T10:00:00+02:60",
        ),
    ]
    df = make_dataframe(spark, "text string", [(text,) for text in [*valid, *invalid]])
    assert dict(
        collect_sorted_rows(df.select("text", parse_timestamp("text")))
    ) == valid | dict.fromkeys(invalid)


def test_parse_date_requires_strict_format_and_valid_value(spark):
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024", "2024-02-29T"]
    )
    df = make_dataframe(spark, "text string", [(text,) for text in expected])
    assert dict(collect_sorted_rows(df.select("text", parse_date("text")))) == expected


def test_date_truncation_uses_utc_regardless_of_session_timezone(spark, like_a_cluster):
    df = make_dataframe(
        spark,
        "at timestamp",
        [(utc(1969, 12, 31, 23, 59, 59, 999_999),), (utc(2024, 3, 31, 23, 30),)],
    )
    assert collect_sorted_rows(
        df.select(utc_day("at"), utc_week("at"), utc_month("at"))
    ) == [
        (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)),
        (date(2024, 3, 31), date(2024, 3, 25), date(2024, 3, 1)),
    ]


def test_whole_seconds_are_floored(spark):
    intervals = [
        (START, START + timedelta(microseconds=micros))
        for micros in (-1_000_001, -1, 999_999, 1_000_000)
    ]
    seconds_df = make_dataframe(spark, "a timestamp, b timestamp", intervals).select(
        whole_seconds_between("a", "b")
    )
    assert collect_sorted_rows(seconds_df) == [(-2,), (-1,), (0,), (1,)]


def test_composite_ids_and_urls_preserve_id_precision(spark):
    ids_df = make_dataframe(
        spark,
        "effort long, activity long",
        [(3000000000000000001, 9000000001), (None, 9000000002)],
    )
    result_df = ids_df.select(
        composite_id(col("effort"), col("activity")),
        request_url("https://api.example.invalid/", EFFORT, col("effort")),
    )
    assert dict(collect_sorted_rows(result_df)) == {
        "30000000000000000019000000001": (
            "https://api.example.invalid/segment_efforts/3000000000000000001?include_all_efforts=true"
        ),
        "9000000002": None,
    }


def test_fingerprints_match_only_for_equal_sets(spark):
    sets = {1: "abc", 2: "cab", 3: "ab", 4: "abd"}
    members_df = make_dataframe(
        spark,
        "id int, item string",
        [(key, item) for key, items in sets.items() for item in items],
    )
    fingerprints = dict(members_df.groupBy("id").agg(set_fingerprint("item")).collect())
    assert fingerprints[1] == fingerprints[2]
    assert len(set(fingerprints.values())) == 3
