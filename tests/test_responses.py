"""Tests for response parsing, flattening and pagination. The malformed bodies are synthetic."""

import json
from random import Random

import pytest

from lapledger.schemas import ACTIVITY, EFFORT, LISTING, listing_endpoint
from lapledger.sources import files, flatten
from lapledger.sources.paging import read_paged
from lapledger.sources.responses import classify_responses, latest_answers, usable
from lapledger.sources.tables import Table
from tests.builders import (
    activity_response,
    activity_body,
    at,
    make_dataframe,
    listing,
    response,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

BODIES_BY_REASON = {
    LISTING: {
        None: [
            "[]",
            ' [{"id":1}]\n',
            "[null,{}]",
            '[{"id":1,"distance":5,"new":{"a":[1]}}]',
        ],
        "malformed": [
            "[",
            '[{"id":1}',
            '[{"id":1},]',
            '[{"id":1}]]',
            "[][]",
            "[],[]",
            '[]],"x":[',
            '[],[]],"x":[[]',
        ],
        "wrong_shape": [
            '{"id":1}',
            "null",
            "[7]",
            '[{"id":"1"}]',
            '[{"id":1,"name":5}]',
            '[{"moving_time":1.5}]',
        ],
    },
    ACTIVITY: {
        None: [
            '{"segment_efforts":[]}',
            '{"segment_efforts":[{"id":1,"activity":{"id":2}}]}',
        ],
        "wrong_shape": [
            '{"message":"Rate limit exceeded"}',
            '{"segment_efforts":null}',
            '{"segment_efforts":{}}',
            '{"segment_efforts":[null]}',
            '{"segment_efforts":[{"id":1,"activity":{"id":2}},{"id":3}]}',
            '[{"segment_efforts":[]}]',
        ],
    },
    EFFORT: {
        None: [
            '{"id":1}',
            '{"id":1,"name":"","activity":null}',
            '{"id":1,"name":"5","activity":{"name":"[draft]","type":"true"}}',
            '{"id":1,"corrupt":"x","closed":false}',
        ],
        "empty": [None, ""],
        "malformed": [
            " ",
            '{"id":1} x',
            '{"id":1}]}',
            '{"id":1}],"x":[1',
            '{"id":2}],"closed":true}<html>',
            '{"id":1},{"id":2}]}',
            '1],"values":[{"id":1}',
            "{'id':1}",
            '{"id":01}',
            '{"id":1,"x":NaN}',
            '{"id":1,"x":"\t"}',
        ],
        "wrong_shape": [
            "{}",
            "7",
            '"{\\"id\\":1}"',
            '{"id":99999999999999999999}',
            '{"id":1,"activity":{"type":[]}}',
        ],
    },
}


@pytest.mark.parametrize(
    "endpoint", BODIES_BY_REASON, ids=lambda endpoint: endpoint.name
)
def test_accepts_only_well_formed_bodies_matching_schema(spark, endpoint):
    cases = [
        (body, reason)
        for reason, bodies in BODIES_BY_REASON[endpoint].items()
        for body in bodies
    ]
    rows = [response(body, response_id=index) for index, (body, _) in enumerate(cases)]
    actual = collect_sorted_rows(
        classify_responses(
            make_dataframe(spark, endpoint.response_schema, rows), endpoint
        ),
        "response_id",
        "reason",
    )
    assert [(cases[index][0], reason) for index, reason in actual] == cases


def test_malformed_classification_matches_strict_json_parser(spark):
    def is_valid_json(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    rng = Random(0)
    valid_body = json.dumps(
        {
            "id": 10,
            "name": 'é "x" \\',
            "activity": {"id": -2, "laps": [1.5e30, True, None, {}, []]},
        }
    )
    bodies = []
    for _ in range(3_000):
        start = rng.randrange(len(valid_body) + 1)
        replacement = "".join(
            rng.choices('{}[]",:\\ \n\x0001e.-/u', k=rng.randrange(3))
        )
        bodies.append(
            valid_body[:start]
            + replacement
            + valid_body[start + rng.choice([0, 1, 2, 9, 999]) :]
            or " "
        )
    responses_df = make_dataframe(
        spark,
        EFFORT.response_schema,
        [response(body, response_id=index) for index, body in enumerate(bodies)],
    )
    reasons = collect_sorted_rows(
        classify_responses(responses_df, EFFORT), "response_id", "reason"
    )
    assert [
        bodies[index]
        for index, reason in reasons
        if (reason == "malformed") == is_valid_json(bodies[index])
    ] == []


def test_http_status_takes_precedence_over_body(spark):
    rows = [response({"id": 1}, status=status) for status in (None, 200, 429, 503)]
    actual = collect_sorted_rows(
        classify_responses(make_dataframe(spark, EFFORT.response_schema, rows), EFFORT),
        "status",
        "reason",
    )
    assert actual == [
        (None, "no_answer"),
        (200, None),
        (429, "rate_limited"),
        (503, "http_error"),
    ]


def test_type_mismatch_in_extra_field_does_not_invalidate_page(spark):
    responses_df = make_dataframe(
        spark,
        LISTING.response_schema,
        [listing([{"id": 1, "commute": {"kind": "work"}}])],
    )
    assert usable(responses_df, listing_endpoint("commute")).count() == 1


def test_selects_latest_valid_response_by_fetch_time_then_response_id(spark):
    rows = [
        activity_response(1, [11], fetched_at=at(5), response_id=1),
        activity_response(1, [12], fetched_at=at(5), response_id=2),
        activity_response(1, [13], fetched_at=at(0), response_id=3),
        activity_response(1, [14], fetched_at=at(9), response_id=4, status=503),
    ]
    latest_df = latest_answers(
        make_dataframe(spark, ACTIVITY.response_schema, rows), ACTIVITY
    )
    assert collect_sorted_rows(flatten.effort_rows(latest_df), "segment_id") == [(12,)]


def test_adds_placeholder_when_response_references_only_other_activities(spark):
    responses_df = make_dataframe(
        spark,
        ACTIVITY.response_schema,
        [response(activity_body(2, [21]), request_key=1)],
    )
    assert collect_sorted_rows(
        flatten.effort_rows(usable(responses_df, ACTIVITY)), "segment_id", "activity_id"
    ) == [(None, 1), (21, 2)]


def test_effort_flattens_to_thirteen_columns(spark):
    body = {
        "id": 3000000000000000001,
        "name": " Quarry\nClimb ",
        "activity": {
            "id": 9,
            "name": "Ride",
            "type": "Bike",
            "max_speed": 14.2,
            "average_speed": 5,
            "start_date": "x",
        },
        "segment": {"elevation_high": 211.4, "elevation_low": -1, "distance": 1830.5},
        "athlete_segment_stats": {"pr_date": "2023-05-01", "pr_elapsed_time": 402},
    }
    details_df = flatten.detail_rows(
        usable(make_dataframe(spark, EFFORT.response_schema, [response(body)]), EFFORT)
    )
    assert collect_sorted_rows(details_df, *flatten.DETAIL_PATHS) == [
        (
            body["id"],
            body["name"],
            9,
            "Ride",
            "Bike",
            211.4,
            -1.0,
            1830.5,
            14.2,
            5.0,
            "x",
            "2023-05-01",
            402,
        )
    ]


def test_pagination_stops_at_first_partial_or_missing_page(spark):
    pages = [
        *(listing([1, 2], 1), listing([None, 3], 2), listing([4], 3), listing([5], 4)),
        *(
            listing([6, 7], 1, run_id=2),
            listing([8], 2, run_id=2, status=500),
            listing([9], 3, run_id=2),
        ),
        listing([10], 2, run_id=3),
    ]
    listings_df = usable(make_dataframe(spark, LISTING.response_schema, pages), LISTING)
    actual = collect_sorted_rows(
        read_paged(listings_df, page_size=2), "activity_id", "complete"
    )
    assert actual == [
        (1, True),
        (2, True),
        (3, True),
        (4, True),
        (6, False),
        (7, False),
    ]
    first_page_rows = collect_sorted_rows(
        read_paged(listings_df, page_size=2, max_pages=1), "activity_id", "complete"
    )
    assert first_page_rows == [(1, False), (2, False), (6, False), (7, False)]


def test_response_files_round_trip(spark, like_a_cluster, tangled_dir, tmp_path):
    responses_df = spark.read.parquet(f"{tangled_dir}/effort_responses.parquet")
    files.write_response_files(responses_df, str(tmp_path / "files"))
    assert_same_rows(
        files.read_response_files(spark, str(tmp_path / "files"), EFFORT), responses_df
    )


def test_load_listings_quarantines_invalid_responses_and_corrupt_records(
    spark, tmp_path
):
    input_dir = tmp_path / "files"
    files.write_response_files(
        make_dataframe(
            spark, LISTING.response_schema, [listing([1]), response("<html>")]
        ),
        str(input_dir),
    )
    (input_dir / "cut.json").write_text(
        '{"response_id": 1, "bo\n{"response_id": 2, "bo\n'
    )
    target = Table(spark, str(tmp_path / "flat"))
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    files.load_listings(spark, str(input_dir), target, quarantine)
    assert collect_sorted_rows(target.read(), "activity_ids") == [(1,)]
    assert collect_sorted_rows(quarantine.read(), "error", "body") == [
        (None, "<html>"),
        ("damaged line", '{"response_id": 1, "bo'),
        ("damaged line", '{"response_id": 2, "bo'),
    ]
