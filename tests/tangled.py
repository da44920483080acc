"""Generate a synthetic fuzz dataset with frequent edge cases and malformed records.

IDs, timestamps and values are sampled from small pools to produce ties, duplicates and collisions across
accounts. Responses contain keys that differ from those requested, and bodies are deliberately corrupted.
The data is skewed towards account 1, which has most rows and a backlog larger than one run's request budget.
"""

import json
from datetime import timedelta
from itertools import count
from random import Random

from tests.builders import START, detail_row, effort_row, history_row, ledger_row

LONG_ID = 9_000_000_000_000_000_000

NAMES = ["Hill", "hill", "Hill ", "", 'a "b"\n\\', "￮", "\U0001f6b4", None]
SPORTS = ["Run", "Run", "Ride", "run", "unknown", "all", None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-02-30T10:00:00Z",
    "2024-06-01",
    "2024-06-01T24:00:00Z",
    "2024-06-01T10:00:00Z\n",
]
INVALID_DATES = [None, "", "2023-02-29", "2024-6-1", " 2024-06-01"]
INVALID_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    "[[]]",
    "[7]",
    "<html>",
    '{"message":"Later"}',
]


class _FuzzDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def rarely(self, probability: float = 0.1) -> bool:
        return self.random.random() < probability

    def account(self) -> int:
        return (
            self.random.randrange(5, 40)
            if self.rarely(0.03)
            else self.pick([1, 1, 1, 1, 2, 2, 3, -4])
        )

    def activity_id(self) -> int:
        return self.random.randrange(-1, self.pick([15, 40, 400]))

    def effort_id(self) -> int:
        return self.pick([0, LONG_ID]) + self.random.randrange(self.pick([15, 40, 200]))

    def time(self):
        minutes = self.pick([0, 1, 15, 16, 1439, 1440, 1441, 1455, 4000])
        return START + timedelta(
            minutes=minutes, microseconds=self.pick([0, 0, 1, -1, 500_000])
        )

    def start(self) -> str | None:
        if self.rarely():
            return self.pick(
                [*INVALID_TIMESTAMPS, "1970-01-01T00:00:00Z", "1969-12-31T23:59:59Z"]
            )
        day = START - timedelta(days=self.random.randrange(self.pick([12, 60, 700])))
        return f"{day:%Y-%m-%d}T{self.pick(['00:00:00', '01:00:00', '23:30:00'])}{self.pick(['Z', '+05:30', '-08:00'])}"

    def measurements(self) -> dict:
        return {
            "start_date": self.start(),
            "distance": self.pick(
                [None, 0, -0.0, -5.0, 1000, 1000.0, 1200.5, 1500.25, 900_000.0]
            ),
            "moving_time": self.pick([None, 0, -1, 300, 400, 450, 600]),
            "elapsed_time": self.pick([None, 0, 1800, 3600, 3601, 90_000]),
            "sport_type": self.pick(SPORTS),
            "total_elevation_gain": self.pick([None, 0, 10.5, 20.0, 300.0]),
        }

    def record(self) -> tuple[str | None, int | None]:
        pr_date = (
            self.pick(INVALID_DATES)
            if self.rarely()
            else f"2024-06-{self.random.randrange(1, 10):02}"
        )
        return pr_date, self.pick([None, 0, -3, *range(50, 70)])

    def segment(self) -> tuple[str | None, float | None]:
        return self.pick(NAMES), self.pick([None, 0.0, -0.0, 500.0, 500.0, 750.5])

    def listing_body(self, page_no: int) -> list:
        def generate_activity():
            if self.rarely(0.05):
                return self.pick([None, {}, {"id": None, "name": "no id"}])
            activity_id = self.activity_id()
            field_generator = _FuzzDataGenerator(activity_id * 2 + self.rarely(0.3))
            fields = {
                "name": field_generator.pick(NAMES),
                **field_generator.measurements(),
                "commute": self.pick([True, False, None]),
            }
            fields = {
                name: value
                for name, value in fields.items()
                if value is not None or self.rarely(0.5)
            }
            extra_fields = {
                "average_heartrate": self.pick([None, 120, 130.5]),
                "a.b": self.pick([1, "x", [], {"c": 1}]),
            }
            return {"id": activity_id, **fields, **extra_fields}

        page = [
            generate_activity()
            for _ in range(
                self.pick([0, 3, 8, 8, 20, 199, 200, 200] if page_no < 3 else [0, 5])
            )
        ]
        return (
            [*page, self.pick([{"id": 1, "name": 5}, {"id": "1"}, {"id": 1.5}])]
            if self.rarely(0.08)
            else page
        )

    def activity_body(self, activity_id: int) -> dict:
        efforts = [
            {
                "id": self.effort_id(),
                "activity": {
                    "id": self.activity_id() if self.rarely(0.2) else activity_id
                },
            }
            for _ in range(self.pick([0, 0, 1, 2, 6]))
        ]
        if self.rarely():
            efforts.append(
                self.pick(
                    [
                        None,
                        {"id": 1},
                        {"id": None, "activity": {"id": activity_id}},
                        *efforts,
                    ]
                )
            )
        return {
            "id": activity_id,
            "segment_efforts": None if self.rarely(0.03) else efforts,
        }

    def effort_body(self, effort_id: int) -> dict:
        (name, distance), (pr_date, pr_time) = self.segment(), self.record()
        body = {
            "id": self.effort_id() if self.rarely(0.15) else effort_id,
            "name": name,
            "activity": {
                "id": self.activity_id(),
                "type": self.pick(SPORTS),
                "start_date": self.start(),
            },
            "segment": {
                "distance": distance,
                "elevation_high": 12,
                "elevation_low": -1.5,
            },
            "athlete_segment_stats": {
                "pr_date": pr_date,
                "pr_elapsed_time": pr_time and pr_time - 5,
            },
        }
        if self.rarely(0.2):
            body[self.pick(list(body))] = self.pick([None, None, True, []])
        return {
            **body,
            "elapsed_time": [60, 60, 75, 90, 0, None, 60.5, "60"][
                (effort_id + len(str(body))) % 8
            ],
        }

    def text_of(self, body: object) -> str | None:
        text = json.dumps(
            body, ensure_ascii=self.rarely(0.5), indent=self.pick([None, None, 1])
        )
        malformed = [
            text[:-1],
            f"{text} x",
            text * 2,
            f"{text},{text}",
            f"{text}]",
            text.replace('"', "'"),
        ]
        return (
            self.pick([*INVALID_BODIES, *malformed])
            if self.rarely(0.15)
            else self.pick([text, f"\n{text} "])
        )

    def responses(
        self, num_rows: int, key_col: str, generate_key, generate_body
    ) -> list[dict]:
        response_ids, rows = count(1), []
        for _ in range(num_rows):
            key = generate_key()
            status = self.pick([None, 404, 429, 429, 503]) if self.rarely(0.3) else 200
            rows.append(
                {
                    "response_id": next(response_ids),
                    "account_id": self.account(),
                    "run_id": self.random.randrange(4),
                    key_col: key,
                    "status": status,
                    "body": self.text_of(generate_body(key)),
                    "error": None if status else "timed out",
                    "fetched_at": self.time(),
                }
            )
        return self.with_copies(rows)

    def stored(self, rows: list[dict], *dedup_keys: str) -> list[dict]:
        timestamped_rows = [
            {**row, "ingested_at": self.time() - timedelta(days=self.pick([0, 1, 40]))}
            for row in rows
        ]
        return self.with_copies(
            list(
                {
                    tuple(map(row.get, dedup_keys)): row for row in timestamped_rows
                }.values()
            )
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def details_of_activity(self) -> list[dict]:
        account_id, activity_id, start_date = (
            self.account(),
            None if self.rarely() else self.activity_id(),
            self.start(),
        )
        route_generator = _FuzzDataGenerator(self.random.randrange(4))
        route = [
            route_generator.segment() for _ in range(route_generator.pick([3, 7, 12]))
        ] + [self.segment()] * self.pick([0, 1, 2])
        if self.rarely(0.3):
            activity_id, first_distance = self.random.randrange(
                500, 600
            ), self.random.randrange(40)
            route = [
                ("Path", float(distance))
                for distance in (first_distance, first_distance + 1)
            ]
        return [
            detail_row(
                (
                    self.effort_id()
                    if self.rarely(0.3)
                    else self.random.randrange(1_000, 9_000)
                ),
                activity_id,
                account_id=account_id,
                segment_name=name,
                segement_distance=distance,
                activity_type=self.pick(SPORTS),
                segment_elevation_high=self.pick([None, 10.0, 55.5]),
                segment_elevation_low=self.pick([None, -2.0, 9.0]),
                activity_max_speed=self.pick([None, 0.0, 10.0, 14.0]),
                activity_avg_speed=self.pick([None, 9.0]),
                activity_start_date=start_date,
                **dict(zip(["segment_pr_date", "segment_pr_time"], self.record())),
            )
            for name, distance in route
        ]


def generate_fuzz_tables(seed: int) -> dict[str, list[dict]]:
    generator = _FuzzDataGenerator(seed)
    ledger = [
        ledger_row(generator.activity_id(), account_id=generator.account())
        for _ in range(250)
    ]
    history = [
        history_row(
            generator.activity_id(),
            account_id=generator.account(),
            activity_name=generator.pick(NAMES),
            **generator.measurements(),
        )
        for _ in range(500)
    ]
    efforts = [
        effort_row(
            None if generator.rarely(0.4) else generator.effort_id(),
            generator.activity_id(),
            account_id=generator.account(),
        )
        for _ in range(200)
    ]
    ledger += [ledger_row(activity_id) for activity_id in range(40, 400, 4)]
    efforts += [effort_row(effort_id, 7) for effort_id in range(-1_100, 0)]
    details = [row for _ in range(120) for row in generator.details_of_activity()]
    return {
        "listing_responses": generator.responses(
            90,
            "page_no",
            lambda: generator.pick([1, 1, 1, 2, 2, 3, 0]),
            generator.listing_body,
        ),
        "activity_responses": generator.responses(
            700, "request_key", generator.activity_id, generator.activity_body
        ),
        "effort_responses": generator.responses(
            900, "request_key", generator.effort_id, generator.effort_body
        ),
        "activity_ledger": generator.stored(ledger, "activity_id", "ingested_at"),
        "activities": generator.stored(history, "activity_ids", "ingested_at"),
        "segment_efforts": generator.stored(
            efforts, "account_id", "segment_id", "activity_id", "ingested_at"
        ),
        "segment_details": generator.stored(details, "returned_segment", "ingested_at"),
    }
