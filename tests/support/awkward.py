"""Generate random tables from small pools of edge-case values to force collisions and ties.

All ids, texts and deliberately corrupted lines here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from highstreet.sources.schemas import COMPLIMENT_COLUMNS, DATASETS, VOTE_COLUMNS
from tests.support.building import make_feed_line

BUSINESS_IDS = [f"b{i}" for i in range(60)] + ["", "B1", "b1 ", "é", "\uffff", "😀"]
USER_IDS = [f"u{i}" for i in range(70)] + ["", "None", "U1", " u1", "\uffff", "😀"]
NAMES = [
    *("Plain", "A, B", 'Say "hi"', "back\\slash", "ends\\"),
    *('\\"', "two\nlines", " pad ", "", "ü"),
]
CATEGORIES = [
    "Cafés",
    "CAFÉS",
    "Cafe\u0301s",
    "Pizza",
    " Pizza",
    "Books",
    "Pets",
    "a,b",
    "",
]
DAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
    "monday",
]
HOURS_RANGES = [
    *(
        "9:0-17:0",
        "17:0-2:0",
        "0:0-0:0",
        "09:05-9:06",
        "2:30-2:30",
        "23:59-0:0",
        "1:0-3:0-5:0",
    ),
    *(
        "closed",
        "9:0",
        "10:0-24:0",
        "8:60-17:0",
        "9:0 - 17:0",
        "9:0-17:0\n",
        "٩:0-17:0",
        "",
        None,
    ),
]
ATTRIBUTE_VALUES = [
    *(
        "True",
        "False",
        "'False'",
        "u'False'",
        "u''False''",
        "''False''",
        " False",
        "false",
        "None",
    ),
    *(
        "u'free'",
        "'free'",
        "u'",
        "'",
        "",
        None,
        "{}",
        "{'a': True, 'B': True}",
        "{'a': False}",
    ),
    *(
        "{u'a': True, 'b': None}",
        "{'a': 1, 'b': 10, 'c': 'True'}",
        "{'a': {'b': True}, 'c':True}",
    ),
    *(
        "{'a': True, 'b': True, 'a': False}",
        '{"it\'s": True}',
        "{'it\\'s': True}",
        "{'a': Tru}",
    ),
    *("{'a': True", "{1: True}", "{'a', 'b'}", "{'a': True}, {'b': True}"),
]
# Coordinates on an ordinary street, on both sides of the date line, and near a pole.
CLUSTER_CENTRES = [
    (48.0, 11.0),
    (48.0, 11.0),
    (-17.0, 179.999),
    (-17.0, -179.999),
    (89.999, 0.0),
]
# Timestamps near both New York DST transitions, a year boundary, and the Unix epoch.
BASE_TIMESTAMPS = [
    "2021-03-14 02:30",
    "2021-11-07 01:30",
    "2022-12-31 23:30",
    "1969-12-31 23:59",
]
# Durations of the session, burst, follow-up and visit windows.
TIME_OFFSETS = [
    timedelta(minutes=30),
    timedelta(days=2),
    timedelta(days=7),
    timedelta(days=30),
]
MALFORMED_TIMESTAMPS = [
    *("unknown", "2019-02-30 10:00:00", "2023-3-7 9:05:00"),
    *("2021-03-14", "", "2021-03-14T02:30:00"),
]
ELITE_YEARS = [*[""] * 20, "2019,20,20,2021", "2018,2020,2021", " 2022,2022,", "x"]
TEXTS = ["The soup was good.", "The staff was not good!", "", "a\nb", "寿司"]
_RECORD = '{"business_id":"b1","user_id":"u1","name":"x"}'
# A valid record followed by text, a brace, a truncated record, a full record, or a second value.
TRAILING_CONTENT_LINES = [
    _RECORD + suffix for suffix in (" garbage", "}", _RECORD[:18], _RECORD, ", 1")
]
TYPE_MISMATCH_VALUES = [
    None,
    "yes",
    "",
    True,
    7,
    4.0,
    2.5,
    2**31,
    -(2**31),
    [1, 2],
    {"a": 1},
    {"a": None},
]


class _RecordGenerator(random.Random):
    def hot(self, values: list) -> object:
        """Simulate a hot key: pick the first value a third of the time, otherwise any at random."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def some(self, values: list, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))

    def time(self) -> datetime:
        offset = self.choice(TIME_OFFSETS) * self.randint(-1, 2)
        jitter = timedelta(seconds=self.choice([0, 0, 0, 1, -1]))
        return datetime.fromisoformat(self.choice(BASE_TIMESTAMPS)) + offset + jitter

    def time_text(self) -> str:
        return (
            self.choice(MALFORMED_TIMESTAMPS)
            if self.random() < 0.15
            else str(self.time())
        )

    def business(self) -> dict:
        latitude, longitude = (
            degrees + self.randint(-4, 4) / 1024
            for degrees in self.choice(CLUSTER_CENTRES)
        )
        if self.random() < 0.05:
            latitude, longitude = self.choice([(0.0, 0.0), (0.0, 1.0), (120.0, 45.0)])
        return {
            "business_id": (
                self.choice(BUSINESS_IDS) if self.random() < 0.95 else BUSINESS_IDS[0]
            ),
            **{name: self.choice(NAMES) for name in ("name", "address", "postal_code")},
            "city": self.choice(["Ash", " ash ", "ASH\t", "Élm", "élm", "", None]),
            "state": self.choice(["AA", "BB", None]),
            "latitude": latitude,
            "longitude": longitude,
            "stars": self.choice([1.0, 3.5, 4.0]),
            "review_count": self.choice([0, 3, 2**31 - 1]),
            "is_open": self.choice([1, 1, 1, 0, 2]),
            "attributes": {
                key: self.choice(ATTRIBUTE_VALUES)
                for key in self.some(["WiFi", "wifi", "Parking", "Mood", ""], 5)
            },
            "categories": ", ".join(self.some(CATEGORIES, 4)),
            "hours": {
                day: self.choice(HOURS_RANGES[:7] * 3 + HOURS_RANGES)
                for day in self.some(DAYS, 12)
            },
        }

    def user(self) -> dict:
        count_columns = ("review_count", "fans", *VOTE_COLUMNS, *COMPLIMENT_COLUMNS)
        friends = [self.hot(USER_IDS) for _ in range(self.randint(0, 4))]
        friends += self.some([*USER_IDS[:12], "stranger"], 6)
        return {
            "user_id": self.hot(USER_IDS),
            "name": self.choice(NAMES),
            "member_since": self.time_text(),
            "friends": self.choice([", ", ", ", ", ", ",", ",  "]).join(friends),
            "elite": self.choice(ELITE_YEARS),
            "average_stars": self.choice([1.0, 4.25]),
            **{name: self.choice([0, 1, 5, -1, 2**31 - 1]) for name in count_columns},
        }

    def tip(self) -> dict:
        return {
            "user_id": self.hot([*USER_IDS, "stranger"]),
            "business_id": self.hot([*BUSINESS_IDS, "unlisted"]),
            "text": self.choice(TEXTS),
            "date": self.time() + timedelta(microseconds=self.choice([0] * 9 + [1])),
            "compliment_count": self.choice([0, 2]),
        }

    def review(self) -> dict:
        common_fields = self.tip()
        del common_fields["compliment_count"]
        return {
            "review_id": f"r{self.randint(0, 400)}",
            "stars": float(self.randint(0, 5)),
            **{name: self.choice([0, 0, 1, -1]) for name in VOTE_COLUMNS},
            **common_fields,
        }

    def checkin(self) -> dict:
        separators = [", ", ", ", ",", ",\t\v ", ",\u00a0", " ,"]
        extra_count = self.randint(0, 8)
        timestamps = "".join(
            self.choice(separators) + self.time_text() for _ in range(extra_count)
        )
        return {
            "business_id": self.hot([*BUSINESS_IDS, "unlisted"]),
            "date": self.choice(["", "", " "]) + self.time_text() + timestamps,
        }

    def rows(self, dataset: str, count: int) -> list[dict]:
        """Generate rows with random nulls, plus some duplicates and one all-null row."""
        rows = [getattr(self, dataset)() for _ in range(count)]
        rows = [
            {key: value for key, value in row.items() if self.random() > 0.04}
            for row in rows
        ]
        return [*rows, {}, *self.choices(rows, k=count // 10)]

    def line(self, dataset: str) -> str:
        record = getattr(self, dataset)()
        if isinstance(record.get("date"), datetime):
            record["date"] = self.time_text()
        for name in self.some([*record, "extra", "Name", "Text"], 1):
            record[name] = self.choice(TYPE_MISMATCH_VALUES)
        if self.random() < 0.1:
            del record[self.choice(list(record))]
        fields = dict(self.sample(list(record.items()), len(record)))
        line = json.dumps(
            fields, ensure_ascii=self.random() < 0.5, separators=(",", ":")
        )
        malformed = [
            "",
            " \t",
            "export stopped",
            "7",
            "null",
            line[: self.randrange(1, len(line))],
        ]
        return (
            self.choice(malformed)
            if self.random() < 0.15
            else self.choice([line, f" {line} "])
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = _RecordGenerator(seed)
    sizes = {"business": 110, "user": 130, "review": 600, "checkin": 110, "tip": 200}
    tables = {
        dataset.table: rng.rows(dataset.name, sizes[dataset.name])
        for dataset in DATASETS
    }
    lines = [(name, rng.line(name)) for name in rng.choices(list(sizes), k=700)]
    lines += [*rng.choices(lines, k=30), ("photo", '{"business_id":"b1"}'), ("Tip", "")]
    lines += [(name, line) for name in sizes for line in TRAILING_CONTENT_LINES]
    tables["feed_lines"] = [
        make_feed_line(line_id, dataset, line, day=rng.randint(2, 6))
        for line_id, (dataset, line) in enumerate(lines)
    ]
    return tables
