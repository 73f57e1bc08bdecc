"""Small test tables of edge-case rows, skewed towards one account, email, producer and partition.

All personal data, passwords and malformed payloads are synthetic.
"""

from __future__ import annotations

import hashlib
import json
import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterline.schemas import TABLE_SCHEMAS

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)

NAMES = [
    "Ana",
    "Anna",
    "ana",
    "Anaïs",
    "Anaïs",
    "Боря",
    "李",
    "🌿",
    "Ａ",
    "",
    " Bo ",
    'q"\\/\n\r\t ',
    None,
]
COUNTRIES = [
    "Veld",
    "Veld",
    "Veld",
    "VELD",
    " veld ",
    "Ávra",
    "ÁVRA",
    "ávra",
    "Nowhere",
    "🌿",
    "Ａ",
    "",
    None,
]
NATIONALITIES = ["QM", "QM", "QM", "qm", "QM ", "XA", "XB", "", None]
AGES = [-3, 0, 9, 10, 31, 33, 34, 38, 47, 110, 999, 2**31 - 1, None]
EDGE_CASE_EMAILS = [
    "",
    "nobody",
    "a@",
    "@b",
    "a@b@c",
    "UP@Mail.example",
    " pad@mail.example ",
    "é@ü.example",
    None,
]
EDGE_CASE_IDS = [
    "",
    " ",
    "not-a-uuid",
    "0" * 8 + "-0000-4000-8000-" + "A" * 12,
    "0" * 8 + "-0000-4000-8000-" + "a" * 12 + "\n",
]
VALID_DATES = [
    "1994-02-05T10:00:00.000Z",
    "1994-02-01T23:59:59+14:00",
    "1994-02-02",
    "2000-02-29T00:00:00Z",
]
BOUNDARY_DATES = ["2014-02-03x", "2014-02-02T23:59:59Z", "2020-12-31", "2020-12-01"]
EXTREME_DATES = ["2024-06-01", "2031-01-01", "1900-01-01", "0001-01-01", "1582-10-10"]
INVALID_DATES = [
    "2023-02-29",
    "2020-1-1",
    "2020-01-1 ",
    " 2020-01-01",
    "0000-00-00",
    "01/02/1990",
    "",
    "unknown",
    None,
]
DATES = VALID_DATES + BOUNDARY_DATES + EXTREME_DATES + INVALID_DATES

# Lines containing an invalid or unusual JSON envelope.
EDGE_CASE_LINES = [
    *(
        "",
        "  \t\r",
        "\x0b",
        "null",
        "503",
        '"text"',
        "[]",
        "{}",
        "<html>down</html>",
        '{"error": "busy"}',
    ),
    '{"results": null}',
    '{"results": []}',
    '{"results": "none"}',
    '{"results": {"email": "x@y"}}',
    '{"results": [null]}',
    '{"Results": [{"email": "x@y"}]}',
    '[{"results": [{"email": "x@y"}]}]',
    '{"results": [{"email": "x@y"}]} trailing',
    '{"results": [{"email": "x@y"}]}{"results": []}',
    '{"results": [{"email": "x@y"}]},{"_seal":1}]',
    '{"results": [{"email": "x@y"}],}',
    '{"results": [{"email": "x@y"}]',
    '{}],"sealed":[{"_seal":1},{"results": [{}]}',
    '{}],"sealed":[{"_seal":1},{"results": [{}]},{"_seal":1}]}',
    '{"results": [ull]}',
    '{"results": [{"dob": {"age": tru}, "email": "x@y"}]}',
    "{'results': [{'email': 'x@y'}]}",
    '{"results": [{"email": "x@y", "score": NaN}]}',
    '{"results": [{"email": "x\\qy"}]}',
    '{"results": [7, {"email": "x@y", "dob": {"age": 41.0}}, "{\\"email\\": \\"inner@y\\"}", [{"nat": "XA"}], true]}',
    ' {"_seal": "x", "results": [{"Email": "x", "login": "flat", "dob": [1], "location": {"street": 4, "city": 1}}]} ',
    '{"results": [{"a": {"b": {"c": {"d": {"e": {"f": {"g": 1.5, "h": [{"i": 1}], "j": {}}}}}}}, "": true, "x.y": 1}]}',
]


def sha256(text: str | None) -> str | None:
    return None if text is None else hashlib.sha256(text.encode()).hexdigest()


def make_message(
    offset: int,
    *lines: str | list,
    partition: int = 0,
    key: bytes | None = b"poller",
    seconds: float = 0,
) -> dict:
    """Build a message row. Each line is either raw text or a list of profiles to wrap in an envelope."""
    payload = "\n".join(
        line if isinstance(line, str) else json.dumps({"results": line})
        for line in lines
    )
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "user_profiles",
        "msg_key": key,
        "msg_value": payload.encode(),
        "msg_time": BASE_TIME + timedelta(seconds=seconds),
    }


def make_profile(
    account_id: str | None,
    email: str | None = None,
    country: str | None = None,
    age: int | None = None,
) -> dict:
    """Build a nested profile with only the fields that most tests need."""
    return {
        "login": {"uuid": account_id},
        "email": email,
        "location": {"country": country},
        "dob": {"age": age},
    }


def make_request(
    request_id: int, kind: str, account_id: str | None = None, email: str | None = None
) -> dict:
    return {
        "request_id": request_id,
        "kind": kind,
        "profile_id": account_id,
        "email": email,
        "received_at": BASE_TIME,
    }


def append_rows(data_dir: Path, table: str, rows: list[dict]) -> Path:
    """Add one Parquet file to a table's directory to simulate the arrival of a new batch."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    staging_path = table_dir / "_arriving"
    pq.write_table(pa.Table.from_pylist(rows, schema), staging_path)
    return staging_path.rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


class EdgeCaseTables:
    """Seeded test data generator with one method per table that returns its rows."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ids = [
            str(uuid.UUID(int=self.random.getrandbits(128))) for _ in range(150)
        ] + EDGE_CASE_IDS
        self.emails = [
            f"user{n}@mail{n % 9}.example" for n in range(120)
        ] + EDGE_CASE_EMAILS
        epoch_seconds = [
            1643673599,
            1643673600,
            1675209599,
            1675209600,
            1610000000,
            1650000000,
            1700000000,
            2**32 - 1,
        ]
        self.doc_ids = [
            f"{self.pick(epoch_seconds):08x}{n:016x}" for n in range(300)
        ] + ["", "6553F100", "zz53f100ab", "-553f100"]

    def all(self) -> dict[str, list[dict]]:
        return {table: getattr(self, table)() for table in TABLE_SCHEMAS}

    def crowded(self, values: list):
        """Sample with skew: return the first value a third of the time, otherwise choose uniformly."""
        return values[0] if self.random.random() < 1 / 3 else self.pick(values)

    def instant(self) -> datetime:
        """Return a timestamp likely to tie with others and to fall on or near a day, window or session boundary."""
        day = self.pick([0, 1, 2, 6, 7, 14, 15, 15, 15, 30])
        return BASE_TIME + timedelta(
            days=day,
            minutes=5 * self.random.randrange(-3, 14),
            microseconds=self.pick([0, 0, 0, 1, -1]),
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + [self.crowded(rows) for _ in range(len(rows) // 4)]
        return self.random.sample(rows, len(rows))

    def profile(self) -> dict:
        pick = self.pick
        profile = {
            "gender": pick(["female", "male", None]),
            "nat": pick(NATIONALITIES),
            "name": {
                "title": pick(["Ms", "Mr", None]),
                "first": pick(NAMES),
                "last": pick(NAMES),
            },
            "location": {
                "street": pick(
                    [{"number": pick([7, -1, None]), "name": pick(NAMES)}, None]
                ),
                "city": pick(["Kiholm", "Kiholm", "", None]),
                "state": pick(["Vale", None]),
                "country": pick(COUNTRIES),
                "postcode": pick(["AB1 2CD", "00417", "  ", None]),
                "coordinates": {
                    "latitude": pick(["1.5", "-90", "n/a", "4,2"]),
                    "longitude": pick(["180", "3.25", "181"]),
                },
            },
            "email": self.crowded(self.emails),
            "login": {
                "uuid": self.crowded([*self.ids, None, None]),
                "username": pick(EDGE_CASE_EMAILS),
                "password": "made-up",
            },
            "dob": {"date": pick(DATES), "age": pick(AGES)},
            "registered": {"date": pick(DATES), "age": pick(AGES)},
            "phone": pick(["555-0100", "", None]),
            "cell": pick(["555-0199", None]),
        }
        if profile["login"]["uuid"] == self.ids[0] and self.random.random() < 0.8:
            profile |= {
                "nat": "QM",
                "email": self.emails[0],
                "location": {"country": "Veld"},
            }
        if self.random.random() < 0.2:
            profile[pick(list(profile))] = None
        return profile

    def envelope(self, **json_kwargs) -> str:
        profiles = [self.profile() for _ in range(self.pick([1, 1, 1, 2, 5]))]
        for profile in profiles:
            if self.random.random() < 0.15:
                profile["dob"] = {
                    "age": self.pick(["42", 41.5, True, 2**31, [3], {"years": 3}, ""]),
                    "date": self.pick(DATES),
                }
            if profile["location"] and self.random.random() < 0.3:
                profile["location"]["postcode"] = 14368
        return json.dumps(
            {"results": profiles, "info": {"page": 1}},
            ensure_ascii=self.random.random() < 0.5,
            **json_kwargs,
        )

    def profile_messages(self) -> list[dict]:
        next_offsets = {0: 0, 1: 2**32, 7: 3}
        edge_cases = [
            None,
            b"",
            b"\n \r\n",
            b"\xff\xe2\x82 \xed\xa0\x80\xf0\x9f\x8c",
            b'{"results": [{"nat": "\xc3("}]}',
        ]
        edge_cases += [
            f"{line}\n{self.envelope()}".encode() for line in EDGE_CASE_LINES
        ]
        rows = []
        for i in range(160):
            lines = [
                (
                    self.pick(EDGE_CASE_LINES)
                    if self.random.random() < 0.15
                    else self.envelope()
                )
                for _ in range(self.pick([1, 2, 5]))
            ]
            payload = (
                edge_cases[i]
                if i < len(edge_cases)
                else self.pick(["\n", "\r\n"]).join(lines).encode()
            )
            if i >= len(edge_cases) and self.random.random() < 0.2:
                payload = self.crowded(rows[10:])["msg_value"]
            partition = self.crowded(list(next_offsets))
            next_offsets[partition] += self.pick([1, 1, 1, 1, 2, 5, 3 * 10**9])
            key = self.crowded(
                [b"main", b"side", b"", "pöller".encode(), b"\xfe", None]
            )
            rows.append(
                make_message(next_offsets[partition], partition=partition, key=key)
                | {"msg_value": payload, "msg_time": self.instant()}
            )
        return self.random.sample(rows, len(rows))

    def api_responses(self) -> list[dict]:
        last_fetched_at = dict.fromkeys(["main", "side", "", "pöller"], BASE_TIME)
        rows = []
        for response_id in self.random.sample(range(-50, 10_000), 200):
            producer = self.crowded(list(last_fetched_at))
            last_fetched_at[producer] += timedelta(
                seconds=self.pick([0, 0, 1, 1, 2, 2.5, 5, 9.999999, 10, 60])
            )
            body = self.pick(
                [self.envelope()] * 5
                + [
                    self.envelope(indent=2).replace("\n", "\r\n"),
                    self.pick([*EDGE_CASE_LINES, None]),
                ]
            )
            rows.append(
                {
                    "response_id": response_id,
                    "producer": producer,
                    "fetched_at": last_fetched_at[producer],
                    "http_status": self.pick([200, 500, None]),
                    "body": body,
                }
            )
        return self.with_repeats(rows)

    def profile_archive(self) -> list[dict]:
        return [
            {"archive_id": n**5, **self.profile()}
            for n in self.random.sample(range(-20, 900), 123)
        ]

    def user_profiles(self) -> list[dict]:
        pick = self.pick
        phones = [sha256(f"555-{n:04d}") for n in range(200)] + [
            "555-0100",
            sha256(self.emails[1]),
            "a" * 64 + "\n",
            None,
        ]
        return [
            {
                "id": account_id,
                "gender": pick(["female", "female", "female", "male", None]),
                "nationality": pick(NATIONALITIES),
                "title": pick(["Ms", "Mr", None]),
                "first": pick(NAMES),
                "last": pick(NAMES),
                "full_name": pick(NAMES),
                "username": pick(EDGE_CASE_EMAILS),
                "email": sha256(self.crowded(self.emails)),
                "phone": pick(phones),
                "full_address": pick(["stale", None]),
                "age": self.crowded([33, *AGES]),
                "inscription": pick(DATES),
                "birthday": self.crowded(DATES),
                "city": pick(["Kiholm", "Kiholm", "", None]),
                "country": self.crowded(COUNTRIES),
                "state": pick(["Vale", "Vale", None]),
            }
            for account_id in self.ids[:120] + EDGE_CASE_IDS
        ]

    def document(self) -> dict:
        pick = self.pick
        return {
            "email": self.crowded(self.emails),
            "nationality": pick(NATIONALITIES),
            "country": pick(COUNTRIES),
            "age": pick(AGES),
        }

    def user_collection(self) -> list[dict]:
        null_age_doc = {
            "doc_id": "ageless",
            "email": NAMES[-2],
            "nationality": "ZZ",
            "country": "Ageless",
            "age": None,
        }
        return [
            {"doc_id": doc_id, **self.document()} for doc_id in self.doc_ids[40:]
        ] + [null_age_doc]

    def collection_dump(self) -> list[dict]:
        lines = [
            json.dumps(
                {"_id": {"$oid": self.crowded(self.doc_ids[:80])}, **self.document()}
            )
            for _ in range(90)
        ]
        lines += [
            *EDGE_CASE_LINES,
            None,
            '{"_id": {"$oid": 5}, "age": 4}',
            '{"_id": "flat", "age": "4"}',
            '{"_id": {"$oid": "cut"',
        ]
        lines += [
            '{"_id": {"$oid": "new"}, "Email": "x@y", "country": 7, "age": 4.5}\r',
            '{"_id": {"$oid": null},\r"age": true}',
        ]
        return [{"line_id": line_id, "doc": line} for line_id, line in enumerate(lines)]

    def subject_requests(self) -> list[dict]:
        rows = []
        for request_id in range(90):
            kind = self.pick(
                ["access", "access", "access", "erasure", "objection", None]
            )
            choose = (
                self.crowded
                if kind == "access"
                else lambda values: self.pick(values[1:])
            )
            received_at = self.instant()
            days_to_close = self.pick(
                [-1, 0, 1, 1, 2.5, 7, 12.25, 30, 30.00001, 45, None]
            )
            rows.append(
                {
                    "request_id": request_id,
                    "kind": kind,
                    "profile_id": choose(self.ids + [None] * 60),
                    "email": choose(self.emails + [None] * 60),
                    "received_at": received_at,
                    "closed_at": (
                        None
                        if days_to_close is None
                        else received_at + timedelta(days=days_to_close)
                    ),
                }
            )
        return self.with_repeats(rows)

    def profile_corrections(self) -> list[dict]:
        choices = {
            "first": NAMES,
            "last": NAMES,
            "email": EDGE_CASE_EMAILS,
            "phone": ["555-0142", ""],
            "birthday": DATES,
        }
        choices |= {"city": NAMES, "state": NAMES, "country": COUNTRIES}
        rows = [
            {
                "correction_id": correction_id,
                "profile_id": self.crowded([*self.ids, None]),
                "submitted_at": self.instant(),
                **{
                    field: self.pick(values)
                    for field, values in choices.items()
                    if self.random.random() < 0.25
                },
            }
            for correction_id in range(120)
        ]
        return self.with_repeats(rows)

    def consent_events(self) -> list[dict]:
        rows = [
            {
                "consent_id": consent_id,
                "profile_id": self.crowded([*self.ids, None, None, "unknown"]),
                "purpose": self.pick(
                    ["analytics"] * 4 + ["Analytics", "marketing", None]
                ),
                "is_granted": self.pick([True, True, True, False, None]),
                "decided_at": self.instant(),
            }
            for consent_id in range(600)
        ]
        return self.with_repeats(rows)

    def reviewed_pairs(self) -> list[dict]:
        return [
            {
                "pair_id": pair_id,
                "left_id": self.crowded(self.ids),
                "right_id": self.crowded(self.ids),
                "same_person": self.pick([True, False, None]),
            }
            for pair_id in range(100)
        ]

    def map_countries(self) -> list[dict]:
        codes = {"Veld": "VB", "veld ": "VA", "Ávra": "AV", "Unpeopled": "UN"}
        return [
            {"spelling": spelling, "map_code": code} for spelling, code in codes.items()
        ]
