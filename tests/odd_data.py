"""Generators for small edge-case tables: ties, duplicates, nulls, unusual text and timestamps on period boundaries.

All data is synthetic, including the deliberately corrupted payloads and lines.
"""

import json
import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickloom.schemas import TICK_FILE_SCHEMA, VISA_APPLICATION_SCHEMA
from tickloom.sources.tables import TABLES

MIDNIGHT = datetime(2024, 2, 28, tzinfo=UTC)

# Includes a hot symbol, two symbols whose keys collide, and edge cases for file names and delimited text.
PLAIN_SYMBOLS = ["X:HOT"] * 6 + [
    "Y:HOT",
    "Z:HOT",
    "X:AB",
    "XA:B",
    "ACME",
    "ACME",
    "X:D'AR",
    "007",
    "x:hot",
]
SYMBOLS = [
    *PLAIN_SYMBOLS,
    " V W:A/B%2=C ",
    'Q:"A,B"\\',
    "T:A\tB\r\nC",
    "A:B:C",
    ":HOT",
    ":",
    "",
    "L:" + "ONG" * 100,
]

TITLES = ["Engineer"] * 5 + [
    "ENGINEER ",
    "Data\u00a0 Analyst",
    "data analyst",
    'Chef "de"\tRang\n',
    "Küchen",
]
TITLES += ["", " ", None]

TEXTS = [
    " red  Red red, red ",
    None,
    "",
    " \n",
    "\ufeffa\u00a0b\x85c\x1fd\r\ne\u200bf",
    "(a,1) (a,1)",
    "é e\u0301",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_ABSENT = object()


def write_tables(base_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Append the given rows to each landed table under `base_dir`, as one new Parquet file per table."""
    for name, rows in tables.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[data_type])
                for column, data_type in TABLES[name].items()
            ]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        (base_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, base_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )
    return str(base_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every landed table, keyed by table name."""
    rng = random.Random(seed)
    ticker_keys = [
        "XHOT",
        "XHOT",
        "XAB",
        "XD'AR",
        "007",
        "NODATA",
        'Q"A,B"\\',
        "TA\tB\r\nC",
        "",
    ]
    first_half_request = ("ACME", date(2020, 1, 1), date(2020, 6, 30))
    return {
        "trade_frames": _random_frames(rng),
        "tick_topic": _random_topic_records(
            rng, [_random_tick_message(rng) for _ in range(500)]
        ),
        "ticks": _with_duplicates(rng, [_random_tick(rng) for _ in range(2500)]),
        "tick_csv_lines": _random_tick_lines(rng),
        "bar_tsv_lines": _random_bar_lines(rng),
        "stock_px": _with_duplicates(rng, _random_served_bars(rng)),
        "tickers": [(key,) for key in ticker_keys],
        "visa_responses": _random_responses(rng),
        "visa_topic": _random_topic_records(
            rng, [_random_visa_record(rng) for _ in range(300)]
        ),
        "visa_applications": _with_duplicates(
            rng, [_random_application(rng, record_id) for record_id in range(900)]
        ),
        "visa_requests": [
            first_half_request,
            first_half_request,
            ("ACME", date(2020, 6, 30), date(2021, 1, 1)),
        ],
        "documents": list(enumerate(TEXTS)),
        "events": [(2**63 - 1,), (2**63 - 1,), (-5,)],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a whole-second timestamp near a day, hour or minute boundary."""
    boundary = MIDNIGHT + timedelta(hours=rng.choice([0, 1, 1.25, 15, 24, 24, 72]))
    return boundary + timedelta(
        seconds=rng.choice([rng.randint(-200, 200), 30 * rng.randint(-4, 4)])
    )


def _random_subsecond_timestamp(rng: random.Random) -> datetime:
    return _random_timestamp(rng) + timedelta(
        microseconds=rng.choice([0, 0, 1, 500, 999_999])
    )


def _random_price(rng: random.Random) -> float:
    return rng.choice(
        [10.0, 10.0, 10.0, 10.5, 9.5, 10.25, 12.5, 7.5, 100.0, 1e-7, 0.0, -1.0]
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _corrupt_fields(rng: random.Random, fields: dict) -> dict:
    """Return a copy of `fields` with values occasionally nulled, dropped or replaced with another type."""
    corruptions = [
        None,
        _ABSENT,
        "n/a",
        "12",
        "",
        True,
        1.5,
        [],
        [1],
        ["a", None],
        {"k": 1},
    ]
    corrupted_fields = {
        key: rng.choice(corruptions) if rng.random() < 0.04 else value
        for key, value in fields.items()
    }
    return {
        key: value for key, value in corrupted_fields.items() if value is not _ABSENT
    }


def _corrupt_json(rng: random.Random, text: str) -> str:
    """Occasionally truncate `text`, append trailing data, or replace it with something other than a JSON object."""
    corruptions = [
        text[: len(text) // 2],
        text[:-1],
        text + " x",
        text + text,
        f"[{text}]",
        "",
        "17",
        "null",
        "link down",
    ]
    return rng.choice(corruptions) if rng.random() < 0.1 else text


def _random_trade(rng: random.Random) -> dict:
    millis = int(_random_timestamp(rng).timestamp()) * 1000 + rng.choice([0, 1, 999])
    return {
        "s": rng.choice(SYMBOLS),
        "p": _random_price(rng),
        "t": rng.choice(
            [millis] * 40
            + [millis * 1000, millis * 1_000_000, -1, 0, 253_402_300_799_999]
        ),
        "v": rng.choice([2, 2.0, 0, 8e-05, -1]),
        "c": rng.choice([None, [], ["1"], ["1", "12"], ['a"b']]),
    }


def _random_frames(rng: random.Random) -> list[tuple]:
    def random_frame() -> dict:
        trades = [
            _corrupt_fields(rng, _random_trade(rng))
            for _ in range(rng.choice([0, 1, 3, 12]))
        ]
        invalid_entries = rng.choice([[]] * 10 + [[None], [17, "text", []]])
        return _corrupt_fields(
            rng,
            {
                "data": invalid_entries + trades,
                "type": rng.choice(["trade"] * 6 + ["ping", "error"]),
            },
        )

    return [
        (
            2**62 + 3 * i,
            _random_subsecond_timestamp(rng),
            _corrupt_json(rng, json.dumps(random_frame())),
        )
        for i in range(150)
    ]


def _random_tick_message(rng: random.Random) -> dict:
    field_names = ("symbol", "last_px", "timestamp", "volume", "condition")
    message = dict(zip(field_names, _random_trade(rng).values(), strict=True))
    return _corrupt_fields(
        rng,
        {
            **message,
            "condition": message["condition"] or "",
            "message_type": "trade",
            "note": [1],
        },
    )


def _random_topic_records(rng: random.Random, messages: list[dict]) -> list[tuple]:
    offsets = {0: 0, 1: 2**32, 5: 2**18 - 20}
    records = []
    for message in messages + messages[:30]:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 20 + [2, 7, 2**19])
        text = _corrupt_json(rng, rng.choice([json.dumps, repr])(message))
        payload = rng.choice(
            [text.encode()] * 40
            + [None, b"", b"\xff\xfe", text.encode().replace(b"E", b"\xe9")]
        )
        records.append(
            (partition, offsets[partition], _random_subsecond_timestamp(rng), payload)
        )
    return _with_duplicates(rng, records)


def _random_tick(rng: random.Random) -> tuple:
    traded_at = _random_timestamp(rng)
    conditions = [None, "", "[]", "[ ]", '["1"]', '["1","12"]', '["12", "12"]']
    conditions += ["['1']", '["1"', "[1]", '["1",null]', '"1"', '["1"] x']
    return (
        rng.choice(SYMBOLS),
        None if rng.random() < 0.05 else _random_price(rng),
        traded_at,
        rng.choice(
            [
                1.0,
                1.0,
                2.5,
                0.25,
                2.5e-6,
                1e-9,
                0.0,
                -3.0,
                None,
                float(rng.randint(1, 900)),
            ]
        ),
        rng.choice(conditions),
        rng.choice(["trade", "trade", None]),
        traded_at
        + timedelta(seconds=rng.choice([0, 0, 0, 1, -2, 60, 61, 119, 120, 86_400])),
        rng.choice([1, 2, 3, -4, 2**62]),
    )


def _number_lines(lines_by_file: Mapping[tuple[str, str], list[str]]) -> list[tuple]:
    return [
        (*file_key, line_no, line)
        for file_key, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _random_line(rng: random.Random, fields: list, separator: str) -> str:
    corruptions = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        " 1",
        "1d",
        "1.5E-3",
        "2024-02-30 10:00",
        "2024-02-28 24:00:00",
    ]
    line = separator.join(
        rng.choice(corruptions) if rng.random() < 0.02 else str(field)
        for field in fields
    )
    return rng.choice([line] * 25 + [line[: len(line) // 2], line + separator, ""])


def _random_tick_lines(rng: random.Random) -> list[tuple]:
    lines_by_file = {}
    for offset in range(600):
        symbol = rng.choice(PLAIN_SYMBOLS)
        traded_at = _random_timestamp(rng)
        timestamp_str = f"{traded_at:%Y-%m-%d %H:%M:%S}"
        conditions = rng.choice(["", [], ["1"], ["1", "8", "12"]])
        file_key = (
            rng.choice(["east", "west"]),
            f"{symbol.replace(':', '')}_{traded_at:%Y%m%d}.csv",
        )
        fields = [
            symbol,
            _random_price(rng),
            timestamp_str,
            rng.choice([1.0, 8e-05]),
            conditions,
            "trade",
            timestamp_str,
            offset,
        ]
        lines_by_file.setdefault(file_key, [",".join(TICK_FILE_SCHEMA)]).append(
            _random_line(rng, fields, ",")
        )
    return _number_lines(lines_by_file)


def _random_bar(rng: random.Random, minute: datetime, symbol: str) -> tuple:
    close = rng.choice([10.0, 10.0, 10.02, 10.05, 10.1, 9.95, 9.5, 0.0])
    return (
        minute,
        symbol,
        rng.choice([0.0, 1.0, 2.0]),
        10.0,
        rng.choice([10.5, 10.5, 11.0, 9.0]),
        9.25,
        close,
    )


def _random_served_bars(rng: random.Random) -> list[tuple]:
    dense_bars = [
        _random_bar(rng, MIDNIGHT + timedelta(days=day, minutes=minute), symbol)
        for symbol in ("X:HOT", "X:HOT", "X:AB", "ACME", "")
        for day in (-6, -2, -1, 0)
        for minute in range(-30, 2 if day == 0 else 30)
        if rng.random() < 0.9
    ]
    sparse_bars = [
        _random_bar(rng, MIDNIGHT - timedelta(days=day), "007") for day in range(1, 30)
    ]
    flat_bars = [
        (MIDNIGHT - timedelta(minutes=minute), "X:D'AR", 0.0, 5.0, 5.0, 5.0, 5.0)
        for minute in range(1400, 1480)
    ]
    return [
        *dense_bars,
        *sparse_bars,
        *flat_bars,
        (MIDNIGHT, "ALONE", 1.0, 2.0, 2.0, 2.0, 2.0),
    ]


def _random_bar_lines(rng: random.Random) -> list[tuple]:
    lines_by_file = {}
    for _ in range(500):
        minute, symbol, *numeric_fields = _random_bar(
            rng, _random_timestamp(rng), rng.choice(PLAIN_SYMBOLS)
        )
        file_key = (
            f"{symbol.replace(':', '')}_{minute:%Y%m%d}",
            rng.choice(["a.csv", "a.csv", "b.csv", "c.csv.tmp"]),
        )
        lines_by_file.setdefault(file_key, []).append(
            _random_line(
                rng, [f"{minute:%Y-%m-%d %H:%M}", symbol, *numeric_fields], "\t"
            )
        )
    return _number_lines(lines_by_file)


def _random_visa_record(rng: random.Random) -> dict:
    dates = ["2020-01-01", "2020-06-30", "2021-01-01", "2021-01-02"]
    dates += ["2020-02-30", "03/14/2020", "2020-1-2", "2020-03-01 "]
    wages = [100, 200.5, 0, 1e20, "91500.00", "-5", "91,500", "N/A", "1e3", " 7", None]
    fields = {
        "company": rng.choice([_ABSENT] * 4 + ["OWN", "", None]),
        "year": 2020,
        "quarter": rng.choice([2, "Q2"]),
        "caseNumber": f"C-{rng.randrange(40)}",
        "caseStatus": "Certified",
        "receivedDate": rng.choice(dates),
        "endDate": rng.choice(dates),
        "jobTitle": rng.choice(TITLES),
        "wageRangeFrom": rng.choice(wages),
        "wageRangeTo": rng.choice(wages),
        "agent": rng.choice([_ABSENT, {"jobTitle": "Counsel"}]),
        "JOBTITLE": rng.choice([_ABSENT, "shouted"]),
    }
    return _corrupt_fields(rng, fields)


def _random_responses(rng: random.Random) -> list[tuple]:
    def random_response() -> dict:
        records = [
            _random_visa_record(rng) for _ in range(rng.choice([0, 1, 6]))
        ] + rng.choice([[]] * 12 + [[None, 3]])
        return _corrupt_fields(
            rng,
            {
                "data": records,
                "symbol": rng.choice(["ACME", "ACME", "acme", "OTHER", None]),
            },
        )

    return [
        (
            i,
            _random_subsecond_timestamp(rng),
            _corrupt_json(rng, json.dumps(random_response())),
        )
        for i in range(120)
    ]


def _random_application(rng: random.Random, record_id: int) -> tuple:
    def random_date() -> date:
        return date(2019, 1, 1) + timedelta(
            days=rng.choice([0, 89, 90, 91, 365, 456, 730, 731, 1000])
        )

    employer_id = rng.randrange(60)
    fields = {
        "company": rng.choice(["ACME"] * 4 + ["acme", "007", "NOTICKS", ""]),
        "case_number": rng.choice(
            ["HOT", f"C-{rng.randrange(500)}", f"C-{rng.randrange(500)}", ""]
        ),
        "case_status": rng.choice(
            ["Certified"] * 3
            + [" CERTIFIED ", "Denied", "Certified - Withdrawn", "In Review"]
        ),
        "received_date": random_date(),
        "visa_class": rng.choice(["H-1B", "h-1b ", "", "unknown"]),
        "job_title": rng.choice(TITLES),
        "soc_code": rng.choice(["71-2011", "71-2011.00", "72-2048", ""]),
        "begin_date": random_date(),
        "end_date": random_date(),
        "employer_name": rng.choice(
            [
                f"Firm {employer_id}, Inc.",
                f" FIRM {employer_id} INC",
                f"Fírm {employer_id}",
                " ., ",
            ]
        ),
        "worksite_address": rng.choice(
            [f"{employer_id} Way", f"{employer_id + 1} WAY ", " "]
        ),
        "worksite_state": rng.choice(["QA", "qa", "ZR", " "]),
        "worksite_postal_code": rng.choice(["12345", "12345-6789", ""]),
        "wage_range_from": rng.choice([50.0, 60.0, 75.5, 90_000.0, 0.0, -1.0]),
        "wage_unit_of_pay": rng.choice(
            ["Year", "HOUR ", "Bi-Weekly", "week", "Month", "Project"]
        ),
        "wage_level": rng.choice(["I", "II", "N/A"]),
    }
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() > 0.05
    }
    row = {
        **sampled_fields,
        "record_id": record_id,
        "arrived_at": _random_subsecond_timestamp(rng),
    }
    return tuple(row.get(name) for name in VISA_APPLICATION_SCHEMA)
