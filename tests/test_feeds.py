"""Parsing and the first aggregates, on cases worked out by hand. The broken payloads are made up for the tests."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, utc_timestamp, make_df, collect_rows
from tickloom.functions import parsing
from tickloom.functions.text import split_into_words
from tickloom.functions.times import HOUR, day_key, format_second
from tickloom.operators import trade_feed, visa_feed
from tickloom.operators.bars import build_bars
from tickloom.operators.wages import compute_wage_windows
from tickloom.schemas import (
    TICK_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    TRADE_FRAME_SCHEMA,
    VISA_RESPONSE_SCHEMA,
)

VALID_PAYLOAD = '{"symbol": "X:A", "last_px": 1.5, "timestamp": 1000, "volume": 2}'


def make_topic_records(spark, payloads):
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return make_df(
        spark,
        TOPIC_RECORD_SCHEMA,
        [
            (0, offset, utc_timestamp("10:00"), payload)
            for offset, payload in enumerate(encoded)
        ],
    )


@pytest.mark.parametrize(
    ("parser", "good", "bad"),
    [
        (
            parsing.parse_number,
            {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "8E-05": 8e-05},
            ["NaN", "1e999", "1d", "0x1", "."],
        ),
        (
            parsing.parse_decimal,
            {"91500.00": 91500.0, "-5": -5.0},
            ["91,500", "1e3", "N/A"],
        ),
        (
            parsing.parse_integer,
            {"-7": -7, "9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "1.0"],
        ),
        (
            parsing.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01"],
        ),
        (
            parsing.parse_minute,
            {"2024-02-28 03:04": utc_timestamp("03:04")},
            ["2024-02-28 24:00", "2024-02-28 03:04:05"],
        ),
        (
            parsing.parse_second,
            {"2024-02-28 03:04:05": utc_timestamp("03:04:05")},
            ["2024-02-28 23:59:60", "2024-02-28T03:04:05"],
        ),
    ],
)
def test_strict_parsers(spark, parser, good, bad):
    padded = [
        text for valid_text in good for text in (f" {valid_text}", f"{valid_text}\n")
    ]
    expected = {**good, **dict.fromkeys([*bad, *padded, "", None])}
    input_df = make_df(spark, {"text": "string"}, [(text,) for text in expected])
    assert_rows_equal(
        input_df.withColumn("value", parser(col("text"))), expected.items()
    )


def test_timestamps_stay_utc_across_session_timezone_dst_transitions(spark):
    texts = [
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2024-11-03 04:45:00",
        "1969-12-31 23:59:59",
    ]
    parsed = parsing.parse_second(col("text"))
    formatted = make_df(spark, {"text": "string"}, [(text,) for text in texts]).select(
        format_second(parsed), day_key(parsed)
    )
    assert_rows_equal(formatted, [(text, text[:10].replace("-", "")) for text in texts])


def test_split_into_words_matches_python_str_split(spark):
    text = "".join(f"w{chr(code_point)}" for code_point in range(0x3100))
    assert (
        make_df(spark, {"text": "string"}, [(text,)])
        .select(split_into_words("text"))
        .first()[0]
        == text.split()
    )


def test_tick_messages_have_all_six_keys(spark):
    trades = [
        {"s": "X:A", "p": 10.5, "t": 5, "v": 2, "c": ["1", "12"]},
        {"s": "X:B", "p": "n/a", "c": None},
    ]
    frames = make_df(
        spark,
        TRADE_FRAME_SCHEMA,
        [(1, utc_timestamp("10:00"), json.dumps({"data": trades, "type": "trade"}))],
    )
    messages = (
        trade_feed.build_tick_messages(trade_feed.flatten_frames(frames))
        .orderBy("item_no")
        .collect()
    )
    keys = ["symbol", "last_px", "timestamp", "volume", "condition", "message_type"]
    assert [json.loads(message["value"]) for message in messages] == [
        dict(zip(keys, ["X:A", 10.5, 5, 2.0, ["1", "12"], "trade"], strict=True)),
        dict(zip(keys, ["X:B", None, None, None, "", "trade"], strict=True)),
    ]
    assert_rows_equal(
        trade_feed.flatten_frames(frames, ["X:B"]).select("item_no", "symbol"),
        [(1, "X:B")],
    )


def test_tick_rejection_reasons(spark):
    reason_by_payload = {
        VALID_PAYLOAD: None,
        VALID_PAYLOAD.replace('"', "'"): None,
        VALID_PAYLOAD.replace('"', "'").replace("'X:A'", '"D\'A"'): None,
        VALID_PAYLOAD.replace("{", '{"symbol": 1, '): None,
        f" {VALID_PAYLOAD}\n": None,
        None: "empty",
        "": "empty",
        " ": "unparsable",
        VALID_PAYLOAD.encode().replace(b"A", b"\xff"): "unparsable",
        VALID_PAYLOAD.replace("}", ', "condition": None}'): "unparsable",
        VALID_PAYLOAD.replace("}", ', "condition": [None]}'): "unparsable",
        VALID_PAYLOAD.replace("1.5", "NaN"): "unparsable",
        VALID_PAYLOAD.replace("}", ",}"): "unparsable",
        VALID_PAYLOAD + "}": "unparsable",
        VALID_PAYLOAD[:-1]: "unparsable",
        VALID_PAYLOAD + ',"x":1': "unparsable",
        VALID_PAYLOAD + ',"complete":true} junk': "unparsable",
        VALID_PAYLOAD + "] junk": "unparsable",
        '1,"value":' + VALID_PAYLOAD: "unparsable",
        "{}": "symbol",
        VALID_PAYLOAD.replace('"X:A"', "7"): "symbol",
        VALID_PAYLOAD.replace("1.5", '"1.5"'): "last_px",
        VALID_PAYLOAD.replace("1.5", '"NaN"'): "last_px",
        VALID_PAYLOAD.replace("1000", "1000.0"): "timestamp",
        VALID_PAYLOAD.replace("1000", "9" * 30): "timestamp",
        VALID_PAYLOAD.replace("1000", "253402300800000"): "timestamp",
        VALID_PAYLOAD.replace("2}", "true}"): "volume",
    }
    decoded = trade_feed.decode_ticks(make_topic_records(spark, reason_by_payload))
    assert_rows_equal(
        decoded.select("msg_offset", "reason"), enumerate(reason_by_payload.values())
    )


def test_visa_messages_preserve_unknown_keys_and_prefer_record_level_company(spark):
    records = '[{"a": {"b": [1.5, null]}, "company": null}, {"company": "OWN", "n": 1, "n": 2}]'
    responses = make_df(
        spark,
        VISA_RESPONSE_SCHEMA,
        [(1, utc_timestamp("10:00"), f'{{"symbol": "AAA", "data": {records}}}')],
    )
    messages = (
        visa_feed.build_visa_messages(visa_feed.parse_responses(responses))
        .orderBy("item_no")
        .collect()
    )
    assert [json.loads(message["value"]) for message in messages] == [
        {"company": "AAA", "a": {"b": [1.5, None]}},
        {"company": "OWN", "n": 2},
    ]


def test_visa_messages_preserve_exact_values(spark):
    message_by_record = {
        '{"jobTitle":"T","extra":{"a":1,"a":2}}': '{"jobTitle":"T","extra":{"a":1,"a":2},"company":"A"}',
        '{"n":0.12345678901234567890123,"e":-1e400}': '{"n":0.12345678901234567890123,"e":-1e400,"company":"A"}',
        r'{"company":null,"s":["#1","~\"2.5\\",""]}': r'{"company":"A","s":["#1","~\"2.5\\",""]}',
        '{"in":{"company":null}}': '{"in":{"company":null},"company":"A"}',
        r'"{\"jobTitle\":\"T\"}"': '{"company":"A"}',
    }
    payloads = [
        f'{{"symbol":"A","data":[{records}]}}'
        for records in (",".join(message_by_record), *message_by_record)
    ]
    parsed = visa_feed.parse_responses(
        make_df(
            spark,
            VISA_RESPONSE_SCHEMA,
            [(1, utc_timestamp("10:00"), payload) for payload in payloads],
        )
    )
    assert_rows_equal(
        visa_feed.build_visa_messages(parsed).select("value"),
        [(message,) for message in message_by_record.values()] * 2,
    )
    field_types = {
        "jobTitle": "string",
        "extra": "object",
        "n": "number",
        "e": "number",
        "company": "null",
        "s": "list",
    }
    drift = visa_feed.detect_schema_drift(parsed).select(
        "field_name", "value_kind", "records"
    )
    assert_rows_equal(
        drift,
        [
            (key, field_type, 2)
            for key, field_type in {**field_types, "in": "object"}.items()
        ],
    )


def test_flatten_frames_nulls_double_encoded_trades_and_isolates_invalid_values(spark):
    trade = '{"s":"A","p":0.12345678901234567890123,"t":5,"v":2,"c":{"a":1,"a":2}}'
    payloads = [
        f'{{"data":[{trade}]}}',
        f'{{"data":[{trade},{json.dumps(trade)}]}}',
        f'{{"data":[{trade}]}},"type":"x"',
    ]
    trades = trade_feed.flatten_frames(
        make_df(
            spark,
            TRADE_FRAME_SCHEMA,
            [
                (frame_id, utc_timestamp("10:00"), payload)
                for frame_id, payload in enumerate(payloads)
            ],
        )
    )
    valid_fields = ("A", 0.12345678901234568, 5)
    expected = [(0, 0, *valid_fields), (1, 0, *valid_fields), (1, 1, None, None, None)]
    assert_rows_equal(
        trades.select("frame_id", "item_no", "symbol", "last_px", "timestamp"), expected
    )


def test_invalid_visa_value_nulls_only_its_own_column(spark):
    record = {
        "wageRangeFrom": [1],
        "receivedDate": 5,
        "jobTitle": {"z": 1, "a": [True]},
    }
    record |= {"year": 2020, "wageRangeTo": "7.5"}
    decoded = visa_feed.decode_visa_records(
        make_topic_records(spark, [json.dumps(record)])
    )
    columns = [
        "wage_range_from",
        "received_date",
        "job_title",
        "filing_year",
        "wage_range_to",
        "reason",
    ]
    assert collect_rows(decoded.select(columns)) == [
        (None, None, '{"z":1,"a":[true]}', "2020", 7.5, None)
    ]


def test_bar_open_breaks_timestamp_ties_by_offset(spark):
    trades = [
        (utc_timestamp("03:04:05"), 2, 12.0, 2.0),
        (utc_timestamp("03:04:05"), 1, 13.0, 1.0),
        (utc_timestamp("03:04:59"), 0, 9.0, 0.5),
        (utc_timestamp("03:04:59"), 9, None, 1.0),
        (utc_timestamp("03:05:00"), 5, 11.0, 4.0),
    ]
    ticks = make_df(
        spark,
        TICK_SCHEMA,
        [
            ("X:A", px, ts, volume, None, None, ts, offset)
            for ts, offset, px, volume in trades
        ],
    )
    assert_rows_equal(
        build_bars(ticks),
        [
            (utc_timestamp("03:04"), "X:A", 3.5, 13.0, 13.0, 9.0, 9.0),
            (utc_timestamp("03:05"), "X:A", 4.0, 11.0, 11.0, 11.0, 11.0),
        ],
    )
    assert_rows_equal(
        build_bars(ticks, HOUR),
        [(utc_timestamp("03:00"), "X:A", 7.5, 13.0, 13.0, 9.0, 11.0)],
    )


def test_wage_windows_are_end_exclusive_and_ignore_null_wages(spark):
    offers = [
        ("00:00:10", "Engineer", 100.0),
        ("00:00:30", "Engineer", None),
        ("00:00:59.999", "Engineer", 200.0),
    ]
    offers += [
        ("00:01:00", "Engineer", 300.0),
        ("00:00:20", "Analyst", None),
        ("00:00:40", None, 50.0),
    ]
    schema = {
        "arrived_at": "timestamp",
        "job_title": "string",
        "wage_range_from": "double",
    }
    assert_rows_equal(
        compute_wage_windows(
            make_df(
                spark,
                schema,
                [(utc_timestamp(time_str), *offer) for time_str, *offer in offers],
            )
        ),
        [
            ("Engineer", utc_timestamp("00:01"), 150.0, 3, 2),
            ("Engineer", utc_timestamp("00:02"), 300.0, 1, 1),
            ("Analyst", utc_timestamp("00:01"), None, 1, 0),
            (None, utc_timestamp("00:01"), 50.0, 1, 1),
        ],
    )
