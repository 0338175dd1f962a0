"""Fuzz tests on synthetic input, checked against Python's JSON parser and through write/read round trips."""

import json
import math
import random

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, utc_timestamp, make_df
from tickloom.functions.payloads import parse_json, string_list
from tickloom.operators.trade_feed import decode_ticks, describe_frames, flatten_frames
from tickloom.operators.visa_feed import (
    decode_visa_records,
    parse_responses,
    build_visa_messages,
)
from tickloom.schemas import (
    BAR_SCHEMA,
    TICK_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    TRADE_FRAME_SCHEMA,
    VISA_RESPONSE_SCHEMA,
)
from tickloom.sinks.bar_files import BarFiles
from tickloom.sinks.tick_archive import TickArchive

FRAME = '{"data":[{"c":["1"],"p":10.5,"s":"A","t":17,"v":2},{"c":null,"p":1e-3,"s":"B","t":18,"v":0}],"type":"trade"}'
JSON_FRAGMENTS = [
    *"{}[]:,\"'\\ 0.-e",
    "null",
    "true",
    "None",
    "[]",
    "{}",
    '"x"',
    '"x":',
    "1,",
    "[1],",
    '"",',
    "},{",
    "",
]
JSON_SUFFIXES = [
    ',"x":1',
    ',"complete":true}',
    ',"complete":true} junk',
    '],"x":[1',
    "] junk",
    ",{}",
    ',"value":{}',
]


def mutate_json(text: str, rng: random.Random) -> str:
    """Apply 1-3 random mutations: insert fragments, delete characters, move the closing bracket or append a suffix."""
    for _ in range(rng.randint(1, 3)):
        position = rng.randrange(len(text) + 1)
        mutation_selector = rng.random()
        if mutation_selector < 0.1:
            text += rng.choice(JSON_SUFFIXES)
        elif mutation_selector < 0.2:
            position = text.rfind(",", 0, position)
            text = text[:position] + text[-1:] + text[position:-1]
        else:
            text = (
                text[:position]
                + rng.choice(JSON_FRAGMENTS)
                + text[position + rng.choice([0, 0, 1, 2, 4]) :]
            )
    return text


def generate_mutations_without_single_quotes(text: str, seed: int) -> list[str]:
    """Generate mutations without single quotes, which some decoders accept but Python's JSON parser rejects."""
    rng = random.Random(seed)
    return [
        mutated for _ in range(10_000) if "'" not in (mutated := mutate_json(text, rng))
    ]


def try_parse_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_typed_trade(element: object) -> tuple:
    fields = element if isinstance(element, dict) else {}

    def get_typed_field(key: str, *allowed_types: type) -> object:
        return (
            allowed_types[0](fields[key])
            if type(fields.get(key)) in allowed_types
            else None
        )

    def get_finite_number(key: str) -> float | None:
        value = get_typed_field(key, float, int)
        return value if value is not None and math.isfinite(value) else None

    return (
        get_typed_field("s", str),
        get_finite_number("p"),
        get_typed_field("t", int),
        get_finite_number("v"),
    )


def test_frame_parsing_matches_strict_json_parser(spark):
    rng = random.Random(11)
    payloads = [mutate_json(FRAME, rng) for _ in range(30_000)]
    valid_objects = {
        frame_id: value
        for frame_id, payload in enumerate(payloads)
        if (value := try_parse_object(payload)) is not None
    }
    expected_trades = [
        (frame_id, item_no, *to_typed_trade(element))
        for frame_id, value in valid_objects.items()
        if isinstance(value.get("data"), list)
        for item_no, element in enumerate(value["data"])
    ]
    assert 1000 < len(valid_objects) < len(payloads)

    frames = make_df(
        spark,
        TRADE_FRAME_SCHEMA,
        [
            (frame_id, utc_timestamp("10:00"), payload)
            for frame_id, payload in enumerate(payloads)
        ],
    )
    assert_rows_equal(
        describe_frames(frames).filter("readable").select("frame_id"),
        [(frame_id,) for frame_id in valid_objects],
    )
    columns = ["frame_id", "item_no", "symbol", "last_px", "timestamp", "volume"]
    assert_rows_equal(flatten_frames(frames).select(columns), expected_trades)


@pytest.mark.parametrize(
    ("decode", "text"),
    [
        (
            decode_ticks,
            '{"symbol":"A","last_px":1.5,"timestamp":17,"volume":2,"condition":["1"],"message_type":"t"}',
        ),
        (
            decode_visa_records,
            '{"jobTitle":"T","year":2020,"wageRangeFrom":1.5,"extra":{"a":[1]},"company":"A"}',
        ),
    ],
)
def test_topic_records_are_unparsable_unless_they_are_one_json_object(
    spark, decode, text
):
    payloads = generate_mutations_without_single_quotes(text, seed=13)
    records = make_df(
        spark,
        TOPIC_RECORD_SCHEMA,
        [
            (0, offset, utc_timestamp("10:00"), payload.encode())
            for offset, payload in enumerate(payloads)
        ],
    )
    rejected_offsets = (
        decode(records).filter("reason = 'unparsable'").select("msg_offset")
    )
    assert_rows_equal(
        rejected_offsets,
        [
            (offset,)
            for offset, payload in enumerate(payloads)
            if try_parse_object(payload) is None
        ],
    )


def test_published_visa_messages_match_strict_json_parser(spark):
    payloads = generate_mutations_without_single_quotes(
        '{"data":[{"a":"{x","n":-1.5e3},{"b":[2,{"c":null}]}],"more":1}', seed=14
    )
    valid_objects = {
        response_id: value
        for response_id, payload in enumerate(payloads)
        if (value := try_parse_object(payload)) is not None
    }
    parsed = parse_responses(
        make_df(
            spark,
            VISA_RESPONSE_SCHEMA,
            [
                (response_id, utc_timestamp("10:00"), payload)
                for response_id, payload in enumerate(payloads)
            ],
        )
    )
    assert_rows_equal(
        parsed.filter("reason IS DISTINCT FROM 'unparsable'").select("response_id"),
        [(response_id,) for response_id in valid_objects],
    )
    assert {
        (row.origin_id, row.item_no): json.loads(row.value)
        for row in build_visa_messages(parsed).collect()
    } == {
        (response_id, item_no): {
            **(record if isinstance(record, dict) else {}),
            "company": None,
        }
        for response_id, value in valid_objects.items()
        if isinstance(value.get("data"), list)
        for item_no, record in enumerate(value["data"])
    }


def test_condition_list_parsing_matches_strict_json_parser(spark):
    def parse_condition_codes(text: str) -> list[str] | None:
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return (
            value
            if isinstance(value, list) and all(isinstance(code, str) for code in value)
            else None
        )

    texts = generate_mutations_without_single_quotes('["1","12","T"]', seed=15)
    codes_col = string_list(parse_json(col("text"), "variant"))
    result = make_df(spark, {"text": "string"}, [(text,) for text in texts]).select(
        "text", codes_col
    )
    assert_rows_equal(result, [(text, parse_condition_codes(text)) for text in texts])


def test_arbitrary_text_round_trips_through_delimited_files(spark, tmp_path):
    rng = random.Random(12)
    characters = [
        *'""\',\t\r\n\\#%=/* a\0\x85',
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{GRINNING FACE}",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(characters, k=rng.randint(0, 4)))

    symbols = [*characters, *(make_random_text() for _ in range(30))]
    ticks = [
        (
            rng.choice(symbols),
            1.0,
            utc_timestamp("10:00"),
            1.0,
            make_random_text(),
            make_random_text(),
            utc_timestamp("10:00"),
            offset,
        )
        for offset in range(3000)
    ]
    archive = TickArchive(spark, f"{tmp_path}/ticks")
    archive.append(make_df(spark, TICK_SCHEMA, ticks))
    assert_rows_equal(archive.read().select(*TICK_SCHEMA), ticks)

    bars = [
        (utc_timestamp("10:00"), symbol, 1.0, 2.0, 3.0, 1.0, 2.5)
        for symbol in set(symbols)
    ]
    bar_files = BarFiles(spark, f"{tmp_path}/bars")
    bar_files.write(make_df(spark, BAR_SCHEMA, bars))
    assert_rows_equal(bar_files.read().select(*BAR_SCHEMA), bars)
