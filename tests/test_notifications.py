"""Fuzz notification parsing against Python's JSON parser with synthetic, often malformed payloads."""

import json
import random

from costward.operators.validation import (
    FILE_KEY_COLUMNS,
    explode_records,
    extract_first_records,
)
from tests.builders import make_event, make_df, record
from tests.comparison import assert_same_rows

rng = random.Random(6)
MALFORMED_VALUES = [
    None,
    7,
    1.5,
    True,
    "text",
    "",
    [],
    [{"name": "x", "key": "y.csv"}],
    {},
    {"other": [1]},
]
MALFORMED_VALUES.append(json.dumps(record("spelled out.csv")))
INVALID_JSON_SUFFIXES = [
    "}",
    " x",
    ',"x":1',
    ',"whole":true}junk',
    ',"seal"]',
    "] ",
    " {}",
]


def maybe_corrupt(value, replacements=MALFORMED_VALUES):
    return value if rng.random() < 0.85 else rng.choice(replacements)


def random_payload():
    def random_record():
        s3_object = {
            "size": maybe_corrupt(
                rng.choice([0, 5, 2**40]), [*MALFORMED_VALUES, "5", 2**63]
            ),
            "key": maybe_corrupt(rng.choice(["a.csv", 'é "\\/\n.csv', "😀.txt"])),
        }
        s3 = {
            "bucket": maybe_corrupt({"name": maybe_corrupt("main")}),
            "object": maybe_corrupt(s3_object),
        }
        return maybe_corrupt(
            {"eventName": maybe_corrupt("Put"), "s3": maybe_corrupt(s3)}
        )

    message = maybe_corrupt(
        {
            "Records": maybe_corrupt(
                [random_record() for _ in range(rng.randrange(4))]
            ),
            "n": 1,
        }
    )
    text = json.dumps(message, ensure_ascii=rng.random() < 0.5)
    return maybe_corrupt(
        text,
        [
            text[: rng.randrange(len(text))],
            *(text + suffix for suffix in INVALID_JSON_SUFFIXES),
        ],
    )


def expected_records(payload):
    def get_nested(value, *path):
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        return value

    try:
        entries = get_nested(json.loads(payload), "Records")
    except ValueError:
        entries = None
    for entry in entries if isinstance(entries, list) and entries else [None]:
        size = get_nested(entry, "s3", "object", "size")
        bucket_and_key = get_nested(entry, "s3", "bucket", "name"), get_nested(
            entry, "s3", "object", "key"
        )
        yield (
            *(name if isinstance(name, str) else None for name in bucket_and_key),
            size if type(size) is int and size < 2**63 else None,
        )


def test_parsed_records_match_python_json_parser(spark):
    payloads = [random_payload() for _ in range(3000)]
    events_df = make_df(
        spark, [make_event(*args) for args in enumerate(payloads)], "arrival_events"
    )
    expected = [
        (event_id, index, *fields)
        for event_id, payload in enumerate(payloads)
        for index, fields in enumerate(expected_records(payload))
    ]
    actual_df = explode_records(events_df).select(
        "event_id", "record_index", *FILE_KEY_COLUMNS
    )
    assert_same_rows(actual_df.collect(), expected)
    expected_first = [
        (event_id, *fields) for event_id, index, *fields in expected if index == 0
    ]
    assert_same_rows(
        extract_first_records(events_df)
        .select("event_id", *FILE_KEY_COLUMNS)
        .collect(),
        expected_first,
    )
