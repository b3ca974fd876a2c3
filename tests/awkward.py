"""A small dataset of edge-case values and structures.

All data is synthetic, including the deliberately corrupted lines and payloads.
"""

import math
import random
from pathlib import Path

from costward.schema import CORE_COLUMNS, HIGH_COST_THRESHOLD, PAYMENT
from tests.builders import (
    HEADER,
    audit,
    make_csv_line,
    append_table_file,
    make_event,
    make_lines,
    payload,
    make_provider,
    record,
    make_revision,
    make_upload,
)

_INVALID_VALUES = [None, math.nan, math.inf, -math.inf]
_AMOUNTS = [*_INVALID_VALUES, 0.0, -0.0, -5.0, 0.01, 1000.0, 1250.0, 1e7, 2e6]
_FIELD_CHOICES = {
    "npi": [None, *range(1, 30)],
    "name": [
        None,
        "",
        " ",
        "NA",
        "0",
        'A "B", C',
        "back\\",
        "two\nlines",
        "a\r\nb",
        "#1",
        "診療 é",
    ],
    "specialty": [
        None,
        "",
        "0",
        "Eye",
        "eye",
        "Eye ",
        "Ärzte",
        *(f"Care {n}" for n in range(8)),
    ],
    "state": [
        None,
        "",
        "CA",
        "ca",
        "TX ",
        "06",
        "6",
        "a/b=c%20",
        "NY\n",
        "ZZ",
        "OH",
        "WA",
        "null",
    ],
    "payment": [*_AMOUNTS, float(HIGH_COST_THRESHOLD), HIGH_COST_THRESHOLD + 0.01],
    "charged": _AMOUNTS,
    "allowed": _AMOUNTS,
    "beneficiaries": [None, 0, -3, 1, 11, 200],
    "services": [
        *_INVALID_VALUES,
        12.9,
        -12.9,
        0.5,
        2147483647.9,
        2.0**31,
        -2147483648.5,
        2.0**63,
        80.0,
    ],
    **dict.fromkeys(
        ["diabetes", "hypertension", "hf_nonihd", "ckd"],
        [*_INVALID_VALUES, 0.0, 20.0, 75.0, -1.0, 150.0],
    ),
    "year": [2018, 2020, 2021, 2022, 2023],
}


def providers() -> list[dict]:
    rng = random.Random(1)
    rows = [_random_provider(rng) for _ in range(500)]
    rows += [make_provider(npi=7, payment=1250.0)] * 250
    rows += [make_provider(npi=50, specialty="Unpaid", state="UP", payment=None)] * 2
    rows += [
        make_provider(npi=51, specialty="Even", state="EV", payment=x)
        for x in (0.1, 0.2, -0.3)
    ]
    rows += [
        make_provider(npi=52, specialty="Half", state="HF", payment=x)
        for x in (1.0, 1.01)
    ]
    rows += [
        make_provider(npi=53, specialty="Owed", state="OW", payment=x)
        for x in (-1.0, -1.01)
    ]
    rows += [make_provider(npi=55, specialty="Alone", state="AL")]
    rows += [make_provider(npi=56, state=state) for state in (None, "")]
    rows += [
        make_provider(npi=54, payment=2e6, year=year)
        for year in (2018, 2020, 2021, 2023)
    ]
    rows += [
        make_provider(npi=100 + n, state="TI", payment=500.0 + n % 2) for n in range(60)
    ]
    rng.shuffle(rows)
    return rows


def make_audits() -> list[dict]:
    rng = random.Random(7)
    choices = [
        [None, 999, *range(30)],
        ["improper", "cleared", "Cleared", None],
        _AMOUNTS,
    ]
    choices.append([None, "random", "random "])
    rows = [audit(audit_id, *map(rng.choice, choices)) for audit_id in range(150)]
    return rows + rows[:20] + [audit(150, 1, "cleared", source="fruitless")]


def revisions() -> list[dict]:
    rng = random.Random(2)
    rows = [
        {**make_revision(n, rng.randrange(5)), **_random_provider(rng)}
        for n in range(80)
    ]
    rows += [
        make_revision(100 + n, rng.randrange(3), npi=7, payment=float(n))
        for n in range(40)
    ]
    rows += [
        make_revision(200, 0, npi=50, state="NW", specialty="Unpaid", payment=2e6),
        make_revision(201, 0, npi=999, year=2024, specialty="Unseen", payment=1e6),
    ]
    rows += rng.choices(rows, k=30)
    rng.shuffle(rows)
    return rows


def landing() -> tuple[list[dict], list[dict]]:
    reversed_columns = CORE_COLUMNS[::-1]
    valid_numbers = ["1.25E+06", "+7", "1.", ".5"]
    invalid_numbers = ["*", "N/A", "$1,200", " 12", "12 ", "1e999", "NaN", "12d"]
    edge_case_lines = [
        *(make_csv_line(payment=text) for text in valid_numbers + invalid_numbers),
        *(
            make_csv_line(npi=text, services="x")
            for text in ("007", "1.0", str(2**63), str(-(2**63)))
        ),
        make_csv_line(name='A "B", C', state="06", specialty=" padded "),
        make_csv_line(name="back\\", state="", specialty="", diabetes=""),
        make_csv_line(name="QUOTE").replace("QUOTE", 'in"side'),
        make_csv_line(name="QUOTE").replace("QUOTE", '"closed" early'),
        make_csv_line(name="QUOTE").replace("QUOTE", '"never closed'),
        make_csv_line(name="QUOTE").replace("QUOTE", '""'),
        make_csv_line(ckd="QUOTE").replace("QUOTE", '"12'),
        make_csv_line() + ",",
        "1,2",
        " ",
        "",
        HEADER,
    ]
    line_a = make_csv_line(npi=1, payment=2e6)
    line_b = make_csv_line(npi=2, state="TX")
    quoted_header = ",".join(f'"{name}"' for name in CORE_COLUMNS)
    files = [
        (
            make_upload(1, "d/faulty.csv"),
            make_lines(1, HEADER, *edge_case_lines, start=-3, step=7),
        ),
        (
            make_upload(2, "d/backwards.csv"),
            make_lines(2, ",".join(reversed_columns), make_csv_line(reversed_columns)),
        ),
        (
            make_upload(3, "d/twice.csv"),
            make_lines(3, f"{HEADER},{PAYMENT},Été", f"{line_a},5,"),
        ),
        (make_upload(4, "d/a.csv", seconds=5), make_lines(4, HEADER, line_a, line_b)),
        (
            make_upload(5, "e/_copy é+%20.csv"),
            make_lines(5, HEADER, line_a, line_b, step=100_000),
        ),
        (
            make_upload(6, "e/copy.csv"),
            make_lines(6, HEADER, line_a, line_b, start=65_535),
        ),
        (make_upload(7, "e/reordered.csv"), make_lines(7, HEADER, line_b, line_a)),
        (make_upload(8, "d/a.csv", seconds=5), make_lines(8, HEADER, *[line_b] * 60)),
        (
            make_upload(9, "d/a.csv", size=0, seconds=9),
            make_lines(9, HEADER, line_a, line_b),
        ),
        (make_upload(10, "header.csv", bucket="quiet"), make_lines(10, HEADER)),
        (make_upload(11, "header 2.csv", bucket="quiet"), make_lines(11, HEADER)),
        (
            make_upload(12, "b.CSV", bucket="rejected"),
            make_lines(12, HEADER, line_a, line_b),
        ),
        (make_upload(13, "b.csv ", bucket="rejected"), make_lines(13, HEADER, line_a)),
        (make_upload(14, "b.txt", size=0, bucket="rejected"), []),
        (make_upload(15, "binary.csv", bucket="broken"), []),
        (
            make_upload(16, "blank.csv", bucket="broken"),
            make_lines(16, "", HEADER, line_a),
        ),
        (make_upload(17, "c.csv", bucket="broken"), make_lines(17, HEADER, line_a)),
        (
            make_upload(18, "c.csv", bucket="broken", seconds=1),
            make_lines(18, "a;b", "1;2", "3"),
        ),
        (
            make_upload(19, "d.csv", bucket="odd/name=%"),
            make_lines(19, quoted_header, line_a),
        ),
    ]
    orphan_lines = make_lines(99, HEADER, line_a, line_b)
    return [upload for upload, _ in files], [
        line for _, lines in files for line in lines
    ] + orphan_lines


def make_events() -> list[dict]:
    valid_payload = payload(record("d/a.csv"))
    keys = ["d/faulty.csv", "e/_copy é+%20.csv", "b.CSV", "top.csv"]
    payloads = [
        *(payload(record(key)) for key in keys),
        *(
            payload(record("d/a.csv", size))
            for size in (0, -1, 2**40, "100", 1.5, None)
        ),
        *(
            payload(record(key, bucket="broken"))
            for key in ("c.csv", "binary.csv", 'q"\\/.csv')
        ),
        *[valid_payload] * 20,
        payload(
            record("b.txt", 0), *(record("d/twice.csv", etag=etag) for etag in "12")
        ),
        payload(5, None, {"s3": 7}, [1], record(None), record("e/copy.csv")),
        payload(),
        valid_payload[:-1],
        valid_payload + valid_payload,
        valid_payload.replace('"', "'"),
        valid_payload.replace("Records", "records"),
        f"[{valid_payload}]",
        '{"Event": "TestEvent"}',
        "",
        None,
    ]
    rows = [
        make_event(index, body, seconds=index * 700)
        for index, body in enumerate(payloads)
    ]
    timings = [
        (0, 3600),
        (1800, 3600.000001),
        (3600.000001, 0),
        (3600.000001, 9e5),
        (9e6, 1),
    ]
    rows += [
        make_event(
            100 + index, payload(record(f"gaps/{index % 2}.csv")), seconds, delay
        )
        for index, (seconds, delay) in enumerate(timings)
    ]
    random.Random(3).shuffle(rows)
    return rows


def make_tables() -> dict[str, list[dict]]:
    uploads, lines = landing()
    return {
        "provider_raw": providers(),
        "provider_revisions": revisions(),
        "provider_audits": make_audits(),
        "landing_files": uploads,
        "landing_lines": lines[::-1],
        "arrival_events": make_events(),
    }


def write_edge_case_dataset(data_dir: Path) -> str:
    """Write every table as three files, so that groups and uploads span several tasks."""
    for table_name, rows in make_tables().items():
        for part in range(3):
            append_table_file(data_dir, table_name, rows[part::3])
    return str(data_dir)


def _random_provider(rng: random.Random) -> dict:
    values = {name: rng.choice(choices) for name, choices in _FIELD_CHOICES.items()}
    if rng.random() < 0.5:
        values["payment"] = round(rng.lognormvariate(10, 3), 2)
    return make_provider(**values)
