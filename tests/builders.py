"""Builders for small test inputs. All names, IDs and amounts are synthetic."""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from costward import schema

_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
_CORE_ARROW_TYPES = {
    name: _ARROW_TYPES[dtype] for name, dtype in schema.CORE_TYPES.items()
}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
SCHEMAS = {
    "provider_raw": {
        **_CORE_ARROW_TYPES,
        schema.ENTITY: pa.string(),
        **dict.fromkeys([schema.AGE, schema.COPD, schema.RISK_SCORE], pa.float64()),
        schema.YEAR: pa.int32(),
    },
    "provider_revisions": {
        "revision_id": pa.int64(),
        "revised_at": _TIMESTAMP_TYPE,
        schema.YEAR: pa.int32(),
        **_CORE_ARROW_TYPES,
    },
    "provider_audits": {
        "audit_id": pa.int64(),
        schema.NPI: pa.int64(),
        schema.YEAR: pa.int32(),
        "audit_source": pa.string(),
        "outcome": pa.string(),
        "recovered_amt": pa.float64(),
    },
    "landing_files": {
        "file_id": pa.int64(),
        "bucket_name": pa.string(),
        "object_key": pa.string(),
        "size_bytes": pa.int64(),
        "uploaded_at": _TIMESTAMP_TYPE,
    },
    "landing_lines": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "arrival_events": {
        "event_id": pa.int64(),
        "sent_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        "payload": pa.string(),
    },
}

# Maps each keyword alias used in tests to its column name and default value.
_FIELDS = {
    "npi": (schema.NPI, 1),
    "name": (schema.NAME, "Example Clinic"),
    "specialty": (schema.SPECIALTY, "Family Care"),
    "state": (schema.STATE, "CA"),
    "payment": (schema.PAYMENT, 100.0),
    "charged": (schema.CHARGED, 400.0),
    "allowed": (schema.ALLOWED, 125.0),
    "beneficiaries": (schema.BENEFICIARIES, 10),
    "services": (schema.SERVICES, 20.0),
    **{name: (column, 25.0) for name, column in schema.CONDITIONS.items()},
    "entity": (schema.ENTITY, "I"),
    "age": (schema.AGE, 70.0),
    "copd": (schema.COPD, 10.0),
    "risk": (schema.RISK_SCORE, 1.0),
    "year": (schema.YEAR, 2023),
}
HEADER = ",".join(name.title() for name in schema.CORE_COLUMNS)


def make_timestamp(seconds: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_provider(**overrides) -> dict:
    assert overrides.keys() <= _FIELDS.keys()
    return {
        column: overrides.get(alias, default)
        for alias, (column, default) in _FIELDS.items()
    }


def make_revision(revision_id: int, seconds: float, **overrides) -> dict:
    return {
        "revision_id": revision_id,
        "revised_at": make_timestamp(seconds),
        **make_provider(**overrides),
    }


def audit(
    audit_id: int,
    npi: int | None,
    outcome: str | None,
    recovered_amt=0.0,
    source="random",
) -> dict:
    return dict(
        zip(
            SCHEMAS["provider_audits"],
            (audit_id, npi, 2023, source, outcome, recovered_amt),
        )
    )


def make_csv_line(columns=schema.CORE_COLUMNS, **overrides) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        make_provider(**overrides)[name] for name in columns
    )
    return buffer.getvalue()


def make_upload(
    file_id: int, key: str, size: int = 100, bucket: str = "main", seconds: float = 0
) -> dict:
    return dict(
        zip(
            SCHEMAS["landing_files"],
            (file_id, bucket, key, size, make_timestamp(seconds)),
        )
    )


def make_lines(file_id: int, *texts: str, start: int = 1, step: int = 1) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": start + step * index, "line_text": text}
        for index, text in enumerate(texts)
    ]


def record(
    key: str | None, size=100, bucket: str = "main", etag: str | None = None
) -> dict:
    fields = {"key": key, "size": size, "eTag": etag}
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    return {"s3": {"bucket": {"name": bucket}, "object": non_null_fields}}


def payload(*records) -> str:
    return json.dumps({"Records": records})


def make_event(
    event_id: int, raw_payload: str | None, seconds: float = 0, delay: float = 1
) -> dict:
    values = (
        event_id,
        make_timestamp(seconds),
        make_timestamp(seconds + delay),
        raw_payload,
    )
    return dict(zip(SCHEMAS["arrival_events"], values))


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def make_df(
    spark: SparkSession, rows: list[dict], table_name: str = "provider_raw"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet. Tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        table = make_arrow_table(table_name, tables.get(table_name, []))
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def append_table_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_file(path: Path, *lines: str, line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def column(df: DataFrame, name: str) -> list:
    """Return the values of a column in ascending order, nulls first."""
    return [row[0] for row in df.select(name).orderBy(name).collect()]
