"""Helpers for building test data and comparing results. All test names and addresses are fictional."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from verdictflow import definitions
from verdictflow.sources.archive import HISTORY_START_MS, TABLES

START = HISTORY_START_MS
CLEAN_BODY = "{}\n"
MATCH_BODY = '{"matches":[{"threatType":"MALWARE"}]}'


def format_iso_timestamp(epoch_ms):
    timestamp = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=epoch_ms)
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def topic(*rows):
    """Assign consecutive offsets, partition 0 and a default timestamp, unless a row sets its own."""
    defaults = {"src_partition": 0, "record_ms": START}
    return [
        {"src_offset": offset, **defaults, **row} for offset, row in enumerate(rows)
    ]


def activity_message(domain, at=START, arrived=None, **members):
    value = {
        "ACTIVITYID": "id",
        "DOMAIN": domain,
        "DATE": at and format_iso_timestamp(at),
        **members,
    }
    return {
        "msg_key": "sender",
        "record_ms": arrived or at or START,
        "value": json.dumps(value),
    }


def verdict_message(domain, suspect, at=START):
    value = (
        None if suspect is None else json.dumps({"domain": domain, "suspect": suspect})
    )
    return {"msg_key": domain, "record_ms": at, "value": value}


def activity(domain, at=START, user="ann", **columns):
    return {
        "domain": domain,
        "date_text": format_iso_timestamp(at),
        "record_ms": at,
        "user_id": user,
        **columns,
    }


def verdict(domain, suspect, at=START, **columns):
    row = {
        "msg_key": domain,
        "record_ms": at,
        "suspect": suspect,
        "deleted": suspect is None,
    }
    return {**row, **columns}


def make_reply(domain, body=CLEAN_BODY, status=200, error=None):
    return {"domain": domain, "status": status, "body": body, "error": error}


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a Spark DDL schema string."""
    columns = schema.replace("<", "(").replace(">", ")").replace(":", "")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE shape ({columns})")
        arrow_schema = conn.table("shape").to_arrow_table().schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_dataframe(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_archive(archive_dir, **tables):
    Path(archive_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.pop(name, []), schema),
            f"{archive_dir}/{name}.parquet",
        )
    assert not tables
    return str(archive_dir)


def read_parquet_rows(path):
    """Read a Parquet file or directory without Spark, sorted by offset and partition if present."""
    rows = pq.read_table(path).to_pylist()
    return sorted(
        rows, key=lambda row: (row.get("src_offset", 0), row.get("src_partition", 0))
    )


def run_sql_definition(name, archive_dir, select="*", rest=""):
    """Run a SQL definition against an archive in DuckDB and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{archive_dir}/{table}.parquet").create_view(table)
        result = conn.sql(f"SELECT {select} FROM ({definitions.load(name)}) {rest}")
        return result.columns, result.fetchall()


def values(df, *columns):
    """Collect columns sorted by offset and partition, as scalars for one column or else tuples."""
    rows = df.orderBy("src_offset", "src_partition").select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and comparing floats approximately."""

    def sort_key(row):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
