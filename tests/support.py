"""Test data builders and result comparison helpers. All personal data is synthetic."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.schemas import TABLE_SCHEMAS
from cupel.sources.frames import create_small_df

START_TIME = datetime(2025, 6, 2, 23, 0)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def profile(**overrides) -> dict:
    """Build a flat profile as sent by the producer and stored in the bronze layer."""
    return {
        "id": "a1b2c3d4-0000-4000-8000-000000000001",
        "first_name": "Ilka",
        "last_name": "Torvane",
        "gender": "female",
        "country": "Norway, Agder, Tveit",
        "address": "12 Birch Lane",
        "post_code": "4658",
        "latitude": "58.2044",
        "longitude": "8.0853",
        "timezone": "+1:00, Oslo",
        "email": "ilka@example.com",
        "username": "quietheron",
        "id_name": "FN",
        "id_value": "000-111",
        "dob": "1984-03-09T07:15:59.900Z",
        "age": 41,
        "registered_date": "2015-11-30T22:05:01.000Z",
        "phone": "(555) 010-0199",
        "picture": "https://pictures.test/1.jpg",
        "nationality": "NO",
    } | overrides


def make_clean_profile(**overrides) -> dict:
    """Build the cleaned version of `profile()`, as stored in the silver layer."""
    cleaned = profile(
        id="a1b2c",
        gender="Female",
        latitude=58.2044,
        longitude=8.0853,
        email="ilka@yahoo.com",
        dob="1984-03-09 07:15",
        registered_date="2015-11-30 22:05",
        phone="+15550100199",
    )
    return cleaned | overrides


def make_customer(tracker: int, **overrides) -> dict:
    return {"customer_tracker": tracker, **make_clean_profile(**overrides)}


def make_api_record(**overrides) -> dict:
    """Build a nested API record that flattens to `profile(**overrides)`, except for concatenated fields."""
    flat = profile(**overrides)
    return {
        "gender": flat["gender"],
        "name": {"title": "Dr", "first": flat["first_name"], "last": flat["last_name"]},
        "location": {
            "street": {"number": 12, "name": "Birch Lane"},
            "city": "Tveit",
            "state": "Agder",
            "country": "Norway",
            "postcode": flat["post_code"],
            "coordinates": {
                "latitude": flat["latitude"],
                "longitude": flat["longitude"],
            },
            "timezone": {"offset": "+1:00", "description": "Oslo"},
        },
        "email": flat["email"],
        "login": {"uuid": flat["id"], "username": flat["username"]},
        "dob": {"date": flat["dob"], "age": flat["age"]},
        "registered": {"date": flat["registered_date"]},
        "phone": flat["phone"],
        "id": {"name": flat["id_name"], "value": flat["id_value"]},
        "picture": {"large": flat["picture"]},
        "nat": flat["nationality"],
    }


def response(number: int, *records, **overrides) -> dict:
    body = json.dumps({"results": records, "info": {"page": 1}})
    row = {
        "response_id": number,
        "fetched_at": timestamp_at(number),
        "status_code": 200,
        "body": body,
    }
    return row | overrides


def message(offset: int, document, **overrides) -> dict:
    payload = json.dumps(document).encode()
    position = {"topic_offset": offset, "topic_partition": 0}
    return (
        position
        | {"published_at": timestamp_at(offset), "payload": payload}
        | overrides
    )


def make_landing_file(version: int, name: str, text: str | None, **overrides) -> dict:
    return {
        "version_id": version,
        "file_path": f"customer_details/{name}.json",
        "file_modification_time": timestamp_at(version),
        "file_text": text,
    } | overrides


def staged(version: int, document, **overrides) -> dict:
    return {
        "version_id": version,
        "raw": json.dumps(document),
        "file_path": f"customer_details/{version}.json",
        "file_modification_time": timestamp_at(version),
        "batch_id": 1,
    } | overrides


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def frame(spark: SparkSession, rows, schema: str | StructType) -> DataFrame:
    """Create a DataFrame from rows given as tuples or dictionaries."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return create_small_df(spark, row_dicts, schema)


def append(table, rows: list[dict]):
    return table.append(frame(table.spark, rows, table.schema))


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table) -> Counter:
    """Return a Counter of row tuples. Floats are rounded to nine decimals and NaNs compare equal."""

    def normalize_value(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else round(value, 9)
        return value

    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(
        zip(*(map(normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra {list(extra)[:3]}, missing {list(missing)[:3]}"


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
