"""Helpers for building small test tables and comparing results."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.sources.warehouse import Warehouse

NOW = datetime(2024, 1, 30, 12, tzinfo=UTC)

# Dummy API key for tests, not a real credential.
CREDENTIAL = "demo-key-0000"


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    names = schema.fieldNames()
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_dataframe(spark, ddl, rows):
    return spark.createDataFrame(make_arrow_table(StructType.fromDDL(ddl), rows))


def write_tables(folder, rows_by_table):
    """Append one Parquet file to each table's folder, simulating an upstream system."""
    for table, rows in rows_by_table.items():
        table_dir = Path(folder, f"{table.name}.parquet")
        table_dir.mkdir(exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(make_arrow_table(table.schema, rows), table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(part_file)
    return str(folder)


def stored(folder, table):
    """Read a table's rows without Spark, returning an empty list if it does not exist."""
    path = Path(folder, f"{table.name}.parquet")
    return pq.read_table(path).to_pylist() if path.exists() else []


def reopen_warehouse(warehouse):
    """Reopen the warehouse from storage, simulating a process restart."""
    return Warehouse(warehouse.spark, warehouse.folder.root, warehouse.base)


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def column(df, name):
    return [row[name] for row in collect_rows(df.select(name))]


def index_by_key(result, key_column, value_column=None):
    """Map each key to its row, or to one column's value, asserting that keys are unique."""
    rows = collect_rows(result)
    index = {
        row[key_column]: row[value_column] if value_column else row for row in rows
    }
    assert len(index) == len(rows)
    return index


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, as_json=()):
    """Assert that two results contain the same rows, ignoring order.

    Floats are compared with a tolerance, and formatting is ignored in ``as_json`` columns.
    """
    actual = _normalize_and_sort_rows(actual, as_json)
    expected = _normalize_and_sort_rows(expected, as_json)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        close_floats = {
            name: actual_row[name]
            for name in expected_row
            if _floats_are_close(actual_row.get(name), expected_row[name])
        }
        assert actual_row == expected_row | close_floats
    assert len(actual) == len(expected)


def assert_matches_sql(df, folder, sql, without=(), as_json=()):
    actual = df.drop(*without).toArrow()
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), as_json)


def _normalize_and_sort_rows(result, as_json):
    rows = [
        row | {name: _normalize_json(row[name]) for name in as_json}
        for row in collect_rows(result)
    ]
    return sorted(rows, key=_sort_key)


def _sort_key(row):
    values = [value for _, value in sorted(row.items()) if not isinstance(value, float)]
    return [
        str(float(value) if hasattr(value, "as_tuple") else value) for value in values
    ]


def _normalize_json(text):
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _floats_are_close(left, right):
    both_floats = isinstance(left, float) and isinstance(right, float)
    return both_floats and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
