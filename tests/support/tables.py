"""Helpers for writing input tables and comparing results against DuckDB."""

import re
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillproof.cross_checks import cross_check_sql, with_shared_ctes
from tillproof.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "DECIMAL": pa.decimal128(18, 2),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_tables(data_dir, **tables):
    """Append a Parquet file to every input table. Rows are dicts; omitted columns are null, omitted tables empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in re.findall(r"(\w+) ([A-Z_]+)", ddl)
        )
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        # Write to a hidden file and rename atomically so a running stream never reads a partial file.
        pq.write_table(table, table_dir / ".draft")
        (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a standalone SQL statement in DuckDB over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def query_rows(data_dir, statement):
    """Return the rows of a query that may reference the shared CTEs, such as ``payments`` and ``tenders``."""
    return to_tuples(run_sql(data_dir, with_shared_ctes(statement)))


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df):
    """Collect a DataFrame's rows into a multiset, ignoring order and preserving duplicates."""
    return Counter(tuple(row) for row in df.collect())


def assert_same_table(actual, expected):
    """Assert two Arrow tables have equal column names, types and rows (in any order). Only floats use a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    expected_rows = [
        tuple(
            pytest.approx(value, abs=1e-7) if isinstance(value, float) else value
            for value in row
        )
        for row in to_tuples(expected.sort_by(sort_keys))
    ]
    assert to_tuples(actual.sort_by(sort_keys)) == expected_rows


def assert_matches_sql(df, job, data_dir):
    """Assert that a DataFrame matches the result of the cross-check SQL for ``job``."""
    assert_same_table(df.toArrow(), run_sql(data_dir, cross_check_sql(job)))
