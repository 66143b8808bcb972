"""Helpers for comparing results regardless of row order and running the jobs' SQL in DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from moodline.crosscheck import prepend_shared_ctes, load_duckdb_sql, find_sql_files


def load_job_sql(job_name: str) -> str:
    return load_duckdb_sql(find_sql_files()[job_name])


def query_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a SELECT against the jobs' shared CTEs and return its rows."""
    return list(
        _to_tuples(_normalize_types(run_duckdb(prepend_shared_ctes(query), data_dir)))
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@cache
def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB. Results are cached across tests, so the input files must not change."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the DuckDB result for `sql`."""
    actual = _normalize_types(result_df.toArrow())
    expected = _normalize_types(run_duckdb(sql, data_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match as multisets, with NaNs equal and floats compared to nine digits."""
    actual_rows, expected_rows = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def collect_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as tuples. Unlike `collect`, this returns timestamps in UTC, not local time."""
    if isinstance(rows, DataFrame):
        return list(_to_tuples(_normalize_types(rows.toArrow())))
    return list(map(tuple, rows))


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us", "UTC")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6f}" for value in row if isinstance(value, float)
    ]


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
