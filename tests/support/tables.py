"""Helpers for querying a data folder with both Spark and DuckDB and comparing the results."""

from functools import cached_property
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ludomine.plain_sql import build_statement


class Tables:
    def __init__(self, spark, folder):
        self.spark, self.path = spark, str(folder)
        self.database = duckdb.connect()
        for file in Path(folder).glob("*.parquet"):
            self.database.read_parquet(str(file)).create_view(file.stem)

    def run(self, query, *args) -> pd.DataFrame:
        return query(self.spark, self.path, *args).toPandas()

    def sql(self, name) -> pd.DataFrame:
        return self.sql_table(name).to_pandas()

    def sql_table(self, name) -> pa.Table:
        return pa.table(self.database.sql(build_statement(name)))

    def table(self, name) -> pa.Table:
        return pq.read_table(f"{self.path}/{name}.parquet")

    @cached_property
    def points(self) -> pd.DataFrame:
        """The clustering feature matrix, sorted by game id."""
        return self.sql("cluster_features").pivot(
            index="game_id", columns="feature", values="z"
        )

    @cached_property
    def features(self) -> pd.DataFrame:
        """The model feature matrix before imputation, sorted by game id."""
        return self.sql("feature_values").pivot(
            index="game_id", columns="feature", values="x"
        )


def assert_same_rows(actual: pa.Table, expected: pa.Table, tolerance=1e-9):
    """Assert that two tables have the same columns, types and rows, ignoring row order."""

    def get_schema(table):
        return [
            (field.name, "list" if pa.types.is_nested(field.type) else field.type)
            for field in table.schema
        ]

    def sort_rows(table):
        rows = list(zip(*table.to_pydict().values()))
        non_float_indices = [
            index
            for index, field in enumerate(table.schema)
            if not pa.types.is_floating(field.type)
        ]
        return sorted(
            rows,
            key=lambda row: (
                repr([row[index] for index in non_float_indices]),
                repr(row),
            ),
        )

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, tolerance, tolerance, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} != {expected_row}"


def read_report(folder, name) -> pd.DataFrame:
    """Read a job's CSV output without Spark."""
    return pd.concat(
        [pd.read_csv(part) for part in sorted(Path(folder, name).rglob("*.csv"))],
        ignore_index=True,
    )


def write_table(folder, name, table: pa.Table) -> str:
    path = Path(folder, f"{name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)
