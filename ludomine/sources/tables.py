"""Readers for the input tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.errors import InvalidInputError, MissingColumnError, MissingInputError
from ludomine.functions.cells import to_number
from ludomine.functions.names import column, find_header, snake_case, filter_by_prefix
from ludomine.runtime import spread
from ludomine.sources import versions
from ludomine.sources.csv_files import infer_types, read_csv_cells
from ludomine.sources.outputs import OutputFolder

GAMES_TABLE = "games.parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot of the games catalogue from a data directory."""
    return _to_current_snapshot(read_table(spark, data_dir, "games"))


def read_parquet_or_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, or a CSV table with all columns as strings."""
    return (
        spark.read.parquet(path)
        if _is_parquet(spark, path)
        else read_csv_cells(spark, path)
    )


def read_catalogue(
    spark: SparkSession,
    path: str,
    id_column: str | None = catalogue.ID_COLUMN,
    keep_text: bool = False,
) -> DataFrame:
    """Read a catalogue from Parquet or CSV, normalising column names and casting numeric columns.

    If `id_column` is None, ids are generated at read time, so data splits depend on the file layout. With
    `keep_text`, Parquet string columns are left uncast, for callers that infer their types from the values.
    """
    is_parquet = _is_parquet(spark, path)
    df = _to_current_snapshot(
        spark.read.parquet(path) if is_parquet else read_csv_cells(spark, path),
        id_column,
    )
    if id_column is None:
        df = df.withColumn(
            catalogue.ID_COLUMN, F.monotonically_increasing_id().cast("string")
        )
    df = normalise_column_names(df, id_column or catalogue.ID_COLUMN)
    if id_column is None or not is_parquet:
        # Stage as Parquet, because jobs scan their input many times, mostly for a few columns.
        df = OutputFolder.at(spark, None, "input").store(
            "games", spread(df, catalogue.ID_COLUMN)
        )

    numeric_columns = [
        *catalogue.NUMERIC_COLUMNS,
        *filter_by_prefix(df.columns, catalogue.CATEGORY_PREFIX),
    ]
    if not is_parquet:
        df = infer_types(
            df,
            numeric_columns,
            texts=[catalogue.ID_COLUMN, *catalogue.TEXT_COLUMNS, catalogue.RATING],
        )
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and not keep_text
    ]
    casts = {
        name: to_number(column(name))
        for name in string_columns
        if name in numeric_columns
    }
    casts |= {
        name: column(name).cast("int")
        for name, dtype in df.dtypes
        if dtype == "boolean"
    }
    return _with_validated_ids(df.withColumns(casts))


def normalise_column_names(
    df: DataFrame, id_column: str = catalogue.ID_COLUMN
) -> DataFrame:
    """Rename known columns to their standard names, ignoring case and padding, and convert the rest to snake case.

    If another column is used as the id, the original game id column is dropped so it cannot become a feature.
    """
    game_id_position = find_header(df.columns, [catalogue.ID_COLUMN])
    if game_id_position not in (None, find_header(df.columns, [id_column])):
        df = df.drop(df.columns[game_id_position])
    candidates = {
        name: (name, *catalogue.HEADER_ALIASES.get(name, ()))
        for name in catalogue.COLUMN_TYPES
    }
    candidates |= {
        catalogue.ID_COLUMN: (id_column,),
        catalogue.RATING: catalogue.RATING_HEADERS,
    }
    if find_header(df.columns, [id_column]) is None:
        raise MissingColumnError(
            f"The input has no id column '{id_column}'; its columns are {df.columns}."
        )

    positions = {
        name: find_header(df.columns, headers) for name, headers in candidates.items()
    }
    names = {
        position: name for name, position in positions.items() if position is not None
    }
    for position, header in enumerate(df.columns):
        if position not in names:
            name = snake_case(header) or "column"
            names[position] = f"{name}_{position}" if name in names.values() else name
    return df.toDF(*(names[position] for position in range(len(names))))


def require_column(df: DataFrame, requested_name: str, description: str) -> str:
    """Resolve a user-supplied column name to its name in `df`, raising `MissingColumnError` if it is absent."""
    position = find_header(df.columns, [requested_name.strip()])
    if position is None:
        raise MissingColumnError(
            f"The input has no {description} '{requested_name}'; its columns are {df.columns}."
        )
    return df.columns[position]


def list_input_files(spark: SparkSession, path: str) -> list[str]:
    """List the files at `path` recursively, raising `MissingInputError` if there are none."""
    try:
        files = (
            spark.read.format("binaryFile")
            .load(path, recursiveFileLookup=True)
            .inputFiles()
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = []
    if not files:
        raise MissingInputError(f"There is no input at {path}.")
    return files


def _to_current_snapshot(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Return the current snapshot, dropping version and lineage columns other than `id_column`."""
    snapshot = (
        versions.get_current_snapshot(df)
        if set(versions.VERSION_TYPES) <= set(df.columns)
        else df
    )
    return snapshot.drop(
        *(
            name
            for name in (*versions.VERSION_TYPES, *catalogue.LINEAGE_COLUMNS)
            if name != id_column
        )
    )


def _with_validated_ids(games: DataFrame) -> DataFrame:
    """Cast ids to bigint and reject nulls and duplicates, as the id is the join key for labels, splits and predictions."""
    games = games.withColumn(
        catalogue.ID_COLUMN, F.col(catalogue.ID_COLUMN).try_cast("bigint")
    )
    violation = (
        games.groupBy(catalogue.ID_COLUMN)
        .count()
        .filter(F.isnull(catalogue.ID_COLUMN) | (F.col("count") > 1))
        .first()
    )
    if violation:
        reason = (
            "no whole number as id"
            if violation[0] is None
            else f"the id {violation[0]}"
        )
        raise InvalidInputError(
            f"Every game needs an id of its own, but {violation[1]} of them have {reason}."
        )
    return games


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return list_input_files(spark, path)[0].endswith(".parquet") or path.rstrip(
        "/"
    ).endswith(".parquet")
