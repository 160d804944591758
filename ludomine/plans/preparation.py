"""Catalogue preparation: cleaning, column selection and log transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludomine import catalogue
from ludomine.functions.names import numeric_columns, filter_by_prefix
from ludomine.operators import cleaning
from ludomine.sources.tables import read_games

SMALL_INTEGER_COLUMNS = ("min_players", "max_players", "mfg_age_rec")


def repaired(games: DataFrame) -> DataFrame:
    """Replace placeholder values without imputing nulls, since models fit their own imputation."""
    return cleaning.apply_rules(games, catalogue.CLEANING_RULES)


def fit_fill_values(games: DataFrame) -> cleaning.FillValues:
    """Compute the medians used to impute missing player counts, complexity, playing time and age."""
    return cleaning.compute_median_fills(games, catalogue.CLEANING_RULES)


def clean_catalogue(
    games: DataFrame, fills: cleaning.FillValues | None = None
) -> DataFrame:
    """Replace placeholder values and impute nulls with `fills`, which defaults to the input's medians."""
    return cleaning.clean(
        games,
        catalogue.CLEANING_RULES,
        fit_fill_values(games) if fills is None else fills,
    )


def drop_unused_columns(
    cleaned_games: DataFrame, keep_language_ease: bool = False
) -> DataFrame:
    """Drop free-text and redundant columns, and the sparse language score unless `keep_language_ease` is set."""
    text_columns = [
        name
        for name, dtype in cleaned_games.dtypes
        if dtype == "string" and name != catalogue.RATING
    ]
    sparse_columns = () if keep_language_ease else catalogue.SPARSE_COLUMNS
    return cleaned_games.drop(
        *text_columns, *sparse_columns, *catalogue.REDUNDANT_COLUMNS
    )


def with_log_counts(games: DataFrame) -> DataFrame:
    """Add a log-transformed column for each heavy-tailed count column."""
    count_columns = filter_by_prefix(numeric_columns(games), catalogue.COUNT_PREFIX)
    return cleaning.add_log_columns(games, count_columns)


def prepare_catalogue(
    games: DataFrame,
    fills: cleaning.FillValues | None = None,
    keep_language_ease: bool = False,
) -> DataFrame:
    """Build the modelling table: clean the catalogue, drop unused columns and add log-transformed counts."""
    return with_log_counts(
        drop_unused_columns(clean_catalogue(games, fills), keep_language_ease)
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of replaced values, the replacement value and the change in mean for each cleaned column."""
    games = read_games(spark, data_dir)
    return cleaning.summarise_cleaning_impact(
        games, catalogue.CLEANING_RULES, fit_fill_values(games)
    )


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the flag and small integer columns with each column's mode."""
    columns = [*catalogue.FLAG_COLUMNS, *SMALL_INTEGER_COLUMNS]
    return cleaning.impute_mode(
        read_games(spark, data_dir).select(catalogue.ID_COLUMN, *columns), columns
    )
