"""Rating class labels for games."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.functions.cells import indicator
from ludomine.functions.labels import RATING_CLASSES, rating_class
from ludomine.operators.profiling import value_counts
from ludomine.sources.tables import read_games, require_column

logger = logging.getLogger(__name__)


def with_rating_class(games: DataFrame) -> DataFrame:
    """Add a `rating_class` column, which is null where the rating cannot be parsed."""
    rating = F.col(require_column(games, catalogue.RATING, "rating column"))
    return games.withColumn("rating_class", rating_class(rating.cast("string")))


def filter_labelled(games: DataFrame) -> DataFrame:
    """Add `rating_class` and drop games where it is null."""
    return with_rating_class(games).filter(F.isnotnull("rating_class"))


def count_labelled_and_dropped(games: DataFrame) -> tuple[int, int]:
    """Return the number of labelled games and the number dropped for having no rating class."""
    return tuple(
        with_rating_class(games)
        .agg(F.count("rating_class"), F.count_if(F.isnull("rating_class")))
        .first()
    )


def rating_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ratings to classes, one-hot encode them and log how many unlabelled games are dropped."""
    games = read_games(spark, data_dir)
    n_labelled, n_dropped = count_labelled_and_dropped(games)
    level = logging.WARNING if n_dropped else logging.INFO
    logger.log(
        level,
        "Dropped %d games without a rating class; %d remain.",
        n_dropped,
        n_labelled,
    )
    indicators = [
        indicator(F.col("rating_class") == name).alias(f"is_{name}")
        for name in RATING_CLASSES
    ]
    return filter_labelled(games).select(
        catalogue.ID_COLUMN, "rating_class", *indicators
    )


def rating_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw rating value with its class and frequency."""
    rating_counts = with_rating_class(
        value_counts(read_games(spark, data_dir), [catalogue.RATING], "n_games")
    )
    is_kept = F.isnotnull("rating_class").alias("is_kept")
    return rating_counts.select(
        catalogue.RATING, "rating_class", is_kept, "n_games", "pct"
    )
