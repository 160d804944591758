"""Feature selection, imputation and scaling for clustering games."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.errors import MissingColumnError
from ludomine.functions.names import numeric_columns, existing_columns
from ludomine.operators import splits
from ludomine.operators.cleaning import LOG_SUFFIX
from ludomine.operators.clustering import kmeans
from ludomine.operators.clustering.points import Points
from ludomine.operators.clustering.space import FeatureSpace, principal_coordinates
from ludomine.operators.distributed.batches import column_to_matrix
from ludomine.operators.distributed.quantiles import SeriesSummary, summarise_columns
from ludomine.plans.preparation import prepare_catalogue

MIN_FEATURE_VALUES = 50
N_SEGMENTS = 8


def exclusion_reason_by_name(
    name: str, columns: Sequence[str], include_ranks: bool = False
) -> str | None:
    """Return why a column is excluded from clustering by name, or None. Ranks are excluded as they leak the rating."""
    if name == catalogue.ID_COLUMN:
        return "identifier"
    if name == catalogue.RATING:
        return "target"
    if name + LOG_SUFFIX in columns:
        return "has_log"
    return (
        "rank" if name.startswith(catalogue.RANK_PREFIX) and not include_ranks else None
    )


def selection_status_by_values(summary: SeriesSummary) -> str:
    """Classify a candidate feature as sparse, constant or selected from its summary statistics."""
    if summary.n_values < MIN_FEATURE_VALUES:
        return "sparse"
    return "constant" if summary.is_constant else "selected"


def _summarise_candidates(
    games: DataFrame, include_ranks: bool = False
) -> dict[str, SeriesSummary]:
    candidates = [
        name
        for name in numeric_columns(games)
        if not exclusion_reason_by_name(name, games.columns, include_ranks)
    ]
    if not candidates:
        raise MissingColumnError("The input has no numeric column to cluster on.")
    return summarise_columns(games, candidates)


def _select_features(summaries: Mapping[str, SeriesSummary]) -> FeatureSpace:
    (n_rows,) = {summary.n_values + summary.n_missing for summary in summaries.values()}
    selected = {
        name: summary
        for name, summary in summaries.items()
        if selection_status_by_values(summary) == "selected"
    }
    return FeatureSpace.of(selected, n_rows)


@dataclass(frozen=True)
class GameSpace:
    """A prepared catalogue and the feature space fitted on it."""

    games: DataFrame
    space: FeatureSpace

    @classmethod
    def of_prepared(cls, games: DataFrame, include_ranks: bool = False) -> GameSpace:
        """Fit the feature space on the output of the preparation job."""
        return cls(games, _select_features(_summarise_candidates(games, include_ranks)))

    @classmethod
    def of_raw(
        cls,
        games: DataFrame,
        keep_language_ease: bool = False,
        include_ranks: bool = False,
    ) -> GameSpace:
        """Prepare a raw catalogue and fit the feature space, sharing the median scans between cleaning and scaling."""
        summaries = _summarise_candidates(
            prepare_catalogue(games, {}, keep_language_ease), include_ranks
        )
        fill_values = {
            name: summaries[name].median
            for name in existing_columns(games, catalogue.MEDIAN_IMPUTED_COLUMNS)
        }
        summaries |= {name: summaries[name].after_filling() for name in fill_values}
        return cls(
            prepare_catalogue(games, fill_values, keep_language_ease),
            _select_features(summaries),
        )

    @property
    def rows(self) -> DataFrame:
        """The games with an `id` column and a feature vector column `x`."""
        return self.games.withColumns(
            {"id": F.col(catalogue.ID_COLUMN), "x": self.space.point()}
        )

    @cached_property
    def points(self) -> Points:
        return Points.of(self.rows, len(self.space.features), self.space.n_rows)

    def segmentation(self) -> kmeans.KMeansModel:
        """Fit k-means to convergence, initialised from the first games of a seeded sample for reproducibility."""
        initial_centres = (
            splits.sample(self.points.rows, "id", N_SEGMENTS)
            .toArrow()
            .sort_by("sample_no")
        )
        return kmeans.fit_from_centres(self.points, column_to_matrix(initial_centres))

    def projection(self) -> DataFrame:
        """Project each game onto the first two principal components."""
        return self.games.select(
            catalogue.ID_COLUMN, *principal_coordinates(self.games, self.space)
        )

    def with_labels(self, labels: DataFrame, name: str = "cluster_id") -> DataFrame:
        """Join (`id`, `cluster_id`) labels to the prepared table, renaming `cluster_id` to `name`."""
        return self.games.join(
            labels.select("id", "cluster_id").toDF(catalogue.ID_COLUMN, name),
            catalogue.ID_COLUMN,
        )
