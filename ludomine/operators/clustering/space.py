"""The standardised feature space used for clustering, with cluster profiles and PCA projections."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomine.functions.names import column
from ludomine.functions.vectors import constant, name_at, weighted_mean
from ludomine.operators.distributed.quantiles import SeriesSummary
from ludomine.operators.scaling import ScalingParams

PROFILE_FEATURES = 12


@dataclass(frozen=True)
class FeatureSpace:
    """Feature names, their imputation and scaling parameters, and the number of rows used to fit them."""

    features: Sequence[str]
    scales: Sequence[ScalingParams]
    n_rows: int

    @classmethod
    def of(cls, summaries: Mapping[str, SeriesSummary], n_rows: int) -> FeatureSpace:
        """Create a feature space that median-imputes and standardises every summarised column."""
        return cls(
            list(summaries),
            [ScalingParams.standard(summary) for summary in summaries.values()],
            n_rows,
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> FeatureSpace:
        """Restore a feature space from the output of `dataclasses.asdict`."""
        return cls(
            data["features"],
            [ScalingParams(**scale) for scale in data["scales"]],
            data["n_rows"],
        )

    def filled(self) -> Column:
        """Return a row's imputed features in their original units."""
        return F.array(*self._each(ScalingParams.filled)).cast("array<double>")

    def point(self) -> Column:
        """Return a row's imputed and standardised features."""
        return F.array(*self._each(ScalingParams.scaled)).cast("array<double>")

    def along(self, axis: np.ndarray) -> Column:
        """Project a row's standardised features onto `axis`."""
        return sum(
            value * float(weight)
            for value, weight in zip(self._each(ScalingParams.scaled), axis)
        )

    def _each(
        self, transform: Callable[[ScalingParams, Column], Column]
    ) -> list[Column]:
        return [
            transform(scale, column(name))
            for name, scale in zip(self.features, self.scales)
        ]


def profile_clusters(
    labelled_df: DataFrame, space: FeatureSpace, n_features: int = PROFILE_FEATURES
) -> DataFrame:
    """Return each cluster's features whose mean is furthest from the global mean, in sample standard deviations."""
    bessel_correction = math.sqrt(space.n_rows / max(space.n_rows - 1, 1))
    index = F.col("index")
    global_mean = constant([scale.centre for scale in space.scales])[index]
    sample_stddev = constant(
        [scale.spread * bessel_correction for scale in space.scales]
    )[index]
    means_df = (
        labelled_df.select(
            "cluster_id", space.filled().alias("values"), F.lit(1).alias("w")
        )
        .groupBy("cluster_id")
        .agg(weighted_mean("values", "w", len(space.features)).alias("means"))
        .select("cluster_id", F.posexplode("means").alias("index", "cluster_mean"))
    )
    differences_df = means_df.select(
        "cluster_id",
        name_at(space.features, index).alias("feature"),
        "cluster_mean",
        global_mean.alias("global_mean"),
        (F.abs(F.col("cluster_mean") - global_mean) / sample_stddev).alias(
            "abs_z_diff"
        ),
    )
    rank = F.row_number().over(
        Window.partitionBy("cluster_id").orderBy(
            F.round("abs_z_diff", 9).desc(), "feature"
        )
    )
    return (
        differences_df.withColumn("place", rank)
        .filter(F.col("place") <= n_features)
        .drop("place")
    )


def principal_coordinates(
    df: DataFrame, space: FeatureSpace, n_components: int = 2
) -> list[Column]:
    """Return PCA projection columns `pc1`, `pc2`, ...; components beyond the feature count are null.

    Each component is signed so that its largest absolute loading is positive, with ties broken by feature name.
    """
    coordinates = [F.lit(None).cast("double")] * n_components
    if space.features:
        vectors_df = df.select(array_to_vector(space.point()).alias("x"))
        components = (
            PCA(k=min(n_components, len(space.features)), inputCol="x")
            .fit(vectors_df)
            .pc.toArray()
            .T
        )
        name_order = np.argsort(space.features)
        for index, component in enumerate(components):
            dominant_index = name_order[
                np.abs(component[name_order]).round(12).argmax()
            ]
            coordinates[index] = space.along(
                component * np.sign(component[dominant_index])
            )
    return [
        coordinate.alias(f"pc{index}")
        for index, coordinate in enumerate(coordinates, start=1)
    ]
