"""Game clustering: feature selection, k-means, DBSCAN, Ward linkage and cluster evaluation metrics."""

from __future__ import annotations

import itertools
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.functions.names import numeric_columns
from ludomine.functions.vectors import name_at
from ludomine.operators import splits
from ludomine.operators.clustering import grids, kmeans, silhouette, ward
from ludomine.operators.clustering.dbscan import (
    DensityGrid,
    Neighbourhoods,
    dbscan,
    k_distance_curves,
)
from ludomine.operators.clustering.points import (
    NOISE,
    assign_cluster_ids,
    explode_labellings,
)
from ludomine.operators.clustering.space import profile_clusters
from ludomine.operators.clustering.validity import (
    Clusters,
    adjusted_rand,
    centroid_indices,
)
from ludomine.operators.distributed.quantiles import summarise_columns
from ludomine.operators.profiling import value_counts
from ludomine.operators.scaling import scale_by_index
from ludomine.plans.game_space import (
    N_SEGMENTS,
    GameSpace,
    exclusion_reason_by_name,
    selection_status_by_values,
)
from ludomine.plans.labels import with_rating_class
from ludomine.plans.preparation import prepare_catalogue
from ludomine.runtime import run_concurrently, materialise, create_small_table
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.tables import read_games

K_RANGE = range(2, 13)
SAMPLE_SIZE = 1500
DENSITY_GRID = DensityGrid(
    min_samples=(5, 10, 20), eps=tuple(tenths / 10 for tenths in range(3, 26, 2))
)
DENSITY_SETTING = DensityGrid(min_samples=(5,), eps=(1.5,))

# Map operator column names to the names used in catalogue reports.
REPORT_COLUMN_RENAMES = {
    "id": catalogue.ID_COLUMN,
    "size": "n_games",
    "n_points": "n_games",
}


def _load_game_space(spark: SparkSession, data_dir: str) -> GameSpace:
    return GameSpace.of_raw(read_games(spark, data_dir))


def _with_family_cluster_id(games: DataFrame) -> DataFrame:
    """Add a `cluster_id` per family, ordered by family name. Games without a family are labelled as noise."""
    families = games.withColumns(
        {"labelling": F.lit(0), "cluster": F.col(catalogue.FAMILY_COLUMN)}
    )
    return assign_cluster_ids(families, "cluster").drop("labelling", "cluster")


def _load_family_space(spark: SparkSession, data_dir: str) -> GameSpace:
    """Load games with their family's `cluster_id`. Nulls are kept because the feature space imputes them."""
    games = read_games(spark, data_dir)
    game_space, labelled_games = run_concurrently(
        spark, lambda: GameSpace.of_raw(games), lambda: _with_family_cluster_id(games)
    )
    return GameSpace(prepare_catalogue(labelled_games, fills={}), game_space.space)


def _load_family_clusters(spark: SparkSession, data_dir: str) -> Clusters:
    family_space = _load_family_space(spark, data_dir)
    members = (
        family_space.rows.filter(F.col("cluster_id") != NOISE)
        .groupBy(F.col("cluster_id").cast("bigint").alias("cluster"), "x")
        .agg(
            F.min("id").alias("id"),
            F.count("*").cast("double").alias("w"),
            F.lit(0).alias("labelling"),
        )
    )
    return Clusters.of(materialise(members), len(family_space.space.features))


def _assign_segments(game_space: GameSpace, model: kmeans.KMeansModel) -> Clusters:
    label_columns = {
        "labelling": F.lit(0),
        "cluster": model.cluster_of(F.col("x")).cast("bigint"),
    }
    return Clusters.of(
        materialise(game_space.points.distinct.withColumns(label_columns)),
        game_space.points.width,
    )


def _silhouette_report(cluster_scores: DataFrame) -> DataFrame:
    cluster_id = F.col("cluster").cast("int").alias("cluster_id")
    return cluster_scores.select(
        cluster_id, "size", "silhouette", "overall_silhouette"
    ).withColumnsRenamed(REPORT_COLUMN_RENAMES)


def cluster_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select clustering features from the prepared catalogue and report why other numeric columns are excluded."""
    games = prepare_catalogue(read_games(spark, data_dir))
    selection_rows = [
        (
            name,
            summary.n_values,
            exclusion_reason_by_name(name, games.columns)
            or selection_status_by_values(summary),
        )
        for name, summary in summarise_columns(
            games, numeric_columns(games), shares=()
        ).items()
    ]
    return create_small_table(
        spark, selection_rows, "feature string, n_values bigint, verdict string"
    )


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed and standardised values, with one row per game and clustering feature."""
    game_space = _load_game_space(spark, data_dir)
    space, index = game_space.space, F.col("index")
    long_df = game_space.games.select(
        catalogue.ID_COLUMN, F.posexplode(space.filled()).alias("index", "filled_value")
    )
    z_score = scale_by_index(F.col("filled_value"), index, space.scales)
    return long_df.select(
        catalogue.ID_COLUMN,
        name_at(space.features, index).alias("feature"),
        "filled_value",
        z_score.alias("z"),
    )


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of exactly 1,500 games without replacement."""
    games = read_games(spark, data_dir).select(
        catalogue.ID_COLUMN, "game_name", catalogue.RATING
    )
    sample = splits.sample(games, catalogue.ID_COLUMN, SAMPLE_SIZE)
    return sample.select(
        catalogue.ID_COLUMN, "sample_no", "game_name", catalogue.RATING
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project games onto the first two principal components of the standardised features, for plotting clusters."""
    return _load_game_space(spark, data_dir).projection()


def kmeans_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with 20 initialisations for each k from 2 to 12, score the results and select k."""
    return grids.search_kmeans(_load_game_space(spark, data_dir).points, K_RANGE).table(
        spark
    )


def kmeans_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign games to eight k-means clusters and write the prepared table with the cluster label added."""
    game_space = _load_game_space(spark, data_dir)
    k = min(N_SEGMENTS, game_space.points.n_distinct)
    model = (
        kmeans.fit_best_of_starts(game_space.points, [k])[k]
        if k
        else kmeans.KMeansModel.around([[]])
    )
    labels = assign_cluster_ids(
        model.assign(game_space.points.rows).withColumn("labelling", F.lit(k)), "id"
    )
    output = OutputFolder.at(spark, output_dir, "kmeans")
    output.write_reports(
        {"games_with_kmeans_labels": game_space.with_labels(labels, "cluster_kmeans")}
    )
    return labels.select("id", "cluster_id", "distance").withColumnsRenamed(
        REPORT_COLUMN_RENAMES
    )


def kmeans_from_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means to convergence with fixed games as initial centroids, so the segmentation is reproducible."""
    game_space = _load_game_space(spark, data_dir)
    labels = game_space.segmentation().assign(game_space.points.rows)
    return labels.select("id", "cluster", "distance").toDF(
        catalogue.ID_COLUMN, "cluster_id", "distance"
    )


def k_distance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort games by distance to their k-th nearest point; the curve's knee suggests a DBSCAN `eps`."""
    k_values = DENSITY_GRID.min_samples
    neighbourhoods = Neighbourhoods.find(
        _load_game_space(spark, data_dir).points, max(k_values), with_ids=False
    )
    return k_distance_curves(neighbourhoods, k_values).withColumnsRenamed(
        REPORT_COLUMN_RENAMES
    )


def dbscan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster games with DBSCAN, labelling unclustered games as noise."""
    points = _load_game_space(spark, data_dir).points
    neighbourhoods = Neighbourhoods.find(
        points, max(DENSITY_SETTING.min_samples), max(DENSITY_SETTING.eps)
    )
    return grids.label_by_density(
        points, dbscan(neighbourhoods, DENSITY_SETTING)
    ).withColumnsRenamed(REPORT_COLUMN_RENAMES)


def dbscan_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 36 DBSCAN parameter combinations and select the best."""
    points = _load_game_space(spark, data_dir).points
    neighbourhoods = Neighbourhoods.find(
        points, max(DENSITY_GRID.min_samples), max(DENSITY_GRID.eps)
    )
    return grids.search_density(neighbourhoods, DENSITY_GRID).table(spark)


def ward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every game by cutting the Ward hierarchy into 2 to 12 nested clusters."""
    points = _load_game_space(spark, data_dir).points
    labels = assign_cluster_ids(
        explode_labellings(points.for_all_rows(ward.cut_hierarchy(points, K_RANGE))),
        "id",
    )
    return labels.select("labelling", "id", "cluster_id").toDF(
        "k", catalogue.ID_COLUMN, "cluster_id"
    )


def ward_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cut of the Ward hierarchy and select the number of clusters."""
    return grids.search_ward(_load_game_space(spark, data_dir).points, K_RANGE).table(
        spark
    )


def ward_sample_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact Ward linkage tree of the seeded sample, for plotting a dendrogram."""
    points_df = _load_game_space(spark, data_dir).rows.select("id", "x")
    return ward.sample_tree(points_df, SAMPLE_SIZE).withColumnsRenamed(
        REPORT_COLUMN_RENAMES
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per family, treating games without a family as noise."""
    sizes = _with_family_cluster_id(
        value_counts(read_games(spark, data_dir), [catalogue.FAMILY_COLUMN], "n_games")
    )
    return sizes.select("cluster_id", catalogue.FAMILY_COLUMN, "n_games", "pct")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each family by the twelve features in which it differs most from the full catalogue."""
    family_space = _load_family_space(spark, data_dir)
    return profile_clusters(family_space.games, family_space.space)


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cluster of the reproducible segmentation by its twelve most distinctive features."""
    game_space = _load_game_space(spark, data_dir)
    cluster_id = game_space.segmentation().cluster_of(game_space.space.point())
    return profile_clusters(
        game_space.games.withColumn("cluster_id", cluster_id), game_space.space
    )


def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score for each family."""
    return _silhouette_report(
        silhouette.exact_by_cluster(_load_family_clusters(spark, data_dir))
    )


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score for each cluster of the reproducible segmentation in linear time."""
    game_space = _load_game_space(spark, data_dir)
    return _silhouette_report(
        silhouette.estimate_by_cluster(
            _assign_segments(game_space, game_space.segmentation())
        )
    )


def centroid_validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin and Calinski-Harabasz indices, treating families as clusters."""
    return centroid_indices(_load_family_clusters(spark, data_dir)).agg(
        F.zeroifnull(F.max("n_points")).alias("n_games"),
        F.zeroifnull(F.max("n_clusters")).alias("n_clusters"),
        *(F.max(name).alias(name) for name in ("davies_bouldin", "calinski_harabasz")),
    )


def cluster_rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating class distribution of each reproducible segment. The class is not a clustering feature."""
    game_space = _load_game_space(spark, data_dir)
    games = with_rating_class(game_space.segmentation().assign(game_space.rows)).fillna(
        "none", ["rating_class"]
    )
    counts = games.groupBy(F.col("cluster").alias("cluster_id"), "rating_class").agg(
        F.count("*").alias("n_games")
    )
    share = F.col("n_games") / F.sum("n_games").over(Window.partitionBy("cluster_id"))
    base_rate = (
        F.sum("n_games").over(Window.partitionBy("rating_class"))
        / game_space.space.n_rows
    )
    return counts.withColumns({"share_of_cluster": share, "lift": share / base_rate})


def optional_features_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the reproducible segmentation changes when the language score or rank features are included."""
    games = read_games(spark, data_dir)
    option_grid = list(itertools.product((False, True), repeat=2))

    def fit_segmentation(
        keep_language_ease: bool, include_ranks: bool
    ) -> tuple[list, Column]:
        game_space = GameSpace.of_raw(games, keep_language_ease, include_ranks)
        if not game_space.space.features:
            return [0, None, None, None, None], F.lit(0)
        model = game_space.segmentation()
        validity_df = centroid_indices(_assign_segments(game_space, model))
        metrics = validity_df.select(
            "n_clusters", "within_ss", "davies_bouldin", "calinski_harabasz"
        ).first()
        return [len(game_space.space.features), *metrics], model.cluster_of(
            game_space.space.point()
        )

    metric_rows, cluster_columns = zip(
        *run_concurrently(
            spark, *(partial(fit_segmentation, *options) for options in option_grid)
        )
    )
    # Each feature space imputes its own nulls, so all four variants can share one unimputed DataFrame.
    labelled_games = prepare_catalogue(games, {}, keep_language_ease=True).select(
        F.array(*cluster_columns).alias("clusters")
    )
    contingency_tables = np.zeros((len(option_grid), N_SEGMENTS, N_SEGMENTS), np.int64)
    for labels, n_games in labelled_games.groupBy("clusters").count().collect():
        contingency_tables[np.arange(len(option_grid)), labels[0], labels] += n_games
    ari_scores = (
        adjusted_rand(table) if n_features else None
        for table, (n_features, *_) in zip(contingency_tables, metric_rows)
    )
    return create_small_table(
        spark,
        [
            (*options, *metrics, ari)
            for options, metrics, ari in zip(option_grid, metric_rows, ari_scores)
        ],
        "keep_language_ease boolean, include_ranks boolean, n_features int, n_clusters int, inertia double, "
        "davies_bouldin double, calinski_harabasz double, adjusted_rand double",
    )
