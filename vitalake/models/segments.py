"""K-means segmentation of departments by cause-of-death shares, and transitions between segments."""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    ElementwiseProduct,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from vitalake.functions.sql import Sql, null_unless, literal, literals, map_lookup
from vitalake.models.features import SHARE_COLUMNS, SHARE_TABLES
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.sizing import cached
from vitalake.session import map_concurrently

POINTS_PER_BLOCK = 10_000
_POINT_KEY = ("departamento", "periodo")


@dataclass(frozen=True)
class SegmentSettings:
    """K-means hyperparameters. Each random start runs to convergence or ``max_iterations``; the best is kept."""

    segments: int = 4
    starts: int = 10
    max_iterations: int = 300
    seed: int = 42


def _fit_scaler(shares: DataFrame) -> tuple[PipelineModel, int]:
    """Fit a scaler that standardises chapters with deaths in both periods and zeroes out the rest.

    A cause present in only one period, such as COVID-19, would by itself separate the points by period.
    Returns the fitted pipeline and the number of points.
    """
    in_both_periods = (
        " AND ".join(
            f"bool_or(periodo = {literal(period)} AND {column} > 0)"
            for period in SHARE_TABLES
        )
        for column in SHARE_COLUMNS
    )
    num_points, shared_mask = aggregate(
        shares, points="count(*)", shared=f"array({', '.join(in_both_periods)})"
    ).first()
    # StandardScaler uses the sample standard deviation; rescale to the population standard deviation.
    correction = math.sqrt(num_points / (num_points - 1)) if num_points > 1 else 1.0
    weights = [correction if is_shared else 0.0 for is_shared in shared_mask]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="shares"),
            StandardScaler(inputCol="shares", outputCol="scaled", withMean=True),
            ElementwiseProduct(
                inputCol="scaled", outputCol="features", scalingVec=weights
            ),
        ]
    )
    return pipeline.fit(shares), num_points


def _build_cluster_labeler(cluster_expr: Sql) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {cluster_expr} AS cluster FROM __THIS__"
    )


def _fit_clusters(points: DataFrame, settings: SegmentSettings) -> list[Transformer]:
    """Return the lowest-cost k-means model and a stage that relabels clusters by their smallest member key."""
    k = min(settings.segments, points.select("features").distinct().count())
    if k == 1:
        return [_build_cluster_labeler("0")]
    # Spark fails if it finds fewer than k initial centres, and each init step adds at least one.
    kmeans = KMeans(k=k, initSteps=k - 1, maxIter=settings.max_iterations, tol=0.0)
    seeds = range(settings.seed, settings.seed + settings.starts)
    models = map_concurrently(
        points.sparkSession, lambda seed: kmeans.fit(points, {kmeans.seed: seed}), seeds
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    min_keys = aggregate(
        best_model.transform(points),
        "prediction",
        first=f"min(({', '.join(_POINT_KEY)}))",
    )
    cluster_ids = [
        row.prediction for row in sorted(min_keys.collect(), key=lambda row: row.first)
    ]
    return [
        best_model,
        _build_cluster_labeler(
            map_lookup(
                "prediction",
                {cluster_id: label for label, cluster_id in enumerate(cluster_ids)},
            )
        ),
    ]


def fit_segments(shares: DataFrame, settings: SegmentSettings) -> PipelineModel:
    """Cluster the rows of both periods together; the model adds ``features`` and ``cluster``.

    The scaler cannot be fitted on empty input, so in that case the model assigns every row to cluster 0.
    """
    if shares.isEmpty():
        return PipelineModel([_build_cluster_labeler("0")])
    scaler, num_points = _fit_scaler(shares)
    # Initial centres are sampled per partition, so fixed partitioning and order make the fit reproducible.
    partitioned_df = shares.repartition(
        math.ceil(num_points / POINTS_PER_BLOCK), *_POINT_KEY
    )
    scaled_df = scaler.transform(partitioned_df.sortWithinPartitions(*_POINT_KEY))
    with cached(project(scaled_df, *_POINT_KEY, "features")) as points:
        return PipelineModel([*scaler.stages, *_fit_clusters(points, settings)])


def silhouette(
    clustered_df: DataFrame, points_per_block: int = POINTS_PER_BLOCK
) -> float | None:
    """Return the mean silhouette score using Euclidean distance, or None with fewer than two clusters.

    Spark's evaluator uses squared distances, which gives different scores. The exact score needs
    all pairwise distances. To avoid a row per pair, each task compares two bounded blocks and
    returns, for each point in the first, its summed distance to each cluster's points in the second.
    """
    sizes = [
        size
        for _, size in sorted(
            aggregate(clustered_df, "cluster", size="count(*)").collect()
        )
    ]
    if len(sizes) < 2:
        return None
    num_blocks = math.ceil(sum(sizes) / points_per_block)
    explode_blocks = f"explode(sequence(0L, {num_blocks - 1}))"
    points = project(
        clustered_df.withColumn("point", vector_to_array("features")),
        *_POINT_KEY,
        "cluster",
        "point",
        block=f"pmod(xxhash64({', '.join(_POINT_KEY)}), {num_blocks})",
    )
    point_blocks = aggregate(points, "block", others="collect_list((cluster, point))")
    replicated_blocks = project(
        point_blocks, "others", other_block="block", block=explode_blocks
    )
    joined_df = with_columns(points, other_block=explode_blocks).join(
        replicated_blocks.hint("shuffle_hash"), ["block", "other_block"]
    )
    squared_diffs = "zip_with(point, other.point, (a, b) -> (a - b) * (a - b))"
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square))"
    distance_sums = (
        f"sum(aggregate(others, 0D, (total, other) -> total + if(other.cluster = {cluster_id}, {distance}, 0)))"
        for cluster_id in range(len(sizes))
    )
    points = aggregate(
        joined_df, *_POINT_KEY, "cluster", sums=f"array({', '.join(distance_sums)})"
    )

    sizes_sql = f"array({literals(sizes)})"
    mean_distances = project(
        points,
        own=f"try_divide(sums[cluster], {sizes_sql}[cluster] - 1)",
        nearest=f"array_min(transform(sums, (sum, at) -> {null_unless(f'sum / {sizes_sql}[at]', 'at <> cluster')}))",
    )
    score = "coalesce(try_divide(nearest - own, greatest(nearest, own)), 0)"
    return aggregate(mean_distances, silhouette=f"avg({score})").first().silhouette


def compute_segment_transitions(segments: DataFrame) -> DataFrame:
    """Return each department's segment in the pre and post periods, with the size of each segment.

    A department with deaths in only one period counts as changed.
    """
    cluster_columns = {
        f"cluster_{period}": f"max(cluster) FILTER (WHERE periodo = {literal(period)})"
        for period in SHARE_TABLES
    }
    transitions = aggregate(segments, "departamento", **cluster_columns)
    for period in SHARE_TABLES:
        period_df = segments.filter(f"periodo = {literal(period)}")
        sizes = aggregate(period_df, "cluster", size="count(*)").toDF(
            f"cluster_{period}", f"size_{period}"
        )
        transitions = transitions.join(sizes, f"cluster_{period}", "left")
    return project(
        transitions,
        "departamento",
        "cluster_pre",
        "cluster_post",
        in_both="cluster_pre IS NOT NULL AND cluster_post IS NOT NULL",
        cambio="coalesce(cluster_pre <> cluster_post, true)",
        size_pre="size_pre",
        size_post="size_post",
    )
