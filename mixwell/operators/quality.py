"""Cluster summaries and quality metrics for a mixture model over valid points.

Each metric reduces the table to a few rows per cluster with a partial aggregation. Windows and
joins run only on the aggregated rows.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    grouping_id,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    signum,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from mixwell.functions.density import distances_sq
from mixwell.functions.vectors import literal, trace
from mixwell.model import Mixture
from mixwell.operators.gaussians import with_factors
from mixwell.operators.moments import estimate_components, reestimate
from mixwell.operators.ranking import prefilter_bottom_n, get_top_n_per_group
from mixwell.operators.scoring import score


def find_exemplars(points: DataFrame, model: Mixture, n: int, row_id: str) -> DataFrame:
    """Each cluster's ``n`` distinct vectors nearest its mean, with their lowest id and copies."""
    scored = score(points.select(row_id, "features"), model, "cluster", "distance_sq")
    deduplicated = (
        prefilter_bottom_n(scored, ["cluster"], "distance_sq", "features", n)
        .groupBy("cluster", "features")
        .agg(
            F.min(row_id).alias(row_id),
            count("*").alias("n_copies"),
            F.min("distance_sq").alias("distance_sq"),
        )
    )
    return get_top_n_per_group(deduplicated, ["cluster"], ["distance_sq", row_id], n)


def compute_overlap(points: DataFrame, model: Mixture, sure: float) -> DataFrame:
    """Compute each component's ``mean_responsibility`` over the points of each cluster.

    ``n_uncertain`` counts the points whose confidence is below the threshold ``sure`` and for
    which that component is the second most probable.
    """
    components = range(model.k)
    other_joints_sql = ", ".join(
        f"IF(cluster = {j}, NULL, log_joint[{j}])" for j in components
    )
    runner_up = array_position("others", array_max("others")) - 1
    cluster_stats = (
        score(points, model, "cluster", "confidence", "log_joint", "responsibilities")
        .selectExpr("*", f"array({other_joints_sql}) AS others")
        .withColumn("rival", when(col("confidence") < sure, runner_up))
        .groupBy("cluster")
        .agg(
            count("*").alias("n_points"),
            array(*(avg(col("responsibilities")[j]) for j in components)).alias(
                "shares"
            ),
            array(*(count_if(col("rival") == j) for j in components)).alias("rivals"),
        )
    )
    per_component = posexplode("shares").alias("component", "mean_responsibility")
    return cluster_stats.select("*", per_component).select(
        "cluster",
        "component",
        "n_points",
        "mean_responsibility",
        col("rivals")[col("component")].alias("n_uncertain"),
    )


def coverage(
    points: DataFrame, model: Mixture, thresholds: Mapping[int, float]
) -> DataFrame:
    """Count each cluster's points within each level's squared Mahalanobis distance threshold."""
    distance = col("distance_sq")
    level_counts = (
        struct(lit(level).alias("level"), count_if(distance <= limit).alias("n_inside"))
        for level, limit in thresholds.items()
    )
    cluster_stats = (
        score(points, model, "cluster", "distance_sq")
        .groupBy("cluster")
        .agg(
            count("*").alias("n_points"),
            avg(distance).alias("mean_distance_sq"),
            array(*level_counts).alias("levels"),
        )
    )
    share = (col("n_inside") / col("n_points")).alias("share")
    return cluster_stats.select("*", inline("levels")).select(
        "cluster", "level", "n_points", "n_inside", share, "mean_distance_sq"
    )


def compute_label_agreement(
    points: DataFrame, models: Mapping[str, Mixture], label_col: str
) -> DataFrame:
    """Compute purity, adjusted Rand index and normalised mutual information for each model.

    Clusters are compared against ``label_col``, excluding unlabelled points. A metric with a zero
    denominator is null.
    """
    labelled = points.filter(col(label_col).isNotNull())
    for index, model in enumerate(models.values()):
        labelled = score(labelled, model, "cluster", prefix=f"_{index}_")
    per_model = (
        struct(lit(name).alias("model_name"), col(f"_{index}_cluster").alias("cluster"))
        for index, name in enumerate(models)
    )
    assignments = labelled.select(
        col(label_col).alias("class"), inline(array(*per_model))
    )
    contingency = assignments.groupBy("model_name", "cluster", "class").count()
    names = points.sparkSession.range(1).select(
        explode(lit(list(models))).alias("model_name")
    )
    return names.join(
        _compute_agreement_metrics(contingency), "model_name", "left"
    ).fillna({"n_points": 0})


def _compute_agreement_metrics(contingency: DataFrame) -> DataFrame:
    """Compute each model's metrics from its contingency table's cells, marginals and total."""
    counts = contingency.cube("model_name", "cluster", "class").agg(
        grouping_id().alias("level"),
        F.sum("count").alias("n"),
        F.max("count").alias("largest"),
    )

    def sum_by_level(term: str) -> list[Column]:
        """Sum ``term`` at each grouping level: cell, cluster, class and grand total."""
        return [
            expr(f"sum({term}) FILTER (WHERE level = {level})") for level in range(4)
        ]

    n_points = sum_by_level("n")[3]
    n_majority = sum_by_level("largest")[1]
    cell_pairs, cluster_pairs, class_pairs, total_pairs = sum_by_level(
        "n * (n - 1D) / 2"
    )
    expected = cluster_pairs * try_divide(class_pairs, total_pairs)
    adjusted_rand = try_divide(
        cell_pairs - expected, (cluster_pairs + class_pairs) / 2 - expected
    )
    *level_sums, total_sum = sum_by_level("n * ln(n)")
    joint_entropy, cluster_entropy, class_entropy = (total_sum - s for s in level_sums)
    entropy_sum = cluster_entropy + class_entropy
    return counts.groupBy("model_name").agg(
        n_points.alias("n_points"),
        (n_majority / n_points).alias("purity"),
        adjusted_rand.alias("adjusted_rand"),
        try_divide(entropy_sum - joint_entropy, entropy_sum / 2).alias("nmi"),
    )


def with_silhouette(points: DataFrame, model: Mixture) -> DataFrame:
    """Add ``cluster`` and each point's exact ``silhouette`` under squared Euclidean distance.

    The mean squared distance to a cluster's points is the squared distance to their centroid plus
    their variance, so two passes suffice and no pairwise comparison is needed.
    """
    clusters, stats = reestimate(points, model, hard=True)
    sizes = np.rint(clusters.weights * stats.n_points)
    variances = np.linalg.trace(clusters.covs)
    assigned = col("cluster")

    def mean_distance_to(cluster: Column | int) -> Column:
        return col("_to_centroid")[cluster] + literal(variances)[cluster]

    cluster_size = literal(sizes)[assigned]
    intra_distance = try_divide(
        mean_distance_to(assigned) * cluster_size, cluster_size - 1
    )
    inter_distances = [
        when(assigned != j, mean_distance_to(j)) for j in np.flatnonzero(sizes).tolist()
    ]
    min_inter_distance = array_min(array(*inter_distances).cast("array<double>"))
    silhouette = try_divide(col("_out") - col("_in"), greatest("_in", "_out"))
    return (
        score(points, model, "cluster")
        .withColumn("_to_centroid", distances_sq(Mixture.around(clusters.means)))
        .withColumns({"_in": intra_distance, "_out": min_inter_distance})
        .withColumn("silhouette", coalesce(silhouette, lit(0.0)))
        .drop("_to_centroid", "_in", "_out")
    )


def compute_cluster_transitions(
    points: DataFrame, old_model: Mixture, new_model: Mixture
) -> DataFrame:
    """Compute the point count and mean log-density gain for each old-to-new cluster transition."""
    scored = score(points, old_model, "cluster", "log_density", prefix="old_")
    scored = score(scored, new_model, "cluster", "log_density", prefix="new_")
    transitions = scored.groupBy("old_cluster", "new_cluster").agg(
        count("*").alias("n_points"),
        avg(col("new_log_density") - col("old_log_density")).alias("mean_gain"),
    )
    window = Window.partitionBy("old_cluster")
    rank = row_number().over(window.orderBy(desc("n_points"), "new_cluster"))
    return transitions.select(
        "old_cluster",
        "new_cluster",
        "n_points",
        (col("n_points") / F.sum("n_points").over(window)).alias("share_of_old"),
        "mean_gain",
        (rank == 1).alias("is_successor"),
    )


def compute_principal_axes(points: DataFrame, model: Mixture, n_axes: int) -> DataFrame:
    """Compute each cluster's principal axes, with a zero-based ``axis`` and its ``variance``.

    ``explained`` is the explained variance ratio, and ``loadings`` is the unit eigenvector, signed
    so that its largest-magnitude entry is positive.
    """
    clusters = estimate_components(points, model, hard=True).filter("soft_count > 0")
    # Colouring matrix columns are the axes scaled by their standard deviation, in ascending order.
    axes = (
        with_factors(clusters.select("component", "cov"), "rank", "colouring")
        .withColumn("axis", explode(sequence(lit(0), lit(n_axes - 1))))
        .filter(col("axis") < col("rank"))
        .withColumn(
            "scaled", expr("transform(colouring, line -> element_at(line, -1 - axis))")
        )
        .withColumn("lengths", transform("scaled", lambda value: F.abs(value)))
        .withColumn(
            "variance", expr("aggregate(scaled, 0D, (so_far, v) -> so_far + v * v)")
        )
    )
    largest_entry = expr("scaled[array_position(lengths, array_max(lengths)) - 1]")
    return axes.withColumn("unit", signum(largest_entry) * sqrt("variance")).select(
        col("component").alias("cluster"),
        "axis",
        "variance",
        (col("variance") / trace("cov")).alias("explained"),
        transform("scaled", lambda value: value / col("unit")).alias("loadings"),
    )
