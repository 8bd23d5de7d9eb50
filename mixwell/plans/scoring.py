"""Score rows with Gaussians and mixtures. Invalid vectors get null scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, when

from mixwell.functions import density
from mixwell.functions.vectors import entries, is_valid_vector
from mixwell.operators.gaussians import (
    fit_class_mixture,
    compute_zca_matrix,
    fit_gaussian,
)
from mixwell.operators.missing import count_missing_features, impute
from mixwell.operators.scoring import score
from mixwell.sources.models import (
    MODEL_SCHEMA,
    save_model,
    load_saved_model,
    load_saved_models,
)
from mixwell.sources.tables import (
    POINT_DIM,
    read_table,
    create_small_df,
    overwrite_table,
    read_valid_points,
)
from mixwell.workspace import resolve_output_folder


def mahalanobis_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's squared Mahalanobis distance from the saved ``single`` Gaussian."""
    gaussian = load_saved_model(spark, data_dir, "single")
    distance = density.mahalanobis_sq(gaussian.means[0], gaussian.covs[0])
    return read_table(spark, data_dir, "points").select(
        "point_id", distance.alias("distance_sq")
    )


def gaussian_logpdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's log density under a full-rank and a singular Gaussian."""
    full_rank, singular = load_saved_models(spark, data_dir, "single", "flat").values()
    return read_table(spark, data_dir, "points").select(
        "point_id",
        density.normal_logpdf(full_rank.means[0], full_rank.covs[0]).alias(
            "log_density"
        ),
        density.normal_logpdf(singular.means[0], singular.covs[0]).alias(
            "log_density_flat"
        ),
    )


def gaussian_pdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's density under full, diagonal and scalar covariances.

    Also scores the first feature alone, under a normal with explicit parameters and under the
    standard normal.
    """
    gaussian = load_saved_model(spark, data_dir, "single")
    mean = gaussian.means[0]
    first_feature = when(
        is_valid_vector("features", POINT_DIM), F.slice("features", 1, 1)
    )
    points = read_table(spark, data_dir, "points").withColumn(
        "first_feature", first_feature
    )
    return points.select(
        "point_id",
        density.normal_pdf(mean, gaussian.covs[0]).alias("pdf_matrix"),
        density.normal_pdf(mean, [18, 16, 10]).alias("pdf_diag"),
        density.normal_pdf(mean, 16).alias("pdf_scalar"),
        density.normal_pdf(2.5, 0.5, vector="first_feature").alias("pdf_1d"),
        density.normal_pdf(vector="first_feature").alias("pdf_default"),
    )


def mixture_logpdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's log density under the current mixture."""
    points = read_table(spark, data_dir, "points")
    scored = score(points, load_saved_model(spark, data_dir), "log_density")
    return scored.select("point_id", "log_density")


def responsibilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute soft assignments: each valid point's posterior probability per current component."""
    scored = score(
        read_valid_points(spark, data_dir),
        load_saved_model(spark, data_dir),
        "responsibilities",
    )
    posteriors = posexplode("responsibilities").alias("component", "responsibility")
    return scored.select("point_id", posteriors)


def assign_cluster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each point's cluster and confidence to ``assignments``, partitioned by cluster."""
    points = read_table(spark, data_dir, "points")
    labelled = score(points, load_saved_model(spark, data_dir), "cluster", "confidence")
    saved_df = overwrite_table(
        labelled,
        resolve_output_folder(spark, output),
        "assignments",
        partition_by=["cluster"],
    )
    return saved_df.select("point_id", "source_id", "cluster", "confidence")


def score_wide_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wide vector's cluster, distance and log density under singular covariances."""
    score_columns = ("cluster", "distance_sq", "log_density")
    points = read_table(spark, data_dir, "wide_points")
    return score(
        points, load_saved_model(spark, data_dir, "wide"), *score_columns
    ).select("wide_id", *score_columns)


def impute_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clusters to incomplete points and impute missing features with expected values."""
    points = read_table(spark, data_dir, "points").withColumn(
        "n_missing", count_missing_features(POINT_DIM)
    )
    incomplete = points.filter(col("n_missing").between(1, POINT_DIM - 1))
    return impute(incomplete, load_saved_model(spark, data_dir)).select(
        "point_id", "n_missing", "cluster", *entries("features", POINT_DIM, "x")
    )


def whiten_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Whiten valid points to zero mean and identity covariance.

    Writes the ZCA transform to the ``whitening`` table.
    """
    points = read_valid_points(spark, data_dir)
    gaussian = fit_gaussian(points, POINT_DIM)
    mean = gaussian.means[0]
    matrix = compute_zca_matrix(gaussian)
    row = {"mean": mean.tolist(), "matrix": matrix.tolist()}
    transform_df = create_small_df(
        spark, [row], "mean array<double>, matrix array<array<double>>"
    )
    overwrite_table(transform_df, resolve_output_folder(spark, output), "whitening")
    whitened = points.withColumn("whitened", density.linear_map(mean, matrix))
    return whitened.select("point_id", *entries("whitened", POINT_DIM, "z"))


def gaussian_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one Gaussian per class label and predict the class of every valid point."""
    folder = resolve_output_folder(spark, output)
    points = read_valid_points(spark, data_dir)
    classes, model = fit_class_mixture(points, POINT_DIM, "label", "point_id", reg=1e-6)
    if model is None:
        overwrite_table(
            create_small_df(spark, [], f"{MODEL_SCHEMA}, classes array<int>"),
            folder,
            "model",
        )
        return points.selectExpr(
            "point_id", "label", "int(NULL) AS predicted", "double(NULL) AS probability"
        )
    save_model(spark, model, folder, classes=classes)
    return score(points, model, "cluster", "confidence").select(
        "point_id",
        "label",
        lit(classes)[col("cluster")].alias("predicted"),
        col("confidence").alias("probability"),
    )
