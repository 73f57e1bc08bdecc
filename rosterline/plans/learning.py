"""Model training jobs. Supervised jobs save their predictions and holdout evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterline.models.duplicates import ranking_quality, score_pairs
from rosterline.models.imputation import (
    age_error,
    nationality_accuracy,
    predict_age,
    predict_nationality,
)
from rosterline.models.locations import cluster_points, extract_valid_coordinates
from rosterline.plans.defaults import resolve_output_folder
from rosterline.sources.stores import publish_table
from rosterline.sources.tables import read_table

logger = logging.getLogger(__name__)


def nationality_imputation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict each account's nationality from name and country, to impute the missing values that charts exclude."""
    predictions = predict_nationality(read_table(spark, data_dir, "user_profiles"))
    saved_predictions = _save_and_evaluate(
        predictions,
        nationality_accuracy,
        resolve_output_folder(spark, output, "nationality"),
    )
    return saved_predictions.drop("nationality")


def age_imputation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict each account's age without using its birth date, to impute missing or implausible values."""
    predictions = predict_age(read_table(spark, data_dir, "user_profiles"))
    return _save_and_evaluate(
        predictions, age_error, resolve_output_folder(spark, output, "age")
    ).drop("age")


def duplicate_account_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a duplicate-account classifier on the labelled pairs, then score all pairs."""
    scores = score_pairs(
        read_table(spark, data_dir, "reviewed_pairs"),
        read_table(spark, data_dir, "user_profiles"),
    )
    return _save_and_evaluate(
        scores, ranking_quality, resolve_output_folder(spark, output, "duplicates")
    ).drop("same_person")


def _save_and_evaluate(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], folder: str
) -> DataFrame:
    saved_predictions = publish_table(predictions, f"{folder}/predictions")
    metrics = publish_table(evaluate(saved_predictions), f"{folder}/quality")
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Quality on held-out rows, stored in %s/quality: %s",
            folder,
            metrics.first().asDict(),
        )
    return saved_predictions


def location_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 24
) -> DataFrame:
    """Cluster archived profiles by coordinates, to map user locations without relying on country names."""
    points = extract_valid_coordinates(read_table(spark, data_dir, "profile_archive"))
    return cluster_points(points, clusters).drop("lat", "lon")
