"""Test that models beat simple baselines on held-out rows, avoid test set leakage, and handle edge cases."""

import re
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterline.models.duplicates import score_pairs
from rosterline.models.imputation import predict_age, predict_nationality
from rosterline.models.locations import cluster_points
from rosterline.plans import learning
from rosterline.sources.tables import read_table
from tests.made_up import append_rows
from tests.support import to_row_multiset, make_df, leaf, records, read_table_rows

TEST_SPLIT_PREDICATE = "right(id, 1) IN ('0', '1', '2', '3')"


def get_expected_split(is_labelled, key):
    if not is_labelled:
        return "unlabelled"
    return "test" if key.endswith(tuple("0123")) else "train"


def join_input_by_split(result_df, input_rows, join_key):
    """Join result rows to input rows and group by split, checking that each input row appears exactly once."""
    unmatched_rows = {row[join_key]: row for row in input_rows}
    rows_by_split = defaultdict(list)
    for row in records(result_df):
        rows_by_split[row["split"]].append(row | unmatched_rows.pop(row[join_key]))
    assert not unmatched_rows
    return rows_by_split


def read_quality_metrics(spark, output_dir):
    return spark.read.parquet(str(output_dir / "quality")).first()


def test_nationality_imputation_beats_country_mode_baseline(spark, data_dir, tmp_path):
    rows_by_split = join_input_by_split(
        learning.nationality_imputation(spark, data_dir, output=tmp_path),
        read_table_rows(data_dir, "user_profiles"),
        "id",
    )
    counts_by_country = defaultdict(Counter)
    for row in rows_by_split["train"]:
        counts_by_country[row["country"]][row["nationality"]] += 1
    train_labels = {row["nationality"] for row in rows_by_split["train"]}
    for row in sum(rows_by_split.values(), []):
        assert row["split"] == get_expected_split(row["nationality"], row["id"])
        assert row["predicted"] in train_labels and 0 <= row["confidence"] <= 1

    accuracy = mean(
        row["predicted"] == row["nationality"] for row in rows_by_split["test"]
    )
    assert read_quality_metrics(spark, tmp_path).accuracy == pytest.approx(accuracy)
    if len(rows_by_split["test"]) >= 200:
        mode_by_country = {
            country: counts.most_common(1)[0][0]
            for country, counts in counts_by_country.items()
        }
        assert accuracy >= 0.05 + mean(
            mode_by_country.get(row["country"]) == row["nationality"]
            for row in rows_by_split["test"]
        )


def test_nationality_prediction_supports_high_cardinality_labels(spark):
    rows = [
        (f"{n}-{digit}", f"N{n}", f"Land {n}", "Ana", "Berg")
        for n in range(600)
        for digit in "0456789"
    ]
    accounts_df = make_df(
        spark,
        rows,
        "id STRING, nationality STRING, country STRING, first STRING, last STRING",
    )
    assert (
        predict_nationality(accounts_df)
        .filter("NOT predicted <=> nationality")
        .isEmpty()
    )


def test_uninformative_names_do_not_override_country_mode(spark, sample_dir, tmp_path):
    accounts = read_table_rows(sample_dir, "user_profiles")
    permuted_accounts = np.random.default_rng(0).permutation(accounts)
    shuffled_name_rows = [
        row | {column: other[column] for column in ("first", "last")}
        for row, other in zip(accounts, permuted_accounts)
    ]
    append_rows(tmp_path, "user_profiles", shuffled_name_rows)
    rows_by_split = join_input_by_split(
        learning.nationality_imputation(spark, tmp_path), shuffled_name_rows, "id"
    )
    counts_by_country = defaultdict(Counter)
    for row in rows_by_split["train"]:
        counts_by_country[row["country"]][row["nationality"]] += 1
    for row in rows_by_split["test"]:
        assert counts_by_country[row["country"]][row["predicted"]] == max(
            counts_by_country[row["country"]].values(), default=0
        )


def test_age_imputation_beats_mean_baseline(spark, data_dir, tmp_path):
    rows_by_split = join_input_by_split(
        learning.age_imputation(spark, data_dir, output=tmp_path),
        read_table_rows(data_dir, "user_profiles"),
        "id",
    )
    for row in sum(rows_by_split.values(), []):
        assert (
            row["split"] == get_expected_split(1 <= (row["age"] or 0) <= 110, row["id"])
            and 1 <= row["predicted_age"] <= 110
        )

    train_mean = mean(row["age"] for row in rows_by_split["train"])
    model_mae = mean(
        abs(row["predicted_age"] - row["age"]) for row in rows_by_split["test"]
    )
    baseline_mae = mean(abs(train_mean - row["age"]) for row in rows_by_split["test"])
    assert read_quality_metrics(spark, tmp_path)[:3] == pytest.approx(
        (len(rows_by_split["test"]), model_mae, baseline_mae)
    )
    if len(rows_by_split["test"]) >= 200:
        assert model_mae <= 0.85 * baseline_mae


def test_duplicate_model_meets_auc_threshold(spark, data_dir, tmp_path):
    ids = {row["id"] for row in read_table_rows(data_dir, "user_profiles")}
    pairs = [
        row
        for row in read_table_rows(data_dir, "reviewed_pairs")
        if {row["left_id"], row["right_id"]} <= ids
    ]
    rows_by_split = join_input_by_split(
        learning.duplicate_account_model(spark, data_dir, output=tmp_path),
        pairs,
        "pair_id",
    )
    for row in sum(rows_by_split.values(), []):
        assert row["split"] == get_expected_split(
            row["same_person"] is not None, min(row["left_id"], row["right_id"])
        )
        assert 0 <= row["score"] <= 1

    positive_scores, negative_scores = (
        [row["score"] for row in rows_by_split["test"] if row["same_person"] is label]
        for label in (True, False)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert read_quality_metrics(spark, tmp_path).area_under_roc == pytest.approx(
        auc, abs=0.01
    )
    if min(len(positive_scores), len(negative_scores)) >= 20:
        assert auc >= 0.9


@pytest.mark.parametrize(
    "predict, label, wrong",
    [(predict_nationality, "nationality", "'ZZ'"), (predict_age, "age", 99)],
)
def test_held_out_labels_and_birthdays_do_not_leak_into_predictions(
    spark, sample_dir, predict, label, wrong
):
    accounts_df = read_table(spark, sample_dir, "user_profiles")
    perturbed_df = accounts_df.withColumns(
        {
            label: F.expr(f"if({TEST_SPLIT_PREDICATE}, {wrong}, {label})"),
            "birthday": F.lit(""),
        }
    )
    assert to_row_multiset(
        predict(perturbed_df).drop(label, "split")
    ) == to_row_multiset(predict(accounts_df).drop(label, "split"))


def test_pair_scores_are_symmetric_and_ignore_held_out_labels(spark, sample_dir):
    accounts_df = read_table(spark, sample_dir, "user_profiles")
    pairs_df = read_table(spark, sample_dir, "reviewed_pairs")
    perturbed_df = pairs_df.withColumn("id", F.least("left_id", "right_id")).selectExpr(
        "pair_id",
        "right_id AS left_id",
        "left_id AS right_id",
        f"same_person != ({TEST_SPLIT_PREDICATE}) AS same_person",
    )
    original_scores, perturbed_scores = (
        dict(score_pairs(df, accounts_df).select("pair_id", "score").collect())
        for df in (pairs_df, perturbed_df)
    )
    assert perturbed_scores == pytest.approx(original_scores, abs=1e-9)


def test_models_return_fallback_predictions_without_usable_labels(spark, odd_dir):
    accounts_df = read_table(spark, odd_dir, "user_profiles")
    unlabelled_df = accounts_df.withColumns({"nationality": F.lit(""), "age": F.lit(0)})
    assert set(
        to_row_multiset(
            predict_nationality(unlabelled_df).select("predicted", "confidence")
        )
    ) == {(None, 0)}
    assert set(to_row_multiset(predict_age(unlabelled_df).select("predicted_age"))) == {
        (55.5,)
    }
    all_positive_df = read_table(spark, odd_dir, "reviewed_pairs").withColumn(
        "same_person", F.lit(True)
    )
    assert set(
        to_row_multiset(score_pairs(all_positive_df, accounts_df).select("score"))
    ) == {(1,)}


def test_constant_label_is_predicted_for_all_rows(spark, odd_dir):
    constant_label_df = read_table(spark, odd_dir, "user_profiles").withColumns(
        {"nationality": F.lit("QM"), "age": F.lit(40)}
    )
    assert set(
        to_row_multiset(
            predict_nationality(constant_label_df).select("predicted", "confidence")
        )
    ) == {("QM", 1)}
    assert set(
        to_row_multiset(predict_age(constant_label_df).select("predicted_age"))
    ) == {(40,)}


def assert_good_clustering(points, rows):
    points = np.array(points)
    cluster_ids = np.array([row["cluster_no"] for row in rows])
    assigned_centroids = np.array(
        [(row["centre_lat"], row["centre_lon"]) for row in rows]
    )
    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert set(cluster_ids) <= set(range(24))
    for cluster_id in set(cluster_ids):
        [centroid] = np.unique(assigned_centroids[cluster_ids == cluster_id], axis=0)
        assert (
            np.linalg.norm(points[cluster_ids == cluster_id].mean(axis=0) - centroid)
            <= 0.1
        )
        assert (
            squared_distances <= ((points - centroid) ** 2).sum(axis=1) + 1e-9
        ).all()
    assert squared_distances.sum() <= 0.01 * ((points - points.mean(axis=0)) ** 2).sum()


def test_location_clusters_fit_all_valid_coordinates(spark, data_dir):
    points = {}
    for row in read_table_rows(data_dir, "profile_archive"):
        raw_coordinates = [
            leaf(row, f"location.coordinates.{axis}") or ""
            for axis in ("latitude", "longitude")
        ]
        if all(
            re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", coordinate)
            and abs(float(coordinate)) <= limit
            for coordinate, limit in zip(raw_coordinates, (90, 180))
        ):
            points[row["archive_id"]] = [
                float(coordinate) for coordinate in raw_coordinates
            ]
    rows = records(learning.location_clusters(spark, data_dir))
    assert sorted(row["archive_id"] for row in rows) == sorted(points)
    assert_good_clustering([points[row["archive_id"]] for row in rows], rows)


def test_clustering_separates_closely_spaced_groups(spark):
    points_df = spark.range(2000).selectExpr(
        "48 + id % 5 / 50 + id % 7 / 1E4 AS lat",
        "double(11 + id % 4 / 50 + id % 11 / 1E4) AS lon",
    )
    rows = records(cluster_points(points_df, 24))
    assert_good_clustering([(row["lat"], row["lon"]) for row in rows], rows)
