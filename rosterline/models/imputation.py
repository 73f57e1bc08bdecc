"""Impute a missing nationality or age from an account's other fields.

Both models handle values unseen in training without special casing.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.dates import band, parse_date
from rosterline.models.holdout import IS_TEST, IS_TRAIN, holdout_split
from rosterline.operators.skew import join_lookup
from rosterline.workspace import stage

MIN_AGE, MAX_AGE = 1, 110

# Additive smoothing constant and assumed vocabulary size for naive Bayes.
_SMOOTHING, _VOCABULARY = 0.01, 4096
# The name model is used only if it beats the country baseline by more than this many standard errors.
_MIN_Z_SCORE = 2

# Tokens are the country, the surname suffix and the name's distinct characters, which capture script and accents.
# The first two are repeated so that the many character tokens do not outweigh them.
_NAME_TOKENS_SQL = r"""array_compact(
    array_repeat('country ' || lower(trim(country)), 2)
    || array_repeat('ending ' || right(lower(trim(last)), 3), 2)
    || array_distinct(split(lower(concat_ws('', first, last)), ''))
)"""


def predict_nationality(accounts: DataFrame) -> DataFrame:
    """Return each account's `id`, `split`, stored `nationality`, `predicted` nationality and `confidence`.

    The baseline is the most frequent nationality in the account's country. Naive Bayes over name and country
    overrides it only if significantly more accurate on a validation split of the training rows. Counts are kept
    in DataFrames, so the number of nationalities is not limited.
    """
    split = holdout_split(F.col("nationality") != "", "id")
    tokens = F.expr(_NAME_TOKENS_SQL).alias("tokens")
    row_no = F.monotonically_increasing_id().alias("row_no")
    country_key = F.struct("country").alias("place")
    features_df = stage(
        accounts.select(row_no, "id", split, "nationality", country_key, tokens)
    )
    train_df = features_df.filter(IS_TRAIN)
    predictions = _predict_by_country(train_df, features_df)
    if _name_model_beats_baseline(train_df):
        predictions = predictions.join(
            _predict_by_name(train_df, features_df), "row_no", "left"
        )
        predictions = predictions.withColumn("guess", F.coalesce("name_guess", "guess"))
    confidence = F.zeroifnull("guess.confidence").alias("confidence")
    return predictions.select(
        "id", "split", "nationality", "guess.predicted", confidence
    )


def _name_model_beats_baseline(train_df: DataFrame) -> bool:
    is_validation = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    fit_df = train_df.filter(~is_validation)
    validation_df = train_df.filter(is_validation)
    predictions = _predict_by_country(fit_df, validation_df).join(
        _predict_by_name(fit_df, validation_df), "row_no"
    )
    correct_counts = (
        f"count_if({column}.predicted = nationality)"
        for column in ("name_guess", "guess")
    )
    wins, losses = (
        predictions.filter("name_guess.predicted != guess.predicted")
        .selectExpr(*correct_counts)
        .first()
    )
    return wins - losses > _MIN_Z_SCORE * math.sqrt(wins + losses)


def _predict_by_country(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add `guess`: the country's most frequent nationality, or the most frequent overall for an unseen country."""
    counts = stage(train_df.groupBy("place", "nationality").count())
    most_frequent = F.min_by(
        "nationality", F.struct(-F.col("count"), "nationality")
    ).alias("predicted")
    prediction = F.struct(
        (F.max("count") / F.sum("count")).alias("confidence"), most_frequent
    ).alias("guess")
    predictions = join_lookup(
        df, counts.groupBy("place").agg(prediction), "place", "left"
    )
    return predictions.withColumn(
        "guess", F.coalesce("guess", counts.agg(prediction).scalar())
    )


def _predict_by_name(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return `row_no` and a naive Bayes `name_guess` among the nationalities seen with any of the row's tokens."""
    counts = (
        train_df.select("nationality", F.explode("tokens").alias("token"))
        .groupBy("token", "nationality")
        .count()
    )
    weight = F.struct("nationality", F.log1p(F.col("count") / _SMOOTHING).alias("gain"))
    token_weights = stage(
        counts.groupBy("token").agg(F.collect_list(weight).alias("gains"))
    )
    unseen_log_prob = F.log(
        _SMOOTHING / (F.sum(F.size("tokens")) + _SMOOTHING * _VOCABULARY)
    )
    class_stats = stage(
        train_df.groupBy("nationality").agg(
            F.log(F.count("*")).alias("prior"), unseen_log_prob.alias("unseen")
        )
    )

    tokens = df.select(
        "row_no", F.size("tokens").alias("length"), F.explode("tokens").alias("token")
    )
    matched_weights = join_lookup(tokens, token_weights, "token").select(
        "row_no", "length", F.inline("gains")
    )
    weight_sums = matched_weights.groupBy("row_no", "length", "nationality").agg(
        F.round(F.sum("gain"), 9).alias("gain")
    )
    candidate = F.struct(
        F.expr("prior + length * unseen + gain AS score"), "nationality"
    )
    by_row = join_lookup(weight_sums, class_stats, "nationality", costly=True).groupBy(
        "row_no"
    )
    ranked = by_row.agg(
        F.sort_array(F.collect_list(candidate), asc=False).alias("options")
    )
    confidence = "1 / aggregate(options, 0D, (total, option) -> total + exp(option.score - options[0].score))"
    return ranked.selectExpr(
        "row_no",
        f"struct({confidence} confidence, options[0].nationality predicted) name_guess",
    )


def nationality_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test set size and the prediction accuracy on it."""
    return predictions.filter(IS_TEST).selectExpr(
        "count(*) AS test_rows", "avg(int(predicted <=> nationality)) AS accuracy"
    )


def predict_age(accounts: DataFrame) -> DataFrame:
    """Return `id`, `split`, the stored `age` and a ridge regression `predicted_age`. Date of birth is not used.

    Features are hashed into a fixed-length vector, so the model's size does not grow with the data.
    Registration year is categorical rather than numeric, so placeholder dates do not distort the fit.
    """
    year = F.year(parse_date("inscription"))
    features = {
        "title": F.col("title"),
        "gender": F.col("gender"),
        "nationality": F.col("nationality"),
        "country": F.col("country"),
        "year": year,
        "era": band(year, 4),
        "title_and_era": F.concat_ws(" ", "title", band(year, 8)),
    }
    features_df = accounts.select(
        "id",
        holdout_split(F.col("age").between(MIN_AGE, MAX_AGE), "id"),
        "age",
        *(value.cast("string").alias(name) for name, value in features.items()),
    )
    if features_df.filter(IS_TRAIN).isEmpty():
        return features_df.select(
            "id", "split", "age", F.lit((MIN_AGE + MAX_AGE) / 2).alias("predicted_age")
        )

    hashed = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=1 << 9
    ).transform(features_df)
    ridge = LinearRegression(
        labelCol="age", solver="normal", regParam=0.1, standardization=False
    )
    clamped_age = F.least(F.greatest("prediction", F.lit(MIN_AGE)), F.lit(MAX_AGE))
    predictions = ridge.fit(hashed.filter(IS_TRAIN)).transform(hashed)
    return predictions.select("id", "split", "age", clamped_age.alias("predicted_age"))


def age_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the test set size and the mean absolute error of the model and a training-mean baseline."""
    train_mean = predictions.filter(IS_TRAIN).agg(F.avg("age")).scalar()
    return (
        predictions.filter(IS_TEST)
        .withColumn("train_mean", train_mean)
        .selectExpr(
            "count(*) AS test_rows",
            "avg(abs(predicted_age - age)) AS mean_abs_error",
            "avg(abs(train_mean - age)) AS baseline_error",
        )
    )
