"""Score candidate duplicate accounts with a model trained on labelled pairs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.dates import parse_date
from rosterline.models.holdout import IS_TEST, IS_TRAIN, holdout_split
from rosterline.operators.skew import join_lookups
from rosterline.workspace import checkpoint_reliably

_EXACT_MATCH_FIELDS = (
    "email",
    "phone",
    "gender",
    "city",
    "state",
    "country",
    "nationality",
)
_FUZZY_MATCH_FIELDS = ("first", "last", "full_name", "username")
# Strings beyond this edit distance count as a mismatch; computing an unbounded distance would take quadratic time.
_MAX_EDIT_DISTANCE = 4
_SCORE_BINS = 10_000


def score_pairs(pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return `pair_id`, `split`, the `same_person` label and a `score` for each pair whose accounts both exist.

    The score comes from a logistic regression over similarity features, all of which are symmetric in left and right.
    """
    match_fields = F.struct(
        *_EXACT_MATCH_FIELDS,
        *(F.lower(F.trim(name)).alias(name) for name in _FUZZY_MATCH_FIELDS),
        parse_date("birthday").cast("string").alias("birth_date"),
    )
    account_lookups = {
        f"{side}_id": accounts.select(
            F.col("id").alias(f"{side}_id"), match_fields.alias(side)
        )
        for side in ("left", "right")
    }
    features_df = checkpoint_reliably(
        join_lookups(pairs, account_lookups).select(
            "pair_id",
            holdout_split(F.isnotnull("same_person"), F.least("left_id", "right_id")),
            "same_person",
            array_to_vector(_similarity_features()).alias("features"),
        )
    )
    train_df = features_df.filter(IS_TRAIN).withColumn(
        "label", F.col("same_person").cast("double")
    )
    match_rate = train_df.agg(F.avg("label")).first()[0]
    if match_rate in (None, 0, 1):
        # Training requires examples of both classes, so fall back to a constant score.
        return features_df.drop("features").withColumn(
            "score", F.lit(0.5 if match_rate is None else match_rate)
        )

    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-3).fit(train_df)
    score = vector_to_array(F.col("probability"))[1]
    return model.transform(features_df).select(
        "pair_id", "split", "same_person", score.alias("score")
    )


def _similarity_features() -> Column:
    """Build per-field similarity features from 1 (match) to -1 (mismatch), with 0 if either value is missing."""
    exact_template = "if({0} = {1}, 1, -1)"
    # levenshtein returns -1 above its threshold, which pmod maps to threshold + 1.
    fuzzy_template = f"1 - 2 * pmod(levenshtein({{0}}, {{1}}, {_MAX_EDIT_DISTANCE}), {_MAX_EDIT_DISTANCE + 2}) / {_MAX_EDIT_DISTANCE + 1}"

    def compare_field(field: str, template: str) -> str:
        left = f"`left`.{field}"
        right = f"`right`.{field}"
        return f"if({left} != '' AND {right} != '', {template.format(left, right)}, 0D)"

    features = [
        *(
            compare_field(field, exact_template)
            for field in (*_EXACT_MATCH_FIELDS, "first", "birth_date")
        ),
        *(
            compare_field(field, fuzzy_template)
            for field in (*_FUZZY_MATCH_FIELDS, "birth_date")
        ),
        "if(`left`.first = `right`.last AND `left`.last = `right`.first, 1D, 0D)",
    ]
    return F.array(*map(F.expr, features))


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Return one row of test set metrics: pair count, accuracy at a 0.5 threshold and area under the ROC curve.

    The ROC curve is built from a score histogram with a fixed number of bins.
    """
    histogram = (
        scores.filter(IS_TEST)
        .groupBy(F.floor(F.col("score") * _SCORE_BINS).alias("bin"))
        .agg(
            F.expr("count_if(same_person) AS same"),
            F.expr("count_if(NOT same_person) AS different"),
        )
    )
    concordant_pairs_sql = """aggregate(
        sort_array(collect_list(struct(bin, same, different))),
        struct(0D AS lower, 0D AS ordered),
        (so_far, b) -> struct(so_far.lower + b.different AS lower,
                              so_far.ordered + b.same * (so_far.lower + b.different / 2) AS ordered)
    ).ordered"""
    return histogram.selectExpr(
        "zeroifnull(sum(same + different)) AS test_rows",
        f"sum(if(bin >= {_SCORE_BINS // 2}, same, different)) / sum(same + different) AS accuracy",
        f"try_divide({concordant_pairs_sql}, double(sum(same)) * sum(different)) AS area_under_roc",
    )
