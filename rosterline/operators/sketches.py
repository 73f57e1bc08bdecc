"""Approximate aggregations using bounded-size sketches, for data too large to count exactly on every refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.dates import to_utc_date
from rosterline.operators.summaries import unpivot_dimensions

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KiB.
_REGISTER_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000

COUNTER_SCHEMA = "item STRING, count BIGINT"


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them first so empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    )


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate a sketch's distinct count. The self-union makes the estimate independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def distinct_users(documents: DataFrame) -> DataFrame:
    """Count documents and estimate distinct emails by nationality, by country and overall (`all`)."""
    overall = documents.withColumns(
        {"all": F.lit(None).cast("string"), "documents": F.lit(1)}
    )
    # A zero-count row keeps `all` in the result when there are no documents.
    zero_row = documents.sparkSession.sql("SELECT 'all' AS dimension, 0 AS documents")
    return (
        unpivot_dimensions(
            overall, ["nationality", "country", "all"], keep=["email", "documents"]
        )
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy("dimension", "label")
        .agg(
            F.sum("documents").alias("documents"),
            distinct_sketch("email").alias("sketch"),
        )
        .select(
            "dimension",
            "label",
            "documents",
            distinct_estimate("sketch").alias("distinct_users"),
        )
    )


def build_daily_account_sketches(profiles: DataFrame) -> DataFrame:
    """Count profiles with a non-null id and build a `sketch` of those ids for each UTC day."""
    return (
        profiles.filter("id IS NOT NULL")
        .groupBy(to_utc_date("msg_time").alias("msg_date"))
        .agg(F.count("*").alias("profiles"), distinct_sketch("id").alias("sketch"))
    )


def estimate_rolling_reach(daily_sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct accounts per day and over a trailing window of `days` days, using only the daily sketches."""
    return (
        daily_sketches.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("msg_date", "days_ago").alias("msg_date"))
        .agg(
            F.expr("sum(profiles) FILTER (WHERE days_ago = 0) AS profiles"),
            F.expr("hll_union_agg(sketch) FILTER (WHERE days_ago = 0) AS day"),
            F.expr("hll_union_agg(sketch) AS period"),
        )
        .filter("profiles IS NOT NULL")
        .select(
            "msg_date",
            "profiles",
            distinct_estimate("day").alias("accounts_1d"),
            distinct_estimate("period").alias(f"accounts_{days}d"),
        )
    )


def estimate_age_quantiles(
    documents: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of non-null ages per country, with a relative rank error of at most 0.1%."""
    ages = F.percentile_approx(
        "age", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        documents.filter("age IS NOT NULL")
        .groupBy("country")
        .agg(
            F.count("*").alias("ages_known"),
            F.lit(list(percentiles)).alias("pct"),
            ages.alias("age"),
        )
        .select("country", "ages_known", F.inline(F.arrays_zip("pct", "age")))
        .select("country", "pct", "ages_known", "age")
    )


def update_frequency_counters(
    counters: DataFrame, items: DataFrame, capacity: int
) -> DataFrame:
    """Add non-null values of `item` to a Misra-Gries summary in `COUNTER_SCHEMA`.

    At most `capacity` item counters are retained, and the row with a null item holds the total. Counts are
    never overestimated, and are underestimated by at most total / (capacity + 1) regardless of batching
    (Agarwal et al., "Mergeable summaries", 2012).
    """
    merged = (
        counters.union(items.rollup("item").count())
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    # In descending order: the total, the counters to retain, and the next counter, which sets the decrement.
    top_counters = merged.orderBy(F.desc("count"), "item").limit(capacity + 2)
    return (
        top_counters.agg(
            F.sort_array(F.collect_list(F.struct("count", "item")), asc=False).alias(
                "top"
            )
        )
        .selectExpr(
            f"coalesce(get(top, {capacity + 1}).count, 0) AS cut", "inline(top)"
        )
        .selectExpr("item", "if(item IS NULL, count, count - cut) AS count")
        .filter("count > 0")
    )


def get_frequent_items(
    counters: DataFrame, capacity: int, min_share: float
) -> DataFrame:
    """Return `item`, `count` and `total` for items that may account for at least `min_share` of the total."""
    total = counters.filter("item IS NULL").agg(F.sum("count")).scalar()
    with_total = counters.filter("item IS NOT NULL").withColumn("total", total)
    return with_total.filter(
        F.col("count") >= F.col("total") * (min_share - 1 / capacity)
    )
