"""Dashboard metrics. Each uses map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.dates import band, parse_date
from rosterline.functions.text import email_domain, normalise_ascii
from rosterline.operators.maintenance import compact_documents
from rosterline.operators.ordered import count_before, scan_groups
from rosterline.workspace import checkpoint_reliably

DOMAIN_PANEL = "email_domain_counts"

# Dashboard panels: name -> (grouping dimension, metric).
PANELS = {
    "users_by_nationality": ("nationality", "user_count"),
    "avg_age_by_nationality": ("nationality", "avg_age"),
    "avg_age_by_country": ("country", "avg_age"),
    DOMAIN_PANEL: ("email_domain", "user_count"),
}
PANEL_SCHEMA = "panel STRING, label STRING, value DOUBLE"

# Additive measures used to derive the count and mean. Unlike a mean, they can be incremented and decremented.
TOTALS_COLUMNS = ("user_count", "age_sum", "age_count")
TOTALS_SCHEMA = "user_count BIGINT, age_sum BIGINT, age_count BIGINT"


def summarise_by(
    documents: DataFrame, *keys: str | Column, keep_null: bool = True
) -> DataFrame:
    """Compute `user_count` and `avg_age` per group for a batch or streaming DataFrame.

    Rows with a null age are counted but excluded from the average.
    """
    if not keep_null:
        for key in keys:
            documents = documents.filter(F.isnotnull(key))
    return documents.groupBy(*keys).agg(
        F.count("*").alias("user_count"), F.avg("age").alias("avg_age")
    )


def aggregate_age_totals(documents: DataFrame, *keys: str) -> DataFrame:
    """Compute `TOTALS_COLUMNS` per group."""
    return documents.groupBy(*keys).agg(
        F.count("*").alias("user_count"),
        F.sum("age").alias("age_sum"),
        F.count("age").alias("age_count"),
    )


def merge_totals(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two DataFrames with the same columns by summing the non-key columns per key."""
    sums = [F.sum(name).alias(name) for name in left.columns if name not in keys]
    return left.unionByName(right).groupBy(*keys).agg(*sums)


def mean_age() -> Column:
    """Derive `avg_age` from `TOTALS_COLUMNS`."""
    return F.try_divide("age_sum", "age_count").alias("avg_age")


def unpivot_dimensions(
    documents: DataFrame, dimensions: Sequence[str], keep: Sequence[str] = ("age",)
) -> DataFrame:
    """Unpivot `dimensions` into `dimension` and `label` columns, so that one scan serves all groupings."""
    return documents.unpivot(list(keep), list(dimensions), "dimension", "label")


def with_email_domain(documents: DataFrame) -> DataFrame:
    """Add `email_domain` unless it is already present, as in a minimised collection."""
    return (
        documents
        if "email_domain" in documents.columns
        else documents.withColumn("email_domain", email_domain())
    )


def aggregate_panel_totals(documents: DataFrame) -> DataFrame:
    """Compute `TOTALS_COLUMNS` per `dimension` and non-null `label` for all panels in one pass."""
    dimensions = list(dict.fromkeys(dimension for dimension, _ in PANELS.values()))
    unpivoted = unpivot_dimensions(with_email_domain(documents), dimensions).filter(
        "label IS NOT NULL"
    )
    return aggregate_age_totals(unpivoted, "dimension", "label")


def build_chart_points(totals: DataFrame) -> DataFrame:
    """Convert the output of `aggregate_panel_totals` to chart points: `panel`, `label`, `value`."""
    points_sql = ", ".join(
        f"if(dimension = '{dimension}', struct('{panel}' AS panel, label, double({metric}) AS value), NULL)"
        for panel, (dimension, metric) in PANELS.items()
    )
    return totals.select("*", mean_age()).selectExpr(
        f"inline(array_compact(array({points_sql})))"
    )


def with_panel_sort_order(points: DataFrame) -> DataFrame:
    """Add `sort_no`, the position within each panel. Domains sort by descending count, other panels by label."""
    weighted = checkpoint_reliably(points).withColumn(
        "weight", F.expr(f"if(panel = '{DOMAIN_PANEL}', -value, 0)")
    )
    ranked = scan_groups(
        weighted, ["panel"], ["weight", "label"], earlier=count_before()
    )
    return ranked.selectExpr(*points.columns, "int(earlier + 1) AS sort_no")


def count_by_domain(documents: DataFrame) -> DataFrame:
    """Count documents per `email_domain`."""
    return with_email_domain(documents).groupBy("email_domain").count()


def with_share(counts: DataFrame, column: str = "count") -> DataFrame:
    """Add `share`, each row's fraction of the column total."""
    counts = checkpoint_reliably(counts)
    return counts.withColumn(
        "share", F.col(column) / counts.agg(F.sum(column)).scalar()
    )


def get_top_domains(documents: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` email domains per country, with their share of the country's documents."""
    counts = checkpoint_reliably(
        with_email_domain(documents.filter("country IS NOT NULL"))
        .groupBy("country", "email_domain")
        .agg(F.count("*").alias("user_count"))
    )
    # Filtering on rank directly after the window lets each task emit at most `limit` rows per country.
    window = Window.partitionBy("country").orderBy(F.desc("user_count"), "email_domain")
    top_domains = counts.withColumn("rank_no", F.row_number().over(window)).filter(
        F.col("rank_no") <= limit
    )
    totals = counts.groupBy("country").agg(F.sum("user_count").alias("total"))
    return top_domains.join(totals, "country").selectExpr(
        "country",
        "rank_no",
        "email_domain",
        "user_count",
        "user_count / total AS share",
    )


def summarise_by_map_area(documents: DataFrame, spellings: DataFrame) -> DataFrame:
    """Compute the count and mean age per map area. Countries not in `spellings` are reported in `unplaced_name`."""
    areas = spellings.groupBy(normalise_ascii("spelling").alias("name")).agg(
        F.min("map_code").alias("map_code")
    )
    country_totals = aggregate_age_totals(
        documents.filter("country IS NOT NULL"), "country"
    )
    return (
        country_totals.withColumn("name", normalise_ascii("country"))
        .join(areas, "name", "left")
        .groupBy(
            "map_code",
            F.expr("if(map_code IS NULL, country, NULL)").alias("unplaced_name"),
        )
        .agg(*(F.sum(name).alias(name) for name in TOTALS_COLUMNS))
        .select("map_code", "unplaced_name", "user_count", mean_age())
    )


def summarise_documents_and_users(documents: DataFrame) -> DataFrame:
    """Compute the count and mean age per nationality, over all documents and over each user's latest document."""
    latest_documents = compact_documents(
        documents.select("doc_id", "email", "nationality", "age")
    )
    combined = documents.selectExpr("nationality", "age", "false AS is_person").union(
        latest_documents.selectExpr("nationality", "age", "true AS is_person")
    )
    return combined.groupBy("nationality").agg(
        F.expr("count_if(NOT is_person) AS documents"),
        F.expr("avg(age) FILTER (WHERE NOT is_person) AS avg_age_documents"),
        F.expr("count_if(is_person) AS people"),
        F.expr("avg(age) FILTER (WHERE is_person) AS avg_age_people"),
    )


def build_age_pyramid(accounts: DataFrame, band_years: int) -> DataFrame:
    """Count accounts per nationality, gender and age band, with each group's share of the nationality total."""
    counts = accounts.groupBy(
        "nationality", "gender", band("age", band_years).alias("age_band")
    ).agg(F.count("*").alias("accounts"))
    return counts.withColumn(
        "share", F.expr("accounts / sum(accounts) OVER (PARTITION BY nationality)")
    )


def roll_up_by_location(accounts: DataFrame) -> DataFrame:
    """Roll up account counts, distinct nationalities and mean age at city, state, country and world level."""
    location_keys = ("country", "state", "city")
    # A zero-count row keeps the `world` total in the result when there are no accounts.
    zero_row = accounts.sparkSession.sql("SELECT 0L AS user_count")
    base_totals = aggregate_age_totals(
        accounts, *location_keys, "nationality"
    ).unionByName(zero_row, allowMissingColumns=True)
    rolled_up = base_totals.rollup(*location_keys).agg(
        F.expr(
            "array('city', 'state', 'country', 'world')[bit_count(grouping_id())] AS level"
        ),
        F.sum("user_count").alias("accounts"),
        F.count_distinct("nationality").alias("nationalities"),
        F.try_divide(F.sum("age_sum"), F.sum("age_count")).alias("avg_age"),
    )
    return rolled_up.filter("accounts > 0 OR level = 'world'").select(
        "level", *location_keys, "accounts", "nationalities", "avg_age"
    )


def count_monthly_registrations(accounts: DataFrame) -> DataFrame:
    """Count registrations per nationality and month, with a running total."""
    monthly = (
        accounts.groupBy(
            "nationality",
            F.trunc(parse_date("inscription"), "month").alias("cohort_month"),
        )
        .agg(F.count("*").alias("registrations"))
        .filter("cohort_month IS NOT NULL")
    )
    # Window partitions stay small: after aggregation, each nationality has at most one row per month.
    running_total = F.sum("registrations").over(
        Window.partitionBy("nationality").orderBy("cohort_month")
    )
    return monthly.withColumn("total_so_far", running_total)
