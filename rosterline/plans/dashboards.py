"""Dashboard aggregations over the stored tables. By default, duplicates are counted and labels are not normalised."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import summaries
from rosterline.operators.messages import parse_profiles
from rosterline.plans.defaults import CUTOFF_TIME, resolve_output_folder
from rosterline.sources.stores import RETAINED_VERSIONS, FolderTable
from rosterline.sources.tables import open_message_topic, read_table
from rosterline.streaming.batches import Batch, start_foreach_batch


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data points and sort order for all four charts in a single scan of the collection.

    The charts are user count and mean age by nationality, mean age by country, and document count by email domain.
    """
    totals = summaries.aggregate_panel_totals(
        read_table(spark, data_dir, "user_collection")
    )
    return summaries.with_panel_sort_order(summaries.build_chart_points(totals))


def dashboard_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user count and mean age by nationality and by country, including null groups."""
    unpivoted = summaries.unpivot_dimensions(
        read_table(spark, data_dir, "user_collection"), ["nationality", "country"]
    )
    return summaries.summarise_by(unpivoted, "dimension", "label")


def users_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per non-null nationality, sorted by nationality."""
    return _build_chart(spark, data_dir, "nationality", "user_count")


def avg_age_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reported age per non-null nationality, sorted by nationality."""
    return _build_chart(spark, data_dir, "nationality", "avg_age")


def avg_age_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reported age per non-null country, sorted by country."""
    return _build_chart(spark, data_dir, "country", "avg_age")


def _build_chart(
    spark: SparkSession, data_dir: str, dimension: str, metric: str
) -> DataFrame:
    summary = summaries.summarise_by(
        read_table(spark, data_dir, "user_collection"), dimension, keep_null=False
    )
    return summary.select(dimension, metric).orderBy(dimension)


def nationality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user count and mean age per nationality, including the null group."""
    return summaries.summarise_by(
        read_table(spark, data_dir, "user_collection"), "nationality"
    )


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean age per country, including the null group."""
    return summaries.summarise_by(
        read_table(spark, data_dir, "user_collection"), "country"
    ).drop("user_count")


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per email domain, sorted by descending count."""
    counts = summaries.count_by_domain(read_table(spark, data_dir, "user_collection"))
    return counts.orderBy(F.desc("count"), "email_domain")


def email_domain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email domain's document count and share of the total."""
    return summaries.with_share(
        summaries.count_by_domain(read_table(spark, data_dir, "user_collection"))
    )


def top_domains_per_country(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Return the top `limit` email domains per country, with their share of that country's documents."""
    return summaries.get_top_domains(
        read_table(spark, data_dir, "user_collection"), limit
    )


def country_map_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean age per map area, and report unmatched country names that the map would silently drop."""
    documents = read_table(spark, data_dir, "user_collection")
    return summaries.summarise_by_map_area(
        documents, read_table(spark, data_dir, "map_countries")
    )


def distinct_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare document and distinct-user metrics per nationality to show how duplicates distort the charts."""
    return summaries.summarise_documents_and_users(
        read_table(spark, data_dir, "user_collection")
    )


def incremental_summary_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut_off: datetime = CUTOFF_TIME,
) -> DataFrame:
    """Seed a summary table from the collection, then merge in messages in two increments split at `cut_off`.

    Each merge reads only the stored summary and its own increment. A rerun merges only new messages.
    """
    keys = ("nationality", "country")
    folder = resolve_output_folder(spark, output, "summary")
    schema = f"nationality STRING, country STRING, {summaries.TOTALS_SCHEMA}, new_count BIGINT"
    summary_table = FolderTable(spark, f"{folder}/summary", schema)
    baseline = summaries.aggregate_age_totals(
        read_table(spark, data_dir, "user_collection"), *keys
    )
    summary_table.seed(baseline.withColumn("new_count", F.lit(0)))

    def merge_batch(messages: DataFrame, batch: Batch) -> None:
        is_before_cutoff = (F.col("msg_time") < cut_off).eqNullSafe(True)
        for name, condition in (
            ("early", is_before_cutoff),
            ("late", ~is_before_cutoff),
        ):
            increment = summaries.aggregate_age_totals(
                parse_profiles(messages.filter(condition), *keys, "age"), *keys
            )
            merged = summaries.merge_totals(
                summary_table.read(),
                increment.withColumn("new_count", F.col("user_count")),
                keys,
            )
            summary_table.replace(merged, f"{name}-{batch.label}")
        summary_table.purge(RETAINED_VERSIONS)

    start_foreach_batch(
        open_message_topic(spark, data_dir).subscribe(),
        merge_batch,
        f"{folder}/checkpoint",
    ).awaitTermination()
    return summary_table.read().select(
        *keys, "user_count", "new_count", summaries.mean_age()
    )


def age_gender_pyramid(
    spark: SparkSession, data_dir: str, *, band_years: int = 10
) -> DataFrame:
    """Count accounts by nationality, gender and age band to show the age distribution."""
    return summaries.build_age_pyramid(
        read_table(spark, data_dir, "user_profiles"), band_years
    )


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accounts at world, country, state and city level for map drill-down."""
    return summaries.roll_up_by_location(read_table(spark, data_dir, "user_profiles"))


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per nationality and month, with a running total."""
    return summaries.count_monthly_registrations(
        read_table(spark, data_dir, "user_profiles")
    )
