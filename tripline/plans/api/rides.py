"""Full and incremental loads of ride records from a paginated API, and their aggregations."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.json_values import json_text_fields
from tripline.functions.numbers import exact_ratio, haversine
from tripline.functions.times import timestamp_literal
from tripline.operators.shaping import unpack_fields
from tripline.plans.api.loading import read_resource_pages, set_aside_unreadable
from tripline.schemas import NUMBER, TEXT, TIME, layout
from tripline.session import run_concurrently, new_scratch_path, repartition_small_input
from tripline.sources.pages import (
    RECORD_KEY,
    fetch_pages,
    explode_page_records,
    truncate_at_first_empty_page,
    make_url_fetcher,
)
from tripline.sources.tables import ParquetTable, store

MAX_PAGE = 50
FIRST_CURSOR = datetime(2019, 1, 1)
PICKUP_COLUMN = "trip_pickup_date_time"

RIDE_FIELDS = layout(
    vendor_name=TEXT,
    Trip_Pickup_DateTime=TIME,
    Trip_Distance=NUMBER,
    Start_Lat=NUMBER,
    Start_Lon=NUMBER,
    End_Lat=NUMBER,
    End_Lon=NUMBER,
    Payment_Type=TEXT,
    Fare_Amt=NUMBER,
    Tip_Amt=NUMBER,
    Total_Amt=NUMBER,
)


def parse_rides(pages: DataFrame) -> DataFrame:
    """Parse the pages into one typed row per ride, keyed by load, page and record index."""
    records = explode_page_records(pages).select(*RECORD_KEY, "record")
    rides = unpack_fields(
        records, json_text_fields(F.col("record"), RIDE_FIELDS.names), RIDE_FIELDS
    )
    return rides.drop("record", "is_object").withColumnRenamed(
        "trip_pickup_datetime", PICKUP_COLUMN
    )


def load_rides(pages: DataFrame, folder: str, max_page: int = MAX_PAGE) -> DataFrame:
    """Overwrite ``rides`` with each load's records up to its first empty page or ``max_page``.

    ``unreadable_pages`` is overwritten with the pages in that range that cannot be parsed.
    """
    pages_in_range = truncate_at_first_empty_page(pages, max_page)
    rides, _ = run_concurrently(
        pages.sparkSession,
        [
            partial(store, parse_rides(pages_in_range), f"{folder}/rides"),
            partial(set_aside_unreadable, pages_in_range, None, folder),
        ],
    )
    return rides


def pull_rides(
    spark: SparkSession, url: str, folder: str, max_page: int = MAX_PAGE
) -> DataFrame:
    """Run ``load_rides`` against a live API; ``{page}`` in the URL is replaced by the page number."""
    pages = fetch_pages(
        spark.range(1, 2).toDF("load_id"), make_url_fetcher(url), max_page
    )
    return load_rides(pages, folder, max_page)


def append_new_rides(
    pages: DataFrame, path: str, run_start: date, since: datetime = FIRST_CURSOR
) -> DataFrame:
    """Append the rides picked up after the cursor and on or after ``since``.

    The cursor is the latest stored pickup time. It is committed with the rows themselves, so there
    is no separate state that could get out of sync. Returns the full table.
    """
    rides = parse_rides(repartition_small_input(pages)).withColumn(
        "run_start", F.lit(run_start)
    )
    table = ParquetTable.by_time(pages.sparkSession, path, rides.schema, PICKUP_COLUMN)
    is_new = F.col(PICKUP_COLUMN) >= timestamp_literal(since)
    if cursor := table.newest(PICKUP_COLUMN):
        is_new &= F.col(PICKUP_COLUMN) > timestamp_literal(cursor)
    table.append(rides.filter(is_new))
    return table.read()


def summarize_rides(rides: DataFrame) -> DataFrame:
    """Aggregate rides per vendor and overall. Amounts are summed as decimals and rounded once."""

    def exact_sum(column: str) -> Column:
        return F.sum(F.col(column).try_cast("decimal(38,15)"))

    def exact_avg(column: str) -> Column:
        return exact_ratio(exact_sum(column), F.count(column))

    # The placeholder row affects no aggregate, but ensures an "all" row even for empty input.
    scoped_rides = rides.withColumn(
        "scope", F.explode(F.lit(["all", "vendor"]))
    ).unionByName(
        rides.sparkSession.range(1).select(F.lit("all").alias("scope")),
        allowMissingColumns=True,
    )
    trip_count = F.count("record_index")
    return scoped_rides.groupBy(
        "scope",
        F.when(F.col("scope") == "vendor", F.col("vendor_name")).alias("vendor_name"),
    ).agg(
        trip_count.alias("trips"),
        F.min(PICKUP_COLUMN).alias("first_pickup"),
        F.max(PICKUP_COLUMN).alias("last_pickup"),
        exact_ratio(
            F.count_if(F.col("payment_type") == "Credit") * 100, trip_count
        ).alias("credit_pct"),
        exact_sum("tip_amt").try_cast("decimal(18,2)").alias("total_tips"),
        exact_sum("total_amt").try_cast("decimal(18,2)").alias("total_revenue"),
        exact_avg("fare_amt").alias("avg_fare"),
        exact_avg("trip_distance").alias("avg_distance"),
        exact_avg("tip_amt").alias("avg_tip"),
    )


def _read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rides(
        truncate_at_first_empty_page(
            read_resource_pages(spark, data_dir, "rides"), MAX_PAGE
        )
    )


def paged_rides_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored ride pages into a typed table, stopping where a paginating client would."""
    return load_rides(
        read_resource_pages(spark, data_dir, "rides"),
        new_scratch_path(spark, "api-rides"),
    )


def paged_rides_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loaded rides: date range, credit card share, tips, revenue and averages."""
    return summarize_rides(_read_rides(spark, data_dir))


def paged_rides_by_day_and_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded rides per pickup date and raw payment type, as returned by the API."""
    trip_date = F.col(PICKUP_COLUMN).cast("date").alias("trip_date")
    rides = _read_rides(spark, data_dir)
    return rides.groupBy(trip_date, "payment_type").agg(F.count("*").alias("trips"))


def rides_cursor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ride pages incrementally, with one run per half-year in which any were fetched."""
    pages = read_resource_pages(spark, data_dir, "rides")
    path = new_scratch_path(spark, "api-rides")
    first_month = F.when(F.month("fetched_at") <= 6, 1).otherwise(7)
    half_year = F.make_date(F.year("fetched_at"), first_month, F.lit(1))
    run_starts = sorted(
        start for (start,) in pages.select(half_year).distinct().collect()
    )
    for start in run_starts or [FIRST_CURSOR.date()]:
        rides = append_new_rides(pages.filter(half_year == start), path, start)
    return rides.select(*RECORD_KEY, "run_start", PICKUP_COLUMN, "total_amt")


def ride_straight_line_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ride's metered and haversine distances to detect detours and GPS errors."""
    coordinates = map(F.col, ("start_lat", "start_lon", "end_lat", "end_lon"))
    return (
        parse_rides(
            repartition_small_input(read_resource_pages(spark, data_dir, "rides"))
        )
        .select(
            *RECORD_KEY,
            "trip_distance",
            haversine(*coordinates).alias("straight_miles"),
        )
        .withColumn("detour_ratio", F.try_divide("trip_distance", "straight_miles"))
    )
