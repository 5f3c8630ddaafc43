"""Monthly and yearly revenue aggregations by pickup zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.functions.times import month_start
from tripline.operators.summaries import sum_money_columns
from tripline.plans.warehouse.dimensions import build_zone_dimension
from tripline.plans.warehouse.fact import deduplicate_trips, join_zone
from tripline.plans.warehouse.staging import stage_metered_trips
from tripline.session import new_scratch_path
from tripline.sources.dataset import read_table
from tripline.sources.tables import store

REPORT_KEY = ("pickup_zone", "revenue_month", "service_type")

# Maps each report column to the source column it sums.
REVENUE_COLUMNS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}


def aggregate_monthly_zone_revenue(trips: DataFrame) -> DataFrame:
    """Aggregate trips by pickup zone, month and service.

    Returns the exact sum of each charge, the trip count, and average passenger count and distance.
    """
    key_columns = {
        "pickup_zone": F.coalesce("pickup_zone", F.lit("Unknown Zone")),
        "revenue_month": month_start(F.col("pickup_datetime")),
    }
    aggregations = {
        "total_monthly_trips": F.count("*"),
        "passengers": F.sum(F.col("passenger_count").cast("double")),
        "with_passengers": F.count("passenger_count"),
        "with_distance": F.count("trip_distance"),
    }
    sum_columns = [*REVENUE_COLUMNS.values(), "trip_distance"]
    total_distance = F.col("trip_distance").cast("double")
    return sum_money_columns(
        trips.withColumns(key_columns), REPORT_KEY, sum_columns, aggregations
    ).select(
        *REPORT_KEY,
        *(
            F.col(source_column).alias(name)
            for name, source_column in REVENUE_COLUMNS.items()
        ),
        "total_monthly_trips",
        F.try_divide("passengers", "with_passengers").alias(
            "avg_monthly_passenger_count"
        ),
        F.try_divide(total_distance, "with_distance").alias(
            "avg_monthly_trip_distance"
        ),
    )


def aggregate_yearly_zone_revenue(monthly_revenue: DataFrame) -> DataFrame:
    """Roll up monthly revenue by year and rank zones by revenue within each service and year."""
    yearly_revenue = (
        monthly_revenue.filter(F.col("revenue_month").isNotNull())
        .groupBy(
            "service_type", F.year("revenue_month").alias("revenue_year"), "pickup_zone"
        )
        .agg(
            F.sum("revenue_monthly_total_amount").alias("total_revenue"),
            F.sum("total_monthly_trips").alias("total_trips"),
            F.count("*").alias("months"),
        )
    )
    # Each window partition holds only one row per zone name.
    rank_window = Window.partitionBy("service_type", "revenue_year").orderBy(
        F.desc("total_revenue")
    )
    return yearly_revenue.withColumn(
        "zone_rank", F.rank().over(rank_window).cast("bigint")
    )


def yearly_zone_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly zone revenue table, then derive the yearly zone ranking from it."""
    table_names = ("green_trips", "yellow_trips", "taxi_zones")
    green, yellow, zones = (read_table(spark, data_dir, name) for name in table_names)
    trips = join_zone(
        deduplicate_trips(stage_metered_trips(green, yellow)),
        build_zone_dimension(zones),
        "pickup",
    )
    monthly_revenue = store(
        aggregate_monthly_zone_revenue(trips),
        new_scratch_path(spark, "monthly-zone-revenue"),
    )
    return aggregate_yearly_zone_revenue(monthly_revenue)
