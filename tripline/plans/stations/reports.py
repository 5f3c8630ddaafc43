"""Reports on docking stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.parsing import parse_whole
from tripline.functions.text import digit_count, is_valid_phone, last_token
from tripline.operators.audits import diff_tables
from tripline.operators.nested import get_property_values
from tripline.operators.ranking import top_k
from tripline.operators.running import with_preceding_max
from tripline.plans.stations.loads import PROPERTIES_COLUMN, get_latest_stations
from tripline.session import materialize
from tripline.sources.dataset import read_table


def diff_consecutive_fetches(
    fetches: DataFrame, time_col: str = "fetched_at"
) -> DataFrame:
    """Diff each fetch against the previous one, labeling changes with the later fetch time.

    Rows are shifted to the next fetch's timestamp, so one ``diff_tables`` call covers all pairs.
    """
    fetch_times = fetches.select(F.col(time_col).alias("_later")).distinct()
    later = F.col("_later")
    with_previous = with_preceding_max(
        fetch_times, [], [later], {"_earlier": later}, block=later.cast("date")
    )
    time_pairs = materialize(with_previous.filter(F.col("_earlier").isNotNull()))

    def build_diff_side(join_col: str) -> DataFrame:
        joined = fetches.join(time_pairs, F.col(time_col) == F.col(join_col))
        return joined.withColumn(time_col, F.col("_later")).select(*fetches.columns)

    return diff_tables(build_diff_side("_earlier"), build_diff_side("_later"))


def bike_top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 areas by station count. The area is the last token of a station's name."""
    stations = get_latest_stations(read_table(spark, data_dir, "bike_points"))
    by_area = stations.groupBy(last_token(F.col("common_name")).alias("area"))
    order_by = [F.desc("stations"), F.asc_nulls_last("area")]
    return top_k(by_area.agg(F.count("*").alias("stations")), order_by, 15)


def bike_largest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stations by dock count, based on their latest properties."""
    docks = F.explode(get_property_values(F.col(PROPERTIES_COLUMN), "NbDocks"))
    capacities = (
        get_latest_stations(read_table(spark, data_dir, "bike_points"))
        .select("station_id", "common_name", docks.alias("capacity"))
        .withColumn("capacity", parse_whole(F.col("capacity")))
        .filter(F.col("capacity").isNotNull())
    )
    return top_k(capacities, [F.desc("capacity"), "station_id"], 20)


def station_phone_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the digit count of each station's distinct phone numbers across all fetches."""
    phones = F.explode(get_property_values(F.col(PROPERTIES_COLUMN), "ContactPhone"))
    phone = F.col("phone")
    return (
        read_table(spark, data_dir, "bike_points")
        .select("station_id", phones.alias("phone"))
        .distinct()
        .withColumns({"digits": digit_count(phone), "is_valid": is_valid_phone(phone)})
    )


def station_fetch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added or removed in each fetch compared with the previous one."""
    changes = diff_consecutive_fetches(read_table(spark, data_dir, "bike_points"))
    return changes.select(
        "fetched_at", "station_id", "side", "copies", "modified_at", "common_name"
    )
