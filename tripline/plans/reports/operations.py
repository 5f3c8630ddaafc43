"""Operations dashboard metrics computed from the run log of scheduled jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import in_range
from tripline.sources.dataset import read_table


def dashboard_panels(runs: DataFrame, end: date, days: int = 7) -> DataFrame:
    """Compute four dashboard panels per namespace for runs started in the ``days`` before ``end``.

    The panels are run counts by day and state, run counts by state, successes and failures by flow,
    and the success rate. All four are computed in a single aggregation using grouping sets.
    """
    recent_runs = runs.filter(
        in_range(F.col("started_at"), end - timedelta(days=days), end)
    )
    grouping_sets = [
        ("run_date", "run_state"),
        ("flow_name", "run_state"),
        ("run_state",),
        (),
    ]
    group_keys = ["flow_namespace", "run_date", "flow_name", "run_state"]
    panel = (
        F.when(F.grouping("run_date") == 0, "day_state")
        .when(F.grouping("flow_name") == 0, "flow_state")
        .when(F.grouping("run_state") == 0, "state")
        .otherwise("success_rate")
    )
    success_pct = 100.0 * F.col("successes") / F.col("runs")
    return (
        recent_runs.withColumns(
            {
                "run_date": F.col("started_at").cast("date"),
                "ok": F.col("run_state") == "SUCCESS",
            }
        )
        .groupingSets(
            [("flow_namespace", *columns) for columns in grouping_sets], *group_keys
        )
        .agg(
            panel.alias("panel"),
            F.count("*").alias("runs"),
            F.count_if("ok").alias("successes"),
        )
        .filter(
            (F.col("panel") != "flow_state")
            | F.col("run_state").isin("SUCCESS", "FAILED")
        )
        .select(
            "panel",
            *group_keys,
            "runs",
            F.when(F.col("panel") == "success_rate", success_pct).alias("success_pct"),
        )
    )


def flow_run_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scheduled job runs for the last week of 2020."""
    return dashboard_panels(read_table(spark, data_dir, "flow_runs"), date(2021, 1, 1))
