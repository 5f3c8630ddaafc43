"""Split a raw retail export into clean and rejected invoice lines, and export revenue."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.text import make_label
from tripline.operators.shaping import parse_columns, union_with_source_tag
from tripline.schemas import NUMBER, RETAIL_LINES_SCHEMA, TIME, LONG, layout
from tripline.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    repartition_small_input,
)
from tripline.sources.dataset import read_table
from tripline.sources.tables import store, write_split_tables
from tripline.sources.text_files import read_csv, write_csv, write_json, write_lines

log = logging.getLogger(__name__)

TYPED_FIELDS = layout(quantity=LONG, unitprice=NUMBER, invoicedate=TIME)

# An invoice number starting with "C" indicates a cancellation.
CLEAN_FILTER = "quantity > 0 AND unitprice > 0 AND NOT startswith(invoiceno, 'C')"

LINE_STATUSES = ("clean", "rejected", "undecided")


@dataclass(frozen=True)
class RevenueExport:
    """The CSV and JSON exports read back from storage, and their total revenue."""

    csv: DataFrame
    json: DataFrame
    total_revenue: float | None


def classify_lines(raw_lines: DataFrame) -> DataFrame:
    """Add ``status`` and parse quantity, price and date, keeping the originals as ``raw_<name>``.

    A line is ``undecided`` when no rule fails but a missing value makes ``CLEAN_FILTER`` null.
    """
    raw_columns = {f"raw_{name}": F.col(name) for name in TYPED_FIELDS.names}
    parsed = parse_columns(
        raw_lines.to(RETAIL_LINES_SCHEMA).withColumns(raw_columns), TYPED_FIELDS
    )
    is_clean = F.expr(CLEAN_FILTER)
    status = (
        F.when(is_clean, "clean").when(~is_clean, "rejected").otherwise("undecided")
    )
    return parsed.select(status.alias("status"), "*")


def split_export(export: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``raw_lines`` table with ``export`` and split it into three tables by status.

    The outputs are ``lines/status=clean``, the error table ``lines/status=rejected`` and
    ``lines/status=undecided``. Each line is written to exactly one, and all lines are returned.
    """
    raw_lines = store(repartition_small_input(export), f"{folder}/raw_lines")
    lines = write_split_tables(
        classify_lines(raw_lines), f"{folder}/lines", "status", LINE_STATUSES
    )
    if undecided_count := lines.filter(F.col("status") == "undecided").count():
        log.warning(
            "%d lines in %s are neither clean nor rejected", undecided_count, folder
        )
    return lines


def export_revenue(export: DataFrame, folder: str) -> RevenueExport:
    """Write the clean lines with label and revenue as CSV and JSON, and the labels as text."""
    spark = export.sparkSession
    revenue_lines = materialize(
        classify_lines(repartition_small_input(export))
        .filter(CLEAN_FILTER)
        .select(
            "invoiceno",
            "description",
            F.upper(make_label(" | ", F.col("stockcode"), F.col("country"))).alias(
                "label"
            ),
            (F.col("quantity") * F.col("unitprice")).alias("revenue"),
        )
    )
    total_revenue, *_ = run_concurrently(
        spark,
        [
            lambda: revenue_lines.agg(F.sum("revenue")).first()[0],
            partial(write_csv, revenue_lines, f"{folder}/csv"),
            partial(write_json, revenue_lines, f"{folder}/json"),
            partial(write_lines, revenue_lines, "label", f"{folder}/labels"),
        ],
    )
    log.info("total revenue: %s", total_revenue)
    json_df = spark.read.json(f"{folder}/json", revenue_lines.schema)
    return RevenueExport(
        read_csv(spark, f"{folder}/csv", revenue_lines.schema), json_df, total_revenue
    )


def retail_clean_and_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify retail invoice lines as clean, rejected or undecided, and return all of them."""
    export = read_table(spark, data_dir, "retail_transactions")
    return split_export(export, new_scratch_path(spark, "retail"))


def retail_revenue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export revenue per clean invoice line, then read back and union the CSV and JSON outputs."""
    lines = read_table(spark, data_dir, "retail_transactions")
    exported = export_revenue(lines, new_scratch_path(spark, "retail-export"))
    combined = union_with_source_tag(
        {"csv": exported.csv, "json": exported.json}, "export_format"
    )
    return combined.select("export_format", *exported.csv.columns)
