"""Parse the URLs of fetched web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.text import url_host, url_parameter, url_path
from tripline.sources.dataset import read_table


def page_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page's URL into host, path and campaign source, for traffic reports."""
    url = F.col("url")
    return read_table(spark, data_dir, "pages").select(
        "page_id",
        url_host(url).alias("url_host"),
        url_path(url).alias("url_path"),
        url_parameter(url, "utm_source").alias("utm_source"),
    )
