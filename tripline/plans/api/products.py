"""Product jobs: rank brands by price and normalize the catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.json_values import is_json_number, json_field, json_text
from tripline.functions.numbers import exact_ratio
from tripline.operators.nested import LIST_INDEX, PARENT_ID, ROW_ID
from tripline.operators.running import with_row_number
from tripline.operators.shaping import union_all
from tripline.plans.api.loading import SELECTORS, load_resource, read_resource_pages
from tripline.session import new_scratch_path
from tripline.sources.pages import RECORD_KEY, explode_page_records
from tripline.sources.tables import store
from tripline.sources.text_files import write_json

PRODUCT_SCHEMA = """struct<
    id: bigint, title: string, category: string, price: double, brand: string,
    dimensions: struct<width: double, height: double, depth: double>,
    tags: array<string>,
    reviews: array<struct<rating: bigint, comment: string>>
>"""


def reduce_products(
    pages: DataFrame,
    path: str,
    keys: Sequence[str] = ("brand", "price"),
    default: str = "N/A",
) -> DataFrame:
    """Write each product's ``keys`` as JSON Lines, and read them back into a ``product`` column.

    A missing key is filled with ``default``, while an explicit null stays null.
    """
    default_value = F.lit(default).cast("variant")
    columns = [
        F.coalesce(json_field(F.col("record"), key), default_value).alias(key)
        for key in keys
    ]
    write_json(
        explode_page_records(pages, SELECTORS["products"]).select(*columns), path
    )
    return pages.sparkSession.read.text(path).select(
        F.parse_json("value").alias("product")
    )


def rank_brands(products: DataFrame) -> DataFrame:
    """Rank brands by the exact average of their numeric prices, highest first."""
    price = json_field(F.col("product"), "price")
    prices = products.select(
        json_text(F.col("product"), "brand").alias("brand"),
        F.when(is_json_number(price), price.try_cast("decimal(38,15)")).alias("price"),
    )
    brands = prices.groupBy("brand").agg(
        F.count("*").alias("products"),
        exact_ratio(F.sum("price"), F.count("price")).alias("avg_price"),
    )
    order = [F.desc_nulls_last("avg_price"), F.asc_nulls_last("brand")]
    return with_row_number(brands, [], order, "place")


def product_brand_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each product's brand and price, and write the brands ranked by average price."""
    folder = new_scratch_path(spark, "brand-prices")
    products = reduce_products(
        read_resource_pages(spark, data_dir, "products"), f"{folder}/products"
    )
    return store(rank_brands(products).orderBy("place"), f"{folder}/brand_prices")


def products_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write products, tags and reviews as three normalized tables, and return their union."""
    pages = read_resource_pages(spark, data_dir, "products")
    folder = new_scratch_path(spark, "products")
    tables = load_resource(pages, "products", PRODUCT_SCHEMA, folder, "replace")
    renames = {
        LIST_INDEX: "list_index",
        ROW_ID: "row_id",
        PARENT_ID: "parent_id",
        "value": "tag",
    }
    rows = union_all(
        table.withColumn("table_name", F.lit(name)) for name, table in tables.items()
    )
    rows = rows.withColumnsRenamed(renames)
    key_columns = ["table_name", *RECORD_KEY, "list_index", "row_id", "parent_id"]
    return rows.select(
        *key_columns, *(name for name in rows.columns if name not in key_columns)
    )
