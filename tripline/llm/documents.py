"""Projections of a documents table that isolate operators from its other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text``."""
    return docs.select("doc_id", sanitize_text().alias("text"))


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, but also keep the original row in a ``row`` struct column."""
    return docs.select(
        "doc_id", sanitize_text().alias("text"), F.struct("*").alias("row")
    )


def unwrap_rows(wrapped: DataFrame) -> DataFrame:
    """Restore the original rows from the ``row`` struct added by ``wrap_rows``."""
    return wrapped.select("row.*")
