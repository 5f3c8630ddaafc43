"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Output and intermediate column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row identity count root fingerprint kept failed verdict spans leaks digest".split(),
    *"shard slot size score ids content origin license directory part rank _block a.b".split(),
)


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "and", "of", "to", "with"])
        syllables = range(rng.randint(2, 4))
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in syllables
        )

    return " ".join(
        generate_word() + ("." if i % 12 == 11 else "") for i in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty and very long texts; null, extreme and duplicate ids; a duplicate row."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, generate_prose(1)),
        (None, None),
        (4, generate_prose(2)),
        (4, generate_prose(2)),
        (5, generate_prose(3)),
        (5, generate_prose(4)),
        (-(2**63), "ÀB 😀 漢字 e\u0301 ΟΔΟΣ İ \u00a0x\u2003y \x00\x1c z"),
        (2**63 - 1, generate_prose(5, 40_000)),
        (6, "ab" * 20_000),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def read_sample_column(data_dir: Path, table_name: str, column: str = "text") -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
