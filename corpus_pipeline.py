"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage consumes the full output of the previous one and is checkpointed as Parquet in shared
storage, so losing an executor only reruns a few tasks of one stage. To run on a data directory:

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.decontamination import drop_contaminated
from tripline.llm.quality import drop_low_quality
from tripline.llm.queries import digest_tokens
from tripline.llm.secret_scan import redact_secrets
from tripline.llm.simhash import SimHash, drop_near_duplicates
from tripline.session import build_session, materialize
from tripline.sources.dataset import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=2))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` if present."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    # Apply only the length delta, so rows without secrets remain unchanged.
    n_chars = F.col("n_chars")
    text_length = F.zeroifnull(F.length("text"))
    redacted_df = redact_secrets(docs.withColumn("n_chars", n_chars - text_length))
    return redacted_df.withColumn("n_chars", n_chars + text_length)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    return digest_tokens(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
