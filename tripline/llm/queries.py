"""Queries that run the operators on a data directory's tables, reducing large outputs to digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.bpe import encode_and_decode
from tripline.llm.decontamination import find_contamination
from tripline.llm.pretokenizer import resolve_tokenizer_path
from tripline.llm.quality import BASE_THRESHOLDS, assess_quality
from tripline.llm.secret_scan import KNOWN_PATTERNS, find_secrets
from tripline.llm.sharding import document_shard, even_layout, plan_shards
from tripline.llm.simhash import near_duplicate_groups
from tripline.llm.token_store import read_token_files, write_token_files
from tripline.llm.toxicity import COUNT_COLUMNS, score_toxicity
from tripline.llm.toxicity_training import fit_toxicity
from tripline.session import new_scratch_path
from tripline.sources.dataset import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.7


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind, and list their spans as ``kind:start:end``.

    A span covers the full pattern match, so an assignment's span starts at the keyword.
    """

    def filter_spans(kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.format_string("%s:%s:%s", span["kind"], span["start"], span["end"])

        return F.concat_ws(",", F.transform(spans, format_span))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans([kind])).cast("bigint").alias(f"n_{kind}")

    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, known_kinds),
        F.sha2(format_spans(filter_spans(known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    coverages = F.transform(
        "leaks", lambda leak: leak["passages_found"] / leak["passages"]
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.concat_ws(",", F.col("leaks.item_id").cast("array<string>")).alias("items"),
        F.coalesce(F.array_max(coverages), F.lit(0.0)).alias("item_coverage"),
    )


def digest_tokens(docs: DataFrame) -> DataFrame:
    """Encode and decode each document, and return its token count, digests and ``ids``."""
    return encode_and_decode(docs, resolve_tokenizer_path(TOKENIZER_FILE)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    return digest_tokens(read_table(spark, data_dir, "documents")).drop("ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards by key, and report its shard if scaled to nine."""
    return plan_shards(
        read_table(spark, data_dir, "documents"), even_layout(NUM_SHARDS)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        document_shard(even_layout(NUM_SHARDS + 1)).alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the prose quality rules, and list the rules each document fails."""
    base_metrics = F.lit([rule.measure for rule in BASE_THRESHOLDS])
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed", base_metrics).alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed").alias("failed_rules"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with a third of the labels held out from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    model = fit_toxicity(docs, labels.filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *COUNT_COLUMNS,
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def stored_token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files, then read back each one's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    stored = read_token_files(spark, output_dir, raw=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
