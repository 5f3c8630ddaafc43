"""Text embeddings and exact nearest-neighbour search."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.operators.ranking import top_n_per_group
from tripline.schemas import NUMBER, layout
from tripline.session import new_scratch_path
from tripline.sources import files

EmbeddingModel = Callable[[Sequence[str]], ArrayLike]

# Maximum number of vector elements per query block (8 MB).
ELEMENTS_PER_BLOCK = 1_000_000
_QUERIES_PER_MATMUL = 256


def extract_distinct_words(text: str) -> set[str]:
    """Return the distinct lowercase alphanumeric tokens in ``text``."""
    return set(re.findall(r"[^\W_]+", text.lower()))


def _build_vocabulary(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, and the text and word indices of each distinct (text, word) pair."""
    tokens = pc.split_pattern_regex(
        pc.utf8_lower(pa.array(texts, pa.large_string())), r"[^\pL\pN]+"
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    pairs = pc.unique(
        pa.array(text_indices << 32 | words.indices.to_numpy())
    ).to_numpy()
    return (
        words.dictionary.to_numpy(zero_copy_only=False),
        pairs >> 32,
        pairs & 0xFFFFFFFF,
    )


@dataclass(frozen=True)
class HashingEmbedder:
    """Offline embedding model that sums one hash-derived +1/-1 vector per distinct word.

    The cosine similarity of two embeddings estimates the vocabulary overlap of their texts.
    """

    dimensions: int = 64

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        vocabulary, text_indices, word_indices = _build_vocabulary(texts)
        seeds = pd.util.hash_array(vocabulary, categorize=False)
        seed_offsets = np.arange(math.ceil(self.dimensions / 64), dtype=np.uint64)
        hashes = pd.util.hash_array((seeds[:, None] + seed_offsets).ravel())
        sign_lookup = (
            2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
        )

        # Each byte of a word's hash determines eight dimensions, so they can be computed from a
        # per-text histogram of byte values.
        def embed_hash_byte(word_bytes: np.ndarray) -> np.ndarray:
            counts = np.bincount(
                text_indices * 256 + word_bytes[word_indices],
                minlength=256 * len(texts),
            )
            return counts.reshape(-1, 256) @ sign_lookup

        hash_bytes = hashes.view(np.uint8).reshape(-1, 8 * len(seed_offsets)).T.copy()
        return np.hstack(list(map(embed_hash_byte, hash_bytes)))[:, : self.dimensions]


def embed_texts(df: DataFrame, text_col: str, model: EmbeddingModel) -> DataFrame:
    """Add an ``embedding`` column with the model's L2-normalized vector for the full text.

    Rows whose text contains no letter or digit are dropped.
    """

    @F.pandas_udf("array<float>")
    def embedding(texts: pd.Series) -> pd.Series:
        vectors = np.asarray(model(texts.tolist()), dtype=np.float64)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return pd.Series(
            list((vectors / np.where(norms > 0, norms, 1)).astype(np.float32))
        )

    valid_df = df.where(F.col(text_col).rlike(r"[\p{L}\p{Nd}]"))
    return valid_df.withColumn("embedding", embedding(text_col))


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that a vector has exactly ``dimensions`` elements, all finite and not all zero."""
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return (
        (F.size(vector) == dimensions)
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )


def _l2_normalize(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(float)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_k_in_block(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` most similar vectors in a corpus batch for each query in a block."""
    query_indices, match_indices, scores = [], [], []
    if len(queries) and len(corpus):
        corpus = corpus.sort_by("_id")
        query_matrix = _l2_normalize(queries["_vector"])
        corpus_matrix = _l2_normalize(corpus["_vector"])
        for start in range(0, len(query_matrix), _QUERIES_PER_MATMUL):
            approx_scores = (
                query_matrix[start : start + _QUERIES_PER_MATMUL] @ corpus_matrix.T
            )
            for index, row in enumerate(approx_scores, start):
                # Matrix multiplication may round scores of identical vectors differently. Use it
                # only to select candidates, then rescore them row by row to preserve ties.
                kth = max(len(row) - k, 0)
                candidates = np.flatnonzero(row >= np.partition(row, kth)[kth] - 1e-9)
                exact_scores = (corpus_matrix[candidates] * query_matrix[index]).sum(
                    axis=1
                )
                top_indices = np.argsort(-exact_scores, kind="stable")[:k]
                query_indices += [index] * len(top_indices)
                match_indices += candidates[top_indices].tolist()
                scores += exact_scores[top_indices].tolist()
    return pa.table(
        {
            "_question": queries["_id"].take(pa.array(query_indices, pa.int64())),
            "_match": corpus["_id"].take(pa.array(match_indices, pa.int64())),
            "similarity": pa.array(scores, pa.float64()),
        }
    )


def _select_valid_vectors(df: DataFrame, id_col: str, dimensions: int) -> DataFrame:
    valid_df = df.where(is_valid_vector(F.col("embedding"), dimensions))
    return valid_df.select(
        F.col(id_col).alias("_id"), F.col("embedding").alias("_vector")
    )


def _read_blocks(folder: str, schema: pa.Schema) -> Iterator[pa.Table]:
    filesystem, path = files.resolve_arrow_path(folder)
    for fragment in ds.dataset(path, filesystem=filesystem).get_fragments():
        yield fragment.to_table().cast(schema)


def _distribute_query_blocks(
    queries_df: DataFrame, block_rows: int
) -> Callable[[], Iterable[pa.Table]]:
    """Return a function that tasks call to load the query blocks.

    A single block is broadcast; multiple blocks are staged in the shared scratch folder.
    """
    spark = queries_df.sparkSession
    head = queries_df.limit(block_rows + 1).toArrow()
    if len(head) <= block_rows:
        broadcast_block = spark.sparkContext.broadcast(head)
        return lambda: [broadcast_block.value]
    folder = new_scratch_path(spark, "questions")
    queries_df.hint("rebalance").write.option("maxRecordsPerFile", block_rows).parquet(
        folder
    )
    return partial(_read_blocks, files.qualify_path(spark, folder), head.schema)


def find_nearest_neighbours(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    query_id_col: str,
    corpus_id_col: str,
    dimensions: int,
    k: int,
    block_elements: int = ELEMENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's ``k`` nearest corpus vectors by cosine ``similarity``, ranked in ``place``.

    Both inputs need an ``embedding`` column. Vectors that fail ``is_valid_vector`` are ignored, and
    ties go to the lower ID. The search is exact. The corpus is scanned once and never shuffled:
    each batch is scored against every query block and emits at most ``k`` rows per query.
    """
    valid_queries_df = _select_valid_vectors(queries_df, query_id_col, dimensions)
    valid_corpus_df = _select_valid_vectors(corpus_df, corpus_id_col, dimensions)
    schema = layout(
        _question=valid_queries_df.schema["_id"].dataType,
        _match=valid_corpus_df.schema["_id"].dataType,
        similarity=NUMBER,
    )
    load_query_blocks = _distribute_query_blocks(
        valid_queries_df, max(block_elements // dimensions, 1)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in load_query_blocks():
                yield from _top_k_in_block(block, pa.table(batch), k).to_batches()

    candidates_df = valid_corpus_df.mapInArrow(search_partition, schema)
    top_k_df = top_n_per_group(
        candidates_df, ["_question"], [F.desc("similarity"), "_match"], k
    )
    renamed_df = top_k_df.withColumnsRenamed(
        {"_question": query_id_col, "_match": corpus_id_col}
    )
    return renamed_df.select(query_id_col, "place", corpus_id_col, "similarity")
