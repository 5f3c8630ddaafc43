"""Retrieval-based question answering over a document collection."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.retrieval import (
    EmbeddingModel,
    HashingEmbedder,
    embed_texts,
    find_nearest_neighbours,
    extract_distinct_words,
)
from tripline.session import materialize, new_scratch_path, repartition_small_input
from tripline.sources.dataset import read_table
from tripline.sources.tables import store

# Maps a question and its passages (most relevant first) to an answer, e.g. by calling an LLM.
AnswerGenerator = Callable[[str, Sequence[str]], str]

NO_ANSWER = "The documents say nothing about this."
PASSAGE_WORDS = 100
PASSAGE_DIMENSIONS = 256


def store_embeddings(
    documents: DataFrame, path: str, model: EmbeddingModel = HashingEmbedder()
) -> DataFrame:
    """Overwrite the embedding table with one unit vector per ``doc_id``, from its full ``text``."""
    embeddings_df = embed_texts(
        repartition_small_input(documents.select("doc_id", "text")), "text", model
    )
    dimensions = F.size("embedding").alias("dimensions")
    return store(embeddings_df.select("doc_id", dimensions, "embedding"), path)


def chunk_documents(documents: DataFrame) -> DataFrame:
    """Split each document into consecutive chunks of up to ``PASSAGE_WORDS`` words."""
    chunks = F.regexp_extract_all(
        "text", F.lit(rf"(?:\S++\s*+){{1,{PASSAGE_WORDS}}}+"), 0
    )
    return documents.select(
        "doc_id", F.posexplode(chunks).alias("piece", "passage")
    ).select(F.struct("doc_id", "piece").alias("source"), "passage")


def closest_sentence(question: str, passages: Sequence[str]) -> str:
    """Return the sentence sharing the most words with the question, or ``NO_ANSWER`` if none do.

    This is the default ``AnswerGenerator`` and works offline.
    """
    question_words = extract_distinct_words(question)
    sentences = (
        part.strip()
        for passage in passages
        for part in re.split(r"(?<=[.!?])\s|\n", passage)
    )
    best_match = max(
        sentences,
        key=lambda sentence: len(question_words & extract_distinct_words(sentence)),
        default="",
    )
    return (
        best_match if question_words & extract_distinct_words(best_match) else NO_ANSWER
    )


def answer_questions(
    questions: DataFrame,
    documents: DataFrame,
    folder: str,
    answerer: AnswerGenerator = closest_sentence,
    model: EmbeddingModel = HashingEmbedder(PASSAGE_DIMENSIONS),
    dimensions: int = PASSAGE_DIMENSIONS,
    k: int = 5,
) -> DataFrame:
    """Answer each (``question_id``, ``question``) row from its ``k`` nearest passages.

    Overwrites the ``passages`` table with the passages and their embeddings. ``doc_ids`` lists the
    source documents of each answer, most relevant first.
    """

    @F.pandas_udf("string")
    def generate_answers(question_texts: pd.Series, contexts: pd.Series) -> pd.Series:
        answers = [
            NO_ANSWER if context is None else answerer(question, list(context))
            for question, context in zip(question_texts, contexts)
        ]
        return pd.Series(answers, dtype=object)

    chunks_df = chunk_documents(
        repartition_small_input(documents.select("doc_id", "text"))
    )
    passages_df = store(embed_texts(chunks_df, "passage", model), f"{folder}/passages")
    question_embeddings_df = materialize(embed_texts(questions, "question", model))
    neighbours_df = find_nearest_neighbours(
        question_embeddings_df, passages_df, "question_id", "source", dimensions, k
    )
    contexts_df = (
        materialize(neighbours_df)
        .join(passages_df.drop("embedding"), "source")
        .groupBy("question_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "source", "passage"))).alias(
                "best"
            )
        )
    )
    return questions.join(contexts_df, "question_id", "left").select(
        "question_id",
        "question",
        generate_answers("question", "best.passage").alias("answer"),
        F.array_distinct("best.source.doc_id").alias("doc_ids"),
    )


def document_embedding_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a 64-dimensional embedding of each document for retrieval."""
    documents_df = read_table(spark, data_dir, "documents")
    return store_embeddings(documents_df, new_scratch_path(spark, "vectors"))


def answer_questions_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat each text in the ``benchmark`` table as a question and answer it from the documents."""
    questions_df = read_table(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("question_id"), F.col("text").alias("question")
    )
    documents_df = read_table(spark, data_dir, "documents")
    return answer_questions(
        questions_df, documents_df, new_scratch_path(spark, "answers")
    )
