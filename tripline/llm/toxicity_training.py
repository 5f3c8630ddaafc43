"""Train a toxicity model, including its lexicon, on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.arrays import let
from tripline.llm.documents import select_texts
from tripline.llm.lexicon import STEM_WILDCARD, Lexicon
from tripline.llm.tasks import map_column, cache_per_worker
from tripline.llm.toxicity import (
    FEATURE_COLUMNS,
    ToxicityModel,
    extract_toxicity_features,
)
from tripline.operators.ranking import deduplicate
from tripline.session import materialize

MAX_EXAMPLES = 20_000
MAX_TERMS = 10_000

WORD_PATTERN = r"[\p{L}\p{N}]+"
SKETCH_SIZE = 8
SHINGLE_WORDS = 5
STEM_LENGTHS = range(3, 11)

# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for selecting a term.
MIN_RATE_RATIO = 8.0
MIN_EVIDENCE = 9.0

# Minimum toxic-to-clean ratio of the share of documents containing a term. Words count once per
# document, so when toxic texts are shorter, the rate ratio alone is inflated for every common word.
MIN_SHARE_RATIO = 2.0

PRIOR_STRENGTH = 0.1
NEWTON_STEPS = 100


def _tokenize_text() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` labelled documents, broadcasting only their ids and labels."""
    grouped_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = grouped_labels.agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    labelled_docs = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    return materialize(deduplicate(labelled_docs, ["doc_id"], ["text"]))


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples using bottom-k MinHash sketches of their word shingles.

    An example is kept if it has the lowest ``doc_id`` for more than half of its sketch hashes.
    Without this, duplicates of one toxic text would make all of its rare words look like insults.
    """

    def build_sketch(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS))
        )
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_SIZE)

    def attach_shares(hashes: Column) -> Column:
        share = (1 / F.size(hashes)).alias("share")
        return F.transform(hashes, lambda value: F.struct(value.alias("value"), share))

    canonical_ids = (
        examples.select(
            "doc_id", F.inline(let(let(_tokenize_text(), build_sketch), attach_shares))
        )
        .groupBy("value")
        .agg(
            F.min("doc_id").alias("doc_id"), F.min_by("share", "doc_id").alias("share")
        )
        .groupBy("doc_id")
        .agg(F.sum("share").alias("owned"))
        .filter("owned > 0.5")
    )
    return examples.join(F.broadcast(materialize(canonical_ids)), "doc_id", "left_semi")


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``."""
    doc_words = examples.select(
        "toxic", F.explode(F.array_distinct(_tokenize_text())).alias("word")
    )
    count_exprs = F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias(
        "clean"
    )
    return materialize(doc_words.groupBy("word").agg(*count_exprs))


def _candidate_stems(term: str) -> set[str]:
    base = term.removesuffix(STEM_WILDCARD)
    return {base[:length] + STEM_WILDCARD for length in range(1, len(base))}


def _drop_overlapping_terms(
    ranked_terms: Iterable[tuple[str, float]],
) -> dict[str, float]:
    """Select terms in rank order, skipping any that subsume or are subsumed by a selected term."""
    terms, blocked_stems = {}, set()
    for term, weight in ranked_terms:
        if term not in blocked_stems and terms.keys().isdisjoint(
            _candidate_stems(term)
        ):
            terms[term] = weight
            blocked_stems |= _candidate_stems(term)
    return terms


def _select_discriminative_terms(
    examples: DataFrame, word_counts: DataFrame, limit: int
) -> dict[str, float]:
    """Return the words and stems that distinguish toxic from clean examples, with their weights."""
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return {}
    doc_counts = dict(examples.groupBy("toxic").count().collect())
    stems = (
        F.when(
            F.length("word") > n,
            F.concat(F.substring("word", 1, n), F.lit(STEM_WILDCARD)),
        )
        for n in STEM_LENGTHS
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        F.coalesce(observed * F.log(observed / (pooled_rate * total)), F.lit(0.0))
        for observed, total in ((toxic, total_toxic), (clean, total_clean))
    )
    rate_ratio = (toxic / total_toxic) / ((clean + 1) / total_clean)
    ranked_terms = (
        word_counts.withColumn(
            "term", F.explode(F.array_compact(F.array("word", *stems)))
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((rate_ratio >= MIN_RATE_RATIO) & (log_likelihood_ratio >= MIN_EVIDENCE))
        .filter(toxic / doc_counts[True] >= MIN_SHARE_RATIO * clean / doc_counts[False])
        .orderBy(log_likelihood_ratio.desc(), F.desc("term"))
        .limit(limit)
    )
    return _drop_overlapping_terms(
        ranked_terms.select("term", F.log(rate_ratio)).collect()
    )


def _find_benign_lookalikes(
    word_counts: DataFrame, terms: Iterable[str], limit: int
) -> frozenset[str]:
    """Return words that fuzzy-match a term but occur in more clean examples than toxic ones."""
    get_lexicon = cache_per_worker(word_counts.sparkSession, Lexicon, list(terms))

    def is_fuzzy_match(words: pa.Array) -> list[pa.Array]:
        matches = map(get_lexicon().match, words.to_pylist())
        return [
            pa.array([bool(match and match.edits) for match in matches], pa.bool_())
        ]

    clean_words = word_counts.filter("clean > toxic").withColumn(
        "spelling", F.col("word")
    )
    lookalikes = map_column(
        clean_words, "spelling", is_fuzzy_match, "resembles boolean"
    ).filter("resembles")
    most_frequent = lookalikes.orderBy(F.desc("clean"), "word").limit(limit)
    return frozenset(row.word for row in most_frequent.collect())


def _fit_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression using Newton's method with a bounded step size.

    L2 regularization toward ``prior`` keeps the coefficients finite on separable data.
    """
    coefficients = prior
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        gradient = design_matrix.T @ (probs - labels) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix
        step = np.linalg.solve(hessian + PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return coefficients


def _fit_nonnegative_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit the model, dropping features with negative slopes so more abuse never lowers a score."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    active_mask = np.ones(len(prior), bool)
    while True:
        coefficients = np.zeros(len(prior))
        coefficients[active_mask] = _fit_logistic(
            design_matrix[:, active_mask], labels, prior[active_mask]
        )
        if not (coefficients[1:] < 0).any():
            return tuple(coefficients.tolist())
        active_mask[1 + coefficients[1:].argmin()] = False


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Learn terms, benign lookalikes and coefficients from ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. The model
    has at most ``max_terms`` learned terms and as many lookalikes, in addition to ``known_terms``.

    Null labels are ignored, conflicting labels resolve to toxic, and duplicates count once.
    No terms are learned unless both classes are present.
    """
    examples = _drop_near_duplicates(_sample_labelled_docs(docs, labels, max_examples))
    word_counts = _count_words_by_label(examples)
    terms = {
        **_select_discriminative_terms(examples, word_counts, max_terms),
        **(known_terms or {}),
    }
    model = ToxicityModel(terms, _find_benign_lookalikes(word_counts, terms, max_terms))
    features_df = extract_toxicity_features(
        examples.select("toxic", "text"), model
    ).select("toxic", *FEATURE_COLUMNS)
    training_data = np.array(sorted(features_df.collect()), float).reshape(
        -1, 1 + len(FEATURE_COLUMNS)
    )
    coefficients = _fit_nonnegative_logistic(
        training_data[:, 1:], training_data[:, 0], np.array(model.coefficients)
    )
    return replace(model, coefficients=coefficients)
