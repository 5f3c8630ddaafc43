"""License detection by TF-IDF cosine similarity, with inheritance from the nearest license file.

*Files* are documents with a slash-separated ``path`` that starts with the repository name. Their
*passages* are the sentences and paragraphs, anywhere in the text, that contain a license keyword,
including comment headers; the full text of a license file is also a passage. Terms are word
unigrams and bigrams, weighted by inverse document frequency across licenses.

Uses only built-in Spark functions and reads the texts once. Each distinct passage is scored once by
joining its terms to the template terms; after that only paths and match results are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.llm.arrays import let
from tripline.llm.documents import sanitize_text
from tripline.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    UNRECOGNIZED,
    standard_templates,
)
from tripline.operators.joins import broadcast_if_small, join_null_safe
from tripline.session import materialize

LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser))?$"
)
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights\s+reserved|public\s+domain|creative\s+commons|\bcc(?:0|[ -]by)"
PARAGRAPH_BREAK_PATTERN = r"\n\s*\n|\*/"
SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?])\s+(?=\p{Lu})"
WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"

MIN_SIMILARITY = 0.65

FILE_COLUMNS = ("doc_id", "path", "content")


def _term_frequencies(text: Column) -> Column:
    """Return a text's distinct terms as structs of ``term`` and log-scaled frequency ``tf``."""

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.sort_array(F.concat(words, F.array_compact(bigrams)))

    def count_terms(terms: Column) -> Column:
        def end_of_run(term: Column, i: Column) -> Column:
            return F.when(~term.eqNullSafe(F.get(terms, i + 1)), i)

        def build_entries(run_ends: Column) -> Column:
            def build_entry(end: Column, i: Column) -> Column:
                count = end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
                return F.struct(
                    terms[end].alias("term"), (1 + F.log(count)).alias("tf")
                )

            return F.transform(run_ends, build_entry)

        return let(F.array_compact(F.transform(terms, end_of_run)), build_entries)

    return let(
        let(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0), add_bigrams),
        count_terms,
    )


def _idf(doc_freq: Column, num_licenses: int) -> Column:
    return F.log((num_licenses + 1) / doc_freq)


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of ``term``, ``idf`` and ``postings`` (L2-normalized weights)."""
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    rows = spark.range(0, 1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "pair")
    )
    pair = F.col("pair")
    terms = rows.select(
        "template", pair[0].alias("license"), F.inline(_term_frequencies(pair[1]))
    )
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    normalized_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    index = (
        terms.withColumn("idf", _idf(doc_freq, len(dict(templates))))
        .withColumn("unit", normalized_weight)
        .groupBy("term", "idf")
        .agg(F.collect_list(F.struct("template", "license", "unit")).alias("postings"))
    )
    return broadcast_if_small(materialize(index))


def _match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``similarity``, ``license`` and ``dot`` for each matching ``passage_id``."""
    index = _build_template_index(passages.sparkSession, templates)
    terms = passages.select("passage_id", F.inline(_term_frequencies(F.col("passage"))))
    # Out-of-vocabulary terms get the IDF of a term used by a single license.
    weight = F.col("tf") * F.coalesce("idf", _idf(F.lit(1), len(dict(templates))))
    # Count each term once in the passage norm: on its first posting, or its only row if it has none.
    squared_weight = F.when(F.coalesce("nth", F.lit(0)) == 0, weight * weight)
    template_scores = (
        terms.join(index, "term", "left")
        .select("*", F.posexplode_outer("postings").alias("nth", "posting"))
        .groupBy("passage_id", "posting.template", "posting.license")
        .agg(
            F.sum(weight * F.col("posting.unit")).alias("dot"),
            F.sum(squared_weight).alias("square"),
        )
    )
    best_match = F.max(F.struct(F.round("dot", 9).alias("dot"), "license")).alias(
        "closest"
    )
    return (
        template_scores.groupBy("passage_id")
        .agg(best_match, F.sqrt(F.sum("square")).alias("norm"))
        .withColumn("similarity", F.round(F.try_divide("closest.dot", "norm"), 6))
        .filter(F.col("similarity") >= min_similarity)
        .select("passage_id", "similarity", "closest.*")
    )


def _passages(text: Column, is_license_file: Column) -> Column:
    full_text = F.when(is_license_file, F.array(text)).otherwise(F.array())
    segments = F.concat(
        full_text,
        F.split(text, PARAGRAPH_BREAK_PATTERN),
        F.split(text, SENTENCE_BREAK_PATTERN),
    )
    relevant = F.array_distinct(
        F.filter(segments, lambda segment: segment.rlike(LICENSE_KEYWORD_PATTERN))
    )
    return F.when(text.rlike(LICENSE_KEYWORD_PATTERN), relevant)


def _detect_declared_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return ``stated_license`` and ``similarity`` for each file that declares a license."""
    passages = files.select(*FILE_COLUMNS, F.explode("passages").alias("passage"))
    passages = passages.withColumn("passage_id", F.unhex(F.md5("passage")))
    # Both scoring aggregations reuse the partitioning from this shuffle on passage_id.
    unique_passages = passages.select("passage_id", "passage").dropDuplicates(
        ["passage_id"]
    )
    matches = _match_templates(unique_passages, templates, min_similarity)
    priority = F.struct(
        F.col("license") != ALL_RIGHTS_RESERVED, "dot", "similarity", "license"
    )
    return (
        join_null_safe(passages.drop("passage"), matches, ["passage_id"])
        .groupBy(*FILE_COLUMNS)
        .agg(F.max(priority).alias("best"))
        .select(
            *FILE_COLUMNS,
            F.col("best.license").alias("stated_license"),
            "best.similarity",
        )
    )


def _parent_directories(path: Column) -> Column:
    """Return the directory components of a file path as an array."""
    parts = F.filter(F.split(path, "/"), lambda part: ~part.isin("", "."))
    return let(
        parts, lambda names: F.slice(names, 1, F.greatest(F.size(names) - 1, F.lit(0)))
    )


def _resolve_directory_licenses(files: DataFrame) -> DataFrame:
    """Resolve each ``directory``'s license from the nearest license files in or above it, if any."""
    files_with_path = files.filter(F.col("directory").isNotNull())
    declared = F.sort_array(
        F.collect_set(F.coalesce("stated_license", F.lit(UNRECOGNIZED)))
    )
    licensed_dirs = (
        files_with_path.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.concat_ws(" AND ", declared).alias("inherited"),
            F.min("path").alias("inherited_from"),
        )
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestor = F.explode(
        F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    )
    dir_ancestors = (
        files_with_path.select("directory").distinct().withColumn("ancestor", ancestor)
    )
    nearest = F.max_by(F.struct("inherited", "inherited_from"), F.size("ancestor"))
    return (
        join_null_safe(dir_ancestors, licensed_dirs, ["ancestor"])
        .groupBy("directory")
        .agg(nearest.alias("nearest"))
        .select("directory", "nearest.*")
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each file's effective ``license``, its ``origin`` and the source ``license_path``.

    ``templates`` are (identifier, text) pairs and default to ``standard_templates()``.

    A file's own ``stated_license``, reported with its ``similarity``, takes precedence (origin
    ``stated``). If several match, a license grant outranks a bare "all rights reserved" notice,
    then the highest dot product with the template wins, then the identifier that sorts last. Other
    files inherit from the nearest directory that has license files (origin ``inherited``). Multiple
    licenses there are joined with ``AND``, and a license file that matches no template counts as
    ``NOASSERTION``, which blocks inheritance from higher directories. If neither applies, all five
    columns are null.

    Null or empty text declares no license, and a file without a path inherits none.
    """
    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    passages = let(
        sanitize_text(), lambda text: _passages(text, is_license_file)
    ).alias("passages")
    rows = files.select(
        "doc_id", "path", is_license_file.alias("is_license_file"), passages
    )
    rows = materialize(rows).withColumn("content", F.xxhash64("passages"))
    templates = standard_templates() if templates is None else templates
    declared = _detect_declared_licenses(rows, templates, min_similarity)
    scanned = materialize(
        join_null_safe(rows, declared, FILE_COLUMNS, "left").drop("content", "passages")
    )
    scanned = scanned.withColumn("directory", _parent_directories(F.col("path")))

    has_declared = F.col("stated_license").isNotNull()
    has_inherited = F.col("inherited").isNotNull()
    return join_null_safe(
        scanned, _resolve_directory_licenses(scanned), ["directory"], "left"
    ).select(
        "doc_id",
        "path",
        F.coalesce("stated_license", "inherited").alias("license"),
        F.when(has_declared, "stated").when(has_inherited, "inherited").alias("origin"),
        F.when(has_declared, F.col("path"))
        .otherwise(F.col("inherited_from"))
        .alias("license_path"),
        "stated_license",
        "similarity",
    )
