"""Heuristic quality filters: thresholds compiled into a single projection of built-in functions.

A *word* is a run of characters other than ASCII whitespace, and a *line* ends at a line feed. Blank
lines are ignored. All metrics are computed per row, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.arrays import let, total
from tripline.llm.documents import select_texts, sanitize_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
ALL_CAPS_WORD_PATTERN = r"\p{Lu}(?<!\p{Lu}{2})\p{Lu}++(?!\p{Ll})"
NON_ALPHA_WORD_PATTERN = r"(?:^|\s)[^\s\p{L}]++(?!\S)"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(?:\.\.\.|…)\s*$"
WINDOW_WORDS = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the be to of and that have with a in is it for on as was are by this from at".split(),
    *"der die das und ist von zu den mit sich des auf für nicht ein eine im dem".split(),
    *"le la les de et un une du en que qui est dans pour pas au sur par avec".split(),
    *"el los las y del se por con no para su al lo es una".split(),
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "shouted_word_ratio": ("n_shouted_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on a count or on one of the ``RATIOS``."""

    measure: str
    low: float = 0.0
    high: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        """Return whether the metric is out of bounds. A ratio with a zero denominator passes."""
        if self.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        return F.coalesce(~value.between(self.low, self.high), F.lit(False))


BASE_THRESHOLDS = (
    Threshold("n_words", low=20),
    Threshold("repeat_word_ratio", high=0.3),
)

PROSE_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", low=2.5, high=12),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.02),
    Threshold("shouted_word_ratio", high=0.4),
    Threshold("letterless_word_ratio", high=0.3),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by at least one window that occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS))

        return total(F.transform(starts, non_overlapping_length))

    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    return let(
        let(F.sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )


def _count_repeated_words(words: Column) -> Column:
    num_windows = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), num_windows)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    windows = F.transform(
        starts, lambda i: F.concat_ws(" ", F.slice(words, i, WINDOW_WORDS))
    )
    # Distinct hashes imply distinct windows, so most texts can skip the sort.
    has_no_repeats = (num_windows < 2) | (
        F.size(F.array_distinct(hashes)) == num_windows
    )
    return F.when(has_no_repeats, 0).otherwise(
        _count_words_in_repeated_windows(windows)
    )


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    """Return a struct of all count metrics for a text."""
    stop_word_variants = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_shouted_words": F.regexp_count(text, F.lit(ALL_CAPS_WORD_PATTERN)),
            "n_letterless_words": F.regexp_count(text, F.lit(NON_ALPHA_WORD_PATTERN)),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def compile_rules(
    text: Column,
    thresholds: Sequence[Threshold],
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Compile the thresholds into one struct expression of ``counts`` and ``failed`` metrics."""

    def apply_thresholds(counts: Column) -> Column:
        violations = [
            F.when(rule.is_broken(counts), rule.measure) for rule in thresholds
        ]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return F.struct(counts.alias("counts"), failed.alias("failed"))

    return let(
        text,
        lambda bound_text: let(
            _compute_text_counts(bound_text, stop_words), apply_thresholds
        ),
    )


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each document's counts, the metrics that ``failed``, and whether it is ``kept``.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    in any eight-word window that occurs more than once in the text, including its first occurrence.

    Null or empty text has all-zero counts, so it fails only the length rule. Thresholds are
    inclusive. There is no maximum length unless ``thresholds`` sets one.
    """
    result = compile_rules(F.col("text"), thresholds, stop_words).alias("verdict")
    return (
        select_texts(docs)
        .select("doc_id", result)
        .select("doc_id", "verdict.counts.*", "verdict.failed")
        .withColumn("kept", F.size("failed") == 0)
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the input rows that pass ``assess_quality``, unchanged."""
    return docs.filter(
        F.size(compile_rules(sanitize_text(), thresholds, stop_words)["failed"]) == 0
    )
