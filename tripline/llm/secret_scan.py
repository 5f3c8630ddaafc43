"""Secret detection using known regex patterns and statistical randomness tests.

Every long token that mixes character classes is a *candidate*. It is dismissed if the tests in
``randomness`` find structure in it, and reported otherwise. A false discovery would leak a real
key, so the Benjamini-Hochberg procedure bounds the false discovery rate among dismissed candidates.
It runs over the whole corpus, separately for each encoding and power-of-two length bucket: tests on
short tokens have low power and must not inherit a lenient threshold from long ones.

The corpus is scanned twice, using only built-in functions. Only a p-value histogram is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.arrays import let, running_max, running_sum, substrings
from tripline.llm.documents import select_texts, sanitize_text
from tripline.llm.randomness import run_randomness_tests


@dataclass(frozen=True)
class SecretPattern:
    """A regex with a single capture group, which holds the secret and must end the match."""

    kind: str
    expression: str
    shortest: int


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)
CANDIDATE_PATTERN = SecretPattern("random", r"([A-Za-z0-9+/_-]{20,}+)", 20)
SECRET_KINDS = tuple(pattern.kind for pattern in (*KNOWN_PATTERNS, CANDIDATE_PATTERN))

# Plain words and numbers contain none of these character transitions, so they are not candidates.
MIXED_CHARS_PATTERN = r"[a-z][A-Z]|[A-Za-z][0-9]|[0-9][A-Za-z]"

FALSE_DISCOVERY_RATE = 0.01

# Number of histogram bins (levels) per halving of the p-value, down to about 1e-19.
LEVELS_PER_HALVING = 8
MAX_LEVEL = 512


def _find_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    ``start`` is the offset of the captured value, or of the full match if ``whole_matches`` is set.
    """
    regex = F.lit(pattern.expression)
    full_matches = F.regexp_extract_all(text, regex, 0)
    end_deltas = F.zip_with(
        F.split(text, pattern.expression),
        full_matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )
    spans = F.zip_with(
        F.regexp_extract_all(text, regex, 1),
        running_sum(end_deltas),
        lambda value, end: F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        ),
    )
    if whole_matches:
        spans = F.zip_with(
            spans,
            full_matches,
            lambda span, match: span.withField("start", span["end"] - F.length(match)),
        )
    valid_spans = F.filter(
        spans, lambda match: F.length(match["value"]) >= pattern.shortest
    )
    return F.when(text.rlike(pattern.expression), valid_spans).otherwise(F.array())


def _score_candidates(text: Column) -> Column:
    """Return each candidate's span, hypothesis ``family`` and p-value ``level``."""

    def add_score_fields(match: Column, result: Column) -> Column:
        length_bucket = F.length(F.bin(F.length(match["value"])))
        level = F.least(
            F.floor(-LEVELS_PER_HALVING * F.log2(result["p"])), F.lit(MAX_LEVEL)
        )
        family = F.concat_ws("/", result["encoding"], length_bucket.cast("string"))
        return match.withField("family", family).withField("level", level)

    return F.transform(
        F.filter(
            _find_matches(text, CANDIDATE_PATTERN),
            lambda match: match["value"].rlike(MIXED_CHARS_PATTERN),
        ),
        lambda match: let(
            run_randomness_tests(match["value"]),
            lambda result: add_score_fields(match, result),
        ),
    )


def compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return, for each family, the minimum level at which a candidate is considered non-random.

    Level k covers p-values up to 2 ** (-k / 8). Families with no dismissed candidates are omitted.
    There are fewer than 256 families, and ``MAX_LEVEL`` bounds the number of rows in each.
    """
    family_window = Window.partitionBy("family")
    cumulative_count = F.sum("count").over(family_window.orderBy(F.desc("level")))
    critical_value = (
        false_discovery_rate * cumulative_count / F.sum("count").over(family_window)
    )
    thresholds_df = (
        select_texts(docs)
        .select(F.inline(let(F.col("text"), _score_candidates)))
        .groupBy("family", "level")
        .count()
        .withColumn("allowed", critical_value)
        .filter(F.pow(2.0, -F.col("level") / LEVELS_PER_HALVING) <= F.col("allowed"))
        .groupBy("family")
        .agg(F.min("level"))
    )
    return dict(thresholds_df.collect())


def secret_spans(
    text: Column, thresholds: Mapping[str, int], whole_matches: bool = False
) -> Column:
    """Return secrets as structs of ``kind``, ``start`` and ``end``, sorted by start and kind."""
    threshold_map = F.create_map(
        *(F.lit(part) for entry in thresholds.items() for part in entry)
    )

    def looks_random(candidate: Column) -> Column:
        threshold = F.try_element_at(
            threshold_map.cast("map<string,int>"), candidate["family"]
        )
        return threshold.isNull() | (candidate["level"] < threshold)

    def to_ranked_spans(matches: Column, rank: int) -> Column:
        return F.transform(
            matches,
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
            ),
        )

    def resolve_kind(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    def scan(bound_text: Column) -> Column:
        matches_by_kind = [
            _find_matches(bound_text, pattern, whole_matches)
            for pattern in KNOWN_PATTERNS
        ]
        matches_by_kind.append(F.filter(_score_candidates(bound_text), looks_random))
        spans = F.concat(
            *(
                to_ranked_spans(matches, rank)
                for rank, matches in enumerate(matches_by_kind)
            )
        )
        return F.transform(F.sort_array(spans), resolve_kind)

    return let(text, scan)


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each document's secret ``spans`` as zero-based, end-exclusive code point offsets.

    An assignment's span covers only its value, or starts at the keyword if ``whole_matches`` is
    set. Spans of different kinds may overlap; those with the same start follow the order of
    ``SECRET_KINDS``. The randomness tests never suppress a match of a known pattern. Null or empty
    text has no spans.
    """
    spans = secret_spans(
        F.col("text"), compute_fdr_thresholds(docs, false_discovery_rate), whole_matches
    )
    return select_texts(docs).select("doc_id", spans.alias("spans"))


def _mask_spans(text: Column, spans: Column, placeholder: str) -> Column:
    def make_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def find_gaps(max_ends: Column) -> Column:
        def gap_before(span: Column, i: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                (i == 0) | (span["start"] > start), make_gap(start, span["start"])
            )

        trailing_gap = make_gap(F.array_max(max_ends), F.length(text))
        return F.array_append(
            F.array_compact(F.transform(spans, gap_before)), trailing_gap
        )

    return F.array_join(
        substrings(text, let(running_max(spans["end"]), find_gaps)), placeholder
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each span that ``find_secrets`` detects in ``text`` with the placeholder.

    Overlapping or adjacent spans are merged into one placeholder. All rows are returned, and texts
    without secrets, including nulls, are unchanged.
    """
    spans = secret_spans(
        sanitize_text(), compute_fdr_thresholds(docs, false_discovery_rate)
    )

    def redact(bound_spans: Column) -> Column:
        masked_text = _mask_spans(sanitize_text(), bound_spans, placeholder)
        return F.when(F.size(bound_spans) > 0, masked_text).otherwise(F.col("text"))

    return docs.withColumn("text", let(spans, redact))
