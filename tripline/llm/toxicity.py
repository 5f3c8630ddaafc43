"""Toxicity scoring based on context-weighted lexicon matches.

Each token is looked up in a ``Lexicon``, which also matches misspellings. A match is down-weighted
inside a quotation or near a reported-speech cue, and up-weighted near a second-person word. A
logistic regression model converts the match features into a score. Scoring requires no shuffle.
See ``toxicity_training`` for training a model from labels.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.documents import select_texts
from tripline.llm.lexicon import TermMatch, Lexicon
from tripline.llm.tasks import map_column, cache_per_worker

QUOTATION_MARKS = frozenset('"“”„«»')

# Tokens may contain symbols used to obfuscate letters (@, $, *, !).
TOKEN_PATTERN = r"[^\W_]++(?:[@$*!][^\W_]++)*+|[\"“”„«»]"

# Context cues in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says say called calls calling wrote quoted quote word words term insult slur "
    "sagte nannte schrieb wort dit appelé écrit mot insulte dijo llamó escribió palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein deine bist tu toi vous tú eres usted".split()
)

CUE_WINDOW = 5
MAX_QUOTATION_LENGTH = 40
PEAK_WINDOW = 200
DENSITY_WINDOW = 500
QUOTED_FACTOR = 0.1
ADDRESSED_FACTOR = 1.5
FACTOR_PER_EDIT = 0.8

# Smoothing added to the token count, so one weak match cannot give a short text a high density.
LENGTH_PRIOR = 50

MAX_CACHED_WORDS = 300_000
MAX_CACHED_WORD_LENGTH = 64

FEATURE_COLUMNS = ("peak", "density")
COUNT_COLUMNS = ("n_hits", "n_misspelled", "n_quoted")


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted terms, an allowlist of benign lookalikes, and logistic regression coefficients.

    A weight is the log ratio of the term's frequency in toxic versus clean texts; 5 suits a plain
    insult. The coefficients are the intercept followed by one for each of ``FEATURE_COLUMNS``.
    """

    terms: Mapping[str, float]
    ordinary_words: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (-5.0, 2.0, 1.5)

    def to_json(self) -> str:
        """Serialize the model to human-readable, editable JSON."""
        payload = {**vars(self), "ordinary_words": sorted(self.ordinary_words)}
        return json.dumps(payload, default=dict, ensure_ascii=False, indent=2)

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        """Deserialize a model from the output of ``to_json``."""
        payload = json.loads(text)
        return cls(
            payload["terms"],
            frozenset(payload["ordinary_words"]),
            tuple(payload["coefficients"]),
        )


def _find_quotation_bounds(tokens: Sequence[str]) -> list[int]:
    """Return alternating positions of opening and closing quotes, skipping unclosed ones."""
    bounds, open_pos = [], None
    for pos in compress(count(), map(QUOTATION_MARKS.__contains__, tokens)):
        if open_pos is not None and pos - open_pos <= MAX_QUOTATION_LENGTH:
            bounds += [open_pos, pos]
            open_pos = None
        else:
            open_pos = pos
    return bounds


def _context_factor(
    tokens: Sequence[str], pos: int, quote_bounds: Sequence[int]
) -> float:
    context = tokens[max(pos - CUE_WINDOW, 0) : pos + CUE_WINDOW + 1]
    if bisect_left(quote_bounds, pos) % 2:
        return QUOTED_FACTOR
    if not SECOND_PERSON_WORDS.isdisjoint(context):
        return ADDRESSED_FACTOR
    return 1.0 if REPORTING_WORDS.isdisjoint(context) else QUOTED_FACTOR


def _max_window_weight(
    window_size: int, positions: Sequence[int], weights: np.ndarray
) -> float:
    """Return the maximum total match weight in any sliding window of ``window_size`` tokens."""
    prefix_sums = np.append(0, np.cumsum(weights))
    return (
        prefix_sums[np.searchsorted(positions, np.add(positions, window_size))]
        - prefix_sums[:-1]
    ).max()


class _FeatureExtractor(dict):
    """Extracts features from texts. The dict is a bounded cache of lexicon lookups by word."""

    def __init__(
        self, terms: Mapping[str, float], ordinary_words: frozenset[str]
    ) -> None:
        super().__init__()
        self.weights = terms
        self.ordinary_words = ordinary_words
        self.lexicon = Lexicon(terms)
        self.tokens = re.compile(TOKEN_PATTERN).findall

    def __missing__(self, word: str) -> TermMatch | None:
        match = None if word in self.ordinary_words else self.lexicon.match(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = match
        return match

    def _measure(self, text: str) -> tuple[float, ...]:
        tokens = self.tokens(text.lower())
        positions = list(compress(count(), map(self.__getitem__, tokens)))
        if not positions:
            return (0,) * len(FEATURE_COLUMNS + COUNT_COLUMNS)
        matches = [self[tokens[pos]] for pos in positions]
        quote_bounds = _find_quotation_bounds(tokens)
        factors = [_context_factor(tokens, pos, quote_bounds) for pos in positions]
        weights = [
            self.weights[match.term] * FACTOR_PER_EDIT**match.edits for match in matches
        ]
        adjusted_weights = np.multiply(weights, factors)
        window_size = min(len(tokens), DENSITY_WINDOW)
        peak = _max_window_weight(PEAK_WINDOW, positions, adjusted_weights)
        density = (
            100
            * _max_window_weight(window_size, positions, adjusted_weights)
            / (window_size + LENGTH_PRIOR)
        )
        n_misspelled = sum(match.edits > 0 for match in matches)
        n_quoted = factors.count(QUOTED_FACTOR)
        return np.log1p(peak), np.log1p(density), len(matches), n_misspelled, n_quoted

    def measure(self, texts: pa.Array) -> list[pa.Array]:
        """Return one Arrow array for each of ``FEATURE_COLUMNS`` and ``COUNT_COLUMNS``."""
        arrow_types = [pa.float64()] * len(FEATURE_COLUMNS) + [pa.int64()] * len(
            COUNT_COLUMNS
        )
        return list(
            map(pa.array, zip(*map(self._measure, texts.to_pylist())), arrow_types)
        )


def extract_toxicity_features(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the ``text`` column with ``FEATURE_COLUMNS`` and ``COUNT_COLUMNS``.

    Both features are log-scaled: ``peak`` is the maximum match weight in a 200-token window, and
    ``density`` is the weight per 100 tokens in the highest-weight 500-token window. Both windows
    slide over the whole text, so surrounding benign content does not dilute an abusive passage.
    """
    get_extractor = cache_per_worker(
        df.sparkSession, _FeatureExtractor, dict(model.terms), model.ordinary_words
    )
    schema_fields = [
        *(f"{name} double" for name in FEATURE_COLUMNS),
        *(f"{name} bigint" for name in COUNT_COLUMNS),
    ]
    return map_column(
        df,
        "text",
        lambda batch: get_extractor().measure(batch),
        ", ".join(schema_fields),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``score`` (0 to 1) and its total, misspelled and quoted match counts.

    The score depends only on the text. All texts without a match, including null and empty ones,
    get the same baseline score, determined by the intercept.
    """
    intercept, *slopes = model.coefficients
    log_odds = sum(
        (slope * F.col(name) for slope, name in zip(slopes, FEATURE_COLUMNS)),
        F.lit(intercept),
    )
    score = (1 / (1 + F.exp(-log_odds))).alias("score")
    return extract_toxicity_features(select_texts(docs), model).select(
        "doc_id", score, *COUNT_COLUMNS
    )
