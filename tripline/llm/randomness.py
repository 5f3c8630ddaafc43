"""Statistical tests of whether a token's characters are i.i.d. uniform over its encoding's alphabet.

Each test returns the probability that a truly random token of the same length is at least as
extreme, so a small p-value suggests a word, name or counter rather than a secret key.
"""

from __future__ import annotations

import math
from itertools import accumulate, groupby
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.llm.arrays import let, total

# Alphabets of common encodings, ordered from smallest to largest.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
}

SYMBOLS_PER_CELL = 5


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal upper tail within 0.3% (Börjesson and Sundberg, 1979)."""

    def upper_tail(x: Column) -> Column:
        abs_x = F.abs(x)
        density = F.exp(-abs_x * abs_x / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (0.661 * abs_x + 0.339 * F.sqrt(abs_x * abs_x + 5.51))
        return F.when(x >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, upper_tail)


def _two_sided_p(z: Column) -> Column:
    return F.least(2 * _normal_tail(z), F.lit(1.0))


def _chi_squared_p(values: Column, base: Column, edges: Column) -> Column:
    """Return the chi-squared p-value for bins between ``edges``, expecting counts proportional to width."""

    def compute_p_value(bounds: Column) -> Column:
        def chi_squared_term(high: Column, i: Column) -> Column:
            observed = F.size(
                F.filter(values, lambda value: (value >= bounds[i]) & (value < high))
            )
            expected = F.size(values) / base * (high - bounds[i])
            return F.pow(observed - expected, 2) / expected

        dof = F.size(bounds) - 2
        statistic = total(
            F.transform(F.slice(bounds, 2, dof + 1), chi_squared_term), "double"
        )
        # The cube root of a chi-squared variable is close to normal (Wilson and Hilferty, 1931).
        variance = 2 / (9 * dof)
        return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))

    return let(edges, compute_p_value)


def uniformity_p(values: Column, base: Column) -> Column:
    """Return the p-value of a chi-squared test for a uniform distribution over the alphabet.

    Adjacent symbols are pooled so each bin has an expected count of about five, as the test requires.
    """
    num_bins = F.least(
        base, F.greatest(F.floor(F.size(values) / SYMBOLS_PER_CELL), F.lit(2))
    )
    edges = F.transform(
        F.sequence(F.lit(0), num_bins), lambda i: F.floor(i * base / num_bins)
    )
    return _chi_squared_p(values, base, edges)


def _char_class_boundaries(alphabet: str) -> list[int]:
    """Return the boundary offsets of an alphabet's uppercase, lowercase and other characters."""
    classes = groupby(alphabet, lambda char: (char.isupper(), char.islower()))
    return list(accumulate((len(list(chars)) for _, chars in classes), initial=0))


def _neighbour_products(values: Column, base: Column) -> Column:
    """Return the product of each pair of adjacent values, centered on the alphabet's midpoint."""
    num_pairs = F.size(values) - 1
    midpoint = (base - 1) / 2
    return F.zip_with(
        F.slice(values, 1, num_pairs),
        F.slice(values, 2, num_pairs),
        lambda first, second: (first - midpoint) * (second - midpoint),
    )


def runs_p(values: Column, base: Column) -> Column:
    """Return the p-value of a runs test on values above and below the alphabet's midpoint."""
    num_pairs = F.size(values) - 1
    sign_changes = F.size(
        F.filter(_neighbour_products(values, base), lambda product: product < 0)
    )
    return _two_sided_p(
        (F.abs(sign_changes - num_pairs / 2) - 0.5) / F.sqrt(num_pairs / 4)
    )


def serial_correlation_p(values: Column, base: Column) -> Column:
    """Return the p-value of a test for lag-1 serial correlation."""
    covariance = total(_neighbour_products(values, base), "double")
    return _two_sided_p(
        F.abs(covariance) / ((base * base - 1) / 12) / F.sqrt(F.size(values) - 1)
    )


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of a token's ``encoding``, each test's p-value and the Bonferroni-adjusted ``p``.

    The token must have at least two characters of standard or URL-safe Base64. Its encoding is the
    smallest alphabet that contains all of them. ``classes_p`` is the chi-squared test with one bin
    each for uppercase, lowercase and other characters, which is the test that detects names.
    """
    encodings = F.array(
        *(
            F.struct(
                F.lit(name).alias("name"),
                F.lit(alphabet).alias("alphabet"),
                F.lit(_char_class_boundaries(alphabet)).alias("edges"),
            )
            for name, alphabet in ALPHABETS.items()
        )
    )

    def run_tests(values: Column, encoding: Column) -> Column:
        base = F.length(encoding["alphabet"])
        tests = {
            "uniformity_p": uniformity_p(values, base),
            "classes_p": _chi_squared_p(values, base, encoding["edges"]),
            "runs_p": runs_p(values, base),
            "serial_correlation_p": serial_correlation_p(values, base),
        }
        return let(
            F.array(*tests.values()),
            lambda p_values: F.struct(
                encoding["name"].alias("encoding"),
                *(p_values[i].alias(name) for i, name in enumerate(tests)),
                F.least(len(tests) * F.array_min(p_values), F.lit(1.0)).alias("p"),
            ),
        )

    def decode_and_test(normalized: Column, encoding: Column) -> Column:
        def decode_char(char: Column) -> Column:
            return F.position(char, encoding["alphabet"]) - 1

        values = F.transform(F.split(normalized, ""), decode_char)
        return let(values, lambda bound_values: run_tests(bound_values, encoding))

    def infer_and_test(normalized: Column) -> Column:
        matching = F.filter(
            encodings,
            lambda candidate: F.btrim(normalized, candidate["alphabet"]) == "",
        )
        return let(matching[0], lambda encoding: decode_and_test(normalized, encoding))

    return let(F.translate(token, "-_", "+/"), infer_and_test)
