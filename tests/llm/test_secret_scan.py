"""All keys, tokens and passwords in this file are synthetic test data."""

import hashlib
import random
import re
from itertools import pairwise
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_ordered_by_id,
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_sample_column,
)
from tests.support import as_multiset, evaluate_expression, get_executed_plan
from tripline.llm.queries import document_secrets
from tripline.llm.randomness import ALPHABETS, run_randomness_tests
from tripline.llm.secret_scan import (
    compute_fdr_thresholds,
    find_secrets,
    redact_secrets,
)

ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = (
    ("assign", re.compile(ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
)


def known_spans(text, whole_matches=False):
    spans = sorted(
        (match.start(0 if whole_matches else group), priority, match.end(group), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, end, kind in spans]


def random_key(seed, encoding="base62", length=32):
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def collect_secret_spans(docs_df):
    return [
        list(map(tuple, spans))
        for spans in collect_ordered_by_id(find_secrets(docs_df), "spans")
    ]


def test_known_patterns_match_reference_regex_search(spark):
    fragments = ["token", "API_KEY", "paſſwd", "=", " : ", '"', "'"]
    fragments += ["AKIA", "Q7" * 4, "0af" * 4, "😀", "\n"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    texts += [
        "token=token: abcdefg",
        "secret=" + "a1" * 12,
        "é password='hunter22' " * 5000,
    ]
    texts += [text for _, text in edge_case_rows()]
    actual = [
        [s for s in spans if s[0] != "random"]
        for spans in collect_secret_spans(make_documents_df(spark, texts))
    ]
    assert actual == list(map(known_spans, texts))


def test_sample_report_matches_reference_spans(spark, samples):
    texts = read_sample_column(samples / "sf0.001", "documents")
    report_df = document_secrets(spark, str(samples / "sf0.001"))
    assert not any(
        operator in get_executed_plan(report_df)
        for operator in ("Exchange", "Python", "Arrow")
    )
    for row in report_df.collect():
        spans = known_spans(texts[row.doc_id], whole_matches=True)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(s[0] == rule[0] for s in spans) for rule in REFERENCE_RULES
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("random")
        ] == formatted_spans
        assert row.n_random <= row.n_hex


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    expected = {
        "😀 Password = 'hunter22'": "assign:2:22",
        'token = "' + "a1" * 12 + '"': "assign:0:33,hex:9:33",
        "apikey:AKIA" + "Q7" * 8: "assign:0:27,access:7:27",
        "0" * 23 + "api_key=abcdef": "hex:0:24,assign:23:37",
        "password=short secret=longer": "assign:15:28",
        "token=token: abcdefg": "",
        None: "",
    }
    make_documents_df(spark, expected).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(document_secrets(spark, str(tmp_path)).collect())
    for row, expected_spans in zip(rows, expected.values(), strict=True):
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("random"))
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            expected_spans.count(rule[0]) for rule in REFERENCE_RULES
        )


def test_runs_and_serial_correlation_p_values_match_formulas(spark):
    keys = [random_key(seed, "hex", 40) for seed in range(30)]
    for key, result in zip(
        keys,
        evaluate_expression(
            spark, run_randomness_tests(F.col("value")), "string", keys
        ),
    ):
        products = [(int(a, 16) - 7.5) * (int(b, 16) - 7.5) for a, b in pairwise(key)]
        runs_z = (abs(sum(product < 0 for product in products) - 19.5) - 0.5) / (
            39 / 4
        ) ** 0.5
        serial_z = abs(sum(products)) / 21.25 / 39**0.5
        expected = [2 * NormalDist().cdf(-z) for z in (runs_z, serial_z)]
        assert [result.runs_p, result.serial_correlation_p] == pytest.approx(
            expected, rel=0.01
        )


def test_randomness_tests_infer_encoding_and_rarely_reject_random_keys(spark):
    keys = [
        random_key(seed, encoding, 200) for seed in range(40) for encoding in ALPHABETS
    ]
    results = evaluate_expression(
        spark, run_randomness_tests(F.col("value")), "string", keys
    )
    assert [result.encoding for result in results[: len(ALPHABETS)]] == list(ALPHABETS)
    assert sum(result.p < 0.05 for result in results) < 0.08 * len(keys)


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = [
        "a0" + "0123" * 10,
        "08192a3b4c5d6e7f" * 3,
        "".join(sorted("0123456789abcdef" * 3)),
    ]
    skewed, alternating, ascending = evaluate_expression(
        spark, run_randomness_tests(F.col("value")), "string", tokens
    )
    assert (
        skewed.uniformity_p
        < 1e-6
        < 0.5
        < min(alternating.uniformity_p, ascending.uniformity_p)
    )
    assert max(alternating.runs_p, ascending.serial_correlation_p) < 1e-6


def test_detects_unlabeled_keys_and_ignores_identifiers(spark):
    keys = [random_key(seed, "base64", 24 + seed % 40) for seed in range(100)]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "getElementsByClassNameAndAttribute2",
        "src/main/resources/config/application-prod2",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "donaudampfschifffahrtsgesellschaft",
        "x1" * 20,
        generate_prose(1),
    ]
    spans = collect_secret_spans(
        make_documents_df(spark, [f"é {token} end" for token in keys + non_secrets])
    )
    assert (
        sum(
            doc_spans == [("random", 2, 2 + len(key))]
            for key, doc_spans in zip(keys, spans)
        )
        >= 98
    )
    assert spans[len(keys) :] == [[]] * len(non_secrets)


def test_fdr_threshold_depends_on_non_random_fraction_per_length_bucket(spark):
    short_tokens = [random_key(seed, "hex", 24) for seed in range(99)] + ["a1" * 12]
    levels = compute_fdr_thresholds(
        make_documents_df(spark, short_tokens + ["a1" * 40] * 100), 0.01
    )
    p_thresholds = {family: 2 ** (-level / 8) for family, level in levels.items()}
    assert p_thresholds.keys() == {"hex/5", "hex/7"}
    assert p_thresholds["hex/5"] <= 0.01 / 100


def test_redaction_merges_overlapping_spans_and_preserves_other_text(
    spark, odd_docs, no_docs
):
    key = random_key(3, "hex", 40)
    texts = [f'😀 token = "x{key}y" and {random_key(4)}.', key, "passwd=abcdef " * 3000]
    expected = [
        '😀 token = "[SECRET]" and [SECRET].',
        "[SECRET]",
        "passwd=[SECRET] " * 3000,
    ]
    assert (
        collect_ordered_by_id(redact_secrets(make_documents_df(spark, texts)), "text")
        == expected
    )
    expected_rows = [
        (r[0], "[SECRET]" if r[0] == 6 else r[1], *r[2:]) for r in odd_docs.collect()
    ]
    assert as_multiset(redact_secrets(odd_docs)) == as_multiset(expected_rows)
    assert find_secrets(odd_docs).count() == len(edge_case_rows())
    assert find_secrets(no_docs).collect() == redact_secrets(no_docs).collect() == []
