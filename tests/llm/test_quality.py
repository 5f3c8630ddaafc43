from importlib.resources import files

import duckdb
import pytest

from tests.llm.corpus import (
    collect_ordered_by_id,
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_sample_column,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    as_multiset,
    get_executed_plan,
)
from tripline.llm.quality import Threshold, assess_quality, drop_low_quality
from tripline.llm.queries import document_quality

COUNTS_SQL = (files("tripline.llm") / "quality_counts.sql").read_text()
BASE_COUNTS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_sample_counts_match_sql(spark, samples):
    result_df = document_quality(spark, str(samples / "sf0.001"))
    assert_matches_sql(
        result_df.drop("kept", "failed_rules"), samples / "sf0.001", COUNTS_SQL
    )


def test_edge_case_counts_match_sql(spark):
    eight_words = "a b c d e f g h"
    texts = [text for _, text in edge_case_rows()]
    texts += [
        "x " * 8,
        "x " * 9,
        f"{eight_words} y\n{eight_words}",
        f"{eight_words} {eight_words[:-1]}",
    ]
    texts.append("a\r\na\n\n \n\na")
    docs_df = make_documents_df(spark, texts)
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        expected = connection.sql(COUNTS_SQL).select(*BASE_COUNTS).fetchall()
    assert_same_rows(assess_quality(docs_df).select(*BASE_COUNTS).collect(), expected)


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    words = generate_prose(7).split()
    sentences = generate_prose(8, 240).split(". ")
    failing_texts = {
        "n_words": " ".join(words[:19]),
        "repeat_word_ratio": " ".join(words + words[:30]),
        "mean_word_length": " ".join(
            word * 4 if len(word) > 4 else word for word in words
        ),
        "symbol_ratio": " ".join(
            f"#{word}" if len(word) > 4 else word for word in words
        ),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 5),
        "shouted_word_ratio": generate_prose(7).upper(),
        "letterless_word_ratio": " ".join(
            f"{word} {n}" for n, word in enumerate(words)
        ),
        "dup_line_ratio": "\nmenu\nmenu\n".join(sentences),
        "bullet_line_ratio": "\n".join(f"• {sentence}" for sentence in sentences),
        "ellipsis_line_ratio": "...\n".join(sentences),
    }
    failed_rules = collect_ordered_by_id(
        assess_quality(
            make_documents_df(spark, [generate_prose(7), *failing_texts.values()])
        ),
        "failed",
    )
    assert failed_rules == [[], *([metric] for metric in failing_texts)]


def test_thresholds_are_inclusive(spark):
    repeated_phrase = " ".join(f"r{n}" for n in range(15))
    unique_words = [f"w{n}" for n in range(70)]
    texts = [
        " ".join([repeated_phrase, *unique_words[:count], repeated_phrase])
        for count in (70, 69)
    ]
    rules = [Threshold("repeat_word_ratio", high=0.3), Threshold("n_words", low=99)]
    assert collect_ordered_by_id(
        assess_quality(make_documents_df(spark, texts), rules), "kept"
    ) == [True, False]
    assert collect_ordered_by_id(
        assess_quality(make_documents_df(spark, texts), []), "kept"
    ) == [True, True]


def test_filter_decisions_match_labels(spark, samples):
    labels = read_sample_column(samples / "sf0.01", "labels", "quality")
    rows = (
        document_quality(spark, str(samples / "sf0.01"))
        .filter("NOT base_failed")
        .collect()
    )
    matches_label = [
        row.kept == bool(labels[row.doc_id]) for row in rows if row.doc_id in labels
    ]
    assert sum(matches_label) / len(matches_label) == pytest.approx(1, abs=0.02)


def test_filter_preserves_passing_edge_case_rows(odd_docs, no_docs):
    passing_texts = {generate_prose(seed) for seed in range(1, 5)} | {
        generate_prose(5, 40_000)
    }
    assert as_multiset(drop_low_quality(odd_docs)) == as_multiset(
        r for r in odd_docs.collect() if r.text in passing_texts
    )
    assert assess_quality(odd_docs).count() == len(edge_case_rows())
    assert (
        assess_quality(no_docs).collect() == drop_low_quality(no_docs).collect() == []
    )


def test_plan_has_no_shuffle_python_udf_or_explode(spark, samples):
    plan = get_executed_plan(document_quality(spark, str(samples / "sf0.001")))
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Generate")
    )
