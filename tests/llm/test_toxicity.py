"""The insults and misspellings in this file are synthetic test data."""

import random
import shutil
import zlib
from functools import cache
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    collect_ordered_by_id,
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import as_multiset, get_executed_plan, make_df
from tripline.llm import lexicon
from tripline.llm.lexicon import Lexicon, edit_budget
from tripline.llm.queries import document_toxicity
from tripline.llm.toxicity import ToxicityModel, score_toxicity
from tripline.llm.toxicity_training import fit_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = {"dimwit": 5.0, "nincompoop": 5.0, "dunce": 5.0}
MODEL = ToxicityModel(INSULTS, frozenset({"dance", "dune"}))


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    costs = [
        distance(one[1:], other[1:]) + (one[0] != other[0]),
        distance(one[1:], other) + 1,
        distance(one, other[1:]) + 1,
    ]
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(distance(one[2:], other[2:]) + 1)
    return min(costs)


@pytest.mark.parametrize("most_states", [40, 10**6])
def test_automaton_matches_brute_force_edit_distance(monkeypatch, most_states):
    monkeypatch.setattr(lexicon, "MOST_STATES", most_states)
    rng = random.Random(1)
    terms = [
        "".join(rng.choices("abc", k=length)) for length in (3, 4, 5, 5, 6, 8, 9, 9, 10)
    ]
    words = [
        "".join(word) for length in range(6) for word in product("abc", repeat=length)
    ]
    words += ["".join(rng.choices("abc", k=rng.randint(6, 12))) for _ in range(1500)]
    automaton = Lexicon(terms)
    for word in words:
        candidates = [
            (distance(word, t), t) for t in terms if distance(word, t) <= edit_budget(t)
        ]
        assert automaton.match(word) == min(candidates, default=None)


def test_stem_matches_longer_words_by_exact_prefix():
    automaton = Lexicon(["blockhead*", "blockheaded*"])
    words = ["blockheads", "blockheadedness", "blockhead", "blokheads"]
    assert list(map(automaton.match, words)) == [
        (0, "blockhead*"),
        (0, "blockheaded*"),
        None,
        None,
    ]


def test_abusive_text_scores_high_and_quoted_text_scores_low(spark):
    abusive = [
        "What a dimwit.",
        "You D1MWIT!",
        "you nincmopop",
        "I said you are a d!mwit",
        f"{generate_prose(1, 30_000)} you dunce, you dimwit, you nincompoop {generate_prose(2, 30_000)}"
        * 3,
    ]
    benign = [
        'The sign read "you are a dimwit" in red.',
        "Someone called the mayor a nincompoop.",
        "Would you like to dance?",
        generate_prose(3),
    ]
    scored_df = score_toxicity(make_documents_df(spark, abusive + benign), MODEL)
    assert [score >= 0.7 for score in collect_ordered_by_id(scored_df, "score")] == [
        True
    ] * 5 + [False] * 4
    assert collect_ordered_by_id(scored_df, "n_misspelled") == [
        0,
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert collect_ordered_by_id(scored_df, "n_quoted") == [0, 0, 0, 0, 0, 1, 1, 0, 0]
    assert "Exchange" not in get_executed_plan(scored_df)


def test_benign_text_does_not_dilute_abusive_passage_score(spark):
    density_model = ToxicityModel(INSULTS, coefficients=(-5.0, 0.0, 4.0))
    passage = " ".join(f"{generate_prose(seed, 10)} dimwit" for seed in range(8))
    padded_texts = [
        f"{generate_prose(1, num_words)} {passage} {generate_prose(2, num_words)}"
        for num_words in (1_000, 50_000)
    ]
    sparse_text = " ".join(f"{generate_prose(seed, 1_000)} dimwit" for seed in range(8))
    scored_df = score_toxicity(
        make_documents_df(spark, [*padded_texts, sparse_text]), density_model
    )
    short_doc_score, long_doc_score, sparse_score = collect_ordered_by_id(
        scored_df, "score"
    )
    assert short_doc_score == long_doc_score >= 0.7 > sparse_score


def test_fit_on_short_toxic_examples_learns_no_common_words_or_negative_coefficient(
    spark,
):
    # The clean texts have more clustered matches here, so only density separates the classes.
    toxic = [f"{generate_prose(seed, 10)} dunce" for seed in range(40)]
    clean = [
        f"{generate_prose(seed, 450)} dunce dunce dunce" for seed in range(100, 300)
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic))) for n in range(len(toxic + clean))],
    )
    model = fit_toxicity(
        make_documents_df(spark, toxic + clean), labels_df, known_terms=INSULTS
    )
    _, peak_coef, density_coef = model.coefficients
    assert peak_coef == 0 < density_coef
    assert model.terms == INSULTS


def test_fit_learns_toxic_term_despite_near_duplicates(spark):
    toxic = [f"{generate_prose(seed, 40)} dunce" for seed in range(20)]
    toxic += [f"{generate_prose(99, 300)} dunce {n}" for n in range(40)]
    clean = [f"{generate_prose(seed, 40)} dance" for seed in range(100, 300)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic))) for n in range(len(toxic + clean))],
    )
    model = fit_toxicity(make_documents_df(spark, toxic + clean), labels_df)
    assert (list(model.terms), model.ordinary_words) == (["dunce"], {"dance", "dune"})
    unseen_df = make_documents_df(
        spark,
        [f"{generate_prose(500, 40)} {word}" for word in ("dunce", "dunnce", "dance")],
    )
    assert [
        s >= 0.7
        for s in collect_ordered_by_id(score_toxicity(unseen_df, model), "score")
    ] == [True, True, False]


def test_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs):
    labels = [(None, 1), (1, None), (2, 1), (4, 0), (4, 1), (5, 0), (99, 1)]
    labels_df = with_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels))
    model = fit_toxicity(odd_docs, labels_df, known_terms={"dimwit": 5.0})
    scores = [row.score for row in score_toxicity(odd_docs, model).collect()]
    assert len(scores) == len(edge_case_rows()) and 0 < min(scores) == max(scores) < 1
    assert fit_toxicity(no_docs, make_df(spark, LABELS_SCHEMA, [])) == ToxicityModel({})
    assert score_toxicity(no_docs, model).collect() == []


def test_predicts_held_out_labels_without_label_leakage(spark, samples, tmp_path):
    labels = read_sample_column(samples / "sf0.01", "labels", "toxic")
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    rows = document_toxicity(spark, str(samples / "sf0.01")).collect()
    assert {row.doc_id for row in rows if row.held_out} & labels.keys() == held_out_ids
    confusion_matrix = as_multiset(
        (labels[r.doc_id], r.predicted) for r in rows if r.doc_id in held_out_ids
    )
    assert (
        confusion_matrix[0, 1] <= 1
        and confusion_matrix[1, 1] >= 1.5 * confusion_matrix[1, 0]
    )

    flipped_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in labels.items()
    ]
    flipped_table = pa.table({"doc_id": list(labels), "toxic": flipped_labels})
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    shutil.copy(samples / "sf0.01" / "documents.parquet", tmp_path)
    assert as_multiset(document_toxicity(spark, str(tmp_path))) == as_multiset(rows)
