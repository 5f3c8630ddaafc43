import random
from itertools import combinations

import numpy as np
import pytest

from tests.builders import trip
from tests.support import at, as_multiset, make_df
from tripline.operators.retrieval import extract_distinct_words
from tripline.plans.models import documents, durations
from tripline.schemas import GREEN_TRIPS_SCHEMA
from tripline.sources.dataset import read_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def test_trained_model_outperforms_baseline_on_holdout_trips(spark, samples, tmp_path):
    trips_df = read_table(spark, str(samples / "sf0.01"), "green_trips")
    mae = durations.compute_mean_absolute_errors(
        durations.train_and_evaluate(trips_df, str(tmp_path))
    )
    assert mae["model"] <= 0.7 * mae["stand_in"]


def test_saved_model_handles_unseen_and_missing_features(spark, tmp_path):
    training_trips = [
        trip(at("2019-06-03 08:00"), 3 * n, trip_distance=float(n))
        for n in range(1, 20)
    ]
    unseen_trip = trip(vendorid=None, pulocationid=None, dolocationid=999)
    history_df = make_df(spark, GREEN_TRIPS_SCHEMA, [*training_trips, unseen_trip])
    scored_df = durations.train_and_evaluate(history_df, str(tmp_path))
    assert scored_df.first().predicted_minutes == pytest.approx(6)

    model = durations.DurationModel.load(spark, f"{tmp_path}/model")
    trips_df = make_df(
        spark, GREEN_TRIPS_SCHEMA, [unseen_trip, trip(None), trip(trip_distance=None)]
    )
    predictions_df = durations.predict_durations(trips_df, model).select(
        "predicted_duration"
    )
    assert as_multiset(predictions_df) == as_multiset([(6.0,), (6.0,), (None,)])


def test_falls_back_to_baseline_without_training_data(spark, tmp_path):
    scored_df = durations.train_and_evaluate(
        make_df(spark, GREEN_TRIPS_SCHEMA, [trip()]), str(tmp_path)
    )
    assert scored_df.first().predicted_minutes == 10.0


def test_embeddings_encode_full_text(spark, tmp_path):
    words = [f"w{number}" for number in range(4000)]
    texts = {
        1: " ".join(words[:2000]),
        2: " ".join(words[:2000]),
        3: ", ".join(random.Random(1).sample(words[:2000], 1800)).upper(),
        4: " ".join(words[2000:]),
        5: " ".join([*words[:2000], "postscript"]),
        6: "語",
        7: " _?! ",
        8: None,
    }
    embeddings_df = documents.store_embeddings(
        make_df(spark, DOCUMENTS_SCHEMA, texts.items()), str(tmp_path)
    )
    vectors = {row.doc_id: np.array(row.embedding) for row in embeddings_df.collect()}
    assert {
        doc_id: (len(v), round(v @ v, 4)) for doc_id, v in vectors.items()
    } == dict.fromkeys(range(1, 7), (64, 1))
    assert (vectors[1] == vectors[2]).all() and (vectors[1] != vectors[5]).any()
    assert vectors[1] @ vectors[3] > vectors[1] @ vectors[4] + 0.5


def test_similar_documents_have_higher_cosine_similarity_than_unrelated_ones(
    spark, samples
):
    data_dir = str(samples / "sf0.001")
    embeddings_df = documents.document_embedding_store(spark, data_dir)
    rows = embeddings_df.join(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    features_by_text = {
        row.text: (extract_distinct_words(row.text), np.array(row.embedding))
        for row in rows
    }
    jaccard, cosine = np.transpose(
        [
            (len(a & b) / len(a | b), u @ v)
            for (a, u), (b, v) in combinations(features_by_text.values(), 2)
        ]
    )
    assert cosine[jaccard >= 0.8].mean() >= cosine[jaccard <= 0.05].mean() + 0.3


def test_store_embeddings_accepts_custom_model(spark, tmp_path):
    def embed_texts(texts):
        return [[len(text), 4] for text in texts]

    embeddings_df = documents.store_embeddings(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "abc")]), str(tmp_path), embed_texts
    )
    assert embeddings_df.collect() == [(1, 2, pytest.approx([0.6, 0.8]))]


def test_answer_questions_extracts_answer_from_relevant_passage(spark, tmp_path):
    # The documents and questions are synthetic test data.
    expected_answer = "The night ferry leaves from pier nine."
    document_rows = [
        (1, "Filler words go here. " * 100 + expected_answer),
        (2, "Bread rises slowly."),
        (3, None),
    ]
    question_rows = [
        (1, "Which pier does the night ferry leave from?"),
        (2, "Zebra?"),
        (3, None),
    ]
    questions_df = make_df(spark, "question_id int, question string", question_rows)
    corpus_df = make_df(spark, DOCUMENTS_SCHEMA, document_rows)
    answers_df = documents.answer_questions(questions_df, corpus_df, str(tmp_path), k=1)
    matched_row, unmatched_row, null_question_row = sorted(answers_df.collect())
    assert (matched_row.answer, matched_row.doc_ids) == (expected_answer, [1])
    assert unmatched_row.answer == null_question_row.answer == documents.NO_ANSWER
