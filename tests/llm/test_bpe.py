import hashlib
import json
import random
from itertools import count, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    edge_case_rows,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import as_multiset, get_executed_plan, make_df
from tripline.llm.bpe import Decoder, Encoder, MergeTransducer, decode_ids, encode_texts
from tripline.llm.pretokenizer import (
    Pretokenizer,
    WordCache,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tripline.llm.queries import token_round_trip

FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "\n",
    "\u00a0",
    "\u0301",
    "İ",
    "Σ",
]
TEXTS = st.lists(st.text(max_size=4) | st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def coders(request):
    tokenizer_json = read_tokenizer_json(resolve_tokenizer_path(request.param))
    return (
        Encoder(tokenizer_json),
        Decoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
    )


def assert_matches_reference_tokenizer(coders, texts):
    encoder, decoder, reference = coders
    ids = encoder.encode(pa.array(texts, pa.string()))
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert ids.to_pylist() == expected_ids
    expected_texts = [
        reference.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected_ids
    ]
    assert decoder.decode(ids).to_pylist() == expected_texts


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_arbitrary_text_matches_reference_tokenizer(coders, text):
    assert_matches_reference_tokenizer(coders, [text])


@settings(max_examples=300, deadline=None)
@given(st.text("'stdreLlvM!.<|1é\u0130\u0181\u00b2\u00ad "))
def test_contractions_and_punctuation_match_reference_tokenizer(coders, text):
    assert_matches_reference_tokenizer(coders, [text])


def test_latin_characters_match_reference_tokenizer(coders):
    chars = map(chr, range(0x300))
    assert_matches_reference_tokenizer(
        coders, [f"{c} a{c}B 1{c}2 ?{c}{c}! '{c}" for c in chars]
    )


def test_words_longer_than_window_match_reference_tokenizer(coders):
    rng = random.Random(4)
    alphabets = (
        ["a"],
        ["a", "h"],
        ["the", "in", "er", "e"],
        ["!", ".", "-"],
        ["漢", "é"],
        ["😂", "❤"],
    )
    assert_matches_reference_tokenizer(
        coders, ["".join(rng.choices(alphabet, k=3001)) for alphabet in alphabets]
    )


def random_merges(rng):
    vocab, merges = ["a", "b"], []
    while len(merges) < 6:
        left, right = rng.choices(range(len(vocab)), k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    return merges


@pytest.mark.parametrize("seed", range(25))
def test_tokens_before_lookahead_are_stable_for_any_suffix(seed):
    rng = random.Random(seed)
    transducer = MergeTransducer(random_merges(rng))
    for _ in range(10):
        prefix = rng.choices([0, 1], k=transducer.lookahead + 12)
        tokens = transducer.merge(prefix)
        end_offsets = np.cumsum([transducer.widths.get(token, 1) for token in tokens])
        stable_tokens = tokens[: np.searchsorted(end_offsets, 12, side="right")]
        for suffix in product([0, 1], repeat=5):
            assert (
                transducer.merge([*prefix, *suffix])[: len(stable_tokens)]
                == stable_tokens
            )
    stream = rng.choices([0, 1], k=600)
    assert list(transducer.transduce(iter(stream))) == transducer.merge(stream)


def test_lookahead_equals_merge_chain_length():
    transducer = MergeTransducer([(n, n + 1, 100 + n) for n in reversed(range(6))])
    assert transducer.lookahead == 6
    assert transducer.merge(range(6))[0] != transducer.merge(range(7))[0]


def test_transduce_yields_tokens_lazily_from_unbounded_stream():
    transducer = MergeTransducer([(0, 0, 1), (1, 1, 2)])
    read_counter = count()
    tokens = transducer.transduce(0 for _ in read_counter)
    assert [next(tokens) for _ in range(1000)] == [2] * 1000
    assert next(read_counter) <= 4000 + transducer.window_size


def test_rejects_unsupported_tokenizers(word_level_file):
    with pytest.raises(ValueError, match="before any merge"):
        MergeTransducer([(2, 0, 3), (0, 1, 2)])
    tokenizer_config = json.loads(read_tokenizer_json(word_level_file))
    tokenizer_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Encoder(json.dumps(tokenizer_config))


def test_streaming_decode_matches_reference_tokenizer_on_invalid_utf8(coders):
    _, decoder, reference = coders
    rng = random.Random(6)
    for _ in range(50):
        ids = (
            reference.encode("😀漢é").ids + rng.choices(range(60, 260), k=20) + [10**6]
        )
        text = "".join(decoder.stream(np.array([token_id]) for token_id in ids))
        assert text == reference.decode(ids, skip_special_tokens=False)


def test_word_cache_respects_capacity(word_level_file):
    def encode_as_length(text):
        return [len(text)]

    cache = WordCache(
        Pretokenizer(read_tokenizer_json(word_level_file)),
        encode_as_length,
        encode_as_length,
        capacity=10,
    )
    ids, lengths = cache.encode([b" ".join(b"x" * n for n in range(1, 100)), b""])
    assert (ids.tolist(), lengths.tolist()) == (list(range(1, 100)), [99, 0])
    assert len(cache) <= 10


def test_encode_texts_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, word_level_file, library
):
    encoded_rows = encode_texts(odd_docs, word_level_file).collect()
    expected = [
        (doc_id, *library.encode(text or "").ids) for doc_id, text in edge_case_rows()
    ]
    assert as_multiset((row.doc_id, *row.ids) for row in encoded_rows) == as_multiset(
        expected
    )
    assert (
        decode_ids(encode_texts(no_docs, word_level_file), word_level_file).collect()
        == []
    )


def test_decode_ids_handles_null_empty_and_invalid_ids(spark, word_level_file, library):
    rows = [
        (1, None),
        (2, []),
        (None, [None, -5, 10**6, *library.encode("Café 😀").ids]),
    ]
    ids_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, given array<int>", rows)
    )
    decoded_df = decode_ids(
        ids_df.withColumn("ids", ids_df.given), word_level_file, readable=True
    )
    assert as_multiset(decoded_df) == as_multiset(
        [(1, ""), (2, ""), (None, "café 😀 ")]
    )


def test_sample_digests_match_reference_tokenizer_without_shuffle(
    spark, samples, library
):
    texts = read_sample_column(samples / "sf0.001", "documents")
    report_df = token_round_trip(spark, str(samples / "sf0.001"))
    assert "Exchange" not in get_executed_plan(report_df)
    for doc_id, *actual in report_df.collect():
        ids = library.encode(texts[doc_id], add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        assert actual == [
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        ]
