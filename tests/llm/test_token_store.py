import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_sample_column,
)
from tests.support import as_multiset
from tripline.llm import token_store
from tripline.llm.pretokenizer import resolve_tokenizer_path
from tripline.llm.queries import stored_token_stream
from tripline.llm.simple8b import (
    IDS_PER_BLOCK,
    SELECTOR_COUNTS,
    ESCAPE,
    decode_blocks,
    encode_blocks,
)
from tripline.llm.token_file import TokenFileReader, TokenFileWriter
from tripline.llm.token_store import read_token_files, write_token_files

BOUNDARY_VALUES = [0, 1, ESCAPE - 1, ESCAPE, ESCAPE + 1, 2**32 - 1]
VALUES = st.sampled_from(BOUNDARY_VALUES) | st.integers(0, 32).flatmap(
    lambda n: st.integers(0, 2**n - 1)
)
RUNS = st.lists(st.tuples(VALUES, st.sampled_from([1, 2, 9, 300])), max_size=25)


def reference_simple8b_pack(values):
    """Pack ``values`` with greedy Simple-8b encoding, yielding one 64-bit word at a time."""
    while values:
        selector, count = next(
            (selector, count)
            for selector, count in enumerate(SELECTOR_COUNTS.tolist())
            if count <= len(values) and max(values[:count]) < 2 ** (60 // count)
        )
        yield selector << 60 | sum(
            v << n * (60 // count) for n, v in enumerate(values[:count])
        )
        values = values[count:]


@settings(deadline=None)
@given(RUNS)
def test_blocks_match_reference_encoder_and_round_trip(runs):
    ids = [value for value, run_length in runs for _ in range(run_length)]
    words, offsets = encode_blocks(np.array(ids, np.uint32))
    for block_idx, start in enumerate(range(0, len(ids), IDS_PER_BLOCK)):
        block = ids[start : start + IDS_PER_BLOCK]
        values = [min(v, ESCAPE) for v in block] + [
            v - ESCAPE for v in block if v >= ESCAPE
        ]
        assert words[offsets[block_idx] : offsets[block_idx + 1]].tolist() == list(
            reference_simple8b_pack(values)
        )
    assert decode_blocks(words, offsets, len(ids)).tolist() == ids


def test_reader_supports_range_reads_and_rejects_truncated_file():
    ids = np.random.default_rng(1).integers(0, 50_000, 5000)
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream)
    writer.add(pa.array([None, 3], pa.int64()), ids[:1500], np.array([500, 1000]))
    writer.add(pa.array([4]), ids[1500:], np.array([3500]))
    writer.finish()
    data = stream.getvalue()
    reader = TokenFileReader(pa.BufferReader(data))
    assert (reader.doc_ids.to_pylist(), list(reader.starts)) == (
        [None, 3, 4],
        [0, 500, 1500, 5000],
    )
    for start, stop in [(0, 5000), (1023, 1025), (1024, 2048), (4999, 5000), (7, 7)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError):
        TokenFileReader(pa.BufferReader(data[:-1]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, odd_docs, tmp_path, name):
    output_dir = str(tmp_path / "my tokens [1]")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    write_token_files(odd_docs, output_dir, resolve_tokenizer_path(name), end_id=2)
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        (doc_id, *tokenizer.encode(text or "").ids, 2)
        for doc_id, text in edge_case_rows()
    ]
    assert as_multiset((row.doc_id, *row.ids) for row in rows) == as_multiset(expected)
    non_null_ids = sorted(
        doc_id for doc_id, _ in edge_case_rows() if doc_id is not None
    )
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]


def test_skewed_doc_id_is_split_across_tasks_and_files(
    spark, tmp_path, word_level_file
):
    docs_df = documents(spark, [(1, generate_prose(1, 3000))] * 400).repartition(4)
    manifest = write_token_files(
        docs_df, str(tmp_path), word_level_file, 2, 1000
    ).collect()
    assert len({entry.file.split("-")[1] for entry in manifest}) > 1
    assert any(entry.file.endswith("000001.s8b") for entry in manifest)
    assert {entry.file for entry in manifest} == {
        path.name for path in tmp_path.glob("*.s8b*")
    }
    rows = read_token_files(spark, str(tmp_path)).drop("ids").collect()
    assert sorted(row.start for row in rows) == [
        n * rows[0].n_tokens for n in range(400)
    ]


def test_task_retry_after_write_does_not_duplicate_files(
    spark, tmp_path, word_level_file, monkeypatch
):
    original_write_range = token_store._write_range

    def fail_first_attempt(*args):
        yield from original_write_range(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_store, "_write_range", fail_first_attempt)
    manifest_df = write_token_files(
        make_documents_df(spark, ["a"] * 9), str(tmp_path), word_level_file, 2
    )
    assert as_multiset(manifest_df.select("file")) == as_multiset(
        (path.name,) for path in tmp_path.glob("*.s8b*")
    )
    stored_df = read_token_files(spark, str(tmp_path)).select("doc_id", "start")
    assert as_multiset(stored_df) == as_multiset(
        (doc_id, 2 * doc_id) for doc_id in range(9)
    )


def test_handles_empty_input_and_rejects_existing_output(
    spark, no_docs, tmp_path, word_level_file
):
    assert write_token_files(no_docs, str(tmp_path), word_level_file, 2).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, str(tmp_path), word_level_file, 2)


def test_sample_token_stream_matches_reference_tokenizer(spark, samples, library):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_column(samples / "sf0.001", "documents").items()
    ):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert as_multiset(
        stored_token_stream(spark, str(samples / "sf0.001"))
    ) == as_multiset(expected)
