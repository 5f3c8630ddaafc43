"""Store a corpus as a single stream of token ids, in a folder of seekable files for training.

Documents are range-partitioned by ``doc_id`` in a single shuffle. Each task tokenizes its partition
and writes files in the ``token_file`` format. Files are written to a temporary path and renamed
when complete, and task retries are idempotent. The ``manifest`` Parquet table is written last and
records each file's start offset in the stream; a folder without it is incomplete.

Tasks use Arrow filesystems, which support shared mounts, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.documents import select_texts
from tripline.llm.pretokenizer import Pretokenizer, WordCache, read_tokenizer_json
from tripline.llm.tasks import (
    CHUNK_SIZE,
    split_ranges_by_size,
    to_list_array,
    cache_per_worker,
    pieces,
    shuffle_partition_count,
    to_utf8_bytes,
)
from tripline.llm.token_file import TokenFileReader, TokenFileWriter
from tripline.operators.running import with_preceding_sum
from tripline.session import materialize
from tripline.sources import files

BYTES_PER_TASK = 8 * 1024 * 1024
IDS_PER_FILE = 64 * 1024 * 1024
MANIFEST = "manifest"


class DocumentTokenizer:
    """Encodes documents with the tokenizers library, calling it only on word cache misses."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self.front = Pretokenizer(tokenizer_json)
        self.end_id = end_id
        self.tokenize = self.front.tokenizer.model.tokenize
        self.memo = WordCache(self.front, self._encode_piece, self._encode_word)

    def _encode_piece(self, piece: str) -> list[int]:
        return [token.id for token in self.tokenize(piece)]

    def _encode_word(self, word: str) -> list[int]:
        return self.front.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, appending ``end_id`` to each text."""
        token_ids, lengths = self.memo.encode(to_utf8_bytes(texts))
        return np.insert(token_ids, np.cumsum(lengths), self.end_id), lengths + 1


def _write_range(
    folder: str,
    tokenizer: Callable[[], DocumentTokenizer],
    ids_per_file: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize and write one partition, yielding a metadata row for each output file."""
    filesystem, path = files.resolve_arrow_path(folder)
    chunks = pieces(batches, "text")
    for file_index, first_chunk in enumerate(chunks):
        filename = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.s8b"
        temp_path = f"{path}/_{filename}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            writer = TokenFileWriter(stream)
            for chunk in chain([first_chunk], chunks):
                writer.add(chunk["doc_id"], *tokenizer().encode(chunk["text"]))
                if writer.n_ids >= ids_per_file:
                    break
            writer.finish()
        filesystem.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {"file": [filename], "n_docs": [writer.n_docs], "n_ids": [writer.n_ids]}
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    ids_per_file: int = IDS_PER_FILE,
) -> DataFrame:
    """Tokenize all documents, write them to a new folder in id order, and return the manifest.

    Every document ends with ``end_id``, so null or empty text yields only that token. Rows with a
    null id come first. Rows with duplicate ids are all written, ordered by a hash of their text.
    Files roll over shortly after ``ids_per_file`` tokens, but a document is never split across
    files, however long it is. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.any_entry(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.ensure_dir(spark, folder)
    tokenizer = cache_per_worker(
        spark, DocumentTokenizer, read_tokenizer_json(tokenizer_path), end_id
    )
    write_partition = partial(
        _write_range, files.qualify_path(spark, folder), tokenizer, ids_per_file
    )

    # Break ties by source partition so that identical rows can be split across range partitions.
    tiebreakers = {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    n_partitions = shuffle_partition_count(docs, BYTES_PER_TASK)
    partitioned_df = (
        select_texts(docs)
        .withColumns(tiebreakers)
        .repartitionByRange(n_partitions, "doc_id", *tiebreakers)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "content").drop(
        *tiebreakers
    )
    file_stats_df = materialize(
        sorted_df.mapInArrow(
            write_partition, "file string, n_docs bigint, n_ids bigint"
        )
    )
    partition_bucket = F.substring("file", 1, len("tokens-00000"))
    manifest_df = with_preceding_sum(
        file_stats_df, [], ["file"], {"start": F.col("n_ids")}, partition_bucket
    )
    manifest_df.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(files.escape_glob(f"{folder}/{MANIFEST}"))


def _iter_document_batches(
    reader: TokenFileReader, base_offset: int, raw: bool
) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(reader.starts)
    for start_doc, stop_doc in split_ranges_by_size(lengths, CHUNK_SIZE // 4):
        starts = reader.starts[start_doc : stop_doc + 1]
        token_ids = reader.ids(starts[0], starts[-1])
        if raw:
            tokens_by_doc = np.split(
                token_ids.astype("<u4", copy=False), starts[1:-1] - starts[0]
            )
            ids_array = pa.array(
                [tokens.tobytes() for tokens in tokens_by_doc], pa.binary()
            )
        else:
            ids_array = to_list_array(
                token_ids.view(np.int32), lengths[start_doc:stop_doc]
            )
        columns = [
            reader.doc_ids[start_doc:stop_doc],
            starts[:-1] + base_offset,
            lengths[start_doc:stop_doc],
            ids_array,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _read_files(
    folder: str, raw: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = files.resolve_arrow_path(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
            yield from _iter_document_batches(
                TokenFileReader(file), entry["start"], raw
            )


def read_token_files(spark: SparkSession, folder: str, raw: bool = False) -> DataFrame:
    """Read each stored document's ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``n_tokens`` and ``ids`` include the end token. ``ids`` is an array, or a binary of
    little-endian unsigned 32-bit integers if ``raw`` is set.
    """
    manifest_df = spark.read.parquet(files.escape_glob(f"{folder}/{MANIFEST}"))
    n_partitions = max(
        min(manifest_df.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )
    return manifest_df.repartition(n_partitions).mapInArrow(
        partial(_read_files, files.qualify_path(spark, folder), raw),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if raw else 'array<int>'}",
    )
