"""Binary file format for token ids. All numbers are little-endian and all sections word-aligned.

========  ===============================================================================
words     Concatenated token ids of all documents, encoded as ``simple8b`` blocks
offsets   Word offset of each block, followed by the total word count (64 bits each)
index     Per document: id (64 bits), token count (32), 1 if the id is non-null (32)
footer    Word, block, document and token counts (64 bits each), followed by ``MAGIC``
========  ===============================================================================
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tripline.llm.simple8b import IDS_PER_BLOCK, decode_blocks, encode_blocks
from tripline.llm.tasks import lengths_to_offsets

MAGIC = b"SIMPLE8B"
FOOTER_FORMAT = "<4Q8s"
WORD_DTYPE = np.dtype("<u8")
OFFSET_DTYPE = np.dtype("<i8")
INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("n_ids", "<u4"), ("has_id", "<u4")])


class TokenFileWriter:
    """Streaming writer that flushes full blocks. Offsets and index are buffered until ``finish``."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.waiting = np.empty(0, np.uint32)
        self.offsets = [np.zeros(1, OFFSET_DTYPE)]
        self.index = [np.empty(0, INDEX_DTYPE)]
        self.n_words = self.n_ids = self.n_docs = 0

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        words, offsets = encode_blocks(token_ids)
        self.stream.write(words.astype(WORD_DTYPE).tobytes())
        self.offsets.append(offsets[1:] + self.n_words)
        self.n_words += len(words)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        entries = np.empty(len(doc_ids), INDEX_DTYPE)
        entries["doc_id"], entries["n_ids"] = doc_ids.fill_null(0).to_numpy(), lengths
        entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self.index.append(entries)
        self.n_docs += len(doc_ids)
        self.n_ids += len(token_ids)
        token_ids = np.concatenate([self.waiting, token_ids.astype(np.uint32)])
        flush_count = len(token_ids) - len(token_ids) % IDS_PER_BLOCK
        self._write_blocks(token_ids[:flush_count])
        self.waiting = token_ids[flush_count:]

    def finish(self) -> None:
        """Flush the last block, then write the offsets, index and footer."""
        self._write_blocks(self.waiting)
        offsets = np.concatenate(self.offsets).astype(OFFSET_DTYPE)
        counts = self.n_words, len(offsets) - 1, self.n_docs, self.n_ids
        self.stream.write(offsets.tobytes() + np.concatenate(self.index).tobytes())
        self.stream.write(struct.pack(FOOTER_FORMAT, *counts, MAGIC))


class TokenFileReader:
    """Random-access reader. Document i spans token positions ``starts[i]`` to ``starts[i + 1]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        footer_size = struct.calcsize(FOOTER_FORMAT)
        footer = file.read_at(footer_size, max(file.size() - footer_size, 0))
        if len(footer) < footer_size or not footer.endswith(MAGIC):
            raise ValueError("this is no complete token file")
        n_words, n_blocks, n_docs, self.n_ids, _ = struct.unpack(FOOTER_FORMAT, footer)
        self.offsets = self._array(OFFSET_DTYPE, n_words, n_blocks + 1)
        index = self._array(INDEX_DTYPE, n_words + n_blocks + 1, n_docs)
        self.doc_ids = pa.array(index["doc_id"].copy(), mask=index["has_id"] == 0)
        self.starts = lengths_to_offsets(index["n_ids"])

    def _array(self, dtype: np.dtype, word_offset: int, count: int) -> np.ndarray:
        data = self.file.read_at(
            count * dtype.itemsize, word_offset * WORD_DTYPE.itemsize
        )
        return np.frombuffer(data, dtype)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        start_block = start // IDS_PER_BLOCK
        stop_block = -(-stop // IDS_PER_BLOCK)
        offsets = self.offsets[start_block : stop_block + 1]
        base_offset = start_block * IDS_PER_BLOCK
        words = self._array(WORD_DTYPE, offsets[0], offsets[-1] - offsets[0])
        token_ids = decode_blocks(
            words,
            offsets - offsets[0],
            min(stop_block * IDS_PER_BLOCK, self.n_ids) - base_offset,
        )
        return token_ids[start - base_offset : stop - base_offset]
