"""Streaming byte-pair encoding (BPE) with a transducer, and decoding with a state machine.

Unread input can only affect earlier tokens through a chain of merges of increasing rank, so the
merge list bounds how far back a change can propagate (Berglund and van der Merwe, 2023). The
encoder computes this bound (the *lookahead*), keeps a fixed-size window, and emits a token once it
is at least that far from the end of the window.

The tokenizer file must contain a byte-level BPE model. Its normalizer and pre-tokenizer are applied
as configured; merging and decoding are implemented here. Rows are independent, so no shuffle is
needed.
"""

from __future__ import annotations

import codecs
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.documents import select_texts
from tripline.llm.pretokenizer import (
    BYTE_TO_UNICODE,
    Pretokenizer,
    WordCache,
    read_tokenizer_json,
    iter_preprocessing_steps,
)
from tripline.llm.tasks import (
    to_list_array,
    map_column,
    cache_per_worker,
    to_utf8_bytes,
)

ID_BATCH_SIZE = 4096


class MergeTransducer:
    """Tokenizes a symbol stream using (left, right, result) merges given in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self.ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self.results = [result for _, _, result in merges]
        self.widths = self._widths(merges)
        self.lookahead = self._lookahead(merges)
        self.window_size = 2 * self.lookahead + max(self.widths.values(), default=1)

    def _widths(self, merges: Sequence[tuple[int, int, int]]) -> dict[int, int]:
        """Return the number of symbols in each merged token."""
        widths, pending = {}, set(self.results)
        for left, right, result in merges:
            if left in pending or right in pending or result not in pending:
                raise ValueError(
                    "each token must be made by one merge, before any merge uses it"
                )
            widths[result] = widths.get(left, 1) + widths.get(right, 1)
            pending.remove(result)
        return widths

    def _lookahead(self, merges: Sequence[tuple[int, int, int]]) -> int:
        """Return the maximum number of trailing symbols that further input could retokenize.

        The unstable suffix grows backwards from the end of the input. A merge whose right token is
        at the suffix boundary extends it by the left token, which leaves either the left token or
        the merge result at the new boundary.
        """
        reach = defaultdict(int)
        for left, right, result in merges:
            reach[left] = reach[result] = max(
                reach[left], reach[right] + self.widths.get(left, 1)
            )
        return max(reach.values(), default=0)

    def merge(self, symbols: Sequence[int]) -> list[int]:
        """Tokenize a window by repeatedly applying the highest-priority merge, leftmost first."""
        tokens = list(symbols)
        get_rank = self.ranks.get
        no_merge = len(self.results)
        ranks = [*map(get_rank, pairwise(tokens), repeat(no_merge)), no_merge]
        while (best_rank := min(ranks)) < no_merge:
            pos = ranks.index(best_rank)
            del tokens[pos], ranks[pos]
            tokens[pos] = merged = self.results[best_rank]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged), no_merge)
            if pos + 1 < len(tokens):
                ranks[pos] = get_rank((merged, tokens[pos + 1]), no_merge)
        return tokens

    def transduce(self, symbols: Iterator[int]) -> Iterator[int]:
        """Tokenize a stream of any length, buffering at most ``window_size`` symbols."""
        window = list(islice(symbols, self.window_size))
        while len(window) == self.window_size:
            consumed = 0
            for token in self.merge(window):
                width = self.widths.get(token, 1)
                if consumed + width > self.window_size - self.lookahead:
                    break
                consumed += width
                yield token
            window = [*window[consumed:], *islice(symbols, consumed)]
        yield from self.merge(window)


class Encoder:
    """Encodes texts as token ids, given the JSON contents of a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        self.front = Pretokenizer(tokenizer_json)
        self._require_support()
        model = self.front.definition["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = ((left, right, left + right) for left, right in pairs)
        self.transducer = MergeTransducer(
            [itemgetter(*merge)(vocabulary) for merge in merges]
        )
        self.inner = {char: vocabulary[char] for char in BYTE_TO_UNICODE.values()}
        self.final = {
            char: vocabulary[char + suffix] for char in BYTE_TO_UNICODE.values()
        }
        self.memo = WordCache(self.front, self._encode_piece, self._encode_word)

    def _require_support(self) -> None:
        model = self.front.definition["model"]
        steps = iter_preprocessing_steps(self.front.definition)
        if model["type"] != "BPE" or all(step["type"] != "ByteLevel" for step in steps):
            raise ValueError("the tokenizer is no byte-level BPE")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            if model.get(option):
                raise ValueError(f"the option {option} is not supported")
        if not self.front.has_plain_added_tokens:
            raise ValueError(
                "added tokens must match by their spelling alone, without spaces"
            )

    def _encode_piece(self, piece: str) -> Iterator[int]:
        inner_ids = map(self.inner.__getitem__, islice(piece, len(piece) - 1))
        return self.transducer.transduce(chain(inner_ids, (self.final[piece[-1]],)))

    def _encode_word(self, word: str) -> Iterator[int]:
        for part in filter(None, self.front.added.split(word)):
            if part in self.front.added_ids:
                yield self.front.added_ids[part]
            else:
                yield from chain.from_iterable(
                    map(self._encode_piece, self.front.pieces(part))
                )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return to_list_array(*self.memo.encode(to_utf8_bytes(texts)))


class Decoder:
    """Decodes token ids to text, given the JSON contents of a tokenizer file.

    With a byte-level decoder, each token is decoded to its bytes. If the file defines no decoder,
    the raw vocabulary strings are joined with spaces, unless ``readable`` is set, in which case
    tokens are decoded to bytes and each end-of-word suffix becomes a space.
    """

    def __init__(self, tokenizer_json: str, readable: bool = False) -> None:
        config = json.loads(tokenizer_json)
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder_type} is not supported")
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        word_suffix = config["model"].get("end_of_word_suffix") if readable else None
        unicode_to_byte = {char: byte for byte, char in BYTE_TO_UNICODE.items()}
        self.separator = b"" if decoder_type or readable else b" "

        # Reserve an extra final entry as the fallback for out-of-range ids.
        self.table = np.full(max(id_to_token) + 2, b"", object)
        for token_id, token in id_to_token.items():
            if word_suffix and token.endswith(word_suffix):
                token = token.removesuffix(word_suffix) + BYTE_TO_UNICODE[ord(" ")]
            if self.separator or not unicode_to_byte.keys() >= set(token):
                self.table[token_id] = self.separator + token.encode()
            else:
                self.table[token_id] = bytes(map(unicode_to_byte.get, token))

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode chunks of ids incrementally, emitting each character as soon as it is complete.

        The only state is whether output has started and up to three bytes of an incomplete UTF-8
        sequence. Unknown ids are skipped, and invalid bytes are replaced with U+FFFD.
        """
        pending = b""
        has_started = False
        unknown_id = len(self.table) - 1
        for ids in chunks:
            data = b"".join(self.table[np.clip(ids, -1, unknown_id)].tolist())
            if data and not has_started:
                data = data.removeprefix(self.separator)
                has_started = True
            pending += data
            text, consumed = codecs.utf_8_decode(pending, "replace", False)
            pending = pending[consumed:]
            yield text
        yield pending.decode(errors="replace")

    def _text(self, ids: np.ndarray) -> str:
        starts = range(0, len(ids), ID_BATCH_SIZE)
        return "".join(
            self.stream(ids[start : start + ID_BATCH_SIZE] for start in starts)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.values.to_numpy()
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [self._text(ids[start:end]).encode() for start, end in bounds], pa.string()
        )


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each document as token ``ids``, without truncation, padding or BOS/EOS insertion.

    Added tokens that appear literally in a text map to their ids. Null or empty texts yield no ids.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, read_tokenizer_json(tokenizer_path)
    )
    return map_column(
        select_texts(docs),
        "text",
        lambda texts: [get_encoder().encode(texts)],
        "ids array<int>",
    )


def decode_ids(
    encoded: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` to ``text``, keeping added tokens; see ``Decoder``.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, Decoder, read_tokenizer_json(tokenizer_path), readable
    )
    ids = F.coalesce(F.array_compact(F.col("ids").try_cast("array<int>")), F.array())
    ids_df = encoded.select("doc_id", ids.alias("ids"))
    return map_column(
        ids_df, "ids", lambda batch: [get_decoder().decode(batch)], "text string"
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Compute ``ids`` (see ``encode_texts``) and ``decoded`` (see ``decode_ids``) in one pass."""
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    get_encoder = cache_per_worker(docs.sparkSession, Encoder, tokenizer_json)
    get_decoder = cache_per_worker(docs.sparkSession, Decoder, tokenizer_json, readable)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = get_encoder().encode(texts)
        return [ids, get_decoder().decode(ids)]

    return map_column(
        select_texts(docs), "text", round_trip, "ids array<int>, decoded string"
    )
