"""Tokenizer stages that run before BPE merges: added tokens, normalization and pre-tokenization."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import regex
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 1_300_000
MAX_CACHED_WORD_LENGTH = 64

# Split pattern for word-level vocabularies. No match contains or looks across whitespace.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_LEVEL_STEPS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)

# Printable Latin characters: already in NFC, with the same categories in every Unicode version.
LATIN_WORD_PATTERN = r"[\x21-\x7e\xa1-\u024f]+"


def _bytes_to_unicode() -> dict[int, str]:
    """Build the byte-level alphabet: printable bytes map to themselves, the rest to U+0100 and up."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        byte: chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    }


BYTE_TO_UNICODE = _bytes_to_unicode()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON. It is shipped with the job, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def iter_preprocessing_steps(definition: dict) -> Iterator[dict]:
    """Yield the normalizers and pre-tokenizers of a parsed tokenizer file, in order."""
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(stage):
            yield from step.get(sequence_key, [step])


class Pretokenizer:
    """Splits text into independently encodable *words*, and words into *pieces* for BPE merging.

    A word-level tokenizer discards whitespace, so its words are whitespace-delimited. For any other
    tokenizer, the whole text is one word.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.definition = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.definition["added_tokens"]
        self.added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        self.added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.has_plain_added_tokens = all(map(self._is_plain, added_tokens))
        self.is_word_level = (
            self.has_plain_added_tokens and self._has_word_level_steps()
        )
        self._is_latin = re.compile(LATIN_WORD_PATTERN).fullmatch
        self._split = regex.compile(WORD_SPLIT_PATTERN).findall

    def _is_plain(self, token: dict) -> bool:
        """Return whether an added token can be found by a literal match within a single word."""
        normalized = token["normalized"] and self.definition["normalizer"]
        context_sensitive = token["single_word"] or token["lstrip"] or token["rstrip"]
        return not (
            normalized or context_sensitive or re.search(r"\s", token["content"])
        )

    def _has_word_level_steps(self) -> bool:
        steps = list(iter_preprocessing_steps(self.definition))
        return len(steps) == len(WORD_LEVEL_STEPS) and all(
            step | expected == step for step, expected in zip(steps, WORD_LEVEL_STEPS)
        )

    def words(self, text: bytes) -> list[bytes]:
        """Split a text into words."""
        return text.split() if self.is_word_level else [text]

    def latin_parts(self, word: str) -> list[str] | None:
        """Split a plain Latin word into single-piece words with the same encoding, else ``None``."""
        if not self.is_word_level or not self._is_latin(word):
            return None
        lowered = word.lower()
        if self.added.search(f"{word} {lowered}"):
            return None
        return [lowered] if lowered.isalpha() else self._split(lowered)

    def pieces(self, text: str) -> list[str]:
        """Normalize and split text without added tokens into pieces in the vocabulary's alphabet."""
        if normalizer := self.tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [
            piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


class WordCache(dict):
    """Bounded cache from words to their token ids, packed as 32-bit integers.

    ``encode_piece`` applies BPE merges to one piece in the vocabulary's alphabet, and
    ``encode_word`` encodes an arbitrary word. Neither is called for a word that differs from cached
    words only in case or punctuation. When the cache is full, the newer half is evicted, since
    frequent words tend to be seen first.
    """

    def __init__(
        self,
        pretokenizer: Pretokenizer,
        encode_piece: Callable[[str], Iterable[int]],
        encode_word: Callable[[str], Iterable[int]],
        capacity: int = MAX_CACHED_WORDS,
    ) -> None:
        super().__init__()
        self.front, self.capacity = pretokenizer, capacity
        self.encode_piece = encode_piece
        self.encode_word = encode_word

    def _packed(self, word: bytes) -> bytes:
        text = word.decode()
        parts = self.front.latin_parts(text)
        if parts is None:
            return array("i", self.encode_word(text)).tobytes()
        if parts != [text]:
            return b"".join([self[part.encode()] for part in parts])
        piece = (
            text
            if text.isascii()
            else word.decode("latin-1").translate(BYTE_TO_UNICODE)
        )
        return array("i", self.encode_piece(piece)).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        packed = self._packed(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= self.capacity:
                while len(self) > self.capacity // 2:
                    self.popitem()
            self[word] = packed
        return packed

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        packed = [
            b"".join(map(self.__getitem__, self.front.words(text))) for text in texts
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return ids, np.fromiter(map(len, packed), np.int64, len(packed)) // ids.itemsize
