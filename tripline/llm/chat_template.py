"""Chat template that delimits turns and escapes message text to prevent delimiter injection."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.llm.arrays import let, running_sum, substrings

BACKSLASH = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a turn as ``turn_start``, percent-encoded role, newline, text and ``turn_end``.

    The two delimiters and the ``reserved`` strings are *control strings*. In message text, they are
    escaped by inserting a backslash after the first character: ``</s>`` becomes ``<\/s>``, which in
    turn becomes ``<\\/s>``. This makes escaping reversible and leaves other backslashes unchanged.
    """

    turn_start: str = "<s>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        special_chars = {control[:1] for control in self.controls} | {BACKSLASH, "\n"}
        for control in self.controls:
            if not re.fullmatch(r"[^\w\s\\%+.*-].+", control) or special_chars & set(
                control[1:]
            ):
                raise ValueError(
                    f"{control!r} must start with a mark that occurs nowhere else"
                )
        if any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings."""
        return self.turn_start, self.turn_end, *self.reserved

    def _opener_before(self, backslash_pattern: str) -> str:
        alternatives = (
            f"{re.escape(c[0])}(?={backslash_pattern}{re.escape(c[1:])})"
            for c in self.controls
        )
        return f"({'|'.join(alternatives)})"

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return F.regexp_replace(text, self._opener_before(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text; the inverse of ``escape``."""
        return F.regexp_replace(text, self._opener_before(r"\\++") + r"\\", "$1")

    def render(self, turns: Column) -> Column:
        """Render an array of (``role``, ``text``) as a struct of ``formatted`` and ``loss_spans``.

        Spans cover the escaped text of ``trained_roles`` turns, as half-open code point ranges.
        """

        def prepare_turn(turn: Column) -> Column:
            body = self.escape(turn["text"])
            header = F.concat(
                F.lit(self.turn_start), F.url_encode(turn["role"]), F.lit("\n")
            )
            is_trained = turn["role"].isin(list(self.trained_roles))
            return F.struct(
                header.alias("head"), body.alias("body"), is_trained.alias("is_trained")
            )

        def get_loss_span(turn: Column, end_offset: Column) -> Column:
            end = end_offset - len(self.turn_end)
            bounds = F.struct(
                (end - F.length(turn["body"])).alias("start"), end.alias("end")
            )
            return F.when(turn["is_trained"], bounds)

        def assemble(prepared: Column) -> Column:
            texts = F.transform(
                prepared,
                lambda turn: F.concat(turn["head"], turn["body"], F.lit(self.turn_end)),
            )
            end_offsets = running_sum(F.transform(texts, lambda text: F.length(text)))
            spans = F.array_compact(F.zip_with(prepared, end_offsets, get_loss_span))
            return F.struct(
                F.concat_ws("", texts).alias("formatted"), spans.alias("loss_spans")
            )

        return let(F.transform(turns, prepare_turn), assemble)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns; the inverse of ``render``."""

        def parse_turn(segment: Column) -> Column:
            header = F.substring_index(segment, "\n", 1)
            role = F.url_decode(F.substr(header, F.lit(len(self.turn_start) + 1)))
            text = self.unescape(F.substr(segment, F.length(header) + 2))
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text of each loss span."""
        return F.transform(substrings(formatted, loss_spans), self.unescape)
