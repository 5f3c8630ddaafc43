"""Benchmark decontamination: find documents that contain a benchmark item, even with small edits.

The benchmark, a DataFrame of ``item_id`` and ``text``, is split into blocks of about
``block_chars`` characters, and each block is broadcast for one ``qgram_search`` pass over the
corpus. With a single block no documents are shuffled, so duplicates and common phrases cannot cause
data skew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripline.llm.documents import wrap_rows, select_texts, unwrap_rows, sanitize_text
from tripline.llm.qgram_search import Match, MatchRule, PassageIndex
from tripline.llm.tasks import cache_per_worker, pieces
from tripline.operators.joins import join_null_safe
from tripline.operators.shaping import union_all
from tripline.session import materialize

BLOCK_CHARS = 1_000_000

LEAK_FIELDS = ("item_id", "start", "end", "edits", "passages_found", "passages")
LEAKS_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in LEAK_FIELDS]))


class _BlockSearcher:
    """Searches texts against one benchmark block and aggregates the matches by text and item."""

    def __init__(
        self, rule: MatchRule, ids: Sequence[int | None], texts: Sequence[str]
    ) -> None:
        self.ids = ids
        self.index = PassageIndex(rule, texts)
        self.passage_counts = np.bincount(self.index.items).tolist()

    def _leak(self, item_idx: int, matches: Sequence[Match]) -> tuple:
        _, passages, starts, ends, edits = zip(*matches)
        passages_found = len(set(passages))
        return (
            self.ids[item_idx],
            min(starts),
            max(ends),
            min(edits),
            passages_found,
            self.passage_counts[item_idx],
        )

    def leaks(self, texts: pa.Array) -> Iterator[list[tuple]]:
        """Yield a list for each text, with one ``LEAK_FIELDS`` tuple per matched benchmark item."""
        for batch in pieces([pa.record_batch({"text": texts})], "text"):
            matches_by_text = [defaultdict(list) for _ in range(len(batch))]
            for match in self.index.search(batch["text"].to_pylist()):
                matches_by_text[match.text][self.index.items[match.passage]].append(
                    match
                )
            for matches_by_item in matches_by_text:
                yield [
                    self._leak(item_idx, matches)
                    for item_idx, matches in matches_by_item.items()
                ]


def _split_into_blocks(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = (
        items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) // block_chars + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return [items.where(block_id == i) for i in range(num_blocks)]


def _make_search_udf(block: DataFrame, rule: MatchRule) -> Callable[[str], Column]:
    items = block.collect()
    ids = [item.item_id for item in items]
    texts = [item.text for item in items]
    get_searcher = cache_per_worker(
        block.sparkSession, partial(_BlockSearcher, rule), ids, texts
    )

    def find_leaks(text: pa.Array) -> pa.Array:
        return pa.array(list(get_searcher().leaks(text)), LEAKS_ARROW_TYPE)

    return F.arrow_udf(find_leaks, from_arrow_type(LEAKS_ARROW_TYPE))


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    """Add ``leaks``. Results for all but the last block are materialized, keyed by text hash."""
    *earlier_blocks, last_block = _split_into_blocks(benchmark, block_chars)
    if not earlier_blocks:
        return docs.withColumn("leaks", _make_search_udf(last_block, rule)("text"))
    docs = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    block_leaks = [
        materialize(
            docs.select(
                "digest", F.explode(_make_search_udf(block, rule)("text")).alias("leak")
            )
        )
        for block in earlier_blocks
    ]
    earlier_leaks = union_all(block_leaks)
    leaks_by_digest = materialize(
        earlier_leaks.groupBy("digest").agg(F.collect_set("leak").alias("stored"))
    )
    leaks = F.concat(
        F.coalesce("stored", F.array()), _make_search_udf(last_block, rule)("text")
    )
    return join_null_safe(docs, leaks_by_digest, ["digest"], "left").withColumn(
        "leaks", leaks
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each document's ``contaminated`` flag and its ``leaks``, sorted by item id.

    A leak contains the ``item_id``, the ``start`` of the first match and ``end`` of the last in
    code points, the edit distance of the closest match (``edits``), and how many of the item's
    ``passages`` matched (``passages_found``).

    Null and empty texts never match, on either side. Duplicate items count once, items with the
    same text but different ids count separately, and an item with a null id is reported as such.
    """
    scanned = _with_leaks(select_texts(docs), benchmark, rule, block_chars)
    return scanned.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.sort_array("leaks").alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    scanned = _with_leaks(wrap_rows(docs), benchmark, rule, block_chars)
    return unwrap_rows(scanned.where(F.size("leaks") == 0))
