"""Near-duplicate detection with SimHash, using a grid of per-segment bit counts as the join key.

Each fingerprint is split into segments, whose popcounts form the coordinates of a grid point.
Flipping a bit moves the point by one step, so the Manhattan distance between two points is at most
the Hamming distance between their fingerprints. Each point is replicated to all cells within half
the maximum distance. Two points share a cell if and only if they are in range, and only those
candidate pairs have their Hamming distance checked.

Fingerprints are deduplicated before the join, so any number of exact copies costs a single point.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.components import connected_components
from tripline.llm.documents import wrap_rows, select_texts, unwrap_rows
from tripline.llm.tasks import map_column, shuffle_partition_count, to_utf8_bytes
from tripline.operators.joins import join_null_safe
from tripline.operators.ranking import deduplicate
from tripline.session import materialize

FINGERPRINT_BITS = 64
SEED = 42
VOTE_BATCH_SIZE = 32_768
POINT_BYTES_PER_TASK = 1024 * 1024


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: words per shingle and the maximum Hamming distance for a match.

    ``segment_bits`` affects performance only, never the result. At the default distance, two-bit
    segments replicate a point to about 49 cells, where it collides with one in 40 billion unrelated
    fingerprints. Wider segments need fewer cells but compare more pairs, which suits larger
    distances.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 2

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingles need a word, and the distance cannot be negative"
            )
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("a segment has 2, 4, 8 or 16 bits")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash by bitwise majority vote over the XXH64 hashes of its shingles.

    A bit is set if more than half of the shingles, counting repeats, have it set. Words are split
    on ASCII whitespace, and only A to Z are lowercased. A text with too few words is treated as one
    shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes())


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[pa.Array]:
    fingerprints = np.array(
        [fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)], np.uint64
    )
    return [pa.array(fingerprints.view(np.int64))]


def _extract_segment(packed: Column, shift: Column, width: int) -> Column:
    return F.call_function("shiftrightunsigned", packed, shift).bitwiseAND(2**width - 1)


def grid_point(bits: Column, width: int) -> Column:
    """Return a fingerprint's grid point as a long, with each segment replaced by its popcount."""
    popcounts = (
        F.shiftleft(
            F.bit_count(_extract_segment(bits, F.lit(shift), width)).cast("bigint"),
            shift,
        )
        for shift in range(0, FINGERPRINT_BITS, width)
    )
    return reduce(lambda acc, popcount: acc.bitwiseOR(popcount), popcounts)


def _expand_to_adjacent_cells(cells_df: DataFrame, width: int) -> DataFrame:
    """Emit each fingerprint for its current cell and every adjacent cell."""
    moves = [
        (0, 0),
        *(
            (shift, step)
            for shift in range(0, FINGERPRINT_BITS, width)
            for step in (-1, 1)
        ),
    ]
    move_structs = [
        F.struct(F.lit(shift).alias("shift"), F.lit(step).alias("step"))
        for shift, step in moves
    ]
    popcount = _extract_segment(F.col("cell"), F.col("shift"), width)
    new_popcount = popcount + F.col("step")
    xor_mask = F.call_function(
        "shiftleft", popcount.bitwiseXOR(new_popcount), F.col("shift")
    )
    return (
        cells_df.select("*", F.inline(F.array(*move_structs)))
        .filter(new_popcount.between(0, width))
        .select("fingerprint", F.col("cell").bitwiseXOR(xor_mask).alias("cell"))
    )


def _expand_to_radius(points_df: DataFrame, radius: int, width: int) -> DataFrame:
    for step in range(radius):
        points_df = _expand_to_adjacent_cells(points_df, width)
        if step:
            points_df = points_df.distinct()
    return points_df


def find_near_fingerprint_pairs(
    fingerprints_df: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return the ``fingerprint`` pairs ``low`` < ``high`` within the maximum Hamming distance.

    A pair appears once for each cell the two fingerprints share.
    """
    width = settings.segment_bits
    max_distance = settings.max_distance
    distinct_df = fingerprints_df.select("fingerprint").distinct()
    points_df = distinct_df.withColumn("cell", grid_point(F.col("fingerprint"), width))
    points_df = points_df.repartition(
        shuffle_partition_count(fingerprints_df, POINT_BYTES_PER_TASK), "cell"
    )
    low_df = _expand_to_radius(points_df, max_distance // 2, width).withColumnRenamed(
        "fingerprint", "low"
    )
    high_df = _expand_to_radius(
        points_df, max_distance - max_distance // 2, width
    ).withColumnRenamed("fingerprint", "high")
    distance = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    pairs_df = low_df.join(high_df.hint("merge"), "cell")
    return pairs_df.filter(
        (F.col("low") < F.col("high")) & (distance <= max_distance)
    ).select("low", "high")


def _assign_duplicate_groups(texts: DataFrame, settings: SimHash) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and ``root``, the key of the row's duplicate group."""
    fingerprint_fn = partial(_compute_fingerprints, settings.shingle_words)
    fingerprints_df = materialize(
        map_column(texts, "text", fingerprint_fn, "fingerprint bigint")
    )
    roots_df = connected_components(
        find_near_fingerprint_pairs(fingerprints_df, settings)
    )
    joined_df = join_null_safe(
        fingerprints_df, roots_df.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each document's ``fingerprint``, ``component_id`` and ``component_size``.

    A group is a connected component of matching fingerprints, identified by its smallest id. Texts
    with no words, including nulls, have fingerprint zero and match like any other. Duplicate rows
    each count toward ``component_size``. A row with a null id belongs to its group but is ignored
    when choosing ``component_id``.
    """
    members_df = _assign_duplicate_groups(select_texts(docs), settings)
    groups_df = members_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return join_null_safe(members_df, groups_df, ["root"]).drop("root")


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest id, nulls last.

    Ties on the id are broken by a content hash.
    """
    content_hash = F.xxhash64("text").alias("content")
    row_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", content_hash)
    keyed_df = wrap_rows(docs).withColumn("identity", row_key)
    members_df = _assign_duplicate_groups(keyed_df.select("identity", "text"), settings)
    key_counts_df = members_df.groupBy("root", "identity").count()
    first_member = F.min(F.struct("identity", "count")).alias("first")
    representatives_df = materialize(
        key_counts_df.groupBy("root").agg(first_member).select("first.*")
    )

    def filter_by_keys(keys_df: DataFrame) -> DataFrame:
        return keyed_df.select("identity", "row").join(keys_df, "identity", "left_semi")

    # Only representatives that occur more than once in the input need a second shuffle.
    duplicates_df = filter_by_keys(representatives_df.filter("count > 1")).select(
        "identity.*", "row"
    )
    deduplicated_df = deduplicate(
        duplicates_df, ["content", "doc_id"], [F.xxhash64(F.col("row").cast("string"))]
    )
    return unwrap_rows(filter_by_keys(representatives_df.filter("count = 1"))).union(
        unwrap_rows(deduplicated_df)
    )
