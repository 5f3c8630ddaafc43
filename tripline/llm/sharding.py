"""Sharding by weighted rendezvous hashing over regions, racks and shards (after Weil et al., 2006).

At each level of the tree, every child draws an exponential arrival time from a hash of the key and
its own name, using its weight as the rate, and the earliest child is selected. Draws are
independent of siblings, so a weight change only moves rows into or out of the reweighted subtrees.

A shard can be reserved in the tree without being in service. A draw that selects such a shard is
rejected, and its region retries with a later arrival time. Activating a reserved shard or adding a
region therefore only moves rows into the new shards.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.arrays import let
from tripline.llm.documents import select_texts
from tripline.operators.running import with_row_number
from tripline.session import materialize

# A region retries until the probability that a further draw would be selected is below this value.
EPSILON = 1e-18

_NODE_FIELDS = "name string, weight double"
_SHARDS_TYPE = f"array<struct<{_NODE_FIELDS}, shard int>>"
_RACKS_TYPE = f"array<struct<{_NODE_FIELDS}, children {_SHARDS_TYPE}>>"
_REGIONS_TYPE = (
    f"array<struct<{_NODE_FIELDS}, children {_RACKS_TYPE}, is_full boolean, draws int>>"
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Active shards receive keys in proportion to their weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


def even_layout(
    count: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, numbered from 0 and filling racks in order.

    The last region is padded with inactive shards, so for any count, adding a shard only moves
    rows into that shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            n,
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            in_service=n < count,
        )
        for n in range(math.ceil(count / shards_per_region) * shards_per_region)
    ]


def _total_weight(shards: Sequence[Shard]) -> float:
    return sum(shard.weight for shard in shards)


def _build_rack_node(shards: Sequence[Shard]) -> dict:
    name = f"{shards[0].region}/{shards[0].rack}"
    leaves = [
        {
            "name": f"{name}/{shard.number}",
            "weight": shard.weight,
            "shard": shard.number if shard.in_service else None,
        }
        for shard in shards
    ]
    return {"name": name, "weight": _total_weight(shards), "children": leaves}


def _build_region_node(shards: Sequence[Shard], active_weight: float) -> dict:
    inactive_weight = _total_weight([shard for shard in shards if not shard.in_service])
    return {
        "name": shards[0].region,
        "weight": _total_weight(shards),
        "children": [
            _build_rack_node(list(rack))
            for _, rack in groupby(shards, attrgetter("rack"))
        ],
        "is_full": not inactive_weight,
        "draws": (
            math.ceil(
                math.log(EPSILON, inactive_weight / (inactive_weight + active_weight))
            )
            if inactive_weight
            else 1
        ),
    }


def _arrival_time(key: Column, node: Column, draw: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(key, node["name"], draw), 11) + 1
    ) / 2.0**53
    return -F.log(uniform) / node["weight"]


def _select_shard_in_region(key: Column, region: Column, draw: Column) -> Column:
    """Return the shard that a draw selects within a region, or null if that shard is inactive."""

    def select_earliest(children: Column) -> Column:
        arrivals = F.transform(
            children,
            lambda node, i: F.struct(_arrival_time(key, node, draw), i.alias("i")),
        )
        return children[F.array_min(arrivals)["i"]]

    return let(select_earliest(region["children"])["children"], select_earliest)[
        "shard"
    ]


def _first_active_draw(key: Column, region: Column, region_index: Column) -> Column:
    """Return the arrival time and number of a region's first draw that selects an active shard."""

    def make_state(time: Column, draw: Column) -> Column:
        return F.struct(
            time.alias("time"), draw.alias("draw"), region_index.alias("region")
        )

    def try_draw(acc: Column, draw: Column) -> Column:
        is_active = (
            region["is_full"] | _select_shard_in_region(key, region, draw).isNotNull()
        )
        next_state = make_state(
            acc["time"] + _arrival_time(key, region, draw), F.when(is_active, draw)
        )
        return F.when(acc["draw"].isNull(), next_state).otherwise(acc)

    initial_state = make_state(F.lit(0.0), F.lit(None).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), region["draws"]), initial_state, try_draw)


def assign_shard(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. The result depends only on the key and the layout."""
    active_shards = [shard for shard in layout if shard.in_service]
    if not active_shards or min(shard.weight for shard in layout) <= 0:
        raise ValueError("a layout needs a shard in service, and positive weights")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    sorted_shards = sorted(layout, key=attrgetter("region", "rack", "number"))
    by_region = groupby(sorted_shards, attrgetter("region"))
    tree = [
        _build_region_node(list(shards), _total_weight(active_shards))
        for _, shards in by_region
    ]
    regions = F.from_json(F.lit(json.dumps(tree)), _REGIONS_TYPE)

    arrivals = F.transform(
        regions, lambda region, i: _first_active_draw(key, region, i)
    )
    earliest = F.array_min(
        F.filter(arrivals, lambda arrival: arrival["draw"].isNotNull())
    )
    shard = let(
        earliest,
        lambda arrival: _select_shard_in_region(
            key, regions[arrival["region"]], arrival["draw"]
        ),
    )
    return F.coalesce(shard, F.lit(min(shard.number for shard in active_shards)))


def document_shard(layout: Sequence[Shard]) -> Column:
    """Return a document's shard, keyed on ``doc_id`` only. All null ids map to the same shard."""
    return assign_shard(F.col("doc_id").cast("bigint"), layout)


def plan_shards(docs: DataFrame, layout: Sequence[Shard]) -> DataFrame:
    """Return each document's ``shard``, ``slot`` within that shard, ``size`` and ``text_crc32``.

    The size is the text's UTF-8 byte length plus one for a separator, so null or empty text has
    size 1 and checksum 0. Slots are consecutive from 0, ordered by id with nulls first; duplicate
    rows each get their own. Only these numeric columns are shuffled, and row numbering does not
    force a whole shard through a single task.
    """
    sharded_df = select_texts(docs).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 1).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        document_shard(layout).alias("shard"),
    )
    # Row numbering reads its input twice, so materialize it to avoid rescanning the texts.
    order_cols = ["doc_id", "size", "text_crc32"]
    numbered_df = with_row_number(
        materialize(sharded_df), ["shard"], order_cols, "slot"
    )
    return numbered_df.withColumn("slot", F.col("slot") - 1)


def moved_documents(
    docs: DataFrame, old_layout: Sequence[Shard], new_layout: Sequence[Shard]
) -> DataFrame:
    """Return the ids that change shard between layouts, with ``from_shard`` and ``to_shard``."""
    shard_cols = document_shard(old_layout).alias("from_shard"), document_shard(
        new_layout
    ).alias("to_shard")
    return docs.select("doc_id", *shard_cols).filter("from_shard != to_shard")


def write_shards(docs: DataFrame, layout: Sequence[Shard], folder: str) -> str:
    """Write the rows unchanged to a new folder as Parquet, partitioned by shard.

    Spark splits large shards across tasks. Returns the name of the partition column: ``shard``,
    with underscores appended as needed to avoid colliding with an input column.
    """
    partition_col = "shard"
    while partition_col in map(str.lower, docs.columns):
        partition_col += "_"
    sharded_df = docs.withColumn(partition_col, document_shard(layout))
    sharded_df.hint("rebalance", partition_col).write.partitionBy(
        partition_col
    ).parquet(folder)
    return partition_col
