"""Chat formatting from an event log: rebuild the final messages, then render them.

An event has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The
first three are the message key and determine its position; ``seq`` orders a message's events.

==============  ====================================================
``message``     creates the message with its initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the response so far and restarts it
``delete``      removes the message, unless it is recreated later
==============  ====================================================

The log is shuffled once, by conversation. A conversation whose events exceed ``part_chars``
characters is first split into *parts* at message boundaries, so that no single task or row has to
hold all of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripline.llm.chat_template import ChatTemplate
from tripline.llm.documents import sanitize_text
from tripline.llm.tasks import pieces
from tripline.operators.joins import broadcast_if_small, join_null_safe
from tripline.operators.running import with_preceding_sum
from tripline.session import materialize

MESSAGE_KEY = ("conv_id", "turn", "message_id")

# Events with the same ``seq`` are applied in this order.
EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")

PART_CHARS = 1_000_000

# Overhead added to each event's text length, so empty messages still count toward the part size.
CHARS_PER_EVENT = 32

OPENING_CHARS = 16
DIGEST_BATCH_SIZE = 4096

DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def turns_as_events(turns: DataFrame, row_id_col: str | None = None) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log.

    Every row becomes a message, including duplicates. Ties on ``turn`` are broken by role, then
    text prefix, then text hash. ``row_id_col`` names a column that distinguishes duplicate rows;
    without it, numbering the duplicates requires a shuffle.
    """
    content_cols = [
        "conv_id",
        "turn",
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    ]
    if row_id_col:
        numbered = turns.select(*content_cols, F.col(row_id_col).alias("copy"))
    else:
        row_counts = turns.groupBy(*content_cols).count()
        numbered = row_counts.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "count"))
        )
    text_prefix = F.substring("text", 1, OPENING_CHARS).alias("opening")
    return numbered.select(
        "conv_id",
        "turn",
        F.struct(
            "role", text_prefix, F.xxhash64("text").alias("content"), "copy"
        ).alias("message_id"),
        F.lit(0).alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )


def _assign_parts(events: DataFrame, part_chars: int) -> DataFrame:
    """Add ``part``: increasing from 1 in conversations over ``part_chars``, and 0 otherwise."""
    total_chars = F.sum(F.length("text") + CHARS_PER_EVENT).alias("chars")
    long_convs = (
        events.groupBy("conv_id").agg(total_chars).where(F.col("chars") > part_chars)
    )
    long_convs = broadcast_if_small(materialize(long_convs.select("conv_id")))
    message_sizes = (
        join_null_safe(events, long_convs, ["conv_id"], "left_semi")
        .groupBy(*MESSAGE_KEY)
        .agg(total_chars)
    )
    order_by = [F.asc_nulls_last("turn"), "message_id"]
    offsets = with_preceding_sum(
        message_sizes, ["conv_id"], order_by, {"before": F.col("chars")}
    )
    parts = offsets.select(
        *MESSAGE_KEY, F.floor(F.col("before") / part_chars + 1).alias("part")
    )
    joined = join_null_safe(
        events, broadcast_if_small(materialize(parts)), MESSAGE_KEY, "left"
    )
    return joined.fillna({"part": 0})


def fold_events(events: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Return one row per non-deleted message, with its ``part``, ``role`` and final ``text``.

    Arrival order does not matter, and duplicate events are applied once. Events with an unknown or
    null kind are ignored, and those with a null ``seq`` are applied last. A message takes the first
    non-null role among its events, or an empty string. Null text is treated as empty. Null is a
    valid value for ``conv_id``, ``turn`` and ``message_id``.
    """
    kind_rank = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")).alias("rank")
    valid_events = events.where(F.col("kind").isin(*EVENT_KINDS)).select(
        *MESSAGE_KEY, "seq", "kind", "role", sanitize_text().alias("text")
    )
    by_conversation = _assign_parts(valid_events, part_chars).repartition(
        "conv_id", "part"
    )

    event_struct = F.struct(
        F.isnull("seq").alias("is_unnumbered"), "seq", kind_rank, "kind", "text"
    )
    newest_first = Window.partitionBy("part", *MESSAGE_KEY).orderBy(event_struct.desc())
    later_events = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    all_events = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "restarts": F.count(F.when(F.col("kind") != "delta", 1)).over(later_events),
        "role": F.coalesce(
            F.last("role", ignorenulls=True).over(all_events), F.lit("")
        ),
    }
    return (
        by_conversation.withColumns(window_cols)
        .where("restarts = 0")
        .groupBy("part", *MESSAGE_KEY, "role")
        .agg(F.sort_array(F.collect_set(event_struct)).alias("steps"))
        .where(F.col("steps")[0]["kind"] != "delete")
        .select(
            *MESSAGE_KEY, "part", "role", F.concat_ws("", "steps.text").alias("text")
        )
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render the ``formatted`` text and its ``loss_spans`` for each ``conv_id`` and ``part``.

    Messages from ``fold_events`` are ordered by turn (nulls last), then by message id. Part 0 is an
    unsplit conversation; the parts of a long one increase from 1 and concatenate, in order, to its
    full text. Conversations with no remaining messages are omitted.
    """
    turn_struct = F.struct(
        F.isnull("turn").alias("is_unnumbered"), "turn", "message_id", "role", "text"
    )
    return (
        fold_events(events, part_chars)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .select("conv_id", "part", F.inline(F.array(template.render(F.col("turns")))))
    )


def _digest_conversation(conv_id: object, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        turns_hash.update(part["transcript"])
        loss_hash.update(part["trained"])
        for name in totals:
            totals[name] += part[name]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}


def _parse_formatted(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    parsed_cols = {
        "turns": template.parse(F.col("formatted")),
        "trained": F.concat_ws(
            "", template.trained_texts(F.col("formatted"), F.col("loss_spans"))
        ),
    }
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return formatted.withColumns(parsed_cols).select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.concat_ws("", lines).cast("binary").alias("transcript"),
        F.length("trained").alias("loss_chars"),
        F.col("trained").cast("binary"),
        F.length("formatted").alias("formatted_chars"),
    )


def audit_formatted(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` into per-conversation counts and checksums.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the text selected by the loss mask. Unsplit conversations are hashed without a shuffle.
    SHA-256 is sequential, so the parts of a long conversation are shuffled to one partition and
    hashed incrementally, in order.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(DIGEST_SCHEMA)]
    )

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in pieces(batches, "transcript")
        )
        digests = (
            _digest_conversation(key, group)
            for key, group in groupby(rows, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(digest_batch, to_arrow_schema(schema))

    digest_cols = {
        "turns_sha256": F.sha2("transcript", 256),
        "loss_sha256": F.sha2("trained", 256),
    }
    unsplit_digests = (
        _parse_formatted(formatted.where("part = 0"), template)
        .withColumns(digest_cols)
        .to(schema)
    )
    parts = formatted.where("part > 0").repartition("conv_id")
    sorted_parts = _parse_formatted(
        parts.sortWithinPartitions("conv_id", "part"), template
    )
    return unsplit_digests.union(sorted_parts.mapInArrow(digest_partition, schema))
