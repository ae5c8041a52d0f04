"""Assemble and audit conversations of any length that are stored as one row per turn.

Long conversations are split into parts of consecutive turns, so none has to fit in a single value
or group.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.chat_template import CONTINUATION_COLUMN, ChatTemplate
from moodwire.llm.frames import Batches, map_batches
from moodwire.llm.texts import byte_sizes, slice_by_size
from moodwire.operators.joins import join_lookup
from moodwire.operators.ordered import (
    assign_range_blocks,
    total,
    with_preceding_aggregates,
)
from moodwire.workspace import truncate_lineage

TURNS_PER_PART = 256

_ROWS_PER_BATCH = 4096
_DIGEST_SCHEMA = """
    conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT
"""


def collect_turns(df: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Collect rows (``conv_id``, ``turn``, ``role``, ``text``) into arrays of canonical ``turns``.

    Each ``part`` holds ``part_turns`` consecutive turns, regardless of numbering, and the last holds
    the remainder. Parts are numbered from 0, and ``is_whole`` flags single-part conversations. Later
    parts set ``continues_chat``, so concatenating the formatted parts gives the full text.

    Every row becomes a turn, including duplicates. Turns are ordered by ``turn``, nulls last, with
    ties broken by role and text. A null role or text becomes an empty string, and rows with a null
    ``conv_id`` form one conversation.
    """
    if part_turns < 1:
        raise ValueError("a part must hold at least one turn")
    message = F.struct(
        *(F.nvl(F.col(name), F.lit("")).alias(name) for name in ("role", "text"))
    )
    entry = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", message.alias("said")
    )
    df = df.select("conv_id", F.xxhash64("conv_id").alias("key"), entry.alias("entry"))
    oversized_keys = df.groupBy("key").count().filter(F.col("count") > part_turns)
    df = join_lookup(df, oversized_keys, ["key"], "left")
    whole_df = df.filter("count IS NULL").withColumn("part", F.lit(0).cast("long"))
    split_df = _assign_parts(df.filter("count IS NOT NULL"), part_turns)
    return _aggregate_parts(whole_df, is_whole=True).union(
        _aggregate_parts(split_df, is_whole=False)
    )


def digest_conversations(
    parts: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Audit the formatted parts from :func:`collect_turns` by parsing and hashing each conversation.

    Returns its ``conv_id``, ``n_turns``, ``turns_sha256`` (over roles and texts, each followed by a
    newline), the ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask, and
    its ``formatted_chars``. Only multi-part conversations are shuffled, and those are hashed
    incrementally, one part at a time.
    """
    parts = parts.select("conv_id", "part", "is_whole", "formatted", "loss_spans")
    split_df = parts.filter("NOT is_whole").repartition("conv_id")
    sorted_df = split_df.sortWithinPartitions("conv_id", F.asc_nulls_last("part"))
    digest_fn = partial(_digest_batches, template=template or ChatTemplate())
    return map_batches(
        parts.filter("is_whole").union(sorted_df), digest_fn, _DIGEST_SCHEMA
    )


def _assign_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Sort rows across tasks, spreading duplicates too, and number each conversation's parts."""
    df = df.select("conv_id", "entry", F.spark_partition_id().alias("origin"))
    blocks = assign_range_blocks(
        truncate_lineage(df), ["conv_id", "entry", "origin"], "block"
    )
    # Wrap the id in a struct to make the key null-safe.
    blocks = blocks.withColumn("chat", F.struct("conv_id"))
    numbered = with_preceding_aggregates(
        blocks, ["chat"], "block", ["entry"], before=total(F.lit(1))
    )
    return numbered.withColumn("part", F.floor(F.col("before") / part_turns))


def _aggregate_parts(df: DataFrame, is_whole: bool) -> DataFrame:
    turns = F.sort_array(F.collect_list("entry"))["said"]
    parts = df.groupBy("conv_id", "part").agg(turns.alias("turns"))
    return parts.withColumns(
        {"is_whole": F.lit(is_whole), CONTINUATION_COLUMN: F.col("part") > 0}
    )


def _digest_batches(batches: Batches, template: ChatTemplate) -> Iterator[dict]:
    sliced = (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(byte_sizes(batch["formatted"]))
    )
    parts = (part for batch in sliced for part in batch.to_pylist())
    digests = (
        _digest(*group, template) for group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _digest(conv_id: int | None, parts: Iterable[dict], template: ChatTemplate) -> dict:
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        formatted = part["formatted"] or ""
        turns, loss_text = template.parse(formatted), template.masked(
            formatted, part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += len(turns)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted)
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}
