"""Linking of similar members within groups of any size, without materializing all pairs.

Members are compared within *tiles* of bounded size, and each tile emits only its connected
components. A small group fits in one tile. A large group is hash-partitioned into chunks, and its
most central member, the pivot, is replicated to each. Members connected to the pivot need no
further comparison with each other, which covers nearly all of a large near-duplicate cluster. A
second pass compares the remaining *unmatched* members with every chunk, so no link is missed.

That pass would be quadratic for a mostly unmatched group, such as a long chain. If its members list
the subgroups that contain their potential matches, the group is split into those subgroups instead.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.arrays import (
    parent_indices,
    run_start_mask,
    run_offsets,
    segment_sums,
)
from moodwire.llm.components import merge_roots
from moodwire.llm.frames import Batches, map_batches
from moodwire.llm.minhash import SetOverlaps, SimilarityConfig
from moodwire.llm.texts import Texts, byte_sizes, slice_by_size
from moodwire.operators.joins import join_lookup
from moodwire.workspace import truncate_lineage

# A group is replicated once per chunk of unmatched members. Above this limit, splitting it into
# subgroups needs fewer copies.
_MOST_STRAY_CHUNKS = 8


def spanning_links(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as each group's similar pairs.

    Each member has a ``group``, ``node``, ``centrality``, ``sketch`` and ``load`` (the fraction of
    a chunk it occupies). A pair is similar if it passes the sketch filter and, when a ``text``
    column is present, an exact comparison of the shingle sets. Members with ``text`` may also list
    ``subgroups``, in which case every similar pair must share at least one.
    """
    large_groups = members.groupBy("group").agg(
        _count_chunks(F.col("load")).alias("chunks"),
        F.max("centrality").alias("centrality"),
    )
    large_groups = truncate_lineage(
        large_groups.filter("chunks > 1").toDF("group", "chunks", "greatest")
    )
    pivot_candidates = join_lookup(
        members.select("group", "node", "centrality"), large_groups, ["group"]
    )
    pivots = pivot_candidates.filter("centrality = greatest").groupBy("group", "chunks")
    members = join_lookup(
        members, pivots.agg(F.min("node").alias("pivot")), ["group"], "left"
    )

    n_chunks = F.coalesce("chunks", F.lit(1))
    is_pivot = F.col("node").eqNullSafe(F.col("pivot"))
    all_chunks = F.sequence(F.lit(0), n_chunks - 1)
    assigned_chunks = F.when(is_pivot, all_chunks).otherwise(
        F.array(_assign_chunk(n_chunks))
    )
    chunked = members.withColumn("chunk", F.explode(assigned_chunks)).withColumns(
        {
            "tile": F.xxhash64("group", "chunk"),
            "root": F.col("node"),
            "side": F.col("node"),
        }
    )
    links = truncate_lineage(_link_tiles(chunked, similarity))
    if large_groups.isEmpty():
        return links

    large_group_members = members.filter("chunks IS NOT NULL").join(
        links, ["group", "node"], "left"
    )
    large_group_members = large_group_members.withColumn(
        "root", F.coalesce("root", "node")
    )
    return links.unionByName(_link_unmatched_members(large_group_members, similarity))


def _count_chunks(load: Column) -> Column:
    return F.zeroifnull(F.ceil(F.sum(load)))


def _assign_chunk(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "node"), n_chunks)


def _link_unmatched_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    is_unmatched = F.col("root") != F.col("pivot")
    chunk_counts = members.groupBy("group").agg(
        _count_chunks(F.when(is_unmatched, F.col("load"))).alias("stray_chunks"),
        _count_chunks(F.when(~is_unmatched, F.col("load"))).alias("core_chunks"),
    )
    chunk_counts = truncate_lineage(chunk_counts.filter("stray_chunks > 0"))
    members = join_lookup(members, chunk_counts, ["group"])
    should_split = (F.col("stray_chunks") > _MOST_STRAY_CHUNKS) & F.lit(
        "subgroups" in members.columns
    )
    links = _link_tiles(
        _build_unmatched_tiles(members.filter(~should_split), is_unmatched), similarity
    )
    if chunk_counts.filter(should_split).isEmpty():
        return links
    regrouped = members.filter(should_split).select(
        F.explode("subgroups").alias("group"),
        "node",
        "centrality",
        "sketch",
        "load",
        "text",
    )
    return links.unionByName(spanning_links(regrouped, similarity))


def _build_unmatched_tiles(members: DataFrame, is_unmatched: Column) -> DataFrame:
    """Build tiles that pair each chunk of unmatched members with every chunk in its group.

    Unmatched chunks are numbered first, followed by the core chunks (the pivot's component).
    """
    n_unmatched = F.col("stray_chunks")
    n_core = F.col("core_chunks")
    chunk = F.when(is_unmatched, _assign_chunk(n_unmatched)).otherwise(
        n_unmatched + _assign_chunk(n_core)
    )
    partner_chunks = F.sequence(
        F.lit(0), F.when(is_unmatched, n_unmatched + n_core).otherwise(n_unmatched) - 1
    )
    paired = members.withColumn("chunk", chunk).withColumn(
        "partner", F.explode(partner_chunks)
    )
    tile = F.xxhash64(
        "group", F.least("chunk", "partner"), F.greatest("chunk", "partner")
    )
    side = F.when(F.col("chunk") == F.col("partner"), F.col("node")).otherwise(
        F.col("chunk")
    )
    return paired.withColumns({"tile": tile, "side": side})


def _link_tiles(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Link similar rows within each tile, skipping pairs with the same ``side`` or ``root``."""
    rows = rows.withColumn("astray", ~F.col("root").eqNullSafe(F.col("pivot")))
    input_cols = ("tile", "astray", "root", "side", "group", "node", "sketch", "text")
    rows = rows.select(*(name for name in input_cols if name in rows.columns))
    rows = rows.repartition("tile").sortWithinPartitions(
        "tile", "astray", "root", "node"
    )
    link_rows = partial(_link_similar_rows, similarity=similarity)
    return map_batches(
        rows,
        lambda b: map(link_rows, _rebatch_by_tile(b)),
        "group BIGINT, node BIGINT, root BIGINT",
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Regroup sorted batches into small tables without splitting a tile across tables."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        offsets = run_offsets(rows["tile"].to_numpy())
        sizes = sum(
            byte_sizes(rows[name]) for name in {"sketch", "text"} & {*rows.column_names}
        )
        for part in slice_by_size(segment_sums(sizes, offsets)[:-1]):
            yield rows[offsets[part.start] : offsets[part.stop]]
        pending = rows[offsets[-2] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _link_similar_rows(rows: pa.Table, similarity: SimilarityConfig) -> dict:
    """Link similar rows by comparing pairs at increasing row distances, vectorized across tiles."""
    nodes = rows["node"].to_numpy()
    sides = rows["side"].to_numpy()
    sketches = np.frombuffer(Texts.of(rows["sketch"]).data, np.uint64).reshape(
        len(rows), -1
    )
    offsets = run_offsets(rows["tile"].to_numpy())
    tile_ids = parent_indices(np.diff(offsets))
    overlaps = None
    if "text" in rows.column_names:
        overlaps = SetOverlaps(
            similarity.shingle_sets(Texts.of(rows["text"])), tile_ids
        )

    is_run_start = run_start_mask(tile_ids) | run_start_mask(rows["root"].to_numpy())
    roots = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    active = np.arange(len(rows))
    remaining_in_tile = offsets[tile_ids + 1] - np.arange(len(rows))
    for distance in count(1):
        active = active[remaining_in_tile[active] > distance]
        if not len(active):
            break
        shifted = active + distance
        left = active[
            (roots[active] != roots[shifted]) & (sides[active] != sides[shifted])
        ]
        estimates = similarity.estimate(sketches[left], sketches[left + distance])
        left = left[estimates >= similarity.least_estimate]
        if overlaps and len(left):
            left = left[overlaps.reach(similarity.percent, left, left + distance)]
        if len(left):
            roots = merge_roots(roots, left, left + distance)
            has_multiple_roots = np.maximum.reduceat(roots, offsets[:-1]) > offsets[:-1]
            active = active[has_multiple_roots[tile_ids[active]]]

    linked = np.flatnonzero(nodes[roots] != nodes)
    groups = rows["group"].to_numpy()
    return {
        "group": groups[linked],
        "node": nodes[linked],
        "root": nodes[roots[linked]],
    }
