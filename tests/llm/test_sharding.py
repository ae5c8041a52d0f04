"""Tests for shard assignment against a recursive bucket-splitting reference implementation."""

from collections import Counter

from pyspark.sql import functions as F

from moodwire.llm.sharding import (
    ADDRESS_BITS,
    assign_shards,
    hash_address,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, rows

DOCS = [(doc_id, "é" * (doc_id * 37 % 200)) for doc_id in range(300)]


def reference_shards(entries, max_bytes, prefix=""):
    if sum(size for *_, size in entries) <= max_bytes or len(entries) == 1:
        return [(doc_id, f"s{prefix}") for doc_id, *_ in entries]
    buckets = {"0": [], "1": []}
    for entry in entries:
        buckets[f"{entry[1]:b}"[1 + len(prefix)]].append(entry)
    return [
        row
        for bit, bucket in buckets.items()
        for row in reference_shards(bucket, max_bytes, prefix + bit)
    ]


def test_splits_only_oversized_buckets_without_python_udfs():
    docs_df = documents(
        [*DOCS, (1000, "x" * 900_000), (5, "y" * 2900), (5, "z" * 2900)]
    )
    entries = rows(docs_df.select("doc_id", hash_address(), F.octet_length("text")))
    sharded_df = assign_shards(docs_df, 3000)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "InArrow" not in get_physical_plan(sharded_df)
    actual = sharded_df.toArrow()
    assert_same_rows(rows(actual, "doc_id", "shard"), reference_shards(entries, 3000))
    assert [i for i, oversized in rows(actual, "doc_id", "oversized") if oversized] == [
        1000
    ]
    assert max(actual["depth"].to_pylist()) <= ADDRESS_BITS


def test_heavily_duplicated_row_is_spread_across_overflow_shards():
    docs = [*DOCS[:20], *EDGE_CASE_ROWS, *[(None, "a" * 400)] * 50]
    docs_df = with_conflicting_columns(
        documents(docs).repartition(5), "shard", "address", "prefix"
    )
    actual = assign_shards(docs_df, 1000).toArrow()
    assert_same_rows(
        rows(actual, "doc_id", "text", "address"), [(*row, "mine") for row in docs]
    )
    shard_sizes = Counter()
    for shard, size in rows(actual, "shard", "n_bytes"):
        shard_sizes[shard] += size
    assert max(shard_sizes.values()) <= 1000
    assert sum("-" in shard for shard in shard_sizes) == 25


def test_adding_documents_only_subdivides_existing_shards():
    before = dict(rows(assign_shards(documents(DOCS[:200]), 9000), "doc_id", "shard"))
    after = dict(rows(assign_shards(documents(DOCS), 9000), "doc_id", "shard"))
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert any(after[doc_id] == shard for doc_id, shard in before.items())


def test_writes_one_file_per_shard(tmp_path):
    written_df = write_shards(
        documents([*DOCS, *EDGE_CASE_ROWS]), str(tmp_path / "out"), 20_000
    )
    assert_same_rows(rows(written_df, "doc_id", "text"), [*DOCS, *EDGE_CASE_ROWS])
    file_counts = Counter(path.parent.name for path in tmp_path.glob("out/*/*.parquet"))
    assert file_counts == {
        f"shard={shard}": 1 for (shard,) in rows(written_df, "shard")
    }


def test_empty_input_returns_no_rows(tmp_path):
    assert rows(write_shards(documents([]), str(tmp_path / "out"))) == []
