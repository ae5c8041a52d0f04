"""Queries that run each operator on a data directory and summarize the result as a report.

The directory contains ``documents``, ``benchmark`` and ``labels`` as ``<name>.parquet``. Reports
that can be expressed in SQL have a DuckDB reference query, and the tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.decontamination import find_contamination
from moodwire.llm.frames import read_corpus_table, scratch_path
from moodwire.llm.licenses import scan_licenses
from moodwire.llm.line_dedup import remove_repeated_lines
from moodwire.llm.minhash import SimilarityConfig
from moodwire.llm.near_dedup import find_near_duplicates
from moodwire.llm.packing import WINDOW_TOKENS, pack_documents
from moodwire.llm.quality import assess_quality, fit_quality_model
from moodwire.llm.sharding import write_shards
from moodwire.llm.substring_dedup import remove_repeated_substrings
from moodwire.llm.token_counts import count_tokens
from moodwire.llm.tokenization import BroadcastTokenizer

# The license report counts and locates every mention of these license names.
COUNTED_NAMES = ["mit license", "apache license", "general public license"]

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _length("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents
),
items AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 13) AS size
    FROM benchmark
),
windows AS (
    SELECT item, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS w
    FROM items WHERE size > 0
),
stretches AS (
    SELECT doc, start,
        list(word) OVER (PARTITION BY doc ORDER BY start ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
            AS ahead
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
),
places AS (
    SELECT doc, start, ahead[1:size] AS w FROM stretches, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc, item, unnest(range(start, start + size)) AS word
          FROM places JOIN windows USING (w))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds one training window."""
    counts = count_tokens(read_corpus_table(spark, data_dir), BroadcastTokenizer(spark))
    over_limit = F.col("n_tokens") > WINDOW_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards and read back each document's shard assignment."""
    shards = write_shards(
        read_corpus_table(spark, data_dir), scratch_path(spark, "shards")
    )
    return shards.select("doc_id", "shard", "depth", "n_bytes", "oversized")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with counts and positions for the three most common."""
    mentions = F.filter(
        "license_matches", lambda match: match["template"].isin(COUNTED_NAMES)
    )
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _length(mentions).alias("n_base"),
        F.array_min(mentions["first_word"]).alias("first_word"),
        F.array_max(mentions["first_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(mentions["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line runs and common lines, and report the text and line counts."""
    deduplicated = remove_repeated_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the training windows, with a checksum."""
    return pack_documents(
        read_corpus_table(spark, data_dir), BroadcastTokenizer(spark)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document duplicate earlier ones, and a digest of the rest."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return remove_repeated_substrings(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _length("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, likelihood ratios and filter result."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_quality_model(docs, load_quality_labels(spark, data_dir))
    return assess_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
        "shunned_score",
    )


def load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labels, setting ``trusted`` to ``quality == 1``, or null if high quality but toxic."""
    high_quality = F.col("quality") == 1
    toxic = F.col("toxic").eqNullSafe(1)
    trusted = F.when(~(high_quality & toxic), high_quality)
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", trusted.alias("trusted"), toxic.alias("toxic"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using two-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        CASE WHEN len(words) < 2 THEN words
             ELSE list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:])])
        END AS shingles
    FROM split
),
entries AS (SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM docs),
links AS MATERIALIZED (
    SELECT a.doc AS one, b.doc AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc, id) AS (
    SELECT doc, doc_id FROM docs
    UNION SELECT other, id FROM reached JOIN links ON doc = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN (SELECT doc, min(id) AS component_id FROM reached GROUP BY doc) USING (doc)
"""


def _length(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")
