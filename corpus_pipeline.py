"""Pipeline that turns raw documents into packed training sequences.

``sf_dir`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage consumes the full output of the previous one. All stages except the last preserve the schema
of ``documents``, including extra columns, and keep ``n_chars`` in sync with the text. Null ids sort
last, duplicate rows are removed at the near-duplicate stage, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.decontamination import decontaminate
from moodwire.llm.frames import read_corpus_table, save
from moodwire.llm.line_dedup import drop_repeated_lines
from moodwire.llm.near_dedup import drop_near_duplicates
from moodwire.llm.packing import pack_documents
from moodwire.llm.quality import filter_quality, fit_quality_model
from moodwire.llm.queries import load_quality_labels
from moodwire.llm.tokenization import BroadcastTokenizer


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, abusive or rejected by the quality model."""
    return filter_quality(
        docs, fit_quality_model(docs, load_quality_labels(spark, sf_dir))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences and frequent lines, dropping documents that end up empty."""
    return _with_char_count(drop_repeated_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity).

    Documents with no words are retained.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and strip the overlap from the rest."""
    return _with_char_count(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents into context windows, preserving the corpus mixture."""
    return pack_documents(docs, BroadcastTokenizer(spark))


STAGES = [
    ("quality", quality),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
