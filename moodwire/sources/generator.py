"""Deterministic synthetic posts in the producer schema, for load testing and validation."""

from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.payloads import encode_json
from moodwire.functions.times import midnight, format_utc_timestamp
from moodwire.sources.transports import StartingOffsets, to_envelope

_SYLLABLES = [consonant + vowel for consonant in "bdfklmnprstvz" for vowel in "aeiou"]
_WORDS = [first + second for first in _SYLLABLES for second in _SYLLABLES]
# A maximum of 40 four-letter words keeps the text within 200 characters.
_FEWEST_WORDS, _MOST_WORDS = 3, 40


def generate_posts(seq_df: DataFrame, seed: int, year: int = 2025) -> DataFrame:
    """Generate one synthetic post for each ``seq`` in a batch or streaming DataFrame.

    Each post is deterministic given the seed and its sequence number, so any task can recompute it.
    """

    def seeded_randint(salt: str, upper_bound: int, *extra_cols: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{seed}/{salt}"), "seq", *extra_cols), F.lit(upper_bound)
        )

    def sample_word(position: Column) -> Column:
        return _generate_word(seeded_randint("word", len(_WORDS), position))

    word_count = (
        seeded_randint("length", _MOST_WORDS - _FEWEST_WORDS + 1) + _FEWEST_WORDS
    )
    text = F.array_join(F.transform(F.sequence(F.lit(1), word_count), sample_word), " ")
    start_epoch, end_epoch = (
        int(midnight(date(y, 1, 1)).timestamp()) for y in (year, year + 1)
    )
    author = F.concat(
        _generate_word(seeded_randint("name", len(_WORDS))),
        seeded_randint("suffix", 100).cast("string"),
    )
    return seq_df.select(F.col("seq").cast("bigint")).select(
        "seq",
        _format_uuid4(
            F.md5(F.concat(F.lit(f"{seed}/"), F.col("seq").cast("string")))
        ).alias("id"),
        text.alias("text"),
        format_utc_timestamp(
            F.timestamp_seconds(
                seeded_randint("time", end_epoch - start_epoch) + start_epoch
            )
        ).alias("created_at"),
        author.alias("user"),
        F.lit("en").alias("lang"),
    )


def to_topic_messages(posts_df: DataFrame) -> DataFrame:
    """Convert generated posts to single-partition topic messages, using ``seq`` as the offset."""
    return to_envelope(
        posts_df,
        "topic",
        topic_partition=F.lit(0),
        topic_offset=F.col("seq"),
        published_at=F.current_timestamp(),
        value=encode_json("id", "text", "created_at", "user", "lang"),
    )


@dataclass(frozen=True)
class GeneratedTopic:
    """An unbounded topic of synthetic posts that a scoring job can consume without a broker."""

    spark: SparkSession
    seed: int
    posts_per_batch: int
    redelivers: ClassVar[bool] = False

    def follow(self, starting_offsets: StartingOffsets, checkpoint: str) -> DataFrame:
        """Stream posts starting at offset zero, or resuming from the checkpoint."""
        reader = self.spark.readStream.format("rate-micro-batch")
        rate_df = reader.option("rowsPerBatch", self.posts_per_batch).load()
        return to_topic_messages(
            generate_posts(rate_df.select(F.col("value").alias("seq")), self.seed)
        )


def _generate_word(index: Column) -> Column:
    """Return the two-syllable word at ``index``, which must be less than the vocabulary size."""
    vocabulary = F.split(F.lit(" ".join(_WORDS)), " ")
    return vocabulary[index.cast("int")]


def _format_uuid4(digest: Column) -> Column:
    """Format 32 hexadecimal digits as a UUID, setting its version and variant."""
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
