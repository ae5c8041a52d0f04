"""Commands for loading and maintaining the warehouse table and publishing to topics."""

from argparse import Namespace

from pyspark.sql import SparkSession

from moodwire.cli.options import (
    INPUT_OPTIONS,
    OUTPUT_OPTIONS,
    POSTS_OPTIONS,
    QUARANTINE_OPTIONS,
    SCORER_OPTIONS,
    WAREHOUSE_OPTIONS,
    CommandRegistry,
    day,
    load_messages,
    option,
    load_posts,
    required,
    build_scorer,
    resolve_topic,
    get_warehouse_table,
)
from moodwire.functions.times import today
from moodwire.operators import maintenance
from moodwire.operators.parsing import encode_posts
from moodwire.schemas import QUARANTINED_MESSAGE_SCHEMA
from moodwire.sources.generator import to_topic_messages, generate_posts
from moodwire.sources.tables import RETENTION_DAYS, read_table, list_superseded_folders

COMMANDS = CommandRegistry()

DATE_RANGE_OPTIONS = required("--first", "the first day", type=day) | required(
    "--last", "the last day", type=day
)


@COMMANDS.taking(POSTS_OPTIONS | WAREHOUSE_OPTIONS)
def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a warehouse table with the given posts."""
    get_warehouse_table(spark, args).replace(load_posts(spark, args))


@COMMANDS.taking(
    INPUT_OPTIONS | WAREHOUSE_OPTIONS | DATE_RANGE_OPTIONS | SCORER_OPTIONS
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a range of event dates from a topic's retained messages."""
    messages = load_messages(spark, args)
    table = get_warehouse_table(spark, args)
    maintenance.backfill_days(
        messages, build_scorer(spark, args), table, args.first, args.last
    )


@COMMANDS.taking(
    WAREHOUSE_OPTIONS
    | option("--as-of", "the day to count back from (default: today)", type=day)
    | option("--days", "the retention", type=int, default=RETENTION_DAYS)
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Expire warehouse table partitions older than the retention period and print their dates."""
    for expired_date in get_warehouse_table(spark, args).expire(
        args.as_of or today(), args.days
    ):
        print(expired_date)


@COMMANDS.taking(WAREHOUSE_OPTIONS | DATE_RANGE_OPTIONS)
def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Compact partitions written in many batches into a few sorted files and print their dates."""
    for compacted_date in get_warehouse_table(spark, args).consolidate(
        args.first, args.last
    ):
        print(compacted_date)


@COMMANDS.taking(required("--table", "the folder of a table"))
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List table directories that new queries no longer read and whose space can be reclaimed."""
    for path in list_superseded_folders(spark, args.table):
        print(path)


@COMMANDS.taking(POSTS_OPTIONS | WAREHOUSE_OPTIONS)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a table with only the latest version of each post."""
    table = get_warehouse_table(spark, args, maintenance.COMPACTED_POST_SCHEMA)
    maintenance.compact(load_posts(spark, args), table)


@COMMANDS.taking(POSTS_OPTIONS | WAREHOUSE_OPTIONS | SCORER_OPTIONS)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore posts and write them to a table along with their previous scores."""
    table = get_warehouse_table(spark, args, maintenance.RESCORED_POST_SCHEMA)
    table.replace(
        maintenance.rescore(load_posts(spark, args), build_scorer(spark, args))
    )


@COMMANDS.taking(QUARANTINE_OPTIONS | WAREHOUSE_OPTIONS | SCORER_OPTIONS)
def recover(spark: SparkSession, args: Namespace) -> None:
    """Reprocess quarantined messages and write the recovered posts to a table."""
    quarantined_messages = read_table(
        spark, args.quarantine, QUARANTINED_MESSAGE_SCHEMA
    )
    table = get_warehouse_table(spark, args, maintenance.RECOVERED_POST_SCHEMA)
    maintenance.reprocess_quarantine(
        quarantined_messages, build_scorer(spark, args), table
    )


@COMMANDS.taking(POSTS_OPTIONS | OUTPUT_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Replay stored posts to an input topic."""
    resolve_topic(spark, args.output, args.output_option).append(
        encode_posts(load_posts(spark, args))
    )


@COMMANDS.taking(
    OUTPUT_OPTIONS
    | required("--count", "how many posts", type=int)
    | option("--seed", "the same seed makes the same posts", type=int, default=0)
)
def generate(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic posts to an input topic."""
    posts = generate_posts(spark.range(args.count).toDF("seq"), args.seed)
    resolve_topic(spark, args.output, args.output_option).append(
        to_topic_messages(posts)
    )
