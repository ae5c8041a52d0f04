"""Reporting commands whose results are displayed or saved."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from moodwire.cli.options import (
    COMMITS_OPTIONS,
    INPUT_OPTIONS,
    POSTS_OPTIONS,
    RESULT_OPTIONS,
    SCORER_OPTIONS,
    CommandRegistry,
    load_commits,
    day,
    load_messages,
    option,
    load_posts,
    required,
    build_scorer,
)
from moodwire.models import segments, topics
from moodwire.operators import (
    authors,
    latency,
    offsets,
    quality,
    reports,
    terms,
    trends,
)
from moodwire.plans.catalog import QUERIES
from moodwire.streaming.load_run import run_load_test
from moodwire.workspace import new_work_folder

COMMANDS = CommandRegistry()

# Reports whose only input is scored posts.
REPORTS = {
    "summary": reports.summarize,
    "distribution": reports.sentiment_distribution,
    "gauge": reports.polarity_gauge,
    "histogram": reports.score_histogram,
    "polar-posts": reports.most_polar_posts,
    "trend": trends.hourly_sentiment_trend,
    "spikes": trends.negative_spikes,
    "drift": trends.sentiment_drift,
    "latest-lag": latency.latest_lag,
    "service-levels": latency.service_levels,
    "hourly-latency": latency.hourly_latency,
    "daily-latency": latency.approx_latency_percentiles,
    "batches": latency.micro_batch_throughput,
    "stalls": latency.processing_stalls,
    "availability": latency.daily_availability,
    "watermark-sizing": latency.watermark_delay_sizing,
    "quality": quality.table_quality_checks,
    "authors": authors.user_sentiment_profile,
    "author-history": authors.user_history_features,
    "active-authors": authors.approx_active_users,
    "segments": segments.segment_users,
    "hashtags": terms.hashtag_sentiment,
    "frequent-terms": terms.frequent_terms,
    "rising-terms": terms.rising_complaint_terms,
    "complaint-topics": topics.complaint_topics,
}


@COMMANDS.taking(
    option("name", f"one of {', '.join(REPORTS)}", choices=REPORTS, metavar="NAME")
    | POSTS_OPTIONS
    | option("--day", "only the posts of this event day, or of 'today'", type=day)
    | RESULT_OPTIONS
)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named report on scored posts."""
    if args.day is None:
        return REPORTS[args.name](load_posts(spark, args))
    return REPORTS[args.name](
        reports.filter_day(load_posts(spark, args, [args.day]), args.day)
    )


@COMMANDS.taking(
    POSTS_OPTIONS
    | option("--day", "the day to sum up (default: today)", type=day)
    | RESULT_OPTIONS
)
def monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a daily summary and the lag of the latest rows, without writing to the table."""
    return latency.monitor(load_posts(spark, args), args.day)


@COMMANDS.taking(
    option("--count", "how many posts", type=int, default=1_000_000)
    | option("--seed", "the same seed makes the same posts", type=int, default=0)
    | SCORER_OPTIONS
    | RESULT_OPTIONS
)
def load_test(spark: SparkSession, args: Namespace) -> DataFrame:
    """Benchmark ingestion with synthetic posts and verify that each is stored exactly once."""
    seq_df = spark.range(args.count).toDF("seq")
    work_dir = new_work_folder(spark, "load-test")
    return run_load_test(seq_df, args.seed, build_scorer(spark, args), work_dir)


@COMMANDS.taking(INPUT_OPTIONS | POSTS_OPTIONS | RESULT_OPTIONS)
def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile a topic with the table to find missing, duplicated or pending posts."""
    return quality.reconcile_topic_and_table(
        load_messages(spark, args), load_posts(spark, args)
    )


@COMMANDS.taking(INPUT_OPTIONS | COMMITS_OPTIONS | RESULT_OPTIONS)
def consumer_lag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each consumer's lag on a topic at every offset commit."""
    return offsets.consumer_lag(load_commits(spark, args), load_messages(spark, args))


@COMMANDS.taking(INPUT_OPTIONS | RESULT_OPTIONS)
def offset_gaps(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the offset ranges missing from a topic."""
    return offsets.offset_gaps(load_messages(spark, args))


@COMMANDS.taking(INPUT_OPTIONS | RESULT_OPTIONS)
def schema_drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the fields and types that producers send to a topic, and when each was first seen."""
    return quality.detect_schema_drift(load_messages(spark, args))


@COMMANDS.taking(
    option("name", f"one of {', '.join(QUERIES)}", choices=QUERIES, metavar="NAME")
    | required("--data", "a folder with one Parquet table per name")
    | RESULT_OPTIONS
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a directory of tables."""
    return QUERIES[args.name](spark, args.data)
