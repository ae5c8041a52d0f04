"""Commands that start streaming queries."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodwire import schemas
from moodwire.cli.options import (
    ADDRESS_HELP,
    COMMITS_OPTIONS,
    INPUT_OPTIONS,
    OUTPUT_OPTIONS,
    QUARANTINE_OPTIONS,
    SCORER_OPTIONS,
    STREAM_OPTIONS,
    TABLE_OPTIONS,
    TRANSPORT_OPTIONS,
    WAREHOUSE_OPTIONS,
    WAREHOUSE_NAME_OPTIONS,
    CommandRegistry,
    load_commits,
    instant,
    option,
    required,
    build_scorer,
    build_stream_settings,
    key_value_option,
    resolve_source,
    resolve_topic,
    get_warehouse_table,
)
from moodwire.operators.binary_messages import check_binary_messages
from moodwire.operators.validation import check_messages
from moodwire.sources.tables import Connector, Sink, Table
from moodwire.streaming import authors, latency, scoring, viewers, windows
from moodwire.streaming import ingest as ingestion
from moodwire.streaming.runner import StreamGroup

COMMANDS = CommandRegistry()

SINK_OPTIONS = (
    option("--table", "the folder of the table to write")
    | option("--connector", "or a Spark sink to write to, e.g. bigquery")
    | key_value_option("--connector-option", "for that sink")
)

# Spark's console sink shows only 20 rows per batch by default.
CONSOLE_SINK = Connector("console", {"truncate": "false", "numRows": str(2**31 - 1)})

# Streaming queries over scored posts, each paired with a factory for its output table.
STREAMING_QUERIES = {
    "windows": (
        windows.watermarked_summary,
        partial(Table, schema=windows.WINDOW_SUMMARY),
    ),
    "rollup": (windows.daily_rollup, windows.daily_rollup_table),
    "polarity": (windows.sliding_polarity, windows.sliding_polarity_table),
    "sessions": (authors.user_sessions, authors.sessions_table),
    "streaks": (authors.streak_alerts, partial(Table, schema=authors.STREAK_ALERT)),
    "latency": (latency.latency_alerts, latency.AlertTable),
}


@COMMANDS.taking(INPUT_OPTIONS | SINK_OPTIONS | STREAM_OPTIONS | SCORER_OPTIONS)
def score(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Parse, score and append every message, including invalid ones."""
    source = resolve_source(spark, args.input, args)
    sink = _sink(spark, args, schemas.SCORED_MESSAGE_SCHEMA)
    return scoring.score_to_table(
        source, build_scorer(spark, args), sink, build_stream_settings(args)
    )


@COMMANDS.taking(
    INPUT_OPTIONS
    | option(
        "--protobuf", "payloads are Protocol Buffers, not JSON", action="store_true"
    )
    | SINK_OPTIONS
    | WAREHOUSE_NAME_OPTIONS
    | QUARANTINE_OPTIONS
    | STREAM_OPTIONS
    | SCORER_OPTIONS
)
def ingest(spark: SparkSession, args: Namespace) -> StreamingQuery | StreamGroup:
    """Ingest valid posts into the warehouse table and quarantine invalid messages."""
    _require_one_sink(args)
    source = resolve_source(spark, args.input, args)
    scorer = build_scorer(spark, args)
    ingest_args = build_stream_settings(args), (
        check_binary_messages if args.protobuf else check_messages
    )
    if args.connector:
        sink = Connector(args.connector, dict(args.connector_option))
        quarantine_sink = Connector("parquet", {"path": args.quarantine})
        return ingestion.ingest_to_connector(
            source, scorer, sink, quarantine_sink, *ingest_args
        )
    schema = (
        schemas.DELIVERED_POST_SCHEMA
        if source.redelivers
        else schemas.STORED_POST_SCHEMA
    )
    table = get_warehouse_table(spark, args, schema)
    return ingestion.ingest_validated(
        source, scorer, table, _get_quarantine_table(spark, args), *ingest_args
    )


@COMMANDS.taking(INPUT_OPTIONS | OUTPUT_OPTIONS | STREAM_OPTIONS | SCORER_OPTIONS)
def score_to_topic(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score valid posts and publish them to the topic that viewers consume."""
    source = resolve_source(spark, args.input, args)
    output = resolve_topic(spark, args.output, args.output_option)
    return scoring.score_to_topic(
        source, build_scorer(spark, args), output, build_stream_settings(args)
    )


@COMMANDS.taking(INPUT_OPTIONS | SINK_OPTIONS | STREAM_OPTIONS)
def deduplicate(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate and append posts, dropping producer retries and keeping edits."""
    source = resolve_source(spark, args.input, args)
    sink = _sink(spark, args, schemas.BASE_POST_SCHEMA)
    return ingestion.deduplicate_posts(source, sink, build_stream_settings(args))


@COMMANDS.taking(
    required("--input", f"{ADDRESS_HELP}; once per transport", action="append")
    | TRANSPORT_OPTIONS
    | TABLE_OPTIONS
    | QUARANTINE_OPTIONS
    | STREAM_OPTIONS
    | SCORER_OPTIONS
)
def upsert(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert posts from multiple sources, keeping one current row per post."""
    return ingestion.upsert_current_posts(
        [resolve_source(spark, address, args) for address in args.input],
        build_scorer(spark, args),
        ingestion.open_current_posts_table(spark, args.table),
        _get_quarantine_table(spark, args),
        build_stream_settings(args),
    )


@COMMANDS.taking(
    INPUT_OPTIONS
    | COMMITS_OPTIONS
    | required("--group", "the consumer group to take over")
    | required("--at", "the time of the handover", type=instant)
    | SINK_OPTIONS
    | STREAM_OPTIONS
    | SCORER_OPTIONS
)
def take_over(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score a topic, resuming from a stopped consumer group's committed offsets."""
    return scoring.take_over(
        resolve_topic(spark, args.input, args.option),
        load_commits(spark, args),
        args.group,
        args.at,
        build_scorer(spark, args),
        _sink(spark, args, scoring.TAKEOVER_MESSAGE_SCHEMA),
        build_stream_settings(args),
    )


@COMMANDS.taking(
    INPUT_OPTIONS
    | WAREHOUSE_OPTIONS
    | QUARANTINE_OPTIONS
    | STREAM_OPTIONS
    | SCORER_OPTIONS
)
def replay_missing(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """After checkpoint loss, replay a topic from the earliest offset and insert missing posts."""
    return ingestion.replay_missing(
        resolve_topic(spark, args.input, args.option),
        build_scorer(spark, args),
        get_warehouse_table(spark, args),
        _get_quarantine_table(spark, args),
        build_stream_settings(args),
    )


@COMMANDS.taking(INPUT_OPTIONS | SINK_OPTIONS | STREAM_OPTIONS)
def feed(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Consume the scored topic and write a labelled line per post, to the console by default."""
    use_console = not (args.table or args.connector)
    sink = (
        CONSOLE_SINK if use_console else _sink(spark, args, viewers.FEED_ENTRY_SCHEMA)
    )
    source = resolve_source(spark, args.input, args)
    return viewers.live_feed(
        source, sink, build_stream_settings(args), lines_only=use_console
    )


@COMMANDS.taking(INPUT_OPTIONS | TABLE_OPTIONS | STREAM_OPTIONS)
def dashboard(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Consume the scored topic and maintain a snapshot of the running totals per label."""
    table = Table(spark, args.table, viewers.DASHBOARD_SCHEMA)
    return viewers.live_dashboard(
        resolve_source(spark, args.input, args), table, build_stream_settings(args)
    )


@COMMANDS.taking(
    option("what", "the figures to keep", choices=STREAMING_QUERIES)
    | INPUT_OPTIONS
    | TABLE_OPTIONS
    | STREAM_OPTIONS
)
def watch(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Consume the scored topic and maintain windowed aggregates, rollups, sessions or alerts."""
    start_query, table_factory = STREAMING_QUERIES[args.what]
    posts = viewers.read_valid_scored_stream(
        resolve_source(spark, args.input, args), build_stream_settings(args)
    )
    return start_query(
        posts, table_factory(spark, args.table), build_stream_settings(args)
    )


@COMMANDS.taking(
    INPUT_OPTIONS
    | required("--scored", "the scored topic")
    | option(
        "--max-delay", "forget messages after this long, e.g. '1 hour' (default: never)"
    )
    | SINK_OPTIONS
    | STREAM_OPTIONS
)
def end_to_end_latency(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join the input and scored topics and compute latency from their publish timestamps."""
    return latency.end_to_end_latency(
        resolve_source(spark, args.input, args),
        resolve_source(spark, args.scored, args),
        _sink(spark, args, latency.MATCHED_PAIR),
        build_stream_settings(args),
        args.max_delay,
    )


def _require_one_sink(args: Namespace) -> None:
    if bool(args.table) == bool(args.connector):
        raise SystemExit("give either --table or --connector")


def _sink(spark: SparkSession, args: Namespace, schema: str) -> Sink:
    _require_one_sink(args)
    if args.table:
        return Table(spark, args.table, schema)
    return Connector(args.connector, dict(args.connector_option))


def _get_quarantine_table(spark: SparkSession, args: Namespace) -> Table:
    return Table(spark, args.quarantine, schemas.QUARANTINED_MESSAGE_SCHEMA)
