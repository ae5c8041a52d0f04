"""Shared CLI options and helpers that build sources, tables and scorers from them."""

import pkgutil
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from moodwire.functions.times import today
from moodwire.models.classifier import SentimentModel
from moodwire.models.registry import ModelRegistry
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.scoring import (
    Scorer,
    build_custom_scorer,
    full_rules_scorer,
    lexicon_scorer,
)
from moodwire.schemas import (
    LEXICON_TERM_SCHEMA,
    OFFSET_COMMIT_SCHEMA,
    STORED_POST_SCHEMA,
)
from moodwire.sources.english import load_english_terms
from moodwire.sources.generator import GeneratedTopic
from moodwire.sources.tables import Connector, DayTable, read_table
from moodwire.sources.transports import (
    MessageSource,
    Subscription,
    Topic,
    open_transport,
)
from moodwire.streaming.runner import StreamSettings

# Maps each flag to its ``add_argument`` keyword arguments. Merge option sets with ``|``.
Options = dict[str, dict[str, Any]]


class CommandRegistry(dict[str, tuple[Callable, Options]]):
    """Mapping of command names to their ``(spark, args)`` handlers and options."""

    def taking(self, options: Options) -> Callable[[Callable], Callable]:
        """Return a decorator that registers a function as a command with the given options."""

        def register(handler: Callable) -> Callable:
            self[handler.__name__.replace("_", "-")] = handler, options
            return handler

        return register


def option(flag: str, text: str, **kwargs: Any) -> Options:
    """Define a CLI option with its help text."""
    return {flag: {"help": text, **kwargs}}


def required(flag: str, text: str, **kwargs: Any) -> Options:
    """Define a required CLI option."""
    return option(flag, text, required=True, **kwargs)


def day(text: str) -> date:
    """Parse a YYYY-MM-DD date, or ``today`` as the current UTC date."""
    return today() if text == "today" else date.fromisoformat(text)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse KEY=VALUE into a key-value pair."""
    key, value = text.split("=", 1)
    return key, value


def key_value_option(flag: str, text: str) -> Options:
    """Define a repeatable KEY=VALUE option."""
    return option(
        flag, text, type=setting, action="append", default=[], metavar="KEY=VALUE"
    )


ADDRESS_HELP = "kafka://SERVERS/TOPIC, a topic's folder, queue:FOLDER, queue+FORMAT:NAME or generated:N"

TRANSPORT_OPTIONS = key_value_option(
    "--option", "for the transport's reader, e.g. maxOffsetsPerTrigger=N"
)
INPUT_OPTIONS = required("--input", ADDRESS_HELP) | TRANSPORT_OPTIONS
OUTPUT_OPTIONS = required(
    "--output", "kafka://SERVERS/TOPIC or a folder"
) | key_value_option("--output-option", "for the output topic's writer")
POSTS_OPTIONS = required(
    "--posts",
    "a warehouse table, Parquet files of scored posts, table:NAME or connector:FORMAT",
) | key_value_option("--posts-option", "for that connector")
COMMITS_OPTIONS = required("--commits", "Parquet files of the readers' offset commits")
TABLE_OPTIONS = required("--table", "the folder of the table to write")
WAREHOUSE_NAME_OPTIONS = option(
    "--name", "keep the warehouse table published under this catalog name"
)
WAREHOUSE_OPTIONS = TABLE_OPTIONS | WAREHOUSE_NAME_OPTIONS
QUARANTINE_OPTIONS = required(
    "--quarantine", "the folder of the table for rejected messages"
)
LEXICON_OPTIONS = option(
    "--lexicon", "a table of term, kind and weight (default: a small English one)"
)
RESULT_OPTIONS = option(
    "--save", "write the result to this new Parquet folder"
) | option("--rows", "how many rows to show otherwise", type=int, default=40)
STREAM_OPTIONS = (
    required("--checkpoint", "the folder that records the job's progress")
    | option(
        "--start",
        "where a new job begins",
        choices=["latest", "earliest"],
        default="latest",
    )
    | option("--drain", "process what is available, then stop", action="store_true")
    | option("--interval", "the time between batches, e.g. '15 seconds'")
    | option("--state-partitions", "how many tasks share a new job's state", type=int)
)
SCORER_OPTIONS = (
    LEXICON_OPTIONS
    | option(
        "--full-rules", "add idioms, emoticons and special cases", action="store_true"
    )
    | option("--model", "score with this saved model instead")
    | option("--registry", "score with this registry's promoted model, if it has one")
    | option("--scorer", "score with the function that MODULE:FACTORY returns instead")
)


def resolve_source(spark: SparkSession, address: str, args: Namespace) -> MessageSource:
    """Resolve an address to a source; ``generated:N`` produces N synthetic posts per batch."""
    if address.startswith("generated:"):
        seed = int(dict(args.option).get("seed", 0))
        return GeneratedTopic(spark, seed, int(address.removeprefix("generated:")))
    return open_transport(spark, address, dict(args.option))


def resolve_topic(
    spark: SparkSession, address: str, options: list[tuple[str, str]]
) -> Topic:
    """Resolve an address to a topic, for jobs that read an entire topic or write to one."""
    transport = open_transport(spark, address, dict(options))
    if isinstance(transport, Subscription):
        raise SystemExit(f"this command needs a topic, and {address} is a subscription")
    return transport


def build_stream_settings(args: Namespace) -> StreamSettings:
    """Build the stream settings from the CLI arguments."""
    return StreamSettings(
        args.checkpoint, args.start, args.drain, args.interval, args.state_partitions
    )


def load_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load all messages retained in the input topic."""
    return resolve_topic(spark, args.input, args.option).read()


def load_commits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the consumer offset commits."""
    return read_table(spark, args.commits, OFFSET_COMMIT_SCHEMA)


def load_posts(
    spark: SparkSession, args: Namespace, days: list[date] | None = None
) -> DataFrame:
    """Load scored posts. For a warehouse table path, prune partitions to ``days``."""
    scheme, _, name = args.posts.partition(":")
    if scheme == "table":
        return spark.table(name)
    if scheme == "connector":
        return Connector(name, dict(args.posts_option)).read(spark)
    return read_table(spark, args.posts, STORED_POST_SCHEMA, days)


def get_warehouse_table(
    spark: SparkSession, args: Namespace, schema: str = STORED_POST_SCHEMA
) -> DayTable:
    """Return the target warehouse table."""
    return DayTable(spark, args.table, schema, name=args.name)


def load_lexicon_terms(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the lexicon terms, defaulting to the built-in English lexicon."""
    return (
        read_table(spark, args.lexicon, LEXICON_TERM_SCHEMA)
        if args.lexicon
        else load_english_terms(spark)
    )


def build_scorer(spark: SparkSession, args: Namespace) -> Scorer:
    """Build the scorer selected by the CLI arguments."""
    if sum(map(bool, (args.scorer, args.model, args.registry))) > 1:
        raise SystemExit("give at most one of --scorer, --model and --registry")
    if args.scorer:
        return build_custom_scorer(pkgutil.resolve_name(args.scorer))
    if args.model:
        return SentimentModel.load(args.model).score
    scorer_factory = full_rules_scorer if args.full_rules else lexicon_scorer
    scorer = scorer_factory(Lexicon(load_lexicon_terms(spark, args)))
    return (
        ModelRegistry(spark, args.registry).current_scorer(scorer)
        if args.registry
        else scorer
    )
