"""Run a corpus operator on Parquet input and write the result as Parquet."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from moodwire.cli.options import CommandRegistry, option, required, key_value_option
from moodwire.llm import decontamination, line_dedup, packing, sharding, substring_dedup
from moodwire.llm.chat_layouts import parse_chat_turns
from moodwire.llm.chat_template import format_chats
from moodwire.llm.licenses import scan_licenses
from moodwire.llm.minhash import SimilarityConfig
from moodwire.llm.near_dedup import drop_near_duplicates
from moodwire.llm.quality import filter_quality, fit_quality_model
from moodwire.llm.token_counts import count_tokens
from moodwire.llm.tokenization import BroadcastTokenizer
from moodwire.session import build_session

COMMANDS = CommandRegistry()

_PATH_OPTIONS = required("--input", "Parquet files of documents") | required(
    "--output", "a new folder"
)
_TOKENIZER_OPTIONS = option(
    "--tokenizer", "a .json or .model tokenizer (default: from TOKENIZER_DIR)"
)


def _number(flag: str, help_text: str, default: int):
    return option(flag, f"{help_text} (default: {default})", type=int, default=default)


@COMMANDS.taking(
    required("--labels", "Parquet files of doc_id, trusted and optionally toxic")
)
def quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Filter documents using the base rules and a quality model trained on the labels."""
    labels_df = docs.sparkSession.read.parquet(args.labels)
    return filter_quality(docs, fit_quality_model(docs, labels_df))


@COMMANDS.taking(
    _number("--min-lines", "the lines that make a run", line_dedup.MIN_LINES)
    | _number("--min-bytes", "or the bytes that do", line_dedup.MIN_BYTES)
    | _number(
        "--min-docs",
        "the documents that make a single line common",
        line_dedup.MIN_DOCS,
    )
)
def dedup_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate runs of lines and frequent single lines, keeping the first occurrence."""
    return line_dedup.drop_repeated_lines(
        docs, min_lines=args.min_lines, min_bytes=args.min_bytes, min_docs=args.min_docs
    )


@COMMANDS.taking(
    _number("--min-bytes", "the shortest repeat", substring_dedup.MIN_BYTES)
)
def dedup_substrings(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add a copy of each text with previously seen byte substrings removed."""
    return substring_dedup.remove_repeated_substrings(docs, args.min_bytes).drop(
        "kept_bytes"
    )


@COMMANDS.taking(
    _number("--shingle-words", "the words in a shingle", SimilarityConfig.shingle_words)
)
def dedup_near(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(args.shingle_words))


@COMMANDS.taking(
    required("--benchmark", "Parquet files of item_id and text")
    | _number("--window", "the words that make a match", decontamination.WINDOW_WORDS)
)
def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents with high benchmark overlap and remove matching spans from the rest."""
    benchmark_df = docs.sparkSession.read.parquet(args.benchmark)
    return decontamination.decontaminate(docs, benchmark_df, window=args.window)


@COMMANDS.taking({})
def licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add the licenses that each document names or quotes."""
    return scan_licenses(docs)


@COMMANDS.taking(_TOKENIZER_OPTIONS)
def tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's token count."""
    return count_tokens(docs, BroadcastTokenizer(docs.sparkSession, args.tokenizer))


@COMMANDS.taking(option("--column", "the column of JSON records", default="record"))
def chats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add the training text and loss mask for chat records in any supported layout."""
    return format_chats(parse_chat_turns(docs, args.column)).drop("turns")


@COMMANDS.taking(
    _TOKENIZER_OPTIONS
    | _number("--window", "the tokens in a window", packing.WINDOW_TOKENS)
    | _number("--windows-per-round", "how many windows meet the mixture together", 1)
    | _number("--end-id", "the id that ends a document", 0)
    | key_value_option("--weight", "a source's weight in the mixture")
)
def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Pack documents into full training windows with a weighted mixture of sources."""
    tokenizer = BroadcastTokenizer(docs.sparkSession, args.tokenizer)
    weights = {source: float(weight) for source, weight in args.weight}
    segments_df = packing.pack_documents(
        docs, tokenizer, weights, args.window, args.end_id, args.windows_per_round
    )
    return packing.assemble_sequences(segments_df, args.window, pad_id=args.end_id)


@COMMANDS.taking(
    _number("--max-bytes", "the most text in a shard", sharding.SHARD_BYTES)
)
def shard(docs: DataFrame, args: Namespace) -> None:
    """Write the documents as shards of bounded size."""
    sharding.write_shards(docs, args.output, args.max_bytes)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result."""
    parser = ArgumentParser(prog="moodwire.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag, settings in (_PATH_OPTIONS | options).items():
            subparser.add_argument(flag, **settings)
    args = parser.parse_args(argv)
    spark = build_session(f"moodwire {args.command}")
    result_df = args.job(spark.read.parquet(args.input), args)
    if result_df is not None:
        result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
