"""Lexicon tables of ``term``, ``kind`` and ``weight``, and their user-editable files.

A term is a ``valence`` (it carries sentiment), a ``booster`` or a ``negator``.
"""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from moodwire.functions.expressions import build_map_lookup
from moodwire.functions.text import strip_whitespace
from moodwire.schemas import LEXICON_LINE_SCHEMA, LEXICON_TERM_SCHEMA
from moodwire.sources.tables import Table

TERM_KINDS = ("valence", "booster", "negator")

# Lexicons with up to this many terms are inlined in the query plan.
MAX_INLINE_TERMS = 50_000

MERGED_TERM_SCHEMA = f"{LEXICON_TERM_SCHEMA}, change STRING NOT NULL"
REJECTED_LINE_SCHEMA = f"{LEXICON_LINE_SCHEMA}, problem STRING NOT NULL"

_CHUNKS_PER_TASK = 64
_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"


class Lexicon:
    """A table of unique terms that supports word lookups from column expressions.

    A typical lexicon is inlined in the plan as a literal: scoring is then a projection
    with no join, shuffle or Python UDF. A larger one is joined to the words of each text instead.
    Both give the same results, in batch queries and in streaming queries to any sink.
    """

    def __init__(self, terms: DataFrame, inline_limit: int = MAX_INLINE_TERMS):
        self.terms = terms.select("term", "kind", "weight")
        entries = self.terms.limit(inline_limit + 1).collect()
        self.is_inline = len(entries) <= inline_limit
        self._by_kind = {
            kind: build_map_lookup(
                {
                    term: weight
                    for term, term_kind, weight in entries
                    if term_kind == kind
                },
                "DOUBLE",
            )
            for kind in (TERM_KINDS if self.is_inline else ())
        }

    def weight_of(self, kind: str, word: Column) -> Column:
        """Return the word's weight for this term kind, or null. Use in :meth:`with_columns`."""
        if self.is_inline:
            return self._by_kind[kind](word)
        return F.try_element_at(F.col("_terms")[kind], word)

    def with_columns(
        self, df: DataFrame, words: Column, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add columns that call :meth:`weight_of` on elements of each row's ``words`` array."""
        if self.is_inline:
            return df.withColumns(dict(columns))
        return (
            _with_known_terms(df, words, self.terms)
            .withColumns(dict(columns))
            .drop("_terms")
        )


def _with_known_terms(df: DataFrame, words: Column, terms: DataFrame) -> DataFrame:
    """Add ``_terms``: for each kind, a map from the row's matching words to their weights.

    Rows pass through the join as payloads alongside their exploded words, and are regrouped by
    chunk, a hash bucket within the input partition. The input is therefore read once and needs no
    row key, and since nothing is aggregated, a streaming query stays stateless.
    """
    packed = df.select(
        F.struct("*").alias("row"), F.array_distinct(words).alias("words")
    )
    bucket = F.pmod(F.xxhash64("words"), F.lit(_CHUNKS_PER_TASK))
    chunked = packed.withColumn(
        "chunk", F.concat_ws("/", F.spark_partition_id(), bucket)
    )

    def build_entry(term: Column, payload: Column) -> Column:
        return F.struct(
            term.alias("term"), payload.cast(packed.schema.toNullable()).alias("cargo")
        )

    word_entries = F.transform("words", lambda word: build_entry(word, F.lit(None)))
    entries = F.array_append(
        word_entries, build_entry(F.col("chunk"), F.struct("row", "words"))
    )
    lookup = terms.select("term", F.struct("term", "kind", "weight").alias("known"))
    joined = chunked.select("chunk", F.inline(entries)).join(lookup, "term", "left")
    joined = joined.where("cargo IS NOT NULL OR known IS NOT NULL")
    schema = joined.select(
        "cargo.row", F.array("known").alias("found")
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def attach_matches(chunk: pa.Table) -> pa.Table:
        row, tokens = chunk["cargo"].drop_null().combine_chunks().flatten()
        matches = (
            chunk["known"]
            .take(pc.index_in(tokens.values, chunk["term"]))
            .combine_chunks()
        )
        return pa.table(
            [row, pa.ListArray.from_arrays(tokens.offsets, matches)],
            schema=arrow_schema,
        )

    def build_weight_map(kind: str) -> Column:
        matches = F.filter("found", lambda term: term["kind"] == kind)
        return F.map_from_arrays(matches["term"], matches["weight"]).alias(kind)

    regrouped = joined.groupBy("chunk").applyInArrow(attach_matches, schema)
    return regrouped.select(
        "row.*", F.struct(*map(build_weight_map, TERM_KINDS)).alias("_terms")
    )


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line`` from a hand-edited file, or from each part file in a folder."""
    content = F.regexp_replace("value", r"\A\x{FEFF}|\n\z", "")
    lines = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split(content, "\n"))
    )
    return lines.select(F.col("pos").cast("bigint") + 1, "col").toDF("line_no", "line")


def write_lexicon_file(weights: DataFrame, path: str) -> None:
    """Write ``term`` and ``weight`` to a new folder, in :func:`validate_lexicon_lines` format."""
    weight = F.format_string("%.6f", "weight")
    weights.select(F.concat_ws("\t", "term", weight)).hint("rebalance").write.text(path)


def validate_lexicon_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's ``term`` and ``weight``, recording any validation error in ``problem``.

    A line is a term, a tab and a plain decimal. Padding and extra fields are ignored.
    """
    fields = F.split("line", "\t")
    term = strip_whitespace(F.get(fields, 0))
    raw_weight = strip_whitespace(F.get(fields, 1))
    is_decimal = raw_weight.rlike(_DECIMAL_PATTERN)
    error = (
        F.when(term == "", "no term")
        .when(raw_weight.isNull(), "no weight")
        .when(~is_decimal, "weight is not a plain decimal")
    )
    weight = F.when(is_decimal, raw_weight.try_cast("double"))
    return lines.withColumns(
        {"term": F.lower(term), "weight": weight, "problem": error}
    )


def merge_lexicon(terms: DataFrame, validated_lines: DataFrame) -> DataFrame:
    """Upsert a file's valences into a lexicon; ``change`` is ``added``, ``changed`` or ``kept``.

    If a term has several valid lines, the last one is used.
    """
    updates = (
        validated_lines.where(F.col("problem").isNull())
        .groupBy("term")
        .agg(F.max_by("weight", "line_no").alias("new_weight"))
    )
    has_update = F.col("new_weight").isNotNull()
    differs = (F.col("kind") != "valence") | (F.col("weight") != F.col("new_weight"))
    change = (
        F.when(F.isnull("kind"), "added")
        .when(has_update & differs, "changed")
        .otherwise("kept")
    )
    return terms.join(updates, "term", "full").select(
        "term",
        F.when(has_update, "valence").otherwise(F.col("kind")).alias("kind"),
        F.coalesce("new_weight", "weight").alias("weight"),
        change.alias("change"),
    )


def update_lexicon(terms: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Merge a file's lines into a lexicon, and return the new lexicon as it was written.

    Writes two tables to ``output_dir``: ``terms``, and ``rejected_lines`` for the file's author.
    """
    spark = terms.sparkSession
    validated_lines = validate_lexicon_lines(lines)
    rejected_table = Table(spark, f"{output_dir}/rejected_lines", REJECTED_LINE_SCHEMA)
    rejected_table.replace(validated_lines.where(F.col("problem").isNotNull()))
    terms_table = Table(spark, f"{output_dir}/terms", MERGED_TERM_SCHEMA)
    terms_table.replace(merge_lexicon(terms, validated_lines))
    return terms_table.read()
