"""Deduplication of repeated runs of lines using winnowing (Schleimer et al., 2003).

A window starts at every line and has the minimum length that qualifies as a run. Its smallest line
hash is selected as a fingerprint, so identical runs always share a fingerprint at the same offset.
Positions with duplicate fingerprints are extended in both directions and grouped by the hash of the
resulting span. This finds the first occurrence of every run without pairwise comparisons.

Boilerplate is often a single line that is too short to fill a window, so each line's exact document
frequency is also computed, and frequent lines are removed individually.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.expressions import let
from moodwire.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    filter_duplicate_keys,
    row_key_columns,
    save,
    temp_column_name,
)

MIN_LINES = 3
MIN_BYTES = 200
MIN_DOCS = 5

_TRIM_CHARS = " \t\r\x0b\x0c"
_SPAN_COLUMNS = [*ROW_KEY, "first", "last"]


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_bytes: int = MIN_BYTES,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Remove duplicate runs of lines and common lines from ``text``, keeping the first occurrence.

    A run has at least ``min_lines`` lines, or fewer lines totalling at least ``min_bytes``. Lines
    are trimmed before comparison. Blank lines are not counted and are removed only from inside a
    removed run; with ``min_lines=1``, duplicates are removed line by line and all blank lines are
    kept. Occurrences are ordered by ``doc_id``, then text hash, then line number. Rows with the
    same id and text are not treated as duplicates of each other.

    A line of any length is common if it occurs in at least ``min_docs`` documents. A less frequent
    line outside any duplicate run is treated as a coincidental repeat and kept.

    Adds ``n_lines`` and ``n_removed_lines``. A null text has no lines and stays null, and a text
    with all its lines removed becomes an empty string.
    """
    if min(min_lines, min_bytes) < 1:
        raise ValueError("a run must hold at least one line and one byte")
    if min_docs < 1:
        raise ValueError("a common line must be in at least one document")
    positions = save(_line_positions(docs, min_lines, min_bytes), "line-fingerprints")
    matched = filter_duplicate_keys(positions.filter("selected"), "fingerprint")
    runs = save(_extend_to_spans(matched, min_lines), "line-runs")
    duplicates = (
        _find_duplicate_spans(runs, "run")
        .select(*_SPAN_COLUMNS)
        .union(_find_common_line_duplicates(positions, min_docs))
    )
    line_numbers = F.array_distinct(
        F.flatten(F.collect_list(F.sequence("first", "last")))
    )

    temp_col = temp_column_name()
    deletions = duplicates.groupBy(*ROW_KEY).agg(line_numbers.alias("numbers"))
    to_remove = F.col(temp_col)["numbers"]
    lines = F.split("text", "\n")
    columns = {
        "text": F.when(to_remove.isNull(), F.col("text")).otherwise(
            _remove_lines(lines, to_remove)
        ),
        "n_lines": F.zeroifnull(F.array_size(lines)).cast("long"),
        "n_removed_lines": F.zeroifnull(F.array_size(to_remove)).cast("long"),
    }
    return (
        join_on_row_key(docs, deletions, temp_col).withColumns(columns).drop(temp_col)
    )


def drop_repeated_lines(docs: DataFrame, **thresholds) -> DataFrame:
    """Apply :func:`remove_repeated_lines`, drop rows it leaves blank and keep the input columns."""
    packed = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    became_blank = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    deduped = remove_repeated_lines(packed, **thresholds).filter(~became_blank)
    return deduped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _find_duplicate_spans(spans: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return all but the earliest span for each key, with the given per-key aggregates."""
    position = F.struct(*ROW_KEY, "first")
    duplicates = filter_duplicate_keys(
        spans, key, F.min(position).alias("earliest"), *aggregates
    )
    return duplicates.filter(position > F.col("earliest"))


def _find_common_line_duplicates(positions: DataFrame, min_docs: int) -> DataFrame:
    """Return single-line spans for repeats of lines found in at least ``min_docs`` documents."""
    bounds = (F.col("number").alias(name) for name in ("first", "last"))
    lines = positions.select(*ROW_KEY, *bounds, F.col("fingerprint").alias("line"))
    duplicates = _find_duplicate_spans(
        lines, "line", F.count_distinct(*ROW_KEY).alias("documents")
    )
    return duplicates.filter(F.col("documents") >= min_docs).select(*_SPAN_COLUMNS)


def _line_positions(docs: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return one row per non-blank line, with its context and any windows that selected it."""
    radius = min_lines - 1

    def to_line_struct(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_TRIM_CHARS))
        line_hash = F.xxhash64(trimmed)
        size = F.octet_length(trimmed)
        return F.struct(
            line_number.alias("number"), line_hash.alias("hash"), size.alias("size")
        )

    def build_contexts(lines: Column) -> Column:
        shifts = range(-radius, radius + 1)
        return F.transform(
            lines, lambda _, i: F.array(*(F.get(lines, i + s) for s in shifts))
        )

    lines = F.filter(
        F.transform(F.split("text", "\n"), to_line_struct),
        lambda line: line["size"] > 0,
    )
    rows = docs.select(*row_key_columns(), let(lines, build_contexts).alias("lines"))
    rows = rows.select(*ROW_KEY, F.explode_outer("lines").alias("around"))
    context = [F.col("around")[i] for i in range(2 * radius + 1)]
    window_ends = [
        _selecting_window_end(context, first, min_bytes) for first in range(min_lines)
    ]
    return rows.filter("around IS NOT NULL").select(
        *ROW_KEY,
        context[radius]["hash"].alias("fingerprint"),
        context[radius]["number"].alias("number"),
        F.coalesce(*window_ends).isNotNull().alias("selected"),
        F.col("around.hash").alias("hashes"),
        F.col("around.number").alias("numbers"),
        F.array(*window_ends).alias("window_ends"),
    )


def _selecting_window_end(context: list[Column], first: int, min_bytes: int) -> Column:
    """Return the end index of the window starting at ``first``.

    The result is null unless the middle line of ``context`` is the window's rightmost minimum hash.
    """
    middle = len(context) // 2
    middle_hash = context[middle]["hash"]
    size = F.lit(0).cast("long")
    end = F.when(F.lit(False), None)
    for last in range(first, first + middle + 1):
        size += context[last]["size"]
        is_complete = size >= (1 if last == first + middle else min_bytes)
        left_checks = [line["hash"] >= middle_hash for line in context[first:middle]]
        right_checks = [
            line["hash"] > middle_hash for line in context[middle + 1 : last + 1]
        ]
        is_selected = reduce(and_, left_checks + right_checks, F.lit(last >= middle))
        end = end.when(is_complete, F.when(is_selected, last))
    return end


def _extend_to_spans(positions: DataFrame, min_lines: int) -> DataFrame:
    """Expand each position into spans from its window's start to every end at or past the window's.

    Spans are capped at ``min_lines`` lines; a longer run is fully covered by overlapping spans.
    """
    spans = [
        F.when(
            F.col("window_ends")[first] <= last,
            F.struct(
                F.xxhash64(F.slice("hashes", first + 1, last - first + 1)).alias("run"),
                F.col("numbers")[first].alias("first"),
                F.col("numbers")[last].alias("last"),
            ),
        )
        for first in range(min_lines)
        for last in range(min_lines - 1, first + min_lines)
    ]
    return positions.select(*ROW_KEY, F.inline(F.array(*spans))).filter(
        "last IS NOT NULL"
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    return let(lines, join_remaining)
