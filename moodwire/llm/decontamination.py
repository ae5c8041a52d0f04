"""Find and remove benchmark passages using a suffix automaton built from the test items.

The automaton is broadcast and the documents are streamed through it, without a shuffle. A
benchmark too large for one broadcast is hash-partitioned, and the matches are joined back to the
documents. The corpus is then scanned twice, regardless of the number of partitions.
"""

from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.expressions import let
from moodwire.llm.arrays import (
    HashTable,
    coverage_mask,
    mix64,
    nonzero_runs,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from moodwire.llm.automaton import SuffixAutomaton
from moodwire.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    row_key_columns,
    save,
    temp_column_name,
    make_text_udf,
)
from moodwire.llm.texts import ALPHANUMERIC, Texts, WordSpans, to_struct_list_array
from moodwire.llm.window_screen import WindowBloomFilter

WINDOW_WORDS = 13
COVERAGE_PERCENT = 5
PART_BYTES = 4 << 20

_MATCHES_SCHEMA = """
    n_words BIGINT, longest_match BIGINT, item_ids ARRAY<STRING>,
    spans ARRAY<STRUCT<first_word: BIGINT, end_word: BIGINT, start: BIGINT, end: BIGINT>>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_percent: float = COVERAGE_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits, with ASCII letters lowercased. A word is a *hit* if it is
    in a match of at least ``window`` words, or in a full match of a shorter item. Adds:

    * ``n_words``, ``n_hit``, and ``longest_match``, the word count of the longest such match;
    * ``item_ids``: the ids of the matched items, as sorted strings;
    * ``hit_spans``: the runs of hit words, as zero-based word and byte ranges;
    * ``contaminated``: whether there are hits and they cover ``coverage_percent`` of the words;
    * ``clean_text``: the text with those spans removed; null stays null.

    Items without words match nothing. An item with a null id produces hits but is not listed, and
    duplicate ids are listed once. Each automaton holds about ``part_bytes`` of item text, which
    bounds the broadcast size and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    matches_col = temp_column_name()
    docs = _with_matches(
        docs, _PartitionedBenchmark(benchmark, window, part_bytes), matches_col
    )
    matches = F.col(matches_col)
    spans = F.col(matches_col)["spans"]
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s.end_word - s.first_word
    )
    columns = {
        "n_words": matches["n_words"],
        "n_hit": n_hit,
        "longest_match": matches["longest_match"],
        "item_ids": matches["item_ids"],
        "hit_spans": spans,
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= coverage_percent * matches["n_words"]),
        "clean_text": _remove_spans(F.col("text"), spans),
    }
    return docs.withColumns(columns).drop(matches_col)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop contaminated documents and remove the hit spans from the rest.

    The result has the columns of ``docs``. ``kwargs`` are passed to :func:`find_contamination`.
    """
    flagged = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, **kwargs
    )
    row = F.col("row").withField("text", F.col("clean_text"))
    return (
        flagged.filter(~F.col("contaminated")).select(row.alias("row")).select("row.*")
    )


class BenchmarkIndex:
    """A suffix automaton over test items, with a mapping from each state to its windows.

    Thousands of items may start with the same instructions. A shared window is stored once, and
    its items are looked up once per text rather than once per occurrence.
    """

    def __init__(self, items: pa.Table, window: int):
        words = _tokenize_words(Texts.of(items["text"]))
        vocabulary, tokens = np.unique(words.hashes, return_inverse=True)
        sequences = [
            tokens[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._item_ids = items["item_id"].to_numpy(zero_copy_only=False)
        self._vocabulary = HashTable.of(vocabulary)
        self._pairs = HashTable.of(
            np.unique(mix64(words.hashes[:-1]) + words.hashes[1:])
        )
        self._automaton = SuffixAutomaton(sequences)

        item_idx = parent_indices(words.counts)
        window_sizes = np.minimum(words.counts, window)
        self._shortest_window = np.full(len(vocabulary), window)
        np.minimum.at(self._shortest_window, tokens, window_sizes[item_idx])

        delimited = np.insert(tokens, words.offsets[1:], -1)
        states, lengths = self._automaton.stream(delimited.tolist(), limit=window)
        states = states[delimited >= 0]
        lengths = lengths[delimited >= 0]
        windows = np.column_stack([states, lengths, item_idx])[
            lengths == window_sizes[item_idx]
        ]
        states, sizes, self._window_items = np.unique(windows.astype("i4"), axis=0).T
        run_starts = np.flatnonzero(run_start_mask(states) | run_start_mask(sizes))
        self._first_item = np.append(run_starts, len(states))
        states = states[run_starts]
        self._window_sizes = sizes[run_starts]
        self._first_window = np.searchsorted(
            states, np.arange(len(self._automaton.links) + 1)
        )
        self._window_link = self._links_to_windows()

    def match(self, texts: Texts) -> dict:
        """Return each text's word count, longest match, matched item ids and hit spans."""
        words = _tokenize_words(texts)
        last, window_idx, lengths = self._occurrences(words)
        text_idx = words.text_of(last)
        sizes = self._window_sizes[window_idx]

        longest_match = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_match, text_idx, lengths)
        order = np.argsort(text_idx)
        bounds = pairwise(
            np.searchsorted(text_idx[order], np.arange(len(texts) + 1)).tolist()
        )
        item_ids = [
            self._items_of(window_idx[order[a:b]]) if a < b else [] for a, b in bounds
        ]

        first, end = nonzero_runs(
            coverage_mask(len(words), last + 1 - sizes, last + 1), words.offsets
        )
        text_idx = words.text_of(first)
        spans = to_struct_list_array(
            np.searchsorted(first, words.offsets),
            first_word=first - words.offsets[text_idx],
            end_word=end - words.offsets[text_idx],
            start=words.starts[first] - texts.offsets[text_idx],
            end=words.ends[end - 1] - texts.offsets[text_idx],
        )
        return {
            "n_words": words.counts,
            "longest_match": longest_match,
            "item_ids": item_ids,
            "spans": spans,
        }

    def _items_of(self, windows: np.ndarray) -> list[str]:
        windows = np.unique(windows)
        starts = self._first_item[windows]
        ends = self._first_item[windows + 1]
        item_idx = np.unique(self._window_items[concat_ranges(starts, ends - starts)])
        return sorted(set(self._item_ids[item_idx]) - {None})

    def _occurrences(self, words: WordSpans) -> np.ndarray:
        """Return each occurrence's last word position, window index and longest match ending there."""
        tokens = self._vocabulary.get(words.hashes)
        positions, restarts = self._worth_streaming(words, tokens)
        delimited = np.insert(tokens[positions], np.flatnonzero(restarts), -1)
        states, lengths = self._automaton.stream(delimited.tolist())
        states = states[delimited >= 0]
        lengths = lengths[delimited >= 0]

        occurrences = [np.zeros((3, 0), np.int64)]
        while len(positions):
            counts = self._first_window[states + 1] - self._first_window[states]
            idx = parent_indices(counts)
            window_idx = concat_ranges(self._first_window[states], counts)
            is_full_match = self._window_sizes[window_idx] <= lengths[idx]
            occurrences.append(
                np.stack([positions[idx], window_idx, lengths[idx]])[:, is_full_match]
            )
            states = self._window_link[states]
            positions = positions[states > 0]
            lengths = lengths[states > 0]
            states = states[states > 0]
        return np.concatenate(occurrences, axis=1)

    def _worth_streaming(
        self, words: WordSpans, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate word positions and a mask of where matching must restart.

        A match cannot span a bigram that appears in no item, so a segment between two such bigrams
        can be skipped if it is shorter than every window containing its words.
        """
        positions = np.flatnonzero(tokens >= 0)
        is_text_start = np.zeros(len(words) + 1, bool)
        is_text_start[words.offsets] = True
        restarts = is_text_start[positions] | (np.diff(positions, prepend=-2) > 1)
        bigram_ends = positions[~restarts]
        bigram_hashes = mix64(words.hashes[bigram_ends - 1]) + words.hashes[bigram_ends]
        restarts[~restarts] = self._pairs.get(bigram_hashes) < 0
        segments = np.cumsum(restarts)
        long_enough = (
            np.bincount(segments)[segments] >= self._shortest_window[tokens[positions]]
        )
        positions = positions[long_enough]
        restarts = restarts[long_enough]
        return positions, restarts | (np.diff(positions, prepend=-2) > 1)

    def _links_to_windows(self) -> np.ndarray:
        """Return each state's nearest suffix-link ancestor that has windows, or 0 if none does."""
        links = self._automaton.links
        has_windows = (np.diff(self._first_window) > 0).tolist()
        nearest = [0] * len(links)
        for state in np.argsort(self._automaton.depths)[1:].tolist():
            nearest[state] = (
                links[state] if has_windows[links[state]] else nearest[links[state]]
            )
        return np.array(nearest, np.int32)


def _tokenize_words(texts: Texts) -> WordSpans:
    return texts.lowered().words(ALPHANUMERIC)


class _PartitionedBenchmark:
    """Benchmark items, hash-partitioned into one or more ``parts`` of about ``part_bytes`` each."""

    def __init__(self, items: DataFrame, window: int, part_bytes: int):
        self._spark = items.sparkSession
        self._window = window
        self._items = items.select(F.col("item_id").cast("string"), "text").distinct()
        total_bytes = F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        self._bytes = self._items.agg(total_bytes).head()[0] or 1
        self.parts = ceil(self._bytes / part_bytes)

    def matches(self, part: int) -> Column:
        """Match ``text`` against the broadcast index of one benchmark partition."""
        index = self._spark.sparkContext.broadcast(
            BenchmarkIndex(self._part(part), self._window)
        )
        return make_text_udf(
            self._spark, lambda texts: index.value.match(texts), _MATCHES_SCHEMA
        )("text")

    def may_match(self, parts: range) -> Column:
        """Test ``text`` against a Bloom filter of ``parts``: few false positives, no false negatives."""
        bloom_filter = WindowBloomFilter(self._window, self._bytes)
        for part in parts:
            bloom_filter.add(_tokenize_words(Texts.of(self._part(part)["text"])))
        broadcast_filter = self._spark.sparkContext.broadcast(bloom_filter)

        def probe_filter(texts: Texts) -> dict:
            return {"passed": broadcast_filter.value.passes(_tokenize_words(texts))}

        return make_text_udf(self._spark, probe_filter, "passed BOOLEAN")("text")[
            "passed"
        ]

    def _part(self, part: int) -> pa.Table:
        partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(self.parts))
        return self._items.filter(partition_id == part).toArrow()


def _with_matches(
    docs: DataFrame, benchmark: _PartitionedBenchmark, output_col: str
) -> DataFrame:
    """Match the first benchmark partition inline, and the rest only against prefiltered candidates."""
    matched = docs.withColumn(output_col, benchmark.matches(0))
    extra_parts = range(1, benchmark.parts)
    if not extra_parts:
        return matched
    candidates = save(
        docs.select(*row_key_columns(), "text").filter(
            benchmark.may_match(extra_parts)
        ),
        "suspects",
    )
    scans = (
        candidates.select(*ROW_KEY, benchmark.matches(part).alias("hits"))
        for part in extra_parts
    )
    extra_hits = [
        save(scan.filter("size(hits.spans) > 0"), "benchmark-hits") for scan in scans
    ]
    hits_col = temp_column_name()
    hits = reduce(DataFrame.union, extra_hits).groupBy(*ROW_KEY)
    matched = join_on_row_key(
        matched, hits.agg(F.collect_set("hits").alias("hits")), hits_col
    )
    merged = F.aggregate(F.col(hits_col)["hits"], F.col(output_col), _merge_matches)
    return matched.withColumn(output_col, F.coalesce(merged, output_col)).drop(hits_col)


def _merge_matches(one: Column, other: Column) -> Column:
    """Combine the matches of two benchmark partitions, merging overlapping or adjacent spans."""

    def add_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        extended = extended.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        should_merge = span["first_word"] <= last["end_word"]
        return F.when(should_merge, merged).otherwise(F.array_append(acc, span))

    spans = F.sort_array(F.concat(one["spans"], other["spans"]))
    return F.struct(
        one["n_words"].alias("n_words"),
        F.greatest(one["longest_match"], other["longest_match"]).alias("longest_match"),
        F.sort_array(F.array_union(one["item_ids"], other["item_ids"])).alias(
            "item_ids"
        ),
        F.aggregate(spans, F.slice(spans, 1, 0), add_span).alias("spans"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_gaps(text_bytes: Column) -> Column:
        def extract_gap(span_idx: Column) -> Column:
            start = F.coalesce(F.get(spans, span_idx - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, span_idx)["start"], F.octet_length(text))
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap), ""
        )

    return F.when(F.size(spans) == 0, text).otherwise(
        let(text.cast("binary"), concat_gaps)
    )
