"""Tests for line deduplication against a brute-force scan of all runs of consecutive lines."""

import random
from collections import Counter

import pytest

from moodwire.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import EDGE_CASE_ROWS, documents, rank, with_conflicting_columns
from tests.support import assert_same_rows, rows


def reference_line_dedup(docs, min_lines, min_bytes, min_docs):
    seen_runs = set()
    seen_lines = set()
    doc_freq = Counter()
    results = {}
    for _, text in set(docs):
        doc_freq.update({line.strip(" \t\r") for line in (text or "").split("\n")})
    for doc_id, text in sorted(set(docs), key=lambda row: rank(row[0])):
        lines = [] if text is None else text.split("\n")
        non_blank = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank) if min_lines > 1 else first + 1):
                run = tuple(line for _, line in non_blank[first : last + 1])
                meets_threshold = (
                    len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
                )
                if meets_threshold and run in seen_runs:
                    removed |= set(range(non_blank[first][0], non_blank[last][0] + 1))
                seen_runs.add(run)
        for i, line in non_blank:
            if line in seen_lines and doc_freq[line] >= min_docs:
                removed.add(i)
            seen_lines.add(line)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            len(removed),
        )
    return [results[row] for row in docs]


# No line appears in 1,000 documents, so those cases test only the removal of repeated runs.
# Some lines do reach the 55-document threshold.
@pytest.mark.parametrize(
    "limits",
    [
        (3, 200, 1000),
        (4, 9, 1000),
        (1, 200, 1000),
        (3, 200, 5),
        (4, 9, 55),
        (3, 200, 1),
    ],
)
def test_matches_reference_on_random_lines(limits):
    rng = random.Random(limits[0])
    lines = ["a", "b", "c", " c\r", "dd", "éé", "a long line", "f", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(120)]
    docs = [*enumerate(texts), (7, texts[7]), *EDGE_CASE_ROWS]
    deduped_df = remove_repeated_lines(
        with_conflicting_columns(documents(docs), "n_lines"), *limits
    )
    assert_same_rows(
        rows(deduped_df, "doc_id", "text", "n_lines", "n_removed_lines"),
        reference_line_dedup(docs, *limits),
    )


def test_removes_entire_duplicate_runs_and_drops_emptied_documents():
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    docs = [
        (1, long_text),
        (2, f"head\n{long_text}\ntail"),
        (3, "line 1\nline 2\nonly two lines repeat"),
        (4, "line 5\n\nline 6\nline 7\n"),
        (5, None),
        (6, ""),
        (None, "no id\nline 1\nline 2\nline 3"),
    ]
    docs_df = with_conflicting_columns(
        documents(docs), "n_removed_lines", "doc_rank", "numbers"
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [docs[0], (2, "head\ntail"), docs[2], *docs[4:6], (None, "no id")]
    assert_same_rows(rows(deduped_df, "doc_id", "text"), expected)


def test_keeps_only_first_occurrence_of_frequent_line():
    docs = [(n, f"start {n}\n footer\nend {n}\nfooter") for n in range(5)]
    deduped_df = drop_repeated_lines(documents([(None, "footer"), *reversed(docs)]))
    docs_without_footer = [(n, f"start {n}\nend {n}") for n in range(1, 5)]
    assert_same_rows(
        rows(deduped_df), [(0, "start 0\n footer\nend 0"), *docs_without_footer]
    )


def test_line_frequency_counts_distinct_documents_not_occurrences():
    docs = [(n, f"rare\nown {n}\nrare\nmore {n}\ncommon") for n in range(4)]
    deduped_df = remove_repeated_lines(documents([*docs, docs[0], (4, "common")]))
    expected = [(0, 0), (0, 0), (1, 1), (2, 1), (3, 1), (4, 1)]
    assert_same_rows(rows(deduped_df, "doc_id", "n_removed_lines"), expected)


def test_handles_empty_input():
    assert rows(remove_repeated_lines(documents([]))) == []
