"""Tests that operators that persist intermediate tables return the same rows after task retries."""

import pytest
from pyspark import TaskContext

from moodwire.llm.line_dedup import remove_repeated_lines
from moodwire.llm.near_dedup import find_near_duplicates
from moodwire.llm.sharding import assign_shards
from moodwire.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, rows

NUM_UNIQUE_TEXTS = 4
TEXTS = [f"{generate_text(seed, 100)[:400]}{seed}" for seed in range(NUM_UNIQUE_TEXTS)]
DOCS = list(enumerate(TEXTS * 3))


def fail_first_task_attempt(df):
    """Wrap the DataFrame so each task's first attempt fails after emitting all of its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.coalesce(2).mapInArrow(yield_then_fail_once, df.schema)


@pytest.mark.parametrize(
    "operator, column, expected",
    [
        (
            remove_repeated_lines,
            "n_removed_lines",
            lambda doc_id: int(doc_id >= NUM_UNIQUE_TEXTS),
        ),
        (
            remove_repeated_substrings,
            "n_removed",
            lambda doc_id: 401 * (doc_id >= NUM_UNIQUE_TEXTS),
        ),
        (
            find_near_duplicates,
            "component_id",
            lambda doc_id: doc_id % NUM_UNIQUE_TEXTS,
        ),
        (lambda df: assign_shards(df, 401 * len(DOCS)), "shard", lambda doc_id: "s"),
    ],
)
def test_task_retry_does_not_change_output(operator, column, expected):
    actual = rows(operator(fail_first_task_attempt(documents(DOCS))), "doc_id", column)
    assert_same_rows(actual, [(doc_id, expected(doc_id)) for doc_id, _ in DOCS])
