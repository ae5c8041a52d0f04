"""Monthly retraining and the model registry that tracks which scorer is in production."""

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.labels import LABELS, sentiment_label
from moodwire.functions.times import date_literal, utc_date
from moodwire.operators.scoring import Scorer
from moodwire.sources.tables import MergeTable, Table
from moodwire.workspace import cached

MODEL_VERSION_SCHEMA = """
    month_start DATE, train_rows BIGINT, test_rows BIGINT, baseline_accuracy DOUBLE,
    lexicon_accuracy DOUBLE, model_accuracy DOUBLE, promoted BOOLEAN, model STRING,
    trained_at TIMESTAMP
"""

_MAX_CONCURRENT_FITS = 4


@dataclass(frozen=True)
class _BacktestFold:
    """One test month, with the row counts and accuracies that do not need a trained model."""

    month_start: date
    train_rows: int
    test_rows: int
    baseline_accuracy: float
    lexicon_accuracy: float


def _generate_backtest_folds(scored_posts: DataFrame) -> Iterator[_BacktestFold]:
    """Yield a fold for each month whose history has all three labels, using monthly label counts."""
    correct_count = F.count_if(sentiment_label() == F.col("label"))
    label_counts_by_month: dict[date, Counter] = defaultdict(Counter)
    lexicon_correct: Counter = Counter()
    monthly_counts = scored_posts.groupBy("month", "label").agg(
        F.count("*"), correct_count
    )
    for month, label, num_posts, num_correct in monthly_counts.collect():
        label_counts_by_month[month][label] = num_posts
        lexicon_correct[month] += num_correct
    train_counts: Counter = Counter()
    for month, test_counts in sorted(label_counts_by_month.items()):
        if len(train_counts) == len(LABELS):
            majority_label = max(sorted(train_counts), key=train_counts.get)
            test_rows = test_counts.total()
            accuracies = (
                test_counts[majority_label] / test_rows,
                lexicon_correct[month] / test_rows,
            )
            yield _BacktestFold(month, train_counts.total(), test_rows, *accuracies)
        train_counts += test_counts
