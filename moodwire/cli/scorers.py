"""Commands for updating and learning lexicons, training models and evaluating scorers."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodwire.cli.options import (
    LEXICON_OPTIONS,
    POSTS_OPTIONS,
    RESULT_OPTIONS,
    SCORER_OPTIONS,
    CommandRegistry,
    day,
    option,
    load_posts,
    required,
    build_scorer,
    load_lexicon_terms,
)
from moodwire.models.classifier import SentimentModel
from moodwire.models.evaluation import tune_label_threshold
from moodwire.models.propagation import propagate_term_polarity
from moodwire.models.registry import ModelRegistry, retrain_and_promote
from moodwire.models.term_weights import learn_term_weights
from moodwire.operators import lexicon, lexicon_reports
from moodwire.operators.scoring import lexicon_scorer
from moodwire.schemas import LABELED_POST_SCHEMA
from moodwire.sources.tables import read_table

COMMANDS = CommandRegistry()

LABELS_OPTIONS = required("--labels", "Parquet files of labelled posts")


@COMMANDS.taking(
    LEXICON_OPTIONS
    | required("--file", "lines of a term, a tab and a weight")
    | required("--into", "the folder for the tables terms and rejected_lines")
)
def merge_lexicon(spark: SparkSession, args: Namespace) -> None:
    """Merge a file of new and updated valences into a lexicon."""
    lines = lexicon.read_lexicon_file(spark, args.file)
    lexicon.update_lexicon(load_lexicon_terms(spark, args), lines, args.into)


@COMMANDS.taking(LABELS_OPTIONS | required("--file", "the new folder for the lines"))
def learn_lexicon(spark: SparkSession, args: Namespace) -> None:
    """Learn term weights from labelled posts and write them as input for merge-lexicon."""
    lexicon.write_lexicon_file(
        learn_term_weights(_load_labeled_posts(spark, args)), args.file
    )


@COMMANDS.taking(POSTS_OPTIONS | LEXICON_OPTIONS | RESULT_OPTIONS)
def suggest_terms(spark: SparkSession, args: Namespace) -> DataFrame:
    """List out-of-vocabulary terms with their frequency and a suggested polarity."""
    posts = load_posts(spark, args)
    terms = load_lexicon_terms(spark, args)
    polarities = propagate_term_polarity(posts, terms).drop("posts")
    return lexicon_reports.find_unknown_terms(posts, terms).join(polarities, "term")


@COMMANDS.taking(POSTS_OPTIONS | LEXICON_OPTIONS | RESULT_OPTIONS)
def explain_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each lexicon term's contribution to sentiment, by platform."""
    terms = lexicon.Lexicon(load_lexicon_terms(spark, args))
    return lexicon_reports.sentiment_drivers(load_posts(spark, args), terms)


@COMMANDS.taking(POSTS_OPTIONS | SCORER_OPTIONS | RESULT_OPTIONS)
def compare_scorer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the stored labels with those a scorer would assign."""
    return lexicon_reports.compute_scorer_agreement(
        load_posts(spark, args), build_scorer(spark, args)
    )


@COMMANDS.taking(LABELS_OPTIONS | SCORER_OPTIONS | RESULT_OPTIONS)
def tune_threshold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate a scorer on labelled posts at each neutral threshold, most accurate first."""
    metrics = tune_label_threshold(
        _load_labeled_posts(spark, args), build_scorer(spark, args)
    )
    return metrics.orderBy(metrics.correct.desc(), "hundredths")


@COMMANDS.taking(LABELS_OPTIONS | required("--model", "the new folder for the model"))
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a sentiment model on labelled posts."""
    SentimentModel.train(_load_labeled_posts(spark, args)).save(args.model)


@COMMANDS.taking(
    LABELS_OPTIONS
    | required("--registry", "the folder of the model registry")
    | option(
        "--since",
        "skip the months that start before this day",
        type=day,
        default=date.min,
    )
    | LEXICON_OPTIONS
    | RESULT_OPTIONS
)
def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a model for each month and promote those that outperform the lexicon baseline."""
    baseline_scorer = lexicon_scorer(lexicon.Lexicon(load_lexicon_terms(spark, args)))
    registry = ModelRegistry(spark, args.registry)
    retrain_and_promote(
        _load_labeled_posts(spark, args), baseline_scorer, registry, args.since
    )
    return registry.versions.read()


def _load_labeled_posts(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.labels, LABELED_POST_SCHEMA)
