"""Lexicon maintenance reports: term impact, coverage gaps and scorer comparison."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.expressions import let
from moodwire.functions.labels import LABELS, sentiment_label
from moodwire.functions.rules import score_term_values, term_values
from moodwire.functions.text import tokens, words
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.parsing import parse_json_fields
from moodwire.operators.scoring import Scorer


def compute_scorer_agreement(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return a confusion matrix of stored versus rescored labels, with one row per label pair."""
    rescored = scorer(posts.select("text", F.col("sentiment_score").alias("stored")))
    transitions = rescored.groupBy(
        sentiment_label("stored").alias("stored_label"),
        sentiment_label().alias("new_label"),
    ).agg(
        F.count("*").alias("posts"),
        F.avg(F.abs(F.col("sentiment_score") - F.col("stored"))).alias(
            "mean_abs_change"
        ),
    )
    all_labels = F.explode(F.lit(list(LABELS)))
    label_pairs = (
        posts.sparkSession.range(1, numPartitions=1)
        .select(all_labels.alias("stored_label"))
        .withColumn("new_label", all_labels)
    )
    share = F.try_divide(
        "posts", F.sum("posts").over(Window.partitionBy("stored_label"))
    )
    return (
        label_pairs.join(transitions, ["stored_label", "new_label"], "left")
        .fillna({"posts": 0})
        .select(
            "stored_label",
            "new_label",
            "posts",
            share.alias("share"),
            "mean_abs_change",
        )
    )


def sentiment_drivers(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate each term's sentiment contribution and polarity reversals per platform."""
    value_columns = {"values": term_values(F.col("text"), lexicon.weight_of)}
    with_values = lexicon.with_columns(
        posts.select("platform", "text"), words("text"), value_columns
    )
    occurrences = with_values.select(
        "platform", _explode_term_occurrences(F.col("values"), lambda x: x["term"])
    )
    return occurrences.groupBy("platform", F.col("use.term").alias("term")).agg(
        F.count("*").alias("occurrences"),
        F.count_if("is_first").alias("posts"),
        F.count_if(F.col("use.value") * F.col("use.weight") < 0).alias("reversed"),
        F.sum("use.value").alias("total_value"),
    )


def compute_coverage_by_language(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute lexicon coverage per declared language, counting each message once."""
    text = F.col("text")
    messages = parse_json_fields(
        deliveries, {"text": "STRING", "lang": "STRING"}
    ).filter(text.isNotNull())
    value_columns = {"values": term_values(text, lexicon.weight_of)}
    # Deduplicate redeliveries after computing the metrics to avoid shuffling the text.
    message_metrics = (
        lexicon.with_columns(
            messages.select("message_id", "lang", "text"), words(text), value_columns
        )
        .select(
            "message_id",
            F.lower("lang").alias("lang"),
            F.size(tokens(text)).alias("tokens"),
            F.size("values").alias("matches"),
            score_term_values(F.col("values"), text).alias("score"),
        )
        .distinct()
    )
    return message_metrics.groupBy("lang").agg(
        F.count("*").alias("messages"),
        F.sum("tokens").alias("tokens"),
        F.sum("matches").alias("valence_tokens"),
        F.count_if(F.col("matches") == 0).alias("unmatched"),
        F.avg("score").alias("mean_score"),
    )


def find_unknown_terms(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return words missing from ``terms``, with usage counts and the mean score of their posts."""
    occurrences = posts.select(
        "user",
        "timestamp",
        "sentiment_score",
        _explode_term_occurrences(words("text"), lambda word: word),
    )
    vocabulary = occurrences.groupBy(F.col("use").alias("term")).agg(
        F.count("*").alias("occurrences"),
        F.count_if("is_first").alias("posts"),
        F.count_distinct("user").alias("users"),
        F.avg(F.when(F.col("is_first"), F.col("sentiment_score"))).alias("mean_score"),
        F.min("timestamp").alias("first_seen"),
    )
    return vocabulary.join(terms, "term", "anti")


def _explode_term_occurrences(
    occurrences: Column, get_term: Callable[[Column], Column]
) -> Column:
    """Explode the array into ``use`` rows, flagging one occurrence of each term as ``is_first``.

    Counting the flags gives the number of posts without needing a post key or a shuffle on it.
    """

    def flag_first_occurrences(sorted_items: Column) -> Column:
        def flag_occurrence(item: Column, index: Column) -> Column:
            is_duplicate = get_term(item).eqNullSafe(
                get_term(F.get(sorted_items, index - 1))
            )
            return F.struct(item.alias("use"), (~is_duplicate).alias("is_first"))

        return F.transform(sorted_items, flag_occurrence)

    return F.inline(let(F.sort_array(occurrences), flag_first_occurrences))
