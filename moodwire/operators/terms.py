"""Term analytics for posts: hashtags, frequent terms and trending terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.labels import is_negative, is_positive, sentiment_label
from moodwire.functions.text import hashtags, tokens, words
from moodwire.operators.ordered import top_n_per_group
from moodwire.operators.reports import with_event_date

_SALT_BUCKETS_PER_HOT_TERM = 100


def hashtag_sentiment(posts: DataFrame) -> DataFrame:
    """Aggregate post, user and sentiment metrics by hashtag, counting a post once per tag."""
    post_tags = posts.select(
        "user", "sentiment_score", F.explode(hashtags("text")).alias("tag")
    )
    return post_tags.groupBy("tag").agg(
        F.count("*").alias("posts"),
        F.count_distinct("user").alias("users"),
        F.count_if(is_positive()).alias("positive"),
        F.count_if(is_negative()).alias("negative"),
        F.avg("sentiment_score").alias("mean_score"),
    )


def rising_complaint_terms(posts: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top trending terms in negative posts, relative to the prior seven days.

    ``rise`` is the ratio of the day's post count to the prior week's daily mean, with add-one
    smoothing on both.
    """
    daily_counts = (
        with_event_date(posts.filter(is_negative()))
        .select("event_date", F.explode(F.array_distinct(words("text"))).alias("term"))
        .groupBy("event_date", "term")
        .agg(F.count("*").alias("posts"))
    )
    # Each term has at most one row per day here, so common terms do not skew the window.
    prior_week = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-7, -1)
    )
    counts = daily_counts.withColumn(
        "prior_posts", F.zeroifnull(F.sum("posts").over(prior_week))
    )
    growth = counts.withColumn(
        "rise", 7 * (F.col("posts") + 1) / (F.col("prior_posts") + 7)
    )
    order_by = [F.desc("rise"), F.desc("posts"), "term"]
    top_terms = top_n_per_group(growth, ["event_date"], order_by, count)
    return top_terms.select(
        "event_date", "position", "term", "posts", "prior_posts", "rise"
    )


def frequent_terms(posts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the terms that account for at least ``min_share`` of a label's tokens.

    Finds heavy hitters in two passes to avoid aggregating the full vocabulary. The first counts
    tokens in a fixed number of hash buckets; a frequent term must be in a frequent bucket, and a
    label has at most ``1 / min_share`` of those. The second counts their terms exactly.
    """
    num_buckets = round(_SALT_BUCKETS_PER_HOT_TERM / min_share)
    hashed_tokens = (
        posts.select(sentiment_label().alias("label"), "text")
        .select("label", F.explode(tokens("text")).alias("term"))
        .withColumn("term", F.lower("term"))
        .withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(num_buckets)))
    )
    is_frequent = F.col("occurrences") / F.col("total_tokens") >= min_share
    frequent_buckets = (
        hashed_tokens.groupBy("label", "bucket")
        .agg(F.count("*").alias("occurrences"))
        .withColumn(
            "total_tokens", F.sum("occurrences").over(Window.partitionBy("label"))
        )
        .filter(is_frequent)
        .drop("occurrences")
    )
    return (
        hashed_tokens.join(F.broadcast(frequent_buckets), ["label", "bucket"])
        .groupBy("label", "term")
        .agg(
            F.count("*").alias("occurrences"),
            F.max("total_tokens").alias("total_tokens"),
        )
        .filter(is_frequent)
    )
