"""Monitoring queries and dashboard metrics over scored posts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.labels import is_negative, is_positive, sentiment_label
from moodwire.functions.text import text_preview
from moodwire.functions.times import midnight, today, utc_date
from moodwire.operators.joins import join_lookup
from moodwire.operators.ordered import top_n_per_group

HISTOGRAM_BINS = 20

_BUCKETS_PER_RANK = 4


def with_event_date(posts: DataFrame) -> DataFrame:
    """Add the UTC date of ``timestamp``, unless the table is already partitioned by it."""
    if "event_date" in posts.columns:
        return posts
    return posts.withColumn("event_date", utc_date("timestamp"))


def filter_day(posts: DataFrame, day: date | None = None) -> DataFrame:
    """Filter posts to one UTC day, today by default, with a predicate that can be pushed down."""
    day = day or today()
    if "event_date" in posts.columns:
        return posts.filter(F.col("event_date") == day)
    event_time = F.col("timestamp")
    return posts.filter(
        (event_time >= midnight(day)) & (event_time < midnight(day + timedelta(1)))
    )


def summarize(posts: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count posts in total and by score sign, for a batch or streaming DataFrame."""
    return posts.groupBy(*by).agg(
        F.count("*").alias("total_records"),
        F.count_if(is_positive(threshold=0)).alias("positive"),
        F.count_if(is_negative(threshold=0)).alias("negative"),
        F.avg("sentiment_score").alias("mean_score"),
        F.max("processed_at").alias("last_processed"),
    )


def daily_summary(
    posts: DataFrame, day: date | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one day's total, positive and negative post counts and latest processing time."""
    return summarize(filter_day(posts, day), by).drop("mean_score")


def sentiment_distribution(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``posts`` per label and compute each label's ``share`` of the group."""
    counts = posts.groupBy(*by, sentiment_label().alias("label")).agg(
        F.count("*").alias("posts")
    )
    return counts.withColumn(
        "share", F.col("posts") / F.sum("posts").over(Window.partitionBy(*by))
    )


def polarity_gauge(posts: DataFrame) -> DataFrame:
    """Compute the post count and mean score overall, by day, by platform and by both."""
    # Pre-aggregate so that the cube does not replicate every post once per grouping set.
    pre_aggregated = (
        with_event_date(posts)
        .groupBy("event_date", "platform")
        .agg(F.count("*").alias("posts"), F.sum("sentiment_score").alias("score_sum"))
    )
    # A zero-count placeholder ensures that empty input still produces a grand total row.
    placeholder = posts.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("posts")
    )
    levels = F.array(*map(F.lit, ("day_platform", "day", "platform", "all")))
    cubed = (
        pre_aggregated.unionByName(placeholder, allowMissingColumns=True)
        .cube("event_date", "platform")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("posts").alias("total_posts"),
            F.try_divide(F.sum("score_sum"), F.sum("posts")).alias("mean_score"),
        )
    )
    is_nonempty_or_total = (F.col("total_posts") > 0) | (F.col("level") == "all")
    return cubed.filter(is_nonempty_or_total).select(
        "level", "event_date", "platform", "total_posts", "mean_score"
    )


def score_histogram(posts: DataFrame, by: Sequence[str] = ("platform",)) -> DataFrame:
    """Count scores per group in 20 bins of width 0.1, keeping empty bins; the last includes 1."""
    # Cast to decimal: as doubles, boundary scores such as 0.3 would fall into the previous bin.
    bin_index = F.floor((F.col("sentiment_score").cast("decimal(5, 4)") + 1) * 10)
    score_bin = F.least(bin_index, F.lit(HISTOGRAM_BINS - 1)).cast("int").alias("bin")
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
        "filled"
    )
    bins = (
        posts.groupBy(*by, score_bin)
        .count()
        .groupBy(*by)
        .agg(counts_by_bin)
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(HISTOGRAM_BINS - 1))))
        .select(
            *by, "bin", F.zeroifnull(F.try_element_at("filled", "bin")).alias("posts")
        )
    )
    window = Window.partitionBy(*by)
    running_total = F.sum("posts").over(window.orderBy("bin"))
    return bins.withColumn(
        "cumulative_share", F.try_divide(running_total, F.sum("posts").over(window))
    )


def most_polar_posts(posts: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's most positive and most negative posts, deduplicated by id."""
    group_keys = ["event_date", "label"]
    polar_posts = with_event_date(
        posts.filter(is_positive() | is_negative())
    ).withColumns({"label": sentiment_label(), "weakness": -F.abs("sentiment_score")})
    strongest_per_id = (
        _filter_top_n_candidates(polar_posts, group_keys, count)
        .groupBy(*group_keys, "id")
        .agg(
            F.min(F.struct("weakness", "text", "user", "sentiment_score")).alias("post")
        )
        .select(*group_keys, "id", "post.*")
    )
    ranked = top_n_per_group(strongest_per_id, group_keys, ["weakness", "id"], count)
    preview = text_preview("text").alias("preview")
    return ranked.select(
        *group_keys, "position", "id", "user", "sentiment_score", preview
    )


def _filter_top_n_candidates(
    polar_posts: DataFrame, group_keys: Sequence[str], count: int
) -> DataFrame:
    """Prune rows that cannot rank in the top ``count``, to avoid shuffling their text.

    Ids are hashed into buckets. The top rows of the best ``count`` buckets have distinct ids, so
    no row with a lower absolute score can qualify. A group with fewer buckets keeps all its rows.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(_BUCKETS_PER_RANK * count))
    bucket_minima = polar_posts.groupBy(*group_keys, bucket).agg(
        F.min("weakness").alias("bar")
    )
    thresholds = top_n_per_group(bucket_minima, group_keys, ["bar"], count).filter(
        F.col("position") == count
    )
    with_threshold = join_lookup(
        polar_posts, thresholds.select(*group_keys, "bar"), group_keys, "left"
    )
    return with_threshold.filter(F.isnull("bar") | (F.col("weakness") <= F.col("bar")))
