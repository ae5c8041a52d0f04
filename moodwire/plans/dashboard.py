"""Dashboard queries: totals, distributions and trends of the stored posts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodwire.functions import labels
from moodwire.operators import reports, trends
from moodwire.plans import sql
from moodwire.plans.run import RunContext
from moodwire.sources.datasets import stored_posts
from moodwire.streaming import windows

REPORT_DAY = date(2025, 6, 10)


def filter_day(
    spark: SparkSession, data_dir: str, day: date | None = REPORT_DAY
) -> DataFrame:
    """Return the stored posts for one event date; ``None`` means today."""
    return reports.filter_day(stored_posts(spark, data_dir), day)


FILTER_DAY_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT * EXCLUDE (event_date, label, lag) FROM posts WHERE event_date = DATE '2025-06-10'
"""


def daily_summary(
    spark: SparkSession, data_dir: str, day: date | None = REPORT_DAY
) -> DataFrame:
    """Count total, positive and negative posts for one event date; ``None`` means today."""
    return reports.daily_summary(stored_posts(spark, data_dir), day)


DAILY_SUMMARY_SQL = f"""
    SELECT {sql.SIGN_COUNTS_SQL}, max(processed_at) AS last_processed FROM ({FILTER_DAY_SQL})
"""


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment label of each stored post."""
    label = labels.sentiment_label().alias("label")
    return stored_posts(spark, data_dir).select("id", "sentiment_score", label)


SENTIMENT_LABEL_SQL = (
    f"SELECT id, sentiment_score, {sql.LABEL_SQL} AS label FROM stored_posts"
)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of positive, negative and neutral posts per platform."""
    return reports.sentiment_distribution(
        stored_posts(spark, data_dir), by=["platform"]
    )


SENTIMENT_DISTRIBUTION_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT platform, label, count(*) AS posts,
           count(*) / sum(count(*)) OVER (PARTITION BY platform) AS share
    FROM posts GROUP BY platform, label
"""


def polarity_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post count and mean score over a cube of event date and platform."""
    return reports.polarity_gauge(stored_posts(spark, data_dir))


POLARITY_GAUGE_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT ['day_platform', 'day', 'platform', 'all'][grouping(event_date, platform) + 1] AS level,
           event_date, platform, count(*) AS total_posts, avg(sentiment_score) AS mean_score
    FROM posts GROUP BY CUBE (event_date, platform)
"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of sentiment scores per platform."""
    return reports.score_histogram(stored_posts(spark, data_dir))


SCORE_HISTOGRAM_SQL = """
    WITH placed AS (
        SELECT platform, unnest(range(20))::INTEGER AS bin,
               least((round(sentiment_score * 10000)::INTEGER + 10000) // 1000, 19) AS home
        FROM stored_posts)
    SELECT platform, bin, count(*) FILTER (home = bin) AS posts,
           count(*) FILTER (home <= bin) / count(*) AS cumulative_share
    FROM placed GROUP BY ALL
"""


def most_polar_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most positive and ten most negative posts per day."""
    return reports.most_polar_posts(stored_posts(spark, data_dir))


MOST_POLAR_POSTS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    strongest AS (
        SELECT * FROM posts WHERE label <> 'neutral'
        QUALIFY row_number() OVER (
            PARTITION BY event_date, label, id
            ORDER BY abs(sentiment_score) DESC, text, "user") = 1)
    SELECT event_date, label,
           row_number() OVER (
               PARTITION BY event_date, label ORDER BY abs(sentiment_score) DESC, id
           )::INTEGER AS position,
           id, "user", sentiment_score, {sql.PREVIEW_SQL} AS preview
    FROM strongest QUALIFY position <= 10
"""


def hourly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly post counts and mean scores, with a 24-hour moving average."""
    return trends.hourly_sentiment_trend(stored_posts(spark, data_dir))


HOURLY_SENTIMENT_TREND_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    busy AS (
        SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS n,
               sum(sentiment_score) AS total
        FROM posts GROUP BY ALL),
    hours AS (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                   AS hour_start
        FROM busy)
    SELECT hour_start, coalesce(n, 0) AS posts, total / n AS mean_score,
           coalesce(sum(n) OVER recent, 0)::BIGINT AS posts_24h,
           sum(total) OVER recent / sum(n) OVER recent AS mean_score_24h
    FROM hours LEFT JOIN busy USING (hour_start)
    WINDOW recent AS (ORDER BY hour_start ROWS 23 PRECEDING)
"""


def negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in negative posts relative to the prior week's baseline."""
    return trends.negative_spikes(stored_posts(spark, data_dir))


NEGATIVE_SPIKES_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    hours AS (
        SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS n,
               count(*) FILTER (label = 'negative') AS negative
        FROM posts GROUP BY ALL),
    compared AS (
        SELECT *, (sum(negative) OVER week + 1) / (sum(n) OVER week + 2) AS p FROM hours
        WINDOW week AS (
            ORDER BY hour_start
            RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING))
    SELECT hour_start, n AS posts, negative, p AS baseline_share,
           (negative - n * p) / sqrt(n * p * (1 - p)) AS z_score
    FROM compared WHERE round(z_score, 6) > 3
"""


def sentiment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each platform's sentiment distribution."""
    return trends.sentiment_drift(stored_posts(spark, data_dir))


SENTIMENT_DRIFT_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    weeks AS (
        SELECT platform, date_trunc('week', event_date)::DATE AS week_start, count(*) AS n,
               avg(sentiment_score) AS mean_score,
               (count(*) FILTER (label = 'positive') + 0.5) / (count(*) + 1.5) AS up,
               (count(*) FILTER (label = 'neutral') + 0.5) / (count(*) + 1.5) AS flat,
               (count(*) FILTER (label = 'negative') + 0.5) / (count(*) + 1.5) AS down
        FROM posts GROUP BY ALL)
    SELECT a.platform, a.week_start, a.n AS posts, a.mean_score, b.mean_score AS previous_mean,
           (a.up - b.up) * ln(a.up / b.up) + (a.flat - b.flat) * ln(a.flat / b.flat)
               + (a.down - b.down) * ln(a.down / b.down) AS stability_index
    FROM weeks a LEFT JOIN weeks b
        ON a.platform IS NOT DISTINCT FROM b.platform AND a.week_start = b.week_start + 7
"""


def incremental_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the stored posts into a table of daily metrics per platform."""
    ctx = RunContext(spark, data_dir)
    table = windows.daily_rollup_table(spark, ctx.path("rollup"))
    return ctx.replay_posts(
        windows.daily_rollup, table, ["platform", "sentiment_score"]
    )


INCREMENTAL_DAILY_ROLLUP_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT event_date, platform, {sql.SIGN_COUNTS_SQL}, avg(sentiment_score) AS mean_score,
           max(processed_at) AS last_processed
    FROM posts GROUP BY ALL
"""


def stream_sliding_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored posts into one-hour windows per platform, sliding every 15 minutes."""
    ctx = RunContext(spark, data_dir)
    table = windows.sliding_polarity_table(spark, ctx.path("gauges"))
    return ctx.replay_posts(
        windows.sliding_polarity, table, ["platform", "sentiment_score"]
    )


STREAM_SLIDING_POLARITY_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    windowed AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTES, "timestamp")
                      - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM posts)
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, platform, count(*) AS posts,
           count(*) FILTER (label = 'negative') AS negative, avg(sentiment_score) AS mean_score
    FROM windowed GROUP BY ALL
"""


def watermarked_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored posts into final counts per 30-second window with a 10-second watermark."""
    ctx = RunContext(spark, data_dir)
    table = ctx.table("windows", windows.WINDOW_SUMMARY)
    return ctx.replay_posts(windows.watermarked_summary, table, ["sentiment_score"])
