"""Queries that measure the service against its latency, throughput and availability SLOs."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions import times
from moodwire.operators import latency
from moodwire.plans import sql
from moodwire.plans.dashboard import DAILY_SUMMARY_SQL, REPORT_DAY
from moodwire.plans.run import RunContext
from moodwire.sources.datasets import stored_posts
from moodwire.sources.tables import Connector
from moodwire.streaming import latency as monitors


def lag_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored post's lag from event time to processing time, in whole seconds."""
    lag = times.lag_seconds().alias("lag_seconds")
    return stored_posts(spark, data_dir).select("id", "processed_at", lag)


LAG_SECONDS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL} SELECT id, processed_at, lag AS lag_seconds FROM posts
"""


def latest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag of the ten most recently processed rows."""
    return latency.latest_lag(stored_posts(spark, data_dir))


LATEST_LAG_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT row_number() OVER (ORDER BY processed_at DESC, id, "timestamp")::INTEGER AS position,
           id, processed_at, lag AS lag_seconds
    FROM posts QUALIFY position <= 10
"""


def monitor_external_warehouse(
    spark: SparkSession, data_dir: str, day: date | None = REPORT_DAY
) -> DataFrame:
    """Run the lag check and daily summary on two plain copies of the stored posts.

    One copy is read through the catalog and the other through a connector.
    """
    ctx = RunContext(spark, data_dir)
    posts = ctx.data.table("stored_posts")
    table_name = ctx.catalog_name()
    connector = Connector("orc", {"path": ctx.path("by_connector")})
    posts.write.saveAsTable(table_name, "parquet", path=ctx.path("by_name"))
    posts.write.save(format=connector.format, **connector.options)

    def run_checks(source: str, df: DataFrame) -> DataFrame:
        return latency.monitor(df, day).select(F.lit(source).alias("source"), "*")

    return run_checks("catalog", spark.table(table_name)).union(
        run_checks("connector", connector.read(spark))
    )


MONITOR_EXTERNAL_WAREHOUSE_SQL = f"""
    SELECT unnest(['catalog', 'connector']) AS source, lags.*, summary.*
    FROM ({LATEST_LAG_SQL}) lags, ({DAILY_SUMMARY_SQL}) summary
"""


def service_levels(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = datetime(2025, 6, 11, tzinfo=UTC),
) -> DataFrame:
    """Check latency, peak throughput and freshness against their SLOs; ``as_of=None`` means now."""
    return latency.service_levels(stored_posts(spark, data_dir), as_of)


SERVICE_LEVELS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    windows AS (
        SELECT count(*) AS n FROM posts GROUP BY time_bucket(INTERVAL 15 SECONDS, processed_at)),
    measures AS (
        SELECT quantile_cont(lag::DOUBLE, 0.95) AS p95_lag_s,
               (SELECT max(n) / 15 FROM windows) AS peak_rows_per_s,
               (epoch_us(TIMESTAMP '2025-06-11') - epoch_us(max(processed_at))) / 1e6 AS freshness_s
        FROM posts)
    SELECT *, coalesce(p95_lag_s < 30, false) AS latency_ok,
           coalesce(peak_rows_per_s >= 1000, false) AS throughput_ok,
           coalesce(freshness_s < 60, false) AS freshness_ok
    FROM measures
"""


def hourly_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly latency percentiles and flag the hours that breached the SLO."""
    return latency.hourly_latency(stored_posts(spark, data_dir))


HOURLY_LATENCY_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT date_trunc('hour', processed_at) AS hour_start, count(*) AS posts,
           quantile_cont(lag::DOUBLE, 0.5) AS p50_lag_s,
           quantile_cont(lag::DOUBLE, 0.95) AS p95_lag_s,
           quantile_cont(lag::DOUBLE, 0.99) AS p99_lag_s, max(lag) AS max_lag_s,
           count(*) FILTER (lag >= 30) AS slow_posts, round(p95_lag_s, 6) < 30 AS latency_ok
    FROM posts GROUP BY 1
"""


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles by processing date and platform."""
    return latency.approx_latency_percentiles(stored_posts(spark, data_dir))


def micro_batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, interval, throughput and max lag of each micro-batch in the table."""
    return latency.micro_batch_throughput(stored_posts(spark, data_dir))


MICRO_BATCH_THROUGHPUT_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    batches AS (SELECT processed_at, count(*) AS n, max(lag) AS max_lag_s FROM posts GROUP BY ALL)
    SELECT processed_at, n AS posts,
           (epoch_us(processed_at) - epoch_us(lag(processed_at) OVER history)) / 1e6 AS interval_s,
           n / interval_s AS rows_per_s, max_lag_s, (sum(n) OVER history)::BIGINT AS posts_so_far
    FROM batches WINDOW history AS (ORDER BY processed_at)
"""


def processing_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages with pending posts, and check each against the recovery time objective."""
    return latency.processing_stalls(stored_posts(spark, data_dir))


PROCESSING_STALLS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    placed AS (
        SELECT *, max(processed_at) OVER (
                      ORDER BY processed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS previous
        FROM posts)
    SELECT processed_at AS recovered_at,
           min("timestamp") FILTER ("timestamp" > previous) AS waiting_since,
           (epoch_us(processed_at) - epoch_us(waiting_since)) / 1e6 AS stall_s,
           count(*) AS backlog, stall_s < 120 AS recovery_ok
    FROM placed GROUP BY processed_at HAVING stall_s >= 60
"""


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily availability and check it against the 99.5% SLO."""
    return latency.daily_availability(stored_posts(spark, data_dir))


DAILY_AVAILABILITY_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    days AS (
        SELECT unnest(generate_series(
                   min(processed_at)::DATE, max(processed_at)::DATE, INTERVAL 1 DAY)) AS opens
        FROM posts),
    overlap AS (
        SELECT opens, recovered_at,
               epoch_us(least(recovered_at, opens + INTERVAL 1 DAY))
                   - epoch_us(greatest(waiting_since, opens)) AS micros
        FROM days LEFT JOIN ({PROCESSING_STALLS_SQL})
            ON waiting_since < opens + INTERVAL 1 DAY AND recovered_at > opens)
    SELECT opens::DATE AS report_date, count(recovered_at) AS stalls,
           coalesce(sum(micros) FILTER (recovered_at IS NOT NULL), 0) / 1e6 AS down_s,
           1 - down_s / 86400 AS availability, down_s <= 432 AS availability_ok
    FROM overlap GROUP BY opens
"""


def watermark_delay_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving posts for the 10-second watermark delay and for longer delays."""
    return latency.watermark_delay_sizing(stored_posts(spark, data_dir))


WATERMARK_DELAY_SIZING_SQL = """
    WITH counted AS (
        SELECT max(epoch_us("timestamp")) OVER (
                   ORDER BY processed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
               ) - epoch_us("timestamp") AS behind
        FROM stored_posts WHERE "timestamp" <= processed_at),
    outcomes AS (
        SELECT delay_s, (SELECT count(*) FROM counted) AS posts,
               (SELECT count(*) FROM counted WHERE behind > delay_s * 1e6) AS late_posts
        FROM (SELECT unnest([10, 30, 60, 600, 3600, 86400]) AS delay_s))
    SELECT *, late_posts / nullif(posts, 0) AS late_share FROM outcomes
"""


def stream_latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored posts and alert on each five-minute window that breaches the latency SLO."""
    ctx = RunContext(spark, data_dir)
    alert_table = monitors.AlertTable(spark, ctx.path("alerts"))
    return ctx.replay_posts(monitors.latency_alerts, alert_table, [])


STREAM_LATENCY_ALERTS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT time_bucket(INTERVAL 5 MINUTES, processed_at) AS window_start, count(*) AS posts,
           count(*) FILTER (lag >= 30) AS slow_posts, max(lag) AS max_lag_s
    FROM posts GROUP BY 1 HAVING 20 * slow_posts > count(*)
"""


def stream_end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the input and output topic streams and compute latency from their publish timestamps."""
    ctx = RunContext(spark, data_dir)
    input_topic = ctx.data.topic("raw_messages")
    output_topic = ctx.data.topic("scored_messages")
    table = ctx.table("pairs", monitors.MATCHED_PAIR)
    settings = ctx.drain(ctx.state_partitions("raw_messages"))
    monitors.end_to_end_latency(
        input_topic, output_topic, table, settings
    ).awaitTermination()
    return table.read()


STREAM_END_TO_END_LATENCY_SQL = f"""
    WITH messages AS (
        SELECT 'in' AS side, * FROM raw_messages UNION ALL SELECT 'out', * FROM scored_messages),
    {sql.PARSED_MESSAGES_SQL}
    SELECT a.topic_partition AS in_partition, a.topic_offset AS in_offset,
           b.topic_partition AS out_partition, b.topic_offset AS out_offset, id,
           (epoch_us(b.published_at) - epoch_us(a.published_at)) / 1e6 AS latency_s,
           latency_s < 30 AS on_time
    FROM parsed a JOIN parsed b USING (id)
    WHERE a.side = 'in' AND b.side = 'out' AND id <> '' AND latency_s BETWEEN 0 AND 600
"""
