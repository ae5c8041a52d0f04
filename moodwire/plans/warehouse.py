"""Queries that build and maintain the warehouse table. They work on a copy of the stored posts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.times import date_literal
from moodwire.operators import maintenance, quality, reports
from moodwire.plans import sql
from moodwire.plans.ingestion import STREAM_INGEST_VALIDATED_SQL
from moodwire.plans.run import RunContext
from moodwire.sources.datasets import stored_posts
from moodwire.sources.replay import split_by_arrival
from moodwire.streaming.ingest import ingest_validated
from moodwire.workspace import truncate_lineage

RETENTION_AS_OF = date(2025, 6, 11)

# Daily metrics that a dashboard queries from a published table.
_DAILY_FIGURES = """
    SELECT :stage AS stage, event_date, count(*) AS total_records,
           count_if(sentiment_score > 0) AS positive, count_if(sentiment_score < 0) AS negative,
           avg(sentiment_score) AS mean_score
    FROM IDENTIFIER(:name) GROUP BY event_date
"""


def write_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored posts into a table partitioned by day and clustered by platform and user."""
    return RunContext(spark, data_dir).loaded_warehouse().read()


WRITE_PARTITIONED_TABLE_SQL = f"""
    WITH {sql.STORED_POSTS_SQL} SELECT * EXCLUDE (label, lag) FROM posts
"""


def retain_partitions(
    spark: SparkSession, data_dir: str, as_of: date = RETENTION_AS_OF
) -> DataFrame:
    """Return the stored posts whose event date is within the 90-day retention period."""
    return maintenance.filter_by_retention(stored_posts(spark, data_dir), as_of)


RETAIN_PARTITIONS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT * EXCLUDE (event_date, label, lag) FROM posts WHERE event_date > DATE '2025-06-11' - 90
"""


def expire_partitions(
    spark: SparkSession, data_dir: str, as_of: date = RETENTION_AS_OF
) -> DataFrame:
    """Apply the 90-day retention policy and return daily row counts before and after."""
    table = RunContext(spark, data_dir).loaded_warehouse()

    def count_rows_per_day(alias: str) -> DataFrame:
        return table.read().groupBy("event_date").agg(F.count("*").alias(alias))

    before_df = count_rows_per_day("rows_before")
    is_expired = F.col("event_date").isin(
        [date_literal(day) for day in table.expire(as_of)]
    )
    after_df = count_rows_per_day("rows_after")
    return (
        before_df.withColumn("expired", is_expired)
        .join(after_df, "event_date", "left")
        .fillna(0)
    )


EXPIRE_PARTITIONS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT event_date, count(*) AS rows_before, event_date <= DATE '2025-06-11' - 90 AS expired,
           if(expired, 0, count(*)) AS rows_after
    FROM posts GROUP BY event_date
"""


def serve_warehouse_table(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 13)
) -> DataFrame:
    """Query daily metrics via the catalog after a reload, streaming ingest and partition expiry."""
    run = RunContext(spark, data_dir)
    table_name = run.catalog_name()
    topic = run.data.topic("raw_messages")
    table = run.warehouse(name=table_name)

    def snapshot_daily_metrics(stage: str) -> DataFrame:
        return truncate_lineage(
            spark.sql(_DAILY_FIGURES, {"stage": stage, "name": table_name})
        )

    for _ in range(2):
        table.replace(run.data.table("stored_posts"))
    loaded_df = snapshot_daily_metrics("loaded")
    ingest_validated(
        topic, run.scorer, table, run.quarantine(), run.drain()
    ).awaitTermination()
    ingested_df = snapshot_daily_metrics("ingested")
    table.expire(as_of)
    return loaded_df.union(ingested_df).union(snapshot_daily_metrics("expired"))


SERVE_WAREHOUSE_TABLE_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    ingested AS (
        SELECT event_date, sentiment_score FROM posts
        UNION ALL SELECT event_date, sentiment_score FROM ({STREAM_INGEST_VALIDATED_SQL})),
    stages AS (
        SELECT 'loaded' AS stage, event_date, sentiment_score FROM posts
        UNION ALL SELECT 'ingested', * FROM ingested
        UNION ALL SELECT 'expired', * FROM ingested WHERE event_date > DATE '2025-06-13' - 90)
    SELECT stage, event_date, {sql.SIGN_COUNTS_SQL}, avg(sentiment_score) AS mean_score
    FROM stages GROUP BY ALL
"""


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 6, 11),
    last: date = date(2025, 6, 12),
) -> DataFrame:
    """Backfill a range of event dates from the topic and summarise the whole table by day."""
    run = RunContext(spark, data_dir)
    table = run.loaded_warehouse()
    maintenance.backfill_days(
        run.data.topic("raw_messages").read(), run.scorer, table, first, last
    )
    is_backfilled = F.col("event_date").between(first, last).alias("rebuilt")
    return reports.summarize(table.read(), ["event_date", is_backfilled]).drop(
        "last_processed"
    )


BACKFILL_DAYS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    candidates AS (
        SELECT event_date, sentiment_score, false AS rebuilt FROM posts
        UNION ALL SELECT event_date, sentiment_score, true FROM ({STREAM_INGEST_VALIDATED_SQL}))
    SELECT event_date, rebuilt, {sql.SIGN_COUNTS_SQL}, avg(sentiment_score) AS mean_score
    FROM candidates WHERE rebuilt = (event_date BETWEEN DATE '2025-06-11' AND DATE '2025-06-12')
    GROUP BY ALL
"""


def compact_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with only the latest version of each post, and read it back."""
    run = RunContext(spark, data_dir)
    table = run.warehouse(maintenance.COMPACTED_POST_SCHEMA)
    maintenance.compact(run.data.table("stored_posts"), table)
    return table.read().drop("event_date")


COMPACT_STORED_POSTS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT * EXCLUDE (event_date, label, lag), count(*) OVER (PARTITION BY id) AS copies FROM posts
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY processed_at DESC, "timestamp" DESC, sentiment_score DESC, text DESC, "user" DESC,
                 platform DESC NULLS LAST) = 1
"""


def edited_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edited posts and whether the edits changed their sentiment label."""
    return maintenance.find_edited_posts(stored_posts(spark, data_dir))


EDITED_POSTS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT id, count(DISTINCT text) AS versions,
           (epoch_us(max(processed_at)) - epoch_us(min(processed_at))) / 1e6 AS span_s,
           first(sentiment_score ORDER BY processed_at, "timestamp", sentiment_score)
               AS first_score,
           last(sentiment_score ORDER BY processed_at, "timestamp", sentiment_score) AS last_score,
           {sql.LABEL_OF_SQL.format("first_score")} <> {sql.LABEL_OF_SQL.format("last_score")}
               AS label_changed
    FROM posts GROUP BY id HAVING versions > 1
"""


def consolidate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored posts in batches, then compact the daily partitions with multiple loads.

    Returns the daily row and load counts before and after compaction.
    """
    run = RunContext(spark, data_dir)
    table = run.warehouse()
    for batch_df in split_by_arrival(run.data.table("stored_posts"), "processed_at"):
        table.append(batch_df)

    def count_rows_and_loads(suffix: str) -> DataFrame:
        row_count = F.count("*")
        load_count = F.count_distinct("load")
        by_date = table.read(with_load=True).groupBy("event_date")
        return by_date.agg(
            row_count.alias(f"rows_{suffix}"), load_count.alias(f"loads_{suffix}")
        )

    before_df = count_rows_and_loads("before")
    table.consolidate()
    return before_df.join(count_rows_and_loads("after"), "event_date")


def table_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, blank fields and future-dated timestamps per day."""
    return quality.table_quality_checks(stored_posts(spark, data_dir))


TABLE_QUALITY_CHECKS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT event_date, count(*) AS total_records, count(*) - count(DISTINCT posts) AS repeated_rows,
           count(*) - count(DISTINCT id) AS repeated_ids,
           count(*) FILTER (regexp_full_match(text, '[[:space:]]*')) AS blank_text,
           count(*) FILTER (regexp_full_match("user", '[[:space:]]*')) AS blank_user,
           count(*) FILTER (regexp_full_match(coalesce(platform, ''), '[[:space:]]*'))
               AS no_platform,
           count(*) FILTER ("timestamp" > processed_at) AS future_dated
    FROM posts GROUP BY ALL
"""
