"""Streaming jobs that monitor the latency SLO."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.times import (
    MINUTE,
    lag_seconds,
    period_number,
    period_start,
    seconds_between,
)
from moodwire.operators.latency import LATENCY_SECONDS
from moodwire.operators.ordered import latest_per_key
from moodwire.operators.parsing import parse_json_fields
from moodwire.sources.tables import Sink, Table
from moodwire.sources.transports import MessageSource
from moodwire.streaming.runner import (
    StreamSettings,
    append_stream,
    follow,
    for_each_batch,
)

LATENCY_ALERT = (
    "window_start TIMESTAMP, posts BIGINT, slow_posts BIGINT, max_lag_s BIGINT"
)

MATCHED_PAIR = """
    in_partition BIGINT, in_offset BIGINT, out_partition BIGINT, out_offset BIGINT, id STRING,
    latency_s DOUBLE, on_time BOOLEAN
"""

ALERT_WINDOW_SECONDS = 5 * MINUTE
MATCH_SECONDS = 10 * MINUTE
MATCH_LANES = 4

# The SLO allows one slow post in twenty.
_POSTS_PER_SLOW_POST = 20

_LANE_KEY = ["id", "minute", "lane"]


class AlertTable(Table):
    """An append-only alert log. A window is appended again only when its metrics change."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LATENCY_ALERT)

    def read(self) -> DataFrame:
        """Return the active alerts: each window's latest metrics, if they violate the SLO."""
        return latest_per_key(super().read(), ["window_start"], ["posts"]).filter(
            _is_violated()
        )

    def record(self, updated_windows: DataFrame, load: str) -> None:
        """Append the updated windows that raise, update or resolve an alert."""
        active_alerts = self.read().select(
            "window_start", F.lit(True).alias("was_raised")
        )
        updates = updated_windows.join(active_alerts, "window_start", "left")
        self.append(updates.filter(_is_violated() | F.col("was_raised")), load)


def latency_alerts(
    posts: DataFrame, alerts: AlertTable, settings: StreamSettings
) -> StreamingQuery:
    """Maintain one row in ``alerts`` per five-minute processing-time window that violates the SLO.

    An alert is raised while its window is still open, and is resolved if later posts bring the
    window back within the SLO. State grows by 288 rows a day, regardless of traffic.
    """
    window_start = period_start("processed_at", ALERT_WINDOW_SECONDS).alias(
        "window_start"
    )
    window_metrics = posts.groupBy(window_start).agg(
        F.count("*").alias("posts"),
        F.count_if(lag_seconds() >= LATENCY_SECONDS).alias("slow_posts"),
        F.max(lag_seconds()).alias("max_lag_s"),
    )
    return for_each_batch(window_metrics, alerts.record, settings, "update")


def end_to_end_latency(
    inputs: MessageSource,
    outputs: MessageSource,
    sink: Sink,
    settings: StreamSettings,
    max_delay: str | None = None,
    num_salts: int = MATCH_LANES,
) -> StreamingQuery:
    """Join each input message to the outputs with the same id published within ten minutes.

    By default there is no watermark, so no match is lost and state is never evicted. A
    ``max_delay`` such as ``"1 hour"`` bounds the state by dropping messages later than that.

    To handle skew, the outputs for each id and minute are salted into ``num_salts`` buckets (the
    ``lane`` column), and an input is replicated only to the non-empty buckets in its match window.
    A typical input is therefore copied once, while a hot id is spread over many tasks in which
    nearly every comparison is a match. More buckets spread it further but use more state. Do not
    change ``num_salts`` across restarts.
    """
    match_window = F.lit(timedelta(seconds=MATCH_SECONDS))
    sent = _get_publish_events(follow(inputs, settings, "in"), "in", max_delay)
    # Keep a bucket's deduplication state until its minute ends, or it would get its inputs twice.
    out_delay = max_delay and f"{max_delay} 1 minute"
    scored = _salt_outputs(
        _get_publish_events(follow(outputs, settings, "out"), "out", out_delay),
        num_salts,
    )
    # Otherwise the join would infer this filter for its own branch only and read the outputs twice.
    scored = scored.filter(
        "out_at IS NOT NULL AND minute IS NOT NULL AND lane IS NOT NULL"
    )
    deduplicate = (
        scored.dropDuplicatesWithinWatermark if max_delay else scored.dropDuplicates
    )
    one_per_bucket = deduplicate(_LANE_KEY).drop("minute", "lane")
    replicated_inputs = _salt_outputs(
        _join_candidate_outputs(sent, one_per_bucket), num_salts
    )
    pairs = (
        replicated_inputs.select(*sent.columns, "minute", "lane")
        .join(scored, _LANE_KEY)
        .filter(
            (F.col("out_at") >= F.col("in_at"))
            & (F.col("out_at") <= F.col("in_at") + match_window)
        )
        .withColumn("latency_s", seconds_between("in_at", "out_at"))
        .select(
            "in_partition",
            "in_offset",
            "out_partition",
            "out_offset",
            "id",
            "latency_s",
        )
        .withColumn("on_time", F.col("latency_s") < LATENCY_SECONDS)
    )
    return append_stream(pairs, sink, settings)


def _is_violated() -> Column:
    return F.col("slow_posts") * _POSTS_PER_SLOW_POST > F.col("posts")


def _get_publish_events(
    messages: DataFrame, side: str, max_delay: str | None
) -> DataFrame:
    messages_with_id = parse_json_fields(messages, {"id": "STRING"}).filter(
        F.col("id") != ""
    )
    events = messages_with_id.select(
        "id",
        F.col("topic_partition").alias(f"{side}_partition"),
        F.col("topic_offset").alias(f"{side}_offset"),
        F.col("published_at").alias(f"{side}_at"),
    )
    return events.withWatermark(f"{side}_at", max_delay) if max_delay else events


def _salt_outputs(outputs: DataFrame, num_salts: int) -> DataFrame:
    salt = F.pmod(F.xxhash64("out_partition", "out_offset"), num_salts)
    return outputs.withColumns(
        {"minute": period_number("out_at", MINUTE), "lane": salt}
    )


def _join_candidate_outputs(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Join each input to the outputs with the same id whose minute overlaps its match window."""
    match_window, minute = (
        F.lit(timedelta(seconds=seconds)) for seconds in (MATCH_SECONDS, MINUTE)
    )
    period = period_number("out_at", MATCH_SECONDS)
    outputs = outputs.withColumn("period", F.explode(F.array(period - 1, period)))
    minutes_apart = period_number("out_at", MINUTE) - period_number("in_at", MINUTE)
    return (
        inputs.withColumn("period", period_number("in_at", MATCH_SECONDS))
        .join(outputs, ["id", "period"])
        .filter(minutes_apart.between(0, MATCH_SECONDS // MINUTE))
        # Spark needs a range condition on the event-time columns themselves to evict join state.
        .filter(
            F.col("out_at").between(
                F.col("in_at") - minute, F.col("in_at") + match_window + minute
            )
        )
    )
