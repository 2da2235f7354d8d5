"""Predefined queries that run the streaming jobs against a data directory.

Each replays an input table as a stream, split into chunks at the ingest timestamps in ``stops``. The job is
stopped after every chunk and resumed from its checkpoint. Results are read from the persisted tables.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from scalehouse import schemas
from scalehouse.operators.joins import join_null_safe, union_all
from scalehouse.period import EARLIER_RUNS, MID_PERIOD, RUN_TIME
from scalehouse.plans.bronze import get_accepted_readings
from scalehouse.plans.gold import refresh_gold
from scalehouse.sources.inputs import read_input, read_readings
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.log import decode
from scalehouse.sources.replay import replay, split_at_timestamps
from scalehouse.streaming import exact, ingest, monitors, provisional, retries

StopTimes = Sequence[datetime]

ONE_STOP = (MID_PERIOD,)
TWO_STOPS = EARLIER_RUNS


def _replay_into_lake(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[[Lakehouse, DataFrame], StreamingQuery],
    stops: StopTimes,
) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    replay(
        split_at_timestamps(read_input(spark, data_dir, table), "ingest_ts", stops),
        partial(start, lake),
    )
    return lake


def ingest_log_to_bronze(
    spark: SparkSession, data_dir: str, stops: StopTimes = ONE_STOP
) -> DataFrame:
    """Ingest the raw log and return the union of Bronze and dead-letter rows, tagged with their ``destination``."""
    lake = _replay_into_lake(spark, data_dir, "weigh_log", ingest.start_landing, stops)
    tables = {"BRONZE": lake.bronze, "REJECT": lake.dead_letters}
    ingested = union_all(
        table.read().withColumn("destination", lit(name))
        for name, table in tables.items()
    )
    return ingested.select("destination", *schemas.REJECTED_READING)


def ingest_log_to_silver(
    spark: SparkSession, data_dir: str, stops: StopTimes = ONE_STOP
) -> DataFrame:
    """Ingest the raw log through Bronze into Silver, and return Silver."""
    return _replay_into_lake(
        spark, data_dir, "weigh_log", ingest.start_ingestion, stops
    ).silver.read()


def log_to_gold_end_to_end(
    spark: SparkSession,
    data_dir: str,
    stops: StopTimes = ONE_STOP,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest the raw log, refreshing Gold after each chunk, and return the daily rollup with site names."""
    lake = Lakehouse.scratch(spark)
    run_times = [*stops, run_time]
    replay(
        split_at_timestamps(
            read_input(spark, data_dir, "weigh_log"), "ingest_ts", stops
        ),
        partial(ingest.start_ingestion, lake),
        after_each=lambda index: refresh_gold(lake, run_times[index]),
    )
    daily_rollup = join_null_safe(
        lake.site_daily.read(), lake.dim_site.read(), ["site_id"], "left"
    )
    site_id, *measures = schemas.SITE_DAILY
    return daily_rollup.select(site_id, "site_name", "region", *measures)


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, stops: StopTimes = TWO_STOPS
) -> DataFrame:
    """Upsert streamed readings into Silver and return its contents."""
    return _replay_into_lake(
        spark, data_dir, "weigh_readings", ingest.start_silver, stops
    ).silver.read()


def stream_throughput_5m(
    spark: SparkSession, data_dir: str, stops: StopTimes = TWO_STOPS
) -> DataFrame:
    """Incrementally compute exact five-minute throughput from streamed readings and return the windows."""
    lake = _replay_into_lake(
        spark, data_dir, "weigh_readings", exact.start_throughput, stops
    )
    return exact.throughput_table(lake).read().select(*schemas.THROUGHPUT)


def stream_weighing_sessions(
    spark: SparkSession, data_dir: str, stops: StopTimes = ONE_STOP
) -> DataFrame:
    """Sessionize each scale's streamed readings and return the weighing sessions."""
    return exact.session_table(
        _replay_into_lake(
            spark, data_dir, "weigh_readings", exact.start_sessions, stops
        )
    ).read()


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, stops: StopTimes = ONE_STOP
) -> DataFrame:
    """Detect anomalous weights in the raw log and return the alerts."""
    lake = _replay_into_lake(
        spark,
        data_dir,
        "weigh_log",
        lambda lake, log: monitors.start_alerts(lake, decode(log)),
        stops,
    )
    return monitors.alert_table(lake).read()


def stream_device_state(
    spark: SparkSession,
    data_dir: str,
    stops: StopTimes = ONE_STOP,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Track each scale's latest status and last-seen time, and return them with a staleness flag."""
    lake = _replay_into_lake(
        spark, data_dir, "weigh_readings", monitors.start_device_state, stops
    )
    return monitors.mark_stale(monitors.device_state_table(lake).read(), as_of)


def stream_reject_rate(
    spark: SparkSession, data_dir: str, stops: StopTimes = ONE_STOP
) -> DataFrame:
    """Compute each site's reject rate over one-hour sliding windows and return the windows."""
    lake = _replay_into_lake(
        spark, data_dir, "weigh_readings", monitors.start_reject_rate, stops
    )
    return monitors.reject_rate_table(lake).read()


def stream_dedup_bounded(
    spark: SparkSession, data_dir: str, stops: StopTimes = ONE_STOP
) -> DataFrame:
    """Deduplicate retries with bounded state and report the received and emitted counts per event."""
    lake = _replay_into_lake(
        spark, data_dir, "weigh_readings", retries.start_retry_filter, stops
    )
    accepted = get_accepted_readings(read_readings(spark, data_dir))
    return retries.build_retry_report(accepted, retries.retry_free_table(lake).read())


def stream_provisional_windows(
    spark: SparkSession, data_dir: str, stops: StopTimes = TWO_STOPS
) -> DataFrame:
    """Publish each five-minute window once on close, and return the windows with set-aside and open event counts."""
    lake = _replay_into_lake(
        spark, data_dir, "weigh_readings", provisional.start_provisional_windows, stops
    )
    return provisional.provisional_report(lake)
