"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from scalehouse.catalog import discover_queries
from scalehouse.functions.times import to_utc
from scalehouse.monitoring.dashboard import describe_panels, refresh_dashboard
from scalehouse.operators.checks import QualityError, require_passed
from scalehouse.plans import gold
from scalehouse.plans.dead_letters import replay_dead_letters
from scalehouse.plans.history import snapshot_devices
from scalehouse.plans.publishing import publish_layers
from scalehouse.plans.silver import apply_catch_up
from scalehouse.quality.audits import audit_lakehouse
from scalehouse.runtime import build_session, cached
from scalehouse.schemas import READING, to_ddl
from scalehouse.sources import log
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.layouts import Period
from scalehouse.streaming import exact, monitors, provisional, retries
from scalehouse.streaming.ingest import start_ingestion

# Live tables with a stream of their own, and those that follow Silver.
LIVE_JOBS = {
    "alerts": monitors.start_alerts,
    "device-state": monitors.start_device_state,
    "reject-rate": monitors.start_reject_rate,
    "retry-filter": retries.start_retry_filter,
}
FOLLOWERS = {
    "throughput": exact.follow_throughput,
    "sessions": exact.follow_sessions,
    "provisional-windows": provisional.follow_provisional_windows,
}
# The live tables that grow by appends. The others are rewritten as they change, and gather no small files.
APPENDED_LIVE_TABLES = (
    monitors.alert_table,
    retries.retry_free_table,
    provisional.provisional_table,
    provisional.set_aside_table,
)

_MAX_SHOW_ROWS = 50


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the log into Bronze, the dead letters and Silver."""
    followers = [FOLLOWERS[name] for name in args.live]
    last_stage = start_ingestion(
        _open_lakehouse(spark, args),
        _read_log_stream(spark, args),
        args.every,
        followers,
    )
    if args.every:
        spark.streams.awaitAnyTermination()
    else:
        last_stage.awaitTermination()


def live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one live table current from the log."""
    readings = log.decode(_read_log_stream(spark, args)).select(*READING)
    LIVE_JOBS[args.job](
        _open_lakehouse(spark, args), readings, args.every
    ).awaitTermination()


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of readings that bypassed the log into Silver."""
    apply_catch_up(
        _open_lakehouse(spark, args), _load_readings(spark, args), args.batch_no
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a table of readings to the log."""
    if args.kafka:
        log.publish_to_kafka(
            _load_readings(spark, args), args.kafka, args.topic, dict(args.option)
        )
    else:
        log.publish_to_folder(_load_readings(spark, args), args.log_folder)


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild Gold from all of Silver and test it."""
    _run_and_test(gold.build_gold, spark, args)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take what is new in Silver into Gold and test it."""
    _run_and_test(gold.refresh_gold, spark, args)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the device dimension into the device history."""
    lake = _open_lakehouse(spark, args)
    snapshot_devices(lake.device_snapshot, lake.dim_device.read(), args.at)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the data tests on Gold as it is."""
    _run_and_test(gold.check_gold, spark, args)


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit reject rate, null rate, freshness and the gap between Silver and Gold."""
    _report_checks(audit_lakehouse(_open_lakehouse(spark, args), args.at), args)


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard's panel tables."""
    day = args.day or args.at.date()
    _show(
        describe_panels(
            refresh_dashboard(
                _open_lakehouse(spark, args), args.sites, day, args.at, args.device
            )
        )
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of every table. Run it while no other job writes."""
    lake = _open_lakehouse(spark, args)
    for table in [
        *lake.tables().values(),
        *(table_of(lake) for table_of in APPENDED_LIVE_TABLES),
    ]:
        table.compact()


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the codes of new dead letters, and replay the valid ones into Bronze and Silver."""
    _show(
        replay_dead_letters(_open_lakehouse(spark, args))
        .groupBy("replay_no", "outcome")
        .count()
        .orderBy(desc("replay_no"))
    )


def register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the layers in the catalog as bronze.*, silver.* and gold.*, with their newest partitions."""
    publish_layers(_open_lakehouse(spark, args))


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over the published layers."""
    register(spark, args)
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand. The exit code is 1 if ``--strict`` was given and a check has failed."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(spark or build_session(f"scalehouse {args.command}"), args)
    except QualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _open_lakehouse(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, args.root, args.period)


def _read_log_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.kafka:
        return log.stream_kafka_log(spark, args.kafka, args.topic, dict(args.option))
    return log.stream_log_folder(spark, args.log_folder, dict(args.option))


def _load_readings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(to_ddl(READING)).parquet(args.readings)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_SHOW_ROWS, truncate=False)


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)


def _run_and_test(job: Callable, spark: SparkSession, args: argparse.Namespace) -> None:
    lake = _open_lakehouse(spark, args)
    data_tests = job(lake, args.at)
    _report_checks(
        data_tests.union(lake.range_results.read().select(*data_tests.columns)), args
    )


def _report_checks(checks: DataFrame, args: argparse.Namespace) -> None:
    with cached(checks):
        _show(checks)
        if args.strict:
            require_passed(checks)


def _root_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--root", required=True, help="folder of the lakehouse")
    parser.add_argument(
        "--period",
        choices=get_args(Period),
        help="event time per folder, by default fitted; the same for a root",
    )


def _log_options(parser: argparse.ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--log-folder", help="Parquet folder of log records")
    place.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    parser.add_argument("--topic", default=log.DEFAULT_TOPIC)
    parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="passed on to Spark",
    )


def _trigger_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        help="keep running at this interval, such as '30 seconds'; else catch up and stop",
    )


def _readings_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--readings", required=True, help="Parquet table of decoded readings"
    )


def _clock_option(parser: argparse.ArgumentParser) -> None:
    def moment(text: str) -> datetime:
        return to_utc(datetime.fromisoformat(text))

    parser.add_argument(
        "--at",
        type=moment,
        default=datetime.now(timezone.utc),
        help="run time; now by default",
    )


def _strict_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="exit with 1 if a check fails"
    )


def _output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing the first",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scalehouse", description="A lakehouse for weighing telemetry."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        run: Callable, *options: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=summary, description=summary
        )
        command.set_defaults(run=run)
        for option in options:
            option(command)
        return command

    add(ingest, _root_option, _log_options, _trigger_option).add_argument(
        "--live",
        nargs="+",
        choices=FOLLOWERS,
        default=[],
        help="live tables that follow Silver",
    )
    add(live, _root_option, _log_options, _trigger_option).add_argument(
        "job", choices=LIVE_JOBS
    )
    add(catch_up, _root_option, _readings_option).add_argument(
        "--batch-no",
        type=int,
        required=True,
        help="number of the batch; a repeat is skipped",
    )
    add(publish, _readings_option, _log_options)
    for run in (build, refresh, check, audit):
        add(run, _root_option, _clock_option, _strict_option)
    add(snapshot, _root_option, _clock_option)

    command = add(dashboard, _root_option, _clock_option)
    command.add_argument("--sites", nargs="*", help="all by default")
    command.add_argument(
        "--day",
        type=date.fromisoformat,
        help="day of the site totals; the run's by default",
    )
    command.add_argument("--device", help="show the history of this scale only")

    for run in (compact, replay, register):
        add(run, _root_option)
    add(sql, _root_option, _output_option).add_argument("statement")

    command = add(query, _output_option)
    command.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument("--data-dir", required=True, help="folder of input tables")
    return parser
