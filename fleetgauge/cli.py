"""CLI with one subcommand per job, plus ``run`` to execute any plan on a data directory."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schemas
from fleetgauge.functions.times import TumblingWindow
from fleetgauge.jobs import (
    backfill,
    history,
    loading,
    monitor,
    publishing,
    readers,
    retention,
)
from fleetgauge.operators.archive import DEFAULT_SOURCE
from fleetgauge.operators.rules import STANDARD_RULES, RuleSet
from fleetgauge.plans.catalog import all_plans
from fleetgauge.session import build_session
from fleetgauge.sources.logs import read_log
from fleetgauge.sources.segments import read_files
from fleetgauge.sources.stored import StoredTable
from fleetgauge.sources.text_files import read_numbered_lines
from fleetgauge.streaming import (
    archiver,
    engine,
    intake,
    rule_reload,
    views,
    watchers,
    windows,
)
from fleetgauge.streaming.exact_engine import run_exact_engine
from fleetgauge.streaming.monitor import run_live_monitor
from fleetgauge.streaming.runner import Pace, Run
from fleetgauge.streaming.text_archive import run_text_archive

Arguments = argparse.Namespace

# Streaming jobs and the options each accepts in addition to its paths and trigger settings.
STREAMING_JOBS: dict[str, tuple[Callable[..., Run], tuple[str, ...]]] = {
    "publisher": (intake.run_publisher, ()),
    "alerts": (engine.run_alert_engine, ("limits", "from_samples")),
    "exact-alerts": (run_exact_engine, ("limits",)),
    "archiver": (archiver.run_archiver, ("label", "add", "drop", "may_resend")),
    "dashboard": (views.run_dashboard, ("from_end", "until_now")),
    "feed": (views.run_alert_feed, ("from_archiver",)),
    "health": (views.run_log_health, ("alert_log", "until_now")),
    "table-rules": (rule_reload.run_rule_engine, ("rules",)),
    "silence": (watchers.run_silence_alerts, ()),
    "lifecycle": (watchers.run_alert_lifecycle, ()),
    "racks": (views.run_rack_alerts, ("inventory",)),
    "windows": (windows.run_window_stats, ("window",)),
    "site-load": (windows.run_site_load, ("inventory",)),
    "evidence": (windows.run_alert_evidence, ("alert_log",)),
    "charts": (views.run_charts, ()),
    "summary": (views.run_summary, ()),
    "latest": (views.run_latest_state, ()),
    "heavy-senders": (views.run_heavy_senders, ()),
    "copy": (intake.run_log_copy, ()),
    "lines": (intake.run_line_copy, ()),
    "text-archive": (run_text_archive, ()),
    "dedupe": (intake.run_dedupe, ()),
    "late": (intake.run_late_records, ()),
}

_STREAM_PATH_ARGS = ("source", "output", "state")
_TRIGGER_OPTIONS = ("every", "files_per_batch")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if args.command == "list":
        for name, plan in all_plans().items():
            print(f"{plan.area:<11}{name:<26}{_get_docstring_summary(plan.run)}")
    elif args.command == "describe":
        print(inspect.getdoc(all_plans()[args.plan].run).replace("``", ""))
    else:
        spark = build_session(args.master)
        _export_result(args.action(spark, args), args.export).show(
            args.show, truncate=100
        )


def parameter_of(option: str) -> str:
    """Return the job parameter name for a CLI option."""
    return _OPTIONS[option].get("dest", option)


def _export_result(result_df: DataFrame, output_path: str | None) -> DataFrame:
    if not output_path:
        return result_df
    result_df.write.parquet(output_path)
    return result_df.sparkSession.read.parquet(output_path)


def _run_plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a plan on the tables in a data directory."""
    return _export_result(all_plans()[args.plan].run(spark, args.data), args.output)


def _read_current_rows(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the current rows of a versioned table."""
    return StoredTable(spark, args.table).read()


def _run_stream(
    job: Callable[..., Run],
    option_names: Sequence[str],
    spark: SparkSession,
    args: Arguments,
) -> DataFrame:
    options = {name: getattr(args, name) for name in map(parameter_of, option_names)}
    if "inventory" in options:
        options["inventory"] = read_files(spark, args.inventory, schemas.INVENTORY)
    trigger = Pace(args.every, args.files_per_batch)
    run = job(spark, args.source, args.output, args.state, trigger, **options)
    if args.every:
        _await_termination([run])
    return run.result()


def _run_live_pipeline(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the publisher, alert engine, archiver and all dashboard views together."""
    trigger = Pace(args.every, args.files_per_batch)
    paths = (args.source, args.output, args.state)
    runs = run_live_monitor(spark, *paths, trigger, args.label, args.rules)
    if args.every:
        _await_termination(runs.values())
    return runs["health"].result()


def _await_termination(runs: Collection[Run]) -> None:
    """Block until SIGINT, SIGTERM or the termination of any query, then stop all jobs."""
    stop_signals = []
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda received, _: stop_signals.append(received))
    try:
        while not stop_signals and not any(
            run.query.awaitTermination(0.2) for run in runs
        ):
            pass
    finally:
        for run in runs:
            run.stop()


def _monitor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish snapshots, raise and archive their alerts, and summarise the archive."""
    return monitor.run_monitor(
        spark, args.snapshots, args.output, args.label, args.rules
    )


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append stored snapshots to a metric log, unless the same set was already published."""
    publishing.publish_snapshots(spark, args.snapshots, args.log)
    return read_log(spark, args.log)


def _load_metrics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a metric log into a typed table and quarantine invalid records."""
    return loading.load_metrics(read_log(spark, args.log), args.table).accepted


def _load_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load an alert log into a typed table and quarantine invalid records."""
    return loading.load_alerts(read_log(spark, args.log), args.table).accepted


def _load_archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the text files of a legacy alert archive into an audit table."""
    return loading.load_legacy_archive(
        read_numbered_lines(spark, args.files), args.table
    )


def _deliver_unread_records(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deliver unread metric records to a consumer group and commit its offsets."""
    log_df = read_log(spark, args.log)
    commits_df = read_files(spark, args.commits, schemas.COMMITS)
    consumer_group = readers.ConsumerGroup(args.group, args.from_end)
    return readers.deliver(
        log_df, commits_df, consumer_group, args.output, args.positions
    )


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill an alert table from stored samples."""
    return backfill.backfill_alerts(_read_samples(spark, args), args.table, args.rules)


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert a metric log into a readings table initialised from stored samples."""
    history.init_readings_table(_read_samples(spark, args), args.table)
    return history.merge_log(read_log(spark, args.log), args.table, args.quarantine)


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a metric log into a table of hourly means initialised from stored samples."""
    history.init_hourly_table(_read_samples(spark, args), args.table)
    return history.refresh_hourly(read_log(spark, args.log), args.table)


def _roll_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Downsample stored samples into five-minute, hourly and daily tables."""
    return history.roll_up(_read_samples(spark, args), args.output)


def _compress(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply lossy compression to samples and write the result to a table."""
    return history.compress_history(_read_samples(spark, args), args.table)


def _expire(spark: SparkSession, args: Arguments) -> DataFrame:
    """Expire stored metric log records older than the retention period."""
    as_of = args.as_of or datetime.now(UTC)
    retention_period = timedelta(hours=args.keep_hours)
    log_df = read_log(spark, args.log) if args.log else None
    result = retention.apply_retention(
        spark, args.table, as_of, retention_period, log_df
    )
    for path in result.retired_folders:
        print(f"no longer in use: {path}", file=sys.stderr)
    return result.records


def _read_samples(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_files(spark, args.samples, schemas.SAMPLES)


def _parse_window(text: str) -> TumblingWindow:
    return TumblingWindow(*map(int, text.split("+")))


def _parse_fields(text: str) -> dict[str, str]:
    return dict(field.split("=", 1) for field in text.split(",") if field)


def _parse_limits(text: str) -> RuleSet:
    thresholds = {name: float(percent) for name, percent in _parse_fields(text).items()}
    return STANDARD_RULES.with_limits(**thresholds)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


_OPTIONS = {
    "label": {
        "default": DEFAULT_SOURCE,
        "help": "the source to name in each archived alert",
    },
    "add": {
        "type": _parse_fields,
        "metavar": "NAME=TEXT,...",
        "help": "set these, and not the label",
    },
    "drop": {
        "nargs": "*",
        "default": archiver.DROPPED_FIELDS,
        "help": "fields to remove",
    },
    "may_resend": {"action": "store_true", "help": "archive each alert id only once"},
    "from_samples": {
        "action": "store_true",
        "help": "the source is a table of typed samples",
    },
    "until_now": {
        "action": "store_true",
        "help": "measure throughput up to the present",
    },
    "from_end": {
        "action": "store_true",
        "help": "leave out what the log holds at the first start",
    },
    "from_archiver": {
        "action": "store_true",
        "help": "the source is the archiver's output",
    },
    "rules": {"required": True, "help": "location of the rule table"},
    "limits": {
        "dest": "rules",
        "type": _parse_limits,
        "default": STANDARD_RULES,
        "metavar": "RULE=PERCENT,...",
        "help": "other thresholds for the built-in rules",
    },
    "inventory": {"required": True, "help": "location of the host list"},
    "alert_log": {"required": True, "help": "location of the alert log"},
    "window": {
        "type": _parse_window,
        "default": "40+15",
        "help": "SIZE+GRACE in seconds",
    },
    "every": {"help": "keep running, with a batch this often (such as '5 seconds')"},
    "files_per_batch": {"type": int, "help": "split a backlog of files into batches"},
    "output": {"help": "write the result to this new Parquet folder"},
    "group": {"required": True, "help": "the reader's group id"},
    "log": {"help": "first store the new records of this log"},
    "keep_hours": {"type": float, "default": retention.RETENTION / timedelta(hours=1)},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "ISO time with a zone; now by default",
    },
}


def _add_command(
    subparsers,
    name: str,
    action: Callable,
    path_args: Sequence[str],
    options: Sequence[str] = (),
) -> argparse.ArgumentParser:
    summary = _get_docstring_summary(
        action.args[0] if isinstance(action, partial) else action
    )
    parser = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )
    parser.set_defaults(action=action)
    for path_arg in path_args:
        parser.add_argument(path_arg)
    for option in options:
        parser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fleetgauge", description="Monitor a fleet of hosts on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument(
        "--export", help="write the result to this new folder as plain Parquet"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the plans.")
    describe_parser = commands.add_parser(
        "describe", help="Say what a plan returns and what it is for."
    )
    describe_parser.add_argument("plan", choices=all_plans(), metavar="plan")

    run_parser = _add_command(commands, "run", _run_plan, [], ["output"])
    run_parser.add_argument("plan", choices=all_plans(), metavar="plan")
    run_parser.add_argument("data")

    _add_command(
        commands,
        "live",
        _run_live_pipeline,
        _STREAM_PATH_ARGS,
        ["label", "limits", *_TRIGGER_OPTIONS],
    )
    stream_parser = commands.add_parser(
        "stream", help="Start or resume one streaming job."
    )
    stream_commands = stream_parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in STREAMING_JOBS.items():
        action = partial(_run_stream, job, options)
        _add_command(
            stream_commands,
            name,
            action,
            _STREAM_PATH_ARGS,
            [*options, *_TRIGGER_OPTIONS],
        )

    _add_command(commands, "read", _read_current_rows, ["table"])
    _add_command(
        commands, "monitor", _monitor, ["snapshots", "output"], ["label", "limits"]
    )
    _add_command(commands, "publish", _publish, ["snapshots", "log"])
    _add_command(commands, "load-metrics", _load_metrics, ["log", "table"])
    _add_command(commands, "load-alerts", _load_alerts, ["log", "table"])
    _add_command(commands, "load-archive", _load_archive, ["files", "table"])
    deliver_path_args = ["log", "commits", "output", "positions"]
    _add_command(
        commands,
        "deliver",
        _deliver_unread_records,
        deliver_path_args,
        ["group", "from_end"],
    )
    _add_command(commands, "backfill", _backfill, ["samples", "table"], ["limits"])
    _add_command(commands, "merge", _merge, ["samples", "log", "table", "quarantine"])
    _add_command(commands, "refresh", _refresh, ["samples", "log", "table"])
    _add_command(commands, "rollup", _roll_up, ["samples", "output"])
    _add_command(commands, "compress", _compress, ["samples", "table"])
    _add_command(commands, "expire", _expire, ["table"], ["as_of", "keep_hours", "log"])
    return parser
