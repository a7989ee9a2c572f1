"""Tests that the CLI dispatches to each job with the correct arguments."""

import inspect

import pytest

from fleetgauge import cli, schemas
from tests.support import alert, metric, sample, make_snapshot


@pytest.fixture
def run(spark, tables, tmp_path, capsys, monkeypatch):
    """Return a CLI runner that expands ``{out}``, ``{data}`` and table name placeholders to paths."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    tables.fill("metric_samples", [sample("DISK", 97), sample("DISK", 1, 500)])
    tables.fill("metric_log", [metric("DISK", 98)])
    tables.fill("host_snapshots", [make_snapshot(0, disk=99.0)])
    tables.fill("alert_log", [alert("RAM", "CRITICAL", host=host) for host in (1, 2)])
    tables.fill(
        "host_inventory", [{"host_id": host, "rack": "rack-9"} for host in (1, 2)]
    )
    archive_line = "{severity=WARNING, component_id=RAM, source=lab, message=long ago}"
    (tmp_path / "old.log").write_text(f"{archive_line}\n")
    paths = {name: tables.path(name) for name in schemas.TABLES}
    paths |= {"out": tmp_path, "data": tables.folder}

    def run_command(command):
        cli.main([arg.format(**paths) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("list", "all_alerts"),
        ("describe grace_sweep", "delays every alert"),
        ("run instant_alerts {data} --output {out}/result", "97.0% in use"),
        ("stream alerts {metric_log} {out}/log {out}/state", "98.0"),
        (
            "stream windows {metric_samples} {out}/windows {out}/state --window 300+0",
            "97.0",
        ),
        (
            "stream racks {alert_log} {out}/racks {out}/state --inventory {host_inventory}",
            "rack-9",
        ),
        (
            "stream archiver {alert_log} {out}/lines {out}/state --add source=den --drop",
            "den",
        ),
        ("stream text-archive {out}/old.log {out}/lines {out}/state", "long ago"),
        ("monitor {host_snapshots} {out}/chain --label lab", "lab"),
        ("backfill {metric_samples} {out}/alerts", "instant"),
        (
            "backfill {metric_samples} {out}/alerts --limits instant=0.5",
            ": 1.0% in use",
        ),
        ("merge {metric_samples} {metric_log} {out}/readings {out}/rejects", "updated"),
        ("refresh {metric_samples} {metric_log} {out}/hours", "65.33"),
        ("rollup {metric_samples} {out}/tiers", "86400"),
        ("compress {metric_samples} {out}/kept", "restored"),
        (
            "expire {out}/log --log {metric_log} --as-of 2024-01-01T05:00Z --keep-hours 5",
            "DISK",
        ),
        ("live {host_snapshots} {out}/live {out}/state", "system_alerts"),
        ("publish {host_snapshots} {out}/log", '"value":99.0'),
        ("load-metrics {metric_log} {out}/metrics", "98.0"),
        ("load-alerts {alert_log} {out}/alerts", "CRITICAL"),
        ("load-archive {out}/old.log {out}/audit", "long ago"),
        (
            "deliver {metric_log} {consumer_offsets} {out}/new {out}/positions --group lab",
            "DISK",
        ),
    ],
)
def test_command_prints_expected_output(run, command, printed):
    assert printed in run(command)


def test_versioned_table_is_exported_as_plain_parquet(spark, run, tmp_path):
    for _ in range(2):
        run("backfill {metric_samples} {out}/alerts")
    run("--export {out}/plain read {out}/alerts")
    assert spark.read.parquet(str(tmp_path / "plain")).count() == 1


def test_rejects_limit_for_unknown_rule(run):
    with pytest.raises(SystemExit):
        run("backfill {metric_samples} {out}/alerts --limits instnat=90")


@pytest.mark.parametrize("name", cli.STREAMING_JOBS)
def test_stream_command_options_match_job_signature(name):
    job, options = cli.STREAMING_JOBS[name]
    positional_args = ("spark", "source", "output", "state", "pace")
    inspect.signature(job).bind(
        *positional_args, **dict.fromkeys(map(cli.parameter_of, options))
    )
