"""Test payload validation against a standard JSON parser. All corrupt payloads are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import archive, records
from fleetgauge.plans import archiving, ingest
from tests.awkward import INVALID_PAYLOADS
from tests.support import alert, at, make_record, collect_sorted_rows, make_snapshot

VALID_PAYLOAD = '{"timestamp": 1.5, "component_id": "RAM", "value": 96.0, "unit": "%"}'

EDGE_CASE_PAYLOADS = [
    VALID_PAYLOAD,
    VALID_PAYLOAD.replace("96.0", "96"),
    VALID_PAYLOAD.replace("96.0", "-1E+2"),
    VALID_PAYLOAD.replace("96.0", "1e999"),
    VALID_PAYLOAD.replace("96.0", "0.1234567890123456789012345678901234567890123"),
    VALID_PAYLOAD.replace("96.0", "123456789012345678901234567890"),
    VALID_PAYLOAD.replace("96.0", "NaN"),
    VALID_PAYLOAD.replace("96.0", '"NaN"'),
    VALID_PAYLOAD.replace("96.0", "Infinity"),
    VALID_PAYLOAD.replace("96.0", "096"),
    VALID_PAYLOAD.replace("96.0", "96."),
    VALID_PAYLOAD.replace("96.0", "+96"),
    VALID_PAYLOAD.replace("96.0", "true"),
    VALID_PAYLOAD.replace("96.0", '1, "value": 2'),
    VALID_PAYLOAD.replace("96.0", '1, "value": null'),
    VALID_PAYLOAD.replace("96.0", '"high", "value": 2'),
    VALID_PAYLOAD.replace("96.0", '{"a": 1, "a": 2}'),
    VALID_PAYLOAD.replace("value", "Value"),
    VALID_PAYLOAD.replace("value", "v\\u0061lue"),
    VALID_PAYLOAD.replace("RAM", ': ,}\\"'),
    VALID_PAYLOAD.replace("RAM", ": ,}"),
    VALID_PAYLOAD.replace("RAM", "R\tAM"),
    VALID_PAYLOAD.replace("RAM", "\\q"),
    VALID_PAYLOAD.replace("RAM", "負荷 😀"),
    VALID_PAYLOAD.replace("}", ",}"),
    VALID_PAYLOAD.replace(
        "}", ', "extra": {"a": 1, "a": 2}, "corrupt": 1, "frame_mark": 1}'
    ),
    VALID_PAYLOAD.replace(
        "}",
        ', "source": "old",\r\n"list": [1, {"a": ",]\\"", "timestamp": []}], "z": 1}',
    ),
    VALID_PAYLOAD.replace(" ", ""),
    VALID_PAYLOAD.replace(" ", "", 1),
    VALID_PAYLOAD.replace("RAM", "%2$s %d"),
    VALID_PAYLOAD.replace("RAM", "à\x7f\u2028"),
    '{"timestamp":5,"component_id":"RAM","severity":"WARNING","message":"à 96%, {ok}"}',
    VALID_PAYLOAD.replace("timestamp", "time\\u0073tamp"),
    "{ \n}",
    VALID_PAYLOAD + "\n",
    VALID_PAYLOAD + VALID_PAYLOAD,
    VALID_PAYLOAD + "," + VALID_PAYLOAD,
    VALID_PAYLOAD + "]}",
    VALID_PAYLOAD + ',{"frame_mark":0}]}',
    VALID_PAYLOAD + '],"items":[' + VALID_PAYLOAD,
    VALID_PAYLOAD + " // comment",
]


def generate_mutated_payloads(n):
    rng = random.Random(3)
    for _ in range(n):
        chars = list(rng.choice(EDGE_CASE_PAYLOADS))
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(chars))
            chars[start : start + rng.choice([0, 1, 1, 4])] = rng.choice(
                ['"', *"{}[]:,\\ 0e-.", ""]
            )
        yield "".join(chars)


def standard_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(payload, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def verdict(payload):
    """Return the payload's four metric fields if it is valid, otherwise the rejection reason."""
    parsed = standard_object(payload)
    if parsed is None:
        return "not_object" if payload else "empty"
    fields = tuple(parsed.get(name) for name in records.METRIC_FIELDS)
    if None in fields:
        return "missing_field"
    return (
        fields if list(map(type, fields)) == [float, str, float, str] else "wrong_type"
    )


@pytest.fixture
def payloads():
    return [
        *INVALID_PAYLOADS,
        *EDGE_CASE_PAYLOADS,
        *(f" {payload}" for payload in EDGE_CASE_PAYLOADS),
        *generate_mutated_payloads(6000),
    ]


@pytest.fixture
def log(tables, payloads):
    return tables.fill(
        "alert_log", [make_record(payload, seq=i) for i, payload in enumerate(payloads)]
    )


def test_strict_parsing_matches_standard_json_parser(log, payloads):
    valid_rows = collect_sorted_rows(
        records.parse_metrics(log), "seq", *records.METRIC_FIELDS
    )
    invalid_rows = collect_sorted_rows(
        records.reject_metrics(log), "seq", "reason", "payload"
    )
    actual = {row[0]: row[1:] for row in valid_rows} | {
        seq: reason for seq, reason, _ in invalid_rows
    }

    assert len(valid_rows) + len(invalid_rows) == len(payloads)
    assert [
        (payload, actual[i])
        for i, payload in enumerate(payloads)
        if actual[i] != verdict(payload)
    ] == []
    assert all(payload == payloads[seq] for seq, _, payload in invalid_rows)


def test_lenient_parsing_distinguishes_missing_from_invalid_fields(log, payloads):
    def get_field(parsed, name, default):
        value = parsed.get(name, default)
        return value if type(value) is type(default) else None

    expected = [
        (seq, get_field(parsed, "component_id", ""), get_field(parsed, "value", 0.0))
        for seq, parsed in enumerate(map(standard_object, payloads))
        if parsed is not None
    ]
    assert (
        collect_sorted_rows(
            records.parse_metrics_lenient(log), "seq", "component_id", "value"
        )
        == expected
    )


def test_alert_timestamps_must_be_integer_milliseconds_in_range(tables):
    literals = [
        "0",
        "9999999999999",
        "10000000000000",
        "-1",
        "5.0",
        "5e3",
        '"5"',
        "9" * 30,
    ]
    template = '{"timestamp":%s,"component_id":"RAM","severity":"odd","message":""}'
    log_df = tables.fill(
        "alert_log",
        [make_record(template % literal, seq=i) for i, literal in enumerate(literals)],
    )

    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            records.validate_alerts(log_df), "seq", "reason"
        )
    ]
    assert reasons == [None, None, "bad_time", "bad_time"] + ["wrong_type"] * 4


@pytest.mark.parametrize(
    ("plan", "edit"),
    [
        (archiving.add_static_field, lambda fields: fields | {"source": "monitor"}),
        (
            archiving.drop_fields,
            lambda fields: {
                name: fields[name] for name in fields if name != "timestamp"
            },
        ),
    ],
)
def test_payload_edit_changes_only_target_field(
    spark, tables, log, payloads, plan, edit
):
    actual = collect_sorted_rows(plan(spark, tables.folder), "seq", "payload", "edited")
    for original, (_, payload, is_edited) in zip(payloads, actual, strict=True):
        fields = standard_object(original)
        assert is_edited == (fields is not None)
        assert (
            standard_object(payload) == edit(fields)
            if is_edited
            else payload == original
        )


def test_archive_line_preserves_unedited_fields_verbatim(tables):
    payload = (
        '{"timestamp":1,"z":1.0,\n"source":"old","tags":{"timestamp":2,"a":1e999}}'
    )
    log_df = tables.fill("alert_log", [make_record(payload, seq=4, host=-9)])

    lines_df = archive.to_lines(
        archive.edit_payloads(log_df, {"source": 'new "one"'}, ["timestamp"])
    )
    expected_payload = (
        '{"z":1.0,"tags":{"timestamp":2,"a":1e999},"source":"new \\"one\\""}'
    )
    expected_line = f'{{"part_id":0,"seq":4,"host_id":-9,"alert":{expected_payload}}}'
    assert collect_sorted_rows(archive.number_lines(lines_df)) == [
        (0, 4, -9, expected_line)
    ]


def test_archived_alerts_round_trip(tables):
    messages = ["", " padded ", 'a "quote"\r\n\\', "負荷 😀", "%s %d", "x" * 100_000]
    log_df = tables.fill(
        "alert_log", [alert("RAM", "WARNING", message=message) for message in messages]
    )

    restored_df = archive.from_lines(
        archive.to_lines(archive.add_static_field(log_df, "monitor"))
    )
    assert [
        message for _, message in collect_sorted_rows(restored_df, "seq", "message")
    ] == messages


def test_published_readings_round_trip(spark, tables):
    rng = random.Random(5)
    cores = [rng.random() * 10.0 ** rng.randrange(-300, 300) for _ in range(128)]
    snapshots = [
        make_snapshot(0.123456, cores=cores),
        *[
            make_snapshot(
                1, cpu=math.nan, cores=[None, math.inf, 7.0], ram=None, disk=-1.0
            )
        ]
        * 2,
        make_snapshot(2, cores=None, timestamp=1e300),
        make_snapshot(3, timestamp=None),
        make_snapshot(4, timestamp=math.nan),
    ]
    tables.fill("host_snapshots", snapshots)

    expected = []
    for snapshot in snapshots[:4]:
        readings = {
            "CPU_TOTAL": snapshot["cpu_total"],
            "RAM": snapshot["ram"],
            "DISK": snapshot["disk"],
        }
        readings |= {
            f"CPU_{i}": load for i, load in enumerate(snapshot["cpu_cores"] or [])
        }
        expected += [
            (name, snapshot["timestamp"], name, value, "%")
            for name, value in readings.items()
            if value is not None and math.isfinite(value)
        ]
    published_df = ingest.publish_metrics(spark, tables.folder)
    assert collect_sorted_rows(published_df, "key", *records.METRIC_FIELDS) == sorted(
        expected
    )
    key_partitions = set(collect_sorted_rows(published_df, "key", "part_id"))
    assert len(key_partitions) == len(dict(key_partitions))
    assert {part_id for _, part_id in key_partitions} == {0, 1, 2}


def test_event_time_is_parsed_from_string_with_fallback(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:05Z",), ("soon",)], "sent string")
    events_df = records.with_event_time(df, "sent", fallback=F.lit(at(9)))
    assert collect_sorted_rows(events_df, "event_ts") == [(at(5),), (at(9),)]
