"""Test parsing of CSV files, JSON events and Kafka records. The corrupted payloads are synthetic."""

import json
from datetime import datetime
from tastegrid.operators.feedback import parse_messages
from tastegrid.sources.topics import kafka_records_as_messages
from tests.helpers import assert_same_rows, collect_rows
from tests.tables import make_df


def test_parses_only_strictly_valid_json_objects(spark):
    event = '{"user_id": 1, "movie_id": 2, "rating": 4}'
    valid_payloads = [event, f" \n{event}\t"]
    valid_payloads += [
        event.replace("{", prefix)
        for prefix in ('{"x": {"rating": "a"}, ', '{"timestamp": [{}], ')
    ]
    ignored_fields = (
        f'"x": {"7" * 1200}',
        f'"timestamp": {"7" * 1200}',
        '"timestamp": {"a": 1, "a": 2}',
    )
    valid_payloads += [event.replace("{", f"{{{field}, ") for field in ignored_fields]
    invalid_payloads = [
        event + suffix
        for suffix in (" x", "]", "}", "}]", ",", event, f", {event}", "] [1")
    ]
    invalid_endings = (
        ",}",
        ', "x": NaN}',
        ', "x": 01}',
        ", x: 1}",
        ', "x": "\\q"}',
        "e999}",
        "/**/}",
        ', "timestamp": [NaN]}',
    )
    invalid_payloads += [event.replace("}", ending) for ending in invalid_endings]
    invalid_payloads += [
        f"[{event}]",
        event.replace('"', "'"),
        event.replace("user_id", "USER_ID"),
    ]
    invalid_payloads += [
        event.replace("4", rating)
        for rating in ("NaN", '"NaN"', '"4"', "+4", "4.", "Infinity")
    ]
    invalid_payloads += [
        event.replace("1", user) for user in ("1e0", "1.0", "true", '""')
    ]
    rows = [
        (index, payload, datetime(2024, 3, 31, 2, 30))
        for index, payload in enumerate(valid_payloads + invalid_payloads)
    ]
    parsed_df = parse_messages(make_df(spark, "rating_messages", rows)).select(
        "payload", "status", "rated_at"
    )
    expected = [(text, "ok", 1711852200) for text in valid_payloads] + [
        (text, "unreadable", None) for text in invalid_payloads
    ]
    assert_same_rows(collect_rows(parsed_df), expected)


def test_kafka_message_ids_increase_within_a_partition(spark):
    records_df = spark.range(4).selectExpr(
        "id div 2 AS offset",
        "int(id % 2) AS partition",
        "binary('{}') AS value",
        "timestamp_micros(1711852200000001) AS timestamp",
    )
    messages = collect_rows(kafka_records_as_messages(records_df))
    ids = [message[0] for message in messages]
    assert ids == sorted(set(ids))
    assert {message[1:] for message in messages} == {
        ("{}", datetime(2024, 3, 31, 2, 30, 0, 1))
    }
