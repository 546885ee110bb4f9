"""Tests for streaming jobs with incremental input, mid-batch failures and restarts."""

import pytest
from tastegrid.operators.bandit import score_arms
from tastegrid.plans import streams_sql
from tastegrid.sources.tables import read_table, stream_table
from tastegrid.streaming import counters
from tastegrid.streaming.rating_topic import IngestedMessages
from tests.helpers import assert_matches_sql, collect_rows, stopped_at
from tests.tables import add_file, make_edge_case_tables

TABLES = make_edge_case_tables()


@pytest.fixture
def folder(data_dirs):
    return data_dirs["awkward"]


@pytest.fixture
def in_instalments(spark, tmp_path):
    """Return a runner that feeds ``start_query(*streams, checkpoint)`` its input in two halves.

    The second run is interrupted at ``failure_point`` and then restarted from the checkpoint.
    """

    def split_with_redelivery(name):
        rows = TABLES[name]
        midpoint = len(TABLES[name]) // 2
        first_half = list({row[0]: row for row in rows[:midpoint]}.values())
        redelivered = [
            row
            for index, row in enumerate(rows[1:midpoint], 1)
            if row[0] == rows[index - 1][0]
        ]
        return first_half, rows[midpoint:] + redelivered

    def run(start_query, table_names, failure_point, split_rows=split_with_redelivery):
        def process_available():
            streams = (
                stream_table(spark, tmp_path / "in", name) for name in table_names
            )
            start_query(*streams, str(tmp_path / "checkpoint")).awaitTermination()

        for name in table_names:
            add_file(tmp_path / "in", name, split_rows(name)[0][::-1])
        process_available()
        for name in table_names:
            add_file(tmp_path / "in", name, split_rows(name)[1])
        with stopped_at(failure_point):
            process_available()
        process_available()

    return run


def test_click_through_counters(spark, folder, in_instalments, tmp_path):
    table = counters.click_through_table(spark, tmp_path)
    in_instalments(
        lambda impressions, clicks, checkpoint: counters.track_click_through(
            impressions, clicks, table, checkpoint
        ),
        ["impressions", "click_log"],
        "ctr",
    )
    assert_matches_sql(
        table.read().where("impressions > 0"),
        streams_sql.CLICK_THROUGH_COUNTERS,
        folder,
    )


def test_daily_volume_includes_late_arriving_rows(
    spark, folder, in_instalments, tmp_path
):
    table = counters.daily_volume_table(spark, tmp_path)
    in_instalments(
        lambda df, checkpoint: counters.track_daily_volume(df, table, checkpoint),
        ["feedback"],
        "daily_volume",
    )
    assert_matches_sql(table.read(), streams_sql.DAILY_VOLUME, folder)


@pytest.mark.parametrize("weak_point", ["message_quarantine", "topic_counters"])
def test_messages_are_ingested_once_despite_late_redelivery(
    spark, folder, in_instalments, tmp_path, weak_point
):
    ingested = IngestedMessages(spark, tmp_path)
    assert collect_rows(ingested.counters()) == [(0, 0, 0, 0, 0)]
    in_instalments(ingested.land, ["rating_messages"], weak_point)
    assert_matches_sql(ingested.read(), streams_sql.INGESTED_MESSAGES, folder)
    assert_matches_sql(ingested.counters(), streams_sql.TOPIC_COUNTERS, folder)


def test_backlog_counts_messages_not_yet_ingested(spark, tmp_path):
    ingested = IngestedMessages(spark, tmp_path)
    messages = TABLES["rating_messages"]
    add_file(
        tmp_path / "in", "rating_messages", [row for row in messages if row[0] >= 50]
    )
    ingested.land(
        stream_table(spark, tmp_path / "in", "rating_messages"),
        f"{tmp_path}/checkpoint",
    ).awaitTermination()
    add_file(
        tmp_path / "in", "rating_messages", [row for row in messages if row[0] <= 80]
    )
    assert (
        ingested.counters(read_table(spark, tmp_path / "in", "rating_messages"))
        .first()
        .backlog
        == 5
    )
