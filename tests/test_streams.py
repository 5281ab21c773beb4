"""Tests that streaming results are independent of arrival order, batching, duplicate deliveries and restarts."""

import pytest
from hourbook.sources.inputs import Inputs
from hourbook.streaming.calendar import PolledEventPredictions
from hourbook.streaming.tracker import OverdueEvents, ProjectHours
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import values
from tests.support.crashes import crash_at
from tests.support.rows import (
    add_rows,
    at,
    entry,
    event,
    make_keyword_model,
    projects,
    make_event_poll,
    write_tables,
)

STREAMED_TABLES = ("event_polls", "time_entries", "event_pages")


def run_batches_with_crash(spark, base_dir, job_cls, streamed_tables, get_crash_table):
    """Stream the shuffled edge-case tables in three batches, injecting a crash right after a commit in the second."""
    tables = make_edge_case_tables(seed=1)
    data_dir = write_tables(
        base_dir / "inputs",
        **{name: rows for name, rows in tables.items() if name not in streamed_tables}
    )
    for batch_index in range(3):
        add_rows(
            data_dir, **{name: tables[name][batch_index::3] for name in streamed_tables}
        )
        job = job_cls(Inputs(spark, data_dir), str(base_dir / "output"))
        if batch_index == 1:
            with crash_at(get_crash_table(job), committed=True):
                job.catch_up()
        result = job.catch_up()
    return result


def test_new_checkpoint_recovers_full_result_after_crash(make_inputs, tmp_path, output):
    job = ProjectHours(
        make_inputs(projects=projects("Delivery"), time_entries=[entry(1, "09:00")]),
        output,
    )
    assert values(job.catch_up(), "entry_count") == [1]
    add_rows(tmp_path / "inputs", time_entries=[entry(2, "10:00")])
    with crash_at(job.summary, committed=False):
        job.catch_up()

    add_rows(tmp_path / "inputs", time_entries=[entry(3, "11:00")])
    job.checkpoint = str(tmp_path / "another-checkpoint")
    query = job.start()
    query.awaitTermination()
    assert values(job.result(), "entry_count", "logged_seconds") == [(3, 5400)]
    assert query.lastProgress["stateOperators"] == []


def test_running_stream_picks_up_new_model(make_inputs, tmp_path, output):
    standup = event("a", "09:00")
    polls = [make_event_poll(1, "07:00", standup), make_event_poll(2, "10:00", standup)]
    inputs = make_inputs(**make_keyword_model(1, "08:00"), event_polls=polls)
    job = PolledEventPredictions(inputs, output)
    query = job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        add_rows(
            tmp_path / "inputs", **make_keyword_model(2, "12:00", default="Resourcing")
        )
        add_rows(
            tmp_path / "inputs",
            event_polls=[
                make_event_poll(3, "12:00", standup),
                make_event_poll(4, "11:00", standup),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    predictions = values(job.result(), "sighting_id", "model_id", "predicted_name")
    assert predictions == [
        (1, None, None),
        (2, 1, "Delivery"),
        (3, 2, "Resourcing"),
        (4, 1, "Delivery"),
    ]


def test_overdue_alert_fires_at_deadline_and_is_retracted_by_late_entry(
    make_inputs, tmp_path, output
):
    job = OverdueEvents(
        make_inputs(event_polls=[make_event_poll(1, "10:00", event("a", "09:00"))]),
        output,
    )
    assert job.catch_up().isEmpty()
    add_rows(
        tmp_path / "inputs",
        event_polls=[
            make_event_poll(
                2, "14:00", event("away", "13:00", event_type="outOfOffice")
            )
        ],
    )
    assert values(job.catch_up(), "event_id", "due_at") == [("a", at("14:00"))]
    add_rows(
        tmp_path / "inputs", time_entries=[entry(1, "09:00", logged_at=at("14:00"))]
    )
    assert job.catch_up().isEmpty()
