from hourbook.jobs.daily import DailyStore
from tests.support.compare import values
from tests.support.rows import event, make_event_poll
from tests.support.tasks import measure_total_shuffle_write
from tests.traffic.support import BODY_BYTES, make_large_events


def test_rows_are_shuffled_once_on_write_and_once_when_their_day_is_updated(
    spark, make_inputs, output
):
    polls = [
        make_event_poll(
            1, "10:00", event("e1", "09:00", updated="2025-04-17T00:00:00Z")
        )
    ]
    inputs = make_inputs(calendar_events=make_large_events(), event_polls=polls)
    store = DailyStore(spark, output)
    assert (
        measure_total_shuffle_write(spark, lambda: store.run(inputs)) < 2.5 * BODY_BYTES
    )
    assert values(store.events.read(), "merge_action") == ["kept"] * 99 + ["updated"]
