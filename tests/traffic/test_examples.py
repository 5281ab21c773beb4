from hourbook.operators.examples import get_complete_events, with_split
from hourbook.scale import keyed
from hourbook.scale.keyed import deduplicate, split_by_keys
from tests.support.compare import values
from tests.support.tasks import measure_total_shuffle_write
from tests.traffic.support import BODY_BYTES, make_large_events, examples


def test_deduplication_shuffles_only_duplicate_events(spark, make_inputs):
    events_df = get_complete_events(
        make_inputs(calendar_events=make_large_events()).calendar_events.read()
    )
    assert measure_total_shuffle_write(spark, events_df.toArrow) < BODY_BYTES / 10
    assert events_df.count() == 100


def test_train_test_split_shuffles_only_held_out_examples(spark):
    df = examples(spark, 300, 300, 4_096).drop("owner_id")
    df, results = (
        df.selectExpr("*", "1L AS owner_id", "timestamp_seconds(entry_id) AS start_tm"),
        [],
    )
    assert (
        measure_total_shuffle_write(
            spark, lambda: results.append(with_split(df).toArrow())
        )
        < 300 * 4_096 / 10
    )
    assert values(results[0], "entry_id", "split") == [
        (i, "train" if i < 297 else "test") for i in range(300)
    ]


def test_no_rows_are_lost_with_saturated_filter_and_null_keys(spark, monkeypatch):
    monkeypatch.setattr(keyed, "_FILTER_WORDS", 1)
    df = spark.range(230).selectExpr("nullif(id % 200, 0) AS key")
    assert deduplicate(df, ["key"]).count() == 200
    candidates_df, unmatched_df = split_by_keys(
        df, spark.range(30).selectExpr("nullif(int(id), 0) AS key")
    )
    assert (
        candidates_df.count() + unmatched_df.count() == 230
        and unmatched_df.filter("key < 30 OR key IS NULL").isEmpty()
    )
