import pytest
from hourbook.scale.checkpoints import materialize, release_checkpoints
from tests.support.disk import TempFileTracker
from tests.traffic.support import examples


def test_releasing_derived_dataframe_preserves_source_checkpoint(spark):
    tracker = TempFileTracker(spark)
    materialized_df = materialize(spark.range(100).repartition(3))
    release_checkpoints(materialized_df.filter("id < 5"))
    assert len(materialized_df.collect()) == 100
    release_checkpoints(materialized_df)
    assert tracker.size() == 0
