import pytest

from hourbook.scale.bounds import BROADCAST_LIMIT_SETTING


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_LIMIT_SETTING: -1})
