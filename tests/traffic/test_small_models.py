import pyarrow as pa
import pytest

from hourbook.learning.shard_solver import map_shards
from tests.traffic.support import examples


def test_map_shards_groups_across_batches_and_combines_results():
    def count_rows(shard):
        return shard.slice(0, 1).append_column("size", pa.array([len(shard)]))

    batches = pa.table({"key": [None, None, None, 1, 2, 2, 2, 2, 2, 3]}).to_batches(2)
    (result,) = map_shards(iter(batches), ["key"], count_rows)
    assert result.to_pydict() == {"key": [None, 1, 2, 3], "size": [3, 1, 5, 1]}
