import tracemalloc

import pyarrow as pa

from hourbook.learning.shard_solver import (
    Hyperparameters,
    IterationContext,
    compact_cells,
    fit_shard,
    pack_shard,
)


def test_shard_storage_and_fitting_use_bounded_memory_per_cell():
    num_rows, terms_per_row = 5_000, 40
    model_metadata = {
        "model_id": 0,
        "bundle": 0,
        "example_count": num_rows,
        "model_labels": [0, 1],
    }
    cells = [
        {"feature": "term", "token": f"w{i}", "count": 1}
        for i in range(2 * terms_per_row)
    ]
    rows = [
        {**model_metadata, "shuffled": i, "kept": i % 2, "cells": cells[i % 2 :: 2]}
        for i in range(num_rows)
    ]
    shard = pack_shard(pa.Table.from_pylist(rows), list(model_metadata), pa.int32())
    assert shard.nbytes < 2 * num_rows * terms_per_row

    tracemalloc.start()
    try:
        weights = fit_shard(
            shard, IterationContext("model_id", 2, [[Hyperparameters()]], 0.02, 0), 1
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        len(weights) == 2 * terms_per_row and peak_bytes < 40 * num_rows * terms_per_row
    )


def test_compact_cells_deduplicates_tokens_without_changing_packed_shard():
    cells = [
        {"feature": "term", "token": f"{i:0100}" if i else None, "count": 1 + i % 3}
        for i in range(60)
    ]
    rows = [
        {"shuffled": -i, "kept": i, "cells": cells[i // 20 :][:10]}
        for i in range(1_000)
    ]
    table = pa.Table.from_pylist(rows)
    compact_table = pa.Table.from_batches(
        compact_cells(pa.RecordBatch.from_pylist(rows[offset:][:500]))
        for offset in (0, 500)
    )
    assert compact_table.get_total_buffer_size() < table.nbytes / 5
    assert pack_shard(compact_table, [], pa.int32()) == pack_shard(
        table, [], pa.int32()
    )
