"""Tests that tables expose only fully committed writes."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hourbook.sources.tables import KeyedTable, Table
from tests.support.compare import values
from tests.support.rows import at, make_df, projects


def test_read_ignores_failed_and_uncommitted_writes(spark, output):
    table = Table(spark, output, "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    no_marker_writer = spark.range(5, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{output}/00000002-snapshot-unfinished")
    table.append(spark.range(2, 3))
    assert values(table.read(), "id") == [0, 1, 2]


def test_append_is_idempotent_per_batch_id(spark, output):
    table = Table(spark, output, "id bigint")
    for batch_id in (1, 1, 11):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 2


def test_append_missing_skips_existing_keys_and_empty_writes(spark, output):
    ddl = "id int, name string"
    table = Table(spark, output, ddl, sorted_by="id")
    for rows in ([(1, None), (2, "b")], [(1, None), (1, "a")], [(2, "b")], []):
        table.append_missing(make_df(rows, ddl), ["id", "name"])
    assert values(table.read(), "id", "name") == [(1, None), (1, "a"), (2, "b")]
    assert len(list(Path(output).iterdir())) == 2


def test_table_includes_base_rows_until_replaced(spark, make_inputs, output):
    base = make_inputs(projects=projects("Delivery")).projects
    table = Table(spark, output, f"{base.schema}, note string", base)
    table.append(make_df([(2, "new")], "project_id bigint, note string"))
    previous_df = table.read()
    table.replace(previous_df.filter("project_id = 2"))
    assert values(table.read(), "project_id") == [2]
    assert values(previous_df, "project_id", "project_name", "note") == [
        (1, "Delivery", None),
        (2, None, "new"),
    ]
    assert base.read().count() == 1


def test_keyed_table_keeps_latest_row_after_compaction(spark, output):
    ddl = "name string, total int"
    table = KeyedTable(spark, output, ddl, ["name"], compact_every=2)
    table.upsert(make_df([("a", 1), ("b", 1), (None, 1)], ddl), 0)
    table.upsert(make_df([("a", None)], ddl), 1)
    assert any(Path(output).glob("*-snapshot-*"))
    table.upsert(make_df([("a", 9)], ddl), 1)
    table.upsert(make_df([(None, 3)], ddl), 2)
    assert values(table.read(), "name", "total") == [(None, 3), ("a", None), ("b", 1)]


def test_merging_small_parts_preserves_committed_batch_ids(spark, output):
    table = Table(spark, output, "id bigint")
    table.merge_every = 3
    for batch_id in [*range(20), 4, 19]:
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert values(table.read(), "id") == list(range(20))
    # Twenty writes compact into two parts of nine writes each, plus two unmerged parts.
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 4
    assert values(table.read_batches_after(16), "id") == [17, 18, 19]


def test_late_arriving_row_adds_only_its_own_date_to_lookup(spark, output):
    ddl = "day int, seen timestamp"
    table = Table(spark, output, ddl, sorted_by="seen", daily=True)
    for days in (range(10, 15), range(15, 20)):
        table.append(
            make_df([(day, at(f"2025-04-{day}T00:30:00Z")) for day in days], ddl)
        )
    batch_df = make_df(
        [(0, at("2025-04-11T23:00:00Z")), (0, at("2025-04-19T00:00:00Z"))], ddl
    )
    assert values(table.read_around(batch_df), "day") == [11, 19]
    assert table.read_around(batch_df.limit(0)).isEmpty()
