"""Tests for the CLI, which runs jobs against a shared output directory."""

import json
from pathlib import Path

import pytest

from hourbook.cli import main
from hourbook.learning.store import ModelStore
from tests.support.compare import values
from tests.support.rows import add_rows, at, entry, event, pages, projects

NOW = "2025-04-16T16:00:00Z"


@pytest.fixture
def run(spark, tmp_path, output):
    return lambda *command: main(
        [*command, "--input", str(tmp_path / "inputs"), "--output", output], spark
    )


def test_retrain_uses_merged_corrections(spark, make_inputs, tmp_path, output, run):
    record = {
        "id": 1,
        "start": "2025-04-16T09:00:00Z",
        "description": "Standup",
        "duration": 60,
        "pid": 2,
        "at": NOW,
    }
    make_inputs(
        projects=projects("Old", "Corrected", "Delivered later"),
        calendar_events=[event("a", "09:00"), event("b", "11:00")],
        time_entries=[entry(1, "09:00")],
        entry_pages=pages(json.dumps([record])),
    )
    run("merge", "entries")
    add_rows(tmp_path / "inputs", time_entries=[entry(2, "11:00", pid=3)])
    run("retrain", "--as-of", NOW, "--min-gain", "0")
    store = ModelStore.at(spark, output)
    assert store.fetch([store.latest().model_id]).labels == [
        "Corrected",
        "Delivered later",
    ]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("backfill", "time_entries"),
        ("replay", "failed_uploads"),
        ("export --wrap-days", "upload_requests"),
        ("ingest entries", "loaded_entries"),
        ("merge events", "merged_events"),
        ("stream unlogged-events --lookback-hours 4", "unlogged_sightings"),
    ],
)
def test_command_writes_output_table(spark, awkward_dir, output, command, table):
    main([*command.split(), "--input", awkward_dir, "--output", output], spark)
    assert any(Path(output, table).glob("*/_SUCCESS"))


def test_query_command_writes_parquet(spark, awkward_dir, output):
    main(
        ["query", "duplicate_entries", "--input", awkward_dir, "--output", output],
        spark,
    )
    assert "kept_entry_id" in spark.read.parquet(output).columns


def test_rejects_timestamp_without_utc_offset(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "sync",
                "--input",
                "in",
                "--output",
                "out",
                "--as-of",
                "2025-04-16T16:00:00",
            ]
        )
    assert "offset" in capsys.readouterr().err
