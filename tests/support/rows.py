"""Builders for input rows. All people, addresses and projects here are made up for the tests."""

from __future__ import annotations

import base64
import uuid
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourbook.sources.inputs import Inputs
from hourbook.sources.tables import SourceTable


def at(text: str) -> datetime:
    """Parse an RFC 3339 timestamp, or `HH:MM[:SS]` as a UTC time on the default run date."""
    return datetime.fromisoformat(text if "T" in text else f"2025-04-16T{text}Z")


def event(
    event_id: str,
    start: str,
    summary: str | None = "Standup",
    minutes: int = 30,
    **fields,
) -> dict:
    start_time = at(start)
    return {
        "owner_id": 1,
        "event_id": event_id,
        "summary": summary,
        "event_type": "default",
        "creator": {"email": "lead@example.test"},
        "event_start": {"date_time": start_time.isoformat()},
        "event_end": {
            "date_time": (start_time + timedelta(minutes=minutes)).isoformat()
        },
        **fields,
    }


def make_event_poll(sighting_id: int, polled_at: str, event_row: dict) -> dict:
    return {**event_row, "sighting_id": sighting_id, "polled_at": at(polled_at)}


def make_attendee(
    email: str | None, response: str = "accepted", is_self: bool | None = None
) -> dict:
    return {"email": email, "is_self": is_self, "response_status": response}


def entry(
    entry_id: int,
    start: str,
    description: str | None = "Standup",
    minutes: int = 30,
    **fields,
) -> dict:
    stop_time = at(start) + timedelta(minutes=minutes)
    return {
        "entry_id": entry_id,
        "owner_id": 1,
        "entry_start": at(start).isoformat(),
        "entry_stop": stop_time.isoformat(),
        "description": description,
        "duration": 60 * minutes,
        "pid": 1,
        "logged_at": stop_time,
        **fields,
    }


def make_trigger(
    trigger_id: int, fired_at: str, hours: int | str = 4, owner_id: int = 1
) -> dict:
    payload = base64.b64encode(str(hours).encode()).decode()
    return {
        "trigger_id": trigger_id,
        "owner_id": owner_id,
        "fired_at": at(fired_at),
        "payload": payload,
    }


def pages(*bodies: str | None) -> list[dict]:
    return [
        {"page_id": i, "owner_id": 1, "fetched_at": at("12:00"), "body": body}
        for i, body in enumerate(bodies)
    ]


def projects(*names: str) -> list[dict]:
    return [{"project_id": i, "project_name": name} for i, name in enumerate(names, 1)]


def model(
    model_id: int,
    stored_at: str,
    weights: dict[tuple, dict[str, float]],
    project_rows: list[dict],
) -> dict[str, list]:
    """Build the three model store tables for one model. `weights` is keyed by `(feature, token[, idf])`."""
    features = [
        {
            "model_id": model_id,
            "feature": feature,
            "token": token,
            "idf": idf[0] if idf else 1.0,
            "weights": [
                {"label": label, "weight": weight}
                for label, weight in label_weights.items()
            ],
        }
        for (feature, token, *idf), label_weights in weights.items()
    ]
    return {
        "model_versions": [{"model_id": model_id, "stored_at": at(stored_at)}],
        "model_features": features,
        "model_projects": [
            {**project, "model_id": model_id} for project in project_rows
        ],
    }


def make_keyword_model(
    model_id: int = 1, stored_at: str = "00:00", default: str = "Delivery"
) -> dict[str, list]:
    """Build a model that predicts `default` unless the text contains a keyword.

    The keywords are `hiring`, `shared` (maps to two projects) and `gone` (maps to no project).
    """
    keywords = {"hiring": "Resourcing", "shared": "Shared", "gone": "Gone"}
    intercepts = {
        label: float(label == default) for label in ("Delivery", *keywords.values())
    }
    weights = {
        ("bias", ""): intercepts,
        **{("term", word): {label: 5.0} for word, label in keywords.items()},
    }
    return model(
        model_id,
        stored_at,
        weights,
        projects("Delivery", "Resourcing", "Shared", "Shared"),
    )


@cache
def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _get_source_tables(data_dir: Path | str) -> dict[str, SourceTable]:
    inputs = Inputs(SparkSession.active(), str(data_dir))
    return {
        name: table
        for name, table in vars(inputs).items()
        if isinstance(table, SourceTable)
    }


def add_rows(data_dir: Path | str, **tables: list[dict]) -> None:
    """Append rows to each named table as a new Parquet file."""
    sources = _get_source_tables(data_dir)
    for name, rows in tables.items():
        path = Path(sources[name].path)
        path.mkdir(parents=True, exist_ok=True)
        # Spark ignores hidden files, so a running stream never reads a partially written file.
        pq.write_table(
            pa.Table.from_pylist(rows, _ddl_to_arrow_schema(sources[name].schema)),
            path / ".incoming",
        )
        (path / ".incoming").rename(path / f"{uuid.uuid4()}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Create a directory with all input tables, empty unless rows are given."""
    add_rows(data_dir, **{**dict.fromkeys(_get_source_tables(data_dir), []), **tables})
    return str(data_dir)


def make_df(rows: list[dict] | list[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame through Arrow, so no Python worker is needed."""
    schema = _ddl_to_arrow_schema(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, schema), StructType.fromDDL(ddl)
    )
