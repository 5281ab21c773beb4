"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row text_hash count size key weight target line lines position kept keep_bitmap n_lines fingerprint stratum counts"
    " n_words quality bytes spans start holder mention kind edits chunk window token_ids license folder notices sketch"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "\t two\x0bwords\r\n",
    "É é ß 語 🙂 \x00 İ",
    "a" * 700,
]


def prose(seed: int, n_words: int) -> str:
    """Generate a text of `n_words` random words, determined by `seed`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstuäé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) tuples. `lang` and `source` are optional."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for every name in `CONFLICTING_COLUMNS`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from `make_document_table` and add the conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(make_document_table(rows)).repartition(3)
    )


def text_hash(text: str | None) -> int:
    """Compute the equivalent of Spark's `xxhash64` for `text`, treating None as an empty string."""
    return int.from_bytes(xxhash.xxh64_digest((text or "").encode(), 42), signed=True)


def sort_distinct_documents(rows: Iterable[tuple]) -> list[tuple]:
    """Return distinct (doc_id, text) pairs sorted by ID (nulls last), then by text hash."""
    distinct = {(row[0], row[1] or "") for row in rows}
    return sorted(
        distinct,
        key=lambda document: (
            document[0] is None,
            document[0] or 0,
            text_hash(document[1]),
        ),
    )


def count_row_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
