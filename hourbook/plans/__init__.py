"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a job leave the inputs unchanged and write to `output_dir`, by default a new directory
under `spark.checkpoint.dir`. Rerunning with the same `output_dir` resumes from the existing state.

The SQL files next to each area's `queries.py` define equivalent queries; see `statements`.
"""

from datetime import UTC, datetime

# Default reference timestamp that queries use as the current time.
AS_OF = datetime(2025, 4, 16, 16, tzinfo=UTC)
