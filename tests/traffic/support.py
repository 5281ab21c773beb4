"""Synthetic test data. Text is random so that shuffle compression cannot shrink it."""

import random

from hourbook.learning.encoding import FeatureSet
from tests.support.rows import event

FEATURES = FeatureSet(None, ("summary", "color_id"))
BODY_BYTES = 1_000_000


def make_large_events():
    """Build 100 events whose descriptions total `BODY_BYTES`, plus a duplicate of the last one."""
    bodies = [random.Random(i).randbytes(BODY_BYTES // 200).hex() for i in range(100)]
    events = [
        {**event(f"e{i}", "09:00"), "summary": f"t{i}", "description": body}
        for i, body in enumerate(bodies)
    ]
    return [*events, events[-1]]


def examples(spark, num_rows, num_titles, title_bytes=64):
    """Build examples for model 0 with three labels that are fully determined by `color_id`."""
    title_expr = f"array_join(transform(sequence(1, {title_bytes // 64}), no -> sha2(no || ':' || id % {num_titles}, 256)), '')"
    key_exprs = (
        "id % 200 AS owner_id",
        "'' AS event_id",
        "id AS entry_id",
        "0 AS model_id",
    )
    return spark.range(num_rows).selectExpr(
        *key_exprs,
        "string(id % 3) AS label",
        "id % 6 AS color_id",
        f"{title_expr} AS summary",
    )
