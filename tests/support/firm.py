"""Synthetic company data in which meeting features predict the project, giving a classifier a learnable signal."""

from __future__ import annotations

import random
from datetime import timedelta

from hourbook.plans import AS_OF
from tests.support.awkward import make_edge_case_tables
from tests.support.rows import entry, event

# Title keywords, keyed by the project IDs used in the edge-case tables.
TOPICS = {
    1: ["Rollout", "Release"],
    2: ["Staffing", "Bérezés"],
    4: ["Laptops", "созвон"],
    7: ["Course", "定例会議"],
}


def make_firm_tables() -> dict[str, list[dict]]:
    """Generate three weeks of regular meetings plus some edge-case rows. The last day's meetings have no time entries."""
    rng = random.Random(0)
    edge_case_tables = make_edge_case_tables(seed=1)
    events, entries = (
        [row for row in edge_case_tables[name] if row["owner_id"] == 2]
        for name in ("calendar_events", "time_entries")
    )
    for i in range(900):
        project_id = rng.choice(list(TOPICS))
        owner_id = rng.choice([10, 10, 10, *range(11, 19)])
        start = (AS_OF - timedelta(minutes=30 * i + 30)).isoformat()
        title = f"{rng.choice(TOPICS[project_id])} {rng.choice(['sync', 'review', f'#{i}'])}"
        creator = {
            "email": f"lead{rng.choice([project_id, project_id, 0])}@example.test"
        }
        if 16 <= i < 20:
            # These are the latest examples for four owners, so a model only learns this title if trained on the holdout.
            project_id = 7
            owner_id = i - 5
            title = "Offsite"
            creator = {"email": "lead0@example.test"}
        events.append(event(f"m{i}", start, title, owner_id=owner_id, creator=creator))
        if i >= 16:
            is_mislabeled = rng.random() < 0.03
            entries.append(
                entry(
                    1_000 + i,
                    start,
                    title,
                    owner_id=owner_id,
                    pid=1 if is_mislabeled else project_id,
                )
            )
    lookup_tables = {
        name: edge_case_tables[name] for name in ("projects", "project_aliases")
    }
    return {
        **lookup_tables,
        "calendar_events": events + events[::50],
        "time_entries": entries + entries[::50],
    }
