"""The capped catalog walk against a plain-Python walk of the options table.

The walk visits years in the order they are first listed, makes within a
year in the order first listed, model rows in table order and parts in list
order; it stops after the N-th real link.  The Spark job must return exactly
the rows of that walk.
"""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from partsyard.plans import catalog


def _walk(options_path: str, max_links: int) -> Counter:
    rows = pq.read_table(options_path).to_pylist()
    rows = [r for r in rows if int(r["year"]) >= 2010]
    year_rank: dict = {}
    make_rank: dict = {}
    for i, r in enumerate(rows):
        year_rank.setdefault(r["year"], i)
        make_rank.setdefault((r["year"], r["make"]), i)
    order = sorted(range(len(rows)), key=lambda i: (year_rank[rows[i]["year"]], make_rank[(rows[i]["year"], rows[i]["make"])], i))
    out = []
    real = 0
    for i in order:
        r = rows[i]
        parts = [p for p in (r["parts"] or []) if p["slug"]]
        if r["load_failed"] or not parts:
            emitted = [(r["year"], r["make"], r["model"], "", "", False, 0)]
        else:
            emitted = [(r["year"], r["make"], r["model"], p["name"] or "", p["slug"], True, len(parts)) for p in parts]
        for row in emitted:
            if real >= max_links:
                return Counter(out)
            out.append(row)
            real += row[5]
    return Counter(out)


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("max_links", [1, 7, 25, 10**9])
def test_capped_walk_matches_plain_walk(spark, folder_name, max_links):
    folder = str(Path(os.environ["TEST_DATA_DIR"]) / folder_name)
    df = catalog.catalog_links_capped(spark, folder, max_links=max_links)
    got = Counter(
        (r.year, r.make, r.model, r.part_name, r.part_slug, r.url != "", r.part_count) for r in df.collect()
    )
    assert got == _walk(f"{folder}/catalog_options.parquet", max_links)
