"""Daily fetch latency percentiles checked against exact ranks computed in pandas."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from partsyard.plans import fetches


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latency_quantiles_within_one_percent_of_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    log = pq.read_table(f"{folder}/fetch_log.parquet", columns=["started_at", "http_status", "elapsed_ms"]).to_pandas()
    ok = log[(log["http_status"] == 200) & log["elapsed_ms"].notna()]
    days = ok.groupby(ok["started_at"].dt.tz_convert("UTC").dt.date)["elapsed_ms"].apply(lambda s: sorted(int(v) for v in s))
    got = {r["day"]: r for r in fetches.fetch_latency_quantiles(spark, folder).collect()}
    assert set(got) == set(days.index)
    for day, vals in days.items():
        n = len(vals)
        assert got[day]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[day][col]
            assert v in vals
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            target = math.ceil(q * n)
            assert first - 0.01 * n <= target <= last + 0.01 * n, (day, col, v, first, last, target)
