"""The resumed catalog walk: stopped between two slices, run again, and compared with one plain expansion."""

from __future__ import annotations

from collections import Counter

import pytest

from partsyard.plans import catalog
from partsyard.sources.snapshots import Snapshots


class Stopped(Exception):
    pass


def rows(links):
    return Counter(tuple(r) for r in links.select(*catalog.LINK_COLUMNS).collect())


@pytest.fixture()
def expected(spark, odd):
    year, make = catalog.read_marker(spark, odd)
    everything = rows(catalog.catalog_links(spark, odd))
    done = {r for r in everything if int(r[1]) < int(year) or (r[1] == year and r[2].lower() <= make)}
    return Counter({r: n for r, n in everything.items() if r not in done})


@pytest.mark.parametrize("lost", ["links", "commit"])
def test_a_stopped_walk_goes_on_without_lost_or_repeated_rows(spark, odd, tmp_path, monkeypatch, expected, lost):
    out = str(tmp_path)
    commit, write, steps = Snapshots.commit, catalog.write_links_csv, []

    def stop(real):
        def step(*args):
            steps.append(1)
            if len(steps) == 3:
                raise Stopped  # the third slice is written or not, but never committed
            return real(*args)

        return step

    with monkeypatch.context() as broken:
        if lost == "links":
            broken.setattr(catalog, "write_links_csv", stop(write))
        else:
            broken.setattr(Snapshots, "commit", stop(commit))
        with pytest.raises(Stopped):
            catalog.catalog_links_resume(spark, odd, out=out)
    _, state = Snapshots(spark, out).latest()
    assert len(state["folders"]) == 2 and state["marker"]
    assert rows(catalog.catalog_links_resume(spark, odd, out=out)) == expected
    _, state = Snapshots(spark, out).latest()
    assert state["marker"] is None and len(state["folders"]) > 3


def test_a_new_walk_adds_to_the_output(spark, odd, tmp_path, expected):
    for walk in (1, 2):
        assert rows(catalog.catalog_links_resume(spark, odd, out=str(tmp_path), slices=2)) == expected
        assert len(Snapshots(spark, str(tmp_path)).latest()[1]["folders"]) == 2 * walk


def test_slices_hold_whole_makes():
    sizes = [(2010, "a", 5), (2010, "b", 1), (2011, "a", 90), (2012, "a", 4)]
    assert catalog._slice_ends(sizes, 2) == [(2011, "a"), (2012, "a")]
    assert catalog._slice_ends(sizes, 100)[-1] == (2012, "a")
    assert catalog._slice_ends([], 8) == []
