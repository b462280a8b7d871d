"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` (and the small
``odd`` copy with nulls and repeats) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from partsyard.session import local_session

    session = local_session(app_name="partsyard-tests", cores=4, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")
