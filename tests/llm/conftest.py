"""Fixture for the sample dataset directory."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
