"""Where the sample data sets live: the folder named by TEST_DATA_DIR."""

from __future__ import annotations

import os

import pytest


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd data sets."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
