"""Fault injection for simulating a job crash between write and commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from groupmix.sources import store


@contextmanager
def stopped_before_commit(folder_part: str = ""):
    """Inject a failure after a version is written but before commit; expect the block to raise."""
    original_create_marker = store.create_marker

    def failing_create_marker(spark, file):
        if folder_part in file:
            raise OSError("power cut")
        original_create_marker(spark, file)

    with patch.object(store, "create_marker", failing_create_marker), pytest.raises(
        Exception, match="power cut"
    ):
        yield
