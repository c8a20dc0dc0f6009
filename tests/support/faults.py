"""Fault injection helpers that simulate a cluster failure at a chosen point in a job."""

from contextlib import contextmanager
from unittest import mock

import pytest

from runlake.storage import files


@contextmanager
def stopped_before_publishing(table, times_allowed=0):
    """Inject a failure just before a written version of ``table`` is published, and assert that the block raises."""
    create_marker = files.create_marker
    publish_attempts = []

    def create_marker_or_fail(spark, location):
        if f"/{table}/_published/" in location:
            publish_attempts.append(location)
            if len(publish_attempts) > times_allowed:
                raise OSError("stopped for the test")
        create_marker(spark, location)

    with mock.patch.object(files, "create_marker", create_marker_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
