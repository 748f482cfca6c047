from __future__ import annotations

import random

import pytest

from rollbook.jobs import sightings as jobs
from rollbook.sources.tables import read_table
from tests.support import table


def test_log_status_counts_is_idempotent(spark, sample_dir, store):
    assert jobs.log_status_counts(spark, sample_dir, out=store.root).count()
    assert jobs.log_status_counts(spark, sample_dir, out=store.root).isEmpty()
