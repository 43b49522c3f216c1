"""Versioned tables: rewrites replace whole, uncommitted versions are ignored."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from fieldwork.sources.tables import Tables, latest_version, read_table, write_table


def test_rewrite_replaces_whole_and_keeps_types(spark, scratch):
    location = os.path.join(scratch, "storage", "jobs")
    jobs = Tables(spark, data_dir("odd")).jobs
    write_table(jobs, location)
    write_table(jobs.limit(10), location)
    back = read_table(spark, location)
    assert back.count() == 10
    assert back.schema == jobs.schema
    # A folder whose write never committed is not a version readers take.
    os.makedirs(os.path.join(location, "v-9999999999999-unfinished"))
    assert not latest_version(spark, location).endswith("unfinished")
    assert read_table(spark, location).count() == 10


def test_missing_table_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_table(spark, os.path.join(scratch, "storage", "nothing-here"))
