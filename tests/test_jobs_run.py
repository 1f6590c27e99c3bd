"""Every job runs over the smallest tables, and over tables with nulls and repeats, with a stable schema."""

from __future__ import annotations

import inspect

import pytest

from surco import jobs

NAMES = sorted(n for n, f in vars(jobs).items()
               if inspect.isfunction(f) and f.__module__ == jobs.__name__ and n != "tables"
               and list(inspect.signature(f).parameters) == ["spark", "folder"])


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_runs(spark, data_root, name, scale):
    folder = str(data_root / scale)
    df = getattr(jobs, name)(spark, folder)
    first = df.schema
    assert df.count() >= 0
    assert getattr(jobs, name)(spark, folder).schema == first
