"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from cartwheel.__main__ import main, resolve
from cartwheel.plans import transform
from tests.conftest import sf_dir


def test_resolve_names_plan_functions():
    assert resolve("transform.build_fact_events") is transform.build_fact_events
    with pytest.raises(SystemExit):
        resolve("transform.no_such_job")


def test_runs_a_job_and_writes_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "cli_output")
    assert main(["reports.daily_active_users", sf_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
