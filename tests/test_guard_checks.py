"""Intake, guards and audits against their DuckDB statements."""

from __future__ import annotations

import pytest

from arrmotion.operators import guard_checks as GC
from arrmotion.plans import revenue_jobs as RJ
from compare import assert_same
from conftest import data_dir

NAMES = [n[: -len("_SQL")].lower() for n in dir(GC) if n.endswith("_SQL")]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_duckdb(spark, name, scale):
    base = data_dir(scale)
    assert_same(getattr(RJ, name)(spark, base), getattr(GC, f"{name.upper()}_SQL"), base)
