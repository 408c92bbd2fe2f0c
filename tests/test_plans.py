"""Physical plans: no Python in the hot path, no single-partition windows, pruned scans."""

from __future__ import annotations

import pytest

from innsight.__main__ import resolve
from innsight.plans import occupancy, weather


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_command_line_resolves_jobs():
    assert resolve("plans.occupancy:hotel_idle_days") is occupancy.hotel_idle_days
    with pytest.raises(SystemExit):
        resolve("plans.occupancy")
