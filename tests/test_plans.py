"""Plan shape: no Python in the hot path, no cross joins, checked broadcasts."""

from __future__ import annotations

import re

import pytest

from nimbus.operators import persistence, seasonal, wide
from nimbus.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _subtrees(plan: str, node: str) -> list[list[str]]:
    """Lines of every subtree rooted at a node named ``node``."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        m = re.search(r"[A-Za-z]", line)
        if m and line[m.start():].startswith(node):
            depth = m.start()
            sub = []
            for nxt in lines[i + 1:]:
                n = re.search(r"[A-Za-z]", nxt)
                if n is None or n.start() <= depth:
                    break
                sub.append(nxt)
            out.append(sub)
    return out


PLANS = {
    "persistent sky": lambda spark, data: persistence.persistent_condition(batch._localized_descriptions(spark, data)),
    "seasonal means": lambda spark, data: seasonal.seasonal_means(seasonal.afternoon_readings(batch._localized_temperatures(spark, data))),
    "ingestion": lambda spark, data: wide.ingested_parts(wide.classified_lines(batch._lines(spark, data, "description")), "description", ["blank"]),
}


@pytest.mark.parametrize("name", PLANS)
def test_readings_meet_no_python_and_no_cross_join(spark, sf0001, name):
    plan = _plan(PLANS[name](spark, sf0001))
    assert "FileScan" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_line_table_is_never_broadcast_whole(spark, sf0001):
    subtrees = _subtrees(_plan(batch._localized_descriptions(spark, sf0001)), "BroadcastExchange")
    assert subtrees
    for sub in subtrees:
        for line in sub:
            if "description_lines" in line and "FileScan" in line:
                # only the header lines (line 1 of each file) may be broadcast
                assert "EqualTo(line_no,1)" in line, line


def test_local_time_is_converted_once_and_after_the_range_filter(spark, sf0001):
    lines = PLANS["seasonal means"](spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum(line.count("convert_timezone") for line in lines) == 1
    cells = next(n for n, line in enumerate(lines) if "posexplode(slice" in line)
    assert any("month(" in line and "Filter" in line for line in lines[cells:])
