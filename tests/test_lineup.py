"""Contracts are lined up by as many tasks as their number needs."""

from __future__ import annotations

import re

import pytest
from pricelink.plans import forecast as fc


@pytest.mark.parametrize("job", [fc.forecast_material_prices, fc.trace_price_operands, fc.index_shock_impact])
def test_lined_up_months_are_dealt_out_once(spark, root, job):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if every table were too large to be sent to all tasks
    try:
        lines = job(spark, root)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set(threshold, before)
    dealt = next(i for i, line in enumerate(lines) if re.search(r"hashpartitioning\(material_nbr#\d+, supplier#\d+, \d+\), REPARTITION", line))
    depth, above = re.search(r"\w", lines[dealt]).start(), []
    for line in reversed(lines[:dealt]):
        if (start := re.search(r"\w", line).start()) < depth:
            depth = start
            above.append(line)
    assert len(above) > 3 and not [line for line in above if "Exchange" in line]
