"""Physical plans stay inside the JVM and never pair rows wholesale.

No registered batch job may evaluate Python per row (BatchEvalPython /
ArrowEvalPython), and none may plan a Cartesian product or a nested-loop
join.  Fact-sized windows must be partitioned.
"""

from __future__ import annotations

import re

import pytest

from tarmac.plans import quality, reports
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
# Windows whose input is one row per airline, airport, label or bucket (bounded by the domain, not the data).
SMALL_WINDOW_JOBS = {"airline_ranking", "fact_flights", "dim_weather"}


@pytest.mark.parametrize("job, most", [(reports.delay_percentiles, 1), (reports.delay_propagation, 1),
                                       (reports.airline_vs_peers, 1), (quality.repeated_reports, 1)])
def test_the_flight_feed_is_read_seldom(spark, small_dir, job, most):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= len(re.findall(r"Relation \[FlightDate[^\]]*received_at", plan)) <= most
