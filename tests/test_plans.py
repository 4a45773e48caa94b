"""Plan shape: filters reach the scan, no Python in the hot path, no cartesian products."""

from __future__ import annotations

import pytest

from tests.conftest import tables
from utility_ledger.plans import quality, reports, serving, statements

JOBS = [
    statements.unpaid_statement, statements.paid_statement, statements.debt_summary, reports.debt_by_city,
    reports.debt_as_of_month_end, reports.consumption_spikes, quality.check_unique_keys,
    serving.classify_requests, serving.history_range, serving.settle_bills,
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, job):
    plan = physical(job(spark, tables("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_unpaid_filter_and_pruning_reach_the_scan(spark):
    plan = physical(statements.unpaid_bills(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNull(pay_date)]" in plan


def test_statement_reads_only_needed_columns(spark):
    plan = physical(reports.debt_by_city(spark, tables("sf0.001")))
    assert "ReadSchema: struct<id:bigint,country:string,city:string>" in plan
