"""Each batch query against its DuckDB statement on the small and the irregular data folders."""

from __future__ import annotations

import pytest

from custflow.operators import churn
from custflow.plans import  mart_jobs, report_jobs
from custflow.sources import staging

ORDERED = {"cohort_revenue_retention", "monthly_revenue", "top_countries"}



def _staged(spark, data_dir):
    staged, errors = staging.load_staging(spark, f"{data_dir}/invoice_lines.parquet", "parquet")
    assert errors.first()[0] == 0
    return staged


@pytest.mark.parametrize("run", [report_jobs.run_sales_cube, report_jobs.run_staging_quality_report, mart_jobs.run_segment_at_sale])
def test_tasks_follow_the_number_of_lines(spark, sf0001, run):
    """Lines are dealt to a number of tasks that depends on their count, not to the session's fixed number."""
    assert "REPARTITION_BY_NUM" in run(spark, sf0001)._jdf.queryExecution().toString()
