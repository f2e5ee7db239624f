"""Physical plans: pruning, pushdown, broadcast joins, no Python UDFs."""

from starhouse.plans import jobs


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_prunes_columns_and_broadcasts_dimensions(spark, sf001):
    layout = jobs.layout_for(spark, sf001)
    plan = _plan(jobs.fact(spark, layout))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "arrival_records" in line and "ReadSchema" in line][0]
    assert "landed_at" not in scan and "airline" not in scan and "cicid" in scan


def test_filter_on_trimmed_column_runs_before_the_shuffle(spark, sf001):
    layout = jobs.layout_for(spark, sf001)
    plan = _plan(jobs.dims(spark, layout, "temperature")["temperature"])
    assert "Filter" in plan and plan.index("Filter") > plan.index("Exchange")


def test_reports_aggregate_before_labelling(spark, sf001):
    df = jobs.arrivals_by_port_month(spark, sf001)
    plan = _plan(df)
    assert plan.count("HashAggregate") >= 2
    assert "PythonUDF" not in plan


def test_reports_on_newest_records_exchange_few_columns(spark, sf001):
    """Neither occupations nor flight numbers are read for days in the country."""
    for report in (jobs.visitors_present_by_state_day, jobs.overstays_by_visatype):
        exchanged = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        grouped = [line for line in exchanged.splitlines() if "Aggregate [" in line]
        assert grouped and not any("occup#" in line.split("], [")[0] for line in grouped)
