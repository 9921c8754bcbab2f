"""Physical-plan checks: broadcasts, pushed filters, pruned columns, no Python in the hot path."""

from __future__ import annotations

from tradepanel.plans.agreements import agreement_panel_rows_job
from tradepanel.plans.tariffs import harmonize_products_job, reporter_universe_job


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def full_plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.optimizedPlan().toString()


def test_agreement_panel_broadcasts_and_pushes_the_floor(spark, small_tables):
    df = agreement_panel_rows_job(spark, small_tables)
    plan = plan_text(df)
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin LeftOuter") == 2
    assert "SortMergeJoin" not in plan
    assert "GreaterThanOrEqual(year,2002)" in plan
    assert "Exchange" not in tree.replace("BroadcastExchange", "")


def test_tariff_panel_joins_by_broadcast_without_python(spark, small_tables):
    df = harmonize_products_job(spark, small_tables)
    plan = full_plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "collect_list" not in plan


def test_reporter_universe_reads_only_needed_columns(spark, small_tables):
    df = reporter_universe_job(spark, small_tables)
    plan = plan_text(df)
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for column in ("trade_value_usd", "netweight_kg", "partner_iso", "commodity_code"):
        assert column not in schema
    assert "EqualTo(trade_flow,export)" in plan
    assert "EqualTo(aggregate_level,0)" in plan
