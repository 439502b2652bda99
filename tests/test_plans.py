"""Plan shape of every batch job: no Python evaluation, and no window
without a partition key over an unbounded input (such a window moves all
its rows into one task)."""

from __future__ import annotations

import inspect

import pytest

from wattgrid.operators import warehouse
from wattgrid.plans import batch

JOBS = sorted(name for name, fn in inspect.getmembers(batch, inspect.isfunction)
              if fn.__module__ == batch.__name__ and not name.startswith(("_", "read_")))
PYTHON_NODES = ("Python", "InPandas", "ArrowEval", "InArrow")
BOUNDED = ("TakeOrderedAndProjectExec", "WindowGroupLimitExec", "GlobalLimitExec", "CollectLimitExec", "CollectTailExec")


def _seq(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _walk(node):
    name = node.getClass().getSimpleName()
    yield node, name
    if name == "AdaptiveSparkPlanExec":
        yield from _walk(node.executedPlan())
    elif name.endswith("QueryStageExec"):
        yield from _walk(node.plan())
    elif name == "ReusedExchangeExec":
        yield from _walk(node.child())
    for sub in _seq(node.subqueries()):
        yield from _walk(sub)
    for child in _seq(node.children()):
        yield from _walk(child)


@pytest.mark.parametrize("job", JOBS)
def test_plan_shape(spark, data_root, job):
    df = getattr(batch, job)(spark, f"{data_root}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    nodes = list(_walk(df._jdf.queryExecution().executedPlan()))
    python = [name for _, name in nodes if any(p in name for p in PYTHON_NODES)]
    assert not python, python
    for node, name in nodes:
        if name == "WindowExec" and node.partitionSpec().isEmpty():
            below = {n for _, n in _walk(node.child())}
            over_partition_counts = "_wg_pid" in node.orderSpec().toString()
            assert over_partition_counts or below & set(BOUNDED), f"unbounded global window in {job}"


def test_a_merge_compares_its_values_once(spark):
    facts = spark.createDataFrame([], "facility_code string, unit_code string, event_time timestamp, "
                                      "power_mw double, emissions_t double, source string").repartition(2)
    merged = warehouse.merge_measurements(facts, facts)
    plan = merged._jdf.queryExecution().analyzed().toString()
    assert plan.count("max(old") == 2  # by value, then by unit and time
