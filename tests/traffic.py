"""Helpers for measuring query data transfer from Spark's SQL execution metrics."""

import re
from contextlib import contextmanager

_BYTES_PER_UNIT = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20, "GiB": 1 << 30}


def _scala_seq_to_list(spark, scala_seq):
    return list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq))


def _get_status_store(spark):
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsparkSession.sharedState().statusStore()


@contextmanager
def executions(spark):
    """Yield a list that is populated on exit with the SQL executions that ran inside the block."""
    spark.range(1).collect()
    store = _get_status_store(spark)
    sql_executions = []
    baseline_id = store.executionsList().last().executionId()
    yield sql_executions
    last_id = _get_status_store(spark).executionsList().last().executionId()
    optional_executions = map(store.execution, range(baseline_id + 1, last_id + 1))
    sql_executions += [
        execution.get() for execution in optional_executions if execution.isDefined()
    ]


def get_bytes_sent_to_python(spark, sql_executions):
    """How much the given `executions` sent to Python workers."""
    total_bytes = 0
    for execution in (
        e for e in sql_executions if "Arrow" in e.physicalPlanDescription()
    ):
        metrics_text = (
            _get_status_store(spark)
            .executionMetrics(execution.executionId())
            .mkString("|")
        )
        metrics = _scala_seq_to_list(spark, execution.metrics())
        for acc_id in {
            metric.accumulatorId()
            for metric in metrics
            if metric.name() == "data sent to Python workers"
        }:
            if size_match := re.search(
                rf"\b{acc_id} -> [^|]*?([\d.]+) (\w?i?B)", metrics_text
            ):
                total_bytes += float(size_match[1]) * _BYTES_PER_UNIT[size_match[2]]
    return total_bytes
