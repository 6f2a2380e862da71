"""SparkSession factory with defaults tuned for data profiling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # A diagnosis compiles a few hundred small stages, exceeding the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library's results do not depend on these settings.

    Leave ``master`` unset under ``spark-submit``; ``config`` overrides the defaults.
    """
    builder = SparkSession.builder.appName("tablevet").config(
        map={**_DEFAULT_SPARK_CONF, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
