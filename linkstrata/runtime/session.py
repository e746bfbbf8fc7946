"""Spark session builder with defaults tuned for these jobs. Any other session also works."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Let iterative jobs reuse cached generated code instead of recompiling it at every step.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and resources to ``spark-submit``."""
    settings = DEFAULT_SETTINGS | (overrides or {})
    return SparkSession.builder.appName("linkstrata").config(map=settings).getOrCreate()
