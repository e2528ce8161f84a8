"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Long-running change feed jobs checkpoint every batch, so let Spark clean up unused files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no JARs, so their sessions and tasks can share one codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("orderlake").config(
        map=_DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, without affecting jobs on the original session."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session
