"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete this application's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # There is only one session, and a per-session class loader would slow down code generation for every stage.
    "spark.sql.artifact.isolation.enabled": "false",
    # Iterative and streaming jobs rerun the same stages, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(app_name: str = "tallyloom") -> SparkSession:
    """Return the active session, or create one with ``APPLICATION_SETTINGS``."""
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName(app_name)
        .config(map=APPLICATION_SETTINGS)
        .getOrCreate()
    )
