"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

LOCAL_JAVA_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Unspecified settings come from ``spark-submit`` and the cluster defaults.

    Unreferenced checkpoints are cleaned up; otherwise a streaming job would accumulate them with every micro-batch.
    """
    defaults = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    builder = SparkSession.builder.appName("tracklace").config(
        map={**defaults, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_local_session(
    cores: int, memory: str = "6g", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession tuned for local mode, where many short tasks share one JVM heap."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": LOCAL_JAVA_OPTIONS,
        "spark.buffer.pageSize": "4m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return create_session(f"local[{cores}]", {**defaults, **(options or {})})
