"""Spark session setup for the CLI. Library functions accept any session."""

from pyspark.sql import SparkSession

from creditloom.runtime import MAX_METHOD_BYTES, METHOD_LIMIT_SETTING

_DEFAULTS = {
    METHOD_LIMIT_SETTING: MAX_METHOD_BYTES,
    # Streaming state has one row per applicant, so store it on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "creditloom") -> SparkSession:
    """Return the session configured by spark-submit, applying defaults for unset options."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
