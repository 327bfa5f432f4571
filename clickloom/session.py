"""SparkSession setup with the recommended configuration. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Epochs and deliveries rerun the same plan, so cache its generated classes and skip call-site tracing.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Options to resolve table names against a Hive metastore as well as the session catalog.
HIVE_CATALOG_CONFIG = {"spark.sql.catalogImplementation": "hive"}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``options`` and ``spark-submit`` can override the recommended settings."""
    overrides = [
        *(options or {}).items(),
        *([("spark.master", master)] if master else []),
    ]
    # Settings from spark-submit and spark-defaults.conf are only visible after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in RECOMMENDED_CONFIG.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
