"""Default state store configuration for streaming queries."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from bipush.sessions import session_defaults

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def state_store_defaults(spark: SparkSession) -> AbstractContextManager:
    """Apply scalable state store defaults to queries started in this context.

    Explicit session settings take precedence, and Spark pins these settings in the checkpoint. By
    default it keeps all state on the heap, in 200 partitions regardless of cluster size. Here
    RocksDB spills state to disk, with one partition per core. Only changelogs are checkpointed, and
    a lost executor's state is restored from them. With dynamic allocation the current core count
    is unreliable, so Spark's shuffle partition count is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    defaults = {
        _SHUFFLE_PARTITIONS_SETTING: (
            max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
            if uses_dynamic_allocation
            else cores
        ),
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
    }
    return session_defaults(spark, defaults)
