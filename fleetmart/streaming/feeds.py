"""Helpers for reading streaming sources and starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetmart.session import session_settings
from fleetmart.sources.schema import SOURCES

FILES_PER_BATCH = 1000

# There is no watermark, so state grows without bound. Keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the named source's declared schema."""
    return (
        spark.readStream.schema(SOURCES[name].ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query with the given trigger interval (e.g. "5 minutes"), or with `availableNow` if there is none."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with session_settings(spark, _STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
