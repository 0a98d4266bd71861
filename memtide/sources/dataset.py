"""Read a dataset: a folder that holds each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from memtide.session import get_shuffle_partitions
from memtide.sources.schemas import TABLE_SCHEMAS

_PORTION_BYTES_PER_TASK = 64 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the file or folder path of table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch for a rate-limited file stream."""
    return _PORTION_BYTES_PER_TASK * get_shuffle_partitions(spark)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, in_portions: bool = False
) -> DataFrame:
    """Stream table ``name``, reading all existing files in one micro-batch so that no rows are late.

    Jobs that do not use event time can set ``in_portions`` to limit micro-batches to suit the cluster.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if in_portions:
        reader.option("maxBytesPerTrigger", get_max_bytes_per_trigger(spark))
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of typed metric records."""
    return read_table(spark, data_dir, "metric_records")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the host inventory."""
    return read_table(spark, data_dir, "host_profiles")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw metric messages, partitioned for decoding on all cores."""
    return ensure_min_parallelism(read_table(spark, data_dir, "metric_messages"))


def stream_messages(
    spark: SparkSession, data_dir: str, in_portions: bool = False
) -> DataFrame:
    """Stream the raw metric messages with ``stream_table``, partitioned for decoding on all cores."""
    return ensure_min_parallelism(
        stream_table(spark, data_dir, "metric_messages", in_portions),
        scan=read_table(spark, data_dir, "metric_messages"),
    )


def ensure_min_parallelism(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` only if it has fewer input partitions than there are cores.

    Text compresses so well that a file too small to split can still be slow to process. For a
    stream, ``scan`` is a batch read of the same files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(num_cores) if num_partitions < num_cores else df
