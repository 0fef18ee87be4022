"""Stored tables, read by name from a data folder.

Each table is a Parquet file or folder ``<data_dir>/<name>.parquet``. Batch
reads go through ``spark.read.parquet`` so filters and column pruning reach
the scan; stream reads watch the folder and pick the table's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as an unbounded stream of its Parquet files.

    A table stored as a folder is watched directly; a table stored as one
    file is picked out of its parent folder with a path filter, so files
    added later under the same name pattern are streamed too.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own file system
    (local, HDFS or an object store) through Hadoop."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's own file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks can open it themselves, if it lies on a local or mounted disk."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toUri()
    return str(uri.getPath()) if uri.getScheme() == "file" else None


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or folder, asked of the path's own file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def read_spread(spark: SparkSession, data_dir: str, name: str, columns: list | None = None, where=None) -> DataFrame:
    """Batch read of ``columns``, shared out over all cores if the table is smaller than one split.

    Such a table would run as one task or a few. Larger tables are never
    shuffled; cut their files or set ``spark.sql.files.maxPartitionBytes`` to
    get more tasks.
    """
    df = read_table(spark, data_dir, name)
    df = df if where is None else df.where(where)
    df = df.select(*columns) if columns else df
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if stored_bytes(spark, table_path(data_dir, name)) >= split:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def text_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text files a relay drops into ``folder``, as a stream (``line``)."""
    return spark.readStream.text(folder).withColumnRenamed("value", "line")


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP relay, as a stream (``line``).

    The socket source cannot replay after a failure, so it suits live
    demonstrations; a folder or a message queue source keeps exactly-once
    recovery.
    """
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load().withColumnRenamed("value", "line")
