"""Table writers.  Every write goes through Spark's own commit protocol, and
none depends on the session's overwrite mode."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Partitions of which a task keeps a file open; it sorts only the rows of further ones.
OPEN_FILES = 64


@contextmanager
def _unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Write partitioned tables without sorting each task's rows by partition first.

    The sort holds or spills all rows of a task, which grow with the input files.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``write_table`` finished at ``path``; a stopped write doesn't count."""
    return path_exists(spark, f"{path}/_SUCCESS")


def has_partitions(spark: SparkSession, path: str, name: str) -> bool:
    """Whether any partition by ``name`` was committed at ``path``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the whole table at ``path`` and return it read back, types unchanged."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with _unsorted_partitions(df.sparkSession):
        w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions present in it."""
    with _unsorted_partitions(df.sparkSession):
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by)
           .parquet(path))


def replace_partition(df: DataFrame, path: str, name: str, value: object) -> DataFrame:
    """Replace the partition ``name=value`` by all of ``df``, also if that is empty.

    Other partitions stay.  Returns the partition read back.
    """
    return write_table(df.drop(name), f"{path}/{name}={value}").withColumn(name, F.lit(value))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line and no index column; NULL becomes an empty field."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("nullValue", "")
       .option("emptyValue", "")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short digest of the files under ``paths`` (name, size, modification
    time), used to tell whether saved results still match their inputs."""
    import hashlib
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1()
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode("utf-8"))
    return digest.hexdigest()[:12]
