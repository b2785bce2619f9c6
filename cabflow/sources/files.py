"""Which files a table has, and whether each of them holds every column.

Spark infers the columns of a table from one of its files and reads nulls
where another lacks one, so each file is looked at by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files whose footers are read at the same time, each by a task of its own.
FOOTERS_AT_ONCE = 32


def listed_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The files that a reader finds at one or more paths; none is opened.

    ``file`` is the name that ``_metadata.file_path`` gives their rows,
    ``path`` the one to read them by.
    """
    found = F.col("_metadata")
    return spark.read.format("binaryFile").load(path).select(
        found["file_path"].alias("file"), "path", found["file_size"].alias("bytes"),
        found["file_modification_time"].alias("modified"))


def qualified(spark: SparkSession, path: str) -> str:
    """The path as ``listed_files`` writes it, with its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def lacking_columns(spark: SparkSession, paths: Iterable[str], columns: list[str]) -> Iterator[tuple[str, list[str]]]:
    """Each Parquet file that lacks some of the columns, with their names."""
    def lacking(path: str) -> tuple[str, list[str]]:
        # Values of partition columns stand in the path.
        present = {*spark.read.parquet(path).columns, *re.findall(r"/([^/=]+)=", path)}
        return path, [c for c in columns if c not in present]

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for some in batched(paths, 1000):
            yield from (found for found in pool.map(lacking, some) if found[1])


def require_columns(spark: SparkSession, paths: Iterable[str], columns: list[str]) -> None:
    """Fail, naming the file, if one of them lacks a column."""
    for path, names in lacking_columns(spark, paths, columns):
        raise ValueError(f"{path} lacks required column(s): {', '.join(names)}")


def has_many_files(table: DataFrame) -> bool:
    """Whether a table that was just read has more than the file that its columns were inferred from."""
    return len(table._jdf.inputFiles()) > 1
