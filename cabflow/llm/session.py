"""Session settings that every corpus job relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cabflow.session import checkpoint_dir

BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> None:
    """Name the checkpoint folder, and hand texts to Python in batches of bounded bytes.

    By default a batch has 10,000 rows, however long their texts are.
    """
    checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
