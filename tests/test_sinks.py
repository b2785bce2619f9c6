"""Table writers."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cabflow.sources.sinks import replace_partitions, write_table


@pytest.mark.parametrize("write", [replace_partitions, write_table])
def test_partitions_are_written_without_sorting(spark, tmp_path, monkeypatch, write):
    """A sort would hold or spill all rows of a task.  More partitions than files are kept open."""
    spark.sql("CREATE OR REPLACE TEMPORARY VIEW numbers AS SELECT id, id % 70 p FROM range(7000)")
    folder, plans = str(tmp_path / "table"), []
    parquet = DataFrameWriter.parquet
    name = f"sorted_{write.__name__}"
    spark.sql(f"CREATE TABLE {name} (id BIGINT, p BIGINT) USING parquet PARTITIONED BY (p) LOCATION '{tmp_path / 'other'}'")

    def plan():
        return spark.sql(f"EXPLAIN INSERT INTO {name} SELECT * FROM numbers").first()[0]

    def explained(writer, path):
        plans.append(plan())
        parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    write(spark.table("numbers"), folder, ["p"])
    assert len(plans) == 1 and "Sort" not in plans[0]
    assert "Sort" in plan()
    found = spark.read.parquet(folder)
    assert found.where(F.col("id") % 70 == F.col("p")).distinct().count() == found.count() == 7000
    spark.sql(f"DROP TABLE {name}")
