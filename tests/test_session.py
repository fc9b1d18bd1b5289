"""Lineage cuts."""

from cinerank.session import freeze


def test_frozen_table_is_columnar_and_whole(spark):
    rows = spark.range(1000).selectExpr("id as user_id", "id % 7 as movie_id", "if(id % 5 = 0, null, 3.5D) as rating")
    frozen = freeze(rows)
    assert all(name.endswith(".parquet") for name in frozen.inputFiles()) and frozen.inputFiles()
    assert frozen.schema.simpleString() == rows.schema.simpleString()
    assert frozen.exceptAll(rows).isEmpty() and frozen.count() == 1000
