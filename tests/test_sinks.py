"""Sinks write large partitions in several tasks and small ones in one."""

from pyspark.sql import functions as F

from monthwise.operators.sinks import overwrite_partitions, write_table


def files_by_year(spark, path):
    stored = spark.read.parquet(path).select("year", F.input_file_name().alias("file"))
    rows = stored.groupBy("year").agg(F.countDistinct("file").alias("files"), F.count("*").alias("n"))
    return {row["year"]: (row["files"], row["n"]) for row in rows.collect()}


def test_a_large_year_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 200_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"),
                                               F.when(F.col("id") < 10, 2024).otherwise(2025).alias("year"))
    path, name = str(tmp_path / "table"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1m")
    try:
        write_table(rows, path, partition_by=["year"], sort_within=["id"])
        written = files_by_year(spark, path)
        overwrite_partitions(rows.where("year = 2025"), path, ["year"])
        replaced = files_by_year(spark, path)
    finally:
        spark.conf.set(name, before)
    for found in (written, replaced):
        assert found[2024] == (1, 10)
        assert found[2025][0] > 1 and found[2025][1] == 199_990
