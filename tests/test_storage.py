from portolan.sources import storage


def test_folder_facts(spark, tmp_path):
    root = str(tmp_path / "lake")
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{root}/done.parquet")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.createDataFrame([(1,)], "x int").write.parquet(f"{root}/unfinished.parquet")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    spark.createDataFrame([(1, 0), (2, 3)], "x int, _batch int").write.partitionBy("_batch").parquet(
        f"{root}/_log")
    assert storage.child_folders(spark, root) == ["done.parquet", "unfinished.parquet"]
    assert storage.committed(spark, f"{root}/done.parquet")
    assert not storage.committed(spark, f"{root}/unfinished.parquet")
    assert sorted(storage.partition_values(spark, f"{root}/_log", "_batch")) == ["0", "3"]
    assert storage.child_folders(spark, f"{root}/missing") == []
    assert not storage.exists(spark, f"{root}/missing")
