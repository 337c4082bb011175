from pathlib import Path

from pyspark.sql import functions as F

from lotwatch.llm.frames import limit_arrow_batch_size, stage


def test_stage_cleans_up_shuffle_files_and_preserves_config(spark):
    def list_shuffle_files():
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        local_dirs = [
            Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()
        ]
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    limit_arrow_batch_size(spark)
    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    staged_df = stage(
        spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts"
    )
    assert len(staged_df.collect()) == 7
    assert list_shuffle_files() <= files_before and spark.conf.getAll == conf_before
