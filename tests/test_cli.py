"""The command line runs a query by name and writes its result."""

from tickflow.__main__ import catalog, main


def test_catalog_lists_batch_and_streaming_queries():
    names = catalog()
    assert {"zscores_from_ticks", "moving_stats_all", "stream_decode_ticks", "stats_vs_recomputed"} <= set(names)


def test_cli_writes_the_result(spark, sf_small, scratch_dir):
    assert main(["read_window", sf_small, "--out", f"{scratch_dir}/out"]) == 0
    written = spark.read.parquet(f"{scratch_dir}/out")
    assert written.count() == spark.read.parquet(f"{sf_small}/zscore_documents.parquet").where("window = '30s'").count()
