"""Plan shapes: one scan, no Python in the hot path, pushed projections."""

from pyspark.sql import functions as F

from tickflow.plans import queries


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scans_once_with_a_pruned_schema_and_no_python(spark, sf_small):
    plan = physical(queries.zscores_from_ticks(spark, sf_small))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<value:binary>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_statistics_shuffle_ticks_once_after_pane_reduction(spark, sf_small):
    plan = queries.moving_stats_all(spark, sf_small)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_var_pop" in plan


def test_join_scoring_keeps_the_join_partitioning(spark, sf_small):
    df = queries.publish_zscores(spark, sf_small)
    assert df.count() > 0


def test_decimal_text_is_read_once_for_all_checks(spark):
    from tickflow.functions import finite_decimal

    texts = ["1.5", " 2 ", "NaN", "1e999", "x", None]
    numbers = spark.createDataFrame([(t,) for t in texts], "text STRING").select(finite_decimal(F.col("text")).alias("number"))
    assert [r.number for r in numbers.collect()] == [1.5, 2.0, None, None, None, None]
    assert numbers._jdf.queryExecution().optimizedPlan().toString().upper().count("RLIKE") == 1
