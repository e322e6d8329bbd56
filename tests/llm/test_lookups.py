from pyspark.sql import functions as F

from ledgerline.llm.lookups import looked_up


def test_only_the_few_frequent_keys_are_broadcast(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 1000, 0).otherwise(F.col("id")).alias("key"))
    table = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last"))
    found = looked_up(rows, table, "key", "n", heavy=10)
    assert {(r["id"], r["n"], r["last"]) for r in found.collect()} == (
        {(i, 1000, 999) for i in range(1000)} | {(i, 1, i) for i in range(1000, 3000)})
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") == 1
    assert plan.count("BroadcastHashJoin") == 2
