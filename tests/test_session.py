import os

import pytest
from pyspark.sql import functions as F

from fieldwork.operators.latest import first_per_key
from fieldwork.session import RoundTables, _private_folder, checkpoint_root, cut_lineage, work_dir


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        _private_folder("yarn")
    assert os.path.isdir(_private_folder("local[2]"))


def test_superseded_round_tables_are_deleted(spark):
    tables = RoundTables(spark, "probe")
    state = tables.store("state", spark.range(5))
    for _ in range(3):
        state = tables.store("state", state.select(F.col("id") + 1).toDF("id"))
    assert sorted(r.id for r in state.collect()) == [3, 4, 5, 6, 7]
    root = tables._root.removeprefix("file:")
    assert os.listdir(root) == ["state-4"]
    tables.drop("state")
    assert os.listdir(root) == []


def test_work_dirs_are_fresh_and_below_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_cut_lineage_returns_same_rows_from_a_plain_scan(spark):
    df = spark.range(100).withColumn("sq", F.col("id") * F.col("id"))
    stored = cut_lineage(df, "probe")
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in df.collect())
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" in plan and "Project" not in plan.split("Relation")[0].split("\n")[-1]


def test_first_per_key_picks_smallest_ordering(spark):
    # Made-up rows: ties on the first order field are broken by the second.
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "z"), ("a", 1, "y"), ("b", 5, None)], "k string, o int, p string")
    got = {r["k"]: r["p"] for r in first_per_key(df, ["k"], [F.col("o"), F.col("p")], ["p"]).collect()}
    assert got == {"a": "y", "b": None}
