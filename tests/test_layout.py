
from fieldwork.functions import epoch_day, epoch_to_date
from fieldwork.operators.layout import partition_profile
from fieldwork.sinks.catalog import insert_by_position, managed_text_table


def test_partition_profile_counts_every_row(spark):
    df = spark.range(1000).repartition(7)
    prof = partition_profile(df).collect()
    assert sum(r["n"] for r in prof) == 1000 and len(prof) == 7


def test_epoch_dates(spark):
    df = spark.createDataFrame([(0,), (86399,), (86400,), (-1,)], "s long")
    assert [r[0] for r in df.select(epoch_to_date("s")).collect()] == ["1970-01-01", "1970-01-01", "1970-01-02", "1969-12-31"]
    assert [str(r[0]) for r in df.select(epoch_day("s")).collect()] == ["1970-01-01", "1970-01-01", "1970-01-02", "1969-12-31"]


def test_managed_text_table_takes_inserts_by_position(spark):
    managed_text_table(spark, "managed_probe", "a STRING, b INT")
    df = spark.createDataFrame([("x", 1)], "b string, a int")  # names swapped on purpose
    insert_by_position(df.select("b", "a"), "managed_probe")
    assert [tuple(r) for r in spark.table("managed_probe").collect()] == [("x", 1)]
    spark.sql("DROP TABLE managed_probe")
