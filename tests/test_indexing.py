from fieldwork.operators.indexing import dense_ids


def test_dense_ids_cover_zero_to_n(spark):
    # Made-up keys, repeated and NULL included.
    keys = spark.createDataFrame([(str(i % 37),) for i in range(500)] + [(None,)], "k string")
    ids = dense_ids(keys, "k", "id", buckets=8).collect()
    assert sorted(r["id"] for r in ids) == list(range(37))
    assert len({r["k"] for r in ids}) == 37
