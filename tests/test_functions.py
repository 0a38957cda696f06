from fieldwork.functions import bid_amount, is_valid_rating, rating_reason, rating_value, whole_number


def test_bid_amount(spark):
    df = spark.createDataFrame([(s,) for s in ["175.5", "99", "", "x", ".5", "12.", " 7 ", "NaN", "1e3", None]], "s string")
    assert [r[0] for r in df.select(bid_amount("s")).collect()] == [175.5, 99.0, None, None, 0.5, 12.0, 7.0, None, None, None]


def test_ratings(spark):
    values = ["4", " 4", "+5", "-1", "", "  ", "4.5", "x", None]
    df = spark.createDataFrame([(s,) for s in values], "s string")
    rows = df.select(is_valid_rating("s"), rating_value("s"), rating_reason("s")).collect()
    assert [r[0] for r in rows] == [True, True, True, True, False, False, False, False, False]
    assert [r[1] for r in rows] == [4, 4, 5, -1, None, None, None, None, None]
    assert [r[2] for r in rows] == [None, None, None, None, "empty", "empty", "not_integer", "not_integer", "missing"]


def test_whole_number(spark):
    df = spark.createDataFrame([(s,) for s in ["35", " 2 ", "35.2", "", None, "-0"]], "s string")
    assert [r[0] for r in df.select(whole_number("s")).collect()] == [35, 2, None, None, None, 0]


def test_a_line_break_is_no_part_of_a_number(spark):
    row = spark.createDataFrame([("5\n",)], "r string").select(is_valid_rating("r").alias("valid"), bid_amount("r").alias("amount")).first()
    assert tuple(row) == (False, None)
