import pytest

from fieldwork.functions import row_to_line, strip_brackets
from tests.oracle import check


def test_line_and_brackets(spark):
    df = spark.createDataFrame([("[a]", None, "b")], "x string, y string, z string")
    line = df.select(row_to_line(["x", "y", "z"]).alias("l"))
    assert line.collect()[0][0] == "[a],null,b"
    assert line.select(strip_brackets("l")).collect()[0][0] == "a,null,b"


# Values made up for the tests: everything that CSV could change.
ODD_VALUES = [" 5 ", "", None, 'a,"b"', "x\ty", "2\n5", "2\r5", "2\r\n5", "\n", "\\", "\\n", "\\\\n\n", "\\N", "\u0001", '"', "end\\", "[x]"]
