import json

import pytest

from fieldwork.plans.pipeline import FormatMismatch, HeaderMismatch, JobConfig, run


def _write(path, text):
    import os
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def _config(fmt, header=("a", "b"), out=("a",), sql="SELECT a FROM input WHERE b <> 'x'"):
    return JobConfig(read_file_format=fmt, input_header=list(header), output_header=list(out), final_sql=sql)


def test_csv_and_json_inputs_agree(spark, scratch):
    _write(f"{scratch}/csv/in.csv", "a,b\n1,y\n2,x\n3,z\n")
    _write(f"{scratch}/json/in.json", "\n".join(json.dumps({"b": b, "a": a}) for a, b in [("1", "y"), ("2", "x"), ("3", "z")]))
    c = sorted(r[0] for r in run(spark, _config("csv"), f"{scratch}/csv", f"{scratch}/out1").collect())
    j = sorted(r[0] for r in run(spark, _config("json"), f"{scratch}/json", f"{scratch}/out2").collect())
    assert c == j == ["1", "3"]


@pytest.mark.parametrize("header", ["b,a", "a", "a,b,c"])
def test_bad_input_header_writes_nothing(spark, scratch, header):
    import os
    _write(f"{scratch}/in/in.csv", header + "\n" + ",".join("1" for _ in header.split(",")) + "\n")
    with pytest.raises(HeaderMismatch):
        run(spark, _config("csv"), f"{scratch}/in", f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_bad_output_header_writes_nothing(spark, scratch):
    import os
    _write(f"{scratch}/in/in.csv", "a,b\n1,2\n")
    with pytest.raises(HeaderMismatch, match="b"):
        run(spark, _config("csv", out=("a", "b")), f"{scratch}/in", f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_wrong_format_is_refused(spark, scratch):
    _write(f"{scratch}/in/in.json", '{"a": "1", "b": "2"}\n')
    with pytest.raises(FormatMismatch):
        run(spark, _config("csv"), f"{scratch}/in", f"{scratch}/out")


def test_config_from_json():
    c = JobConfig.from_json('{"read_file_format": "json", "input_header": ["a"], "output_header": ["a"], "final_sql": "SELECT a FROM input"}')
    assert c.read_file_format == "json" and c.input_view == "input"


def test_files_of_other_programs(spark, scratch):
    # Made-up file with Windows line ends and a line break inside a value.
    _write(f"{scratch}/in/in.csv", 'a,b\r\n1,"x\ny"\r\n2,\r\n')
    got = run(spark, _config("csv", out=("a", "b"), sql="SELECT * FROM input"), f"{scratch}/in", f"{scratch}/out").collect()
    assert sorted(map(tuple, got)) == [("1", "x\ny"), ("2", None)]
