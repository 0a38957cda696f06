import pytest

from fieldwork.functions import modified_epoch_seconds, month_name, report_date
from fieldwork.plans import crime
from tests.oracle import check

CASES = [
    (crime.crime_by_method, crime.BY_METHOD_SQL, False),
    (crime.crime_robberies, crime.ROBBERIES_SQL, False),
    (crime.crime_robbery_count, crime.ROBBERY_COUNT_SQL, False),
    (crime.crime_day_robberies, crime.DAY_ROBBERIES_SQL, False),
    (crime.crime_by_offense, crime.BY_OFFENSE_SQL, False),
    (crime.crime_busiest_shift, crime.BUSIEST_SHIFT_SQL, False),
    (crime.crime_homicides_by_method, crime.HOMICIDES_BY_METHOD_SQL, False),
    (crime.crime_with_month, crime.WITH_MONTH_SQL, False),
    (crime.crime_by_month, crime.BY_MONTH_SQL, False),
    (crime.crime_officers, crime.OFFICERS_SQL, False),
    (crime.crime_sql_day_robberies, crime.SQL_DAY_ROBBERIES_SQL, False),
    (crime.crime_sql_robbery_count, crime.SQL_ROBBERY_COUNT_SQL, False),
    (crime.crime_sql_by_offense, crime.SQL_BY_OFFENSE_SQL, False),
    (crime.crime_preview, crime.PREVIEW_SQL, True),
    (crime.crime_offense_by_shift, crime.OFFENSE_BY_SHIFT_SQL, False),
    (crime.crime_monthly_offense, crime.MONTHLY_OFFENSE_SQL, False),
    (crime.crime_by_district, crime.BY_DISTRICT_SQL, False),
    (crime.crime_officer_area_offense, crime.OFFICER_AREA_OFFENSE_SQL, False),
    (crime.crime_unmatched_incidents, crime.UNMATCHED_SQL, False),
    (crime.crime_date_quality, crime.DATE_QUALITY_SQL, False),
    (crime.crime_latest_incidents, crime.LATEST_INCIDENTS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql, ordered):
    base = f"{data_root}/{folder}"
    check(query(spark, base), base, sql, ordered)


def test_date_parsing(spark):
    df = spark.createDataFrame(
        [("3/4/2020 10:11:00 PM",), ("03/04/2020",), ("2/30/2020",), ("x",), ("",), ("N/A",), ("  12/31/13 1:00:00 AM",)],
        "s string",
    )
    got = [r[0] for r in df.select(month_name(report_date("s"))).collect()]
    assert got == ["March", "March", None, None, None, None, "December"]


def test_modified_time(spark):
    df = spark.createDataFrame(
        [("1/1/1970 12:00:01 AM",), ("1/1/1970 12:00:00 PM",), ("1/1/1970 1:00:00 PM",), ("1/1/1970",), ("2/30/2013 1:00:00 AM",)],
        "s string",
    )
    got = [r[0] for r in df.select(modified_epoch_seconds("s")).collect()]
    assert got == [1, 43200, 46800, None, None]


def test_latest_prefers_newest_then_smallest_offense(spark):
    cols = crime.INCIDENT_COLUMNS
    def row(ccn, offense, modified):
        values = {c: "v" for c in cols}
        values.update(CCN=ccn, OFFENSE=offense, LASTMODIFIEDDATE=modified)
        return tuple(values[c] for c in cols)
    df = spark.createDataFrame(
        [row("1", "THEFT", "1/2/2013 1:00:00 PM"), row("1", "ARSON", "1/2/2013 1:00:00 AM"),
         row("2", "THEFT", "bad"), row("2", "ROBBERY", "1/1/2000 1:00:00 AM"),
         row("3", "THEFT", "5/5/2013 5:05:05 PM"), row("3", "BURGLARY", "05/05/2013 5:05:05 PM")],
        ", ".join(f"{c} string" for c in cols),
    )
    got = {r["CCN"]: r["OFFENSE"] for r in crime.latest_incidents(df).collect()}
    assert got == {"1": "THEFT", "2": "ROBBERY", "3": "BURGLARY"}


def test_narrow_header_removal_keeps_look_alikes(spark):
    from fieldwork.sources.delimited import drop_header_rows_narrow
    cols = crime.INCIDENT_COLUMNS
    header = tuple(cols)
    look_alike = tuple("x" if c == "CCN" else c for c in cols)  # made up: names everywhere but CCN
    plain = tuple("v" for _ in cols)
    df = spark.createDataFrame([header, header, look_alike, plain], ", ".join(f"{c} string" for c in cols))
    got = sorted(r[0] for r in drop_header_rows_narrow(df, cols, ["SHIFT"]).collect())
    assert got == ["SHIFT", "v"]


def test_narrow_scan_reads_only_needed_columns(spark, sf001):
    plan = crime.crime_by_method(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert any("ReadSchema: struct<METHOD:string>" in line for line in scans)
