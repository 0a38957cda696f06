"""Crime-incident analyses: counts by method, offense, shift, month and district, robbery
reports, officer joins, current versions of corrected cases, and location clusters.

Incident files hold stray header lines; they are removed with a row filter
(every field equal to its column name), never by collecting anything. The
SQL-asked questions keep them, as the SQL over the raw view does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import modified_epoch_seconds, month_name, report_date
from fieldwork.operators.aggregate import count_if, count_rows
from fieldwork.operators.latest import first_per_key
from fieldwork.operators.ranking import top_k
from fieldwork.schemas import INCIDENT_COLUMNS
from fieldwork.sources import drop_header_rows, read_table
from fieldwork.sources.delimited import drop_header_rows_narrow

REPORT_COLUMNS = ["CCN", "REPORTDATETIME", "SHIFT", "OFFENSE", "METHOD"]
VERSION_COLUMNS = REPORT_COLUMNS + ["LASTMODIFIEDDATE"]
INCIDENTS_VIEW = "incidents"


def without_headers(incidents: DataFrame) -> DataFrame:
    return drop_header_rows(incidents, INCIDENT_COLUMNS)


def count_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def robberies(incidents: DataFrame) -> DataFrame:
    return incidents.where(F.col("OFFENSE") == "ROBBERY").select(*REPORT_COLUMNS)


def day_robberies(incidents: DataFrame) -> DataFrame:
    return robberies(incidents).where(F.col("SHIFT") == "DAY")


def busiest_shift(incidents: DataFrame) -> DataFrame:
    """The shift with the most rows and its count; ties to the smallest shift text."""
    return top_k(count_by(incidents, "SHIFT"), [F.desc("n"), F.asc("SHIFT")], 1)


def homicides_by_method(incidents: DataFrame) -> DataFrame:
    return count_by(incidents.where(F.col("OFFENSE") == "HOMICIDE"), "METHOD")


def with_month(incidents: DataFrame) -> DataFrame:
    return incidents.select(*REPORT_COLUMNS, month_name(report_date("REPORTDATETIME")).alias("MONTH"))


def by_month(incidents: DataFrame) -> DataFrame:
    return count_by(incidents.select(month_name(report_date("REPORTDATETIME")).alias("MONTH")), "MONTH")


def flatten_officers(officers: DataFrame) -> DataFrame:
    return officers.select("ccn", F.col("cop.area").alias("area"), F.col("cop.name").alias("name"))


def offense_by_shift(incidents: DataFrame) -> DataFrame:
    """Counts per offense split into the three shifts, plus the total over any shift text."""
    s = F.col("SHIFT")
    return incidents.groupBy("OFFENSE").agg(
        count_if(s == "DAY").alias("n_day"), count_if(s == "EVENING").alias("n_evening"),
        count_if(s == "MIDNIGHT").alias("n_midnight"), F.count(F.lit(1)).alias("n_total"),
    )


def monthly_offense(incidents: DataFrame) -> DataFrame:
    """Counts per report month ('yyyy-MM') and offense; rows without a date left out."""
    d = report_date("REPORTDATETIME")
    dated = incidents.select(F.date_format(d, "yyyy-MM").alias("month"), "OFFENSE").where(
        F.col("month").isNotNull()
    )
    return dated.groupBy("month", "OFFENSE").agg(F.count(F.lit(1)).alias("n"))


def by_district(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("DISTRICT").agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("OFFENSE") == "ROBBERY").alias("n_robberies")
    )


def officer_join(incidents: DataFrame, officers: DataFrame) -> DataFrame:
    """Every (incident, officer record) pair with equal case number: SHIFT, OFFENSE, area, name."""
    i = incidents.select("CCN", "SHIFT", "OFFENSE")
    o = flatten_officers(officers)
    return i.join(o, i["CCN"] == o["ccn"]).select("SHIFT", "OFFENSE", "area", "name")


def officer_area_offense(incidents: DataFrame, officers: DataFrame) -> DataFrame:
    """Joined-pair counts per officer area and offense.

    Both sides are first counted per case (and per offense / area), so the
    join multiplies two small counts instead of pairing rows: a case repeated
    many times on either side costs one row, not the product of its copies.
    """
    i = incidents.groupBy("CCN", "OFFENSE").agg(F.count(F.lit(1)).alias("ni"))
    o = flatten_officers(officers).groupBy("ccn", "area").agg(F.count(F.lit(1)).alias("no"))
    pairs = i.join(o, i["CCN"] == o["ccn"]).select("area", "OFFENSE", (F.col("ni") * F.col("no")).alias("n"))
    return pairs.groupBy("area", "OFFENSE").agg(F.sum("n").cast("bigint").alias("n"))


def unmatched_incidents(incidents: DataFrame, officers: DataFrame) -> DataFrame:
    """Distinct case numbers with no officer record (an anti join on de-duplicated keys)."""
    cases = incidents.select("CCN").distinct()
    covered = officers.select(F.col("ccn").alias("CCN")).where(F.col("CCN").isNotNull()).distinct()
    return cases.join(covered, "CCN", "left_anti")


def date_quality(incidents: DataFrame) -> DataFrame:
    """Rows whose report date cannot be read."""
    return incidents.where(report_date("REPORTDATETIME").isNull()).select("CCN", "REPORTDATETIME")


def latest_incidents(incidents: DataFrame) -> DataFrame:
    """One current row per case: the latest modification time wins.

    Unreadable times count as oldest; ties go to the smallest OFFENSE, METHOD,
    SHIFT, REPORTDATETIME text. Written as a ``min`` over an ordering struct,
    so Spark aggregates map-side and never sorts a case's rows.
    """
    t = modified_epoch_seconds("LASTMODIFIEDDATE")
    newest_first = F.coalesce(-t, F.lit(2**63 - 1))
    order = [newest_first, F.col("OFFENSE"), F.col("METHOD"), F.col("SHIFT"),
             F.col("REPORTDATETIME"), F.col("LASTMODIFIEDDATE")]
    best = first_per_key(incidents, ["CCN"], order, VERSION_COLUMNS)
    return best.select(*VERSION_COLUMNS)


def preview(incidents: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in case-number order (then the other five columns)."""
    return top_k(incidents.select(*VERSION_COLUMNS), [F.asc(c) for c in VERSION_COLUMNS], n)


# ---- SQL over a registered view ------------------------------------------------------------

SQL_DAY_ROBBERIES = (
    "SELECT CCN, SHIFT, OFFENSE FROM {view} WHERE OFFENSE = 'ROBBERY' AND SHIFT = 'DAY'"
)
SQL_ROBBERY_COUNT = (
    "SELECT OFFENSE, count(OFFENSE) AS n FROM {view} WHERE OFFENSE = 'ROBBERY' GROUP BY OFFENSE"
)
SQL_BY_OFFENSE = "SELECT OFFENSE, count(OFFENSE) AS n FROM {view} GROUP BY OFFENSE"
SQL_BY_METHOD = "SELECT METHOD, count(METHOD) AS n FROM {view} GROUP BY METHOD"


def sql_over_view(df: DataFrame, view: str, sql_template: str) -> DataFrame:
    """Register ``df`` as a session view named ``view`` and run a SQL text over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql_template.format(view=view))


# ---- queries over stored tables ------------------------------------------------------------

def _incidents(spark: SparkSession, base_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Incident rows without header lines; with ``cols``, only those columns are scanned in full."""
    raw = read_table(spark, base_dir, "incidents")
    if cols is None:
        return without_headers(raw)
    return drop_header_rows_narrow(raw, INCIDENT_COLUMNS, cols)


def _raw_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "incidents")


def _officers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "officers")


def crime_by_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rows per method."""
    return count_by(_incidents(spark, base_dir, ["METHOD"]), "METHOD")


def crime_robberies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robbery rows."""
    return robberies(_incidents(spark, base_dir, REPORT_COLUMNS))


def crime_robbery_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of robbery rows (0 when none)."""
    return count_rows(_incidents(spark, base_dir, ["OFFENSE"]).where(F.col("OFFENSE") == "ROBBERY"), "n")


def crime_day_robberies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robbery rows of the day shift."""
    return day_robberies(_incidents(spark, base_dir, REPORT_COLUMNS))


def crime_by_offense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rows per offense."""
    return count_by(_incidents(spark, base_dir, ["OFFENSE"]), "OFFENSE")


def crime_busiest_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shift with the most rows."""
    return busiest_shift(_incidents(spark, base_dir, ["SHIFT"]))


def crime_homicides_by_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Homicide rows per method."""
    return homicides_by_method(_incidents(spark, base_dir, ["OFFENSE", "METHOD"]))


def crime_with_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row with the English name of its report month."""
    return with_month(_incidents(spark, base_dir, REPORT_COLUMNS))


def crime_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per report month name, years merged."""
    return by_month(_incidents(spark, base_dir, ["REPORTDATETIME"]))


def crime_officers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Officer records flattened."""
    return flatten_officers(_officers(spark, base_dir))


def crime_sql_day_robberies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-shift robberies asked in SQL over the raw view."""
    return sql_over_view(_raw_incidents(spark, base_dir), INCIDENTS_VIEW, SQL_DAY_ROBBERIES)


def crime_sql_robbery_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robbery count as a grouped SQL result."""
    return sql_over_view(_raw_incidents(spark, base_dir), INCIDENTS_VIEW, SQL_ROBBERY_COUNT)


def crime_sql_by_offense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL offense values per offense, in SQL."""
    return sql_over_view(_raw_incidents(spark, base_dir), INCIDENTS_VIEW, SQL_BY_OFFENSE)


def crime_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First twenty rows in case-number order."""
    return preview(_incidents(spark, base_dir, VERSION_COLUMNS))


def crime_offense_by_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per offense split by shift."""
    return offense_by_shift(_incidents(spark, base_dir, ["OFFENSE", "SHIFT"]))


def crime_monthly_offense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per calendar month and offense."""
    return monthly_offense(_incidents(spark, base_dir, ["REPORTDATETIME", "OFFENSE"]))


def crime_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident and robbery counts per district."""
    return by_district(_incidents(spark, base_dir, ["DISTRICT", "OFFENSE"]))


def crime_officer_area_offense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Officer-joined counts per area and offense."""
    return officer_area_offense(_incidents(spark, base_dir, ["CCN", "OFFENSE"]), _officers(spark, base_dir))


def crime_unmatched_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases with no officer record."""
    return unmatched_incidents(_incidents(spark, base_dir, ["CCN"]), _officers(spark, base_dir))


def crime_date_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose report date cannot be read."""
    return date_quality(_incidents(spark, base_dir, ["CCN", "REPORTDATETIME"]))


def crime_latest_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per case."""
    return latest_incidents(_incidents(spark, base_dir, VERSION_COLUMNS))


# ---- reference SQL (DuckDB), used by the tests -------------------------------------------

_HEADER = " AND ".join(f"{c} = '{c}'" for c in INCIDENT_COLUMNS)
CLEAN_SQL = f"SELECT * FROM incidents WHERE NOT coalesce({_HEADER}, false)"
DATE_SQL = """try_strptime(
    lpad(regexp_extract(REPORTDATETIME, '^\\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})', 3), 4, '0') || '-' ||
    lpad(regexp_extract(REPORTDATETIME, '^\\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})', 1), 2, '0') || '-' ||
    lpad(regexp_extract(REPORTDATETIME, '^\\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})', 2), 2, '0'),
    '%Y-%m-%d')"""

BY_METHOD_SQL = f"SELECT METHOD, count(*) AS n FROM ({CLEAN_SQL}) GROUP BY METHOD"
ROBBERIES_SQL = f"SELECT CCN, REPORTDATETIME, SHIFT, OFFENSE, METHOD FROM ({CLEAN_SQL}) WHERE OFFENSE = 'ROBBERY'"
ROBBERY_COUNT_SQL = f"SELECT count(*) AS n FROM ({ROBBERIES_SQL})"
DAY_ROBBERIES_SQL = f"SELECT * FROM ({ROBBERIES_SQL}) WHERE SHIFT = 'DAY'"
BY_OFFENSE_SQL = f"SELECT OFFENSE, count(*) AS n FROM ({CLEAN_SQL}) GROUP BY OFFENSE"
BUSIEST_SHIFT_SQL = f"SELECT SHIFT, count(*) AS n FROM ({CLEAN_SQL}) GROUP BY SHIFT ORDER BY n DESC, SHIFT LIMIT 1"
HOMICIDES_BY_METHOD_SQL = f"SELECT METHOD, count(*) AS n FROM ({CLEAN_SQL}) WHERE OFFENSE = 'HOMICIDE' GROUP BY METHOD"
WITH_MONTH_SQL = f"SELECT CCN, REPORTDATETIME, SHIFT, OFFENSE, METHOD, strftime({DATE_SQL}, '%B') AS MONTH FROM ({CLEAN_SQL})"
BY_MONTH_SQL = f"SELECT MONTH, count(*) AS n FROM ({WITH_MONTH_SQL}) GROUP BY MONTH"
OFFICERS_SQL = "SELECT ccn, cop.area AS area, cop.name AS name FROM officers"
SQL_DAY_ROBBERIES_SQL = "SELECT CCN, SHIFT, OFFENSE FROM incidents WHERE OFFENSE = 'ROBBERY' AND SHIFT = 'DAY'"
SQL_ROBBERY_COUNT_SQL = "SELECT OFFENSE, count(OFFENSE) AS n FROM incidents WHERE OFFENSE = 'ROBBERY' GROUP BY OFFENSE"
SQL_BY_OFFENSE_SQL = "SELECT OFFENSE, count(OFFENSE) AS n FROM incidents GROUP BY OFFENSE"
SQL_BY_METHOD_SQL = "SELECT METHOD, count(METHOD) AS n FROM incidents GROUP BY METHOD"
PREVIEW_SQL = f"""SELECT CCN, REPORTDATETIME, SHIFT, OFFENSE, METHOD, LASTMODIFIEDDATE FROM ({CLEAN_SQL})
ORDER BY CCN, REPORTDATETIME, SHIFT, OFFENSE, METHOD, LASTMODIFIEDDATE LIMIT 20"""
OFFENSE_BY_SHIFT_SQL = f"""SELECT OFFENSE, count(*) FILTER (WHERE SHIFT = 'DAY') AS n_day,
  count(*) FILTER (WHERE SHIFT = 'EVENING') AS n_evening, count(*) FILTER (WHERE SHIFT = 'MIDNIGHT') AS n_midnight,
  count(*) AS n_total FROM ({CLEAN_SQL}) GROUP BY OFFENSE"""
MONTHLY_OFFENSE_SQL = f"""SELECT strftime({DATE_SQL}, '%Y-%m') AS month, OFFENSE, count(*) AS n
FROM ({CLEAN_SQL}) WHERE {DATE_SQL} IS NOT NULL GROUP BY 1, 2"""
BY_DISTRICT_SQL = f"""SELECT DISTRICT, count(*) AS n, count(*) FILTER (WHERE OFFENSE = 'ROBBERY') AS n_robberies
FROM ({CLEAN_SQL}) GROUP BY DISTRICT"""
OFFICER_JOIN_SQL = f"""SELECT i.SHIFT, i.OFFENSE, o.cop.area AS area, o.cop.name AS name
FROM ({CLEAN_SQL}) i JOIN officers o ON i.CCN = o.ccn"""
OFFICER_AREA_OFFENSE_SQL = f"SELECT area, OFFENSE, count(*) AS n FROM ({OFFICER_JOIN_SQL}) GROUP BY area, OFFENSE"
UNMATCHED_SQL = f"""SELECT DISTINCT CCN FROM ({CLEAN_SQL}) i
WHERE NOT EXISTS (SELECT 1 FROM officers o WHERE o.ccn = i.CCN)"""
DATE_QUALITY_SQL = f"SELECT CCN, REPORTDATETIME FROM ({CLEAN_SQL}) WHERE {DATE_SQL} IS NULL"
_MOD_RE = "'^\\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})\\s+([0-9]{1,2}):([0-9]{2}):([0-9]{2})\\s*(AM|PM)'"


def _mod(g: int) -> str:
    return f"regexp_extract(LASTMODIFIEDDATE, {_MOD_RE}, {g})"


MODIFIED_SQL = f"""CASE WHEN {_mod(1)} <> '' AND CAST({_mod(4)} AS INT) BETWEEN 1 AND 12
  AND CAST({_mod(5)} AS INT) < 60 AND CAST({_mod(6)} AS INT) < 60 THEN
  epoch(try_strptime(lpad({_mod(3)}, 4, '0') || '-' || lpad({_mod(1)}, 2, '0') || '-' ||
        lpad({_mod(2)}, 2, '0'), '%Y-%m-%d'))
  + (CAST({_mod(4)} AS INT) % 12 + CASE WHEN {_mod(7)} = 'PM' THEN 12 ELSE 0 END) * 3600
  + CAST({_mod(5)} AS INT) * 60 + CAST({_mod(6)} AS INT) END"""
LATEST_INCIDENTS_SQL = f"""SELECT CCN, REPORTDATETIME, SHIFT, OFFENSE, METHOD, LASTMODIFIEDDATE FROM ({CLEAN_SQL})
QUALIFY row_number() OVER (PARTITION BY CCN ORDER BY {MODIFIED_SQL} DESC NULLS LAST, OFFENSE, METHOD, SHIFT,
  REPORTDATETIME, LASTMODIFIEDDATE) = 1"""


# ---- jobs ----------------------------------------------------------------------------------

def crime_job(spark: SparkSession, incidents_raw: DataFrame, officers: DataFrame, out_dir: str) -> DataFrame:
    """Drop header lines, export method counts and officer-joined incidents as Parquet.

    Both outputs fail if their folder exists. Returns the joined rows read back
    from what was written.
    """
    from fieldwork.sinks import write_parquet

    incidents = without_headers(incidents_raw)
    write_parquet(count_by(incidents, "METHOD"), f"{out_dir}/methods")
    write_parquet(officer_join(incidents, officers), f"{out_dir}/officer_incidents")
    return spark.read.parquet(f"{out_dir}/officer_incidents")


def crime_sql_job(spark: SparkSession, incidents_raw: DataFrame, view: str) -> DataFrame:
    """Bind the twenty named columns (all required), register a view, count methods in SQL."""
    from fieldwork.schemas import INCIDENTS
    from fieldwork.sources import bind_schema

    bound = bind_schema(incidents_raw, INCIDENTS)
    return sql_over_view(bound, view, SQL_BY_METHOD)


def crime_job_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the crime export job into a fresh folder."""
    from fieldwork.session import work_dir

    return crime_job(spark, _raw_incidents(spark, base_dir), _officers(spark, base_dir),
                     work_dir(spark, "crime-job"))


def crime_sql_job_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the SQL method count over the bound raw incidents."""
    return crime_sql_job(spark, _raw_incidents(spark, base_dir), INCIDENTS_VIEW)


# ---- corrected cases -----------------------------------------------------------------------

def corrected_cases(incidents: DataFrame) -> DataFrame:
    """Cases reported more than once: rows, distinct versions and distinct offenses per case.

    A version is a distinct (OFFENSE, METHOD, SHIFT, REPORTDATETIME,
    LASTMODIFIEDDATE); exact repeats are one version. Distinct counts are taken
    in two aggregation levels, so a case with many rows never gathers them.
    """
    per_version = incidents.groupBy("CCN", "OFFENSE", "METHOD", "SHIFT", "REPORTDATETIME", "LASTMODIFIEDDATE").agg(
        F.count(F.lit(1)).alias("n"))
    per_offense = per_version.groupBy("CCN", "OFFENSE").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"))
    per_case = per_offense.groupBy("CCN").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.sum("v").cast("bigint").alias("n_versions"),
        F.count(F.lit(1)).alias("n_offenses"))
    return per_case.where(F.col("n_rows") > 1)


def crime_corrected_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases with more than one report row, with their versions and offenses."""
    return corrected_cases(_incidents(spark, base_dir, VERSION_COLUMNS))


CORRECTED_CASES_SQL = f"""SELECT CCN, count(*) AS n_rows,
  count(DISTINCT (OFFENSE, METHOD, SHIFT, REPORTDATETIME, LASTMODIFIEDDATE)) AS n_versions,
  count(DISTINCT OFFENSE) AS n_offenses
FROM ({CLEAN_SQL}) GROUP BY CCN HAVING count(*) > 1"""

LATEST_BY_DISTRICT_SQL = f"""SELECT DISTRICT, count(*) AS n FROM (
  SELECT DISTRICT FROM ({CLEAN_SQL})
  QUALIFY row_number() OVER (PARTITION BY CCN ORDER BY {MODIFIED_SQL} DESC NULLS LAST, OFFENSE, METHOD, SHIFT,
    REPORTDATETIME, LASTMODIFIEDDATE) = 1) GROUP BY DISTRICT"""
