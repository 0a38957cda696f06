"""How incidents develop over time: case histories, near repeats, and days with unusually many incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions import bid_amount, modified_epoch_seconds, report_date
from fieldwork.operators.latest import first_per_key
from fieldwork.operators.running import totals_before
from fieldwork.operators.smoothing import smoothed_forecasts
from fieldwork.plans.crime import CLEAN_SQL, DATE_SQL, MODIFIED_SQL
from fieldwork.schemas import INCIDENT_COLUMNS
from fieldwork.session import cut_lineage
from fieldwork.sources import read_table
from fieldwork.sources.delimited import drop_header_rows_narrow

CASE_COLUMNS = ["OFFENSE", "METHOD", "SHIFT", "REPORTDATETIME"]
PLACE_COLUMNS = ["BLOCKXCOORD", "BLOCKYCOORD"]

NEAR_METRES = 200
NEAR_DAYS = 14
# Cells are wider than the search distance, and a power of two, so that dividing by it is exact.
CELL_METRES = 256

DAYS_BEFORE = 28

#: A district's week is forecast from at least so many earlier ones.
WEEKS_BEFORE = 8

DAY = 86_400
# Rows of a case with the same modification time are told apart by these columns.
OPEN_ORDER = ["OFFENSE", "METHOD", "SHIFT", "REPORTDATETIME", "DISTRICT"]


def _clock_text(seconds: Column) -> Column:
    """Seconds since 1970 as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session's time zone."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (start + F.make_dt_interval(secs=seconds)).cast("string")


def case_history(incidents: DataFrame) -> DataFrame:
    """Every version of each case with the period in which it was current.

    Rows of a case with the same modification time are one version, the smallest by offense, method,
    shift and report time. A version that changes none of these is left out. Unreadable
    times count as one time before all others.
    """
    versions = incidents.groupBy("CCN", modified_epoch_seconds("LASTMODIFIEDDATE").alias("at")).agg(
        F.min(F.struct(*CASE_COLUMNS)).alias("version"))
    in_time = Window.partitionBy("CCN").orderBy(F.col("at").asc_nulls_first())
    changes = versions.withColumn("before", F.lag("version").over(in_time)).where(~F.col("version").eqNullSafe(F.col("before")))
    return changes.select(
        "CCN", *[F.col("version")[c].alias(c) for c in CASE_COLUMNS],
        _clock_text(F.col("at")).alias("valid_from"), _clock_text(F.lead("at").over(in_time)).alias("valid_to"))


def near_repeats(incidents: DataFrame, metres: int = NEAR_METRES, days: int = NEAR_DAYS) -> DataFrame:
    """Cases that follow others of the same offense within ``days`` days and ``metres`` metres, at most 256.

    Only the current row of a case counts. Cases of one offense, day and place are counted together first, so a
    busy address is one row a day. These rows meet in a grid of cells and periods instead of all with all.
    """
    newest = F.coalesce(-modified_epoch_seconds("LASTMODIFIEDDATE"), F.lit(2**63 - 1))
    columns = CASE_COLUMNS + PLACE_COLUMNS
    current = first_per_key(incidents, ["CCN"], [newest], columns)
    cases = cut_lineage(current.select(
        "CCN", "OFFENSE", F.unix_date(report_date("REPORTDATETIME")).alias("day"),
        bid_amount("BLOCKXCOORD").alias("x"), bid_amount("BLOCKYCOORD").alias("y"),
    ).where("day is not null and x is not null and y is not null"), "located-cases")
    spots = cases.groupBy("OFFENSE", "day", "x", "y").agg(F.count(F.lit(1)).alias("n"))

    def cell(c: str) -> Column:
        return F.floor(F.col(c) / CELL_METRES).cast("double")

    period = F.floor(F.col("day") / days)
    earlier = spots.select("OFFENSE", cell("x").alias("cx"), cell("y").alias("cy"), period.alias("period"),
                           F.col("day").alias("day0"), F.col("x").alias("x0"), F.col("y").alias("y0"), "n")
    around = F.array(*[F.lit(float(d)) for d in (-1, 0, 1)])
    later = (spots.drop("n").withColumn("dx", F.explode(around)).withColumn("dy", F.explode(around))
             .withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
             .select("OFFENSE", "day", "x", "y", (cell("x") + F.col("dx")).alias("cx"), (cell("y") + F.col("dy")).alias("cy"),
                     (period - F.col("back")).alias("period")))
    # Rounded, so that floating point doesn't lose pairs exactly at the limit.
    square = F.round((F.col("x") - F.col("x0")) ** 2 + (F.col("y") - F.col("y0")) ** 2, 6)
    # Stored cases are small, but not once they are unpacked and repeated for every cell around: neither side is sent to all tasks.
    repeated = later.join(earlier.hint("merge"), ["OFFENSE", "cx", "cy", "period"]).where(
        (F.col("day") - F.col("day0")).between(1, days) & (square <= metres**2)
    ).groupBy("OFFENSE", "day", "x", "y").agg(F.sum("n").alias("n_earlier"))
    return cases.join(repeated.hint("merge"), ["OFFENSE", "day", "x", "y"]).select("CCN", "OFFENSE", "n_earlier")


def daily_alerts(incidents: DataFrame, days: int = DAYS_BEFORE, deviations: int = 3) -> DataFrame:
    """Districts' days with more cases than the mean of the ``days`` days before plus ``deviations`` standard deviations.

    Days without incidents count as 0 but need no rows: they add nothing to the sums and can't be
    above a mean. The comparison is made in whole numbers, so a tie is never taken for an excess.
    """
    dated = incidents.select("DISTRICT", report_date("REPORTDATETIME").alias("day"), "CCN").where("day is not null")
    counts = cut_lineage(dated.distinct().groupBy("DISTRICT", "day").agg(F.count("CCN").alias("n")), "district-days")
    before = Window.partitionBy("DISTRICT").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    total = F.coalesce(F.sum("n").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0))
    seen = counts.withColumns({"total": total, "squares": squares}).withColumn("excess", F.col("n") * days - F.col("total"))
    first = counts.agg(F.min("day")).scalar()
    return seen.where(
        (F.col("day") >= F.date_add(first, days)) & (F.col("excess") > 0)
        & (F.col("excess") * F.col("excess") > deviations**2 * (days * F.col("squares") - F.col("total") * F.col("total")))
    ).select("DISTRICT", "day", "n", (F.col("total") / days).alias("avg_before"))


def open_incidents(incidents: DataFrame) -> DataFrame:
    """The most cases under way at one moment in each district, and the first such moment.

    The current version of a case counts, from its start to its end, both included. Without a readable end
    after the start, it is under way at its start only; without a readable start it is left out. Starts and ends are
    summed per moment and swept in order of time.
    """
    newest_first = F.coalesce(-modified_epoch_seconds("LASTMODIFIEDDATE"), F.lit(2**63 - 1))
    order = [newest_first, *map(F.col, [*OPEN_ORDER, "START_DATE", "END_DATE"])]
    cases = first_per_key(incidents, ["CCN"], order, ["DISTRICT", "START_DATE", "END_DATE"]).select(
        "DISTRICT", modified_epoch_seconds("START_DATE").alias("start"), modified_epoch_seconds("END_DATE").alias("end")).where("start is not null")
    # A case no longer counts from the second after its end on.
    changes = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                      F.struct((F.greatest("start", "end") + 1).alias("at"), F.lit(-1).alias("change")))
    moments = cases.select("DISTRICT", F.inline(changes)).groupBy("DISTRICT", "at").agg(F.sum("change").alias("change"))
    swept = totals_before(moments, ["DISTRICT"], "at", {"before": F.col("change")}, DAY)
    most = F.max(F.struct((F.col("before") + F.col("change")).alias("n"), (-F.col("at")).alias("back")))
    return swept.groupBy("DISTRICT").agg(most.alias("m")).select(
        "DISTRICT", F.col("m.n").cast("bigint").alias("n_open"), _clock_text(-F.col("m.back")).alias("first_at"))


def weekly_forecast(incidents: DataFrame, weeks_before: int = WEEKS_BEFORE) -> DataFrame:
    """``DISTRICT, week, n, forecast`` for every district and whole week, the coming one included, with ``weeks_before`` earlier weeks.

    ``week`` is a Monday, ``n`` the cases reported (0 if none, NULL for the coming week). Each forecast depends on the district's earlier
    weeks only, see :func:`fieldwork.operators.smoothing.smoothed_forecasts`. A district is one short array of weekly counts.
    """
    dated = incidents.select("DISTRICT", report_date("REPORTDATETIME").alias("day"), "CCN").where("day is not null")
    counts = cut_lineage(dated.groupBy("DISTRICT", F.to_date(F.date_trunc("week", "day")).alias("week")).agg(
        F.countDistinct("CCN").alias("n"), F.min("day").alias("first"), F.max("day").alias("last")), "district-weeks")
    # Monday of the first whole week, and of the week after the last one.
    span = counts.agg(F.date_trunc("week", F.date_add(F.min("first"), 6)).cast("date").alias("start"),
                      F.date_trunc("week", F.date_add(F.max("last"), 1)).cast("date").alias("end"))
    series = counts.groupBy("DISTRICT").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("n")).join(
        F.broadcast(span)).where(F.datediff("end", "start") >= 7 * weeks_before).withColumn("weeks", F.expr(
            "transform(sequence(0, datediff(end, start) div 7 - 1), i -> date_add(start, int(7 * i)))"))
    told = series.withColumn("counts", F.expr("transform(weeks, w -> coalesce(n[w], 0L))"))
    return told.select("DISTRICT", "start", "counts", F.posexplode(smoothed_forecasts("counts")).alias("i", "forecast")).where(
        F.col("i") + 1 >= weeks_before).select(
        "DISTRICT", F.expr("date_add(start, 7 * (i + 1))").alias("week"), F.get("counts", F.col("i") + 1).alias("n"), "forecast")


# ---- queries over stored tables ------------------------------------------------------------

def _incidents(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return drop_header_rows_narrow(read_table(spark, base_dir, "incidents"), INCIDENT_COLUMNS, columns)


def crime_case_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each case with the period in which it was current."""
    return case_history(_incidents(spark, base_dir, ["CCN", "LASTMODIFIEDDATE", *CASE_COLUMNS]))


def crime_near_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases that follow others of the same offense nearby within two weeks."""
    return near_repeats(_incidents(spark, base_dir, ["CCN", "LASTMODIFIEDDATE", *CASE_COLUMNS, *PLACE_COLUMNS]))


def crime_daily_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a district has far more incidents than in the four weeks before."""
    return daily_alerts(_incidents(spark, base_dir, ["DISTRICT", "REPORTDATETIME", "CCN"]))


def crime_open_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most incidents under way at the same moment in each police district."""
    return open_incidents(_incidents(spark, base_dir, ["CCN", "LASTMODIFIEDDATE", *OPEN_ORDER, "START_DATE", "END_DATE"]))


def crime_weekly_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each police district's incidents of the coming week as forecast, and past forecasts beside what came."""
    return weekly_forecast(_incidents(spark, base_dir, ["DISTRICT", "REPORTDATETIME", "CCN"]))


# ---- the same in DuckDB's SQL, for comparison ----------------------------------------------

CASE_HISTORY_SQL = f"""
WITH v AS (SELECT CCN, {MODIFIED_SQL} AS made, min((OFFENSE, METHOD, SHIFT, REPORTDATETIME)) AS v FROM ({CLEAN_SQL}) GROUP BY ALL),
c AS (SELECT * FROM v QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY CCN ORDER BY made NULLS FIRST))
SELECT CCN, v[1], v[2], v[3], v[4], strftime(make_timestamp(CAST(made AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S'),
  strftime(make_timestamp(CAST(lead(made) OVER (PARTITION BY CCN ORDER BY made NULLS FIRST) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')
FROM c
"""

NEAR_REPEATS_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_SQL}) QUALIFY row_number() OVER (PARTITION BY CCN ORDER BY {MODIFIED_SQL} DESC NULLS LAST,
  OFFENSE, METHOD, SHIFT, REPORTDATETIME, BLOCKXCOORD, BLOCKYCOORD) = 1),
c AS (SELECT CCN, OFFENSE, CAST({DATE_SQL} AS DATE) AS day, TRY_CAST(BLOCKXCOORD AS DECIMAL(18, 4)) AS x, TRY_CAST(BLOCKYCOORD AS DECIMAL(18, 4)) AS y FROM l)
SELECT a.CCN, a.OFFENSE, count(*) AS n_earlier FROM c AS a JOIN c AS b ON a.OFFENSE = b.OFFENSE
  AND a.day - b.day BETWEEN 1 AND 14 AND abs(a.x - b.x) <= 200 AND abs(a.y - b.y) <= 200
  AND round(CAST(a.x - b.x AS DOUBLE) ** 2 + CAST(a.y - b.y AS DOUBLE) ** 2, 6) <= 40000
GROUP BY a.CCN, a.OFFENSE
"""

DAILY_ALERTS_SQL = f"""
WITH d AS (SELECT DISTINCT DISTRICT, CAST({DATE_SQL} AS DATE) AS day, CCN FROM ({CLEAN_SQL}) WHERE {DATE_SQL} IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
g AS (SELECT DISTRICT, day, count(CCN) AS n FROM (SELECT DISTINCT DISTRICT FROM d) CROSS JOIN days LEFT JOIN d USING (DISTRICT, day) GROUP BY ALL),
w AS (SELECT *, count(*) OVER b AS n_before, avg(n) OVER b AS avg_before, stddev_pop(n) OVER b AS s FROM g
      WINDOW b AS (PARTITION BY DISTRICT ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT DISTRICT, day, n, avg_before FROM w WHERE n_before = 28 AND n > avg_before + 3 * s + 1e-9
"""

_START_SQL, _END_SQL = (MODIFIED_SQL.replace("LASTMODIFIEDDATE", c) for c in ("START_DATE", "END_DATE"))
OPEN_INCIDENTS_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_SQL}) QUALIFY row_number() OVER (PARTITION BY CCN ORDER BY {MODIFIED_SQL} DESC NULLS LAST,
  OFFENSE, METHOD, SHIFT, REPORTDATETIME, DISTRICT, START_DATE, END_DATE) = 1),
c AS (SELECT DISTRICT, {_START_SQL} AS s, greatest({_START_SQL}, coalesce({_END_SQL}, {_START_SQL})) AS e FROM l WHERE {_START_SQL} IS NOT NULL),
m AS (SELECT DISTRICT, s AS t, 1 AS d FROM c UNION ALL SELECT DISTRICT, e + 1, -1 FROM c),
o AS (SELECT DISTRICT, t, sum(d) OVER (PARTITION BY DISTRICT ORDER BY t) AS n FROM m)
SELECT DISTRICT, CAST(n AS BIGINT) AS n_open, strftime(make_timestamp(CAST(min(t) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS first_at
FROM o WHERE n = (SELECT max(n) FROM o AS p WHERE p.DISTRICT = o.DISTRICT) GROUP BY DISTRICT, n
"""
