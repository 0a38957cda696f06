"""Current-incident counts per police district, kept up to date as report rows stream in.

Each case (CCN) keeps its current version in the stream's state, chosen as in the
current-incidents table: latest modification time, then the smallest OFFENSE, METHOD,
SHIFT, REPORTDATETIME, LASTMODIFIEDDATE and DISTRICT text, whatever the arrival order. A batch
merges the district of the cases it changed into a table of cases; counts are taken over that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.functions import modified_epoch_seconds
from fieldwork.schemas import INCIDENT_COLUMNS
from fieldwork.sources import drop_header_rows
from fieldwork.streaming.io import current_rows
from fieldwork.streaming.jobs import upsert_stream

CASE_DISTRICTS = T.StructType([T.StructField("CCN", T.StringType()), T.StructField("DISTRICT", T.StringType())])


def start_district_counts(incidents: DataFrame, out: str, checkpoint: str) -> None:
    newest_first = F.coalesce(-modified_epoch_seconds("LASTMODIFIEDDATE"), F.lit(2**63 - 1)).alias("age")
    version = F.struct(newest_first, "OFFENSE", "METHOD", "SHIFT", "REPORTDATETIME", "LASTMODIFIEDDATE", "DISTRICT")
    current = drop_header_rows(incidents, INCIDENT_COLUMNS).groupBy("CCN").agg(F.min(version)["DISTRICT"].alias("DISTRICT"))
    upsert_stream(current, "CCN", out, checkpoint)


def district_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """Current incidents per district."""
    return current_rows(spark, out, CASE_DISTRICTS).groupBy("DISTRICT").agg(F.count(F.lit(1)).alias("n"))
