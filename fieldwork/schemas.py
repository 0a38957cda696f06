"""Column layouts of the raw inputs, in file order.

Raw files carry nearly every field as text; the jobs bind fields by position
to these names and parse numbers and dates where a question needs them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MOVIE_COLUMNS = ["movieId", "movieName", "genre"]
RATING_COLUMNS = ["userId", "movieId", "rating", "ts"]

BID_COLUMNS = [
    "auctionId", "bid", "bidtime", "bidder", "bidderrate",
    "openbid", "price", "item", "daystolive",
]

INCIDENT_COLUMNS = [
    "CCN", "REPORTDATETIME", "SHIFT", "OFFENSE", "METHOD", "LASTMODIFIEDDATE",
    "BLOCKSITEADDRESS", "BLOCKXCOORD", "BLOCKYCOORD", "WARD", "ANC", "DISTRICT",
    "PSA", "NEIGHBORHOODCLUSTER", "BUSINESSIMPROVEMENTDISTRICT", "BLOCK_GROUP",
    "CENSUS_TRACT", "VOTING_PRECINCT", "START_DATE", "END_DATE",
]

POST_COLUMNS = [
    "page_total_likes", "type", "category", "post_month", "post_weekday",
    "post_hour", "paid", "lifetime_reach", "lifetime_impressions",
    "lifetime_engaged_users", "lifetime_consumers", "lifetime_consumptions",
    "lifetime_fan_impressions", "lifetime_fan_reach", "lifetime_fan_engaged_users",
    "comment", "likes", "shares", "total_interactions",
]

INTERMEDIATE_POST_COLUMNS = [
    "post_month", "post_weekday", "type", "category", "comment", "like", "share",
]

ZIP_COLUMNS = [
    "Zip_Code", "Total_Population", "Median_Age", "Total_Males",
    "Total_Females", "Total_Households", "Average_Household_Size",
]

TEXT_LINE_COLUMNS = ["line_id", "doc_name", "line_no", "line"]


def all_strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


MOVIES = all_strings(MOVIE_COLUMNS)
RATINGS = T.StructType([
    T.StructField("userId", T.StringType(), True),
    T.StructField("movieId", T.StringType(), True),
    T.StructField("rating", T.StringType(), True),
    T.StructField("ts", T.LongType(), True),
])
BIDS = T.StructType([
    T.StructField(n, T.DoubleType() if n == "price" else T.StringType(), True)
    for n in BID_COLUMNS
])
INCIDENTS = all_strings(INCIDENT_COLUMNS)
OFFICERS = T.StructType([
    T.StructField("ccn", T.StringType(), True),
    T.StructField("cop", T.StructType([
        T.StructField("area", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
    ]), True),
])
POSTS = all_strings(POST_COLUMNS)
INTERMEDIATE_POSTS = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in INTERMEDIATE_POST_COLUMNS[:5]]
    + [T.StructField("like", T.IntegerType(), True),
       T.StructField("share", T.IntegerType(), True)]
)
ZIP_POPULATION = all_strings(ZIP_COLUMNS)
TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("doc_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

TABLE_SCHEMAS = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "bids": BIDS,
    "incidents": INCIDENTS,
    "officers": OFFICERS,
    "posts": POSTS,
    "zip_population": ZIP_POPULATION,
    "text_lines": TEXT_LINES,
}
