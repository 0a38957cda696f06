"""Page-post analyses: December likes, most-shared posts, likes per category, engagement.

Post metrics arrive as text; :func:`fieldwork.functions.count_number` reads
them (whole part of a decimal, NULL for blanks and junk) inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import count_number
from fieldwork.operators.ranking import nth_row, top_n_per_group
from fieldwork.schemas import POST_COLUMNS
from fieldwork.sources import drop_header_rows, read_table
from fieldwork.sources.delimited import drop_header_rows_narrow


def without_headers(posts: DataFrame) -> DataFrame:
    return drop_header_rows(posts, POST_COLUMNS)


def intermediate(posts: DataFrame) -> DataFrame:
    """The intermediate post table: five descriptive columns plus integer like and share."""
    return posts.select(
        "post_month", "post_weekday", "type", "category", "comment",
        count_number("likes").alias("like"), count_number("shares").alias("share"),
    )


def december_max_likes(posts: DataFrame) -> DataFrame:
    dec = posts.where(count_number("post_month") == 12)
    return dec.agg(F.max(count_number("likes")).alias("max_likes"))


def third_most_shared(posts: DataFrame) -> DataFrame:
    """Category, type and shares of the third row by shares (most first, NULL last)."""
    rows = posts.select("category", "type", count_number("shares").alias("shares"))
    return nth_row(rows, [F.desc_nulls_last("shares"), F.asc("category"), F.asc("type")], 3)


def max_likes_by_category(posts: DataFrame) -> DataFrame:
    return posts.groupBy("category").agg(F.max(count_number("likes")).alias("max_likes"))


def engagement_by_type(posts: DataFrame) -> DataFrame:
    return posts.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg(count_number("likes")).alias("avg_likes"),
        F.avg(count_number("shares")).alias("avg_shares"),
        F.sum(count_number("total_interactions")).cast("bigint").alias("total_interactions"),
    )


def engagement_cube(posts: DataFrame) -> DataFrame:
    """Posts and their interactions by every selection of type, category and paid flag.

    ``grouped_by`` names the selected columns, which tells a subtotal from a group whose value is NULL.
    """
    columns = ["type", "category", "paid"]
    interactions = posts.select(*columns, count_number("total_interactions").alias("interactions"))
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns])
    return interactions.cube(*columns).agg(
        named.alias("grouped_by"), F.count(F.lit(1)).alias("n_posts"), F.sum("interactions").alias("sum_interactions"),
        F.avg("interactions").alias("avg_interactions")).select("grouped_by", *columns, "n_posts", "sum_interactions", "avg_interactions")


def paid_vs_unpaid(posts: DataFrame) -> DataFrame:
    return posts.groupBy("paid").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg(count_number("lifetime_reach")).alias("avg_reach"),
        F.avg(count_number("total_interactions")).alias("avg_interactions"),
    )


def top_shared_per_category(posts: DataFrame, n: int = 3) -> DataFrame:
    rows = posts.select(
        "category", "type", count_number("post_month").alias("post_month"),
        count_number("shares").alias("shares"),
    )
    ranked = top_n_per_group(
        rows, ["category"],
        [F.desc_nulls_last("shares"), F.asc("type"), F.asc_nulls_last("post_month")], n,
    )
    return ranked.select("category", "rank", "type", "post_month", "shares")


# ---- queries over stored tables ------------------------------------------------------------

def _posts(spark: SparkSession, base_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Post rows without header lines; with ``cols``, only those columns are scanned in full."""
    raw = read_table(spark, base_dir, "posts")
    if cols is None:
        return without_headers(raw)
    return drop_header_rows_narrow(raw, POST_COLUMNS, cols)


def posts_december_max_likes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest likes among December posts."""
    return december_max_likes(_posts(spark, base_dir, ["post_month", "likes"]))


def posts_third_most_shared(spark: SparkSession, base_dir: str) -> DataFrame:
    """The third row by shares."""
    return third_most_shared(_posts(spark, base_dir, ["category", "type", "shares"]))


def posts_max_likes_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest likes per category."""
    return max_likes_by_category(_posts(spark, base_dir, ["category", "likes"]))


def posts_engagement_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean likes and shares, total interactions per type."""
    return engagement_by_type(_posts(spark, base_dir, ["type", "likes", "shares", "total_interactions"]))


def posts_paid_vs_unpaid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reach and interactions by paid flag."""
    return paid_vs_unpaid(_posts(spark, base_dir, ["paid", "lifetime_reach", "total_interactions"]))


def posts_top_shared_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three most shared posts per category."""
    return top_shared_per_category(_posts(spark, base_dir, ["category", "type", "post_month", "shares"]))


# ---- reference SQL (DuckDB), used by the tests -------------------------------------------

_HEADER = " AND ".join(f"{c} = '{c}'" for c in POST_COLUMNS)
CLEAN_SQL = f"SELECT * FROM posts WHERE NOT coalesce({_HEADER}, false)"


def count_sql(c: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract(trim({c}), '^([+-]?[0-9]+)([.][0-9]+)?$', 1), '') AS INTEGER)"


INTERMEDIATE_SQL = f"""SELECT post_month, post_weekday, type, category, comment,
  {count_sql('likes')} AS "like", {count_sql('shares')} AS share FROM ({CLEAN_SQL})"""
DECEMBER_MAX_LIKES_SQL = f"SELECT max({count_sql('likes')}) AS max_likes FROM ({CLEAN_SQL}) WHERE {count_sql('post_month')} = 12"
THIRD_MOST_SHARED_SQL = f"""SELECT category, type, {count_sql('shares')} AS shares FROM ({CLEAN_SQL})
ORDER BY shares DESC NULLS LAST, category, type LIMIT 1 OFFSET 2"""
MAX_LIKES_BY_CATEGORY_SQL = f"SELECT category, max({count_sql('likes')}) AS max_likes FROM ({CLEAN_SQL}) GROUP BY category"
ENGAGEMENT_BY_TYPE_SQL = f"""SELECT type, count(*) AS n_posts, avg({count_sql('likes')}) AS avg_likes,
  avg({count_sql('shares')}) AS avg_shares, CAST(sum({count_sql('total_interactions')}) AS BIGINT) AS total_interactions
FROM ({CLEAN_SQL}) GROUP BY type"""
PAID_VS_UNPAID_SQL = f"""SELECT paid, count(*) AS n_posts, avg({count_sql('lifetime_reach')}) AS avg_reach,
  avg({count_sql('total_interactions')}) AS avg_interactions FROM ({CLEAN_SQL}) GROUP BY paid"""
TOP_SHARED_PER_CATEGORY_SQL = f"""SELECT category, CAST(rk AS INTEGER) AS rank, type, post_month, shares FROM (
  SELECT category, type, {count_sql('post_month')} AS post_month, {count_sql('shares')} AS shares,
    row_number() OVER (PARTITION BY category ORDER BY {count_sql('shares')} DESC NULLS LAST, type,
                       {count_sql('post_month')} NULLS LAST) AS rk
  FROM ({CLEAN_SQL})) WHERE rk <= 3"""


# ---- the intermediate-table job ------------------------------------------------------------

INTERMEDIATE_DDL = (
    "CREATE TABLE {table} (post_month STRING, post_weekday STRING, type STRING, "
    "category STRING, comment STRING, `like` INT, share INT) USING parquet"
)


def intermediate_job(spark: SparkSession, posts_raw: DataFrame, table: str, out_dir: str) -> DataFrame:
    """Build the managed intermediate table and write the three post reports.

    Header lines are dropped, the table is created, and rows are inserted
    matching columns by position. December maximum likes, the third most
    shared post and maximum likes per category are then computed from the
    table and written under ``out_dir``. Returns the table's rows.
    """
    from fieldwork.sinks import insert_by_position, write_parquet

    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.', 1)[0]}")
    spark.sql(INTERMEDIATE_DDL.format(table=table))
    insert_by_position(intermediate(without_headers(posts_raw)), table)
    stored = spark.table(table)
    as_posts = stored.select(
        "post_month", "type", "category",
        F.col("like").cast("string").alias("likes"), F.col("share").cast("string").alias("shares"),
    )
    write_parquet(december_max_likes(as_posts), f"{out_dir}/december_max_likes")
    write_parquet(third_most_shared(as_posts), f"{out_dir}/third_most_shared")
    write_parquet(max_likes_by_category(as_posts), f"{out_dir}/max_likes_by_category")
    return stored


def posts_intermediate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the intermediate-table job with a fresh table name."""
    import uuid

    from fieldwork.session import work_dir

    table = f"fieldwork_posts.intermediate_{uuid.uuid4().hex[:12]}"
    return intermediate_job(spark, read_table(spark, base_dir, "posts"), table,
                            work_dir(spark, "posts-intermediate"))


# ---- database load and extract -------------------------------------------------------------

def db_load(spark: SparkSession, posts_raw: DataFrame, url: str, table: str, properties: dict[str, str],
            extract_dir: str, external_table: str) -> DataFrame:
    """Append post rows (header lines dropped) to a nineteen-VARCHAR database table, extract the
    table to comma-separated files, and declare an external table over them.

    Appending twice doubles the rows. Returns the external table's rows.
    """
    from fieldwork.sinks.catalog import external_csv_table
    from fieldwork.sinks.jdbc import text_column_types, write_jdbc
    from fieldwork.sources.jdbc import import_table

    write_jdbc(without_headers(posts_raw).select(*POST_COLUMNS), url, table, properties, "append",
               text_column_types(POST_COLUMNS))
    import_table(spark, url, table, properties, extract_dir)
    external_csv_table(spark, external_table, POST_COLUMNS, extract_dir)
    return spark.table(external_table)


# ---- engagement by hour --------------------------------------------------------------------

def engagement_by_hour(posts: DataFrame) -> DataFrame:
    """Posts and mean likes, shares and interactions per posting hour (read as a number)."""
    return posts.groupBy(count_number("post_hour").alias("post_hour")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg(count_number("likes")).alias("avg_likes"),
        F.avg(count_number("shares")).alias("avg_shares"),
        F.avg(count_number("total_interactions")).alias("avg_interactions"))


def posts_engagement_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement per posting hour."""
    return engagement_by_hour(_posts(spark, base_dir, ["post_hour", "likes", "shares", "total_interactions"]))


ENGAGEMENT_BY_HOUR_SQL = f"""SELECT {count_sql('post_hour')} AS post_hour, count(*) AS n_posts,
  avg({count_sql('likes')}) AS avg_likes, avg({count_sql('shares')}) AS avg_shares,
  avg({count_sql('total_interactions')}) AS avg_interactions
FROM ({CLEAN_SQL}) GROUP BY 1"""


def posts_engagement_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement by type, category and paid flag in every combination, with all subtotals."""
    return engagement_cube(without_headers(read_table(spark, base_dir, "posts")))


_NUMBER_SQL = """TRY_CAST(regexp_extract(trim(total_interactions), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER)"""
ENGAGEMENT_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(type) = 0 THEN 'type' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
  CASE WHEN grouping(paid) = 0 THEN 'paid' END) AS grouped_by, type, category, paid,
  count(*) AS n_posts, CAST(sum({_NUMBER_SQL}) AS BIGINT) AS sum_interactions, avg({_NUMBER_SQL}) AS avg_interactions
FROM ({CLEAN_SQL}) GROUP BY CUBE (type, category, paid)
"""
