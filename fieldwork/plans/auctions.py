"""Auction-bid analyses: counts, bid statistics per item, per-auction and per-bidder summaries.

Items are few and skewed, and one auction may hold a large share of all
bids, so every grouping here is an aggregate that Spark combines map-side
before the shuffle. Distinct counts are done in two explicit levels (first
per (group, value), then per group) so that no group's values are ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import bid_amount
from fieldwork.operators.aggregate import count_distinct_values, count_rows
from fieldwork.operators.ranking import top_n_per_group
from fieldwork.operators.running import exact_quantiles
from fieldwork.session import cut_lineage
from fieldwork.sources import read_table

PRICE_THRESHOLD = 100.0
QUANTILE_ACCURACY = 10000
# Amounts are ranked in stretches of this length.
BAND_STRETCH = 10.0


def total_bids(bids: DataFrame) -> DataFrame:
    return count_rows(bids, "n")


def distinct_auctions(bids: DataFrame) -> DataFrame:
    return count_distinct_values(bids, "auctionId", "n_auctions")


def bids_per_item(bids: DataFrame) -> DataFrame:
    return bids.groupBy("item").agg(F.count(F.lit(1)).alias("n"))


def bid_stats(bids: DataFrame) -> DataFrame:
    """Smallest, largest and mean bid amount per item, compared as numbers."""
    a = bid_amount("bid")
    return bids.groupBy("item").agg(F.min(a).alias("min_bid"), F.max(a).alias("max_bid"),
                                    F.avg(a).alias("avg_bid"))


def item_report(bids: DataFrame) -> DataFrame:
    """Bid rows and bid statistics per item."""
    a = bid_amount("bid")
    return bids.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_bids"), F.min(a).alias("min_bid"),
        F.max(a).alias("max_bid"), F.avg(a).alias("avg_bid"),
    )


def over_price(bids: DataFrame, threshold: float = PRICE_THRESHOLD) -> DataFrame:
    """Bid rows whose closing price is above ``threshold``; the filter reaches the Parquet scan."""
    return bids.where(F.col("price") > threshold)


def bids_per_auction(bids: DataFrame) -> DataFrame:
    return bids.groupBy("auctionId").agg(F.count("bid").alias("n_bids"))


def max_price(bids: DataFrame) -> DataFrame:
    return bids.groupBy("auctionId").agg(F.max("price").alias("max_price"))


def auction_summary(bids: DataFrame) -> DataFrame:
    """One row per auction: item, bids, distinct bidders, top amount, opening bid, price.

    Three aggregation levels. The pass over every bid row groups by (auction,
    bidder, item) with fixed-width buffers only, so it is a hash aggregation;
    the smallest item per auction and the distinct bidders are then taken over
    those far fewer rows.
    """
    per_item = bids.groupBy("auctionId", "bidder", "item").agg(
        F.count(F.lit(1)).alias("n"), F.max(bid_amount("bid")).alias("max_bid"),
        F.max(bid_amount("openbid")).alias("open_bid"), F.max("price").alias("price"),
    )
    per_bidder = per_item.groupBy("auctionId", "bidder").agg(
        F.min("item").alias("item"), F.sum("n").alias("n"), F.max("max_bid").alias("max_bid"),
        F.max("open_bid").alias("open_bid"), F.max("price").alias("price"),
    )
    return per_bidder.groupBy("auctionId").agg(
        F.min("item").alias("item"), F.sum("n").alias("n_bids"),
        F.count("bidder").alias("n_bidders"), F.max("max_bid").alias("max_bid"),
        F.max("open_bid").alias("open_bid"), F.max("price").alias("price"),
    ).select("auctionId", "item", F.col("n_bids").cast("bigint"), "n_bidders", "max_bid",
             "open_bid", "price")


def bidder_activity(bids: DataFrame) -> DataFrame:
    """Per bidder: bid rows, distinct auctions entered and highest amount."""
    per_auction = bids.groupBy("bidder", "auctionId").agg(
        F.count(F.lit(1)).alias("n"), F.max(bid_amount("bid")).alias("max_bid")
    )
    return per_auction.groupBy("bidder").agg(
        F.sum("n").cast("bigint").alias("n_bids"), F.count("auctionId").alias("n_auctions"),
        F.max("max_bid").alias("max_bid"),
    )


def item_markup(bids: DataFrame) -> DataFrame:
    """Mean ratio of closing price to opening bid per item, each auction once.

    Bid rows are first reduced per (auction, item) with a hash aggregation;
    the smallest item per auction is then taken over those few rows.
    """
    per_pair = bids.groupBy("auctionId", "item").agg(
        F.max("price").alias("price"), F.max(bid_amount("openbid")).alias("open_bid"))
    per_auction = per_pair.groupBy("auctionId").agg(
        F.min("item").alias("item"), F.max("price").alias("price"), F.max("open_bid").alias("open_bid"),
    ).where(F.col("price").isNotNull() & (F.col("open_bid") > 0))
    return per_auction.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_auctions"),
        F.avg(F.col("price") / F.col("open_bid")).alias("avg_markup"),
    )


def amount_quantiles(bids: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of the bid amount per item.

    ``percentile_approx`` keeps a bounded quantile summary per group and task
    and merges them, with rank error at most n / ``accuracy``.
    """
    amounts = bids.select("item", bid_amount("bid").alias("amount")).where(F.col("amount").isNotNull())
    q = amounts.groupBy("item").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("item", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def opening_bid_guide(bids: DataFrame) -> DataFrame:
    """Auctions of each item in four bands by opening bid, with the median price in each.

    Bands end at the exact quartiles of the item's opening bids. Auctions without a readable opening bid or without a price are left out.
    """
    auctions = bids.groupBy("auctionId").agg(F.min("item").alias("item"), F.max(bid_amount("openbid")).alias("open_bid"), F.max("price").alias("price")).where(
        "open_bid is not null and price is not null")
    told = cut_lineage(auctions.select("item", "open_bid", "price"), "auction-prices")
    borders = exact_quantiles(told, ["item"], "open_bid", [1, 2, 3], BAND_STRETCH)
    # One row per item, of which there are as many as kinds of goods.
    band = 1 + sum((F.col("open_bid") > F.col(f"q{q}")).cast("int") for q in (1, 2, 3))
    banded = told.join(borders, "item").select("item", band.alias("band"), "open_bid", "price")
    medians = exact_quantiles(banded, ["item", "band"], "price", [2], BAND_STRETCH).withColumnRenamed("q2", "median_price")
    return banded.groupBy("item", "band").agg(
        F.count(F.lit(1)).alias("n_auctions"), F.min("open_bid").alias("low_open"), F.max("open_bid").alias("high_open")).join(medians, ["item", "band"])


# ---- queries over stored tables ------------------------------------------------------------

def _bids(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bids")


def auctions_total_bids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of bid rows."""
    return total_bids(_bids(spark, base_dir))


def auctions_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct auctions."""
    return distinct_auctions(_bids(spark, base_dir))


def auctions_bids_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bid rows per item."""
    return bids_per_item(_bids(spark, base_dir))


def auctions_bid_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric min, max and mean bid per item."""
    return bid_stats(_bids(spark, base_dir))


def auctions_over_100(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bid rows of auctions closing above 100."""
    return over_price(_bids(spark, base_dir))


def auctions_bids_per_auction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bids per auction, counting present bid fields."""
    return bids_per_auction(_bids(spark, base_dir))


def auctions_max_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest price per auction."""
    return max_price(_bids(spark, base_dir))


def auctions_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per auction."""
    return auction_summary(_bids(spark, base_dir))


def auctions_bidder_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-bidder activity."""
    return bidder_activity(_bids(spark, base_dir))


def auctions_item_markup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price-to-opening-bid ratio per item."""
    return item_markup(_bids(spark, base_dir))


def bids_approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of bid amounts per item."""
    return amount_quantiles(_bids(spark, base_dir))


def auctions_opening_bid_guide(spark: SparkSession, base_dir: str) -> DataFrame:
    """What auctions of an item fetch after low, middling and high opening bids."""
    return opening_bid_guide(_bids(spark, base_dir))


# ---- reference SQL (DuckDB), used by the tests -------------------------------------------

AMOUNT_SQL = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim({c}) AS DOUBLE) END"
_BID = AMOUNT_SQL.format(c="bid")
_OPEN = AMOUNT_SQL.format(c="openbid")

TOTAL_BIDS_SQL = "SELECT count(*) AS n FROM bids"
DISTINCT_AUCTIONS_SQL = "SELECT count(*) AS n_auctions FROM (SELECT DISTINCT auctionId FROM bids)"
BIDS_PER_ITEM_SQL = "SELECT item, count(*) AS n FROM bids GROUP BY item"
BID_STATS_SQL = f"SELECT item, min({_BID}) AS min_bid, max({_BID}) AS max_bid, avg({_BID}) AS avg_bid FROM bids GROUP BY item"
ITEM_REPORT_SQL = f"SELECT item, count(*) AS n_bids, min({_BID}) AS min_bid, max({_BID}) AS max_bid, avg({_BID}) AS avg_bid FROM bids GROUP BY item"
OVER_100_SQL = "SELECT * FROM bids WHERE price > 100"
BIDS_PER_AUCTION_SQL = "SELECT auctionId, count(bid) AS n_bids FROM bids GROUP BY auctionId"
MAX_PRICE_SQL = "SELECT auctionId, max(price) AS max_price FROM bids GROUP BY auctionId"
SUMMARY_SQL = f"""
SELECT auctionId, min(item) AS item, count(*) AS n_bids, count(DISTINCT bidder) AS n_bidders,
       max({_BID}) AS max_bid, max({_OPEN}) AS open_bid, max(price) AS price
FROM bids GROUP BY auctionId
"""
BIDDER_ACTIVITY_SQL = f"""
SELECT bidder, count(*) AS n_bids, count(DISTINCT auctionId) AS n_auctions, max({_BID}) AS max_bid
FROM bids GROUP BY bidder
"""
ITEM_MARKUP_SQL = f"""
WITH a AS (SELECT auctionId, min(item) AS item, max(price) AS price, max({_OPEN}) AS open_bid
           FROM bids GROUP BY auctionId)
SELECT item, count(*) AS n_auctions, avg(price / open_bid) AS avg_markup
FROM a WHERE price IS NOT NULL AND open_bid > 0 GROUP BY item
"""


# ---- the load-and-report job ---------------------------------------------------------------

SQL_BIDS_PER_AUCTION = "SELECT auctionId, count(bid) AS n_bids FROM {view} GROUP BY auctionId"
SQL_MAX_PRICE = "SELECT auctionId, max(price) AS max_price FROM {view} GROUP BY auctionId"


def auction_job(spark: SparkSession, bids_raw: DataFrame, view: str, out_dir: str) -> DataFrame:
    """Bind bid rows, keep them as a cached view, and write the auction reports.

    The nine fields are bound by position with the price as a number. While the
    view is cached, the job writes total bids, distinct auctions, bids per
    auction and highest price per auction (the last two in SQL over the view)
    and the per-item report under ``out_dir``, then releases the cache. It
    returns the per-item report read back from its output.
    """
    from fieldwork.schemas import BID_COLUMNS
    from fieldwork.sinks import cache_table, write_parquet
    from fieldwork.sources import bind_by_position

    bound = bind_by_position(bids_raw, BID_COLUMNS).withColumn("price", F.col("price").cast("double"))
    cached = cache_table(spark, bound, view)
    try:
        write_parquet(total_bids(cached), f"{out_dir}/total_bids")
        write_parquet(distinct_auctions(cached), f"{out_dir}/distinct_auctions")
        write_parquet(spark.sql(SQL_BIDS_PER_AUCTION.format(view=view)), f"{out_dir}/bids_per_auction")
        write_parquet(spark.sql(SQL_MAX_PRICE.format(view=view)), f"{out_dir}/max_price")
        write_parquet(item_report(cached), f"{out_dir}/items")
    finally:
        spark.catalog.uncacheTable(view)
    return spark.read.parquet(f"{out_dir}/items")


def auction_job_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the auction job on the stored bids with a fresh view name and folder."""
    import uuid

    from fieldwork.session import work_dir

    return auction_job(spark, _bids(spark, base_dir), f"bids_{uuid.uuid4().hex[:12]}",
                       work_dir(spark, "auction-job"))


# ---- settlement ----------------------------------------------------------------------------

def settlement(bids: DataFrame) -> DataFrame:
    """Winner, winning bid and runner-up bid of every auction, checked against its closing price.

    Of equal bids the earliest wins, then the smallest bidder name. The runner-up bid is the largest of any other bidder.
    Bids are reduced to one row per bidder before they are ranked.
    """
    best = F.min(F.struct((-F.col("amount")).alias("below"), F.coalesce("at", F.lit(float("inf"))).alias("at")))
    bidders = bids.select("auctionId", "bidder", bid_amount("bid").alias("amount"), bid_amount("bidtime").alias("at")).where(
        "amount is not null").groupBy("auctionId", "bidder").agg(best.alias("best"))
    top = top_n_per_group(bidders, ["auctionId"], [F.col("best"), F.col("bidder")], 2).groupBy("auctionId").agg(
        F.max(F.when(F.col("rank") == 1, F.col("bidder"))).alias("winner"),
        F.max(F.when(F.col("rank") == 1, -F.col("best.below"))).alias("winning_bid"),
        F.max(F.when(F.col("rank") == 2, -F.col("best.below"))).alias("runner_up_bid"))
    status = (F.when(F.col("winning_bid").isNull(), "no_bid").when(F.col("price").isNull(), "no_price")
              .when(F.abs(F.col("price") - F.col("winning_bid")) < 0.005, "settled").otherwise("mismatch"))
    return bids.groupBy("auctionId").agg(F.max("price").alias("price")).join(top, "auctionId", "left").select(
        "auctionId", "winner", "winning_bid", "runner_up_bid", "price", status.alias("status"))


def auction_settlement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winner, runner-up bid and price check of every auction."""
    return settlement(read_table(spark, base_dir, "bids"))


SETTLEMENT_SQL = f"""
WITH b AS (SELECT auctionId, bidder, {_BID} AS amount, {AMOUNT_SQL.format(c="bidtime")} AS made, price FROM bids),
w AS (SELECT auctionId, bidder, amount FROM b WHERE amount IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY auctionId ORDER BY amount DESC, made NULLS LAST, bidder) = 1),
r AS (SELECT b.auctionId, max(b.amount) AS second FROM b JOIN w ON b.auctionId = w.auctionId AND b.bidder <> w.bidder GROUP BY 1),
p AS (SELECT auctionId, max(price) AS price FROM b GROUP BY 1)
SELECT p.auctionId, w.bidder, w.amount, r.second, p.price, CASE WHEN w.amount IS NULL THEN 'no_bid' WHEN p.price IS NULL THEN 'no_price'
  WHEN abs(p.price - w.amount) < 0.005 THEN 'settled' ELSE 'mismatch' END
FROM p LEFT JOIN w USING (auctionId) LEFT JOIN r USING (auctionId)
"""

OPENING_BID_GUIDE_SQL = """
WITH a AS (SELECT min(item) AS item, max(CASE WHEN regexp_full_match(trim(openbid), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(openbid) AS DOUBLE) END) AS o,
  max(price) AS p FROM bids GROUP BY auctionId),
b AS (SELECT item, 1 + (o > quantile_disc(o, 0.25) OVER w)::INT + (o > quantile_disc(o, 0.5) OVER w)::INT + (o > quantile_disc(o, 0.75) OVER w)::INT AS band, o, p
      FROM a WHERE o IS NOT NULL AND p IS NOT NULL WINDOW w AS (PARTITION BY item))
SELECT item, band, count(*), min(o), max(o), quantile_disc(p, 0.5) FROM b GROUP BY item, band
"""
