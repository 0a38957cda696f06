import pytest

from fieldwork.plans import auctions
from tests.oracle import check, duck

CASES = [
    (auctions.auctions_total_bids, auctions.TOTAL_BIDS_SQL),
    (auctions.auctions_distinct, auctions.DISTINCT_AUCTIONS_SQL),
    (auctions.auctions_bids_per_item, auctions.BIDS_PER_ITEM_SQL),
    (auctions.auctions_bid_stats, auctions.BID_STATS_SQL),
    (auctions.auctions_over_100, auctions.OVER_100_SQL),
    (auctions.auctions_bids_per_auction, auctions.BIDS_PER_AUCTION_SQL),
    (auctions.auctions_max_price, auctions.MAX_PRICE_SQL),
    (auctions.auctions_summary, auctions.SUMMARY_SQL),
    (auctions.auctions_bidder_activity, auctions.BIDDER_ACTIVITY_SQL),
    (auctions.auctions_item_markup, auctions.ITEM_MARKUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    check(query(spark, base), base, sql)


def test_numeric_not_text_order(spark):
    bids = spark.createDataFrame(
        [("a1", b, "1", "x", "1", "1", 1.0, "i", "3") for b in ["99", "100", "175.5", ""]],
        "auctionId string, bid string, bidtime string, bidder string, bidderrate string, "
        "openbid string, price double, item string, daystolive string",
    )
    r = auctions.bid_stats(bids).collect()[0]
    assert (r["min_bid"], r["max_bid"]) == (99.0, 175.5)
    assert abs(r["avg_bid"] - 124.8333333) < 1e-6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r["item"]: r for r in auctions.bids_approx_amount_quantiles(spark, base).collect()}
    con = duck(base)
    amounts = con.execute(
        f"SELECT item, list({auctions._BID} ORDER BY {auctions._BID}) FROM bids "
        f"WHERE {auctions._BID} IS NOT NULL GROUP BY item").fetchall()
    assert set(got) == {a[0] for a in amounts}
    for item, values in amounts:
        n = len(values)
        assert got[item]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            v = got[item][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1
