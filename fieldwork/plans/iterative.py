"""Iterative analyses: bidder groups, incident location clusters, rating offsets.

Each runs rounds of distributed passes until a fixed point is reached; see the
operators for how each round is planned and how lineage is cut between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import bid_amount, is_valid_rating, rating_value
from fieldwork.operators.bias_model import fit_biases
from fieldwork.operators.clustering import stable_kmeans
from fieldwork.operators.components import bipartite_components, with_component_sizes
from fieldwork.sources import read_table

LOCATION_CLUSTERS = 8
BIAS_REGULARISATION = 10.0


def bidder_groups(bids: DataFrame) -> DataFrame:
    """Bidders linked through shared auctions: component (smallest bidder) and its size."""
    comps = bipartite_components(bids.select("bidder", "auctionId"), "bidder", "auctionId")
    return with_component_sizes(comps, "bidder")


def location_clusters(incidents: DataFrame, k: int = LOCATION_CLUSTERS) -> DataFrame:
    points = incidents.select(bid_amount("BLOCKXCOORD").alias("x"), bid_amount("BLOCKYCOORD").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    return stable_kmeans(points, k)


def rating_offsets(ratings: DataFrame, lam: float = BIAS_REGULARISATION) -> DataFrame:
    """Per-user and per-movie offsets around the mean valid rating (kind, id, bias)."""
    v = ratings.where(is_valid_rating("rating")).select(
        "userId", "movieId", rating_value("rating", "double").alias("r"))
    _, users, items = fit_biases(v, "userId", "movieId", "r", lam)
    return users.select(F.lit("user").alias("kind"), F.col("userId").alias("id"), F.col("b").alias("bias")).unionByName(
        items.select(F.lit("movie").alias("kind"), F.col("movieId").alias("id"), F.col("b").alias("bias"))
    )


def bidder_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of bidders connected by bidding in the same auctions."""
    return bidder_groups(read_table(spark, base_dir, "bids"))


def crime_location_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight stable k-means clusters of incident block coordinates."""
    from fieldwork.schemas import INCIDENT_COLUMNS
    from fieldwork.sources.delimited import drop_header_rows_narrow

    raw = read_table(spark, base_dir, "incidents")
    return location_clusters(drop_header_rows_narrow(raw, INCIDENT_COLUMNS, ["BLOCKXCOORD", "BLOCKYCOORD"]))


def ratings_bias_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regularised per-user and per-movie rating offsets."""
    return rating_offsets(read_table(spark, base_dir, "ratings"))
