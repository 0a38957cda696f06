"""fieldwork: batch and streaming analytics over field-split raw records, on Spark.

The package reads raw delimited, CSV, JSON and JDBC inputs, cleans and binds
their fields, and runs the analyses of movie ratings, auction bids, crime
incidents, page posts, census figures and word frequencies as Spark
DataFrame / SQL / Structured Streaming jobs.
"""

__all__ = ["schemas", "session"]
