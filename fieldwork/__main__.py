"""Run one analysis over stored tables and write its result.

    python -m fieldwork QUERY BASE_DIR OUT_DIR [--format parquet|csv|json]
    spark-submit --py-files fieldwork.zip fieldwork/__main__.py QUERY BASE_DIR OUT_DIR
    python -m fieldwork --list

QUERY is the name of an analysis function taking (spark, base_dir) in one of
the plan modules or the streaming queries, e.g. ``movies_top_rated``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable


def analyses() -> dict[str, Callable]:
    """Every public function of (spark, base_dir) in the plan modules and streaming queries."""
    from fieldwork.plans import (
        auctions, audience, census, crime, incident_trends, iterative, loads, models, movies, posts, profile, rating_history, rings, same_film, words,
    )
    from fieldwork.streaming import queries

    found: dict[str, Callable] = {}
    for module in (movies, auctions, crime, posts, census, words, iterative, models, audience,
                   incident_trends, loads, profile, rating_history, rings, same_film, queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldwork", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    table = analyses()
    if args.list:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.query and args.base_dir and args.out_dir):
        parser.error("QUERY, BASE_DIR and OUT_DIR are required")
    if args.query not in table:
        parser.error(f"unknown analysis {args.query!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fieldwork-{args.query}").getOrCreate()
    writer = table[args.query](spark, args.base_dir).write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
