"""Physical plans: filters and column selections reach the scan, no Python in the hot path,
bounded top-k, partial aggregation before shuffles."""

from fieldwork.plans import auctions, crime, incident_trends, movies, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(auctions.auctions_over_100(spark, sf001))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,100.0)]" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(auctions.auctions_max_price(spark, sf001))
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert set(f.split(":")[0] for f in read.split(",")) == {"auctionId", "price"}


def test_no_python_evaluation(spark, sf001):
    for df in [movies.movies_top_rated(spark, sf001), crime.crime_latest_incidents(spark, sf001),
               words.word_count_job(spark, sf001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_bounded(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(movies.movies_top_rated(spark, sf001))


def test_aggregation_is_partial_before_shuffle(spark, sf001):
    plan = _plan(movies.movies_avg_rating(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan


def test_latest_incident_is_an_aggregate_not_a_window(spark, sf001):
    plan = _plan(crime.crime_latest_incidents(spark, sf001))
    assert "partial_min" in plan and "Window" not in plan


def test_full_passes_are_hash_aggregations(spark, sf001):
    latest = _plan(movies.ratings_latest_per_pair(spark, sf001))
    assert "SortAggregate" not in latest and "HashAggregate" in latest
    summary = _plan(auctions.auctions_summary(spark, sf001))
    scan_side = summary.split("FileScan")[0].splitlines()[-3:]
    assert any("HashAggregate" in line for line in scan_side)


def test_narrow_header_removal_in_posts(spark, sf001):
    from fieldwork.plans import posts

    plan = _plan(posts.posts_max_likes_by_category(spark, sf001))
    assert "ReadSchema: struct<category:string,likes:string>" in plan


def test_hot_words_join_map_side(spark, sf001):
    plan = _plan(words.words_with_counts(spark, sf001))
    assert "BroadcastHashJoin" in plan and "Union" in plan


def test_places_repeated_for_every_cell_around_are_not_sent_to_all_tasks(spark, sf001):
    assert "Broadcast" not in _plan(incident_trends.crime_near_repeats(spark, sf001))
