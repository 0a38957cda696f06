import pytest

from fieldwork.plans import auctions, audience, crime, incident_trends, movies, posts, profile, rating_history, words
from tests.oracle import check

CASES = [
    (movies.movies_by_release_year, movies.BY_RELEASE_YEAR_SQL),
    (crime.crime_corrected_cases, crime.CORRECTED_CASES_SQL),
    (posts.posts_engagement_by_hour, posts.ENGAGEMENT_BY_HOUR_SQL),
    (auctions.auction_settlement_job, auctions.SETTLEMENT_SQL),
    (audience.movies_liked_together, audience.LIKED_TOGETHER_SQL),
    (audience.ratings_cohort_retention, audience.COHORT_RETENTION_SQL),
    (incident_trends.crime_case_history, incident_trends.CASE_HISTORY_SQL),
    (incident_trends.crime_near_repeats, incident_trends.NEAR_REPEATS_SQL),
    (incident_trends.crime_daily_alerts, incident_trends.DAILY_ALERTS_SQL),
    (profile.inputs_profile_job, profile.PROFILE_SQL),
    (rating_history.ratings_mean_before, rating_history.MEAN_BEFORE_SQL),
    (incident_trends.crime_open_incidents, incident_trends.OPEN_INCIDENTS_SQL),
    (auctions.auctions_opening_bid_guide, auctions.OPENING_BID_GUIDE_SQL),
    (posts.posts_engagement_cube, posts.ENGAGEMENT_CUBE_SQL),
    (words.words_characteristic_terms, words.CHARACTERISTIC_TERMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    check(query(spark, base), base, sql)
