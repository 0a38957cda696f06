from fieldwork.__main__ import analyses


def test_every_analysis_is_listed():
    names = analyses()
    assert "movies_top_rated" in names and "crime_stream_upsert" in names and "bidder_components" in names
