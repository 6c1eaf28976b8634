"""Queries against their reference SQL in DuckDB, over the small tables and the odd copy."""

import pytest

from songtrail import testing
from songtrail.functions import titles
from songtrail.operators import catalog, feeds
from songtrail.plans import runs
from songtrail.sources import raw_zone

CHECKS = {
    "parse_titles": (runs.parse_titles, titles.PARSE_TITLES_SQL),
    "title_gate": (runs.title_gate, titles.TITLE_GATE_SQL),
    "title_split": (runs.title_split, titles.TITLE_SPLIT_SQL),
    "title_match_keys": (runs.title_match_keys, titles.TITLE_MATCH_KEYS_SQL),
    "scan_feeds": (runs.scan_feeds, feeds.FEEDS_SQL),
    "select_feeds": (runs.select_feeds, feeds.SELECT_FEEDS_SQL),
    "top_posts": (runs.top_posts, feeds.TOP_POSTS_SQL),
    "ingest_posts": (runs.ingest_posts, feeds.INGEST_POSTS_SQL),
    "best_match": (runs.best_match, catalog.BEST_MATCH_SQL),
    "flatten_tracks": (runs.flatten_tracks, catalog.FLATTEN_TRACKS_SQL),
    "attach_features": (runs.attach_features, catalog.ATTACH_FEATURES_SQL),
    "enrich_tracks": (runs.enrich_tracks, runs.ENRICH_TRACKS_SQL),
    "load_landed_posts": (runs.load_landed_posts, raw_zone.LOAD_LANDED_POSTS_SQL),
    "load_landed_post_tracks": (runs.load_landed_post_tracks, raw_zone.LOAD_LANDED_POST_TRACKS_SQL),
    "check_required": (runs.check_required, raw_zone.CHECK_REQUIRED_SQL),
    "stage_records": (runs.stage_records, runs.STAGE_RECORDS_SQL),
    "load_post_master": (runs.load_post_master, runs.LOAD_POST_MASTER_SQL),
    "current_snapshot": (runs.current_snapshot, runs.CURRENT_SNAPSHOT_SQL),
    "score_changes": (runs.score_changes, runs.SCORE_CHANGES_SQL),
    "top_tracks_monthly": (runs.top_tracks_monthly, runs.TOP_TRACKS_MONTHLY_SQL),
    "community_overlap": (runs.community_overlap, runs.COMMUNITY_OVERLAP_SQL),
    "listing_repeats": (runs.listing_repeats, runs.LISTING_REPEATS_SQL),
    "playlist_changes": (runs.playlist_changes, runs.PLAYLIST_CHANGES_SQL),
    "feed_rank_stability": (runs.feed_rank_stability, runs.FEED_RANK_STABILITY_SQL),
    "new_release_report": (runs.new_release_report, runs.NEW_RELEASE_REPORT_SQL),
    "genre_trends": (runs.genre_trends, runs.GENRE_TRENDS_SQL),
    "music_library": (runs.music_library, runs.MUSIC_LIBRARY_SQL),
    "community_engagement": (runs.community_engagement, runs.COMMUNITY_ENGAGEMENT_SQL),
    "trending_tracks": (runs.trending_tracks, runs.TRENDING_TRACKS_SQL),
    "tastemakers": (runs.tastemakers, runs.TASTEMAKERS_SQL),
    "load_report": (runs.load_report, runs.LOAD_REPORT_SQL),
    "recover_missed_songs": (runs.recover_missed_songs, runs.RECOVER_MISSED_SONGS_SQL),
    "recommend_tracks": (runs.recommend_tracks, runs.RECOMMEND_TRACKS_SQL),
    "backfill_missing_tracks": (runs.backfill_missing_tracks, runs.BACKFILL_MISSING_TRACKS_SQL),
    "build_playlists": (runs.build_playlists, runs.BUILD_PLAYLISTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    fn, sql = CHECKS[name]
    df = fn(spark, root)
    cols, rows = testing.duckdb_rows(root, sql)
    assert list(df.columns) == cols
    assert testing.diff(df.collect(), rows) == ""
