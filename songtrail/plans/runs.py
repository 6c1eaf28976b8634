"""Runnable reports and jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``<root>/<name>.parquet``) and returns a DataFrame.  Jobs that land files
write below a fresh folder under the cluster's shared checkpoint folder and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songtrail import schemas
from songtrail.functions import titles
from songtrail.functions import tracks as trk
from songtrail.operators import catalog as cat
from songtrail.operators import feeds as fd
from songtrail.operators import history as hist
from songtrail.operators import discovery, forecast, graph, library, lookup, mentions, models, playlists, reports, sketches
from songtrail.plans import backfill, jobs, snapshot
from songtrail.plans.load import read_master
from songtrail.session import new_work_dir, shared_root
from songtrail.sources import raw_zone
from songtrail.sources.feeds import expand_feeds
from songtrail.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def _feeds(spark, root):
    return expand_feeds(_t(spark, root, "feed_config"))


def _posts(spark, root):
    return fd.ingest_posts(_t(spark, root, "listings"), _feeds(spark, root))


def _snapshot(spark, root):
    return snapshot.snapshot(
        _t(spark, root, "listings"),
        _t(spark, root, "feed_config"),
        _t(spark, root, "track_catalog"),
        _t(spark, root, "audio_features"),
    )


def history(spark: SparkSession, root: str) -> DataFrame:
    """The post history the daily chain gives over all listed days."""
    return _snapshot(spark, root).history


def _titles(spark, root):
    return _t(spark, root, "listings").select("title").distinct()


# --- feeds and snapshot --------------------------------------------------------------


def scan_feeds(spark, root):
    return _feeds(spark, root)


def select_feeds(spark, root):
    out = fd.select_feeds(_t(spark, root, "listings"), _feeds(spark, root))
    return out.select("id", "sub", "dt", "rank", "score", "post_count")


def top_posts(spark, root):
    return fd.top_posts(_t(spark, root, "listings"), _feeds(spark, root))


def ingest_posts(spark, root):
    """Land the post snapshot with its quarantine and read it back."""
    work = new_work_dir(spark, "ingest-posts")
    jobs.run_ingest(_t(spark, root, "listings"), _t(spark, root, "feed_config"), f"{work}/reddit", f"{work}/quarantine")
    return raw_zone.read_posts(spark, f"{work}/reddit")


def duplicate_stage_keys(spark, root):
    return hist.duplicate_stage_keys(_posts(spark, root)).select("post_id", "dt", "rows", "subs")


def flag_history(spark, root):
    return hist.flag_history(_posts(spark, root))


# --- titles --------------------------------------------------------------------------


def parse_titles(spark, root):
    return _titles(spark, root).select(
        "title", titles.parsed_artist("title").alias("artist"), titles.parsed_track("title").alias("track")
    )


def title_gate(spark, root):
    t = _titles(spark, root).where(F.col("title").isNotNull())
    return t.select("title", titles.title_gate("title").alias("is_candidate"))


def _candidates(spark, root):
    return _titles(spark, root).where(titles.title_gate("title"))


def title_split(spark, root):
    return _candidates(spark, root).select(
        "title", titles.raw_artist("title").alias("raw_artist"), titles.raw_track("title").alias("raw_track")
    )


def track_strip_suffix(spark, root):
    return _candidates(spark, root).select("title", titles.track_strip_suffix("title").alias("track"))


def artist_strip_feature(spark, root):
    return _candidates(spark, root).select(
        "title", titles.artist_strip_feature(titles.raw_artist("title")).alias("artist")
    )


def title_match_keys(spark, root):
    parsed = parse_titles(spark, root).where(F.col("artist").isNotNull() & F.col("track").isNotNull())
    return parsed.select(
        "title", titles.match_key("artist").alias("artist_key"), titles.match_key("track").alias("track_key")
    )


def title_shape_report(spark, root):
    snap = _snapshot(spark, root)
    return reports.title_shape_report(snap.posts, snap.post_tracks)


# --- catalogue -----------------------------------------------------------------------


def best_match(spark, root):
    return cat.best_match(_t(spark, root, "track_catalog"))


def match_tracks(spark, root):
    return cat.match_tracks(_posts(spark, root), _t(spark, root, "track_catalog"))


def distinct_track_ids(spark, root):
    return cat.matched_ids(_posts(spark, root), _t(spark, root, "track_catalog"))


def flatten_tracks(spark, root):
    return cat.flatten_tracks(_t(spark, root, "track_catalog"), _t(spark, root, "audio_features"))


def attach_features(spark, root):
    return cat.attach_features(_t(spark, root, "track_catalog"), _t(spark, root, "audio_features"))


def join_supporting(spark, root):
    return cat.join_supporting_table(_t(spark, root, "track_catalog"))


def enrich_tracks(spark, root):
    """Land the track rows of the post snapshot and read them back."""
    work = new_work_dir(spark, "enrich-tracks")
    jobs.run_enrich(_posts(spark, root), _t(spark, root, "track_catalog"), _t(spark, root, "audio_features"), f"{work}/spotify")
    return raw_zone.read_post_tracks(spark, f"{work}/spotify")


def round_track_numbers(spark, root):
    feats = _t(spark, root, "audio_features").dropDuplicates(["id"]).where(F.col("duration_ms").isNotNull())
    pop = cat.distinct_payloads(_t(spark, root, "track_catalog")).select("id", "popularity")
    return feats.join(pop, "id", "left").select(
        "id",
        trk.duration_seconds("duration_ms").alias("track_duration_seconds"),
        trk.round_half_away(F.col("popularity").cast("double")).alias("popularity_int"),
    )


# --- landed raw zone -----------------------------------------------------------------


def _landed(spark, root, kind):
    name = "landed_post_lines" if kind == "posts" else "landed_track_lines"
    return raw_zone.load_landed(_t(spark, root, name), kind)


def load_landed_posts(spark, root):
    return _landed(spark, root, "posts")[0]


def load_landed_post_tracks(spark, root):
    return _landed(spark, root, "tracks")[0]


def landed_bad_lines(spark, root):
    posts_bad = _landed(spark, root, "posts")[1].withColumn("zone", F.lit("reddit"))
    tracks_bad = _landed(spark, root, "tracks")[1].withColumn("zone", F.lit("spotify"))
    return posts_bad.unionByName(tracks_bad).select("zone", "file_path", "line_no", "dt", "sub")


def check_required(spark, root):
    return raw_zone.check_required(_t(spark, root, "landed_post_lines"), _t(spark, root, "landed_track_lines"))


def split_supporting(spark, root):
    return first_supporting(_t(spark, root, "landed_track_lines"))


def first_supporting(lines):
    """Supporting artists of each landed (day, community, post), from the first line that names any."""
    typed = raw_zone.parse_lines(lines, "tracks")
    rows = typed.where(~F.col("_bad") & F.col("dt").isNotNull() & F.col("supporting_artists").isNotNull())
    first = rows.groupBy("dt", "sub", "post_id").agg(
        F.min_by("supporting_artists", F.struct("file_path", "line_no")).alias("s")
    )
    return first.select("dt", "sub", "post_id", trk.split_supporting("s").alias("artists"))


def stage_records(spark, root, start=None, end=None):
    posts = load_landed_posts(spark, root)
    post_tracks = load_landed_post_tracks(spark, root)
    return hist.stage_records(posts, post_tracks, start, end)


def _landed_master(spark, root, label):
    work = new_work_dir(spark, label)
    report = jobs.rebuild_post_master(
        spark, _t(spark, root, "landed_post_lines"), _t(spark, root, "landed_track_lines"), f"{work}/post_master", f"{work}/work"
    )
    return work, report


def load_post_master(spark, root):
    work, _ = _landed_master(spark, root, "load-post-master")
    return read_master(spark, f"{work}/post_master")


def rebuild_post_master(spark, root):
    work, _ = _landed_master(spark, root, "rebuild-post-master")
    return read_master(spark, f"{work}/post_master").select(
        "post_id", "_meta_dt", "subreddit", "title", "score", "is_found", "track_id", "_meta_is_current", "_meta_is_original"
    )


def write_post_master(spark, root):
    work, _ = _landed_master(spark, root, "write-post-master")
    stored = read_master(spark, f"{work}/post_master")
    return stored.groupBy("_meta_dt").agg(
        F.count("*").alias("rows"), F.count_distinct("subreddit").alias("subs")
    )


BACKFILL_COLUMNS = [
    "post_id", "_meta_dt", "subreddit", "is_found", "track_id", "track_name", "track_popularity", "album_id", "artist_id",
    "artist_name", "supporting_artists", "danceability", "tempo", "track_duration_seconds", "_meta_is_current", "_meta_is_original",
]


def backfill_missing_tracks(spark, root):
    """Load the landed days, complete the track rows that never landed, and return the history rows this mended."""
    work, _ = _landed_master(spark, root, "backfill")
    done = backfill.backfill_tracks(
        spark,
        raw_zone.parse_lines(_t(spark, root, "landed_post_lines"), "posts"),
        raw_zone.parse_lines(_t(spark, root, "landed_track_lines"), "tracks"),
        _t(spark, root, "track_catalog"),
        _t(spark, root, "audio_features"),
        f"{work}/spotify",
        f"{work}/post_master",
        f"{work}/work",
    )
    mended = done.landed.select("post_id", F.col("dt").alias("_meta_dt"))
    return read_master(spark, f"{work}/post_master").join(mended, ["post_id", "_meta_dt"], "left_semi").select(*BACKFILL_COLUMNS)


def load_report(spark, root):
    """Load all landed days and report how each of them fared."""
    work, _ = _landed_master(spark, root, "load-report")
    return jobs.landed_day_report(
        _t(spark, root, "landed_post_lines"), _t(spark, root, "landed_track_lines"), read_master(spark, f"{work}/post_master")
    )


def affected_days(spark, root):
    posts_lines, track_lines = _t(spark, root, "landed_post_lines"), _t(spark, root, "landed_track_lines")
    posts, post_bad = raw_zone.load_landed(posts_lines, "posts")
    tracks, track_bad = raw_zone.load_landed(track_lines, "tracks")
    # a day whose lines are all bad has landed, too
    latest = posts.select("dt").unionByName(post_bad.select("dt")).agg(F.max("dt").alias("d")).first()["d"]
    before = hist.slice_dates(posts, None, None).where(F.col("dt") < F.lit(latest))
    stage_before = hist.stage_records(before, tracks)
    failed = hist.failed_days(stage_before).select("_meta_dt").unionByName(
        jobs.landed_bad_days(post_bad, track_bad).select(F.col("dt").alias("_meta_dt"))
    )
    master = hist.range_load(hist.good_stage(stage_before, failed))
    stage = hist.stage_records(posts, tracks, latest, latest)
    return hist.affected_days(master, stage)


# --- history reports -----------------------------------------------------------------


def daily_snapshot_run(spark, root):
    work = new_work_dir(spark, "daily-snapshot-run")
    run = jobs.run_daily(
        spark,
        _t(spark, root, "listings"),
        _t(spark, root, "feed_config"),
        _t(spark, root, "track_catalog"),
        _t(spark, root, "audio_features"),
        work,
    )
    return read_master(spark, run.master_path)


def current_snapshot(spark, root):
    return reports.current_snapshot(history(spark, root))


def daily_feed_quality(spark, root):
    return reports.daily_feed_quality(history(spark, root))


def post_lifetimes(spark, root):
    return reports.post_lifetimes(history(spark, root))


def score_changes(spark, root):
    return reports.score_changes(history(spark, root))


def top_tracks_monthly(spark, root):
    return reports.top_tracks_monthly(history(spark, root))


def top_artists(spark, root):
    return reports.top_artists(history(spark, root))


def community_audio_profile(spark, root):
    return reports.community_audio_profile(history(spark, root))


def new_tracks_daily(spark, root):
    return reports.new_tracks_daily(history(spark, root))


def cross_community_tracks(spark, root):
    return reports.cross_community_tracks(history(spark, root))


def catalogue_gaps(spark, root):
    return reports.catalogue_gaps(history(spark, root))


def track_popularity_history(spark, root):
    return reports.track_popularity_history(history(spark, root))


def artist_collaborations(spark, root):
    return reports.artist_collaborations(history(spark, root))


def community_overlap(spark, root):
    return reports.community_overlap(history(spark, root))


def feed_coverage(spark, root):
    return reports.feed_coverage(_t(spark, root, "listings"), _feeds(spark, root))


def listing_repeats(spark, root):
    return reports.listing_repeats(_t(spark, root, "listings"))


def raw_tsv_round_trip(spark, root):
    """Land the post snapshot as TSV and read it back with the declared schema."""
    work = new_work_dir(spark, "raw-tsv")
    raw_zone.write_raw_tsv(_posts(spark, root), f"{work}/reddit", "posts")
    return raw_zone.read_posts(spark, f"{work}/reddit")


def expire_raw(spark, root, as_of="2025-01-01", days=730):
    return raw_zone.expired_folders(
        _t(spark, root, "landed_post_lines").unionByName(_t(spark, root, "landed_track_lines")), as_of, days
    )


def build_playlists(spark, root):
    listings, feeds = _t(spark, root, "listings"), _feeds(spark, root)
    snap = _snapshot(spark, root)
    kept = fd.snapshot_rows(listings, feeds).where(fd.valid_title())
    return playlists.build_playlists(kept, snap.post_tracks, feeds)


def playlist_changes(spark, root):
    return playlists.playlist_changes(build_playlists(spark, root))


def feed_rank_stability(spark, root):
    return reports.feed_rank_stability(_t(spark, root, "listings"))


def new_release_report(spark, root):
    return reports.new_release_report(history(spark, root), _t(spark, root, "album_details"))


def genre_trends(spark, root):
    return library.genre_trends(history(spark, root), _t(spark, root, "artist_details"))


def music_library(spark, root):
    """Store the library of shared tracks as a Parquet table and read it back."""
    tracks = library.music_library(history(spark, root), _t(spark, root, "album_details"), _t(spark, root, "artist_details"))
    path = f"{new_work_dir(spark, 'music-library')}/library"
    tracks.write.parquet(path)
    return spark.read.schema(tracks.schema).parquet(path)


def community_engagement(spark, root):
    return reports.community_engagement(_posts(spark, root), _t(spark, root, "post_details"))


def trending_tracks(spark, root):
    return reports.trending_tracks(history(spark, root))


def tastemakers(spark, root):
    return discovery.tastemakers(history(spark, root), _t(spark, root, "post_details"))


def recover_missed_songs(spark, root):
    return mentions.recover_missed_songs(_snapshot(spark, root).enriched, _t(spark, root, "track_catalog"))


def recommend_tracks(spark, root):
    return discovery.recommend_tracks(history(spark, root))


def similar_tracks(spark, root):
    shared = reports.found(history(spark, root)).select("track_id").distinct()
    return discovery.similar_tracks(shared, _t(spark, root, "track_catalog"), _t(spark, root, "audio_features"))


def forecast_scores(spark, root):
    return forecast.forecast_scores(history(spark, root), f"{new_work_dir(spark, 'forecast')}/model")


def batched_lookup(spark, root):
    """Matched ids dealt into requests of at most 50, each resolved against the catalogue."""
    catalog, features = _t(spark, root, "track_catalog"), _t(spark, root, "audio_features")
    ids = cat.matched_ids(_posts(spark, root), catalog)
    requests = lookup.request_plan(ids).groupBy("request").agg(F.collect_list("track_id").alias("ids"))
    asked = requests.select(F.explode("ids").alias("track_id"))
    return cat.fetch_details(catalog, features, asked).select(
        "track_id", "track_name", "track_popularity", "artist_name", "supporting_artists", "duration_ms"
    )


def lookup_requests(spark, root):
    """Request sizes of the batched lookup: one row per request."""
    ids = cat.matched_ids(_posts(spark, root), _t(spark, root, "track_catalog"))
    return lookup.request_plan(ids).groupBy("request").agg(F.count("*").alias("ids"))


def approx_distinct_artists(spark, root):
    return sketches.approx_distinct_artists(history(spark, root))


def approx_score_quantiles(spark, root):
    return sketches.approx_score_quantiles(_posts(spark, root))


def approx_top_tracks(spark, root):
    return sketches.approx_top_tracks(history(spark, root))


def track_mood_clusters(spark, root):
    return models.track_mood_clusters(history(spark, root))


def song_post_classifier(spark, root):
    return models.song_post_classifier(_posts(spark, root), _t(spark, root, "track_catalog"))


def search_relevance_match(spark, root):
    return models.search_relevance_match(_posts(spark, root), _t(spark, root, "track_catalog"))


def artist_clusters(spark, root):
    shared_root(spark)
    return graph.artist_clusters(_t(spark, root, "track_catalog"))


__all__ = [n for n in dir() if not n.startswith("_")]


# --- reference SQL (DuckDB) of the queries above, over views named like the tables ---

HISTORY_CTE = "WITH history AS (" + snapshot.SNAPSHOT_HISTORY_SQL + ") "
POSTS_CTE = "WITH posts AS (" + fd.INGEST_POSTS_SQL + ") "

LANDED_STAGE_CTE = (
    "WITH lp AS (" + raw_zone.LANDED_POSTS_TYPED_SQL + "), lt AS (" + raw_zone.LANDED_TRACKS_TYPED_SQL + "),"
    " posts AS (SELECT * EXCLUDE (file_path, line_no, bad) FROM lp WHERE NOT bad),"
    " tracks AS (SELECT * EXCLUDE (file_path, line_no, bad, dt, sub, post_id), dt AS t_dt, sub AS t_sub,"
    "            post_id AS t_post_id FROM lt WHERE NOT bad),"
    " enriched AS (SELECT p.*, t.* EXCLUDE (t_dt, t_sub, t_post_id) FROM posts p LEFT JOIN tracks t"
    "              ON p.dt = t.t_dt AND p.sub = t.t_sub AND p.post_id = t.t_post_id),"
    " stage AS (" + hist.STAGE_FROM_ENRICHED_SQL + "),"
    " bad_days AS (SELECT dt AS _meta_dt FROM lp WHERE bad AND dt IS NOT NULL"
    "              UNION SELECT dt FROM lt WHERE bad AND dt IS NOT NULL) "
)

STAGE_RECORDS_SQL = LANDED_STAGE_CTE + "SELECT * FROM stage"
LOAD_POST_MASTER_SQL = LANDED_STAGE_CTE + hist.RANGE_LOAD_SQL
REBUILD_POST_MASTER_SQL = (
    "SELECT post_id, _meta_dt, subreddit, title, score, is_found, track_id, _meta_is_current, _meta_is_original FROM ("
    + LOAD_POST_MASTER_SQL
    + ")"
)
WRITE_POST_MASTER_SQL = (
    "SELECT _meta_dt, count(*) AS rows, count(DISTINCT subreddit) AS subs FROM (" + LOAD_POST_MASTER_SQL + ") GROUP BY _meta_dt"
)

SPLIT_SUPPORTING_SQL = (
    "SELECT dt, sub, post_id, string_split(arg_min(supporting_artists, (file_path, line_no)), ', ') AS artists FROM ("
    + raw_zone.LANDED_TRACKS_TYPED_SQL
    + ") WHERE NOT bad AND supporting_artists IS NOT NULL GROUP BY dt, sub, post_id"
)

ROUND_TRACK_NUMBERS_SQL = (
    "SELECT f.id, CAST(round(f.duration_ms / 1000.0) AS BIGINT) AS track_duration_seconds,"
    " CAST(round(CAST(c.popularity AS DOUBLE)) AS BIGINT) AS popularity_int"
    " FROM (SELECT DISTINCT ON (id) * FROM audio_features) f LEFT JOIN " + cat.CATALOG_SQL + " c ON f.id = c.id"
    " WHERE f.duration_ms IS NOT NULL"
)

ENRICH_TRACKS_SQL = (
    POSTS_CTE + ", enriched AS (" + cat.ENRICHED_POSTS_SQL + ") SELECT dt, sub, post_id, track_id, track_name,"
    " track_popularity, album_name, album_id, artist_name, artist_id, supporting_artists, danceability, energy,"
    " valence, tempo, loudness, speechiness, instrumentalness, acousticness, liveness, duration_ms FROM enriched"
)

MATCH_TRACKS_SQL = POSTS_CTE + cat.POST_MATCHES_SQL
DISTINCT_TRACK_IDS_SQL = (
    POSTS_CTE + "SELECT track_id, count(*) AS posts FROM (" + cat.POST_MATCHES_SQL + ") WHERE track_id IS NOT NULL GROUP BY track_id"
)
BATCHED_LOOKUP_SQL = (
    POSTS_CTE + "SELECT t.track_id, t.track_name, t.track_popularity, t.artist_name, t.supporting_artists, t.duration_ms"
    " FROM (" + cat.FLATTEN_TRACKS_SQL + ") t WHERE t.track_id IN (SELECT track_id FROM (" + cat.POST_MATCHES_SQL + "))"
)

DUPLICATE_STAGE_KEYS_SQL = (
    POSTS_CTE + "SELECT post_id, dt, count(*) AS rows, list_sort(list_distinct(list(sub))) AS subs FROM posts"
    " GROUP BY post_id, dt HAVING count(*) > 1"
)
FLAG_HISTORY_SQL = (
    POSTS_CTE + "SELECT post_id, dt, dt = max(dt) OVER (PARTITION BY post_id) AS is_current,"
    " dt = min(dt) OVER (PARTITION BY post_id) AS is_original FROM (SELECT DISTINCT post_id, dt FROM posts)"
)

DAILY_SNAPSHOT_RUN_SQL = snapshot.SNAPSHOT_HISTORY_SQL

CURRENT_SNAPSHOT_SQL = HISTORY_CTE + """
SELECT post_id, _meta_dt, subreddit, title, score, is_found, track_id, track_name, artist_name, days FROM (
  SELECT *, count(*) OVER (PARTITION BY post_id) AS days FROM history) WHERE _meta_is_current"""

DAILY_FEED_QUALITY_SQL = HISTORY_CTE + """
SELECT _meta_dt, subreddit, count(*) AS posts, count(*) FILTER (WHERE is_parsed) AS parsed,
       count(*) FILTER (WHERE is_found) AS found,
       count(*) FILTER (WHERE is_parsed) / count(*) AS parse_rate, count(*) FILTER (WHERE is_found) / count(*) AS found_rate
FROM history GROUP BY _meta_dt, subreddit"""

POST_LIFETIMES_SQL = HISTORY_CTE + """
SELECT post_id, min(_meta_dt) AS first_dt, max(_meta_dt) AS last_dt, count(*) AS days,
       CAST(date_diff('day', min(_meta_dt), max(_meta_dt)) + 1 AS INTEGER) AS span_days,
       arg_min(score, _meta_dt) AS first_score, arg_max(score, _meta_dt) AS last_score, max(score) AS max_score
FROM history GROUP BY post_id"""

SCORE_CHANGES_SQL = HISTORY_CTE + """
SELECT post_id, _meta_dt, score, lag(_meta_dt) OVER w AS prev_dt, score - lag(score) OVER w AS delta,
       CAST(date_diff('day', lag(_meta_dt) OVER w, _meta_dt) AS INTEGER) AS gap_days
FROM history WINDOW w AS (PARTITION BY post_id ORDER BY _meta_dt)"""

TOP_TRACKS_MONTHLY_SQL = HISTORY_CTE + """
SELECT subreddit, month, CAST(position AS INTEGER) AS position, track_id, track_name, artist_name, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit, month ORDER BY posts DESC, track_id) AS position FROM (
    SELECT subreddit, CAST(date_trunc('month', _meta_dt) AS DATE) AS month, track_id, count(DISTINCT post_id) AS posts,
           min(track_name) AS track_name, min(artist_name) AS artist_name
    FROM history WHERE is_found GROUP BY ALL)) WHERE position <= 10"""

TOP_ARTISTS_SQL = HISTORY_CTE + """
SELECT s.artist_id, n.artist_name, s.posts, s.communities, s.tracks FROM (
  SELECT artist_id, count(DISTINCT post_id) AS posts, count(DISTINCT subreddit) AS communities,
         count(DISTINCT track_id) AS tracks
  FROM history WHERE is_found AND artist_id IS NOT NULL GROUP BY artist_id
  ORDER BY posts DESC, artist_id LIMIT 100) s
LEFT JOIN (SELECT artist_id, first(artist_name ORDER BY n DESC, artist_name) AS artist_name FROM (
  SELECT artist_id, artist_name, count(*) AS n FROM history WHERE is_found AND artist_id IS NOT NULL GROUP BY ALL)
  GROUP BY artist_id) n ON s.artist_id = n.artist_id"""

COMMUNITY_AUDIO_PROFILE_SQL = HISTORY_CTE + """
SELECT subreddit, count(*) AS tracks, avg(danceability) AS avg_danceability, avg(energy) AS avg_energy,
       avg(valence) AS avg_valence, avg(tempo) AS avg_tempo FROM (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subreddit, post_id ORDER BY _meta_dt DESC) AS rn
                 FROM history WHERE is_found) WHERE rn = 1)
GROUP BY subreddit"""

NEW_TRACKS_DAILY_SQL = HISTORY_CTE + """
SELECT h.track_id, h._meta_dt AS first_dt, min(h.subreddit) AS first_sub, count(DISTINCT h.post_id) AS posts
FROM history h JOIN (SELECT track_id, min(_meta_dt) AS d FROM history WHERE is_found GROUP BY track_id) f
  ON h.track_id = f.track_id AND h._meta_dt = f.d
WHERE h.is_found GROUP BY h.track_id, h._meta_dt"""

CROSS_COMMUNITY_TRACKS_SQL = HISTORY_CTE + """
SELECT track_id, count(DISTINCT subreddit) AS communities, list_sort(list_distinct(list(subreddit))) AS subs,
       count(DISTINCT post_id) AS posts
FROM history WHERE is_found GROUP BY track_id HAVING count(DISTINCT subreddit) >= 2"""

CATALOGUE_GAPS_SQL = (
    HISTORY_CTE + "SELECT " + titles.MATCH_KEY_SQL.format(column="parsed_artist") + " AS artist_key, "
    + titles.MATCH_KEY_SQL.format(column="parsed_track") + " AS track_key,"
    " count(DISTINCT post_id) AS posts, count(DISTINCT subreddit) AS communities FROM history"
    " WHERE parsed_artist IS NOT NULL AND parsed_track IS NOT NULL AND NOT is_found GROUP BY ALL"
)

TRACK_POPULARITY_HISTORY_SQL = HISTORY_CTE + """
SELECT track_id, _meta_dt, max(track_popularity) AS popularity, count(DISTINCT post_id) AS posts
FROM history WHERE is_found GROUP BY track_id, _meta_dt"""

ARTIST_COLLABORATIONS_SQL = HISTORY_CTE + """
SELECT artist_name, guest, count(DISTINCT track_id) AS tracks FROM (
  SELECT track_id, artist_name, unnest(supporting_artists) AS guest FROM (
    SELECT DISTINCT ON (track_id) track_id, artist_name, supporting_artists FROM history WHERE is_found))
GROUP BY artist_name, guest"""

COMMUNITY_OVERLAP_SQL = HISTORY_CTE + """
, sets AS (SELECT DISTINCT subreddit, track_id FROM history WHERE is_found),
  sizes AS (SELECT subreddit, count(*) AS n FROM sets GROUP BY subreddit)
SELECT a.subreddit AS sub_a, b.subreddit AS sub_b, count(*) AS shared,
       count(*) / (min(na.n) + min(nb.n) - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.track_id = b.track_id AND a.subreddit < b.subreddit
JOIN sizes na ON na.subreddit = a.subreddit JOIN sizes nb ON nb.subreddit = b.subreddit
GROUP BY a.subreddit, b.subreddit"""

FEED_COVERAGE_SQL = (
    "WITH feeds AS (SELECT DISTINCT sub FROM (" + fd.FEEDS_SQL + ")),"
    " span AS (SELECT date_diff('day', min(dt), max(dt)) + 1 AS total FROM listings),"
    " per AS (SELECT sub, count(DISTINCT dt) AS days_listed, max(dt) AS last_dt FROM listings GROUP BY sub)"
    " SELECT f.sub, coalesce(p.days_listed, 0) AS days_listed,"
    " CAST((SELECT total FROM span) - coalesce(p.days_listed, 0) AS BIGINT) AS days_missing, p.last_dt"
    " FROM feeds f LEFT JOIN per p ON f.sub = p.sub"
)

LISTING_REPEATS_SQL = """
SELECT sub, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeats
FROM (SELECT sub, count(*) AS n FROM listings GROUP BY sub, id, title, score, upvote_ratio, dt, rank, fetched_at)
GROUP BY sub"""

TITLE_SHAPE_REPORT_SQL = (
    POSTS_CTE + ", enriched AS (" + cat.ENRICHED_POSTS_SQL + "), gated AS ("
    + titles.TITLE_RULES_SQL.format(source="(SELECT DISTINCT title FROM posts)")
    + ") SELECT e.sub, count(*) AS posts, count(*) FILTER (WHERE g.gate) AS candidates,"
    " count(*) FILTER (WHERE e.artist IS NOT NULL OR e.track IS NOT NULL) AS parsed,"
    " count(*) FILTER (WHERE e.artist IS NOT NULL AND e.track IS NOT NULL) AS matchable,"
    " count(*) FILTER (WHERE e.track_id IS NOT NULL) AS found,"
    " count(*) FILTER (WHERE e.track_id IS NOT NULL) / count(*) AS found_share"
    " FROM enriched e JOIN gated g ON e.title = g.title GROUP BY e.sub"
)

BUILD_PLAYLISTS_SQL = (
    "WITH kept AS (" + fd.KEPT_LISTINGS_SQL + "), posts AS (" + fd.INGEST_POSTS_SQL + "),"
    " m AS (" + cat.POST_MATCHES_SQL + "),"
    " best AS (SELECT m.dt, m.sub, m.track_id, min(k.rank) AS rank FROM m JOIN kept k"
    "          ON m.dt = k.dt AND m.sub = k.sub AND m.post_id = k.id WHERE m.track_id IS NOT NULL GROUP BY ALL),"
    " feeds AS (SELECT DISTINCT ON (sub) sub, playlist, uri FROM (" + fd.FEEDS_SQL + "))"
    " SELECT b.dt, b.sub, f.playlist, f.uri, list('spotify:track:' || b.track_id ORDER BY b.rank, b.track_id) AS uris"
    " FROM best b JOIN feeds f ON b.sub = f.sub GROUP BY b.dt, b.sub, f.playlist, f.uri"
)

RAW_TSV_ROUND_TRIP_SQL = fd.INGEST_POSTS_SQL
STREAM_INGEST_LISTINGS_SQL = fd.INGEST_POSTS_SQL

STREAM_CURRENT_POSTS_SQL = POSTS_CTE + """
SELECT post_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS days,
       first(sub ORDER BY dt DESC, sub) AS sub, first(title ORDER BY dt DESC, sub) AS title,
       first(score ORDER BY dt DESC, sub) AS score
FROM posts GROUP BY post_id"""

STREAM_LATE_LISTINGS_SQL = """
SELECT dt, sub, count(*) AS rows, CAST(max(date_diff('day', dt, CAST(fetched_at AS DATE))) AS INTEGER) AS max_delay_days
FROM listings WHERE CAST(fetched_at AS DATE) > dt GROUP BY dt, sub"""

STREAM_ENRICH_SQL = (
    "SELECT dt, sub, post_id, track_id, track_name, track_popularity, artist_name, duration_ms FROM ("
    + ENRICH_TRACKS_SQL
    + ")"
)

STREAM_LOAD_SQL = (
    "SELECT post_id, _meta_dt, subreddit, score, is_found, track_id, _meta_is_current, _meta_is_original FROM ("
    + LOAD_POST_MASTER_SQL
    + ")"
)

STREAM_FEED_QUALITY_SQL = (
    "SELECT _meta_dt, subreddit, count(*) AS posts, count(*) FILTER (WHERE is_parsed) AS parsed,"
    " count(*) FILTER (WHERE is_found) AS found FROM (" + LOAD_POST_MASTER_SQL + ") GROUP BY _meta_dt, subreddit"
)

ARTIST_CLUSTERS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT a, b FROM (
    SELECT list_min(ids) AS a, unnest(ids) AS b FROM (
      SELECT list_distinct(list_filter(list_transform(artists, lambda x: x.id), lambda x: x IS NOT NULL)) AS ids
      FROM (SELECT DISTINCT ON (id) * FROM track_catalog)) WHERE len(ids) > 0)),
  und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
  reach(node, label) USING KEY (node) AS (
    SELECT a, min(b) FROM und GROUP BY a
    UNION
    SELECT u.a, min(r.label) FROM und u JOIN recurring.reach r ON u.b = r.node
    GROUP BY u.a HAVING min(r.label) < (SELECT label FROM recurring.reach x WHERE x.node = u.a)
  )
SELECT node AS artist_id, label AS cluster, count(*) OVER (PARTITION BY label) AS size FROM reach"""

# The landed history with the missing track rows completed from the catalogue.
BACKFILL_MISSING_TRACKS_SQL = (
    "WITH lp AS (" + raw_zone.LANDED_POSTS_TYPED_SQL + "), lt AS (" + raw_zone.LANDED_TRACKS_TYPED_SQL + "),"
    " landed AS (SELECT * EXCLUDE (file_path, line_no, bad) FROM lp WHERE NOT bad),"
    " posts AS (SELECT DISTINCT ON (dt, sub, post_id) * FROM landed ANTI JOIN lt USING (dt, sub, post_id)),"
    " completed AS (" + cat.ENRICHED_POSTS_SQL + "),"
    " tracks AS (SELECT * EXCLUDE (file_path, line_no, bad) FROM lt WHERE NOT bad UNION ALL BY NAME"
    "            SELECT * EXCLUDE (title, subreddit, score, upvote_ratio, artist, track) FROM completed),"
    " enriched AS (SELECT * FROM landed LEFT JOIN tracks USING (dt, sub, post_id)),"
    " stage AS (" + hist.STAGE_FROM_ENRICHED_SQL + "),"
    " bad_days AS (SELECT dt AS _meta_dt FROM lp WHERE bad AND dt IS NOT NULL"
    "              UNION SELECT dt FROM lt WHERE bad AND dt IS NOT NULL)"
    " SELECT " + ", ".join(BACKFILL_COLUMNS) + " FROM (" + hist.RANGE_LOAD_SQL + ")"
    " SEMI JOIN (SELECT post_id, dt AS _meta_dt FROM posts) USING (post_id, _meta_dt)"
)

PLAYLIST_CHANGES_SQL = (
    "SELECT dt, sub, playlist, uri, list_filter(uris, lambda u: NOT list_contains(before, u)) AS added,"
    " list_filter(before, lambda u: NOT list_contains(uris, u)) AS removed FROM (SELECT *,"
    " coalesce(lag(uris) OVER (PARTITION BY sub ORDER BY dt), []) AS before FROM (" + BUILD_PLAYLISTS_SQL + "))"
)

FEED_RANK_STABILITY_SQL = """
WITH kept AS (SELECT DISTINCT ON (dt, sub, id) sub, dt, id, rank FROM listings
              ORDER BY dt, sub, id, fetched_at DESC, score DESC, rank),
     days AS (SELECT DISTINCT sub, dt FROM listings)
SELECT k.sub, count(d.dt) AS followed, count(n.id) AS still_listed, count(*) FILTER (WHERE n.rank = k.rank) AS same_rank,
       CASE WHEN count(d.dt) > 0 THEN count(*) FILTER (WHERE n.rank = k.rank) / count(d.dt) END AS same_rank_share
FROM kept k LEFT JOIN days d ON d.sub = k.sub AND d.dt = k.dt + 1
LEFT JOIN kept n ON n.sub = k.sub AND n.id = k.id AND n.dt = k.dt + 1
GROUP BY k.sub"""

NEW_RELEASE_REPORT_SQL = HISTORY_CTE + """
, released AS (SELECT id, min(TRY_CAST(release_date AS DATE)) AS release_date FROM album_details
               WHERE release_date_precision = 'day' GROUP BY id)
SELECT track_id, min(track_name) AS track_name, min(artist_name) AS artist_name, release_date, min(_meta_dt) AS first_dt,
       CAST(min(_meta_dt) - release_date AS INTEGER) AS days_to_share, count(DISTINCT post_id) AS posts,
       count(DISTINCT subreddit) AS communities
FROM history JOIN released ON album_id = id
WHERE is_found AND release_date >= (SELECT min(_meta_dt) FROM history) AND _meta_dt >= release_date
GROUP BY track_id, release_date"""

RECOMMEND_TRACKS_SQL = HISTORY_CTE + """
, sets AS (SELECT DISTINCT subreddit, track_id FROM history WHERE is_found),
  sizes AS (SELECT subreddit, count(*) AS n FROM sets GROUP BY subreddit),
  pairs AS (SELECT a.subreddit AS s, b.subreddit AS o, count(*) / (min(na.n) + min(nb.n) - count(*)) AS jaccard
            FROM sets a JOIN sets b ON a.track_id = b.track_id AND a.subreddit <> b.subreddit
            JOIN sizes na ON na.subreddit = a.subreddit JOIN sizes nb ON nb.subreddit = b.subreddit GROUP BY ALL),
  scores AS (SELECT s AS subreddit, track_id, round(sum(jaccard), 9) AS score FROM pairs JOIN sets ON o = subreddit
             GROUP BY s, track_id),
  names AS (SELECT track_id, min(track_name) AS track_name, min(artist_name) AS artist_name FROM history GROUP BY track_id)
SELECT subreddit, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, track_id) AS INTEGER) AS position,
       track_id, track_name, artist_name, score
FROM scores ANTI JOIN sets USING (subreddit, track_id) JOIN names USING (track_id) WHERE score > 0
QUALIFY position <= 10"""

STREAM_REJECTED_TITLES_SQL = (
    "SELECT dt, sub, id AS post_id, title, score, upvote_ratio FROM (" + fd.KEPT_LISTINGS_SQL + ") WHERE title IS NULL OR title = ''"
)

# An artist's distinct genres in order; the list of the first artist of each track.
ARTIST_GENRES_SQL = """(SELECT DISTINCT ON (id) id AS artist_id,
  list_sort(list_distinct(list_filter(genres, lambda g: g IS NOT NULL))) AS genres FROM artist_details)"""

GENRE_TRENDS_SQL = (
    HISTORY_CTE + """
, posts AS (SELECT DISTINCT subreddit, CAST(date_trunc('month', _meta_dt) AS DATE) AS month, post_id, artist_id
            FROM history WHERE is_found),
  totals AS (SELECT subreddit, month, count(DISTINCT post_id) AS total FROM posts GROUP BY ALL),
  named AS (SELECT subreddit, month, post_id, unnest(genres) AS genre FROM posts JOIN """ + ARTIST_GENRES_SQL + """ USING (artist_id))
SELECT subreddit, month, genre, count(DISTINCT post_id) AS posts, count(DISTINCT post_id) / any_value(total) AS share
FROM named JOIN totals USING (subreddit, month) GROUP BY subreddit, month, genre"""
)

MUSIC_LIBRARY_SQL = (
    HISTORY_CTE + """
SELECT track_id, 'spotify:track:' || track_id AS link, any_value(track_name) AS track_name, any_value(artist_name) AS artist_name,
       any_value(supporting_artists) AS supporting_artists, any_value(album_name) AS album_name,
       any_value(release_date) AS release_date, coalesce(any_value(genres), []) AS genres,
       any_value(danceability) AS danceability, any_value(energy) AS energy, any_value(valence) AS valence,
       any_value(tempo) AS tempo, any_value(track_duration_seconds) AS track_duration_seconds,
       min(_meta_dt) AS first_dt, max(_meta_dt) AS last_dt, count(DISTINCT post_id) AS posts,
       list_sort(list_distinct(list(subreddit))) AS communities
FROM history LEFT JOIN (SELECT DISTINCT ON (id) id AS album_id, release_date FROM album_details) USING (album_id)
LEFT JOIN """ + ARTIST_GENRES_SQL + """ USING (artist_id)
WHERE is_found GROUP BY track_id"""
)

COMMUNITY_ENGAGEMENT_SQL = POSTS_CTE + """
, rows AS (SELECT p.sub, CAST(date_trunc('month', p.dt) AS DATE) AS month, p.post_id, p.dt, d.author, d.num_comments
           FROM posts p LEFT JOIN (SELECT DISTINCT * FROM post_details) d ON d.id = p.post_id AND d.dt = p.dt AND d.sub = p.sub),
  latest AS (SELECT sub, month, post_id, arg_max(num_comments, dt) FILTER (WHERE num_comments IS NOT NULL) AS n FROM rows GROUP BY ALL),
  writers AS (SELECT sub, month, count(DISTINCT author) AS authors FROM rows GROUP BY ALL)
SELECT sub, month, count(*) AS posts, CAST(coalesce(sum(n), 0) AS BIGINT) AS comments, sum(n) / count(n) AS comments_per_post,
       any_value(authors) AS authors
FROM latest JOIN writers USING (sub, month) GROUP BY sub, month"""

TRENDING_TRACKS_SQL = HISTORY_CTE + """
, shares AS (SELECT track_id, post_id, min(_meta_dt) AS day FROM history WHERE is_found GROUP BY ALL),
  days AS (SELECT CAST(unnest(generate_series(min(_meta_dt) + 13, max(_meta_dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM history),
  weeks AS (SELECT dt, track_id, count(*) FILTER (WHERE day > dt - 7) AS recent, count(*) FILTER (WHERE day <= dt - 7) AS before
            FROM days JOIN shares ON day BETWEEN dt - 13 AND dt GROUP BY ALL),
  names AS (SELECT track_id, any_value(track_name) AS track_name, any_value(artist_name) AS artist_name FROM history GROUP BY ALL)
SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY recent - before DESC, recent DESC, track_id) AS INTEGER) AS position,
       track_id, track_name, artist_name, recent, before
FROM weeks JOIN names USING (track_id) WHERE recent > before QUALIFY position <= 10"""

TASTEMAKERS_SQL = HISTORY_CTE + """
, shares AS (SELECT author, track_id, min(_meta_dt) AS day FROM history JOIN post_details d
             ON d.id = post_id AND d.dt = _meta_dt AND d.sub = subreddit WHERE is_found AND author IS NOT NULL GROUP BY ALL),
  firsts AS (SELECT author, track_id, day, day = min(day) OVER (PARTITION BY track_id) AS leads FROM shares)
SELECT a.author, count(DISTINCT a.track_id) AS tracks, count(DISTINCT a.track_id) FILTER (WHERE a.leads) AS first_shared,
       count(DISTINCT b.track_id) AS picked_up, count(DISTINCT b.author) AS followers
FROM firsts a LEFT JOIN shares b ON a.leads AND a.track_id = b.track_id AND b.day > a.day GROUP BY a.author"""

LOAD_REPORT_SQL = LANDED_STAGE_CTE + """
, loads AS (""" + hist.RANGE_LOAD_SQL + """),
  days AS (SELECT DISTINCT TRY_CAST(regexp_extract(file_path, '(?:^|/)dt=([^/]*)/', 1) AS DATE) AS dt FROM landed_post_lines),
  bad AS (SELECT dt, count(*) AS n FROM (SELECT DISTINCT dt, file_path, line_no FROM lp WHERE bad
          UNION SELECT DISTINCT dt, file_path, line_no FROM lt WHERE bad) GROUP BY dt),
  repeats AS (SELECT _meta_dt AS dt, count(*) AS n FROM (SELECT _meta_dt, post_id FROM stage GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL),
  missing AS (SELECT dt, count(DISTINCT (sub, post_id)) AS n FROM posts ANTI JOIN tracks
              ON dt = t_dt AND sub = t_sub AND post_id = t_post_id GROUP BY dt),
  stored AS (SELECT _meta_dt AS dt, count(*) AS n FROM loads GROUP BY ALL)
SELECT dt, bad.n IS NULL AND repeats.n IS NULL AS loaded, coalesce(stored.n, 0) AS rows, coalesce(bad.n, 0) AS bad_lines,
       coalesce(repeats.n, 0) AS repeated_posts, coalesce(missing.n, 0) AS untracked_posts
FROM days LEFT JOIN stored USING (dt) LEFT JOIN bad USING (dt) LEFT JOIN repeats USING (dt) LEFT JOIN missing USING (dt)
WHERE dt IS NOT NULL"""

# Every word has two blanks on either side, so that two runs of words never share one.
SPELT_SQL = (
    "'  ' || array_to_string(list_filter(regexp_split_to_array(lower({text}), '[^\\p{{L}}\\p{{M}}\\p{{N}}]+'), lambda w: w <> ''), '    ') || '  '"
)
RECOVER_MISSED_SONGS_SQL = (
    POSTS_CTE + ", enriched AS (" + cat.ENRICHED_POSTS_SQL + "),"
    " missed AS (SELECT title, " + SPELT_SQL.format(text="title") + " AS t FROM (SELECT DISTINCT title FROM enriched WHERE track_id IS NULL)),"
    " songs AS (SELECT id, name, artists[1].name AS artist_name, popularity, " + SPELT_SQL.format(text="name") + " AS s, "
    + SPELT_SQL.format(text="artists[1].name") + " AS a FROM " + cat.CATALOG_SQL + "),"
    " best AS (SELECT title, arg_min((id, name, artist_name), (-len(string_split(s, '    ')), -len(string_split(a, '    ')), -popularity, id)) AS b"
    " FROM missed JOIN songs ON trim(s) <> '' AND trim(a) <> '' AND contains(t, s) AND contains(t, a)"
    " AND (t LIKE '%' || s || '%' || a || '%' OR t LIKE '%' || a || '%' || s || '%') GROUP BY title)"
    " SELECT title, b[1] AS track_id, b[2] AS track_name, b[3] AS artist_name,"
    " (SELECT count(DISTINCT post_id) FROM posts WHERE posts.title = best.title) AS posts FROM best"
)
