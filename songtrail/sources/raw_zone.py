"""The raw zone: tab-separated files under ``dt=YYYY-MM-DD/sub=NAME/`` folders.

Posts and track rows land as TSV with a header, one folder per day and
community.  The same typing rules apply whether the rows come from files or
from a table of landed lines: fields bind by position, empty fields are null,
spaces are kept, and a line that breaks the load is reported with its path
and line number instead of being loaded.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songtrail import schemas
from songtrail.sources import fs

# Options that make the writer and reader round-trip every text value:
# quotes are doubled, spaces are kept, empty text and null are both an empty field.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}
READ_OPTIONS = {**TSV_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE"}
LINE_OPTIONS = {"sep": "\t", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

ZONES = {"posts": "reddit", "tracks": "spotify"}


def _strings(fields) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def _layout(kind: str):
    if kind == "posts":
        return schemas.POST_FIELDS, schemas.POST_TYPES, schemas.POST_REQUIRED
    if kind == "tracks":
        return schemas.TRACK_FIELDS, schemas.TRACK_TYPES, schemas.TRACK_REQUIRED
    raise ValueError(f"unknown raw kind {kind!r}")


def path_parts(path: Column) -> dict[str, Column]:
    """Zone, day and community from a raw path; the community stays text."""
    return {
        "zone": F.regexp_extract(path, r"^(?:.*/)?([^/=]+)/dt=[^/]*/sub=[^/]*/[^/]*$", 1),
        "dt": F.regexp_extract(path, r"(?:^|/)dt=([^/]*)/", 1).try_cast("date"),
        "sub": F.regexp_extract(path, r"(?:^|/)sub=([^/]*)/", 1),
    }


def type_rows(raw: DataFrame, kind: str) -> DataFrame:
    """Typed columns plus ``_bad``: true when the row would break a load.

    ``raw`` holds every field as text.  Empty text becomes null; a number that
    does not parse is null and makes the row bad, as does a null required field.
    """
    fields, types, required = _layout(kind)
    typed = {}
    bad = F.lit(False)
    for f in fields:
        text = F.nullif(F.col(f), F.lit(""))
        if f in types:
            value = text.try_cast(types[f])
            bad = bad | (text.isNotNull() & value.isNull())
        else:
            value = text
        typed[f] = value
    for f in required:
        bad = bad | typed[f].isNull()
    keep = [c for c in raw.columns if c not in fields]
    return raw.select(*keep, *[typed[f].alias(f) for f in fields], bad.alias("_bad"))


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Landed lines (file_path, line_no, line) as typed rows, headers skipped.

    Copies of a line (same path and number) count once.  Quoted fields may
    hold tabs and doubled quotes; missing trailing fields are null and extra
    ones ignored.
    """
    fields, _, _ = _layout(kind)
    schema = ", ".join(f"`{f}` string" for f in fields)
    parts = path_parts(F.col("file_path"))
    raw = (
        lines.dropDuplicates(["file_path", "line_no"])
        .where(F.col("line_no") > 1)
        .select(
            "file_path",
            "line_no",
            parts["zone"].alias("zone"),
            parts["dt"].alias("dt"),
            parts["sub"].alias("sub"),
            F.from_csv(F.col("line"), schema, LINE_OPTIONS).alias("r"),
        )
        .select("file_path", "line_no", "zone", "dt", "sub", "r.*")
    )
    return type_rows(raw, kind)


def good_rows(typed: DataFrame, kind: str) -> DataFrame:
    fields, _, _ = _layout(kind)
    return typed.where(~F.col("_bad") & F.col("dt").isNotNull()).select("dt", "sub", *fields)


def bad_lines(typed: DataFrame) -> DataFrame:
    """Lines that break the load, with their path, number, day and community."""
    return typed.where(F.col("_bad") | F.col("dt").isNull()).select("file_path", "line_no", "dt", "sub")


def load_landed(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Good typed rows and the bad-line report of a landed zone."""
    typed = parse_lines(lines, kind)
    return good_rows(typed, kind), bad_lines(typed)


def write_raw_tsv(df: DataFrame, root: str, kind: str, add: bool = False) -> None:
    """Land rows as TSV under ``dt=/sub=`` folders.

    Only the (dt, sub) folders present in ``df`` are replaced; each holds one
    file, since a folder is one community's day of top posts.  Rows are
    dealt to a fixed number of tasks by a hash of both keys: partitioning on
    the bare keys would be dropped as already satisfied by an upstream
    window on (dt, sub), whose shuffle adaptive execution may then coalesce
    into a single task writing every folder.  With ``add`` the rows become
    further files beside those of the folders.
    """
    fields, _, _ = _layout(kind)
    LANDED_ROOTS.add(root.rstrip("/"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.select("dt", "sub", *fields)
        .repartition(tasks, F.xxhash64("dt", "sub"))
        .write.mode("append" if add else "overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**TSV_OPTIONS)
        .partitionBy("dt", "sub")
        .csv(root)
    )


def clear_folder(spark: SparkSession, folder: str, kind: str) -> None:
    """Replace a landed folder by one that holds only a header."""
    nothing = spark.createDataFrame([], _strings(_layout(kind)[0]))
    nothing.coalesce(1).write.mode("overwrite").options(**TSV_OPTIONS).csv(folder)


def folders_of(rows: DataFrame) -> list[str]:
    """The folders of the files named in ``_file``, at most one per file."""
    folder = F.regexp_replace(F.col("_file"), "/[^/]*$", "")
    return sorted(unquote(r[0]) for r in rows.select(folder.alias("f")).distinct().collect())


def day_folders(spark: SparkSession, root: str, dates: list) -> list[str]:
    """The existing ``dt=`` folders of ``dates`` below ``root``; only these are listed."""
    paths = [f"{root.rstrip('/')}/dt={d.isoformat()}" for d in dates]
    return [p for p in paths if fs.has_data(spark, p)]


def clear_emptied(spark: SparkSession, root: str, kind: str, emptied: DataFrame) -> None:
    """Clear the landed folders of (dt, sub) that no longer have a row to write.

    A write replaces only folders it has rows for, so these would keep their
    earlier ones.  There are few: a community's whole day must have lost its titles.
    """
    emptied = emptied.select("dt", "sub").distinct()
    days = day_folders(spark, root, sorted(r[0] for r in emptied.select("dt").distinct().collect() if r[0] is not None))
    if days:
        landed = read_raw_tsv(spark, root, kind, days).withColumnRenamed("file_path", "_file")
        for folder in folders_of(landed.join(emptied, ["dt", "sub"], "left_semi")):
            clear_folder(spark, folder, kind)


def few_listing_tasks(spark: SparkSession) -> None:
    """Let Spark list folders in a few tasks per core, not in one task for each folder."""
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism)
    )


def read_raw_tsv(spark: SparkSession, root: str, kind: str, folders: list[str] | None = None) -> DataFrame:
    """Typed rows of a landed zone read from files, with ``_bad`` and the file path.

    ``dt`` and ``sub`` come from the folders with declared types, so a
    community named ``0451`` stays text.  With ``folders`` (paths below
    ``root``) only those are listed and read, not the whole zone.
    """
    fields, _, _ = _layout(kind)
    schema = _strings(fields).add("dt", T.DateType()).add("sub", T.StringType())
    raw = (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .option("basePath", root)
        .csv(folders if folders else root)
        .withColumn("file_path", F.col("_metadata.file_path"))
        .withColumn("line_no", F.lit(None).cast("int"))
    )
    return type_rows(raw, kind)


def scan_partition(spark: SparkSession, root: str, kind: str, dt, sub: str) -> DataFrame:
    """Good rows of one (dt, sub) folder; the filter prunes the other folders."""
    rows = read_raw_tsv(spark, root, kind)
    return good_rows(rows.where((F.col("dt") == F.lit(dt).cast("date")) & (F.col("sub") == F.lit(sub))), kind)


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    return good_rows(read_raw_tsv(spark, root, "posts"), "posts")


def read_post_tracks(spark: SparkSession, root: str) -> DataFrame:
    return good_rows(read_raw_tsv(spark, root, "tracks"), "tracks")


def check_required(post_lines: DataFrame, track_lines: DataFrame) -> DataFrame:
    """Nulls per required column of both zones over all data lines.

    A number that does not parse counts as null.
    """
    out = None
    for kind, lines in (("posts", post_lines), ("tracks", track_lines)):
        _, _, required = _layout(kind)
        typed = parse_lines(lines, kind)
        counts = typed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        stack = ", ".join(f"'{c}', `{c}`" for c in required)
        part = counts.selectExpr(
            f"'{ZONES[kind]}' as zone", f"stack({len(required)}, {stack}) as (column_name, nulls)"
        )
        out = part if out is None else out.unionByName(part)
    return out.select("zone", "column_name", F.col("nulls").cast("bigint").alias("nulls"))


def expired_folders(lines: DataFrame, as_of="2025-01-01", days: int = 730) -> DataFrame:
    """Landed (zone, dt, sub) folders at least ``days`` older than ``as_of``.

    Counts the folder's files and data lines (headers excluded); a folder
    with only headers is listed too.
    """
    parts = path_parts(F.col("file_path"))
    rows = lines.dropDuplicates(["file_path", "line_no"]).select(
        parts["zone"].alias("zone"), parts["dt"].alias("dt"), parts["sub"].alias("sub"), "file_path", "line_no"
    )
    expired = rows.where(F.datediff(F.lit(as_of).cast("date"), F.col("dt")) >= F.lit(days))
    return expired.groupBy("zone", "dt", "sub").agg(
        F.count_distinct("file_path").alias("files"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
    )


def raw_partitions(spark: SparkSession, root: str) -> list[tuple[str, str, str]]:
    """(path, dt, sub) of every ``dt=/sub=`` folder below a zone root."""
    found = []
    for status in fs.glob(spark, f"{root.rstrip('/')}/dt=*/sub=*"):
        path = status.getPath()
        sub = path.getName().split("=", 1)[1]
        dt = path.getParent().getName().split("=", 1)[1]
        found.append((path.toString(), dt, sub))
    return found


def expire_zone(spark: SparkSession, root: str, as_of, days: int = 730, drop: bool = False) -> list[tuple[str, str, str]]:
    """Folders of a zone this run landed that are at least ``days`` old; dropped on request.

    Only zones written by this process can be dropped, so a path from
    outside the run is never removed.
    """
    import datetime as dt_

    limit = dt_.date.fromisoformat(str(as_of)) - dt_.timedelta(days=days)
    old = [p for p in raw_partitions(spark, root) if dt_.date.fromisoformat(p[1]) <= limit]
    if drop:
        if root.rstrip("/") not in LANDED_ROOTS:
            raise PermissionError(f"{root} was not landed by this run; remove its folders outside the library")
        for path, _, _ in old:
            fs.delete(spark, path)
    return old


# Zone roots written by ``write_raw_tsv`` in this process.
LANDED_ROOTS: set[str] = set()


# Reference SQL (DuckDB): fields of a landed line table ``{source}`` split on
# tabs outside quotes, unquoted, with the folder's zone, day and community.
LANDED_FIELDS_SQL = r"""
SELECT file_path, line_no,
       regexp_extract(file_path, '^([^/=]+)/dt=', 1) AS zone,
       TRY_CAST(regexp_extract(file_path, '(?:^|/)dt=([^/]*)/', 1) AS DATE) AS dt,
       regexp_extract(file_path, '(?:^|/)sub=([^/]*)/', 1) AS sub,
       list_transform(
         regexp_extract_all(chr(9) || line, '\t("(?:[^"]|"")*"|[^\t]*)', 1),
         lambda f: nullif(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                          THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END, '')
       ) AS fields
FROM (SELECT DISTINCT ON (file_path, line_no) * FROM {source})
WHERE line_no > 1
"""

LANDED_POSTS_TYPED_SQL = (
    "SELECT file_path, line_no, dt, sub, fields[1] AS post_id, fields[2] AS title, fields[3] AS subreddit,"
    " TRY_CAST(fields[4] AS BIGINT) AS score, TRY_CAST(fields[5] AS DOUBLE) AS upvote_ratio,"
    " fields[6] AS artist, fields[7] AS track,"
    " (fields[1] IS NULL OR fields[2] IS NULL OR fields[3] IS NULL OR fields[4] IS NULL OR fields[5] IS NULL"
    "  OR TRY_CAST(fields[4] AS BIGINT) IS NULL OR TRY_CAST(fields[5] AS DOUBLE) IS NULL OR dt IS NULL) AS bad"
    " FROM (" + LANDED_FIELDS_SQL.format(source="landed_post_lines") + ")"
)

_TRACK_NUMERIC = {
    4: "track_popularity", 10: "danceability", 11: "energy", 12: "valence", 13: "tempo", 14: "loudness",
    15: "speechiness", 16: "instrumentalness", 17: "acousticness", 18: "liveness", 19: "duration_ms",
}
_TRACK_TEXT = {
    1: "post_id", 2: "track_id", 3: "track_name", 5: "album_name", 6: "album_id", 7: "artist_name",
    8: "artist_id", 9: "supporting_artists",
}
LANDED_TRACKS_TYPED_SQL = (
    "SELECT file_path, line_no, dt, sub, "
    + ", ".join(
        f"TRY_CAST(fields[{i}] AS DOUBLE) AS {_TRACK_NUMERIC[i]}" if i in _TRACK_NUMERIC else f"fields[{i}] AS {_TRACK_TEXT[i]}"
        for i in range(1, 20)
    )
    + ", (fields[1] IS NULL OR dt IS NULL OR "
    + " OR ".join(f"(fields[{i}] IS NOT NULL AND TRY_CAST(fields[{i}] AS DOUBLE) IS NULL)" for i in _TRACK_NUMERIC)
    + ") AS bad FROM ("
    + LANDED_FIELDS_SQL.format(source="landed_track_lines")
    + ")"
)

LOAD_LANDED_POSTS_SQL = (
    "SELECT dt, sub, post_id, title, subreddit, score, upvote_ratio, artist, track FROM ("
    + LANDED_POSTS_TYPED_SQL
    + ") WHERE NOT bad"
)

LOAD_LANDED_POST_TRACKS_SQL = (
    "SELECT dt, sub, post_id, track_id, track_name, track_popularity, album_name, album_id, artist_name, artist_id,"
    " supporting_artists, danceability, energy, valence, tempo, loudness, speechiness, instrumentalness,"
    " acousticness, liveness, duration_ms FROM (" + LANDED_TRACKS_TYPED_SQL + ") WHERE NOT bad"
)

CHECK_REQUIRED_SQL = (
    "SELECT 'reddit' AS zone, c AS column_name, CAST(n AS BIGINT) AS nulls FROM (SELECT"
    " count(*) FILTER (WHERE post_id IS NULL) AS post_id, count(*) FILTER (WHERE title IS NULL) AS title,"
    " count(*) FILTER (WHERE subreddit IS NULL) AS subreddit, count(*) FILTER (WHERE score IS NULL) AS score,"
    " count(*) FILTER (WHERE upvote_ratio IS NULL) AS upvote_ratio FROM (" + LANDED_POSTS_TYPED_SQL + "))"
    " UNPIVOT (n FOR c IN (post_id, title, subreddit, score, upvote_ratio))"
    " UNION ALL SELECT 'spotify', 'post_id', CAST(count(*) FILTER (WHERE post_id IS NULL) AS BIGINT) FROM ("
    + LANDED_TRACKS_TYPED_SQL
    + ")"
)

EXPIRE_RAW_SQL = """
SELECT zone, dt, sub, count(DISTINCT file_path) AS files, count(*) FILTER (WHERE line_no > 1) AS data_lines
FROM (
  SELECT DISTINCT file_path, line_no,
         regexp_extract(file_path, '^([^/=]+)/dt=', 1) AS zone,
         TRY_CAST(regexp_extract(file_path, '(?:^|/)dt=([^/]*)/', 1) AS DATE) AS dt,
         regexp_extract(file_path, '(?:^|/)sub=([^/]*)/', 1) AS sub
  FROM (SELECT file_path, line_no FROM landed_post_lines UNION ALL SELECT file_path, line_no FROM landed_track_lines)
)
WHERE date_diff('day', dt, DATE '2025-01-01') >= 730
GROUP BY zone, dt, sub
"""
