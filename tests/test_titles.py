"""Title rules: hand-traced cases and agreement with the reference SQL."""

import json

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from songtrail.functions import titles

# [title, artist, track] traced by hand from the rules; spaces matter, the
# ninth title holds an en dash.  Values are before empty text becomes null.
CASES = [
    json.loads(line)
    for line in r"""
["Nova Lane - Paper Moon", "Nova Lane ", " Paper Moon"]
["[FRESH] Nova - Moon", "Nova ", " Moon"]
["[FRESH]Nova - Moon", "ova ", " Moon"]
["[FRESH] [VIDEO] Nova - Moon", "[VIDEO] Nova ", " Moon"]
["[FRESH Nova - Moon", "FRESH Nova ", " Moon"]
["[Hip-Hop] Nova - Moon", "", "Hop] Nova - Moon"]
["[DISCUSSION] Best of 2020 - vote", null, null]
["No dash here", null, null]
["Nova – Moon", null, null]
["", null, null]
["Jay-Q - Moon", "Jay", "Q - Moon"]
["Nova -- Moon [indie] (2019)", "Nova ", "- Moon"]
["Nova - Moon (Live) (2019)", "Nova ", " Moon (Live) "]
["Nova (UK) - Moon", "Nova (UK) ", " Moon"]
["Nova - (Intro)", "Nova ", " "]
["Nova - Moon[demo]", "Nova ", " Moo"]
["Nova -[demo] Moon", "Nova ", "[demo] Moo"]
["Nova - [demo]", "Nova ", ""]
["Nova ft. Rex - Moon", "Nova ", " Moon"]
["Nova Ft. Rex - Moon", "Nova Ft. Rex ", " Moon"]
["Nova feat. Rex - Moon", "Nova feat. Rex ", " Moon"]
["Nova - Moon ft. Rex", "Nova ", " Moon ft. Rex"]
["Swift. - Moon", "Swi", " Moon"]
["-", "", ""]
["🎵 Nova - Moon (x)", "🎵 Nova ", " Moon "]
["Nova - \"Moon\"", "Nova ", " \"Moon\""]
""".strip().splitlines()
]


def _parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "title string")
    return {
        r["title"]: (r["artist"], r["track"])
        for r in df.select(
            "title", titles.parsed_artist("title").alias("artist"), titles.parsed_track("title").alias("track")
        ).collect()
    }


def test_hand_traced_titles(spark):
    got = _parse(spark, [c[0] for c in CASES])
    for title, artist, track in CASES:
        want = (artist or None, track or None)
        assert got[title] == want, title


def test_null_title_gives_nulls(spark):
    df = spark.createDataFrame([(None,)], "title string")
    row = df.select(titles.parsed_artist("title").alias("a"), titles.parsed_track("title").alias("t")).first()
    assert row["a"] is None and row["t"] is None


def test_match_key_collapses_space_and_case(spark):
    df = spark.createDataFrame([("  Nova   LANE ",), ("nova lane",), ("Növa\tLane",)], "x string")
    keys = [r[0] for r in df.select(titles.match_key("x")).collect()]
    assert keys == ["nova lane", "nova lane", "növa lane"]


_alphabet = st.sampled_from(list("ab -–[]()ft.F xé🎵\"") + ["ft.", "[discussion]", "[DISCUSSION]"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(_alphabet, max_size=12).map("".join), min_size=1, max_size=30))
def test_rules_agree_with_reference_sql(spark, values):
    got = _parse(spark, values)
    con = duckdb.connect()
    con.execute("CREATE TABLE t(title VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(v,) for v in values])
    sql = "SELECT title, artist, track FROM (" + titles.TITLE_RULES_SQL.format(source="(SELECT DISTINCT title FROM t)") + ")"
    for title, artist, track in con.sql(sql).fetchall():
        assert got[title] == (artist, track), title


@pytest.mark.parametrize("title,gate", [("A - B", True), ("[Discussion] A - B", False), ("A – B", False), ("", False)])
def test_gate(spark, title, gate):
    df = spark.createDataFrame([(title,)], "title string")
    assert df.select(titles.title_gate("title")).first()[0] is gate
