"""Open date ranges, long artist chains, first lines of repeated keys, and posts that land before their tracks."""

import pytest

from songtrail.operators import graph, history
from songtrail.plans import runs


@pytest.mark.parametrize(("start", "end", "days"), [(None, None, 3), ("2024-01-02", None, 2), (None, "2024-01-02", 2), ("2024-01-02", "2024-01-02", 1)])
def test_slice_dates_with_open_ends(spark, start, end, days):
    rows = spark.sql("select explode(sequence(date'2024-01-01', date'2024-01-03')) dt")
    assert history.slice_dates(rows, start, end).count() == days


def test_first_supporting_takes_the_first_line(spark):
    def line(artists):
        return "\t".join(["p1", "t1", "Name", "5.0", "Album", "a1", "Main", "m1", artists, *["0.5"] * 9, "1000.0"])

    path = "spotify/dt=2024-01-01/sub=x/part-00000.tsv"
    rows = [(path, 1, "header"), (path, 2, line("Zoe, Rex, Jr.")), (path, 3, line("Abe"))]
    got = runs.first_supporting(spark.createDataFrame(rows, "file_path string, line_no int, line string")).collect()
    assert [r.artists for r in got] == [["Zoe", "Rex", "Jr."]]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"{k:04d}", f"{k + 1:04d}") for k in range(150)], "a string, b string")
    labels = graph.connected_components(links)
    assert labels.count() == 151 and {r.label for r in labels.select("label").distinct().collect()} == {"0000"}
