"""Spelling variants of the words in a corpus by an asymmetric chunk join.

Of two words that differ by one edit, the longer one is cut into two disjoint
chunks; the edit leaves one of them whole.  The other word offers its grams at
the places where that chunk can then be, at most one position off.  The damaged
chunk is cut in two by the same rule and its whole half joined as well, so that
words meet only if they agree outside a quarter of their length, and no group
grows with the vocabulary.  An edit distance then decides.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songtrail.llm.common import stored
from songtrail.llm.exact_copies import LOWER, UPPER
from songtrail.sources.tables import read_table

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWERED = str.maketrans(UPPER, LOWER)
SHORTEST = 7  # code points of a word
SLIP = 31  # one in so many occurrences is misread by one code point
FLUSH = 1_000_000  # distinct words that a task holds before it hands their counts on
FREQUENT = 10  # times as frequent as a variant its form must be


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(word, n) of the texts; the same word can come several times.

    A word of a document whose checksum ``SLIP`` divides loses one code point, so
    the corpus always holds variants whose right form is known.
    """
    found: Counter[str] = Counter()
    for batch in batches:
        for doc_id, text in zip(batch.doc_id, batch.text, strict=True):
            head = zlib.crc32(f"{doc_id or ''}:".encode())
            for run, n in Counter(RUN.findall(text or "")).items():
                word = run.translate(LOWERED)
                h = zlib.crc32(word.encode(), head)
                if h % SLIP == 0:
                    at = h % len(word)
                    word = word[:at] + word[at + 1 :]
                if len(word) >= SHORTEST:
                    found[word] += n
        if len(found) > FLUSH:
            yield pd.DataFrame(found.items(), columns=["word", "n"])
            found.clear()
    yield pd.DataFrame(found.items(), columns=["word", "n"])


def vocabulary(docs: DataFrame) -> DataFrame:
    """(word, n): words of ``SHORTEST`` code points or more that occur at least twice."""
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    counts = rows.mapInPandas(count_words, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")


def _whole(word: Column, size: Column, lost: int) -> Column:
    """A hash of what one edit leaves whole, for each quarter of the word that it can fall in.

    ``size`` is the length of the longer word and ``lost`` how many code points
    ``word`` has fewer, by which the text after the quarter lies further left.
    """
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    cuts = [c.cast("int") for c in cuts]
    parts = [
        F.xxhash64(size, F.lit(k), F.substring(word, F.lit(1), cuts[k]), F.substring(word, cuts[k + 1] + 1 - lost, size))
        for k in range(4)
    ]
    return F.explode(F.array(*parts)).alias("whole")


def near_words(words: DataFrame) -> DataFrame:
    """(word, other): all ordered pairs that differ by one inserted, deleted or replaced code point."""
    size = F.length("word")
    chunks = words.select(F.col("word").alias("long"), _whole(F.col("word"), size, 0))
    grams = words.select(F.col("word").alias("short"), _whole(F.col("word"), size, 0)).unionByName(
        words.select(F.col("word").alias("short"), _whole(F.col("word"), size + 1, 1))
    )
    met = chunks.join(grams, "whole").where((F.length("long") > F.length("short")) | (F.col("long") > F.col("short")))
    pairs = stored(met.where(F.levenshtein("long", "short", 1) == 1).select("long", "short").distinct(), "near-words")
    return pairs.toDF("word", "other").unionByName(pairs.select(F.col("short").alias("word"), F.col("long").alias("other")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of words with a form; each round doubles the steps taken, and every step is to a far more frequent word."""
    found = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        found = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return found


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the corpus with the form it is a variant of: word, n, n_near, form, form_n, root.

    A word's form is the most frequent word one edit away, the first in
    code-point order of several, if it is ``FREQUENT`` times as frequent.  Root is
    where the forms of forms end, the word itself if it has none.  Null texts have
    no words; a null doc_id counts as empty.  Other columns are ignored.
    """
    words = stored(vocabulary(docs), "vocabulary")
    sized = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    near = stored(sized.groupBy("word").agg(F.count("*").alias("n_near"), best), "near-counts")
    known = words.join(near, "word", "left")
    has_form = -F.col("best.less") >= FREQUENT * F.col("n")
    known = stored(
        known.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(has_form, F.col("best.form")).alias("form"),
            F.when(has_form, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variants_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, root, "documents"))
