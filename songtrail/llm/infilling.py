"""Fill-in-the-middle examples, cut at token boundaries kept in a compressed set.

The set of a text's boundaries is split into containers of 65,536 offsets each.
A container holds a sorted array, a bitmap or runs, whichever is smallest, and
the set knows how many boundaries lie before each.  The n-th boundary is found by
a search over these counts and a selection inside one container.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songtrail.sources.tables import read_table

SEED = 42
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHANGED = 50  # per cent of texts that are cut
SUFFIX_FIRST = 80  # per cent of these that begin with the suffix
SPAN = 1 << 16
WORD_BITS = 64


@dataclass
class ArrayContainer:
    """Offsets in order, two bytes each."""

    offsets: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.offsets[rank])


@dataclass
class BitmapContainer:
    """One bit per offset in 64-bit words, and the number of offsets up to each word's end."""

    words: np.ndarray
    upto: np.ndarray

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.upto, rank, side="right"))
        bits = np.unpackbits(self.words[at : at + 1].view(np.uint8), bitorder="little")
        before = int(self.upto[at - 1]) if at else 0
        return at * WORD_BITS + int(np.flatnonzero(bits)[rank - before])


@dataclass
class RunContainer:
    """First offsets of runs of neighbours, and the number of offsets up to each run's end."""

    starts: np.ndarray
    upto: np.ndarray

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.upto, rank, side="right"))
        return int(self.starts[at]) + rank - (int(self.upto[at - 1]) if at else 0)


def container(offsets: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted offsets below 65,536."""
    starts = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)
    if 4 * len(starts) < min(2 * len(offsets), SPAN // 8):
        return RunContainer(offsets[starts].astype(np.uint16), np.append(starts[1:], len(offsets)))
    if 2 * len(offsets) <= SPAN // 8:
        return ArrayContainer(offsets.astype(np.uint16))
    bits = np.zeros(SPAN, dtype=np.uint8)
    bits[offsets] = 1
    return BitmapContainer(np.packbits(bits, bitorder="little").view(np.uint64), bits.reshape(-1, WORD_BITS).sum(axis=1, dtype=np.int64).cumsum())


class BoundarySet:
    """A set of offsets that finds the one of a given rank."""

    def __init__(self, offsets: np.ndarray):
        high = offsets // SPAN
        first = np.flatnonzero(np.diff(high, prepend=-1))
        ends = np.append(first, len(offsets))[1:]
        self.bases = high[first] * SPAN
        self.upto = ends
        self.containers = [container(offsets[a:b] % SPAN) for a, b in zip(first, ends, strict=True)]

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.upto, rank, side="right"))
        return int(self.bases[at]) + self.containers[at].select(rank - (int(self.upto[at - 1]) if at else 0))


def boundaries(text: str) -> BoundarySet:
    """Where the text's tokens end, in code points.

    A token is a word with the white space before it; white space at the text's end is one more.
    """
    codes = np.frombuffer(text.encode("utf-32-le", errors="surrogatepass"), dtype=np.uint32)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    last = np.ones(len(codes), dtype=bool)
    last[:-1] = ~blank[:-1] & blank[1:]
    return BoundarySet(np.flatnonzero(last) + 1)


def cut(text: str | None, draws: tuple[int, int, int, int]) -> tuple[str, str, int, int | None, int | None]:
    """(output, form, tokens, prefix length, middle length) for four numbers drawn for the text."""
    text = text or ""
    ends = boundaries(text)
    n = len(ends)
    if not text or draws[2] % 100 >= CHANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, "plain", n, None, None
    a, b = (ends.select(k - 1) if k else 0 for k in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < SUFFIX_FIRST:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", n, a, b - a
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", n, a, b - a


def infilled(doc_id: Column, text: Column, seed: int = SEED) -> Column:
    """Struct of a document's training text: output, form, n, prefix_chars, middle_chars.

    Half of all texts are cut at two token boundaries drawn from the id, so every
    run cuts alike; the middle moves to the end.  Texts that are null, empty or
    hold one of the three marks stay ``plain`` and have no lengths.  A null id
    counts as empty text, and rows that share an id share its draws.
    """
    @F.pandas_udf("output string, form string, n bigint, prefix_chars bigint, middle_chars bigint")
    def cut_texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, digests in batches:
            rows = [cut(text, tuple(int(digest[k : k + 8], 16) for k in range(0, 32, 8))) for text, digest in zip(texts, digests, strict=True)]
            found = pd.DataFrame(rows, columns=["output", "form", "n", "prefix_chars", "middle_chars"])
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return cut_texts(text, digest)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    ordered = lambda *places: F.concat(*(F.get(parts, F.lit(k)) for k in places))
    return F.when(form == "psm", ordered(1, 3, 2)).when(form == "spm", ordered(2, 3, 1)).otherwise(output)


def infill_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut, with digests of its training text and of the text rebuilt from that."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", infilled(F.col("doc_id"), F.col("text")).alias("cut")).select("doc_id", "cut.*")
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
