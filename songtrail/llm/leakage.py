"""Benchmark decontamination: every passage queries a BM25 index of the test items.

The index keeps, for each word and block of items, the largest score the word
can add there.  As in block-max WAND, blocks whose summed bounds stay below the
threshold are skipped unread, and all items above it come back.  A candidate
counts only if the passage also holds the word shingles of both its question
and its answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songtrail.llm.common import slices
from songtrail.sources.tables import read_table

THRESHOLD = 0.6  # share of an item's own BM25 score that a passage must reach
OVERLAP = 0.8  # share of the question's, and of the answer's, shingles
SHINGLE = 5
PASSAGE = 256  # words, or twice the longest item
BLOCK = 16  # items
ITEMS = 50_000  # per index, which bounds what a task holds; more items make more indexes
K1, B = 1.2, 0.75
WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[.!?:]\s+")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def halves(text: str) -> list[list[str]]:
    """An item's question and answer: its last sentence answers; one sentence is cut in the middle."""
    ends = [m.end() for m in SENTENCE.finditer(text.rstrip())]
    parts = [words(text[: ends[-1]]), words(text[ends[-1] :])] if ends else []
    if not parts or min(map(len, parts)) < SHINGLE:
        whole = words(text)
        parts = [whole[: (len(whole) + 1) // 2], whole[len(whole) // 2 :]]
    return parts


def shingles(sequence: list[str]) -> set[tuple[str, ...]]:
    size = min(SHINGLE, len(sequence))
    return {tuple(sequence[k : k + size]) for k in range(len(sequence) - size + 1)} if size else set()


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


@dataclass
class Index:
    """Postings by word, then item, with the bounds of each word's blocks."""

    items: list
    parts: list[list[set]]
    term: dict[str, int]
    block_start: np.ndarray  # by word: its first entry in the block arrays
    block: np.ndarray
    bound: np.ndarray
    posting_start: np.ndarray  # by entry of the block arrays
    item: np.ndarray
    score: np.ndarray
    longest: int

    def candidates(self, passage: np.ndarray, term: np.ndarray) -> np.ndarray:
        """(passage, item) pairs above the threshold for the distinct words of each passage."""
        blocks, count = -(-len(self.items) // BLOCK), int(passage.max()) + 1
        sizes = self.block_start[term + 1] - self.block_start[term]
        entry, owner = _ranges(self.block_start[term], sizes), np.repeat(passage, sizes)
        cell = owner * blocks + self.block[entry]
        alive = np.bincount(cell, self.bound[entry], count * blocks) >= THRESHOLD
        entry, owner = entry[alive[cell]], owner[alive[cell]]
        sizes = self.posting_start[entry + 1] - self.posting_start[entry]
        at = _ranges(self.posting_start[entry], sizes)
        pairs, place = np.unique(np.repeat(owner, sizes) * len(self.items) + self.item[at], return_inverse=True)
        found = pairs[np.bincount(place, self.score[at], len(pairs)) >= THRESHOLD]
        return np.stack([found // len(self.items), found % len(self.items)], axis=1)

    def matches(self, text: str | None) -> list[int]:
        """Ids of the items that the text holds, in order."""
        sequence = words(text)
        if not sequence or not len(self.items):
            return []
        width = max(PASSAGE, 2 * self.longest)
        step = width - self.longest
        known = np.fromiter((self.term.get(w, -1) for w in sequence), dtype=np.int64, count=len(sequence))
        place = np.flatnonzero(known >= 0)
        if not len(place):
            return []
        # passages overlap by the longest item, so each item lies whole in one of them
        last = place // step
        also = (last > 0) & (place - (last - 1) * step < width)
        passage = np.concatenate([last, last[also] - 1])
        terms = len(self.block_start) - 1
        pairs = np.unique(passage * terms + np.concatenate([known[place], known[place[also]]]))
        found = []
        seen: dict[int, set] = {}
        for p, i in self.candidates(pairs // terms, pairs % terms):
            if p not in seen:
                seen[p] = shingles(sequence[p * step : p * step + width])
            if all(len(part & seen[p]) >= OVERLAP * len(part) for part in self.parts[i]):
                found.append(self.items[i])
        return sorted(set(found), key=lambda i: (i is None, i or 0))


def build(items: pd.DataFrame) -> Index:
    """Index of (item_id, text); items without words match nothing.

    An item's scores are divided by what its own text would score, so one
    threshold fits short and long items.
    """
    texts = [(i, t) for i, t in zip(items.item_id, items.text, strict=True) if words(t)]
    counts = [Counter(words(t)) for _, t in texts]
    lengths = np.array([sum(c.values()) for c in counts], dtype=np.float64)
    spread = Counter(w for c in counts for w in c)
    idf = {w: np.log1p((len(texts) - n + 0.5) / (n + 0.5)) for w, n in spread.items()}
    term = {w: k for k, w in enumerate(sorted(spread))}
    rows = []
    for k, c in enumerate(counts):
        norm = K1 * (1 - B + B * lengths[k] / lengths.mean())
        own = {w: idf[w] * n * (K1 + 1) / (n + norm) for w, n in c.items()}
        total = sum(own.values())
        rows += [(term[w], k, s / total) for w, s in own.items()]
    rows.sort()
    t, item, score = (np.array(x) for x in zip(*rows, strict=True)) if rows else (np.zeros(0, dtype=np.int64),) * 3
    key = t * (len(texts) // BLOCK + 1) + item // BLOCK
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if rows else np.zeros(0, dtype=np.int64)
    return Index(
        items=[i for i, _ in texts],
        parts=[[shingles(h) for h in halves(x)] for _, x in texts],
        term=term,
        block_start=np.searchsorted(t[first], np.arange(len(term) + 1)),
        block=item[first] // BLOCK,
        bound=np.maximum.reduceat(score, first) if rows else score,
        posting_start=np.append(first, len(rows)),
        item=item,
        score=score,
        longest=int(lengths.max(initial=1)),
    )


def indexes(benchmark: DataFrame) -> list[Index]:
    """One index for each ``ITEMS`` items, about; rows that repeat an id or have none are all kept."""
    parts = max(1, -(-benchmark.count() // ITEMS))
    rows = benchmark.select("item_id", "text").where("text is not null").orderBy("item_id", "text")
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    return [build(pd.DataFrame(rows.where(part == k).collect(), columns=["item_id", "text"], dtype=object)) for k in range(parts)]


def leaked_items(text: Column, index: Index) -> Column:
    """Ids of the index's items that the whole text holds, null for one without an id; empty for a null text."""

    @F.pandas_udf("array<bigint>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.concat([part.map(index.matches) for part in slices(texts)] or [pd.Series(dtype="object")])

    return search(text)


def leaks(text: Column, benchmark: DataFrame) -> Column:
    """Ids of all benchmark items that the text holds."""
    return F.array_distinct(F.concat(*(leaked_items(text, index) for index in indexes(benchmark))))


def leaks_in_documents(spark, root: str) -> DataFrame:
    """(doc_id, item_id) for every benchmark item that a document holds."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", F.explode(leaks(F.col("text"), read_table(spark, root, "benchmark"))).alias("item_id"))
    return found.select("doc_id", "item_id")
