"""Near-duplicate vectors by dual traversal of cover trees.

Vectors are compared within their label.  A label too large for one task is
dealt into cells around pivots from a bounded sample; a vector meets another
cell only if that cell's covering radius lets it hold something close enough.
Each meeting builds two trees of nested balls with halving radii and walks them
together: a pair of balls that is too far apart is dropped, one that lies wholly
within the threshold is counted as a whole, and the rest is opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songtrail.llm.common import runs, stored
from songtrail.llm.components import components
from songtrail.sources.tables import read_table

LEAST = 0.93
CELL = 2048  # vectors of one side of a meeting
PIVOTS = 1024  # in all, which bounds what the driver and each task hold
LEAF = 12
SLACK = 1e-7  # distances within this of a bound are settled by the cosine itself


@dataclass
class Ball:
    center: int
    radius: float
    members: np.ndarray
    children: list[Ball] = field(default_factory=list)


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))


def cover(x: np.ndarray) -> Ball:
    """Nested balls: each level covers its members by balls of half the radius."""
    apart = distance(x @ x.T)
    np.fill_diagonal(apart, 0.0)

    def ball(members: np.ndarray, reach: float) -> Ball:
        found = Ball(int(members[0]), float(apart[members[0], members].max()), members)
        if len(members) <= LEAF or found.radius == 0.0:
            return found
        while reach >= found.radius:  # so that no child holds all members
            reach /= 2
        rest = members
        while len(rest):
            near = apart[rest[0], rest] <= reach
            found.children.append(ball(rest[near], reach))
            rest = rest[~near]
        return found

    return ball(np.arange(len(x)), 2.0)


class Meeting:
    """Counts links between two sets of vectors, or within one, and joins what is linked."""

    def __init__(self, x: np.ndarray, weight: np.ndarray, least: float):
        self.x, self.weight, self.least = x, weight, least
        self.reach = float(distance(np.float64(least)))
        self.links = np.zeros(len(x), dtype=np.int64)
        self.root = np.arange(len(x))

    def find(self, k: int) -> int:
        while self.root[k] != k:
            self.root[k] = self.root[self.root[k]]
            k = self.root[k]
        return int(k)

    def join(self, members: np.ndarray) -> None:
        roots = [self.find(int(k)) for k in members]
        for r in roots:
            self.root[r] = roots[0]

    def all_linked(self, a: Ball, b: Ball) -> None:
        self.links[a.members] += self.weight[b.members].sum()
        if a is b:
            self.links[a.members] -= self.weight[a.members]
        else:
            self.links[b.members] += self.weight[a.members].sum()
        self.join(np.concatenate([a.members, b.members]))

    def compare(self, a: Ball, b: Ball) -> None:
        linked = self.x[a.members] @ self.x[b.members].T >= self.least
        if a is b:
            np.fill_diagonal(linked, False)
        else:
            self.links[b.members] += self.weight[a.members] @ linked
        self.links[a.members] += linked @ self.weight[b.members]
        for i in np.flatnonzero(linked.any(axis=1)):
            self.join(np.concatenate([a.members[[i]], b.members[linked[i]]]))

    def visit(self, a: Ball, b: Ball) -> None:
        """Walk two balls whose distance leaves the answer open."""
        left, right = a.children or [a], b.children or [b]
        if not a.children and not b.children:
            self.compare(a, b)
            return
        centers = lambda balls: self.x[[c.center for c in balls]]
        radii = lambda balls: np.array([c.radius for c in balls])
        apart = distance(centers(left) @ centers(right).T)
        spread = radii(left)[:, None] + radii(right)[None, :]
        open_pairs = apart - spread <= self.reach + SLACK
        whole = apart + spread <= self.reach - SLACK
        if a is b:
            open_pairs = np.triu(open_pairs)
            own = np.arange(len(left))
            open_pairs[own, own] = [len(c.members) > 1 for c in left]
            whole[own, own] = 2 * radii(left) <= self.reach - SLACK
        for i, j in np.argwhere(open_pairs):
            if whole[i, j]:
                self.all_linked(left[i], right[j])
            else:
                self.visit(left[i], right[j])


def _shifted(ball: Ball, by: int) -> Ball:
    return Ball(ball.center + by, ball.radius, ball.members + by, [_shifted(c, by) for c in ball.children])


def meet(own: np.ndarray, other: np.ndarray | None, weight: np.ndarray, least: float) -> Meeting:
    """Links within ``own``, or between ``own`` and ``other``; weight is each vector's number of copies."""
    if other is None:
        found, tree = Meeting(own, weight, least), cover(own)
        if len(own) > 1:
            found.visit(tree, tree)
        return found
    found = Meeting(np.concatenate([own, other]), weight, least)
    found.visit(cover(own), _shifted(cover(other), len(own)))
    return found


def _meetings(least: float):
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(batches, "space", "low", "high"):
            low, high = group.low.iloc[0], group.high.iloc[0]
            group = group.sort_values("part", kind="stable")
            first = int((group["part"] == low).sum())
            if len(group) < 2 or (low != high and first in (0, len(group))):
                continue
            x, ids = unit(group.embedding), group.id.to_numpy()
            weight = group.copies.to_numpy()
            found = meet(x, None, weight, least) if low == high else meet(x[:first], x[first:], weight, least)
            linked = np.flatnonzero(found.links)
            roots = np.array([found.find(int(k)) for k in linked], dtype=np.int64)
            yield pd.DataFrame({"id": ids[linked], "links": found.links[linked], "other": ids[roots]})

    return walk


def usable(vector: str = "embedding"):
    """True for vectors that are not null, empty or zero and hold finite numbers only."""
    good = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce(F.forall(vector, good) & F.exists(vector, lambda v: v != 0), F.lit(False))


def _parts(distinct: DataFrame, least: float) -> DataFrame:
    """Deal each space's vectors into parts; one row per vector and meeting."""
    large = {r.space: r.n for r in distinct.groupBy("space").agg(F.count("*").alias("n")).where(F.col("n") > CELL).collect()}
    if not large:
        return distinct.withColumns({"part": F.lit(0), "low": F.lit(0), "high": F.lit(0)})
    rate = min(1.0 / CELL, PIVOTS / sum(large.values()))
    chosen = F.pmod(F.xxhash64("id", F.lit(21)), F.lit(1 << 30)) < int(rate * (1 << 30))
    rows = distinct.where(F.col("space").isin(list(large)) & chosen).select("space", "id", "embedding").toPandas().sort_values("id")
    pivots = {space: unit(g.embedding) for space, g in rows.groupby("space")}

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell, far = np.zeros(len(batch), dtype=np.int32), np.zeros(len(batch))
            for space, at in batch.groupby("space").indices.items():
                if space in pivots:
                    apart = distance(unit(batch.embedding.iloc[at]) @ pivots[space].T)
                    cell[at], far[at] = apart.argmin(axis=1), apart.min(axis=1)
            yield batch.assign(cell=cell, far=far)

    placed = stored(distinct.mapInPandas(near, f"{_schema(distinct)}, cell int, far double"), "cells")
    cells = placed.where(F.col("space").isin(list(large))).groupBy("space", "cell").agg(F.count("*").alias("n"), F.max("far").alias("radius")).collect()
    plan: dict[str, list[tuple[int, float, int, int]]] = {}
    for r in sorted(cells, key=lambda r: (r.space, r.cell)):
        known = plan.setdefault(r.space, [])
        start = known[-1][2] + known[-1][3] if known else 0
        known.append((r.cell, r.radius, start, -(-r.n // CELL)))
    reach = float(distance(np.float64(least))) + SLACK

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, meets = np.zeros(len(batch), dtype=np.int32), [[0]] * len(batch)
            for space, at in batch.groupby("space").indices.items():
                if space not in plan:
                    continue
                x, rows = unit(batch.embedding.iloc[at]), plan[space]
                centers = pivots.get(space)
                ids = batch.id.to_numpy()[at]
                by_cell = {cell: (start, count) for cell, _, start, count in rows}
                for k, row in enumerate(at):
                    start, count = by_cell[batch.cell.iloc[row]]
                    parts[row] = start + ids[k] % count
                apart = distance(x @ centers.T) if centers is not None else np.zeros((len(at), 1))
                for k, row in enumerate(at):
                    meets[row] = [p for cell, radius, start, count in rows if apart[k, cell] <= radius + reach for p in range(start, start + count)]
            yield batch.drop(columns=["cell", "far"]).assign(part=parts, meets=meets)

    dealt = placed.mapInPandas(deal, f"{_schema(distinct)}, part int, meets array<int>").withColumn("with", F.explode("meets"))
    return dealt.withColumns({"low": F.least("part", "with"), "high": F.greatest("part", "with")}).drop("meets", "with")


def _content(space: Column) -> Column:
    """Equal for vectors of one space with equal numbers."""
    return F.concat_ws(":", space, F.sha2(F.array_join("embedding", ","), 256))


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def near_vectors(vectors: DataFrame, least: float = LEAST) -> DataFrame:
    """Links of each vector: vec_id, n_links, component_id, kept.

    Vectors of one label and length are linked from a cosine of ``least`` on.
    Null labels and vectors that are null, zero or hold null or non-finite
    numbers are linked with nothing.  Equal vectors collapse to one with a
    number of copies, so copies are counted without being paired.
    """
    space = F.concat_ws(":", F.col("label").cast("string"), F.size("embedding").cast("string"))
    good = vectors.where(F.col("label").isNotNull() & usable()).select("vec_id", space.alias("space"), "embedding")
    good = good.withColumn("same", _content(F.col("space")))
    classes = good.groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("space").alias("space"), F.first("embedding").alias("embedding"))
    classes = stored(classes, "vectors")
    met = _parts(classes.drop("same"), least).repartition("space", "low", "high").sortWithinPartitions("space", "low", "high")
    found = stored(met.mapInPandas(_meetings(least), "id bigint, links bigint, other bigint"), "vector-links")
    joined = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (
        classes.select("same", "id", "copies")
        .join(counts, "id", "left")
        .join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    same = F.when(F.col("label").isNotNull() & usable(), _content(space))
    return vectors.select("vec_id", same.alias("same")).join(groups, "same", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "vec_id")).alias("kept"),
    )


def near_vector_table(spark, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(read_table(spark, root, "embeddings"))
