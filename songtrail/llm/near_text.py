"""Near-duplicate texts by a chosen-path set similarity join.

A text is the set of its word shingles.  Equal sets collapse to one.  Each set
then walks down several independent trees: at every node it follows the
branches named by a few selected minwise tokens, so that similar sets keep
meeting while others part.  Small nodes are compared exhaustively.  A large
node is compared with a few of its own members: what is close to one of them
stops there, the rest branches on, until no node is open.  What has met forms
families, and within these the full shingle sets decide every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songtrail.llm.common import runs, stored
from songtrail.llm.components import components
from songtrail.operators.util import broadcast_if_small
from songtrail.sources.tables import read_table

SIMILAR = 80  # per cent of the union that two sets must share
TOKENS = 64  # minwise tokens per set
TREES = 3
BRANCHES = 3  # tokens followed at the root; two further down
ROOTS = TREES * BRANCHES
NODE = 2048  # sets whose tokens are compared exhaustively; larger nodes branch on
PART = 512  # texts of a family whose full sets are compared at once
BROADCAST = 2_000_000  # family members, at 24 bytes each, that are broadcast; more are shuffled
PIVOTS = 16  # members, about, that a large node is compared with
# Agreeing tokens of 64: a pair may be similar; a member is as good as its
# pivot; a set may be similar to something that stopped at the pivot.  Sets at
# 80 % agree in 51 +- 3.2 tokens, so the first bound lies 4.7 deviations below.
MAYBE, SAME, NEARBY = 36, 48, 24

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SEED = np.random.default_rng(17)
FACTORS = _SEED.integers(1, 1 << 63, TOKENS, dtype=np.uint64) | np.uint64(1)
OFFSETS = _SEED.integers(1, 1 << 63, TOKENS, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; a shorter text is one shingle."""
    words = (text or "").encode(errors="replace").translate(LOWER).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(size, len(words))
    total = np.full(len(codes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = _mixed(total * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(codes) - width + 1 + k])
    return np.unique(total)


def tokens(members: np.ndarray) -> np.ndarray:
    """The set's minwise tokens, one for each of the fixed hash functions."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(members), 4096):
        hashed = (members[k : k + 4096, None] + OFFSETS) * FACTORS
        np.minimum(least, hashed.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def text_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, roots, marks); equal sets have equal keys, empty ones a null key.

    Roots are the whole tokens that the trees start from.  Marks are the lower
    halves of all tokens: enough to compare two sets and to branch further.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.text:
                found = shingles(text, size)
                if len(found):
                    least = tokens(found)
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), least[:ROOTS].tobytes(), least.astype(np.uint16).tobytes()))
                else:
                    rows.append((0, None, None, None))
            measured = pd.DataFrame(rows, columns=["n_shingles", "set_key", "roots", "marks"])
            measured.insert(0, "doc_id", batch.doc_id.to_numpy())
            yield measured

    schema = "doc_id bigint, n_shingles bigint, set_key binary, roots binary, marks binary"
    return docs.select("doc_id", "text").mapInPandas(measure, schema)


def _star(linked: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Links from each member of a component of the matrix to its smallest id."""
    group = np.arange(len(ids))
    while True:
        lower = np.where(linked, group[None, :], len(ids)).min(axis=1)
        lower = np.minimum(lower, group)
        lower = lower[lower]
        if (lower == group).all():
            break
        group = lower
    out = []
    for g in np.flatnonzero(np.bincount(group, minlength=len(ids)) > 1):
        members = ids[group == g]
        least = members.min()
        out += [(int(least), int(m)) for m in members if m != least]
    return out


def _deal(rows: DataFrame, node: str, most: int, pivot) -> DataFrame:
    """Split large nodes over several tasks, each with a copy of the node's pivots.

    ``rows`` has the node, its size ``n`` and an ``id``.  Adds ``part`` and
    ``pivot``.  Nodes of up to ``most`` rows stay whole and have no pivots.
    """
    parts = F.ceil(F.col("n") / most).cast("int")
    rows = rows.withColumn("parts", parts).withColumn("pivot", (F.col("parts") > 1) & pivot)
    one = F.array(F.pmod(F.xxhash64("id", F.lit(5)), F.col("parts")).cast("int"))
    where = F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(one)
    dealt = rows.withColumn("part", F.explode(where)).drop("parts")
    return dealt.repartition(node, "part").sortWithinPartitions(node, "part")


def _meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the tokens within each node; links, and the members a large node leaves open."""
    rows: list[tuple] = []
    for group in runs(batches, "path", "part"):
        if len(group) > 1:
            ids, path = group.id.to_numpy(), int(group.path.iloc[0])
            sketch = np.frombuffer(b"".join(group.marks), dtype=np.uint16).reshape(len(ids), TOKENS)
            if len(ids) <= 32:
                agree = (sketch[:, None, :] == sketch[None, :, :]).sum(axis=2)
            else:
                agree = np.zeros((len(ids), len(ids)), dtype=np.uint8)
                for column in sketch.T:
                    agree += column[:, None] == column[None, :]
            linked = agree >= MAYBE
            pivot = group["pivot"].to_numpy()
            if pivot.any():
                linked |= (agree >= NEARBY) & (pivot[:, None] | pivot[None, :])
                stays = ~pivot & (agree[:, pivot].max(axis=1) < SAME)
                rows += [(path, int(i), None) for i in ids[stays]]
            elif group.n.iloc[0] > NODE:
                rows += [(path, int(i), None) for i in ids]
            rows += [(None, a, b) for a, b in _star(linked, ids)]
        elif group.n.iloc[0] > NODE and not group["pivot"].iloc[0]:
            rows.append((int(group.path.iloc[0]), int(group.id.iloc[0]), None))
        if len(rows) > 50_000:
            yield _frame(rows)
            rows = []
    yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["path", "a", "b"]).astype({"path": "Int64", "a": "Int64", "b": "Int64"})


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between sets that met in a tree and may be similar, as stars.

    ``sets`` has id, roots and marks.  Loops until no large node is open; a round
    always closes at least the pivots, and dissimilar sets part quickly.  No set
    comes twice to a node: paths hash all that led there.  The first round has
    every set, so its joins are merges at every size; later ones have few.
    """
    marks = sets.select("id", "marks")
    roots = F.array(*(F.xxhash64(F.lit(k), F.substring("roots", 4 * k + 1, 4)) for k in range(ROOTS)))
    open_rows = sets.select("id", F.explode(roots).alias("path"))
    found = None
    while True:
        sizes = open_rows.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        if found is None:
            nodes = open_rows.join(sizes.hint("merge"), "path").join(marks.hint("merge"), "id")
        else:
            nodes = open_rows.join(sizes, "path")
        pivot = F.pmod(F.xxhash64("id", "path"), F.col("n")) < PIVOTS
        met = stored(_deal(nodes, "path", NODE, pivot).mapInPandas(_meet, "path bigint, a bigint, b bigint"), "met")
        links = met.where("b is not null").select("a", "b")
        found = links if found is None else found.unionByName(links)
        left = met.where("b is null").select(F.col("a").alias("id"), "path")
        if left.isEmpty():
            return found
        chosen = F.array(*(F.pmod(F.xxhash64("path", F.lit(k)), F.lit(TOKENS)).cast("int") for k in range(2)))
        deeper = left.join(marks, "id").withColumn("at", F.explode(F.array_distinct(chosen)))
        branch = F.xxhash64("path", "at", F.substring("marks", 2 * F.col("at") + 1, F.lit(2)))
        open_rows = stored(deeper.select("id", "marks", branch.alias("path")), "open")


def _confirm(size: int):
    """Links between the full shingle sets of each part of a family, as stars."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(batches, "family", "part"):
            ids = group.id.to_numpy()
            sets = [shingles(t, size) for t in group.text]
            links = _star(_linked(sets), ids)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return confirm


def _linked(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets share ``SIMILAR`` per cent of their union."""
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    shared = np.zeros((len(sets), len(sets)), dtype=np.int64)
    values, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(uses > 1) - 1
    columns = int(common[-1]) + 1 if len(values) else 0
    if len(sets) > 8 and columns <= 1 << 16:
        owner = np.repeat(np.arange(len(sets)), sizes)[uses[place] > 1]
        column = common[place[uses[place] > 1]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for first in range(0, columns, 4096):
            lo, hi = np.searchsorted(column, [first, first + 4096])
            holds = np.zeros((len(sets), 4096), dtype=np.float32)
            holds[owner[lo:hi], column[lo:hi] - first] = 1.0
            shared += (holds @ holds.T).astype(np.int64)
    else:
        for i in range(len(sets)):
            for j in range(i):
                if 100 * min(sizes[i], sizes[j]) >= SIMILAR * max(sizes[i], sizes[j]):
                    shared[i, j] = shared[j, i] = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
    return (100 * shared >= SIMILAR * (sizes[:, None] + sizes[None, :] - shared)) & (shared > 0)


def confirmed_groups(docs: DataFrame, families: DataFrame, size: int) -> DataFrame:
    """(node, component) of the texts in each family that true links join.

    A family beyond one task's size is compared part by part, each with some
    shared pivots.  If that leaves it in pieces, all but its largest piece are
    compared with the whole family, so no link is lost.
    """
    sizes = families.groupBy("component").agg(F.count("*").alias("n"))
    rows = families.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("family"), "n")
    # a few numbers per member spare the shuffle of all texts, as long as they are few enough
    rows = broadcast_if_small(stored(rows, "members"), BROADCAST)
    texts = stored(docs.select(F.col("doc_id").alias("id"), "text").join(rows, "id"), "families")
    pivot = F.pmod(F.xxhash64("id", F.lit(9)), F.col("n")) < PIVOTS
    confirm = _confirm(size)
    links = stored(_deal(texts, "family", PART, pivot).mapInPandas(confirm, "a bigint, b bigint"), "confirmed")
    groups = components(links)
    large = texts.where(F.col("n") > PART).drop("text")
    if large.isEmpty():
        return groups
    pieces = large.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("piece", F.coalesce("component", "id"))
    counts = pieces.groupBy("family", "piece").agg(F.count("*").alias("m"))
    main = counts.groupBy("family").agg(F.max_by("piece", F.struct("m", "piece")).alias("main"))
    rest = stored(pieces.join(main, "family").where("piece != main").select("id", "family"), "rest")
    if rest.isEmpty():
        return groups
    # deal the pieces in blocks, each against every part of its family; a text that meets itself there does no harm
    blocks = rest.groupBy("family").agg(F.ceil(F.count("*") / PART).cast("int").alias("blocks"))
    whole = texts.join(blocks, "family").withColumn("parts", F.ceil(F.col("n") / PART).cast("int"))
    own = lambda count, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(count)).cast("int")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    cell = lambda block, part: (block * F.col("parts") + part).alias("part")
    members = whole.withColumn("block", F.explode(every("blocks"))).select("family", "id", "text", cell(F.col("block"), own("parts", 5)))
    asked = whole.join(rest, ["family", "id"], "left_semi").withColumn("at", F.explode(every("parts")))
    asked = asked.select("family", "id", "text", cell(own("blocks", 6), F.col("at")))
    cells = members.unionByName(asked).repartition("family", "part").sortWithinPartitions("family", "part")
    return components(links.unionByName(cells.mapInPandas(confirm, "a bigint, b bigint")))


def near_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """Group of each text: doc_id, n_shingles, component_id, kept.

    Two texts are linked when their sets of ``size``-word shingles share
    ``SIMILAR`` per cent of their union; component_id is the smallest doc_id
    reachable over links and kept marks that document.  Texts without words
    are linked with nothing, and rows that repeat an id come back as often.
    Other columns are ignored.
    """
    sets = stored(text_sets(docs, size), "text-sets")
    named = sets.where("set_key is not null")
    firsts = stored(named.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("roots").alias("roots"), F.first("marks").alias("marks")), "distinct-sets")
    families = components(candidate_links(firsts))
    linked = confirmed_groups(docs, families, size)
    classes = firsts.select("set_key", "id").join(linked.withColumnRenamed("node", "id"), "id", "left")
    classes = classes.select("set_key", F.coalesce("component", "id").alias("component"))
    return sets.join(classes, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component", "doc_id")).alias("kept"),
    )


def near_duplicate_documents(spark, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), size=2)
