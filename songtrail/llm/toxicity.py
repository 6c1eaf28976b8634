"""Toxicity scores from boosted trees over a few dense features of the whole text.

The features are densities of a learned lexicon, how close its words stand to
second-person words, capitals, punctuation and obfuscated spellings.  The
lexicon holds words and word beginnings that labelled toxic texts use far more
often than others; one half of the labelled sample gives the lexicon, the other
half trains the trees, and out-of-fold margins calibrate the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songtrail.llm.boosting import Isotonic, Trees, fit_isotonic, fit_trees
from songtrail.llm.common import held_out, labelled_sample, slices
from songtrail.sources.tables import read_table

REJECT_AT = 0.7
SAMPLE_ROWS = 12_000
LEXICON_SIZE = 4_000

# Second-person words of the languages the corpus is written in.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro".split()
)
# Characters that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
SYMBOLS = re.compile(r"[^\w]|_|\d")
PLAIN = re.compile(r"\w+")


def stems(word: str) -> list[str]:
    """The word itself and its beginnings of four to six letters."""
    return [f"{word}$", *(word[:k] for k in (4, 5, 6) if len(word) >= k)]


def plain_words(text: str | None) -> list[str]:
    return PLAIN.findall((text or "").lower())


class Memory(dict):
    """Remembers a function of words; starts anew when it holds too many."""

    MOST = 300_000

    def __init__(self, of):
        super().__init__()
        self.of = of

    def __missing__(self, word: str) -> float:
        if len(self) >= self.MOST:
            self.clear()
        found = self[word] = self.of(word)
        return found


class Features:
    """Turns a text into its feature row."""

    NEAR = 5

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.plain = Memory(self.weight)
        self.disguised = Memory(self.hidden)

    def weight(self, word: str) -> float:
        return max((self.lexicon.get(s, 0.0) for s in stems(word)), default=0.0)

    def hidden(self, token: str) -> float:
        """Lexicon weight of a spelling with symbols or digits among its letters."""
        core = token.strip(".,;:!?\"'()[]{}*#%&$|-")
        if len(core) < 3 or not SYMBOLS.search(core) or not any(c.isalpha() for c in core):
            return 0.0
        return max(self.weight(core.translate(DISGUISE)), self.weight(SYMBOLS.sub("", core)))

    def __call__(self, text: str | None) -> list[float]:
        text = text or ""
        lower = text.lower()
        words = PLAIN.findall(lower)
        n = len(words) or 1
        weights = np.fromiter(map(self.plain.__getitem__, words), dtype=np.float64, count=len(words))
        strong = np.flatnonzero(weights >= 3.0)
        near = 0
        for k in strong:
            near += not SECOND_PERSON.isdisjoint(words[max(0, k - self.NEAR) : k + self.NEAR + 1])
        tokens = lower.split()
        disguised = np.fromiter(map(self.disguised.__getitem__, tokens), dtype=np.float64, count=len(tokens))
        letters = np.frombuffer(text.encode(errors="replace"), dtype=np.uint8)
        length = len(text) or 1
        return [
            weights.sum() / n * 100,
            np.count_nonzero(weights) / n * 100,
            len(strong) / n * 100,
            float(len(strong)),
            float(weights.max(initial=0.0)),
            float(len({words[k] for k in strong})),
            near / n * 100,
            np.count_nonzero(disguised) / n * 100,
            float(disguised.max(initial=0.0)),
            np.count_nonzero((letters >= 65) & (letters <= 90)) / length,
            (text.count("!") + text.count("?")) / length,
            float(np.log1p(len(words))),
        ]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: Trees
    curve: Isotonic

    def score(self, texts: pd.Series) -> pd.Series:
        features = Features(self.lexicon)
        x = np.array([features(t) for t in texts], dtype=np.float64).reshape(len(texts), -1)
        return pd.Series(self.curve(self.trees.margin(x)) if len(x) else np.zeros(0), index=texts.index)


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Stems with their log-odds for toxic texts, by the number of texts that use them.

    Counted in Spark over the distinct stems of each text; only stems that at
    least five toxic texts use and that lean clearly to toxic ones come back,
    the ``size`` heaviest of them.
    """
    spell = F.udf(lambda text: sorted({s for w in set(plain_words(text)) for s in stems(w)}), "array<string>")
    totals = sample.agg(F.sum("label").alias("bad"), F.count("*").alias("all")).first()
    bad, good = (totals.bad or 0) + 1.0, (totals.all or 0) - (totals.bad or 0) + 1.0
    odds = F.log((F.col("bad") + 0.5) / bad) - F.log((F.col("all") - F.col("bad") + 0.5) / good)
    rows = (
        sample.select("label", F.explode(spell("text")).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("label").alias("bad"), F.count("*").alias("all"))
        .where("bad >= 5")
        .select("stem", odds.alias("weight"))
        .where("weight > 1.5")
        .orderBy(F.desc("weight"), "stem")
        .limit(size)
        .collect()
    )
    return {r.stem: r.weight for r in rows}


def fit(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> ToxicityModel:
    """Train on about ``limit`` labelled texts outside the held-out third."""
    sample = labelled_sample(docs, labels, "toxic", limit)
    half = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(2))
    lexicon = learn_lexicon(sample.where(half == 0))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features(lexicon)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "y": batch.label, "x": [features(t) for t in batch.text]})

    rows = sample.where(half == 1).mapInPandas(measure, "doc_id bigint, y int, x array<double>").toPandas()
    return fit_features(lexicon, rows.sort_values("doc_id"))


def fit_features(lexicon: dict[str, float], rows: pd.DataFrame, folds: int = 4) -> ToxicityModel:
    """Trees on all rows; the calibration curve from margins of trees that never saw the row."""
    if rows.empty:
        width = len(Features({})(""))
        rows = pd.DataFrame({"doc_id": [0], "y": [0], "x": [[0.0] * width]})
    x, y = np.array(rows.x.tolist(), dtype=np.float64), rows.y.to_numpy(dtype=np.float64)
    margin = np.zeros(len(x))
    for fold in range(min(folds, len(x))):
        out = np.arange(len(x)) % folds == fold
        margin[out] = (fit_trees(x[~out], y[~out]) if (~out).any() else fit_trees(x, y)).margin(x[out])
    return ToxicityModel(lexicon, fit_trees(x, y), fit_isotonic(margin, y))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Calibrated probability, 0 to 1, that the whole text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.concat([model.score(part) for part in slices(texts)] or [pd.Series(dtype="float64")])

    return score(text)


def score_documents(spark, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from 0.7)."""
    docs = read_table(spark, root, "documents")
    model = fit(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= REJECT_AT).cast("int").alias("predicted")
    )
