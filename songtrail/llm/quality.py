"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short row of transformed statistics.  Each class keeps its
mean and a covariance shrunk towards the pooled one and towards its diagonal;
the score is the logistic of the difference of the two Gaussian log-densities,
computed from Cholesky factors that are inverted once when the model is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songtrail.llm.common import held_out, labelled_sample, sigmoid, slices
from songtrail.sources.tables import read_table

SAMPLE_ROWS = 12_000

# Classes of byte values whose shares describe a text.
CLASSES = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" ",
    "line": b"\n",
    "sentence": b".,;:",
    "shout": b"!?",
    "symbol": b"#$%&*+/<=>@\\^_`{|}~",
    "beyond": bytes(range(128, 256)),
}
CLASS_OF = np.full(256, len(CLASSES), dtype=np.uint8)
for _number, _members in enumerate(CLASSES.values()):
    CLASS_OF[list(_members)] = _number


def statistics(text: str | None) -> list[float]:
    """Shares as logarithms, counts as logarithms, ratios as they are; empty texts give a defined row."""
    raw = (text or "").encode(errors="replace")
    shares = np.bincount(CLASS_OF[np.frombuffer(raw, dtype=np.uint8)], minlength=len(CLASSES) + 1) / (len(raw) or 1)
    words = raw.split()
    lines = raw.split(b"\n")
    n = len(words) or 1
    return [
        *np.log(shares[:-1] + 1e-3),
        np.log1p(len(words)),
        np.log1p(len(raw) / n),
        len(set(words)) / n,
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)),
    ]


@dataclass
class Gaussian:
    mean: np.ndarray
    whiten: np.ndarray  # inverse of the covariance's Cholesky factor
    constant: float  # log prior minus half the covariance's log determinant

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass
class QualityModel:
    good: Gaussian
    poor: Gaussian

    def score(self, texts: pd.Series) -> pd.Series:
        x = np.array([statistics(t) for t in texts], dtype=np.float64).reshape(len(texts), -1)
        if not len(x):
            return pd.Series(dtype="float64")
        return pd.Series(sigmoid(self.good.log_density(x) - self.poor.log_density(x)), index=texts.index)


def fit_rows(x: np.ndarray, y: np.ndarray, shrink: float = 0.1, ridge: float = 0.02) -> QualityModel:
    """Class covariances, each mixed with the pooled one and with a multiple of the diagonal."""
    width = x.shape[1]
    spread = np.cov(x, rowvar=False) + 1e-6 * np.eye(width) if len(x) > 1 else np.eye(width)

    def gaussian(rows: np.ndarray) -> Gaussian:
        own = np.cov(rows, rowvar=False) if len(rows) > 1 else spread
        mixed = (1 - shrink) * own + shrink * spread
        mixed = (1 - ridge) * mixed + ridge * np.diag(np.diag(spread))
        factor = np.linalg.cholesky(mixed)
        prior = np.log((len(rows) + 1) / (len(x) + 2))
        return Gaussian(
            rows.mean(axis=0) if len(rows) else np.zeros(width),
            np.linalg.inv(factor),
            float(prior - np.log(np.diag(factor)).sum()),
        )

    return QualityModel(gaussian(x[y == 1]), gaussian(x[y != 1]))


def fit(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> QualityModel:
    """Train on about ``limit`` labelled texts outside the held-out third; only their statistics leave the tasks."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "y": batch.label, "x": [statistics(t) for t in batch.text]})

    sample = labelled_sample(docs, labels, "quality", limit)
    rows = sample.mapInPandas(measure, "doc_id bigint, y int, x array<double>").toPandas().sort_values("doc_id")
    width = len(statistics(""))
    return fit_rows(np.array(rows.x.tolist(), dtype=np.float64).reshape(-1, width), rows.y.to_numpy())


def quality(text: Column, model: QualityModel) -> Column:
    """Probability, 0 to 1, that the whole text is of good quality; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.concat([model.score(part) for part in slices(texts)] or [pd.Series(dtype="float64")])

    return score(text)


def score_documents(spark, root: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from 0.5)."""
    docs = read_table(spark, root, "documents")
    model = fit(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), quality(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
