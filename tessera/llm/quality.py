"""Document quality by a regularised quadratic discriminant.

A document becomes a short vector of transformed statistics: how often it repeats words,
shouts, or strings symbols together. Each class is a normal distribution over these
vectors, with its covariance shrunk towards its diagonal, and the score is the logistic of
the difference in log-density. The moments of all labelled rows are summed on the
executors, so the fit sends a few hundred numbers to Spark's driver at any size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

FEATURES = ("length", "word_length", "repeats", "distinct", "upper", "symbols", "marked_words", "bars", "digits")
_SYMBOLS = re.compile(r"[^\w\s.,;:'\"()?-]")
_MARKED = re.compile(r"[^\w\s.,;:'\"()?|-](?:\s|$)")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_DIGITS = re.compile(r"[0-9]")


def _share(part: float, whole: float, usual: float) -> float:
    """Log-odds of a share, pulled towards its usual value where there is little text."""
    p = (part + 4 * usual) / (whole + 4)
    return float(np.log(p / (1 - p)))


def statistics(text: str | None) -> list[float]:
    """The values of FEATURES for a whole text; a null counts as empty."""
    text = text or ""
    words = text.split()
    n, size = len(words), len(text)
    same = sum(map(str.__eq__, words, words[1:]))
    return [
        np.log1p(n), np.log((size + 24) / (n + 4)), _share(same, max(n - 1, 0), 0.01),
        np.log((len(set(words)) + 4) / (n + 4)) + 0.1 * np.log1p(n),
        _share(len(_UPPER.findall(text)), size, 0.02), _share(len(_SYMBOLS.findall(text)), size, 0.003),
        _share(len(_MARKED.findall(text)), n, 0.01), _share(text.count("|"), n, 0.003),
        _share(len(_DIGITS.findall(text)), size, 0.003)]


@dataclass(frozen=True)
class Discriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, and constant of the
    log-density (with the log of the class's share of the labels)."""
    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        logs = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1)
                for m, w, c in zip(self.means, self.whiteners, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x) for every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": [statistics(t) for t in batch["text"]]})
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, x array<double>")


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on every row of ``labelled`` (x, label 0 or 1). The covariance of a class is
    (1 - shrinkage) of its own and shrinkage of its diagonal. A class without rows takes the
    moments of the other at three times the spread; without any rows all scores are even."""
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    x = [F.col("x")[i] for i in range(d)]
    rows = labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count(F.lit(1)), *[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    found = {}
    for label, n, *sums in rows:
        mean = np.array(sums[:d]) / n
        cov = np.zeros((d, d))
        for (i, j), s in zip(pairs, sums[d:]):
            cov[i, j] = cov[j, i] = s / n - mean[i] * mean[j]
        cov = (1 - shrinkage) * cov + (shrinkage * np.diag(np.diag(cov))) + 1e-3 * np.eye(d)
        found[label] = (mean, cov, n)
    if not found:
        found = {k: (np.zeros(d), np.eye(d), 1) for k in (0, 1)}
    for label in (0, 1):
        if label not in found:
            mean, cov, _ = found[1 - label]
            found[label] = (mean, 9 * cov, 1)
    total = sum(n for _, _, n in found.values())
    factors = [np.linalg.cholesky(found[k][1]) for k in (0, 1)]
    return Discriminant(
        np.array([found[k][0] for k in (0, 1)]), np.array([np.linalg.inv(f) for f in factors]),
        np.array([np.log(found[k][2] / total) - np.log(np.diag(f)).sum() for k, f in enumerate(factors)]))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out_fold: int | None = 2, folds: int = 4,
                   threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    Labels (doc_id, quality) are learnt only from documents outside ``held_out_fold``, the
    remainder of crc32(doc_id as text) by ``folds``; with None from all. Documents with
    several labels count once for each. Null and empty texts are scored like any other; rows
    without a doc_id are scored, never learnt from, and not held out.
    """
    scored = stored(with_statistics(docs))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    held = F.coalesce(fold == held_out_fold, F.lit(False)) if held_out_fold is not None else F.lit(False)
    marked = labels.select("doc_id", F.col("quality").alias("label")).where("doc_id is not null")
    model = fit(scored.where(~held).join(marked, "doc_id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["x"].tolist(), "f8").reshape(-1, len(FEATURES))
            yield batch[["doc_id", "held_out"]].assign(score=model.score(x))
    out = scored.select("doc_id", held.alias("held_out"), "x").mapInPandas(
        run, "doc_id bigint, held_out boolean, score double")
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that the classifier rejects. Rows without a doc_id cannot be
    named and stay; of rows that repeat a doc_id, all stay if any is accepted."""
    good = quality_scores(docs, labels, threshold=threshold).where("predicted = 1").select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi").unionByName(docs.where("doc_id is null")).select(docs.columns)
