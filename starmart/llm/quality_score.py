"""Scoring documents for quality from simple statistics of their texts.

The statistics go through random Fourier features, which stand for a Gaussian
kernel.  A ridge regression on them is fitted by its normal equations, summed
over the partitions; then the raw scores are turned into probabilities by
isotonic regression on rows that the ridge has not seen."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.partial_sums import summed
from starmart.operators.materialize import materialize

STATISTICS = (
    "words", "distinct_words", "letters_per_word", "words_per_line", "repeated_lines",
    "capitals", "digits", "stops", "marks", "symbols", "other_bytes",
)
_KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:", "marks": b"!?\"'()-", "symbols": b"#*$%&|<>=_~^{}[]\\/@+`"}
_KIND_OF = np.array([[c in chars for chars in _KINDS.values()] + [c >= 128] for c in range(256)], float)


def statistics(text: str | None) -> np.ndarray:
    """STATISTICS of a text: its length as a logarithm, the others as shares or
    means.  A text without words has zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    if not words:
        return np.zeros(len(STATISTICS))
    letters = sum(map(len, words))
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KIND_OF / letters
    shape = [np.log1p(len(words)), len(set(words)) / len(words), np.log1p(letters / len(words)), np.log1p(len(words) / len(lines)), 1 - len(set(lines)) / len(lines)]
    return np.concatenate([shape, kinds])


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    turns: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray = None
    share: np.ndarray = None

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((x - self.mean) / self.spread @ self.turns + self.shifts)
        return np.hstack([np.ones((len(x), 1)), waves * np.sqrt(2 / len(self.shifts))])

    def raw_score(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw_score(x), self.raw, self.share), 0, 1)


def isotonic(x: np.ndarray, n: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of positives that never fall as x rises, closest to those seen:
    neighbours out of order are pooled.  ``x`` ascends."""
    pools: list[list[float]] = []
    for at, count, yes in zip(x, n, positive):
        pools.append([at * count, count, yes])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([a / n for a, n, _ in pools]), np.array([yes / n for _, n, yes in pools])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.values.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_quality(labelled: DataFrame, features: int = 256, width: float = 3.0, ridge: float = 1e-3, seed: int = 0) -> QualityModel:
    """Fits a model to rows of ``statistics`` and ``label`` (0 or 1); rows with
    ``calibrate`` are kept for the isotonic step.

    Without rows every score is 0.5; with labels of one kind only, that one."""
    known = labelled.select("statistics", F.col("label").cast("double").alias("label"), "calibrate").filter("label is not null")
    fitting = known.filter("not calibrate")
    size = len(STATISTICS)
    moments = fitting.select(*(f(F.get("statistics", F.lit(i))).alias(f"{f.__name__}{i}") for i in range(size) for f in (F.avg, F.stddev_pop))).first()
    mean = np.array([moments[f"avg{i}"] or 0.0 for i in range(size)])
    spread = np.array([moments[f"stddev_pop{i}"] or 1.0 for i in range(size)])
    chance = np.random.default_rng(seed)
    model = QualityModel(mean, spread, chance.normal(0, 1 / width, (size, features)), chance.uniform(0, 2 * np.pi, features), np.zeros(features + 1))

    def equations(batches):
        total = np.zeros((features + 2, features + 1))
        for batch in batches:
            x = model.features(_matrix(batch.column("statistics")))
            total[:-1] += x.T @ x
            total[-1] += batch.column("label").to_numpy() @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["row", "values"])

    sums = summed(fitting.mapInArrow(equations, "row int, values array<double>"))
    if not sums or not sums[0][0]:
        model.raw, model.share = np.array([0.0]), np.array([0.5])
        return model
    left = np.array([sums[i] for i in range(features + 1)])
    model.weights = np.linalg.solve(left + ridge * left[0, 0] * np.eye(features + 1) / features, sums[features + 1])

    @F.pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(model.raw_score(np.stack(x.to_numpy())))

    # Scores lie near 0 to 1: steps of a ten-thousandth bound what is collected.
    step = F.round(F.least(F.greatest(raw("statistics"), F.lit(-1.0)), F.lit(2.0)), 4)
    seen = known.filter("calibrate").groupBy(step.alias("x")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("positive")).orderBy("x").collect()
    seen = seen or [(0.0, 1, 0.0), (1.0, 1, 1.0)]
    model.raw, model.share = isotonic(*(np.array(c, float) for c in zip(*seen)))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, label: str, learn: Column, calibrate: Column) -> DataFrame:
    """``score`` (0 to 1) for every document: how likely its ``label`` is 1.

    The model learns from documents with a label for which ``learn`` holds;
    those for which ``calibrate`` holds too serve the isotonic step.  Both are
    conditions on doc_id.  Only texts enter a score; a NULL text is as an
    empty one.  All rows are scored, repeated ones and those without a doc_id
    too; a label given twice counts twice."""

    def measure(batches):
        for batch in batches:
            rows = [statistics(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    measured = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(measure, "doc_id bigint, statistics array<double>")
    measured = materialize(measured, "statistics")
    known = measured.join(labels.select("doc_id", F.col(label).alias("label")), "doc_id").filter(learn)
    model = fit_quality(known.withColumn("calibrate", calibrate))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x.to_numpy())))

    return measured.select("doc_id", score("statistics").alias("score"))
