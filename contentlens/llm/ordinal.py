"""Cumulative-link ordinal regression on hashed text features.

One weight vector scores a text; ordered thresholds on that score separate the grades:
P(grade <= k) = sigmoid(threshold_k - score).  With G grades there are G - 1 thresholds.
"""

from __future__ import annotations

import dataclasses
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash range of the features.
FEATURES = 1 << 20
#: Labelled rows to fit on, taken in a fixed random order; they and their features pass through the driver.
SAMPLE_ROWS = 8000
#: A feature gets a weight if its correlation with the grade is as many standard errors from zero, so that
#: more ratings let rarer words count.  What it adds to the fit must then outweigh as many errors of its slope.
ERRORS, SPARSITY = 4.0, 0.3
#: Words whose weights a task remembers; common words come early.
REMEMBERED_WORDS = 200_000

_MARKS = re.compile(rb"[\x21-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]+")
_SHAPE = bytes(
    65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c >= 128 else 48 if 48 <= c <= 57 else c for c in range(256)
)
_RUNS = re.compile(rb"(.)\1+", re.DOTALL)
_REPEAT = zlib.crc32(b"repeated word") % FEATURES


def _word_features(word: bytes) -> tuple[int, ...]:
    """Features of a white-space separated word: its lower-cased letters, how they begin, and its shape.

    The shape writes letters as ``A`` or ``a`` and digits as ``0``, each run once, and
    keeps punctuation; longer words add their first five bytes, which inflected and
    compound forms share.
    """
    bare = _MARKS.sub(b"", word).lower()
    found = [b"s" + _RUNS.sub(rb"\1", word.translate(_SHAPE))]
    if bare:
        found.append(b"w" + bare)
    if len(bare) > 5:
        found.append(b"p" + bare[:5])
    return tuple(zlib.crc32(x) % FEATURES for x in found)


def _repeats(words: list[bytes]) -> int:
    return sum(map(bytes.__eq__, words, words[1:]))


def _features(data: bytes, density: bool) -> tuple[list[int], list[float]]:
    """Sparse features of a whole text: each one's share of the words, or its number of distinct words."""
    words = data.split()
    totals: Counter[int] = Counter({_REPEAT: _repeats(words)}) if density and words else Counter()
    for word, count in Counter(words).items():
        for feature in _word_features(word):
            totals[feature] += count if density else 1
    scale = len(words) if density else 1
    return list(totals), [total / scale for total in totals.values()]


@dataclasses.dataclass(frozen=True)
class OrdinalModel:
    """Grades in ascending order, the thresholds between them and the weights of the features."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: dict[int, float]
    density: bool


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_grades(
    rows: np.ndarray, features: np.ndarray, values: np.ndarray, grades: np.ndarray, density: bool,
    penalty: float = 1e-3, steps: int = 300,
) -> OrdinalModel:
    """Fit weights and ordered thresholds by proximal gradient ascent on the penalised likelihood.

    ``rows``, ``features`` and ``values`` list the non-zero entries of the feature matrix,
    ``grades`` the grade of each row.  Only features that clearly vary with the grade are
    used, each scaled to unit variance.
    """
    levels, grade = np.unique(grades, return_inverse=True)
    n, k = len(grades), len(levels)
    if k < 2:
        return OrdinalModel(tuple(map(float, levels)), (), {}, density)
    centred = grade - grade.mean()
    size = {"minlength": FEATURES}
    mean = np.bincount(features, values, **size) / n
    deviation = np.sqrt(np.maximum(np.bincount(features, values**2, **size) / n - mean**2, 1e-18))
    correlation = np.abs(np.bincount(features, values * centred[rows], **size)) / n / deviation / centred.std()
    used = np.flatnonzero((correlation > ERRORS / n**0.5) & (deviation > 1e-8))
    kept = np.isin(features, used)
    rows, place = rows[kept], np.searchsorted(used, features[kept])
    values = values[kept] / deviation[used][place]

    below = np.array([(grade <= j).mean() for j in range(k - 1)])
    point = np.append(np.zeros(len(used)), np.log(below / (1 - below)))
    speed, power = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        weights, thresholds = point[: len(used)], point[len(used) :]
        score = np.bincount(rows, values * weights[place], minlength=n)
        upper = _sigmoid(np.append(thresholds, np.inf)[grade] - score)
        lower = _sigmoid(np.append(-np.inf, thresholds)[grade] - score)
        chance = np.maximum(upper - lower, 1e-12)
        slope = np.empty_like(point)
        pull = np.bincount(place, values * (upper + lower - 1)[rows], minlength=len(used))
        slope[: len(used)] = pull / n - penalty * weights
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope[len(used) :] = (np.bincount(grade, up, k)[:-1] - np.bincount(grade, down, k)[1:]) / n
        speed = 0.9 * speed + 0.1 * slope
        power = 0.99 * power + 0.01 * slope**2
        pace = 0.05 / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
        point = point + pace * speed / (1 - 0.9**step)
        shrunk = np.abs(point[: len(used)]) - pace[: len(used)] * SPARSITY * (upper + lower - 1).std() / n**0.5
        point[: len(used)] = np.sign(point[: len(used)]) * np.maximum(shrunk, 0)
        point[len(used) :] = np.sort(point[len(used) :])
    weights = point[: len(used)] / deviation[used]
    return OrdinalModel(
        tuple(map(float, levels)), tuple(map(float, point[len(used) :])), {x: w for x, w in zip(used.tolist(), weights.tolist()) if w}, density
    )


def learn_grades(docs: DataFrame, ratings: DataFrame, density: bool, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit a model to rated documents.

    ``docs`` has doc_id and text, ``ratings`` doc_id and grade, where higher is more.  At
    most ``sample_rows`` ratings are used; null ids and grades are ignored.  ``density``
    tells whether a feature counts by its share of the text or by the distinct words that
    show it.
    """
    chosen = ratings.where("doc_id is not null and grade is not null").select(
        F.col("doc_id").alias("rated"), F.col("grade").cast("double").alias("grade")
    )
    chosen = chosen.orderBy(F.xxhash64("rated"), "rated", "grade").limit(sample_rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_features(x.as_py() or b"", density) for x in batch.column(0)]
            yield pa.record_batch({
                "features": pa.array([x for x, _ in found], pa.list_(pa.int32())),
                "values": pa.array([x for _, x in found], pa.list_(pa.float32())),
                "grade": batch.column(1),
            })

    rated = docs.join(F.broadcast(chosen), docs["doc_id"] == F.col("rated"))  # at most sample_rows ids
    table = rated.select(F.col("text").cast("binary"), "grade").mapInArrow(
        extract, "features array<int>, values array<float>, grade double"
    ).toArrow()
    lists = table["features"].combine_chunks()
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    values = table["values"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return fit_grades(rows, lists.flatten().to_numpy(), values, table["grade"].to_numpy(), density)


def grade_texts(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Grade every whole text; returns ``doc``, the row as a struct, with ``expected_grade`` and ``tail``.

    ``tail`` lists the chance of reaching each grade above the lowest.  Null and empty
    texts have no features and score 0.  A model fitted on one grade expects that grade;
    one fitted on no rows expects null.
    """
    given = docs.select(F.struct("*").alias("doc"), F.col(text).cast("binary").alias("data"))
    weights, density = model.weights, model.density
    grades, thresholds = np.array(model.grades), np.array(model.thresholds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for i, data in enumerate(batch.column(1)):
                words = (data.as_py() or b"").split()
                distinct = set(words)
                new = distinct.difference(known)
                for word in new:
                    known[word] = sum(weights.get(x, 0.0) for x in _word_features(word))
                if density and words:
                    total = sum(map(known.__getitem__, words)) + weights.get(_REPEAT, 0.0) * _repeats(words)
                    scores[i] = total / len(words)
                else:
                    scores[i] = math.fsum(map(known.__getitem__, distinct))
                if len(known) > REMEMBERED_WORDS:
                    for word in new:
                        del known[word]
            tail = _sigmoid(scores[:, None] - thresholds[None, :])
            expected = grades[0] + tail @ np.diff(grades) if len(grades) else [None] * len(scores)
            yield pa.record_batch({
                "doc": batch.column(0),
                "expected_grade": pa.array(expected, pa.float64()),
                "tail": pa.array(list(tail), pa.list_(pa.float64())),
            })

    return given.mapInArrow(score, f"doc {given.dtypes[0][1]}, expected_grade double, tail array<double>")
