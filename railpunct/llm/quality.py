"""Document quality from good and bad lines.

Every line is described by cheap counts of its characters and words and those
of the lines next to it. A linear-chain conditional random field labels the
lines of a document together; the probabilities that its lines are good,
weighted by their lengths, make the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.llm.text import WORD_BYTES, hash_words, text_chunks
from railpunct.llm.toxicity import fold

THRESHOLD = 0.3
"""Score from which a document counts as good."""
TRAINING_DOCUMENTS = 4000
"""Labelled documents of each class that the model is fitted on at most."""
TRAINING_LINES = 64
"""Longer training documents are fitted in parts of so many lines."""
STEPS, RATE, PENALTY = 300, 0.1, 1e-3


def _class_table() -> np.ndarray:
    """Letter, capital, digit, symbol and bar flags of each byte."""
    table = np.zeros((5, 256), np.uint8)
    for c in range(33, 127):
        table[0 if chr(c).isalpha() else 2 if chr(c).isdigit() else 3, c] = 1
    table[1, 65:91] = 1
    table[0, 192:] = 1  # first bytes of letters outside ASCII
    table[3, [ord(c) for c in ".,'"]] = 0
    table[4, [ord(c) for c in "|{}<>=\\\\_"]] = 1
    return table


_CLASSES = _class_table()


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, bytes, row) of all lines that are not blank, for texts in one buffer."""
    words, ranges = hash_words(data, offsets)
    solid = WORD_BYTES[data] != 0
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    begins, ends = breaks[:-1], breaks[1:]
    before = np.zeros((5, len(data) + 1), np.int32)
    for own, table in zip(before, _CLASSES):
        np.cumsum(table[data], out=own[1:])
    letters, capitals, digits, symbols, bars = (before[:, ends] - before[:, begins]).astype(np.float64)
    # Words that repeat one of the two before them in their text.
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    edges = offsets[offsets < len(data)]
    starts[edges] = solid[edges]
    starts = np.flatnonzero(starts)
    first, last = np.searchsorted(starts, begins), np.searchsorted(starts, ends)
    again = np.zeros(len(starts) + 1, np.int64)
    place = np.arange(len(words)) - np.repeat(ranges[:-1], np.diff(ranges))
    same = np.zeros(len(words), np.int64)
    same[1:] = (words[1:] == words[:-1]) & (place[1:] > 0)
    same[2:] |= (words[2:] == words[:-2]) & (place[2:] > 1)
    again[1:] = np.cumsum(same)
    count = last - first
    kept = count > 0
    n, size = np.maximum(count, 1), np.maximum(letters + digits + symbols, 1)
    own = np.stack(
        [symbols / size, capitals / size, digits / size, np.minimum(symbols / n, 3), np.minimum(bars / n, 2), (again[last] - again[first]) / n,
         np.log1p(count) / 5, np.minimum(size / n, 30) / 10, (count < 4).astype(float)], axis=1,
    )[kept]
    row = np.searchsorted(offsets, begins[kept], "right") - 1
    previous, following = np.zeros_like(own), np.zeros_like(own)
    joined = row[1:] == row[:-1]
    previous[1:][joined], following[:-1][joined] = own[:-1][joined], own[1:][joined]
    return np.hstack([np.ones((len(own), 1)), own, previous, following]), (ends - begins)[kept], row


def _step(message: np.ndarray, stay: float) -> np.ndarray:
    """What a line's log-odds say about the next line, given the weight of staying in a state."""
    return np.logaddexp(message + stay, 0) - np.logaddexp(message, stay)


def marginals(odds: np.ndarray, row: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of each line: of it and all before, from all after, and the sum of both.

    ``odds`` are the lines' own log-odds, ``row`` the document of each, in order.
    Documents advance together, one line at a time.
    """
    ahead, behind = odds.copy(), np.zeros(len(odds))
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    sizes = np.diff(np.append(starts, len(row)))
    longest_first = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[longest_first], sizes[longest_first]
    live = len(sizes)
    for k in range(1, sizes[0] if len(sizes) else 0):
        live = np.searchsorted(-sizes[:live], -k, "left")
        at = starts[:live] + k
        ahead[at] += _step(ahead[at - 1], stay)
        at = (starts + sizes)[:live] - 1 - k
        behind[at] = _step(behind[at + 1] + odds[at + 1], stay)
    return ahead, behind, ahead + behind


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_field(features: np.ndarray, row: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the features and of staying in a state, by gradient ascent on the likelihood of the lines' labels."""
    w, moments, squares = np.zeros(features.shape[1] + 1), 0.0, 0.0
    pairs = np.flatnonzero(row[1:] == row[:-1])
    for t in range(1, STEPS + 1):
        odds, stay = features @ w[:-1], w[-1]
        ahead, behind, both = marginals(odds, row, stay)
        slope = np.zeros_like(w)
        slope[:-1] = features.T @ (weight * (good - _sigmoid(both))) / weight.sum()
        if len(pairs):
            a, b = ahead[pairs], odds[pairs + 1] + behind[pairs + 1]
            alike = _sigmoid(stay + np.logaddexp(0, a + b) - np.logaddexp(a, b))
            slope[-1] = (weight[pairs] * ((good[pairs] == good[pairs + 1]) - alike)).sum() / weight.sum()
        slope -= PENALTY * w
        moments, squares = 0.9 * moments + 0.1 * slope, 0.99 * squares + 0.01 * slope**2
        w = w + RATE * (moments / (1 - 0.9**t)) / (np.sqrt(squares / (1 - 0.99**t)) + 1e-8)
    return w[:-1], float(w[-1])


class QualityModel:
    """A fitted field and the share of good documents, which is the score of a text without lines."""

    def __init__(self, weights: np.ndarray, stay: float, usual: float):
        self.weights, self.stay, self.usual = weights, stay, usual

    def scores(self, column: pa.Array) -> np.ndarray:
        out = np.full(len(column), self.usual)
        for first, data, offsets in text_chunks(column):
            features, size, row = line_features(data, offsets)
            good = _sigmoid(marginals(features @ self.weights, row, self.stay)[2])
            total = np.bincount(row, size, len(offsets) - 1)
            held = np.flatnonzero(total)
            out[first + held] = np.bincount(row, size * good, len(offsets) - 1)[held] / total[held]
        return out


def _training_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("text")):
            features, _, row = line_features(data, offsets)
            ids = batch.column("doc_id").take(pa.array(first + row))
            good = batch.column("quality").take(pa.array(first + row))
            yield pa.RecordBatch.from_arrays([ids, good, pa.array([x.tobytes() for x in features.astype(np.float32)], pa.binary())], ["doc_id", "quality", "features"])


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most TRAINING_DOCUMENTS texts of each class of ``doc_id, quality``; every line takes its document's label."""
    chosen = [labels.where(F.col("quality") == q).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for q in (0, 1)]
    lines = (
        documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
        .mapInArrow(_training_lines, "doc_id long, quality int, features binary").toArrow()  # bounded by the sample
    )
    bad, good = labels.agg(*[F.count_if(F.col("quality") == q) for q in (0, 1)]).first()
    usual = (good + 1) / (good + bad + 2)
    width = 1 + 3 * 9
    if not len(lines):
        return QualityModel(np.eye(1, width)[0] * np.log(usual / (1 - usual)), 0.0, usual)
    features = np.frombuffer(b"".join(lines["features"].to_pylist()), np.float32).reshape(-1, width).astype(np.float64)
    ids, quality = lines["doc_id"].to_numpy(), lines["quality"].to_numpy().astype(np.float64)
    new = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    place = np.arange(len(ids)) - np.repeat(new, np.diff(np.append(new, len(ids))))
    row = np.cumsum((place % TRAINING_LINES) == 0) - 1
    size = np.bincount(row)[row]  # long documents weigh no more than short ones
    return QualityModel(*fit_field(features, row, quality, 1 / size), usual)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row: 0 to 1, higher for good texts.

    Null, empty and blank texts get the share of good documents among the labels.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that reach ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column("text")) >= threshold))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents; those of fold 0 of 5 are held out from fitting."""
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(documents, labels.where(fold("doc_id", 5) != 0))
    return score_quality(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
