"""Toxicity of texts, by their most toxic passages.

Labelled texts give each word log-odds between toxic and clean texts, with a
Dirichlet prior that follows the word's frequency in both.  Words whose odds are
not clear count slightly against toxicity.  A scan in linear time then finds every
passage whose sum no shorter or longer one exceeds.  Passage scores follow an
extreme-value distribution in clean text, which turns the passages of a text into
one measure of surprise; labelled texts map that to a probability.

The model has a fixed size and is learnt from a bounded sample of labelled rows.
All documents are scored, whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.frames import stored
from eventflow.llm.words import Words, slices

SAMPLE_ROWS = 50_000
BUCKETS = 1 << 18
PRIOR_TEXTS = 20.0
CLEAR = 2.6  # standard errors
AGAINST = 0.02

#: Capital letters count as small ones, punctuation as a blank.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes() % np.uint64(BUCKETS)).astype(np.int64)


def log_odds(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int) -> np.ndarray:
    """Score of each word from the texts of either label that have it: log-odds
    less ``CLEAR`` standard errors, or ``-AGAINST`` where nothing is left."""
    prior = PRIOR_TEXTS * (clean + toxic + 1) / (n_clean + n_toxic + 1) + 0.01
    t, c = toxic + prior, clean + prior
    rest_t = np.maximum(n_toxic + PRIOR_TEXTS - t, 0.5)
    rest_c = np.maximum(n_clean + PRIOR_TEXTS - c, 0.5)
    odds, error = np.log(t / rest_t) - np.log(c / rest_c), np.sqrt(1 / t + 1 / c)
    return np.where(odds > CLEAR * error, odds - CLEAR * error, -AGAINST)


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs ``(start, end, sum)`` of a list of scores.

    Each run has a positive sum that no run within it or around it exceeds, and
    runs do not overlap (Ruzzo and Tompa's algorithm).
    """
    out: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum up to the end
    total, last = 0.0, 0
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    for i in np.flatnonzero(scores > 0).tolist():
        start, before, upto = i, float(sums[i]), float(sums[i + 1])
        while True:
            k = len(out) - 1
            while k >= 0 and out[k][2] >= before:
                k -= 1
            if k < 0 or out[k][3] >= upto:
                break
            start, before = out[k][0], out[k][2]
            del out[k:]
        out.append((start, i + 1, before, upto))
    return [(a, b, upto - before) for a, b, before, upto in out]


@dataclass(frozen=True)
class Model:
    scores: np.ndarray
    decay: float = 1.0  # of the passage scores in clean text
    rate: float = 1.0
    bias: float = 0.0
    slope: float = 1.0

    def surprise(self, texts: pa.Array) -> np.ndarray:
        """Minus the log of the chance that clean text of this length has such passages."""
        out = np.zeros(len(texts))
        for at, part in slices(texts):
            words = Words(part, _FOLD)
            scores = self.scores[_buckets(words)]
            hits = words.total(scores > 0)
            for d in np.flatnonzero(hits):
                own = scores[words.first[d] : words.first[d + 1]]
                found = np.array([s for _, _, s in passages(own)])
                expected = self.rate * len(own) / np.exp(np.minimum(self.decay * found, 700)).sum()
                out[at + d] = -np.log(-np.expm1(-expected)) if expected > 1e-12 else -np.log(expected + 1e-300)
        return out

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + self.slope * surprise, -30, 30)))


def _decay(scores: np.ndarray, counts: np.ndarray) -> float:
    """The positive root of ``sum(share * exp(decay * score)) = 1``."""
    share = counts / max(counts.sum(), 1)
    low, high = 0.0, 50.0
    if (share * scores).sum() >= 0 or not (scores[counts > 0] > 0).any():
        return 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(np.minimum(middle * scores, 500))).sum() < 1 else (low, middle)
    return max(low, 1e-3)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Bias and slope by Newton steps, with a weak pull towards slope 0."""
    at, rows = np.zeros(2), np.stack([np.ones_like(x), x], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (y - p) - 1e-3 * at
        at = at + np.clip(np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), slope), -5, 5)
    return float(at[0]), max(0.0, float(at[1]))


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Model:
    """Learn from up to ``SAMPLE_ROWS`` rows of ``labels``, chosen by a hash of the id.

    Rows with a null id or label are left out.  Without any labelled text, or with
    one label only, every text gets the same probability.
    """
    own = labels.select(F.col(id).alias("id"), F.col(toxic).cast("int").alias("toxic")).dropna()
    own = own.orderBy(F.xxhash64("id"), "toxic").limit(SAMPLE_ROWS)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(own), "id").select("text", "toxic")
    rows = stored(rows, "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, BUCKETS + 1), np.int64)  # texts by label and all words of clean ones; last: texts
        for batch in batches:
            for at, part in slices(batch["text"]):
                label = np.asarray(batch["toxic"][at : at + len(part)]) == 1
                words = Words(part, _FOLD)
                buckets, owner = _buckets(words), words.document()
                once = np.unique(owner * BUCKETS + buckets)
                for k in (0, 1):
                    sums[k, :BUCKETS] += np.bincount(once[label[once // BUCKETS] == k] % BUCKETS, minlength=BUCKETS)
                    sums[k, BUCKETS] += (label == k).sum()
                sums[2, :BUCKETS] += np.bincount(buckets[~label[owner]], minlength=BUCKETS)
        seen = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch([pa.array(seen), *(pa.array(s[seen]) for s in sums)], ["bucket", "clean", "toxic", "words"])

    schema = "bucket long, clean long, toxic long, words long"
    table = rows.mapInArrow(count, schema).groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "words"))).toArrow()
    sums = np.zeros((3, BUCKETS + 1))
    sums[:, table["bucket"].to_numpy()] = [table[c].to_numpy() for c in ("clean", "toxic", "words")]
    clean, toxic_, words = sums[:, :BUCKETS]
    scores = log_odds(clean, toxic_, sums[0, -1], sums[1, -1]) if sums[0, -1] and sums[1, -1] else np.full(BUCKETS, -AGAINST)
    model = Model(scores.astype(np.float32), _decay(scores, words))

    labelled = rows.select(surprise(model, F.col("text")).alias("x"), "toxic").toArrow()
    x, y = labelled["x"].to_numpy(), labelled["toxic"].to_numpy() == 1
    return Model(model.scores, model.decay, model.rate, *_logistic(x, y)) if len(x) else model


def surprise(model: Model, text: Column) -> Column:
    return F.arrow_udf(lambda texts: pa.array(model.surprise(texts)), "double")(text)


def toxicity(model: Model, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic.  Null, empty and blank texts
    get that of a text without toxic words."""
    return F.arrow_udf(lambda texts: pa.array(model.probability(model.surprise(texts))), "double")(text)
