"""Score the quality of texts with learned subword embeddings.

Every word and every run of three and four characters within a word is hashed to a
row of an embedding table, and a word that repeats the one before it has a row of
its own; a document is the average of its rows, and a softmax on
top gives the probability of each label. Table and softmax are trained together by
stochastic gradient descent on a bounded sample of labelled documents.

With two labels, a document's score depends on its rows only through one number
each, so scoring needs a single small vector instead of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.llm.samples import distinct_sample
from fieldpay.llm.words import PIECE_BYTES, SPACE, buffer_of, mix, slices, split_words

#: Rows of the embedding table, and its columns.
ROWS = 1 << 16
COLUMNS = 8
#: The row of all word pairs that are one word twice.
TWICE = 0
#: Labelled documents that the model is trained on, at most.
SAMPLE = 3000
EPOCHS = 5
RATE = 0.1
#: A document is kept from this probability on.
KEEP = 0.3
#: Bytes of text that are scored together.
TOGETHER = 4 << 20

_SPACES = np.flatnonzero(SPACE)


class Model(NamedTuple):
    """weights: what a row adds to the log odds of label 1, before averaging."""

    weights: np.ndarray
    bias: float


def _features(part: pa.Table | pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the table that occur in some texts, and the text of each, in pieces."""
    texts = part.column("text")
    words = split_words(*buffer_of(texts))
    text_of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    yield (words.hashes & np.uint64(ROWS - 1)).astype(np.int64), text_of
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1]))
    yield np.full(8 * len(again), TWICE), np.repeat(text_of[again], 8)  # as many as a word has runs
    del words, text_of, again  # larger than the texts
    joined = "\n".join(x or "" for x in texts.to_pylist()) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = np.array([len(x or "") + 1 for x in texts.to_pylist()], np.int64)
    ends = np.cumsum(lengths)
    for at in range(0, len(codes), PIECE_BYTES):
        piece = codes[at:at + PIECE_BYTES + 3].astype(np.uint64)
        blank = np.isin(piece, _SPACES)
        piece[blank] = 32
        for n in (3, 4):
            size = min(len(piece) - n + 1, PIECE_BYTES)
            if size <= 0:
                continue
            runs = np.full(size, n, np.uint64)
            inside = np.ones(size, bool)
            for i in range(n):
                runs = runs * np.uint64(0x9E3779B97F4A7C15) + piece[i:i + size]
                if 0 < i < n - 1:
                    inside &= ~blank[i:i + size]
            first = np.flatnonzero(inside)
            yield ((mix(runs[first]) & np.uint64(ROWS - 1)).astype(np.int64),
                   np.searchsorted(ends, first + at, side="right"))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts as the distinct rows they use and each one's share."""
    for batch in batches:
        for part in slices(batch, "text"):
            for i in range(part.num_rows):
                rows, counts = np.unique(np.concatenate([x[0] for x in _features(part.slice(i, 1))]),
                                         return_counts=True)
                yield pa.record_batch({
                    "label": part.column("label").slice(i, 1),
                    "rows": pa.array([rows.astype("<u2").tobytes()], pa.binary()),
                    "shares": pa.array([(counts / max(counts.sum(), 1)).astype("<f4").tobytes()], pa.binary())})


def train(labelled: DataFrame, text: str = "text", label: str = "label", sample: int = SAMPLE) -> Model:
    """Train on labelled texts (label 0 or 1), at most ``sample`` different ones, chosen by a
    hash of the text. Rows without a label are left out; without any, every text scores 0.5."""
    chosen = distinct_sample(labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
                             .where(F.col("label").isNotNull()), sample)
    found = chosen.mapInArrow(_examples, "label int, rows binary, shares binary").collect()
    examples = [(np.frombuffer(r.rows, "<u2"), np.frombuffer(r.shares, "<f4"), r.label) for r in found if r.rows]
    random = np.random.default_rng(7)
    table = random.normal(0, 0.1, (ROWS, COLUMNS)).astype(np.float32)
    top = random.normal(0, 0.1, (COLUMNS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    # Steps shrink with the squared gradients that a parameter has seen, so rare rows learn too.
    seen_table, seen_top = np.full_like(table, 1e-8), np.full_like(top, 1e-8)
    for _ in range(EPOCHS):
        for i in random.permutation(len(examples)):
            rows, shares, target = examples[i]
            used = table[rows]
            mean = shares @ used
            odds = mean @ top + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[target] -= 1
            slope = shares[:, None] * (top @ error)
            step = np.outer(mean, error)
            seen = seen_table[rows] + slope * slope
            seen_table[rows] = seen
            seen_top += step * step
            table[rows] = used - RATE * slope / np.sqrt(seen)
            top -= RATE * step / np.sqrt(seen_top)
            bias -= RATE * 0.1 * error
    return Model((table @ (top[:, 1] - top[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability of label 1 as a column; a null or empty text gets the model's prior.

    All other columns are kept. The text alone decides, so equal texts score alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # ROWS numbers

    def rate(texts: pa.Array) -> pa.Array:
        weights, bias = sent.value
        out = []
        for part in slices(pa.table({"text": texts}), "text", TOGETHER):
            sums, counts = np.zeros(part.num_rows), np.zeros(part.num_rows)
            for rows, text_of in _features(part):
                sums += np.bincount(text_of, weights[rows], part.num_rows)
                counts += np.bincount(text_of, minlength=part.num_rows)
            out.append(1 / (1 + np.exp(-np.clip(sums / np.maximum(counts, 1) + bias, -500, 500))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn(score, F.arrow_udf(rate, "double")(F.col(text)))
