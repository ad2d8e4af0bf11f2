"""Score texts with a hidden Markov language model.

A text is a chain of latent states, each giving one token: a word, or the end. What
a state prefers is learned for classes of words (by ending and length), and a word's
share of its class is its smoothed frequency in the training texts. So the model is
the plain frequency model when all states are alike, and better where they differ.

Three passes over the corpus:

1. Baum-Welch. Each task runs the forward-backward recursion over its texts and
   returns expected counts, which are added up; the next round starts from the result.
2. Word counts, exact, through ``exchange``.
3. The scaled forward recursion over every whole text gives its exact likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.llm.exchange import PACKED, corpus_totals, in_blocks, pack, unpack
from fieldpay.llm.samples import distinct_sample
from fieldpay.llm.storage import stored
from fieldpay.llm.words import Words, buffer_of, mix, slices, split_words

STATES = 8
CLASS_BITS = 12
CLASSES = 1 << CLASS_BITS
#: Class and key of the end of a text.
END = 0
#: Rounds of Baum-Welch over all training texts.
ROUNDS = 2
#: The first round starts from a model fitted on so many different texts, of each at most so many bytes.
START_TEXTS, START_BYTES, START_ROUNDS = 1500, 20_000, 15
#: Longer texts are cut into runs of so many tokens for training (never for scoring).
RUN = 256
#: Weight of the shares of all states together in each state's own.
PRIOR = 50.0


class Chain(NamedTuple):
    """Probabilities of the first state, of the next state, and of each class by state."""

    first: np.ndarray
    following: np.ndarray
    classes: np.ndarray


def _tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tokens of some texts, each text closed by an end, and the texts' bounds.
    The lowest bits of a key are the token's class."""
    data, offsets = buffer_of(texts)
    words: Words = split_words(data, offsets, lower=True)
    kind = np.minimum(words.ends - words.starts, 5).astype(np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        byte = np.where(at >= words.starts, data[np.maximum(at, 0)], 0).astype(np.uint64) if len(at) else kind
        byte = np.where((byte >= 65) & (byte <= 90), byte + np.uint64(32), byte)
        kind = kind * np.uint64(257) + byte
    classes = mix(kind) % np.uint64(CLASSES - 1) + np.uint64(1)
    keys = words.hashes >> np.uint64(CLASS_BITS) << np.uint64(CLASS_BITS) | classes
    return np.insert(keys, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def _classes(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(CLASSES - 1)).astype(np.int64)


def _expected(chain: Chain, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Expected counts of one forward-backward pass: a row for each state with its counts as
    first state, before each state, and of each class."""
    starts = np.concatenate([np.arange(a, b, RUN) for a, b in zip(bounds[:-1], bounds[1:])])
    lengths = np.minimum(starts + RUN, bounds[np.searchsorted(bounds, starts, side="right")]) - starts
    order = np.argsort(-lengths, kind="stable")
    out = np.zeros((STATES, 1 + STATES + CLASSES))
    given = np.ascontiguousarray(chain.classes.T)
    for at in range(0, len(order), 512):
        some = order[at:at + 512]
        size, start = lengths[some], starts[some]
        longest = int(size[0])
        running = [int(np.searchsorted(-size, -t, side="left")) for t in range(longest)]  # runs longer than t
        seen = np.zeros((longest, len(some)), np.int64)
        ahead, scale = np.zeros((longest, len(some), STATES)), np.ones((longest, len(some)))
        for t in range(longest):
            n = running[t]
            seen[t, :n] = classes[start[:n] + t]
            now = (ahead[t - 1, :n] @ chain.following if t else chain.first) * given[seen[t, :n]]
            scale[t, :n] = now.sum(axis=1)
            ahead[t, :n] = now / scale[t, :n, None]
        back = np.ones((len(some), STATES))
        for t in range(longest - 1, -1, -1):
            n = running[t]
            share = ahead[t, :n] * back[:n]
            ahead_t = share / share.sum(axis=1, keepdims=True)
            if t:
                onward = given[seen[t, :n]] * back[:n] / scale[t, :n, None]
                out[:, 1:1 + STATES] += chain.following * (ahead[t - 1, :n].T @ onward)
                back[:n] = onward @ chain.following.T
            else:
                out[:, 0] += ahead_t.sum(axis=0)
            ahead[t, :n] = ahead_t
        inside = np.concatenate([np.arange(n) + t * len(some) for t, n in enumerate(running)])
        shares, kinds = ahead.reshape(-1, STATES)[inside], seen.reshape(-1)[inside]
        for state in range(STATES):
            out[state, 1 + STATES:] += np.bincount(kinds, shares[:, state], CLASSES)
    return out


def _chain(counts: np.ndarray) -> Chain:
    """The most likely model for expected counts, smoothed so that nothing is impossible."""
    first = counts[:, 0] + 1
    following = counts[:, 1:1 + STATES] + 1
    classes = counts[:, 1 + STATES:]
    whole = classes.sum(axis=0) + 0.5
    classes = classes + PRIOR * whole / whole.sum()
    return Chain(first / first.sum(), following / following.sum(axis=1, keepdims=True),
                 classes / classes.sum(axis=1, keepdims=True))


def train(texts: DataFrame) -> Chain:
    """Fit the chain to all rows of a column ``text``."""
    # A longer text gives its beginning; a character has up to four bytes.
    short = F.octet_length("text") <= START_BYTES
    start = distinct_sample(texts.where("text IS NOT NULL").select(
        F.when(short, F.col("text")).otherwise(F.substring("text", 1, START_BYTES // 4)).alias("text")), START_TEXTS).toArrow()
    keys, bounds = _tokens(start.column("text"))
    classes = _classes(keys)
    random = np.random.default_rng(11)
    counts = np.bincount(classes, minlength=CLASSES) * random.uniform(0.5, 1.5, (STATES, CLASSES)) / STATES
    # States that tend to stay separate texts by language and style first.
    counts = np.concatenate([np.ones((STATES, 1)), 9 * STATES * np.eye(STATES) + 1, counts], axis=1)
    chain = _chain(counts)
    for _ in range(START_ROUNDS if len(bounds) > 1 else 0):
        chain = _chain(_expected(chain, classes, bounds))
    for _ in range(ROUNDS):
        chain = _chain(_corpus_counts(texts, chain))
    return chain


def _corpus_counts(texts: DataFrame, chain: Chain) -> np.ndarray:
    sent = texts.sparkSession.sparkContext.broadcast(chain)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((STATES, 1 + STATES + CLASSES))
        for batch in batches:
            for part in slices(batch, "text"):
                keys, bounds = _tokens(part.column("text"))
                total += _expected(sent.value, _classes(keys), bounds)
        yield pa.record_batch({"state": pa.array(range(STATES), pa.int32()),
                               "counts": pa.array([x.tobytes() for x in total], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((STATES, 1 + STATES + CLASSES))
        for batch in batches:
            for state, counts in zip(batch.column("state").to_pylist(), batch.column("counts").to_pylist()):
                total[state] += np.frombuffer(counts)
        yield pa.record_batch({"state": pa.array(range(STATES), pa.int32()),
                               "counts": pa.array([x.tobytes() for x in total], pa.binary())})

    kind = "state int, counts binary"
    # Every task returns the same few rows; they are added up in 16 tasks, then here.
    parts = texts.select("text").mapInArrow(count, kind).repartition(16).mapInArrow(add, kind)
    total = np.zeros((STATES, 1 + STATES + CLASSES))
    for row in parts.collect():
        total[row.state] += np.frombuffer(row.counts)
    return total


def _likelihoods(chain: Chain, ratios: np.ndarray, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 of the forward recursion's sum over all state paths, per text; ratios: what a
    token of a class is worth in each state, against its frequency alone."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    out = np.zeros(len(sizes))
    for at in range(0, len(order), 2048):
        some = order[at:at + 2048]
        size, start = sizes[some], bounds[some]
        total, now = np.zeros(len(some)), None
        running = np.searchsorted(-size, -np.arange(size[0]), side="left")
        for t, n in enumerate(running.tolist()):
            now = (now[:n] @ chain.following if t else chain.first) * ratios[classes[start[:n] + t]]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            total[:n] += np.log10(scale)
        out[some] = total
    return out


def score_texts(docs: DataFrame, learn: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model of the rows for which the SQL condition ``learn`` holds.

    Tokens are words (runs without white space, A-Z lower-cased) and one end per text; a null
    text has the end alone. Returns one row per input row: the id, ``n_tokens``, ``n_known``
    (tokens that the training texts have), ``train_tokens``, ``base_score`` (log10 probability
    by smoothed frequency alone) and ``score`` (by the hidden Markov model). Without training
    texts every token is unknown and both scores are 0 tokens' worth of evidence: log10 of 1.
    """
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                         F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    chain = train(chosen.where("learn"))
    blocks, parts = in_blocks(chosen)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = [], []
        for part in slices(table, "text"):
            tokens, bounds = _tokens(part.column("text"))
            keys.append(tokens)
            counts.append(np.repeat(np.asarray(part.column("learn")), np.diff(bounds)))
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        return pack(key[0].as_py(), keys, np.bincount(place, np.concatenate(counts), len(keys)).astype(np.int64), parts)

    answers = stored(corpus_totals(blocks.groupBy("block").applyInArrow(ask, PACKED), CLASS_BITS), "token_counts")
    count, types = _class_totals(answers)
    all_tokens, all_types = int(count.sum()), int(types.sum())
    mass = all_tokens + 0.5 * (all_types + 1)
    base = (count + 0.5 * types) / mass  # of each class; the rest is for unknown words
    known = chain.classes * (base > 0)
    known = known / np.maximum(known.sum(axis=1, keepdims=True), 1e-300) * base.sum()
    ratios = np.where(base > 0, known / np.where(base > 0, base, 1), 1.0).T
    ratios = np.vstack([ratios, np.ones(STATES)])  # an unknown word says nothing about the state
    sent = docs.sparkSession.sparkContext.broadcast((chain, np.ascontiguousarray(ratios)))

    def score(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        chain, ratios = sent.value
        cut = [(part, *_tokens(part.column("text"))) for part in slices(table, "text")]
        if not cut:
            return empty
        keys, totals = np.unique(np.concatenate([x[1] for x in cut])), unpack(found)
        out = []
        for part, tokens, bounds in cut:
            counts = totals[np.searchsorted(keys, tokens)]
            plain = np.add.reduceat(np.log10((counts + 0.5) / mass), bounds[:-1])
            kinds = np.where(counts > 0, _classes(tokens), CLASSES)
            out.append(pa.table({
                "id": part.column("id"), "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64), bounds[:-1])),
                "train_tokens": pa.array([all_tokens] * part.num_rows, pa.int64()),
                "base_score": pa.array(plain),
                "score": pa.array(plain + _likelihoods(chain, ratios, kinds, bounds))}))
        return pa.concat_tables(out)

    kind = chosen.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    from pyspark.sql.pandas.types import to_arrow_schema
    empty = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema).empty_table()
    return (blocks.groupBy("block").cogroup(answers.select("block", "part", "totals").groupBy("block"))
            .applyInArrow(score, schema).withColumnRenamed("id", doc_id))


def _class_totals(answers: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and distinct words per class, over the whole corpus."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, CLASSES), np.int64)
        for batch in batches:
            for x in batch.column("classes").to_pylist():
                total += np.frombuffer(x, "<i8").reshape(2, CLASSES)
        yield pa.record_batch({"class": pa.array(range(CLASSES), pa.int32()), "tokens": total[0], "words": total[1]})

    found = (answers.where("classes IS NOT NULL").select("classes")
             .mapInArrow(rows, "class int, tokens long, words long")
             .groupBy("class").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).toPandas())
    out = np.zeros((2, CLASSES), np.int64)
    out[:, found["class"]] = found[["tokens", "words"]].to_numpy().T
    return out[0], out[1]
