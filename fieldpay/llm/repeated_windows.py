"""Remove passages that occur more than once in a corpus.

A passage is a window of consecutive words. Counting every window exactly would
move as many rows as the corpus has words, so a count-min sketch goes first:

1. Each window is represented by its anchor, the eight-word run with the least
   hash in it. Equal windows have equal anchors, and neighbouring windows mostly
   share one, so only about one word in fourteen is counted. Every task sketches
   its own anchors; the sketches are added up segment by segment.
2. A window's estimate is its anchor's, which is never below the window's own
   count. Only windows estimated to be repeated are counted exactly.

The sketch has a fixed largest size, as every executor holds it. Beyond a few
billion words it lets more unique windows through to the exact count, which costs
time but never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.llm.exchange import PACKED, corpus_totals, in_blocks, pack, unpack
from fieldpay.llm.words import SPACE, buffer_of, mix, slices, split_words, window_hashes

WINDOW = 35
#: Words of the run that stands for a window in the sketch.
ANCHOR = 8
#: Counters per row of the sketch, as a power of two, at least and at most.
WIDTH_BITS = (16, 27)
DEPTH = 2
SEGMENT_BITS = 14


def _sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """least (minimum or maximum) of each run of ``width`` values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = least(out[:len(out) - step], out[step:])
        done += step
    return out


def _anchors(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor of each window, the windows' first words, and the anchor hash of every
    position that is some window's anchor (positions with equal hashes all count)."""
    anchor = min(ANCHOR, window)
    grams, first = window_hashes(hashes, bounds, anchor)
    span = window - anchor + 1
    every = np.full(len(hashes), np.uint64(0xFFFFFFFFFFFFFFFF))
    every[first] = grams
    _, starts = window_hashes(hashes, bounds, window)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(0, np.uint64)
    least = _sliding(every, span, np.minimum)
    chosen = np.zeros(len(hashes) + 2 * span, np.uint64)
    chosen[starts + span] = least[starts]
    over = _sliding(chosen, span, np.maximum)[1:len(hashes) + 1]  # of the windows that hold a position
    return least[starts], starts, every[(over == every) & (over > 0)]


def _cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """Counter numbers of the anchors, one array per row of the sketch."""
    return [(mix(anchors + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)
            for row in range(DEPTH)]


def _sketch(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """Bit map of the counters that reach two, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(*buffer_of(part.column("text")))
                found += _cells(_anchors(words.hashes, words.bounds, window)[2], bits)
        cells, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
        segments = cells >> SEGMENT_BITS
        heads = np.flatnonzero(np.diff(segments, prepend=-1))
        inside = ((cells & ((1 << SEGMENT_BITS) - 1)) * 2 + (counts > 1)).astype("<u2")
        yield pa.record_batch({
            "segment": pa.array(segments[heads], pa.int64()),
            "cells": pa.array([x.tobytes() for x in np.split(inside, heads[1:])] if len(heads) else [], pa.binary()),
        })

    def merge(table: pa.Table) -> pa.Table:
        counters = np.zeros(1 << SEGMENT_BITS, np.int64)
        for cells in table.column("cells").to_pylist():
            x = np.frombuffer(cells, "<u2").astype(np.int64)
            counters[x >> 1] += 1 + (x & 1)
        return pa.table({"segment": table.column("segment")[:1],
                         "repeated": pa.array([np.packbits(counters > 1).tobytes()], pa.binary())})

    merged = (docs.select("text").mapInArrow(count, "segment long, cells binary")
              .groupBy("segment").applyInArrow(merge, "segment long, repeated binary"))
    flags = np.zeros((DEPTH << bits) >> 3, np.uint8)
    size = (1 << SEGMENT_BITS) >> 3
    for row in merged.toLocalIterator():  # at most the sketch's fixed size
        flags[row.segment * size:(row.segment + 1) * size] = np.frombuffer(row.repeated, np.uint8)
    return flags


def remove_repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words occurring more than once.

    Words are runs without white space, compared exactly; windows are judged on the input,
    and a window repeated within one document counts. Returns one row per input row: the id,
    ``kept_text`` (the remaining words joined by one blank), ``n_words`` and ``n_removed``.
    A null text has no words. Texts shorter than a window are only re-spaced. Null and
    repeated ids are kept as they are.
    """
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(np.clip(int(size).bit_length(), *WIDTH_BITS))
    flags = chosen.sparkSession.sparkContext.broadcast(_sketch(chosen, window, bits))
    blocks, parts = in_blocks(chosen)

    def repeated(anchors: np.ndarray) -> np.ndarray:
        out = np.ones(len(anchors), bool)
        for cells in _cells(anchors, bits):
            out &= (flags.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
        return out

    def suspects(words) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of the windows estimated to be repeated."""
        anchors, _, _ = _anchors(words.hashes, words.bounds, window)
        hashes, starts = window_hashes(words.hashes, words.bounds, window)
        chosen = repeated(anchors)
        return hashes[chosen], starts[chosen]

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        found = [suspects(split_words(*buffer_of(part.column("text"))))[0] for part in slices(table, "text")]
        return pack(key[0].as_py(), *np.unique(np.concatenate(found), return_counts=True), parts)

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        cut = list(slices(table, "text"))
        # The block's keys again, in the order in which they were packed.
        found = [suspects(split_words(*buffer_of(part.column("text")))) for part in cut]
        if not found:
            return pa.table({"id": table.column("id"), "kept_text": pa.array([], pa.string()),
                             "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
        keys, totals = np.unique(np.concatenate([x[0] for x in found])), unpack(answers)
        out = []
        for part, (hashes, starts) in zip(cut, found):
            data, offsets = buffer_of(part.column("text"))
            words = split_words(data, offsets)
            again = starts[totals[np.searchsorted(keys, hashes)] > 1]
            edge = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(edge, again, 1)
            np.add.at(edge, again + window, -1)
            keep = np.cumsum(edge[:-1]) == 0
            out.append(_kept(part, data, offsets, words, keep))
        return pa.concat_tables(out)

    answers = corpus_totals(blocks.groupBy("block").applyInArrow(ask, PACKED))
    id_type = chosen.schema["id"].dataType.simpleString()
    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(remove, f"id {id_type}, kept_text string, n_words long, n_removed long")
            .withColumnRenamed("id", doc_id))


def _kept(part: pa.Table, data: np.ndarray, offsets: np.ndarray, words, keep: np.ndarray) -> pa.Table:
    """Build the remaining texts: kept words, each but a text's last followed by one blank."""
    before = np.concatenate([[0], np.cumsum(keep)])
    counts = np.diff(before[words.bounds])
    kept = np.flatnonzero(keep)
    final = np.zeros(len(kept), bool)
    final[np.cumsum(counts)[counts > 0] - 1] = True
    edge = np.zeros(len(data) + 2, np.int8)
    edge[words.starts[kept]] += 1
    np.add.at(edge, words.ends[kept] + ~final, -1)
    mask = np.cumsum(edge[:len(data)], dtype=np.int8).astype(bool)
    out = data[mask]
    out = np.where(SPACE[out], np.uint8(32), out)
    ends = np.concatenate([[0], np.cumsum(mask)])[offsets]
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int64).tobytes()),
                                             pa.py_buffer(out.tobytes())).cast(pa.string())
    n = np.diff(words.bounds)
    return pa.table({"id": part.column("id"), "kept_text": texts, "n_words": pa.array(n, pa.int64()),
                     "n_removed": pa.array(n - counts, pa.int64())})
