"""Count 64-bit keys over a whole corpus and bring the counts back to where the keys came from.

Documents are dealt into blocks of a few MB. Each block packs its distinct keys
into a few binary rows, one per range of the key space; a task per range adds up
the counts of all blocks and answers each row with the totals of its keys, in the
same order. A key occurs once per block, however often it is repeated, so a very
frequent key stays small; and no more rows are moved than there are keys.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text per block.
BLOCK_BYTES = 4 << 20
#: Blocks whose keys one task adds up, at about an eighth of the corpus' keys per block.
BLOCKS_PER_RANGE = 8

PACKED = "block long, part int, keys binary, counts binary"
TOTALS = "block long, part int, totals binary, classes binary"


def in_blocks(docs: DataFrame, text: str = "text") -> tuple[DataFrame, int]:
    """Deal rows into blocks of about BLOCK_BYTES of text; returns them with a column
    ``block`` and the number of key ranges to use. A row's block depends on its values
    only, so a task that runs again sees the same blocks."""
    size = docs.agg(F.sum(F.octet_length(text) + F.lit(64))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    dealt = docs.withColumn("block", F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)))
    return dealt.repartition("block"), max(1, blocks // BLOCKS_PER_RANGE)


def pack(block: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """Rows of PACKED for a block's sorted distinct keys."""
    edges = np.searchsorted(keys, _range_starts(parts))
    edges = np.append(edges, len(keys))
    used = [p for p in range(parts) if edges[p] < edges[p + 1]]
    return pa.table({
        "block": pa.array([block] * len(used), pa.int64()),
        "part": pa.array(used, pa.int32()),
        "keys": pa.array([keys[edges[p]:edges[p + 1]].astype("<u8").tobytes() for p in used], pa.binary()),
        "counts": pa.array([counts[edges[p]:edges[p + 1]].astype("<i8").tobytes() for p in used], pa.binary()),
    })


def _range_starts(parts: int) -> np.ndarray:
    return np.array([(p << 64) // parts for p in range(parts)], np.uint64)


def corpus_totals(packed: DataFrame, class_bits: int = 0) -> DataFrame:
    """Answer each row of PACKED with its keys' totals over all blocks (TOTALS).

    The lowest ``class_bits`` bits of a key are its class. One row of each range also
    carries ``classes``: per class, the total and the number of distinct counted keys.
    """
    return packed.groupBy("part").applyInArrow(lambda table: _add_up(table, class_bits), TOTALS)


def _add_up(table: pa.Table, class_bits: int) -> pa.Table:
    keys = [np.frombuffer(x, "<u8") for x in table.column("keys").to_pylist()]
    counts = np.concatenate([np.frombuffer(x, "<i8") for x in table.column("counts").to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, place, counts)
    totals = np.split(sums[place], np.cumsum([len(x) for x in keys])[:-1])
    of = (distinct & np.uint64((1 << class_bits) - 1)).astype(np.int64)
    classes = np.zeros((2, 1 << class_bits), np.int64)
    np.add.at(classes[0], of, sums)
    np.add.at(classes[1], of, sums > 0)
    return pa.table({
        "block": table.column("block"), "part": table.column("part"),
        "totals": pa.array([x.astype("<i8").tobytes() for x in totals], pa.binary()),
        "classes": pa.array([classes.astype("<i8").tobytes()] + [None] * (table.num_rows - 1), pa.binary()),
    })


def unpack(answers: pa.Table) -> np.ndarray:
    """The totals of one block's keys, in the order of its sorted distinct keys."""
    rows = sorted(zip(answers.column("part").to_pylist(), answers.column("totals").to_pylist()))
    return np.concatenate([np.frombuffer(x, "<i8") for _, x in rows]) if rows else np.zeros(0, np.int64)
