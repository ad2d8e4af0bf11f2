"""Pack examples of different lengths into training sequences.

A sequence has room for so many tokens, segments and loss-bearing tokens at once,
so this is vector bin packing. Each sequence is filled by the dot-product rule: of
the examples that still fit, take the one whose needs point most in the direction
of the room that is left. Each task packs its own rows from a pool of waiting
examples, so nothing is shuffled and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.llm.encoding import encoder, vocabulary_path
from fieldpay.llm.words import slices

TOKENS = 2048
SEGMENTS = 64
#: Examples that wait for a fitting sequence, per task.
POOL = 2048
#: The id that ends every example.
END = 1


class _Pool:
    """Waiting pieces and their needs: tokens, segments (always one) and loss-bearing tokens."""

    def __init__(self, room: tuple[int, int, int]):
        self.room = np.array(room, np.int64)
        self.pieces: list[tuple] = [None] * POOL
        self.needs = np.zeros((3, POOL), np.int64)
        self.free = list(range(POOL))

    def add(self, piece: tuple) -> None:
        """piece: (id, start, ids, tokens of the example, first position that bears loss)."""
        i = self.free.pop()
        self.pieces[i] = piece
        self.needs[:, i] = len(piece[2]) // 4, 1, _loss(piece)

    def take(self, i: int) -> tuple:
        piece, self.pieces[i] = self.pieces[i], None
        self.needs[:, i] = 0
        self.free.append(i)
        return piece

    def sequence(self, cut: bool) -> list[tuple]:
        """Fill one sequence. With cut, the end of a piece that doesn't fit is left for later."""
        left, out = self.room.copy(), []
        while left.min() > 0 and len(self.free) < POOL:
            tokens, segments, loss = self.needs
            fits = (segments > 0) & (tokens <= left[0]) & (loss <= left[2])
            scores = (left / self.room ** 2) @ self.needs
            if fits.any():
                piece = self.take(int(np.argmax(np.where(fits, scores, -1))))
            elif cut:
                doc, start, ids, tokens, loss_from = self.take(int(np.argmax(scores)))
                most = int(min(left[0], left[2]))
                piece = doc, start, ids[:4 * most], tokens, loss_from
                self.add((doc, start + most, ids[4 * most:], tokens, loss_from))
            else:
                break
            left -= (len(piece[2]) // 4, 1, _loss(piece))
            out.append(piece)
        return out


def _loss(piece: tuple) -> int:
    _, start, ids, _, loss_from = piece
    return min(len(ids) // 4, max(0, start + len(ids) // 4 - loss_from))


def pack_examples(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", prompt: str | None = None,
                  tokens: int = TOKENS, segments: int = SEGMENTS, loss_tokens: int | None = None,
                  cut: bool = True, vocabulary: str | None = None) -> DataFrame:
    """Encode each row, end it with id 1 and place it in sequences of at most ``tokens`` tokens,
    ``segments`` pieces and ``loss_tokens`` tokens that bear loss (default: all may).

    Tokens of the column ``prompt``, if given, come first and bear no loss. Examples longer
    than a sequence are cut; with ``cut``, others are cut too where that fills a sequence.
    Returns one row per piece: the id, ``start`` in its example, ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``loss_tokens``, ``sequence_id`` and
    ``offset`` there. A null text counts as empty and gives one piece with the end alone.
    """
    path = vocabulary or vocabulary_path()
    most = min(tokens, loss_tokens or tokens)
    columns = [F.col(doc_id).alias("id"), F.col(text).alias("text")]
    columns += [F.col(prompt).alias("prompt")] if prompt else []
    chosen = docs.select(*columns)
    end = END.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = _Pool((tokens, segments, loss_tokens or tokens))
        first, made, rows = TaskContext.get().partitionId() << 33, 0, []

        def place(pieces: list[tuple]) -> None:
            nonlocal made
            offset = 0
            for piece in pieces:
                doc, start, ids, size, _ = piece
                rows.append((doc, start, len(ids) // 4, ids, size, _loss(piece), first + made, offset))
                offset += len(ids) // 4
            made += 1

        def ready() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
            rows.clear()
            return out

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("id", batch.schema.field("id").type), ("start", pa.int64()), ("length", pa.int64()),
                ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("loss_tokens", pa.int64()),
                ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for part in slices(batch, "text"):
                encoded = encoder(path).encode(part.column("text").to_pylist())
                prompts = encoder(path).encode(part.column("prompt").to_pylist()) if prompt else [b""] * len(encoded)
                for doc, before, ids in zip(part.column("id").to_pylist(), prompts, encoded):
                    ids = before + ids + end
                    size, start = len(ids) // 4, 0
                    while size - start > most:
                        piece = doc, start, ids[4 * start:4 * (start + most)], size, len(before) // 4
                        if most == tokens:  # fills a sequence
                            place([piece])
                        else:
                            pool.add(piece)
                        start += most
                        if not pool.free:
                            place(pool.sequence(cut))
                    pool.add((doc, start, ids[4 * start:], size, len(before) // 4))
                    while len(pool.free) < 2:
                        place(pool.sequence(cut))
                if rows:
                    yield ready()
        while len(pool.free) < POOL:
            place(pool.sequence(cut))
            if len(rows) >= 4096:
                yield ready()
        if rows:
            yield ready()

    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                                   "loss_tokens long, sequence_id long, offset long").withColumnRenamed("id", doc_id)
