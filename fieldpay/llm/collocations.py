"""Mine phrases whose words occur together more often than apart, by dynamic counting.

Counting every run of up to four words would move several rows per word of the corpus.
Most runs are rare, and a run can only be frequent if both runs inside it that are one
word shorter are. So lengths are counted in turn, but without waiting for one to end:

1. The corpus is dealt into shards, which are scanned one after the other, in a cycle.
2. Single words are counted from the start. A longer phrase is counted from the shard
   after the one in which the later of its two subphrases reached the threshold.
3. Each phrase is counted for one full cycle, so its count covers every shard once,
   wherever it began. The scans end when no phrase is left to count.

A shard's threshold is its share of the whole one: a phrase that is frequent in the corpus
reaches that share in one shard at least, so none is missed. Which phrases have reached it,
and when, is kept in a table of steps per hash. Its size is fixed; phrases that share a place
in it only cause more phrases to be counted. The counts themselves are always exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from fieldpay.llm.storage import stored
from fieldpay.llm.words import SPACE, Words, buffer_of, mix, slices, split_words, window_hashes

#: Shards per cycle.
SHARDS = 3
#: Places per length in the table of steps, as a power of two, at least and at most.
PLACE_BITS = (16, 26)
#: Bytes of text for each place.
BYTES_PER_PLACE = 192
#: Bytes of text whose phrases a task counts before it passes the counts on.
COUNTED_BYTES = 16 << 20
_NEVER = 255
#: Signs and line ends (bytes 10 to 13) that no phrase reaches across.
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", 10, 11, 12, 13]] = True
PACKED = pa.schema({"part": pa.int32(), "length": pa.int32(), "hashes": pa.binary(), "counts": pa.binary()})


def _language_hashes(languages: pa.ChunkedArray) -> np.ndarray:
    coded = languages.combine_chunks().dictionary_encode()
    own = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(own, np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]


class _Phrases:
    """The phrases of a few texts, by length."""

    def __init__(self, part: pa.Table | pa.RecordBatch):
        part = pa.table(part)
        self.data, offsets = buffer_of(part.column("text"))
        self.words: Words = split_words(self.data, offsets, lower=True, breaks=SPACE | _ENDS)
        text = np.repeat(np.arange(len(part)), np.diff(self.words.bounds))
        piece = np.cumsum(_ENDS[self.data], dtype=np.int32)[self.words.starts]
        new = np.flatnonzero((text[1:] != text[:-1]) | (piece[1:] != piece[:-1])) + 1
        self.pieces = np.concatenate([[0], new, [len(text)]]) if len(text) else np.zeros(1, np.int64)
        self.languages = _language_hashes(part.column("lang"))
        self.of_word = self.languages[text]
        self.text = text

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every phrase; equal ones in two languages differ."""
        hashes, first = window_hashes(self.words.hashes, self.pieces, length)
        return mix(hashes ^ self.of_word[first]), first

    def spelled(self, first: int, length: int) -> str:
        words = slice(first, first + length)
        found = zip(self.words.starts[words], self.words.ends[words])
        return b" ".join(self.data[a:b].tobytes().lower() for a, b in found).decode()


class _Steps:
    """Per length and place (the first bits of a hash), the step that made a phrase frequent."""

    def __init__(self, longest: int, bits: int):
        self.bits, self.since = bits, {n: np.full(1 << bits, _NEVER, np.uint8) for n in range(1, longest + 1)}

    def of(self, length: int, hashes: np.ndarray) -> np.ndarray:
        return self.since[length][(hashes >> np.uint64(64 - self.bits)).astype(np.int64)]

    def add(self, reached: DataFrame, step: int) -> set[int]:
        """Note the places (``length``, ``places``) of phrases that have just become frequent;
        returns the lengths that gained some."""
        gained = set()
        for row in reached.where("length > 0").collect():  # each place once
            places = np.frombuffer(row.places, "<u4")
            new = places[self.since[row.length][places] == _NEVER]
            self.since[row.length][new] = step
            gained |= {row.length} if len(new) else set()
        return gained


def _added(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and the sum of each one's counts."""
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, place, np.concatenate(counts))
    return distinct, sums


def _counted(shard: DataFrame, step: int, shards: int, active: list[int], steps: _Steps, share: int) -> DataFrame:
    """How often each phrase that is being counted at this step occurs in the shard.

    A row holds many phrases: those of one length in one part of the range of hashes. With them
    come the places of those that occur ``share`` times or more.
    """
    known, bits = shard.sparkSession.sparkContext.broadcast(steps), steps.bits
    parts = int(shard.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)

    def packed(length: int, hashes: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        cut = np.searchsorted(hashes, edges)
        for part, (own, n) in enumerate(zip(np.split(hashes, cut), np.split(counts, cut))):
            if len(own):
                yield part, length, own.astype("<u8").tobytes(), n.astype("<i8").tobytes()

    def batch(found: dict[int, list[np.ndarray]], words: list[tuple]) -> pa.RecordBatch:
        rows = [row for n, x in found.items() if x
                for row in packed(n, *np.unique(np.concatenate(x), return_counts=True))]
        if words:  # length 0: the words of each language
            rows += packed(0, *_added(*zip(*words)))
        return pa.RecordBatch.from_pylist([dict(zip(PACKED.names, row)) for row in rows], PACKED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, words, size = {n: [] for n in active}, [], 0
        for rows in batches:
            for some in slices(rows, "text"):
                phrases, before = _Phrases(some), None
                for n in range(1, active[-1] + 1):
                    hashes, first = phrases.of(n)
                    if n in active:
                        # The step at which each phrase starts to count: after both its subphrases' one.
                        begin = np.maximum(before[first], before[first + 1]) + 1 if n > 1 else np.zeros(len(first), np.int16)
                        found[n].append(hashes[(begin <= step) & (step < begin + shards)])
                    if n < active[-1]:
                        before = np.full(len(phrases.words.hashes), _NEVER, np.int16)
                        before[first] = known.value.of(n, hashes)
                if 1 in active:
                    words.append((phrases.languages, np.diff(phrases.words.bounds)))
                size += len(phrases.data)
                if size > COUNTED_BYTES:
                    yield batch(found, words)
                    found, words, size = {n: [] for n in active}, [], 0
        yield batch(found, words)

    def add(table: pa.Table) -> pa.Table:
        out = []
        for n in table.column("length").unique().to_pylist():
            own = table.filter(pa.compute.equal(table.column("length"), n))
            hashes, counts = _added([np.frombuffer(x, "<u8") for x in own.column("hashes").to_pylist()],
                                    [np.frombuffer(x, "<i8") for x in own.column("counts").to_pylist()])
            places = np.unique(hashes[counts >= share] >> np.uint64(64 - bits)).astype("<u4")
            out.append((n, hashes.tobytes(), counts.tobytes(), places.tobytes()))
        lengths, *packed = zip(*out)
        return pa.table([pa.array(lengths, pa.int32()), *map(pa.array, packed)], names=["length", "hashes", "counts", "places"])

    return shard.select("text", "lang").mapInArrow(count, "part int, length int, hashes binary, counts binary").groupBy(
        "part").applyInArrow(add, "length int, hashes binary, counts binary, places binary")


def _totals(counts: DataFrame, steps: _Steps) -> DataFrame:
    """Sum the counts of all steps, only for phrases that may be frequent and for whole languages."""
    known = counts.sparkSession.sparkContext.broadcast(steps)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for length, hashes, n in zip(*(rows.column(c).to_pylist() for c in ("length", "hashes", "counts"))):
                hashes, n = np.frombuffer(hashes, "<u8"), np.frombuffer(n, "<i8")
                keep = known.value.of(length, hashes) != _NEVER if length else np.ones(len(n), bool)
                yield pa.record_batch({"length": pa.array(np.full(keep.sum(), length, np.int32)),
                                       "phrase_hash": pa.array(hashes[keep].view(np.int64)), "n": pa.array(n[keep])})

    rows = counts.select("length", "hashes", "counts").mapInArrow(unpack, "length int, phrase_hash long, n long")
    return rows.groupBy("length", "phrase_hash").agg(F.sum("n").alias("n"))


def _spelled(corpus: DataFrame, phrases: DataFrame, longest: int, bits: int) -> DataFrame:
    """Add language and words to the phrases, as found in the corpus."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lengths, places = (x.to_numpy() for x in rows.columns)
            every = np.unique(lengths)
            yield pa.record_batch([pa.array(every), pa.array([places[lengths == n].astype("<u4").tobytes() for n in every])],
                                  names=["length", "places"])

    place = F.shiftrightunsigned("phrase_hash", 64 - bits).alias("place")
    steps = _Steps(longest, bits)
    steps.add(phrases.select("length", place).distinct().mapInArrow(pack, "length int, places binary"), 0)
    known = corpus.sparkSession.sparkContext.broadcast(steps)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, set[int]] = {n: set() for n in (0, *known.value.since)}
        for batch in batches:
            for part in slices(batch, "text"):
                phrases, rows, languages = _Phrases(part), [], part.column("lang").to_pylist()
                for n in seen:
                    hashes, first = phrases.of(n) if n else (phrases.languages, np.arange(len(part)))
                    if n:
                        may = known.value.of(n, hashes) != _NEVER
                        hashes, first = hashes[may], first[may]
                    hashes, place = np.unique(hashes, return_index=True)
                    for h, at in zip(hashes.view(np.int64).tolist(), first[place].tolist()):
                        if h not in seen[n]:
                            seen[n].add(h)
                            rows.append((n, h, languages[phrases.text[at] if n else at], phrases.spelled(at, n) if n else ""))
                yield pa.record_batch([pa.array(x, t) for x, t in zip(
                    zip(*rows) if rows else [[]] * 4, (pa.int32(), pa.int64(), pa.string(), pa.string()))],
                    names=["length", "phrase_hash", "lang", "phrase"])

    found = corpus.select("text", "lang").mapInArrow(spell, "length int, phrase_hash long, lang string, phrase string")
    names = found.groupBy("length", "phrase_hash").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))
    return phrases.join(names, ["length", "phrase_hash"])


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4,
                     threshold: int = 30, shards: int = SHARDS) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``threshold`` times or more in a language.

    Returns ``lang``, ``phrase`` (words joined by one blank), ``length`` (in words) and ``n``
    (all occurrences, overlapping ones included). For each language one more row of length 0,
    with an empty phrase, counts all its words. A-Z count as a-z. No phrase reaches across a full stop,
    comma, semicolon, colon, exclamation or question mark, or line end; within these, words are
    runs without blanks and tabs. A null text is empty; a null language is ``und``. Rows are taken
    as they are, repeated ones too. Phrases are told apart by 64-bit hashes.
    """
    # Dealt in turn, so that shards are alike and no group of copies lies in one of them.
    place, size = F.monotonically_increasing_id(), Observation()
    rows = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang"),
                       (place % shards).alias("shard"), (place % (shards * 8) == 0).alias("sample"))
    corpus = stored(rows.observe(size, F.sum(F.octet_length("text")).alias("bytes")), "shards", "shard")
    bits = int(np.clip((int(size.get["bytes"] or 0) // BYTES_PER_PLACE).bit_length(), *PLACE_BITS))

    steps, counts, gained, step = _Steps(longest, bits), [], {}, 0
    while True:
        # Single words are counted for one cycle, longer phrases for one after the last shorter one was found.
        active = [n for n in range(1, longest + 1)
                  if (step < shards if n == 1 else n - 1 in gained and step <= gained[n - 1] + shards)]
        if not active:
            break
        shard = corpus.where(F.col("shard") == step % shards)
        counts.append(stored(_counted(shard, step, shards, active, steps, -(-threshold // shards)), "phrase_counts"))
        gained |= dict.fromkeys(steps.add(counts[-1].select("length", "places"), step), step)
        step += 1
    frequent = stored(_totals(reduce(DataFrame.union, counts), steps).where(
        (F.col("n") >= threshold) | (F.col("length") == 0)), "frequent")
    # Nearly all are found in a small part of the corpus, so that few tasks spell each of them.
    sample = corpus.where((F.col("shard") == 0) & F.col("sample"))
    near = stored(_spelled(sample, frequent, longest, bits), "spelled")
    rest = stored(frequent.join(near, ["length", "phrase_hash"], "left_anti"), "not_spelled")
    return near.union(_spelled(corpus, rest, longest, bits)).select("lang", "phrase", "length", "n")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, threshold: int = 30,
                 contained: int = 80, most: int = 2_000) -> DataFrame:
    """The ``most`` phrases of each language whose parts most rarely occur without each other.

    A phrase that occurs ``a`` times is cut in two after each of its words; the parts occur ``l`` and
    ``r`` times. Its score is the least of floor(2,000,000 * a / (l + r)) over the cuts, the first of
    equal ones. A phrase is left out if a longer frequent one that contains it occurs at least
    ``contained`` percent as often. Returns ``lang``, ``rank`` (by score, then ``a``, then the phrase),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``. See
    :func:`frequent_phrases` for what counts as a phrase, and for odd rows.
    """
    found = stored(frequent_phrases(docs, text, lang, longest, threshold), "phrases")
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    part = lambda name, n: found.where("length > 0").select(F.col("lang"), F.col("phrase").alias(name), F.col("n").alias(n))
    words = F.split("phrase", " ")
    join = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    phrases = found.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), words.alias("words"))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumn("first", join(F.lit(1), F.col("k"))).withColumn("rest", join(F.col("k") + 1, F.col("length")))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("2000000 * CAST(a AS DECIMAL(20, 0)) div (CAST(l AS DECIMAL(20, 0)) + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = (phrases.withColumn("size", F.explode(F.sequence(F.lit(2), F.greatest(F.col("length") - 1, F.lit(2)))))
             .where("size < length").withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
             .groupBy("lang", join(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * wide("longer") < contained * wide("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    first = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    total = found.where("length = 0").select("lang", F.col("n").alias("n"))
    return first.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                            "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
