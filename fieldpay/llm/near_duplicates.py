"""Group documents whose texts are nearly equal.

A document's set holds the hashes of its distinct five-word shingles. Two
documents are linked when the sets' Jaccard similarity reaches a threshold;
groups are the connected components.

1. *Sketch.* The least hashes of a set (bottom-k) are its sketch, all from one
   hash function. Documents with equal sets are one node from here on, however
   many copies there are.
2. *Inverted lists.* Lists hold the documents that retain the same run of three
   neighbouring values; very small sets are listed by single values, too. Similar sets share such runs, while a passage that many
   different documents quote rarely supplies three neighbours. Short lists give
   all their pairs; in a long list every document is paired with two fixed members.
3. *Estimate.* The sketch of the union, got from the two sketches, estimates the
   similarity; pairs far below the threshold go.
4. *Verify.* The similarity of the full sets decides. First each document's most
   promising pair is verified; a pair within a group already found needs no more work.
5. *The rest.* Documents in long lists that are still apart from most others there are compared
   with all of them by their full sets, block by block. Only sets of like size meet, and only
   those that share enough of their sketch with others in long lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.llm.components import connected_components
from fieldpay.llm.storage import stored
from fieldpay.llm.words import buffer_of, mix, shingle_sets, slices, split_words

SHINGLE = 5
#: Values that a sketch retains. The chance that the sketches of two documents share no
#: run of three neighbours is 4e-10 at similarity 0.85 and 4e-8 at 0.8.
SKETCH = 48
RUN = 3
#: Lists up to this length give all their pairs.
SHORT = 24
#: Standard errors below the threshold at which an estimated pair is still verified.
MARGIN = 4.5
#: Values of full sets that meet as many others in one block, and what each set counts besides.
BLOCK, EACH = 500_000, 250
#: Different values that a block compares at a time.
COLUMNS = 4096
#: Ids that are sent to every task, at most; beyond it both sides are shuffled.
BROADCAST_IDS = 2_000_000


def _sets(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(split_words(*buffer_of(texts), lower=True), SHINGLE)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: size of its set, two sums that identify the set, and its sketch."""
    for batch in batches:
        for part in slices(batch, "text"):
            values, bounds = _sets(part.column("text"))
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(salt)))]) for salt in (1, 2)]
            one, two = (np.diff(x[bounds]).view(np.int64) for x in sums)
            yield pa.record_batch({
                "id": part.column("id"), "n": pa.array(np.diff(bounds), pa.int64()),
                "set_a": pa.array(one), "set_b": pa.array(two),
                "sketch": pa.array([values[a:min(b, a + SKETCH)].tobytes()
                                    for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})


def _small(percent: int) -> int:
    """The most values that two similar sets can have together without sharing a run: each
    value that only one of them has parts two runs of shared ones."""
    return max((shared + single for shared in range(1, SKETCH) for single in range(1, SKETCH + 1 - shared)
                if 100 * shared >= percent * (shared + single) and shared - (RUN - 1) * (single + 1) < 1), default=0)


def _runs(small: int):
    """The lists that a document belongs to: hashes of its runs of retained values, and for
    sets of up to ``small`` values also of the single values."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64)
            sizes = np.minimum(np.asarray(batch.column("n")), SKETCH)
            node = np.repeat(np.arange(len(sizes)), sizes)
            keys = mix(mix(values[:-2]) + np.uint64(3) * values[1:-1] + np.uint64(5) * mix(values[2:] + np.uint64(1)))
            inside = np.flatnonzero(node[:-2] == node[2:]) if len(node) > 2 else np.zeros(0, np.int64)
            alone = np.flatnonzero(sizes[node] <= small)
            keys = np.concatenate([keys[inside], mix(values[alone] + np.uint64(7))])
            yield pa.record_batch({"run": pa.array(keys.view(np.int64), pa.int64()),
                                   "node": batch.column("node").take(pa.array(node[np.concatenate([inside, alone])]))})

    return lists


def _likely(threshold: float):
    """Keep the pairs whose union sketch does not rule out the threshold."""

    def matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = column.to_pylist()
        sizes = np.array([len(x) // 8 for x in rows], np.int64)
        out = np.full((len(rows), SKETCH), np.uint64(0xFFFFFFFFFFFFFFFF))
        out[np.arange(SKETCH) < sizes[:, None]] = np.frombuffer(b"".join(rows), np.uint64)
        return out, sizes

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            (one, m), (two, n) = matrix(batch.column("sketch_a")), matrix(batch.column("sketch_b"))
            both = np.sort(np.concatenate([one, two], axis=1), axis=1)
            filled = both != np.uint64(0xFFFFFFFFFFFFFFFF)
            new = filled.copy()
            new[:, 1:] &= both[:, 1:] != both[:, :-1]
            shared = np.zeros_like(new)
            shared[:, 1:] = filled[:, 1:] & (both[:, 1:] == both[:, :-1])
            # Beyond either full sketch's last value, the union is not known.
            last = np.minimum(np.where(m == SKETCH, one[:, -1], np.uint64(0xFFFFFFFFFFFFFFFE)),
                              np.where(n == SKETCH, two[:, -1], np.uint64(0xFFFFFFFFFFFFFFFE)))
            known = both <= last[:, None]
            union = (new & known).sum(axis=1)
            likeness = (shared & known).sum(axis=1) / np.maximum(union, 1)
            error = np.where((m < SKETCH) & (n < SKETCH), 1e-9,
                             MARGIN * np.sqrt(threshold * (1 - threshold) / np.maximum(union, 1)))
            sizes = [np.asarray(batch.column(x), np.float64) for x in ("n_a", "n_b")]
            fits = np.minimum(*sizes) >= threshold * np.maximum(*sizes) - 1e-9
            good = np.flatnonzero(fits & (likeness >= threshold - error))
            yield pa.record_batch({"a": batch.column("a").take(pa.array(good)),
                                   "b": batch.column("b").take(pa.array(good)),
                                   "likeness": pa.array(likeness[good])})

    return keep


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, bounds = _sets(part.column("text"))
            yield pa.record_batch({"node": part.column("id"),
                                   "full": pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])],
                                                    pa.binary())})


def _full(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The full sets of the documents whose ids are in ``nodes``."""
    few = nodes.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    texts = docs.join(F.broadcast(nodes) if few else nodes, "id", "left_semi").dropDuplicates(["id"])
    return texts.mapInArrow(_full_sets, f"node {docs.schema['id'].dataType.simpleString()}, full binary")


def _verified(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold, as links."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for i, (x, y) in enumerate(zip(batch.column("full_a"), batch.column("full_b"))):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    good.append(i)
            yield pa.record_batch({k: batch.column(k).take(pa.array(good, pa.int64())) for k in ("a", "b")})

    nodes = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    kind = docs.schema["id"].dataType.simpleString()
    full = _full(docs, nodes)
    both = (pairs.join(full.select(F.col("node").alias("b"), F.col("full").alias("full_b")), "b")
            .join(full.select(F.col("node").alias("a"), F.col("full").alias("full_a")), "a"))
    return both.select("a", "b", "full_a", "full_b").mapInArrow(check, f"a {kind}, b {kind}")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    Words are runs without white space with A-Z lower-cased. A text of fewer than five words
    has one shingle of them all; one without words, or null, has none and is linked with
    nothing. Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the
    least id of its group (its own when it is alone). Rows that share an id are one document
    whose first text, in order, is compared; a null id is a group of its own, null.
    """
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    sketched = stored(chosen.mapInArrow(
        _sketches, f"id {kind}, n long, set_a long, set_b long, sketch binary"), "sketches")
    same = ["n", "set_a", "set_b"]
    nodes = stored(sketched.where("n > 0 AND id IS NOT NULL").groupBy(*same)
                   .agg(F.min(F.struct("id", "sketch")).alias("x"))
                   .select(*same, F.col("x.id").alias("node"), F.col("x.sketch").alias("sketch")), "nodes")

    # A smaller set reaches the threshold only with an equal one.
    least = -(-percent // (100 - percent))
    runs = stored(nodes.where(F.col("n") >= least).select("n", "node", "sketch")
                  .mapInArrow(_runs(_small(percent)), f"run long, node {kind}"), "runs")
    lists = (runs.groupBy("run").agg(F.count("*").alias("members"), F.min("node").alias("first"),
                                     F.min_by("node", F.xxhash64("node")).alias("other")).where("members > 1"))
    listed = stored(runs.join(lists, "run"), "lists")
    short = (listed.where(F.col("members") <= SHORT).groupBy("run").agg(F.sort_array(F.collect_list("node")).alias("x"))
             .select(F.posexplode("x").alias("i", "a"), "x")
             .select("a", F.explode(F.expr("slice(x, i + 2, size(x))")).alias("b")))
    long = listed.where(F.col("members") > SHORT)
    hubs = long.select(F.explode(F.array("first", "other")).alias("hub"), "node").where("hub <> node").select(
        F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b"))

    sketch = nodes.select("node", "n", "sketch")
    likely = stored(
        short.union(hubs).distinct()
        .join(sketch.toDF("a", "n_a", "sketch_a"), "a").join(sketch.toDF("b", "n_b", "sketch_b"), "b")
        .mapInArrow(_likely(percent / 100), f"a {kind}, b {kind}, likeness double"), "likely")
    best = likely.groupBy("b").agg(F.max_by("a", F.struct("likeness", "a")).alias("a")).select("a", "b")
    found = nodes.select("node", F.col("node").alias("component")).where("false")
    for some in (lambda: best, lambda: _apart(likely, found)):
        candidates = stored(some(), "candidates")
        if not candidates.isEmpty():
            found = _joined(found, stored(_verified(chosen, candidates, percent), "links"))
    members = _long_members(sketch, long, found, percent)
    if not members.isEmpty():
        found = _joined(found, stored(_compared(chosen, members, percent), "links"))
    groups = nodes.join(found, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component_id"))
    # Sets are equal within a row of `nodes`; only rows with copies or links differ from their own id.
    return (sketched.select("id", *same).join(groups, same, "left")
            .select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def _apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs whose members are not in one component yet."""
    return (pairs.join(found.toDF("a", "group_a"), "a", "left").join(found.toDF("b", "group_b"), "b", "left")
            .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links."""
    return found if links.isEmpty() else connected_components(links.union(found.select("component", "node")))


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different values of some sketches: how many of these have each, and one that does."""
    for batch in batches:
        rows = batch.column("sketch").to_pylist()
        node = np.repeat(np.arange(len(rows)), [len(x) // 8 for x in rows])
        values, first, sets = np.unique(np.frombuffer(b"".join(rows), np.int64), return_index=True, return_counts=True)
        yield pa.record_batch({"node": batch.column("node").take(pa.array(node[first], pa.int64())),
                               "value": pa.array(values), "sets": pa.array(sets, pa.int64())})


def _long_members(sketch: DataFrame, long: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Members of long lists, by the lists' first members, where not all are in one component.

    ``outside``: not in the component that most members are in. ``scale``: like sizes differ by
    one at most. A similar set has the threshold's share of a set's values; members with less
    than a third of that in any other sketch are left out, which for a similar pair has a chance
    below 1e-12.
    """
    kind = sketch.schema["node"].dataType.simpleString()
    inside = stored(sketch.join(long.select("node").distinct(), "node", "left_semi"), "inside")
    own = (inside.select("node", "sketch").mapInArrow(_values, f"node {kind}, value long, sets long")
           .groupBy("value").agg(F.sum("sets").alias("sets"), F.min("node").alias("node"))
           .where("sets = 1").groupBy("node").agg(F.count("*").alias("own")))
    size = F.least("n", F.lit(SKETCH))
    able = inside.join(own, "node", "left").where(
        300 * (size - F.coalesce("own", F.lit(0))) >= percent * size).select("node", "n")
    members = stored(
        long.select("first", "node").distinct().join(able, "node").join(found.toDF("node", "group"), "node", "left")
        .select("first", "node", "n", F.coalesce("group", "node").alias("group"),
                F.floor(F.log("n") / (np.log(100 / percent) + 1e-6)).alias("scale")), "members")
    main = (members.groupBy("first", "group").agg(F.count("*").alias("size"))
            .groupBy("first").agg(F.max_by("group", F.struct("size", "group")).alias("main"), F.count("*").alias("groups"))
            .where("groups > 1"))
    return stored(members.join(main, "first").withColumn("outside", F.col("group") != F.col("main"))
                  .drop("main", "groups"), "apart")


def _compared(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links that join what similar pairs of an outside member and any other one join.

    Both sides are dealt into parts, and each part of one meets each part of the other in a
    block of its own, so no list is too long for one task.
    """
    kind = docs.schema["id"].dataType.simpleString()
    weight = F.col("n") + EACH
    parts = stored(members.groupBy("first", "scale").agg(
        F.ceil(F.sum(weight) / BLOCK).alias("parts"),
        F.ceil(F.sum(F.when(F.col("outside"), weight)) / BLOCK).alias("outside_parts")), "parts")
    grid = (parts.where("outside_parts > 0").select("first", F.col("scale").alias("x"), F.col("outside_parts").alias("x_parts"),
                                                    F.explode(F.expr("sequence(scale - 1, scale + 1)")).alias("y"))
            .join(parts.select("first", F.col("scale").alias("y"), F.col("parts").alias("y_parts")), ["first", "y"]))
    place = F.xxhash64("node")
    block = ["first", "x", "y", "i", "j"]
    outside = members.where("outside").withColumnRenamed("scale", "x").join(grid, ["first", "x"]).select(
        "first", "x", "y", F.pmod(place, "x_parts").alias("i"), F.explode(F.expr("sequence(0, y_parts - 1)")).alias("j"),
        "node", "group", F.lit(True).alias("outside"))
    others = members.withColumnRenamed("scale", "y").join(grid, ["first", "y"]).select(
        "first", "x", "y", F.explode(F.expr("sequence(0, x_parts - 1)")).alias("i"), F.pmod(place, "y_parts").alias("j"),
        "node", "group", F.lit(False).alias("outside"))
    dealt = stored(outside.union(others), "blocks")

    def compare(table: pa.Table) -> pa.Table:
        sides = [table.filter(table.column("outside")), table.filter(pa.compute.invert(table.column("outside")))]
        sets = [[np.frombuffer(x, np.uint64) for x in side.column("full").to_pylist()] for side in sides]
        if not all(sets):
            return pa.table({"a": table.column("node").slice(0, 0), "b": table.column("node").slice(0, 0)})
        values = [np.concatenate(x) for x in sets]
        rows = [np.repeat(np.arange(len(x)), [len(y) for y in x]) for x in sets]
        common = np.intersect1d(*values)
        shared = np.zeros([len(x) for x in sets], np.float32)  # exact up to 2 ** 24
        places = [np.minimum(np.searchsorted(common, x), max(len(common) - 1, 0)) for x in values]
        hits = [np.flatnonzero(common[at] == x) if len(common) else at[:0] for at, x in zip(places, values)]
        for start in range(0, len(common), COLUMNS):
            width = min(COLUMNS, len(common) - start)
            has = []
            for row, at, hit, x in zip(rows, places, hits, sets):
                hit = hit[(at[hit] >= start) & (at[hit] < start + width)]
                has.append(np.zeros((len(x), width), np.float32))
                has[-1][row[hit], at[hit] - start] = 1
            shared += has[0] @ has[1].T
        shared = shared.astype(np.int64)
        sizes = [np.array([len(y) for y in x], np.int64) for x in sets]
        similar = 100 * shared >= percent * (sizes[0][:, None] + sizes[1] - shared)
        # Each row and column takes the least row it can reach; a link to that row is enough.
        none = len(similar)
        label = np.arange(none)
        while True:
            across = np.where(similar, label[:, None], none).min(axis=0)
            new = np.minimum(label, np.where(similar, across, none).min(axis=1))
            if (new == label).all():
                break
            label = new
        linked = np.flatnonzero(across < none)
        node, group = (pa.concat_arrays([x for side in (sides[0], sides[1].take(pa.array(linked)))
                                         for x in side.column(c).chunks]) for c in ("node", "group"))
        least = pa.array(np.concatenate([label, across[linked]]))
        new = pa.compute.not_equal(group, group.take(least))
        return pa.table({"a": node.take(least).filter(new), "b": node.filter(new)})

    full = _full(docs, dealt.select(F.col("node").alias("id")).distinct())
    return (dealt.join(full, "node").select(*block, "node", "group", "outside", "full")
            .groupBy(*block).applyInArrow(compare, f"a {kind}, b {kind}").distinct())
