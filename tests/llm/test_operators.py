"""Each corpus operator against a plain version of itself, on small rows made here."""

from __future__ import annotations

import collections
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldpay.llm import decontamination, fingerprints, hidden_markov, near_duplicates, packing, pseudonyms
from fieldpay.llm import quality, repeated_windows, samples, sharding, token_counts
from fieldpay.llm.exchange import in_blocks
from fieldpay.llm.words import buffer_of, slices, split_words, window_hashes

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, block string, n int"  # with names the operators use themselves


def words_of(text, lower=False):
    text = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "") if lower else text or ""
    return re.findall(WORD, text)


def made_up(n, seed=1):
    """Texts made up for the test: copies, near copies, shared passages, odd and empty ones."""
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgKl" for b in "aéiou" for c in ("n", "r,", "st.", "")]
    def text(k):
        return " ".join(rng.choices(vocabulary, k=k))
    passage, texts = text(50), []
    for i in range(n):
        kind = i % 6
        if kind == 0 or not texts:
            texts.append(text(rng.choice([1, 4, 5, 20, 120, 300])))
        elif kind == 1:
            texts.append(texts[-1])
        elif kind == 2:
            old = (texts[-1] or "x").split(" ")
            old[rng.randrange(len(old))] = "changed"
            texts.append(" ".join(old))
        elif kind == 3:
            texts.append(text(60) + "\n" + passage + "\t" + text(60))
        else:
            texts.append(rng.choice([text(90), text(200)]))
    return texts + ["", None, " \n\t ", "one", "one", " wide \x1c odd", "a b " * 60, "x" * 5000]


@pytest.fixture(scope="module")
def texts():
    return made_up(90)


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "b", None) for i, t in enumerate(texts)] + [(None, texts[0], None, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_tell_words_and_windows_apart(texts):
    import pyarrow as pa

    words = split_words(*buffer_of(pa.array(texts)))
    flat = [w for t in texts for w in words_of(t)]
    assert len(words.hashes) == len(flat)
    assert len(set(words.hashes.tolist())) == len(set(flat))
    hashes, _ = window_hashes(words.hashes, words.bounds, 3)
    runs = [tuple(w[i:i + 3]) for t in texts for w in [words_of(t)] for i in range(len(w) - 2)]
    assert collections.Counter(hashes.tolist()).most_common(1)[0][1] == collections.Counter(runs).most_common(1)[0][1]
    assert len(set(hashes.tolist())) == len(set(runs))


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages_are_removed(docs, texts, window):
    got = {r.doc_id: r for r in repeated_windows.remove_repeated_windows(docs, window=window).collect()}
    all_texts = [*enumerate(texts), (None, texts[0])]
    runs = collections.Counter(tuple(w[i:i + window]) for _, t in all_texts for w in [words_of(t)]
                               for i in range(len(w) - window + 1))
    for doc_id, text in all_texts:
        w = words_of(text)
        gone = {j for i in range(len(w) - window + 1) if runs[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (got[doc_id].kept_text, got[doc_id].n_words, got[doc_id].n_removed) == (kept, len(w), len(gone))


def shingles(text):
    w = words_of(text, lower=True)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_are_the_linked_components(docs, texts, percent):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, percent=percent).collect()}
    assert len(got) == len(texts) + 1 and got[None].component_id is None
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [
        (len(s), find(i)) for i, s in enumerate(sets)]


def test_versions_of_one_text_in_long_lists_are_grouped(spark):
    """Seventy made-up versions of one text, each with two words changed, are one group."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(70):
        version = list(base)
        for j in rng.sample(range(300), 2):
            version[j] = f"v{i}x{j}"
        rows.append((i, " ".join(version)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=85)
    assert {r.component_id for r in got.collect()} == {0}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 9000])
def test_a_version_is_linked_through_any_member_of_a_long_list(spark, monkeypatch, block):
    """Made-up versions of one text: those with three changed words are similar to the only one
    with a single change, not to those with two."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(5)
    rows = []
    for i, changes in enumerate([2] * 90 + [3] * 20 + [1]):
        version = [f"w{j}" for j in range(300)]
        for j in rng.sample(range(5, 295, 6), changes):
            version[j] = f"v{i}x{j}"
        rows.append((i, " ".join(version)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=85)
    assert {r.component_id for r in got.collect()} == {0}


def test_short_texts_with_one_more_word_are_grouped(spark):
    """Eight words and one more share four of five shingles."""
    rows = [(100 * i + j, " ".join(f"w{i}x{k}" for k in range(8 + j))) for i in range(20) for j in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs, percent=80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 100 * 100 for i, _ in rows}


def test_fingerprints_estimate_shared_shingles(docs, texts):
    other = texts[1:] + texts[:1]
    spark = docs.sparkSession
    rows = spark.createDataFrame(list(zip(texts, other)), "a string, b string")
    got = fingerprints.with_fingerprints(rows, x="a", y="b").select(
        fingerprints.likeness(F.col("x"), F.col("y")).alias("near"), fingerprints.as_text(F.col("x")).alias("x"),
        fingerprints.as_text(F.col("y")).alias("y"), "a", "b").collect()
    errors = []
    for r in got:
        a, b = shingles(r.a), shingles(r.b)
        errors.append(r.near - (len(a & b) / len(a | b) if a | b else 1.0))
        if (r.a or "") == (r.b or ""):
            assert r.x == r.y and r.near == 1
    assert max(map(abs, errors)) < 0.25 and abs(np.mean(errors)) < 0.02


def test_contamination_counts_hit_words(spark, docs, texts):
    def norm(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(words_of(text, lower=True)))
    items = [(1, " ".join(words_of(texts[3])[60:90])), (20, texts[3]), (3, "ONE"), (4, None), (5, ""), (3, "one")]
    windows = collections.defaultdict(set)
    for item, text in items:
        w = norm(text)
        for i in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows[tuple(w[i:i + 13])].add(str(item))
    got = {r.doc_id: r for r in decontamination.contamination(
        docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    for i, text in enumerate(texts):
        w, hit, found = norm(text), set(), set()
        for size in {len(x) for x in windows}:
            for j in range(len(w) - size + 1):
                if tuple(w[j:j + size]) in windows:
                    hit |= set(range(j, j + size))
                    found |= windows[tuple(w[j:j + size])]
        r = got[i]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (
            len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    assert len(got) == len(texts) + 1


def test_pseudonyms_keep_formats_and_link_values(spark):
    """All personal values here are made up for the test."""
    rows = [
        ("Pay 4111 1111 1111 1111 or 4111111111111111 now", r"Pay \d{4} \d{4} \d{4} \d{4} or \d{16} now", 2),
        ("Bad 4111111111111112 stays", "Bad 4111111111111112 stays", 1),
        ("+1 (803) 555-5351.", r"\+\d \(\d{3}\) \d{3}-\d{4}\.", 1),
        ("at 144.137.247.239, born 1980-02-29", r"at \d+\.\d+\.\d+\.\d+, born (19|20)\d\d-\d\d-\d\d", 2),
        ("mail jo.33@mail7.example.com!", r"mail u\d{19}@h\d{13}\.invalid!", 1),
        ("Write to anna@example.com", r"Write to u\d{19}@h\d{13}\.invalid", 1),
        ("2021-02-30 and v1.2.3 and 12,000", "2021-02-30 and v1.2.3 and 12,000", 1),
        ("", "", 0), (None, None, 0),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "text string").coalesce(1)
    got = pseudonyms.pseudonymised(df, "key", replaced="n").collect()
    for (text, pattern, n), r in zip(rows, got):
        assert r.n == n and (r.text is None if text is None else re.fullmatch(pattern, r.text)), r
    spaced, plain = re.findall(r"\d{4} \d{4} \d{4} \d{4}|\d{16}", got[0].text)
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    digits = [int(c) for c in reversed(plain)]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert pseudonyms.pseudonymised(df, "other").first().text != got[0].text


@pytest.mark.parametrize("before, card, after", [
    ("", "4111 1111 1111 1111", " 12/27"), ("", "4111111111111111", " 123"), ("", "4111-1111-1111-1111", "-12/27"),
    ("", "4111 1111 1111 1111", " 123 12/27"), ("12345 ", "4111 1111 1111 1111", " 2027"), ("", "3782 822463 10005", " 1234"),
    ("7 ", "4111111111111111", " 12 27"), ("", "4222 2222 2222 2", " 12/27"), ("", "6304 0000 0000 0000 000", " 12/27"),
])
def test_numbers_next_to_a_card_do_not_hide_it(spark, before, card, after):
    """The card numbers are made up for the test or publicly known test numbers."""
    df = spark.createDataFrame([(f"Card {before}{card}{after}",)], "text string")
    got = pseudonyms.pseudonymised(df, "key").first().text
    shape = re.sub("[0-9]", "[0-9]", card)
    assert re.fullmatch(f"Card {before}{shape}{after}", got) and card not in got


def test_permutation_reaches_every_value_once(spark):
    got = spark.range(17 * 29).select(pseudonyms.permuted(F.col("id"), F.lit(17), F.lit(29), F.lit("k")).alias("x"))
    assert sorted(r.x for r in got.collect()) == list(range(17 * 29))


def test_packing_places_each_token_once_within_all_limits(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_examples(docs.where("doc_id IS NOT NULL"), prompt="block", tokens=128, segments=3,
                                 loss_tokens=100).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode("b", add_special_tokens=False).ids,
                       *tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert sum(r.loss_tokens for r in own) == len(ids) - 1  # the prompt is one token
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 128 and len(own) <= 3 and sum(r.loss_tokens for r in own) <= 100


def test_length_histogram_answers_every_limit(docs):
    sizes = [r.doc_tokens - 1 for r in packing.pack_examples(docs, tokens=1 << 20).collect()]
    histogram = token_counts.length_histogram(docs)
    limits = [0, 1, 7, 100, 10**6]
    assert token_counts.tokens_within(histogram, limits) == {x: sum(min(s, x) for s in sizes) for x in limits}
    for r in token_counts.context_limits(histogram).collect():
        longer = [s for s in sizes if s >= r.n_tokens]
        assert (r.documents_at_least, r.tokens_at_least) == (len(longer), sum(longer))
        assert r.tokens_within == sum(min(s, r.n_tokens) for s in sizes)
    assert token_counts.length_quantile(histogram, 0.5) == sorted(sizes)[(len(sizes) - 1) // 2]


def test_shards_hold_like_bytes_and_number_their_records(docs):
    rows = sharding.shard_records(docs, shards=4).collect()
    by_shard = collections.defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    loads = [sum(r.size for r in x) for x in by_shard.values()]
    assert len(loads) == 4 and max(loads) - min(loads) < 0.1 * max(loads)
    for x in by_shard.values():
        assert sorted(r.position for r in x) == list(range(len(x)))
    assert {r.text_crc32 for r in rows if r.doc_id is None} == {zlib.crc32(docs.where("doc_id IS NULL").first().text.encode())}


def test_a_new_shard_takes_slots_only_into_itself(spark, tmp_path):
    sizes = {s: 100 + s % 37 for s in range(1000)}
    old = sharding.balanced_map(sizes, 10, 1000)
    new = sharding.rebalanced_map(old, sizes, 11)
    loads = collections.Counter()
    for slot, shard in new.items():
        loads[shard] += sizes[slot]
    assert {new[s] for s in new if new[s] != old[s]} == {10}
    assert max(loads.values()) < 1.04 * min(loads.values())
    sharding.save_map(spark, old, str(tmp_path), 1)
    sharding.save_map(spark, new, str(tmp_path), 2)
    assert sharding.load_map(spark, str(tmp_path), 1) == old and sharding.load_map(spark, str(tmp_path), 2) == new


def test_grown_data_keeps_most_records_in_their_shards(spark, tmp_path):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    def shards(n):
        rows = sharding.shard_records(docs.where(F.col("doc_id") < n), shards=5, maps=f"{tmp_path}/maps").collect()
        return {r.doc_id: r.shard for r in rows}
    old, new = shards(2500), shards(3000)
    assert sum(new[i] != old[i] for i in old) < 0.1 * len(old)
    assert sharding.latest_version(spark, f"{tmp_path}/maps") == 2


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(5)
    good, bad = ["river", "stone", "walks", "evening", "letter"], ["zzx!!", "qqk!!", "wwv!!", "xxj!!"]
    rows = [(" ".join(rng.choices(good if i % 2 else bad, k=30)), i % 2) for i in range(200)]
    model = quality.train(spark.createDataFrame(rows[:120] + [(None, 1), ("", None)], "text string, label int"))
    got = quality.score_quality(spark.createDataFrame(rows[120:], "text string, label int"), model).collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in got)


def test_copies_of_one_text_take_one_place_in_the_quality_sample(spark):
    """Made-up texts; the one that comes first in the sample's order has more copies than fit."""
    rng = random.Random(9)
    rows = [(" ".join(rng.choices(words, k=20)), label) for _ in range(40)
            for label, words in enumerate((["buy", "cheap", "click"], ["river", "stone", "forest"]))]
    df = spark.createDataFrame(rows, "text string, label int")
    hot = df.orderBy(F.xxhash64("text")).limit(1)
    copies = hot.crossJoin(spark.range(200)).select("text", "label")
    model = quality.train(df.union(copies), sample=100)
    bad, good = quality.score_quality(spark.createDataFrame(
        [("click cheap buy cheap",), ("forest river stone river",)], "text string").coalesce(1), model).collect()
    assert bad.score < 0.3 < 0.7 < good.score


def test_markov_scores_are_exact(docs, texts):
    import math

    got = hidden_markov.score_texts(docs, "doc_id % 5 <> 1").toPandas().set_index("doc_id")
    counts = collections.Counter()
    for i, text in enumerate(texts):
        if i % 5 != 1:
            counts.update([*words_of(text, lower=True), None])
    total, types = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = [*words_of(text, lower=True), None]
        base = sum(math.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (types + 1))) for t in tokens)
        assert abs(got.base_score[i] - base) < 1e-9 * max(1, abs(base))
        assert (got.n_tokens[i], got.n_known[i]) == (len(tokens), sum(t in counts for t in tokens))
    assert got.score.sum() > got.base_score.sum()


def test_states_differ_when_all_training_texts_are_long(spark):
    rng = random.Random(4)
    rows = [(" ".join(rng.choices([f"{x}{end}" for x in "abcdefgh" for end in ends], k=6000)),)
            for ends in (["ing", "ed"], ["ción", "mente"]) for _ in range(6)]
    assert all(len(r[0].encode()) > hidden_markov.START_BYTES for r in rows)
    chain = hidden_markov.train(spark.createDataFrame(rows, "text string"))
    assert np.ptp(chain.classes, axis=0).max() > 0.01


def test_forward_recursion_sums_over_all_paths():
    import itertools
    import math

    rng = np.random.default_rng(2)
    states = hidden_markov.STATES
    chain = hidden_markov.Chain(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states), None)
    ratios, seen = rng.uniform(0.1, 3, (5, states)), np.array([1, 4, 0, 2])
    brute = sum(chain.first[p[0]] * math.prod(chain.following[a, b] for a, b in zip(p, p[1:]))
                * math.prod(ratios[c, s] for c, s in zip(seen, p)) for p in itertools.product(range(states), repeat=3))
    assert hidden_markov._likelihoods(chain, ratios, seen, np.array([0, 3]))[0] == pytest.approx(math.log10(brute))


def test_empty_tables_give_empty_results(spark, empty):
    items = spark.createDataFrame([], "item_id int, text string")
    model = quality.train(empty.select("text", F.lit(1).alias("label")))
    for found in (
        repeated_windows.remove_repeated_windows(empty), near_duplicates.near_duplicate_groups(empty),
        decontamination.contamination(empty, items), pseudonyms.pseudonymised(empty, "k"),
        packing.pack_examples(empty), token_counts.context_limits(token_counts.length_histogram(empty)),
        sharding.shard_records(empty), quality.score_quality(empty, model), hidden_markov.score_texts(empty, "true"),
        fingerprints.with_fingerprints(empty, print="text"), in_blocks(empty)[0],
    ):
        assert found.count() == 0


def test_labelled_texts_are_sampled_by_hashes_as_from_the_joined_table(spark):
    docs = spark.createDataFrame([(i, f"text {i % 40}" if i % 9 else None) for i in range(90)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, [0, 1, None][i % 3]) for i in range(0, 90, 2)], "doc_id long, label int")
    joined = docs.join(labels.where("label IS NOT NULL"), "doc_id").select("text", "label")
    for most in (7, 1000):
        chosen = samples.labelled_sample(docs, labels, "doc_id", most)
        assert chosen.count() <= most
        assert samples.distinct_sample(chosen, most).collect() == samples.distinct_sample(joined, most).collect()


def test_values_that_sketches_share_are_counted_where_they_are():
    sketches = [np.array([1, 2, 3, 100 + i], np.int64).tobytes() for i in range(50)]
    batch = pa.record_batch({"node": pa.array(range(50), pa.int64()), "sketch": pa.array(sketches, pa.binary())})
    found = next(near_duplicates._values(iter([batch]))).to_pylist()
    assert {r["value"]: r["sets"] for r in found} == {1: 50, 2: 50, 3: 50} | {100 + i: 1 for i in range(50)}
    assert all(r["value"] == 100 + r["node"] for r in found if r["sets"] == 1)


def test_long_batches_take_little_memory():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    texts = [" ".join(rng.choices(words, k=700)) for _ in range(2000)]
    batch = pa.record_batch({"id": pa.array(range(2000), pa.int64()), "text": pa.array(texts)})

    def sketch():
        return sum(x.num_rows for x in near_duplicates._sketches(iter([batch])))

    def features():
        return sum(len(rows) > 0 for part in slices(batch, "text", 4 << 20) for rows, _ in quality._features(part))

    for work, most in ((sketch, 35), (features, 65)):
        tracemalloc.start()
        assert work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < most << 20, work.__name__
