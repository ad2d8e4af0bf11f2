"""Ids that are put together word by word equal those of the whole text."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldpay.llm import queries
from fieldpay.llm.encoding import Encoder, vocabulary_path


def test_every_latin_letter_and_sign(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr("fieldpay.llm.encoding.REMEMBERED", 500)
    whole = Tokenizer.from_file(vocabulary_path())
    whole.encode_special_tokens = True
    letters = [chr(c) for c in (*range(32, 127), *range(0xA0, 0x250), 0x301, 0x3A3, 0x4E00, 0x1F600)]
    texts = [f"{a}ab {b}{a}{b}, Ab{a}. {b.upper()}x{a}?! {a}" for a, b in zip(letters, letters[1:] + letters[:1])]
    got = Encoder(vocabulary_path()).encode([*texts, "", None])
    for text, ids in zip([*texts, "", ""], got):
        assert ids == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_a_vocabulary_that_joins_words_is_rejected():
    with pytest.raises(ValueError, match="word by word"):
        Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_short_texts_fill_their_sequences(spark, out_dir):
    texts = [(i, f"text {i % 90}") for i in range(20_000)]
    spark.createDataFrame(texts, "doc_id long, text string").coalesce(2).write.parquet(f"{out_dir}/documents.parquet")
    sizes = queries.packed_documents(spark, out_dir).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    count, tokens = sizes.agg(F.count("*"), F.sum("n")).first()
    assert tokens / count > 0.95 * 2048
