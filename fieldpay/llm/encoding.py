"""Encode whole texts with a public tokenizer, inside tasks.

The vocabularies used here never join what stands on both sides of a blank, so a
text is cut at blanks and line breaks, each distinct piece is encoded once per
worker and remembered, and a text's ids are its pieces' ids in a row.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np

#: Pieces remembered per worker. Beyond it the half that was met last is forgotten.
REMEMBERED = 600_000
#: A character with an id of its own, put between pieces that are encoded together.
_BETWEEN = "\x02"
#: Signs that end a word and are encoded apart from it.
_SIGNS = ".,;:!?"
#: Words whose letters, accented ones included, each have one lower-case form wherever they
#: stand, and no other composed form.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿĀ-įĲ-ňŊ-žŒœ]+")
_UNUSUAL = re.compile("[^\0-įı-ɏ\u2010-\u2027]")

#: The vocabulary spells bytes as letters; those of 128 or more that aren't visible signs
#: are shifted to letters from 289 on.
_BYTE_LETTERS = {byte: 256 + 33 + i for i, byte in enumerate([*range(127, 161), 173])}

#: A vocabulary must encode this the same whole and in pieces.
_SAMPLE = "Some  words, SOME Years: años \u00dcber!\nit's 12 x\u0301."


def vocabulary_path() -> str:
    """The default tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _lower(text: str) -> str:
    """The text in lower case, so that fewer pieces differ; as it is if it has letters whose
    lower case could depend on their neighbours."""
    return text.lower() if text.isascii() or not _UNUSUAL.search(text) else text


class Encoder:
    """Ids of texts, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self._model = self._tokenizer.model
        self._between = self._ids(_BETWEEN)
        self._known: dict[str, bytes] = {"": b""}
        if self.encode([_SAMPLE])[0] != self._ids(_SAMPLE).tobytes():
            raise ValueError(f"{path} tells case apart or joins words, so texts can't be encoded word by word")

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        pieces = [_lower(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set().union(*pieces).difference(self._known)
        if new and len(self._known) > REMEMBERED:
            self._known = dict(itertools.islice(self._known.items(), REMEMBERED // 2))
            new = set().union(*pieces).difference(self._known)
        self._learn(new)
        return [b"".join(map(self._known.__getitem__, x)) for x in pieces]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces. A plain word with signs behind it is encoded as the
        lower-case word and the signs, which the tokenizer would separate anyway."""
        known, others, signed = self._known, [], []
        for piece in pieces:
            word = piece.rstrip(_SIGNS)
            if not _PLAIN.fullmatch(word):
                others.append(piece)
                continue
            lower = word.lower()
            ids = known.get(lower)
            if ids is None:
                ids = known[lower] = self._word(lower)
            if len(word) == len(piece):
                known[piece] = ids
            else:
                signed.append(piece)
        ends = {piece[len(piece.rstrip(_SIGNS)):] for piece in signed}
        wanted = ends.union(others).difference(known)
        self._encode_together([x for x in wanted if _BETWEEN not in x])
        known.update((x, self._ids(x).tobytes()) for x in wanted if _BETWEEN in x)
        for piece in signed:
            word = piece.rstrip(_SIGNS)
            known[piece] = known[word.lower()] + known[piece[len(word):]]

    def _word(self, word: str) -> bytes:
        """The ids of one lower-case word, got from the vocabulary's merges directly."""
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()

    def _encode_together(self, pieces: list[str]) -> None:
        for i in range(0, len(pieces), 1000):
            some = pieces[i:i + 1000]
            ids = self._ids(f" {_BETWEEN} ".join(some))
            ends = np.flatnonzero(ids == self._between[0])
            data = ids.tobytes()
            starts = [0, *(4 * ends + 4).tolist()]
            self._known.update((x, data[a:b]) for x, a, b in zip(some, starts, [*(4 * ends).tolist(), len(data)]))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
