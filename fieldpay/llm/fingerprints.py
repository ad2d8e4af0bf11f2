"""Short fingerprints of texts whose likeness estimates how much the texts share.

One-permutation MinHash: each five-word shingle is hashed once; the top bits of the
hash choose one of BINS bins, and a bin keeps its least hash. A bin that stays empty
borrows from an occupied one, found in an order that depends on the bin alone (optimal
densification), so short texts compare as well as long ones. Of each bin only BITS
low bits are stored, eight bins to a 64-bit number; bins that agree by chance are
taken out of the estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpay.llm.sqltext import SPACES, ascii_lower, let, words_between

SHINGLE = 5
BINS = 128
BITS = 8
#: Bins that an empty one tries in turn; only where all are empty are the occupied ones ranked.
TRIES = 8

_BIN_SHIFT = 64 - (BINS.bit_length() - 1)
_PRIME = (1 << 31) - 1


def _bin(hash_: Column) -> Column:
    return F.shiftrightunsigned(hash_, _BIN_SHIFT)


def _shingle_hashes(words: Column) -> Column:
    """Hashes of all runs of five words; of the whole text if it has fewer; none without words."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE),
                       lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE)]))
    return (F.when(F.size(words) >= SHINGLE, runs).when(F.size(words) > 0, F.array(F.xxhash64(words)))
            .otherwise(F.array().cast("array<bigint>")))


def _least_by_bin(hashes: Column) -> Column:
    """The least hash of each occupied bin: where the bin changes in sorted order."""
    return let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))))


def _bin_values(least: Column) -> Column:
    """BITS low bits for each bin, in the order of the bins."""
    bins = F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint"))
    empty = F.array_except(bins, F.transform(least, _bin))
    # A bin's number, then its value plus one, or 0 if it is empty: sorted, they are in the order of the bins.
    entries = F.sort_array(F.concat(
        F.transform(least, lambda h: F.shiftleft(_bin(h), BITS + 1) + _low(h, BITS) + 1),
        F.transform(empty, lambda b: F.shiftleft(b, BITS + 1))))
    own = F.transform(entries, lambda x: F.nullif(_low(x, BITS + 1), F.lit(0).cast("bigint")) - 1)
    return let(own, lambda values: F.transform(values, lambda value, b: F.coalesce(
        value, *[F.get(values, F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(TRIES)],
        _low(_first_donor(least, b), BITS))))


def _low(x: Column, bits: int) -> Column:
    return x.bitwiseAND(F.lit((1 << bits) - 1).cast("bigint"))


def _first_donor(least: Column, empty_bin: Column) -> Column:
    """The hash of the occupied bin that comes first in an empty bin's own order of all bins."""
    ranks = let(F.pmod(F.xxhash64(empty_bin), F.lit(_PRIME - 1)) + 1, lambda a: F.transform(
        least, lambda h, i: (_bin(h) + 1) * a % _PRIME * BINS + i))
    return F.get(least, (F.array_min(ranks) % BINS).cast("int"))


def _packed(values: Column) -> Column:
    per = 64 // BITS

    def number(i: Column) -> Column:
        out = F.get(values, i * per)
        for j in range(1, per):
            out = F.shiftleft(out, BITS).bitwiseOR(F.get(values, i * per + j))
        return out

    return F.transform(F.sequence(F.lit(0), F.lit(BINS // per - 1)), number)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as an array of 64-bit numbers.

    Words are runs without white space, A-Z lower-cased. Equal texts have equal fingerprints;
    a null text, or one without words, has an empty one.
    """
    return let(words_between(ascii_lower(text), SPACES), lambda words: let(
        _least_by_bin(_shingle_hashes(words)), lambda least: F.when(
            F.size(least) > 0, let(_bin_values(least), _packed)).otherwise(F.array().cast("array<bigint>"))))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share (0 to 1) of two texts' shingles that both have, from their fingerprints.

    Two empty fingerprints are alike; an empty one is unlike any other.
    """
    def equal_bytes(x: Column, y: Column) -> Column:
        """Bytes that agree: those of the exclusive or that have no bit set."""
        def folded(by: int):
            return lambda d: d.bitwiseOR(F.shiftrightunsigned(d, by))

        bits = let(let(let(x.bitwiseXOR(y), folded(4)), folded(2)), folded(1))
        return 8 - F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    same = F.aggregate(F.zip_with(one, other, equal_bytes), F.lit(0), lambda a, x: a + x) / BINS
    chance = 1 / (1 << BITS)
    return (F.when((F.size(one) == 0) & (F.size(other) == 0), F.lit(1.0))
            .when((F.size(one) == 0) | (F.size(other) == 0), F.lit(0.0))
            .otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance))))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_fingerprints(docs: DataFrame, **columns: str) -> DataFrame:
    """Add a fingerprint column for each text column: ``with_fingerprints(docs, print="text")``."""
    return docs.withColumns({name: fingerprint(F.col(text)) for name, text in columns.items()})
