"""Replace personal numbers and dates by keyed pseudonyms of the same format.

A Feistel network permutes the digits of a value within all values of its format, so
a card number becomes another valid card number and a date another date. The same
value gets the same pseudonym in every document, which keeps records linked, and only
a holder of the key can map it back. E-mail addresses and secret keys, which have no
small format, get keyed digests in their own shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpay.llm.sqltext import let

ROUNDS = 6

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Card numbers as they are printed: 4-4-4-4, also with three digits more, 4-6-5 and 4-6-4. The
#: three digits are not taken from a phone or social number that follows.
_PRINTED = (r"[0-9]{4}(?:(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3}(?![0-9-]|[ .][0-9]{3}[ .-]?[0-9]{4}))?"
            r"|[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])")
_UNBROKEN = r"[0-9]{13,19}(?![0-9])"
#: What is looked for, by kind. Guards keep a pattern from starting inside a longer number.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<![A-Za-z0-9])(?=[a-f]*[0-9]|[A-F]*[0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])",
    "address": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "iso_date": r"(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])",
    "day_first": r"(?<![0-9./])(?:0[1-9]|[12][0-9]|3[01])[./](?:0[1-9]|1[0-2])[./](?:19|20)[0-9]{2}(?![0-9/])",
    # Other groupings end before a number that is a card by itself.
    "card": rf"(?<![0-9-])(?:{_PRINTED}|{_UNBROKEN}"
            rf"|[0-9](?:(?![ -](?:{_PRINTED}|{_UNBROKEN}))[ -]?[0-9]){{12,18}}(?![0-9-]))",
    "phone": r"(?:(?<![0-9A-Za-z])\+[0-9]{1,3}[ .-]?)?(?<![0-9])(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "social": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
}
_ANY = "|".join(PATTERNS.values())

#: Dates are permuted among the 73,049 days from 1900 to 2099: 17 times 4,297.
_DAYS = (17, 4297)


def _digest(key: Column, *values: Column, digits: int = 15) -> Column:
    """Keyed, evenly spread number from some values."""
    text = F.concat_ws("/", key, *[v.cast("string") for v in values])
    return F.conv(F.substring(F.sha2(text, 256), 1, digits), 16, 10).cast("bigint")


def permuted(value: Column, high: Column, low: Column, key: Column) -> Column:
    """Permute the numbers from 0 to high * low - 1: a Feistel network on quotient and
    remainder, whose rounds shift one by a digest of the other."""
    def turn(state: Column, i: Column) -> Column:
        left = F.pmod(state["l"] + _digest(key, i, state["r"]), high)
        right = F.pmod(state["r"] + _digest(key, i, state["l"]), low)
        return F.struct(F.when(i % 2 == 0, left).otherwise(state["l"]).alias("l"),
                        F.when(i % 2 == 1, right).otherwise(state["r"]).alias("r"))

    start = F.struct(F.floor(value / low).cast("bigint").alias("l"), (value % low).cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["l"] * low + s["r"])


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("bigint")


def _permuted_digits(digits: Column, key: Column) -> Column:
    """Permute a string of up to 18 digits among all strings of its length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    start = F.struct(F.substring(digits, F.lit(1), size - half).cast("bigint").alias("l"),
                     F.substring(digits, size - half + 1, half).cast("bigint").alias("r"))

    def turn(state: Column, i: Column) -> Column:
        left = F.pmod(state["l"] + _digest(key, size, i, state["r"]), _power(size - half))
        right = F.pmod(state["r"] + _digest(key, size, i, state["l"]), _power(half))
        return F.struct(F.when(i % 2 == 0, left).otherwise(state["l"]).alias("l"),
                        F.when(i % 2 == 1, right).otherwise(state["r"]).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(
        F.lpad(s["l"].cast("string"), size - half, "0"), F.lpad(s["r"].cast("string"), half, "0")))


def _check_sum(digits: Column) -> Column:
    """Sum of a card number's digits by the Luhn rule: every second one, from the last but
    one on, counts double, less nine above nine."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, double).otherwise(digit)

    return F.aggregate(places, F.lit(0), add)


def _in_shape(shape: Column, digits: Column) -> Column:
    """Put digits in the places of a text's own digits."""
    state = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def put(s: Column, c: Column) -> Column:
        number = c.between("0", "9")
        return F.struct(F.concat(s["out"], F.when(number, F.substring(digits, s["next"], F.lit(1))).otherwise(c)).alias("out"),
                        (s["next"] + number.cast("int")).alias("next"))

    return F.aggregate(F.split(shape, ""), state, put, lambda s: s["out"])


def _date(found: Column, layout: str, key: Column) -> Column:
    """Another day in the same layout; an impossible date stays."""
    first = F.lit("1900-01-01").cast("date")
    day = F.try_to_timestamp(found, F.lit(layout)).cast("date")
    number = permuted(F.date_diff(day, first).cast("bigint"), F.lit(_DAYS[0]), F.lit(_DAYS[1]), key)
    return F.when(day.isNull(), found).otherwise(F.date_format(F.date_add(first, number.cast("int")), layout))


def _card(found: Column, key: Column) -> Column:
    """Another valid card number in the same shape. Short numbers that follow a card, such as its
    expiry date, can be in what was found: if the check digit fails, up to three last groups are
    left out. What fails then, too, stays as it is."""
    def valid(x: Column) -> Column:
        return let(F.regexp_replace(x, "[^0-9]", ""), lambda d: (F.length(d) >= 13) & (_check_sum(d) % 10 == 0))

    def changed(x: Column) -> Column:
        return let(F.regexp_replace(x, "[^0-9]", ""), lambda d: let(
            _permuted_digits(F.substring(d, F.lit(1), F.length(d) - 1), key), lambda new: _in_shape(
                x, F.concat(new, F.pmod(-_check_sum(F.concat(new, F.lit("0"))), F.lit(10)).cast("string")))))

    shorter = [F.when(found.rlike("^[0-9]{4}"), F.regexp_replace(found, f"(?:[ -][0-9]+){{{n}}}$", "")) for n in (1, 2, 3)]
    return let(F.get(F.filter(F.array(found, *shorter), valid), F.lit(0)), lambda x: F.when(x.isNull(), found).otherwise(
        F.concat(changed(x), F.substring(found, F.length(x) + 1, F.length(found)))))


def pseudonym(found: Column, key: Column) -> Column:
    """The pseudonym of one found value; a number that fails its check digit stays as it is."""
    def is_a(kind: str) -> Column:
        return found.rlike(f"^(?:{PATTERNS[kind]})$")

    digits = F.regexp_replace(found, "[^0-9]", "")
    octets = F.split(found, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("bigint"), lambda a, x: a * 256 + x.cast("int"))
    address = let(permuted(number, F.lit(65536), F.lit(65536), key), lambda n: F.concat_ws(
        ".", *[F.shiftrightunsigned(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]))
    code = F.substring(F.sha2(F.concat_ws("/", key, F.lower(found)), 256), F.lit(1), F.length(found))
    secret = F.when(found.rlike("[A-F]"), F.upper(code)).otherwise(code)
    owner, host = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    email = F.concat(F.lit("u"), F.lpad(_digest(key, owner, F.lower(host)).cast("string"), 19, "0"),
                     F.lit("@h"), F.lpad(_digest(key, F.lower(host), digits=10).cast("string"), 13, "0"), F.lit(".invalid"))
    layouts = [(is_a("iso_date"), _date(found, "yyyy-MM-dd", key))]
    layouts += [(found.rlike(f"^..[{s}]..[{s}]....$"), _date(found, f"dd{s}MM{s}yyyy", key)) for s in "./"]
    out = F.when(F.contains(found, F.lit("@")), email).when(is_a("secret"), secret).when(is_a("address"), address)
    for fits, date in layouts:
        out = out.when(fits, date)
    # Phone and social numbers have no check digit: the last seven (four) digits and more are free.
    return out.when(is_a("card"), _card(found, key)).otherwise(_in_shape(found, _permuted_digits(digits, key)))


def pseudonymised(docs: DataFrame, key: str, text: str = "text", replaced: str | None = None) -> DataFrame:
    """Replace every personal value in a text column; all other columns are kept.

    ``replaced``, if given, names a new column with the number of values found. A null text
    stays null. Without the key, pseudonyms can't be computed or linked to the originals.
    """
    secret = F.lit(key)
    source = F.col(text)
    may = source.rlike("[0-9@]") & source.rlike(_ANY)  # the quick test first
    found = F.transform(F.regexp_extract_all(source, F.lit(_ANY), F.lit(0)), lambda x: pseudonym(x, secret))
    # The text between the values, and the values' pseudonyms, in turn.
    whole = F.array_join(F.flatten(F.zip_with(
        F.split(source, _ANY, -1), found, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    columns = {text: F.when(may, whole).otherwise(source)}
    if replaced:
        columns[replaced] = F.when(may, F.size(F.regexp_extract_all(source, F.lit(_ANY), F.lit(0)))).otherwise(0)
    return docs.withColumns(columns)
