"""Settlement rules as data, compiled to Spark Column expressions.

A rule names a billable concept, a condition and a quantity. It pays its
quantity when the order's flag for the concept is exactly 1 and the condition
holds, else 0. Rules of a segment are ordered: a later rule may read the result
of an earlier one with ``r.q(concept)``. Results are not clamped, so a negative
result feeds later rules and is dropped only when lines are kept.

Conditions and quantities are functions of a :class:`RuleRow`, which exposes
the order's materials, flags, earlier results and derived values as Columns.
Everything stays inside Spark's expression engine; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpay.functions.numeric import sum_columns
from fieldpay.functions.text import sql_string

Expr = Callable[["RuleRow"], Column]


class RuleOrderError(ValueError):
    """A rule reads the result of a rule that does not come before it."""


class RuleRow:
    """What a rule can read about one prepared order.

    ``flag`` gives the concept count of an order for a concept name; ``materials`` names the material columns carried by the orders; any
    other material reads as 0. ``smart_tv`` is the smart-TV value rules see,
    null unless the caller binds a column.
    """

    def __init__(self, flag: Callable[[str], Column], materials: Sequence[str],
                 smart_tv: Column | None = None):
        self._flag = flag
        self._materials = tuple(materials)
        self._results: dict[str, Column] = {}
        self.smart_tv = smart_tv if smart_tv is not None else F.lit(None).cast("string")

    def m(self, name: str) -> Column:
        """A material total of the order, 0 when the material is not carried."""
        if name in self._materials:
            return F.col(name)
        return F.lit(0.0)

    def flag(self, concept: str) -> Column:
        """How many times the concept applies to the order (0 when it does not)."""
        return self._flag(concept)

    def q(self, concept: str) -> Column:
        """The result of an earlier rule of the same segment."""
        if concept not in self._results:
            raise RuleOrderError(f"rule reads q({concept!r}) before that rule is defined")
        return self._results[concept]

    @property
    def ratio(self) -> Column:
        """Network cable per IPTV decoder, the divisor being at least 1."""
        return self.m("CABLE_UTP_W") / F.greatest(self.m("DECO_IPTV"), F.lit(1.0))

    def total(self, *names: str) -> Column:
        """Sum of several material totals, in the order given."""
        return sum_columns([self.m(n) for n in names])

    def record(self, concept: str, result: Column) -> None:
        """Let later rules read a result."""
        self._results[concept] = result


class _Symbol:
    """Stands for any value while tracing a rule; every operation yields a symbol."""

    def _op(self, *args):
        return self

    __add__ = __radd__ = __sub__ = __rsub__ = __mul__ = __rmul__ = _op
    __truediv__ = __rtruediv__ = __neg__ = _op
    __eq__ = __ne__ = __lt__ = __le__ = __gt__ = __ge__ = _op
    __and__ = __rand__ = __or__ = __ror__ = __invert__ = _op
    __hash__ = object.__hash__


class _ProbeRow:
    """The RuleRow interface over symbols, recording which results exist and what is read."""

    def __init__(self):
        self.defined: set[str] = set()
        self.flags: list[str] = []
        self.results: set[str] = set()
        self.smart_tv = _Symbol()
        self.ratio = _Symbol()

    def m(self, name):
        return _Symbol()

    def flag(self, concept):
        self.flags.append(concept)
        return _Symbol()

    def total(self, *names):
        return _Symbol()

    def q(self, concept):
        if concept not in self.defined:
            raise RuleOrderError(f"rule reads q({concept!r}) before that rule is defined")
        self.results.add(concept)
        return _Symbol()


def _as_expr(value) -> Expr:
    if callable(value):
        return value
    return lambda r, v=value: F.lit(float(v))


@dataclass(frozen=True)
class Rule:
    """Pay ``quantity`` for ``concept`` when its flag is 1 and ``condition`` holds."""

    concept: str
    quantity: Expr | float = 1
    condition: Expr | None = None

    def result(self, r: RuleRow) -> Column:
        """What the rule pays for an order whose flag is 1."""
        qty = _as_expr(self.quantity)(r).cast("double")
        return qty if self.condition is None else F.when(self.condition(r), qty).otherwise(F.lit(0.0))


@dataclass(frozen=True)
class Segment:
    """A named rule set for one access medium and one order type."""

    name: str
    medium: str
    order_type: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    def __post_init__(self):
        concepts = [rule.concept for rule in self.rules]
        if len(set(concepts)) != len(concepts):
            raise ValueError(f"segment {self.name} lists a concept twice")
        self.reads()  # rejects a rule that reads a later (or unknown) result

    def reads(self) -> tuple[list[str], list[set[int]]]:
        """The concepts whose flags the rules read, their own first, and for each rule the
        places of the earlier rules whose results it reads; found by tracing the rules."""
        concepts = [rule.concept for rule in self.rules]
        probe, results = _ProbeRow(), []
        for rule in self.rules:
            probe.results = set()
            for part in (rule.condition, rule.quantity):
                if callable(part):
                    part(probe)
            probe.defined.add(rule.concept)
            results.append({concepts.index(c) for c in probe.results})
        return list(dict.fromkeys(concepts + probe.flags)), results


def _ratio_low(r):
    return r.ratio <= 20.9


def _ratio_high(r):
    return r.ratio > 20.9


# Rule sets of the four paid segments: fibre installs, fibre after-sales,
# copper installs and copper after-sales. Concepts are the tariff's spelling.
ALTAS_FIBRA = Segment("ALTAS_FIBRA", "FIBRA", "ALTA", (
    Rule("CASA/EDIFICIO"),
    Rule("SMARTTV_CONECT", 1, lambda r: (r.smart_tv == "Si") & (r.m("CABLE_UTP_W") > 0)),
    Rule("BASEPORTADD WIRELESS", lambda r: r.m("BASEPORT"), _ratio_low),
    Rule("BASEPORTADD CONNECT", lambda r: r.m("BASEPORT"), _ratio_high),
    Rule("CONNECT", 1, lambda r: r.m("CABLE_UTP_W") > 0),
    Rule("WIRELESS", 1, lambda r: (r.m("CABLE_UTP_W") == 0) & (r.m("MODEM") == 0)
         & ((r.m("DECO_IPTV") >= 1) | (r.m("DECO_HD") >= 1))),
    # Subtracts the WIRELESS flag, not the WIRELESS result.
    Rule("DECOADD", lambda r: r.m("DECO_HD") - r.flag("WIRELESS"),
         lambda r: r.m("DECO_HD") > 0),
    Rule("DECOIPTVADD_INAL", lambda r: r.m("DECO_IPTV") - r.q("WIRELESS"),
         lambda r: (r.m("CABLE_UTP_W") == 0) & (r.m("DECO_IPTV") > 0)),
    Rule("DECOIPTVADD_CONECT",
         lambda r: r.m("DECO_HD") + r.m("DECO_IPTV") - r.q("CONNECT") - r.q("WIRELESS")
         - r.q("DECOIPTVADD_INAL") - r.q("DECOADD"),
         lambda r: r.m("CABLE_UTP_W") > 0),
    Rule("CONFIG_MODEM", 1, lambda r: r.m("MODEM") == 0),
))

POSVENTAS_FIBRA = Segment("POSVENTAS_FIBRA", "FIBRA", "POSVENTA", (
    Rule("CASA/EDIFICIO"),
    Rule("BASEPORTADD WIRELESS", lambda r: r.m("BASEPORT"), _ratio_low),
    Rule("BASEPORTADD CONNECT", lambda r: r.m("BASEPORT"), _ratio_high),
    Rule("DECOIPTVADD_INAL", lambda r: r.m("DECO_IPTV"), lambda r: r.m("CABLE_UTP_W") == 0),
    Rule("DECOIPTVADD_CONECT", lambda r: r.m("DECO_IPTV") - r.q("DECOIPTVADD_INAL"),
         lambda r: r.m("CABLE_UTP_W") > 0),
    Rule("FIRSTDECODTH_FO_VERTICAL", 1,
         lambda r: (r.m("ANTENA") == 0) & (r.m("DECO_HD") >= 1) & (r.flag("CASA/EDIFICIO") == 0)),
    Rule("TRASLADO INTERNO", 1, lambda r: r.m("MODEM") == 0),
    Rule("REPOSICION MODEM BA", 1, lambda r: r.m("MODEM") == 1),
    Rule("REPONER CTROL REMOTO", 1,
         lambda r: r.total("ALAMBRE_EXT", "ANTENA", "ALAMBRE_INT", "DECO_HD", "DECO_IPTV",
                           "MODEM", "BASEPORT", "CABLE_UTP_W") == 0),
    Rule("REUBICAR DECO IPTV CONNECT", 1,
         lambda r: (r.total("BASEPORT", "MODEM", "DECO_IPTV") == 0) & (r.m("CABLE_UTP_W") > 0)),
    Rule("REPARACION INTERNA"),
    Rule("REPONER DECO IPTV WIRELESS", 1, lambda r: r.m("DECO_IPTV") > 0),
))

ALTAS_COBRE = Segment("ALTAS_COBRE", "COBRE", "ALTA", (
    Rule("ACOMETIDA", 1, lambda r: r.m("ALAMBRE_EXT") >= 150),
    Rule("CAJA", 1, lambda r: r.m("ALAMBRE_EXT") > 0),
    Rule("DECOADD", lambda r: r.m("DECO_HD") - 1),
    Rule("NA", lambda r: r.m("DECO_HD") - r.q("DECOADD")),
    Rule("STRIP", 1, lambda r: r.m("ALAMBRE_EXT") == 0),
))

POSVENTAS_COBRE = Segment("POSVENTAS_COBRE", "COBRE", "POSVENTA", (
    Rule("CAJA", 1, lambda r: r.m("ALAMBRE_EXT") > 0),
    Rule("DECOADD", lambda r: r.m("DECO_HD") - 1),
    Rule("STRIP", 1, lambda r: r.m("ALAMBRE_EXT") == 0),
    Rule("IP_D", 2),
    Rule("IP_T", 2),
    Rule("STRIP VERTICAL", 1, lambda r: r.m("ANTENA") == 0),
    Rule("TRASLADO INTERNO BA", 1, lambda r: r.m("MODEM") == 0),
    Rule("TRASLADO INTERNO TV", 1, lambda r: r.m("DECO_HD") > 0),
    Rule("REPOSICION MODEM BA", 1, lambda r: r.m("MODEM") == 1),
    Rule("REPONER CTROL REMOTO", 1,
         lambda r: r.total("ALAMBRE_EXT", "DECO_HD", "MODEM", "CABLE_UTP_W") == 0),
))

# The paid segments, in settlement order.
SEGMENTS = (ALTAS_FIBRA, POSVENTAS_FIBRA, ALTAS_COBRE, POSVENTAS_COBRE)


def segment_column(segments: Sequence[Segment] = SEGMENTS) -> Column:
    """The rule set of an order, by medium and type; null for unpaid orders."""
    cases = " ".join(
        f"WHEN MEDIO_DE_ACCESO = {sql_string(seg.medium)} AND TIPO_DE_ORDEN = "
        f"{sql_string(seg.order_type)} THEN {sql_string(seg.name)}" for seg in segments)
    return F.expr(f"CASE {cases} END")


def rule_position(segments: Sequence[Segment] = SEGMENTS) -> Column:
    """Sort key of a line: segment order, then the rule's place in its segment."""
    cases = " ".join(
        f"WHEN SEGMENT = {sql_string(seg.name)} AND ATRIBUTO = {sql_string(rule.concept)} "
        f"THEN {i * 1000 + j}"
        for i, seg in enumerate(segments) for j, rule in enumerate(seg.rules))
    return F.expr(f"CASE {cases} END")


_COMPILED: dict = {}


def evaluate_rules(orders: DataFrame, segments: Sequence[Segment], materials: Sequence[str],
                   smart_tv: Column | None = None) -> tuple[DataFrame, Column]:
    """Evaluate the rules of each order's SEGMENT, in stages.

    An order belongs to one segment, so the first rules of all segments share a column, and so
    do the second ones and so on. The first stage looks up each flag once, and each later stage
    computes the results that only read earlier stages. Whatever is read again is read by name.

    Returns the orders with these columns, and the array of (ATRIBUTO, CANTIDAD) results made
    from them. The compiled expressions of the running application are kept per rule set, so
    building a settlement plan does not rebuild a thousand Column objects.
    """
    application = orders.sparkSession.sparkContext.applicationId
    if any(known[0] != application for known in _COMPILED):
        _COMPILED.clear()
    key = (application, tuple(segments), tuple(materials), None if smart_tv is None else str(smart_tv))
    if key not in _COMPILED:
        _COMPILED[key] = _compile_rules(segments, materials, smart_tv)
    stages, results = _COMPILED[key]
    for columns in stages:
        orders = orders.select("*", *columns)
    return orders, results


def _per_segment(values: dict[str, Column]) -> Column:
    """The value of the order's segment; for a segment without one, any."""
    *others, (_, value) = values.items()
    for name, other in reversed(others):
        value = F.when(F.col("SEGMENT") == name, other).otherwise(value)
    return value


def _compile_rules(segments, materials, smart_tv):
    flags = {seg.name: seg.reads()[0] for seg in segments}
    wanted = " ".join(f"WHEN {sql_string(seg)} THEN array({', '.join(map(sql_string, read))})" for seg, read in flags.items())
    # One expression over the flags' names: code for each lookup would make a method too long to be compiled.
    stages = [[F.expr(f"transform(CASE SEGMENT {wanted} END, c -> N * coalesce(try_element_at(CONCEPTS, c).FILAS, 0)) AS _FLAGS")],
              [F.expr(f"coalesce(get(_FLAGS, {i}), 0) AS _FLAG_{i}") for i in range(max(map(len, flags.values())))]]
    places, level = range(max(len(seg.rules) for seg in segments)), []
    for i in places:  # after every stage that the rules in this place read
        read = {j for seg in segments if i < len(seg.rules) for j in seg.reads()[1][i]}
        level.append(1 + max((level[j] for j in read), default=0))
    found = [{} for _ in places]
    for seg in segments:
        row = RuleRow(lambda c, read=flags[seg.name]: F.col(f"_FLAG_{read.index(c)}"), materials, smart_tv)
        for i, rule in enumerate(seg.rules):
            found[i][seg.name] = rule.result(row)
            row.record(rule.concept, F.col(f"_RESULT_{i}"))
    # A rule's own flag stands in the rule's place, whatever the segment.
    stages += [[F.when(F.col(f"_FLAG_{i}") == 1, _per_segment(found[i])).otherwise(F.lit(0.0)).alias(f"_RESULT_{i}")
                for i in places if level[i] == n]
               for n in range(1, max(level) + 1)]
    # One array for all segments, paired with the concepts of the order's own: an array of pairs for
    # each segment would double the generated code.
    concepts = _per_segment({seg.name: F.array(*[F.lit(rule.concept) for rule in seg.rules]) for seg in segments})
    quantities = F.slice(F.array(*[F.col(f"_RESULT_{i}") for i in places]), 1, F.size(concepts))
    return stages, F.arrays_zip(concepts.alias("ATRIBUTO"), quantities.alias("CANTIDAD"))
