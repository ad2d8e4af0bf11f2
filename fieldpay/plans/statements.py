"""Composing SQL statements over the settlement's named steps.

``settlement_lines.sql`` states the whole settlement in SQL as a chain of named
steps ending with ``SELECT * FROM lines``. A report's statement reuses that
chain and replaces the final select; the steps ``clo_raw``, ``mov``, ``bill``,
``hom``, ``cls``, ``tot``, ``bar``, ``prepared``, ``results`` and ``lines``
are all in scope. These statements are an independent statement of what each
job returns, used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_CHAIN = Path(__file__).with_name("settlement_lines.sql").read_text().rstrip()
_FINAL = "SELECT * FROM lines"


def settlement_sql(final: str = _FINAL) -> str:
    """The settlement chain ending with ``final`` instead of the plain line select."""
    if not _CHAIN.endswith(_FINAL):
        raise ValueError("settlement statement must end with the plain line select")
    return _CHAIN[: -len(_FINAL)] + final


SETTLEMENT_LINES_SQL = settlement_sql()
