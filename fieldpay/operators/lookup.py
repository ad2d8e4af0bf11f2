"""Size-checked broadcasting of lookup tables.

The item mapping and the tariff are small lookup tables, but nothing
guarantees it: a user could load a tariff with millions of rows. A lookup is
broadcast only after its row count has been measured under a bound; above the
bound the join is left to the planner, which shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows under which a lookup table is always broadcast. A tariff or mapping row
# is well under 1 KB, so this bounds a broadcast at a few hundred MB.
MAX_BROADCAST_ROWS = 200_000

_CONF_KEY = "spark.fieldpay.maxBroadcastRows"


def broadcast_limit(df: DataFrame) -> int:
    """The configured broadcast bound, in rows."""
    value = df.sparkSession.conf.get(_CONF_KEY, None)
    return int(value) if value else MAX_BROADCAST_ROWS


def fits(*lookups: DataFrame) -> list[bool]:
    """Whether each lookup's row count is within the broadcast bound.

    One Spark job counts all of them; it scans only the lookup tables (for
    Parquet, row counts come from the file footers), never a fact table.
    """
    limit = broadcast_limit(lookups[0])
    counts = None
    for i, df in enumerate(lookups):
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        counts = part if counts is None else counts.unionByName(part)
    found = {r["i"]: r["n"] for r in counts.collect()}
    return [found[i] <= limit for i in range(len(lookups))]


def hint(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast a lookup already measured as small; leave others to the planner."""
    return F.broadcast(df) if small else df


def sized(df: DataFrame) -> DataFrame:
    """Hint a lookup for broadcast if its measured row count is within the bound."""
    return hint(df, fits(df)[0])
