"""Connected components of a link table, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfact.llm.common import staged


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _attach(links: DataFrame, key: str, smallest: DataFrame) -> DataFrame:
    """Each link with the smallest neighbour of its ``key`` end. The table of
    neighbours is written first, so both join sides are plain shuffles and
    Spark can split the links of a much-linked node over several tasks."""
    return links.join(staged(smallest, "neighbours"), links[key] == F.col("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two integer columns ``a`` and ``b``. Returns ``node`` and
    ``component``, the smallest node reachable; nodes without a link to
    another node are absent.

    Alternates two steps until nothing changes. In the first, every node
    points its larger neighbours at the smallest node it knows; in the second,
    every node points its smaller neighbours and itself there. Neither step
    adds links, and the number of rounds grows with the logarithm of the
    component size. Smallest neighbours come from a combining aggregate.
    """
    cur = staged(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct(),
        "links",
    )
    state = _fingerprint(cur)
    while state[0]:
        both = cur.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            cur.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
        )
        smallest = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        cur = staged(_attach(cur, "lo", smallest).select("hi", F.col("m").alias("lo")).distinct(), "links")
        smallest = cur.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
        cur = staged(
            _attach(cur, "hi", smallest)
            .select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("m").alias("lo"))
            .distinct(),
            "links",
        )
        before, state = state, _fingerprint(cur)
        if state == before:
            break
    return cur.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        cur.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
