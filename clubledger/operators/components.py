"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.session import written


LINKS_A_TASK = 250_000


def _hook_to_smallest(links: DataFrame, parts: int) -> tuple[DataFrame, DataFrame]:
    """Each link (a, b) with the smallest neighbour ``m`` of a; and the table of those minimums.

    The minimums are written first: both join sides then come straight from
    a shuffle, so adaptive execution can split the links of a hub over many tasks.
    """
    least = written(links.groupBy("a").agg(F.min("b").alias("m")).coalesce(parts), "components")
    return links.join(least, "a"), least


def component_labels(links: DataFrame) -> DataFrame:
    """(id, component) for every linked id but the smallest of each component, which is the component.

    ``links`` holds pairs (a, b) of ids, in any direction, repeated or not; pairs
    with a NULL or with equal ids link nothing. Every round links the larger
    neighbours of each id to its smallest one, then does the same for the smaller
    neighbours, which at least halves long chains whatever the order of their ids.
    It stops when a round changes nothing, at one star per component. Rounds work
    on links only, never on pairs of members.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = written(links.distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before, parts = state, -(-state[0] // LINKS_A_TASK)
        both = links.union(links.select("b", "a"))
        hooked, _ = _hook_to_smallest(both, parts)
        larger = hooked.where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        hooked, least = _hook_to_smallest(written(larger.coalesce(parts), "components"), parts)
        smaller = hooked.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(smaller.union(least).distinct().coalesce(parts), "components")
