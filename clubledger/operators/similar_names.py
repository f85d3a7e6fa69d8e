"""Leads that may be one person entered under a misspelt name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.functions.columns import nfc, squeeze_spaces
from clubledger.session import written

EDITS = 2
#: Names up to this length are posted with letters deleted; that takes half the square of the length in keys.
SHORT = 40


def full_names(leads: DataFrame) -> DataFrame:
    """(name, leads, first_id): every distinct full name, with how many leads have it and the smallest id.

    Case, padding and the way accents are composed make no difference. Leads
    without a first or a last name are left out.
    """
    first, last = (squeeze_spaces(F.lower(nfc(F.col(c)))) for c in ("nombre", "apellido"))
    return leads.select("id", F.concat(first, F.lit(" "), last).alias("name")).where("name IS NOT NULL").groupBy("name").agg(
        F.count(F.lit(1)).alias("leads"), F.min("id").alias("first_id"))


def _without_letters(names: DataFrame) -> DataFrame:
    """(name, key): every name under itself and under what is left after deleting any one or two of its letters.

    Where equal letters stand side by side, a key can repeat.
    """
    name, size, i, j = F.col("name"), F.length("name"), F.col("i"), F.col("j")
    # Rows of positions, unlike arrays of keys, are compiled. Position 0 deletes nothing.
    first = names.select("name", F.explode(F.sequence(F.lit(0), size - 1)).alias("i"))
    both = first.select("name", "i", F.explode(F.sequence(F.when(i == 0, 0).otherwise(i + 1), size)).alias("j"))
    return both.select("name", F.xxhash64(F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, j - i - 1), F.substring(name, j + 1, size))).alias("key"))


def _part(name: Column, size: Column, part: int, start: Column) -> Column:
    """Key of the stretch of ``name`` from ``start`` that is as long as one of the three parts of a name of ``size``."""
    length = F.floor(size * (part + 1) / 3) - F.floor(size * part / 3)
    return F.xxhash64(size, F.lit(part), F.substring(name, (start + 1).cast("int"), length.cast("int")))


def _parts(name: Column) -> Column:
    size = F.length(name)
    return F.array(*[_part(name, size, p, F.floor(size * p / 3)) for p in range(EDITS + 1)])


def _stretches(name: Column) -> Column:
    """Keys of all stretches of ``name`` where a part of a name at most two letters shorter can lie."""
    keys = []
    for shorter in range(EDITS + 1):
        size = F.length(name) - shorter
        for p in range(EDITS + 1):
            for shift in range(-EDITS, EDITS + 1):
                start = F.floor(size * p / 3) + shift
                keys.append(F.when(start >= 0, _part(name, size, p, start)))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def misspelt_lead_names(leads: DataFrame) -> DataFrame:
    """Pairs of distinct full names that one or two edits turn into each other, with the leads behind them.

    An edit inserts, deletes or replaces one character. Two names that near are
    equal once at most two letters are deleted from each, so names meet under keys
    of what such deletions leave; only similar names share one, however common a
    first name is. For names longer than ``SHORT`` that takes too many keys. There,
    two edits leave one of three parts of the shorter name intact, so its parts meet
    the stretches of the longer one. The distance of every pair that meets is checked.
    """
    names = written(full_names(leads), "lead-names")
    # A name becomes hundreds of keys, so even few names are dealt over all tasks first.
    tasks = int(leads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name, size = F.col("name"), F.length("name")
    # Names of about the limit's length take both ways, as their partners can lie on either side of it.
    dealt = names.select("name").repartition(tasks, "name")
    short, long = dealt.where(size <= SHORT), dealt.where(size > SHORT - EDITS)

    def pairs(left: DataFrame, right: DataFrame, each_once: Column) -> DataFrame:
        a, b = left.withColumnRenamed("name", "a"), right.withColumnRenamed("name", "b")
        # A few megabytes of names make gigabytes of keys, which Spark does not foresee: neither side may be broadcast.
        met = a.join(b.hint("merge"), "key").where(each_once)
        return met.withColumn("edits", F.levenshtein("a", "b", EDITS)).where("edits > 0").select(
            F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b"), "edits")

    parts, stretches = (long.select("name", F.explode(keys).alias("key")) for keys in (_parts(name), _stretches(name)))
    near = pairs(_without_letters(short), _without_letters(short), F.col("a") < F.col("b")).union(
        pairs(parts, stretches, F.col("a") != F.col("b"))).distinct()
    for side in ("a", "b"):
        near = near.join(names.select(F.col("name").alias(f"name_{side}"), F.col("leads").alias(f"leads_{side}"),
                                      F.col("first_id").alias(f"first_id_{side}")), f"name_{side}")
    return near.select("name_a", "name_b", "edits", "leads_a", "leads_b", "first_id_a", "first_id_b")
