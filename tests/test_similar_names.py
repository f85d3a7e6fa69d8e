"""Misspelt names against the edit distance of all pairs."""

import random
import unicodedata

from clubledger.operators.similar_names import misspelt_lead_names


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _changed(rng, name):
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "a", "ñ", "😀"]) + name[at + rng.randrange(2):]
    return name


def test_pairs_equal_the_distance_of_all_pairs(spark):
    # Made-up names of every length around the limit between the two ways to index them.
    rng = random.Random(5)
    base = ["a b", "x y", "ana gómez", "juan pérez"] + ["".join(rng.choices("abcdeé", k=n)) + " z" for n in (35, 37, 38, 39, 40, 60, 300)]
    rows = [(i, *_changed(rng, rng.choice(base)).rpartition(" ")[::2]) for i in range(160)]
    rows += [(900, " ANA ", "Gómez\t"), (901, "ana", "gómez"), (902, None, "gómez"), (903, "ana", "  "), (904, "", None)]
    names = {}
    for i, first, last in rows:
        parts = [" ".join(unicodedata.normalize("NFC", p or "").lower().split()) for p in (first, last)]
        if all(parts):
            names.setdefault(" ".join(parts), []).append(i)
    expected = []
    for a in names:
        for b in names:
            if a < b and abs(len(a) - len(b)) <= 2 and _edits(a, b) <= 2:
                expected.append((a, b, _edits(a, b), len(names[a]), len(names[b]), min(names[a]), min(names[b])))
    leads = spark.createDataFrame(rows, "id long, nombre string, apellido string")
    assert sorted(map(tuple, misspelt_lead_names(leads).collect())) == sorted(expected)
    assert sum(len(e[0]) > 40 for e in expected) > 20 and sum(len(e[0]) < 12 for e in expected) > 20
    assert misspelt_lead_names(leads.limit(0)).count() == 0


def test_keys_of_few_names_are_not_broadcast(spark):
    leads = spark.createDataFrame([(1, "ana", "gómez"), (2, "ana", "gomez")], "id long, nombre string, apellido string")
    near = misspelt_lead_names(leads)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin [key") == 2 and "BroadcastHashJoin [key" not in plan
    assert near.count() == 1
