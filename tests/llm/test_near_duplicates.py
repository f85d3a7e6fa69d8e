import random
import re

from clubledger.llm.near_duplicates import keep_one_of_each, near_duplicate_groups

SCHEMA = "doc_id long, text string, same string, rep long"


def brute_force(rows, percent=85):
    sets = []
    for i, text in rows:
        words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append((i, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    parent = {i: i for i, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                ri, rj = find(i), find(j)
                parent[max(ri, rj)] = min(ri, rj)
    return sorted((i, len(s), find(i)) for i, s in sets)


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    passage = [word() for _ in range(60)]  # shared by many documents that are otherwise different
    texts = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([6, 30, 90, 300]))]
        if rng.random() < 0.6:
            base[len(base) // 2:len(base) // 2] = passage
        texts.append(base)
        for _ in range(rng.choice([0, 1, 3, 12])):
            copy = list(rng.choice(texts[-4:]))
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
    rows = [(i * 3 % 1009, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(2000, None), (2001, ""), (2002, " \n\t"), (2003, "one two"), (2004, "ONE\ttwo "), (2005, "É one two")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    expected = brute_force(rows)
    assert len({c for _, _, c in expected}) < len(rows) - 50
    assert sorted(map(tuple, near_duplicate_groups(df).drop("text_key").collect())) == expected
    # The same with lists and groups dealt into many blocks.
    monkeypatch.setattr("clubledger.llm.near_duplicates.BLOCK_ROWS", 5)
    monkeypatch.setattr("clubledger.llm.near_duplicates.BLOCK_SHINGLES", 700)
    assert sorted(map(tuple, near_duplicate_groups(df).drop("text_key").collect())) == expected


def test_repeated_and_missing_ids_and_no_rows(spark):
    same = "a b c d e f g"
    rows = [(5, same), (5, same), (5, "other words than those before"), (None, same), (9, same)]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = sorted(near_duplicate_groups(df).collect(), key=str)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 5), (5, 5), (5, 5), (5, 5), (9, 5)]
    assert near_duplicate_groups(df.limit(0)).count() == 0
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, same), (5, same), (5, rows[2][1])])
