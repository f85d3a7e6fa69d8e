import re

from clubledger.llm.personal_data import BASE, find_personal_data, reliable_contexts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def plain_spans(text):
    out = []
    for kind in BASE:
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


# All addresses and numbers are made up.
TEXTS = [
    None, "", "é😀 a.b+c@x.test, d@e.f_g@h.i.j.", "@a.b c@d e@-.x", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 99999999999999999999.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (555) 010-9999 now +12 3 +1 234 567 890 12345 67",
    "a" * 40_000, "1" * 40_000, "1.1." * 9_000, "x@" + "a." * 9_000 + "b", "+1" + " (" * 9_000,
]


def test_base_spans_equal_plain_regular_expressions(spark):
    df = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    got = sorted((r.doc_id, [tuple(s) for s in r.base]) for r in find_personal_data(df).collect())
    assert got == sorted((i % 9, plain_spans(t)) for i, t in enumerate(TEXTS))


def test_contexts_of_known_entities_find_unknown_ones(spark):
    secret = "0123456789abcdef0123456789abcdef"  # made up
    rows = [(i, f'so api key = "{secret[i:]}{secret[:i]}" it was') for i in range(12)]
    rows += [(50, 'the api key = "k3y-77-91x" was'), (None, "in the year 2024-10-11 it was")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(df).collect()}
    assert got[0] == [("secret", 14, 46)] and got[50] == [("secret", 15, 25)] and got[None] == []
    assert find_personal_data(df.limit(0)).count() == 0


def test_contexts_need_other_evidence_than_their_own_values(spark):
    # Made-up values: "mixed" has 5 known ones of 12; "next" has none, but holds values found after "pure".
    rows = [("mixed", i, "card" if i < 5 else None) for i in range(12)]
    rows += [("pure", 100 + i, "secret" if i < 24 else None) for i in range(30)]
    rows += [("next", i, None) for i in range(124, 130)] + [("other", i, None) for i in range(124, 140)]
    seen = spark.createDataFrame(rows, "context string, value long, kind string")
    assert sorted(map(tuple, reliable_contexts(seen, confidence=0.8).collect())) == [("next", "secret"), ("pure", "secret")]


def test_contexts_are_followed_as_far_as_they_lead(spark):
    # Made-up values: each context holds those that the one before it was the first to vouch for, and some new ones.
    new = [10_000, 1_000, 150, 25, 5, 0]
    starts = [sum(new[:n]) for n in range(len(new) + 1)]
    rows = [(f"step {n}", i, "secret" if i < new[0] else None) for n in range(5) for i in range(starts[n], starts[n + 2])]
    rows += [("apart", -i, None) for i in range(1, 30)]
    seen = spark.createDataFrame(rows, "context string, value long, kind string")
    assert sorted(r.context for r in reliable_contexts(seen, confidence=0.5).collect()) == [f"step {n}" for n in range(5)]


def test_long_words_of_context_stay_whole(spark):
    word, secret = "k" * 100, "0123456789abcdef0123456789abcdef"  # made up
    rows = [(i, f"so {word} {word}: {secret[i:]}{secret[:i]}") for i in range(12)]
    rows += [(50, f"so {word} {word}: k3y-77-91x"), (51, f"so x{word} {word}: k3y-77-92x")]
    got = {r.doc_id: len(r.spans) for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[50] == 1 and got[51] == 0
