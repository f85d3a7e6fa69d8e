import random
import re
from collections import Counter

from clubledger.llm import spelling


def near(a, b):
    """Whether one letter added, dropped or changed turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:]


def test_spelling_variants_equal_comparing_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randrange(6, 10))) for _ in range(250)}
    words |= {"x" * n for n in (7, 8, 101, 102, 103, 300)} | {"x" * 60 + "y" + "x" * 60, "accomodate", "accommodate", "acommodate"}
    texts = [" ".join([w] * rng.choice([1, 2, 3, 30, 400])) for w in sorted(words)]
    texts += [None, "", " \n", "ABÉabab-ABÉABAB\x00abÉabab", "日本" + "abababa1abababa", texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, expected = {}, {}
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best and counts[best] >= 10 * n else None
        expected[w] = n, len(others), forms[w], counts.get(forms[w])
    out = spelling.spelling_variants(docs).collect()
    assert len(out) == len(counts) > 100
    for r in out:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (*expected[r.word], root)
    assert any(forms[f] for f in forms.values() if f)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
