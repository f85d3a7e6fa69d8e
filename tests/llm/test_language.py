import math
from collections import Counter, defaultdict

from clubledger.llm import language
from clubledger.llm.queries import document_languages
from tests.conftest import data_dir


def test_languages_of_held_out_documents(spark):
    known = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, data_dir("sf0.1")).join(known, "doc_id").where("held_out").collect()
    assert len(rows) > 2000 and sum(r.lang == r.lang_pred for r in rows) > 0.99 * len(rows)


def plain_bits(text, counts):
    """Code length by walking the contexts of every byte, longest first."""
    data, total = language.PAD + text.encode().lower(), 0.0
    for i in range(language.ORDER, len(data)):
        for size in range(language.ORDER, -1, -1):
            seen = counts[data[i - size:i]]
            whole = sum(seen.values()) + len(seen)
            if seen[data[i]]:
                total += math.log2(whole / seen[data[i]])
                break
            total += math.log2(whole / len(+seen)) if +seen else 0
        else:
            total += 8
    return total


def test_code_lengths_and_odd_rows(spark):
    # Made-up sentences in two languages.
    known = {"en": ["The cat sat on the mat.", "this and that"], "xx": ["ñu ñu ka ño", "ka ka ño ñu"]}
    rows = [(i, lang, t, "kept") for lang, texts in known.items() for i, t in enumerate(texts)]
    odd = [(7, None, "ño the"), (7, None, "ño the"), (8, "en", None), (None, None, ""), (9, None, "12 34!"), (10, None, "é" * 70_000)]
    docs = spark.createDataFrame(rows + [(*o, "kept") for o in odd], "doc_id long, lang string, text string, score string")
    trees = language.learn_languages(docs)
    assert trees.languages == ["en", "xx"]
    for j, lang in enumerate(trees.languages):
        counts = defaultdict(Counter)
        for text in known[lang]:
            data = language.PAD + text.encode().lower()
            for i in range(language.ORDER, len(data)):
                for size in range(language.ORDER + 1):
                    counts[data[i - size:i]][data[i]] += 1
        for text in ("the mat ñu", "zz", "ka"):
            assert math.isclose(trees.bits([text])[0, j], plain_bits(text, counts), rel_tol=1e-5)
    out = Counter((r.doc_id, r.lang_pred) for r in language.name_languages(docs, trees).collect() if r.lang is None or r.text is None)
    assert out[8, "und"] == out[None, "und"] == out[9, "und"] == 1 and sum(out[7, p] for p in ("en", "xx")) == 2
    nothing = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.name_languages(docs, nothing).collect()} == {"und"}
    assert language.name_languages(docs.limit(0), trees).count() == 0
