from collections import Counter

import corpus_pipeline


def test_near_copies_count_from_a_similarity_of_four_fifths(spark):
    # Made-up words. Each pair shares 80 of 100 runs of five words; the signatures of the second match in 39 of 64 places.
    rows = []
    for i in (0, 901):
        words = [f"w{i}x{j}" for j in range(94)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:-10] + [f"v{i}x{j}" for j in range(10)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 901]


def test_short_benchmark_items_remove_no_documents(spark, tmp_path):
    # Made-up items: ten words, and one common word.
    item = "which of these ten words comes last in this item"
    spark.createDataFrame([(1, item), (2, "The")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, f"So {item}?"), (2, "the weather is fine")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()] == [2]


def test_all_stages_keep_clean_rows_and_the_users_columns(spark, tmp_path):
    # Made-up documents, with columns named like those that the stages make.
    line = "this very line stands in all of the documents"
    texts = [f"Text number {i} speaks of {' '.join(f'w{i}x{j}' for j in range(40))}.\n{line}" for i in range(6)]
    item = "which of these ten words comes last in this item"
    rows = [(i, t) for i, t in enumerate(texts)] + [(8, texts[0]), (9, f"So {item} and so on"), (None, "same"), (None, "same"), (7, None)]
    clashing = ["hits", "items", "n_words", "n_lines", "n_dropped", "decoded", "score", "row"]
    docs = spark.createDataFrame([(i, t, len(t or ""), *clashing, b"x") for i, t in rows],
                                 f"doc_id long, text string, n_chars long, {', '.join(f'{c} string' for c in clashing)}, ids binary")
    labels = spark.createDataFrame([(i, 1) for i in range(10)], "doc_id long, quality int")
    for folder, part in (("some", docs), ("none", docs.limit(0))):
        at = str(tmp_path / folder)
        part.write.parquet(f"{at}/documents.parquet")
        labels.write.parquet(f"{at}/labels.parquet")
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
        out = corpus_pipeline.run(spark, at).collect()
        if folder == "none":
            assert not out
            continue
        assert Counter(r.doc_id for r in out) == Counter([None, None, *range(6), 7])
        assert all(r[c] == c for r in out for c in clashing) and all(r.decodes_exactly for r in out)
        assert [r.doc_id for r in out if r.text and line in r.text] == []  # it stayed in document 8, a copy of 0
