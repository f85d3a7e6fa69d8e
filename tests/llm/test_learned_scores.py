import hashlib

from clubledger.llm import chat_format, quality, toxicity
from clubledger.llm.queries import quality_scores, toxicity_scores
from tests.conftest import data_dir


def _held_out_accuracy(spark, scores, label):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    rows = scores.join(labels, "doc_id").where("held_out").selectExpr(f"predicted = {label} AS right", label).collect()
    return {v: sum(r.right for r in rows if r[label] == v) / max(1, sum(r[label] == v for r in rows)) for v in (0, 1)}


def test_quality_of_held_out_documents(spark):
    accuracy = _held_out_accuracy(spark, quality_scores(spark, data_dir("sf0.1")), "quality")
    assert min(accuracy.values()) > 0.95


def test_toxicity_of_held_out_documents(spark):
    accuracy = _held_out_accuracy(spark, toxicity_scores(spark, data_dir("sf0.1")), "toxic")
    assert accuracy[0] > 0.99 and accuracy[1] >= 0.8


def test_learned_weights_keep_attacks_above_reports(spark):
    read = lambda name: spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
    scorer = toxicity.learn_toxicity(read("documents"), read("labels"))
    score = lambda text: float(scorer.score(scorer.clauses(text)))
    # Sentences made up for this test.
    alone = score("idiot")
    assert all(score(t) > max(0.5, alone) for t in ("You are an idiot", "I will kill you", "They are so stupid"))
    assert all(score(t) < 0.5 for t in ("She is not an idiot", "He said they are an idiot", "I will not kill you", "A fine day"))


def test_scores_without_labels_and_with_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, "a"), (1, "", "b"), (1, "You idiot!", "c")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for out in (quality.score_quality(docs, quality.learn_quality(docs, labels)),
                toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))):
        assert all(0 <= r.score <= 1 for r in out.collect()) and out.count() == 3


def test_grammar_tells_attacks_from_reports_and_denials():
    scorer = toxicity.Scorer()

    def score(text):
        return float(scorer.score(scorer.clauses(text)))

    # Sentences made up for this test.
    assert score("You are an idiot.") > 0.5 and score("I will kill you") > 0.5
    assert score("He is not an idiot.") < 0.5 and score("They said it was trash.") < 0.5
    assert score("I beat the eggs.") == score("") < 0.5


def test_chat_round_trip_and_spans(spark):
    # A made-up conversation whose texts hold control strings and escapes.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "\\l<s>\\\\b[x]"), ("assistant", ""), ("we]ird\\c", "é\n")]
    rows = [(1, i, r, t, "x") for i, (r, t) in enumerate(turns)] + [(2, None, None, None, "x"), (None, 0, "user", "a", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segment string")
    formatted = chat_format.format_conversations(df)
    got = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256) == (4, digest)
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(turns[1][1]), hashlib.sha256(turns[1][1].encode()).hexdigest())
    assert set(got) == {1, 2, None} and chat_format.format_conversations(df.limit(0)).count() == 0


def test_templates_that_rewrite_history_are_found(spark):
    last_only = chat_format.Template(lambda turns: "".join(
        f"<{r}>{t if i == len(turns) - 1 else '...'}" for i, (r, t) in enumerate(turns)))
    plain = chat_format.Template(lambda turns: "".join(f"<{r}>{t}" for r, t in turns))
    rows = [(1, i, r, f"text {i}") for i, r in enumerate(["user", "assistant", "user"])]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [r.rewrites for r in chat_format.format_conversations(df, last_only).orderBy("position").collect()] == [False, True, True]
    out = chat_format.format_conversations(df, plain).orderBy("position").collect()
    assert [r.segment for r in out] == ["<user>text 0", "<assistant>text 1", "<user>text 2"]
    assert out[1].segment[out[1].loss_start:out[1].loss_stop] == "text 1"


def test_a_repeated_document_is_learned_from_once(spark):
    # Made-up texts: shouted ones are rejected.
    texts = [(i, "a calm line of words " * (i % 5 + 1) if i % 2 else "BUY NOW!!! " * (i % 7 + 1), i % 2) for i in range(40)]
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(t[0], t[2]) for t in texts], "doc_id long, quality int")
    once = quality.learn_quality(docs, labels)
    repeated = quality.learn_quality(docs.union(docs.where("doc_id = 3").crossJoin(spark.range(3000)).select("doc_id", "text")),
                                     labels.union(labels.where("doc_id = 3")))
    assert (once.weights == repeated.weights).all() and once.threshold == repeated.threshold
    assert (once.centre == repeated.centre).all() and once.weights.any()


def test_quality_is_learned_from_every_labelled_document(spark):
    # Made-up texts. One in fifty is rejected, so groups share them.
    docs = spark.range(600).selectExpr("id AS doc_id", "IF(id % 50 = 0, repeat('BUY NOW!!! ', 3 + id % 7), repeat('a calm line ', 1 + id % 5)) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 50 != 0) AS quality")
    ranking = quality.learn_quality(docs, labels, group=100)
    scores = quality.score_quality(docs, ranking).join(labels, "doc_id").collect()
    assert all((r.score >= 0.7) == (r.quality == 1) for r in scores)
    # Whichever document's text changes, the ranking does.
    for changed in (7, 333, 599):
        other = docs.selectExpr("doc_id", f"IF(doc_id = {changed}, 'Some 12 OTHER words, quite unlike', text) AS text")
        assert (quality.learn_quality(other, labels, group=100).weights != ranking.weights).any()
