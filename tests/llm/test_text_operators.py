import base64
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from clubledger.llm import byte_bpe, contamination, repeated_lines, token_files

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Texts made up for these tests: nulls, blanks, odd white space, long words, special strings.
ODD = [None, "", " \n\n\t ", "a", "x" * 30_000, " " * 5_000 + "y", "don't  stop\x00 now　é 日本 12345 </s> <|endoftext|>",
       "A b\x1cc!\x1c d\r\n  e", "# 2 # two"]


def table(spark, rows, columns="doc_id long, text string, ids string, n_lines string, hits string"):
    return spark.createDataFrame([(*r, "kept", "b", "c") for r in rows], columns)


def test_repeated_lines_equal_a_plain_count(spark):
    rng = random.Random(4)
    lines = [f"{w} shared line that is long enough" for w in "abcdefgh"] + ["short", "", "é" * 19, "É" * 20]
    rows = [(i % 35, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(lines))
                               for _ in range(rng.randrange(6)))) for i in range(40)] + [(None, lines[0]), (90, None)]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(i)
    expected = []
    for i, text in rows:
        parts = (text or "").split("\n")
        kept = [p for p in parts if i is None or len(key(p)) < 20 or len(holders[key(p)]) < 3 or i == max(holders[key(p)])]
        expected.append((i, "\n".join(kept), len(parts), len(parts) - len(kept)))
    out = repeated_lines.drop_repeated_lines(table(spark, rows))
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()]
    assert Counter(got) == Counter(expected) and sum(r[3] for r in got) > 20
    assert out.select("ids").distinct().count() == 1
    assert repeated_lines.drop_repeated_lines(table(spark, [])).count() == 0


@pytest.mark.parametrize("block_words", [200_000, 40])
def test_benchmark_hits_equal_a_plain_search(spark, block_words):
    rng = random.Random(9)
    words = ["ab", "b", "É", "cd1", "e"]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([12, 15, 10, 3, 5, 30])]
    items += [(None, "q r s"), (7, None), (8, "!?"), (3, "z")]
    docs = [(i, "-".join(rng.choices(words, k=rng.randrange(80)))) for i in range(40)]
    docs += [(50, "x X " + items[0][1].upper().replace("É", "É") + " y"), (51, "Q.r,S z"), (52, None), (52, "")]
    split = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                           re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    expected = []
    for i, text in docs:
        d, hit, found = split(text), set(), set()
        for item, benchmark in items:
            b = split(benchmark)
            n = min(10, len(b))
            windows = {tuple(b[k:k + n]) for k in range(len(b) - n + 1)} if b else set()
            for k in range(len(d) - n + 1):
                if tuple(d[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= {str(item)} - {"None"}
        expected.append((i, len(d), len(hit), tuple(sorted(found))))
    out = contamination.benchmark_hits(
        table(spark, docs), spark.createDataFrame(items, "item_id long, text string"), block_words=block_words)
    got = [(r.doc_id, r.n_words, sum(h.stop - h.start for h in r.hits), tuple(r["items"])) for r in out.collect()]
    assert Counter(got) == Counter(expected) and sum(r[2] for r in got) > 50


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    out = byte_bpe.encode_and_decode(table(spark, list(enumerate(ODD))), path)
    for r in out.collect():
        text = ODD[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text
    assert byte_bpe.encode_and_decode(table(spark, []), path).count() == 0


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    plain = Tokenizer.from_file(path)
    marked = "One<|startoftext|>two <|ENDOFTEXT|> three"  # made up
    rows = [(i * 7 % 31, t) for i, t in enumerate(ODD + ["the same words " * 900, "De De De De De " * 50, marked])]
    token_files.write_token_files(table(spark, rows), path, str(tmp_path / "ids"), block_tokens=500)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    start = 0
    for r, (i, text) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


def test_tasks_of_a_worker_share_the_pieces_met():
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as f:
        shared = {"json": f.read()}
    first = token_files.kept_memo(shared).encode(["Some words, some more"])
    memo = token_files.kept_memo(shared)
    memo.model = None  # a piece that is known needs no model
    assert memo.encode(["some words, Some more"]) == first
    assert memo.encode([None, "more some"])[0] == np.array([token_files.DOC_END], "<u4").tobytes()


def test_ranges_of_a_block_are_read_without_the_rest():
    ids = np.array(([1, 2, 3, 4] * 40 + [5] * 33 + [token_files.DOC_END]) * 5, "<u4")
    symbols, rules = token_files.compress(ids)
    lengths = token_files.expansion_lengths(rules)
    assert len(symbols) < len(ids) / 4
    assert (token_files.expand(symbols, rules) == ids).all()
    for start in range(0, len(ids), 13):
        assert (token_files.read_range(symbols, rules, lengths, start, start + 50) == ids[start:start + 50]).all()
