"""The jobs over a folder of tables: counts and digests against plain computations of the same."""

import base64
import hashlib
import os
import re
import struct
import zlib

import pytest
import tiktoken
from tokenizers import Tokenizer

from clubledger.llm import byte_bpe, queries
from tests.llm.test_near_duplicates import brute_force
from tests.llm.test_personal_data import TEXTS, plain_spans

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Made-up texts with shared lines, near copies and made-up identifiers.
LINE = "A line that several documents share"
ROWS = list(enumerate(TEXTS[:7] + [f"{LINE}\nown words {i}\n  {LINE.upper()} \t\nend é😀" for i in range(4)]
                      + [" ".join(f"w{j}" for j in range(200 - i)) for i in range(3)], start=5))


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    items = [("b1", " ".join(f"W{j}" for j in range(50, 65))), ("a2", "own, words 2"), ("c3", None), ("d4", "not in any")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    vectors = [(i, [(i * 37 % 101) / 50 - 1, (i * 53 % 89) / 40 - 1, i % 7 / 7.0]) for i in range(160)] + [(200, None), (201, [1.0, None, 2.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{path}/embeddings.parquet")
    return path


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_personal_data(spark, folder):
    expected = []
    for i, text in ROWS:
        spans = plain_spans(text)
        counts = [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        expected.append((i, *counts, sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans))))
    assert rows_of(queries.personal_data_spans(spark, folder).drop("spans")) == expected


def test_near_duplicates(spark, folder):
    assert rows_of(queries.near_duplicate_components(spark, folder).select("doc_id", "n_shingles", "component_id", "kept")) == [
        (i, n, c, i == c) for i, n, c in brute_force(ROWS)]


def test_repeated_lines(spark, folder):
    last = max(i for i, t in ROWS if LINE in (t or ""))
    expected = []
    for i, text in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i == last or x.strip(" \t").lower() != LINE.lower()]
        expected.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert rows_of(queries.repeated_line_removal(spark, folder)) == expected


def test_nearest_vectors(spark, folder):
    whole = {r.vec_id: [int(x * 256 // 1) for x in r.embedding] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
             if r.embedding and None not in r.embedding}
    expected = []
    for q in (0, 50, 100, 150):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert rows_of(queries.nearest_vectors(spark, folder)) == expected


def test_benchmark_contamination(spark, folder):
    expected = []
    for i, text in ROWS:
        words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").replace("A", "a").lower()) if w]
        items = ["b1"] if "w50" in words else ["a2"] if "own words 2" in (text or "") else []
        hit = 15 if items == ["b1"] else 3 if items else 0
        expected.append((i, len(words), hit, len(items), sha(",".join(items)), hit > 0))
    assert rows_of(queries.benchmark_contamination(spark, folder)) == expected


def test_token_files(spark, folder):
    plain, start, expected = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json"), 0, []
    for i, text in ROWS:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert rows_of(queries.token_file_round_trip(spark, folder, TOKENIZERS)) == expected


def test_byte_level_tokens(spark, folder):
    with open(f"{TOKENIZERS}/byte_bpe_50k.tiktoken", "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for i, text in ROWS:
        ids = plain.encode_ordinary(text or "")
        expected.append((i, len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(text or "")))
    assert rows_of(queries.byte_bpe_round_trip(spark, folder, TOKENIZERS)) == expected
