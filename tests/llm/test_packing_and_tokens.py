"""Packing keeps every token once and no conflicts; token counts equal a tokenizer's own."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from wicketgraph.llm import packing, token_count


def test_packing(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", int(n), i % 50 if i % 4 == 0 else None)
            for i, n in enumerate(rng.integers(0, 120, 600))] + [(600, None, 1234, 1), (601, None, None, None), (5, "hot", 3, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int, c long")
    pieces = packing.pack(docs, F.col("n"), F.col("c"), capacity=100, shard_documents=150).collect()
    assert sum(p.n_tokens for p in pieces) == sum(n or 0 for _, _, n, _ in rows)
    assert {p.doc_id for p in pieces} == {r[0] for r in rows}
    assert sum(p.sequence_id is None for p in pieces) == sum(not n for _, _, n, _ in rows)
    sequences = defaultdict(list)
    for p in pieces:
        if p.sequence_id is not None:
            sequences[p.sequence_id].append(p)
    cluster = {r[0]: r[3] for r in rows}
    for held in sequences.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == [sum(q.n_tokens for q in held[:i]) for i in range(len(held))]
        assert held[-1].offset + held[-1].n_tokens <= 100
        assert max(Counter(cluster[p.doc_id] for p in held if cluster[p.doc_id] is not None).values(), default=1) == 1


def test_sequences_hold_tokens_and_no_near_copies(spark, tmp_path):
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words[:-1], "changed"]), "漢字" * 50, "something else"]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    places = {r.doc_id: r for r in packing.packed_documents(spark, str(tmp_path)).collect()}
    counts = {r.doc_id: r.n_tokens for r in token_count.document_tokens(spark, str(tmp_path)).collect()}
    assert {i: r.n_tokens for i, r in places.items()} == counts and counts[2] > 1
    assert places[0].sequence_id != places[1].sequence_id


def test_the_tightest_bin_without_a_conflict_is_taken():
    bins, offsets = packing.best_fit(np.array([8, 7, 2, 2, 1]), np.arange(5), np.array([0, 1, 0, 2, 3]), 10, 10)
    assert bins.tolist() == [0, 1, 1, 0, 1] and offsets.tolist() == [0, 0, 7, 8, 9]


def test_token_counts_equal_a_unigram_tokenizer(spark):
    vocabulary = token_count.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    worst = min(vocabulary.pieces.values())
    own = [("\x00unknown", worst), *vocabulary.pieces.items(), *((f"<0x{i:02X}>", worst) for i in range(256))]
    tokenizer = Tokenizer(models.Unigram(own, 0, True))
    texts = ["a", "  ", "Hello  world, hello", "naïve 漢字 𝒳y\n\n\tz", "the quick brown fox " * 50, "internationalisation", "▁▁ a▁b"]
    docs = spark.createDataFrame([(t,) for t in [*texts, "", None]], "text string")
    counts = [r[0] for r in docs.select(token_count.token_count(spark, vocabulary, F.col("text"))).collect()]
    assert counts == [len(tokenizer.encode("▁" + t.replace(" ", "▁")).ids) for t in texts] + [0, 0]


def test_short_words_are_solved_together(monkeypatch):
    alone = []
    solve = token_count.TokenCounter._solve
    monkeypatch.setattr(token_count.TokenCounter, "_solve", lambda self, word: alone.append(word) or solve(self, word))
    counter = token_count.TokenCounter(token_count.Vocabulary({"▁": -3.0, "a": -2.0, "aa": -2.5, "▁a": -2.0}, True))
    texts = ["a aa aaa", None, "", "é a", "a" * 100, " "]
    assert counter.count(pa.array(texts)).tolist() == [5, 0, 0, 4, 51, 2] and alone == ["▁" + "a" * 100]
