"""Sequences hold every token id once, and are made up as if each piece had been placed alone."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wicketgraph.llm import sequence_packing


def one_by_one(lengths, capacity):
    """Fill of each sequence when pieces are placed singly, longest first, where most room is."""
    filled = []
    for length in sorted(lengths, reverse=True):
        emptiest = min(range(len(filled)), key=filled.__getitem__, default=None)
        if emptiest is None or filled[emptiest] + length > capacity:
            filled.append(length)
        else:
            filled[emptiest] += length
    return sorted(filled)


@pytest.mark.parametrize("highest", [3, 20, 64])
def test_patterns_equal_placing_pieces_one_by_one(highest):
    lengths = np.random.default_rng(highest).integers(1, highest + 1, 500)
    places = sequence_packing.shortest_pack_first(Counter(lengths.tolist()), 64)
    rank = np.array([np.sum(lengths[:i] == n) for i, n in enumerate(lengths)])
    sequence, offset = places.of(lengths, rank)
    held = defaultdict(list)
    for s, o, n in sorted(zip(sequence.tolist(), offset.tolist(), lengths.tolist(), strict=True)):
        assert o == sum(held[s])
        held[s].append(n)
    assert sorted(map(sum, held.values())) == one_by_one(lengths.tolist(), 64)
    assert set(held) == set(range(len(held)))


def test_every_token_is_packed_once(spark):
    texts = ["", None, "one two  three \n\n four ", "naïve 漢字 🏏" * 40, "word " * 300, " " * 500 + "x", "a<|endoftext|>b", "ab" * 5000,
             "the same text", "the same text"]
    rows = [(i, t, "made up") for i, t in enumerate(texts)] + [(None, "no id", None), (0, "", "a repeated id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(4)
    pieces = sequence_packing.pack_sequences(docs, capacity=64).collect()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id, p.start)):
        assert p.length == len(p.ids) <= 64 and (p.doc_id == 0 or p.start == len(ids[p.doc_id]))
        ids[p.doc_id] += p.ids
    assert ids.pop(0) == [1, 1]
    expected = {i: own.encode(t or "", add_special_tokens=False).ids + [1] for i, t, _ in rows[1:-1]}
    assert ids == expected
    sequences = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
    assert max(sequences.values()) <= 64


def test_checksums_and_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "one/documents.parquet"))
    docs.filter(F.lit(False)).write.parquet(str(tmp_path / "none/documents.parquet"))
    row = sequence_packing.packed_sequences(spark, str(tmp_path / "one")).first()
    ids = sequence_packing.pack_sequences(docs).first().ids
    assert row.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
    assert sequence_packing.packed_sequences(spark, str(tmp_path / "none")).collect() == []
