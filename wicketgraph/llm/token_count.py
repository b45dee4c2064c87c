"""Number of tokens that a unigram tokenizer makes of a text, without making the tokens.

Dynamic programming over the text keeps the best score up to each place and the number of pieces
on the way there. No piece of such a vocabulary has a word mark after another character, so the best
way through a text passes every word start. Each distinct word of a batch is therefore solved once,
and words of about the same length are solved together by array operations.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph.llm.common import documents

_MARK = "▁"
#: How much worse than the worst piece a character without a piece of its own scores.
_UNKNOWN_PENALTY = 10.0
#: Bytes of text whose distinct words are solved at once.
_BLOCK_BYTES = 1 << 23
#: Words solved together, and characters of the longest such word; longer ones are solved one by one.
_TOGETHER, _LONGEST_TOGETHER = 4096, 64


@dataclass
class Vocabulary:
    pieces: dict[str, float]
    #: Whether a character without a piece becomes one token per UTF-8 byte, rather than one.
    byte_fallback: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    pieces = {model.id_to_piece(i): model.get_score(i) for i in usable}
    if any(_MARK in piece.lstrip(_MARK) for piece in pieces):
        raise ValueError("a piece has a word mark after another character")
    return Vocabulary(pieces, any(model.is_byte(i) for i in range(model.get_piece_size())))


def default_vocabulary() -> Vocabulary:
    """The 32k pieces in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


class TokenCounter:
    """Counts the tokens of texts.

    Pieces lie in a tree of their beginnings. An edge is a number: node times classes plus class of the next character.
    Class 0 stands for all characters that no piece has. Edges lie in a hash table, each in the first free slot.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        import ahocorasick

        self._byte_fallback = vocabulary.byte_fallback
        self._single = {p for p in vocabulary.pieces if len(p) == 1}
        self._unknown = min(vocabulary.pieces.values(), default=0.0) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

        self._longest = max(map(len, vocabulary.pieces), default=0)
        characters = sorted({c for piece in vocabulary.pieces for c in piece})
        class_of = {c: i for i, c in enumerate(characters, 1)}
        self._classes = len(characters) + 1
        self._class_of = np.zeros(0x110000, np.int32)
        self._class_of[[ord(c) for c in characters]] = np.arange(1, self._classes)
        self._is_single = np.array([False, *(c in self._single for c in characters)])
        nodes, edges = {"": 0}, {}
        for piece in vocabulary.pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    edges[nodes[piece[:end - 1]] * self._classes + class_of[piece[end - 1]]] = nodes[piece[:end]]
        self._slot_bits = (4 * len(edges)).bit_length()
        self._edges = np.full((1 << self._slot_bits) + len(edges) + 1, -1)
        self._ends = np.zeros(len(self._edges), np.int64)
        for edge, slot in zip(edges, self._slots(np.array([*edges], np.int64)).tolist(), strict=True):
            while self._edges[slot] >= 0:
                slot += 1
            self._edges[slot], self._ends[slot] = edge, edges[edge]
        self._scores = np.array([vocabulary.pieces.get(beginning, -np.inf) for beginning in nodes])

    def _solve(self, word: str) -> int:
        """The longest last piece wins a tie; a character without a piece is tried last."""
        scores, counts = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        matches = self._automaton.iter(word) if len(self._automaton) else iter(())
        match = next(matches, None)
        for end, character in enumerate(word):
            best, count = None, 0
            while match and match[0] == end:
                length, score = match[1]
                start = end + 1 - length
                if best is None or scores[start] + score > best:
                    best, count = scores[start] + score, counts[start] + 1
                match = next(matches, None)
            if character not in self._single and (best is None or scores[end] + self._unknown > best):
                best = scores[end] + self._unknown
                count = counts[end] + (len(character.encode()) if self._byte_fallback else 1)
            scores[end + 1], counts[end + 1] = best, count
        return counts[-1]

    def _slots(self, edges: np.ndarray) -> np.ndarray:
        return (edges.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._slot_bits)).astype(np.int64)

    def _find(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which edges there are, and the nodes that these lead to."""
        slots = self._slots(edges)
        held = self._edges[slots]
        found = held == edges
        other = np.flatnonzero(~found & (held >= 0))
        while len(other):
            slots[other] += 1
            held = self._edges[slots[other]]
            same = held == edges[other]
            found[other[same]] = True
            other = other[~same & (held >= 0)]
        return found, self._ends[slots[found]]

    def _piece_scores(self, classes: np.ndarray) -> np.ndarray:
        """Score of the piece of each length (less 1) from each place of each word on; minus infinity where there is none."""
        places, words = classes.shape
        scores = np.full((self._longest, places * words), -np.inf)
        following = np.concatenate([classes.ravel(), np.zeros(self._longest * words, np.int32)])
        start = np.flatnonzero(classes)
        node = np.zeros(len(start), np.int64)
        for more in range(self._longest):
            found, node = self._find(node * self._classes + following[start + more * words])
            start = start[found]
            scores[more, start] = self._scores[node]
        return scores.reshape(-1, places, words)

    def _solve_together(self, codes: np.ndarray) -> np.ndarray:
        """Tokens up to each place of each word. ``codes`` has a row per place and a column per word, filled up with 0."""
        classes = self._class_of[codes]
        pieces = self._piece_scores(classes)
        scores, counts = np.zeros((len(codes) + 1, codes.shape[1])), np.zeros((len(codes) + 1, codes.shape[1]), np.int64)
        unknown = np.where(self._is_single[classes], -np.inf, self._unknown)
        tokens = np.ones_like(counts[1:])
        if self._byte_fallback:
            tokens += sum((codes >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))
        for end in range(1, len(codes) + 1):
            best, count = np.full(codes.shape[1], -np.inf), counts[end]
            for length in range(min(end, self._longest), 0, -1):
                score = scores[end - length] + pieces[length - 1, end - length]
                better = score > best
                np.copyto(best, score, where=better)
                np.copyto(count, counts[end - length] + 1, where=better)
            score = scores[end - 1] + unknown[end - 1]
            better = score > best
            scores[end] = np.where(better, score, best)
            np.copyto(count, counts[end - 1] + tokens[end - 1], where=better)
        return counts

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Tokens of each word; its marks are spaces."""
        lengths = pc.utf8_length(words).to_numpy()
        order = np.argsort(lengths, kind="stable")
        words, found = words.take(pa.array(order)), np.zeros(len(words), np.int64)
        _, offsets, data = words.buffers()
        ends = np.frombuffer(offsets, np.int64).tolist()
        alone = np.searchsorted(lengths[order], _LONGEST_TOGETHER, side="right")
        for first in range(0, alone, _TOGETHER):
            some = order[first: min(first + _TOGETHER, alone)]
            length = lengths[some]
            text = data[ends[first]: ends[first + len(some)]].to_pybytes().decode()
            word = np.repeat(np.arange(len(some)), length)
            place = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
            codes = np.zeros((length[-1], len(some)), np.uint32)
            codes[place, word] = np.frombuffer(text.replace(" ", _MARK).encode("utf-32-le"), np.uint32)
            found[some] = self._solve_together(codes)[length, np.arange(len(some))]
        for i, word in zip(order[alone:], words[alone:], strict=True):
            found[i] = self._solve(word.as_py().replace(" ", _MARK))
        return found

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text, whose spaces become marks; one mark is set before it. Null and empty have none."""
        block = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)) // _BLOCK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
        counts = np.zeros(len(texts), np.int64)
        for a, b in zip(edges, edges[1:]):
            filled = np.flatnonzero(pc.binary_length(texts[a:b]).fill_null(0).to_numpy(zero_copy_only=False))
            if len(filled):
                counts[a + filled] = self._count_block(texts[a:b].take(pa.array(filled)))
        return counts

    def _count_block(self, texts: pa.Array) -> np.ndarray:
        """Tokens of some texts that aren't empty."""
        texts = pc.replace_substring(texts.cast(pa.large_string()), _MARK, " ")
        marked = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
        _, offsets, data = marked.buffers()
        firsts = np.frombuffer(offsets, np.int64)[: len(marked)]
        size = int(np.frombuffer(offsets, np.int64)[len(marked)])
        space = np.frombuffer(data, np.uint8)[:size] == ord(" ")
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[firsts] = True
        starts = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, size)), data).dictionary_encode()
        return np.add.reduceat(self._count_words(words.dictionary)[words.indices.to_numpy()], np.searchsorted(starts, firsts))


@lru_cache(maxsize=1)
def _counter(known: Broadcast) -> TokenCounter:
    """One counter per worker process, so that it is built once."""
    return TokenCounter(known.value)


def token_count(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """Number of tokens of each text of a column."""
    known = spark.sparkContext.broadcast(vocabulary)

    def count(column: pa.Array) -> pa.Array:
        return pa.array(_counter(known).count(column))

    return F.arrow_udf(count, "long")(text)


def document_tokens(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document; the model is a file, by default the 32k pieces in the folder TOKENIZER_DIR."""
    vocabulary = read_vocabulary(model) if model else default_vocabulary()
    return documents(spark, tables_dir).select("doc_id", token_count(spark, vocabulary, F.col("text")).alias("n_tokens"))
