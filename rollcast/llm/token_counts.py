"""Exact unigram token counts of documents without tokenising them.

The most likely split of a word into vocabulary pieces follows from the best scores of its beginnings, which words that
begin alike share.  The distinct words of a batch form a trie; one forward pass, level by level, scores every shared
beginning once and keeps the number of pieces on the best path.  The counts at the words' ends are stored and summed
over each document's words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from rollcast.llm.text import id_text, map_batches, mix

WORD_START = "▁"
UNKNOWN_COST = 10.0
TRIE_LETTERS = 48
_FILTER_BITS = 22
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """Vocabulary pieces with their log-probabilities."""

    scores: dict[str, float]

    def __post_init__(self):
        self.longest = max(map(len, self.scores), default=1)
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_COST
        hashes = np.array([_text_hash(p) for p in self.scores], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], np.array(list(self.scores.values()), float)[order]
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[mix(self.hashes) >> np.uint64(64 - _FILTER_BITS)] = True
        steps = np.full(self.longest + 1, _BASE)
        steps[0] = 1
        self.powers = np.multiply.accumulate(steps)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are pieces, and their scores."""
        at = np.flatnonzero(self.present[mix(hashes) >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        known = self.hashes[place] == hashes[at]
        return at[known], self.values[place[known]]


def _text_hash(text: str) -> int:
    total = 0
    for letter in text:
        total = (total * int(_BASE) + ord(letter) + 1) % (1 << 64)
    return total


def read_pieces(path: str) -> Pieces:
    """The pieces of a SentencePiece file.

    A file of merge ranks holds no probabilities; there a piece of rank r gets those of a Zipf law, 1 / (r + 1) over the
    sum for all pieces.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = sum(1 / (r + 1) for r in range(len(usual)))
    return Pieces({model.id_to_piece(i): -math.log((r + 1) * total) for r, i in enumerate(usual)})


def count_word(word: str, pieces: Pieces) -> int:
    """Pieces on the best path of one word; the same recurrence as for a trie, for words too long to share one."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        score, count = best[end - 1]
        found = [(score + pieces.unknown, count + 1)]
        for start in range(max(0, end - pieces.longest), end):
            value = pieces.scores.get(word[start:end])
            if value is not None:
                found.append((best[start][0] + value, best[start][1] + 1))
        best.append(max(found, key=lambda x: (x[0], -x[1])))
    return best[-1][1]


def count_words(words: list[str], pieces: Pieces) -> np.ndarray:
    """Pieces of each of the distinct ``words``, which come in code point order."""
    counts = np.zeros(len(words), np.int64)
    short = np.array([len(w) <= TRIE_LETTERS and "\0" not in w for w in words], bool)
    for i in np.flatnonzero(~short):
        counts[i] = count_word(words[i], pieces)
    rows = np.flatnonzero(short)
    if not len(rows):
        return counts
    letters = np.array([words[i] for i in rows], f"<U{TRIE_LETTERS}").view(np.uint32).reshape(len(rows), TRIE_LETTERS)
    lengths = (letters > 0).sum(axis=1)
    node = np.zeros(len(rows), np.int64)
    # For the current level and each one within reach: hash, best score and pieces of every node, and the ancestor of
    # each current node there.
    levels = [(np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64))]
    ancestors = [np.zeros(1, np.int64)]
    for depth in range(1, int(lengths.max()) + 1):
        alive = lengths >= depth
        rows, letters, lengths, node = rows[alive], letters[alive], lengths[alive], node[alive]
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (node[1:] != node[:-1]) | (letters[1:, depth - 1] != letters[:-1, depth - 1])
        parent, letter = node[fresh], letters[fresh, depth - 1].astype(np.uint64)
        node = np.cumsum(fresh) - 1
        hashes = levels[-1][0][parent] * _BASE + letter + np.uint64(1)
        score, count = levels[-1][1][parent] + pieces.unknown, levels[-1][2][parent] + 1
        ancestors = [parent, *(a[parent] for a in ancestors[:pieces.longest - 1])]
        for length in range(1, min(depth, pieces.longest) + 1):
            above = ancestors[length - 1]
            before = levels[-length]
            at, value = pieces.find(hashes - before[0][above] * pieces.powers[length])
            value, pieces_to = value + before[1][above[at]], before[2][above[at]] + 1
            better = (value > score[at]) | (value == score[at]) & (pieces_to < count[at])
            score[at[better]], count[at[better]] = value[better], pieces_to[better]
        levels = [*levels[-pieces.longest:], (hashes, score, count)]
        final = lengths == depth
        counts[rows[final]] = count[node[final]]
    return counts


def count_tokens(docs: DataFrame, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every whole text, one row per input row; NULL reads as empty.

    Words are separated by ASCII white space and start with a mark, as the vocabulary has it.  A letter that no piece
    covers is one token.  Of equally likely splits the one with fewer pieces counts.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(pieces_path))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = pc.ascii_split_whitespace(batch.column("text"))
        parents, flat = pc.list_parent_indices(words), words.flatten()
        real = pc.greater(pc.binary_length(flat), 0)
        coded = pc.dictionary_encode(flat.filter(real))
        order = pc.array_sort_indices(coded.dictionary).to_numpy()
        found = np.zeros(len(order), np.int64)
        found[order] = count_words([WORD_START + w for w in coded.dictionary.take(pa.array(order)).to_pylist()],
                                   pieces.value)
        parents = parents.filter(real).to_numpy()
        tokens = np.bincount(parents, found[coded.indices.to_numpy()], len(batch))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.bincount(parents, minlength=len(batch))), pa.array(tokens.astype(np.int64))],
            ["doc_id", "n_words", "n_tokens"])

    return map_batches(id_text(docs, id_col, text_col), run, "doc_id long, n_words long, n_tokens long")
