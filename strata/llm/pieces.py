"""SentencePiece encoding and decoding with a streaming Viterbi search.

A text is cut into the pieces of a SentencePiece vocabulary so that the sum of their log
probabilities is largest. The search walks over the text and remembers only a window: a piece can
reach back by its own length at most, so older states can't be extended. Whenever the best paths
to all states in the window pass through one boundary, everything before it is final and its ids
are committed; memory doesn't grow with the text. At a word boundary that no piece crosses, all
paths meet, so words are searched one by one and their ids remembered.

Characters outside the vocabulary are written as byte pieces; decoding restores every text
exactly. The vocabulary file isn't trained or changed. Files made by merging pairs hold the
order of merges instead of log probabilities; Zipf's law turns that order into probabilities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from strata.llm.tables import id_and_text

SPACE = "▁"
BYTE_COST = 12.0
#: Remembered words; longer words are searched anew each time. Every worker of an executor holds its own, also
#: between tasks.
MOST_WORDS, LONGEST_WORD = 100_000, 40
WORDS_AT_ONCE = 10_000
HASH_BASE = 0x9E3779B97F4A7C15


class PieceCoder:
    def __init__(self, model: bytes):
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts: dict[int, bytes] = {}
        self.scores: dict[str, tuple[float, int]] = {}
        self.byte_ids = [0] * 256
        merged = min(map(table.get_score, range(table.get_piece_size()))) < -1000  # scores are no log probabilities
        for i in range(table.get_piece_size()):
            piece, score = table.id_to_piece(i), table.get_score(i)
            if table.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
            elif not (table.is_control(i) or table.is_unknown(i) or table.is_unused(i)):
                self.scores[piece.replace(SPACE, " ")] = (-math.log(2.0 + len(self.scores)) if merged else score, i)
                self.texts[i] = piece.replace(SPACE, " ").encode()
        self.longest = max(map(len, self.scores))
        words = all(" " not in p.lstrip(" ") and "\n" not in p for p in self.scores)
        self.word = re.compile(r" +[^ \n]*|[^ \n]+|\n" if words else r"(?s:.+)")
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers
        spelled = sorted((self._hash(piece), score, i) for piece, (score, i) in self.scores.items())
        self.hashes = np.array([x[0] for x in spelled], np.uint64)
        self.hash_scores, self.hash_ids = np.array([x[1] for x in spelled]), np.array([x[2] for x in spelled])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for char in piece:
            h = (h * HASH_BASE + ord(char)) % (1 << 64)
        return h

    def learn_words(self, words: list[str]) -> None:
        """Searches many words at once, position by position, and remembers their ids. Words with
        characters outside the vocabulary go through `search`."""
        words = sorted(words, key=len, reverse=True)
        lengths = np.array([len(word) for word in words])
        width = int(lengths[0])
        chars = np.frombuffer("".join(word.ljust(width, "\0") for word in words).encode("utf-32-le"), np.uint32).reshape(-1, width)
        prefix = np.zeros((width + 1, len(words)), np.uint64)
        best = np.zeros((width + 1, len(words)))
        came, piece = (np.zeros((width + 1, len(words)), np.int32) for _ in range(2))
        unknown = np.zeros(len(words), bool)
        power = [np.uint64(pow(HASH_BASE, n, 1 << 64)) for n in range(self.longest + 1)]
        for end in range(1, width + 1):
            n = int(np.searchsorted(-lengths, -end, side="right"))  # words of this length or longer
            prefix[end, :n] = prefix[end - 1, :n] * power[1] + chars[:n, end - 1]
            top = np.full(n, -np.inf)
            for size in range(1, min(end, self.longest) + 1):
                h = prefix[end, :n] - prefix[end - size, :n] * power[size]
                rows = np.flatnonzero(self.maybe[h >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, h[rows]), len(self.hashes) - 1)
                hit = self.hashes[at] == h[rows]
                rows, at = rows[hit], at[hit]
                if size == 1:
                    unknown[:n] |= np.bincount(rows, minlength=n) == 0
                score = best[end - size, rows] + self.hash_scores[at]
                better = score >= top[rows]
                rows, at = rows[better], at[better]
                top[rows] = score[better]
                came[end, rows], piece[end, rows] = end - size, self.hash_ids[at]
            best[end, :n] = top
        found, at, rows = [], lengths.copy(), np.arange(len(words))
        while len(rows := rows[(at[rows] > 0) & ~unknown[rows]]):
            step = np.full(len(words), -1, np.int32)
            step[rows] = piece[at[rows], rows]
            at[rows] = came[at[rows], rows]
            found.append(step)
        paths = np.array(found[::-1], np.int32).reshape(-1, len(words)).T
        steps = (paths >= 0).sum(axis=1).tolist()
        for word, path, n, odd in zip(words, paths, steps, unknown.tolist()):
            self.known[word] = self._searched(word) if odd else path[len(path) - n :].tobytes()

    def _searched(self, word: str) -> bytes:
        return np.fromiter(self.search(word), np.int32).tobytes()

    def search(self, text: str) -> Iterator[int]:
        """The ids of the best segmentation. Ties go to the longer last piece."""
        piece_of, longest = self.scores.get, self.longest
        base, best, back = 0, [0.0], [(0, 0)]  # states base, base + 1, ...
        look = 4 * longest  # where to look for a common boundary next
        for end in range(1, len(text) + 1):
            top = None
            for begin in range(end - 1, max(base, end - longest) - 1, -1):
                if entry := piece_of(text[begin:end]):
                    score = best[begin - base] + entry[0]
                    if top is None or score >= top:
                        top, came = score, (begin, entry[1])
            if text[end - 1] not in self.scores:
                score = best[end - 1 - base] - BYTE_COST * len(text[end - 1].encode())
                if top is None or score > top:
                    top, came = score, (end - 1, -1)
            best.append(top)
            back.append(came)
            if end == len(text) or end == look:
                # States that a later piece can still extend; at the end only the last one.
                alive = {end} if end == len(text) else set(range(end - longest + 1, end + 1))
                while len(alive) > 1:
                    last = max(alive)
                    alive.remove(last)
                    alive.add(back[last - base][0])
                (meeting,) = alive
                path = []
                at = meeting
                while at > base:
                    begin, piece = back[at - base]
                    path.append((piece,) if piece >= 0 else tuple(self.byte_ids[b] for b in text[begin:at].encode()))
                    at = begin
                for ids in reversed(path):
                    yield from ids
                del best[: meeting - base], back[: meeting - base]
                base = meeting
                # The wait grows with what stays open, so looking takes time linear in the text.
                look = end + max(4 * longest, end - base)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text after a leading space; an empty text has none."""
        split = [self.word.findall(f" {text}") if text else [] for text in texts]
        new = set().union(*split) - self.known.keys()
        long = {word for word in new if len(word) > LONGEST_WORD}
        short = list(new - long)
        for at in range(0, len(short), WORDS_AT_ONCE):
            self.learn_words(short[at : at + WORDS_AT_ONCE])
        for word in long:
            self.known[word] = self._searched(word)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for word in long:
            del self.known[word]
        if len(self.known) > MOST_WORDS:
            self.known = {}
        return ids

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, n_ids, restored): the piece ids of every whole text, and whether decoding
    them gave the text back. `model_path` is a vocabulary file that the driver can read.

    NULL and empty texts have no ids; repeated rows give repeated rows; other columns are
    ignored; an empty table gives an empty result."""
    with open(model_path, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = coder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = batch["text"].to_pylist()
                ids = pieces.encode_all(texts)
                restored = [pieces.decode(found) == text for found, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int32()), pa.array(restored)],
                    ["doc_id", "ids", "n_ids", "restored"],
                )

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>, n_ids int, restored boolean")
