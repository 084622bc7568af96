"""SentencePiece BPE encoding and decoding with vectorised merges.

The pieces' strings, scores and kinds come from the model file through the
sentencepiece library; the merging and the decoding are done here, on flat
numpy arrays that hold the symbols of many words at once. Words are cut where
two characters stand side by side in no piece, as nothing merges across such a
place; what is still very long is merged with a queue of its pairs.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.word_units import CACHED_CHARS, for_worker, slices

MARK = "▁"  # stands for a space inside pieces
UNIT = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
CACHED_UNITS = 700_000
NO_PAIR = np.iinfo(np.int64).max
LONG_WORD = 400  # characters from which a queue is faster than merging in rounds


class PieceTable:
    """Symbols, pair ranks and bytes of a BPE model without user-defined pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        self.unknown = model.unk_id()
        text = [model.id_to_piece(i) for i in range(self.size)]
        plain = [i for i in range(self.size)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if any(MARK in text[i].lstrip(MARK) for i in plain):
            raise ValueError("pieces that span words are not supported")
        self.byte_ids = np.zeros(256, np.int64)
        self.bytes: list[bytes] = [b""] * self.size
        for i in range(self.size):
            if model.is_byte(i):
                self.byte_ids[int(text[i][1:-1], 16)] = i
                self.bytes[i] = bytes([int(text[i][1:-1], 16)])
        self.symbols = {text[i]: i for i in plain}
        for i in plain:
            self.bytes[i] = text[i].replace(MARK, " ").encode()
            for char in text[i]:  # characters that occur only inside longer pieces
                self.symbols.setdefault(char, len(self.symbols) + self.size)
        neighbours = {text[i][k: k + 2] for i in plain for k in range(len(text[i]) - 1)}
        self.neighbours = np.sort(np.array([ord(a) << 32 | ord(b) for a, b in neighbours], np.int64))
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        keys, ranks, made = [], [], []
        for rank, i in enumerate(order):
            for cut in range(1, len(text[i])):
                left, right = self.symbols.get(text[i][:cut]), self.symbols.get(text[i][cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    ranks.append(rank)
                    made.append(i)
        by_key = np.argsort(np.array(keys, np.int64))
        self.keys = np.array(keys, np.int64)[by_key]
        self.ranks, self.made = np.array(ranks, np.int64)[by_key], np.array(made, np.int64)[by_key]
        self.made_at = np.zeros(len(order), np.int64)
        self.made_at[self.ranks] = self.made
        self.known: dict[str, tuple[bytes, str]] = {}

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.ranks.tolist(), strict=True))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def _merge_queued(self, ids: np.ndarray) -> np.ndarray:
        """Ids of one long word: its best, leftmost pair comes from a queue, so time grows with the length."""
        symbols, n = ids.tolist(), len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.pair_ranks(ids[:-1], ids[1:]).tolist()
        queue = [(rank, i, symbols[i], symbols[i + 1]) for i, rank in enumerate(ranks) if rank != NO_PAIR]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j == n or symbols[j] != right:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = int(self.made_at[rank]), None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (made := self.rank_of.get(symbols[a] << 32 | symbols[b])) is not None:
                    heapq.heappush(queue, (made, a, symbols[a], symbols[b]))
        return np.array([s for s in symbols if s is not None], np.int64)

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word: in every round each word merges its best, leftmost pair once.

        One merge a round and word is what the library does one after the
        other, so a pair made by a merge competes at once with those left.
        """
        chars = "".join(words)
        lengths = np.array([len(w) for w in words], np.int64)
        points = np.frombuffer(chars.encode("utf-32-le", "surrogatepass"), np.uint32)
        distinct, place = np.unique(points, return_inverse=True)
        # Characters outside all pieces get symbols of their own, told apart by code point.
        ids = np.array([self.symbols.get(chr(c), -1 - int(c)) for c in distinct], np.int64)[place]
        begins = np.cumsum(lengths) - lengths
        pairs = points[:-1].astype(np.int64) << 32 | points[1:]
        cut = np.r_[True, self.neighbours[np.minimum(
            np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)] != pairs]
        cut[begins] = True
        word = np.cumsum(cut) - 1  # from here on, a word is a part that merges by itself
        first_part = word[begins]
        done_ids, done_word = [], []
        size = np.bincount(word)
        for part in np.flatnonzero(size > LONG_WORD):
            done_ids.append(self._merge_queued(ids[word == part]))
            done_word.append(np.full(len(done_ids[-1]), part))
        short = size[word] <= LONG_WORD
        ids, word = ids[short], word[short]
        rank = np.full(len(ids), NO_PAIR)
        same = np.flatnonzero(word[:-1] == word[1:])
        rank[same] = self.pair_ranks(ids[same], ids[same + 1])
        while len(ids):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, first)
            counts = np.diff(np.r_[first, len(ids)])
            live = np.repeat(best != NO_PAIR, counts)
            if not live.all():  # finished words leave the arrays
                done_ids.append(ids[~live])
                done_word.append(word[~live])
                ids, word, rank, best = ids[live], word[live], rank[live], best[best != NO_PAIR]
                if not len(ids):
                    break
                counts = np.diff(np.r_[np.flatnonzero(np.r_[True, word[1:] != word[:-1]]), len(ids)])
            hits = np.flatnonzero(rank == np.repeat(best, counts))
            hits = hits[np.r_[True, word[hits[1:]] != word[hits[:-1]]]]  # leftmost of each word
            ids[hits] = self.made_at[rank[hits]]
            keep = np.ones(len(ids), bool)
            keep[hits + 1] = False
            at = np.cumsum(keep)[hits] - 1
            ids, word, rank = ids[keep], word[keep], rank[keep]
            for left in (at - 1, at):  # only pairs beside a merge change
                left = left[(left >= 0)]
                inside = left + 1 < len(ids)
                rank[left[~inside]] = NO_PAIR
                left = left[inside]
                joined = word[left] == word[left + 1]
                rank[left] = np.where(joined, self.pair_ranks(ids[left], ids[left + 1]), NO_PAIR)
        ids, word = np.concatenate(done_ids or [ids]), np.concatenate(done_word or [word])
        order = np.argsort(word, kind="stable")
        ids, word = ids[order], word[order]
        return np.split(ids, np.searchsorted(word, first_part[1:]))

    def _bytes_of(self, symbol: int) -> list[int]:
        """Ids of a character that is no piece: its UTF-8 bytes, or the unknown id without them."""
        if symbol >= self.size:
            char = next(c for c, i in self.symbols.items() if i == symbol)
        else:
            char = chr(-1 - symbol)
        found = [int(self.byte_ids[b]) for b in char.encode("utf-8", "replace")]
        return found if all(found) else [self.unknown]

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, str]]:
        """Ids of each text as 32-bit bytes and as decimals with a comma after each."""
        split = [UNIT.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = sorted(set().union(*split) - self.known.keys())
        once: dict[str, tuple[bytes, str]] = {}
        for a, b in slices(new, 1_000_000):
            for unit, ids in zip(new[a:b], self.merge(new[a:b]), strict=True):
                listed = ids.tolist()
                if min(listed) < 0 or max(listed) >= self.size:
                    listed = [x for i in listed for x in
                              ([i] if 0 <= i < self.size else self._bytes_of(i))]
                once[unit] = np.array(listed, "<u4").tobytes(), ",".join(map(str, listed)) + ","
        if len(self.known) + len(once) <= CACHED_UNITS:
            self.known.update((u, x) for u, x in once.items() if len(u) <= CACHED_CHARS)
        known, out = self.known, []
        for units in split:
            found = [known[u] if u in known else once[u] for u in units]
            out.append((b"".join([x[0] for x in found]), "".join([x[1] for x in found])))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids, without the space that encoding puts before it."""
        pieces = self.bytes
        text = b"".join([pieces[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return text.removeprefix(b" ").decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole ``text`` and decode the ids again.

    Returns doc_id, n_tokens, the SHA-256 of the comma-joined decimal ids and
    that of the decoded text. A null or empty text has no ids. There is no
    shuffle: each partition of the scan is encoded where it is read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = for_worker(PieceTable, model_path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                coded = table.encode(texts[a:b])
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(a, b - a),
                    "n_tokens": pa.array([len(ids) // 4 for ids, _ in coded], pa.int64()),
                    "ids_sha256": [hashlib.sha256(said[:-1].encode()).hexdigest() for _, said in coded],
                    "decoded_sha256": [hashlib.sha256(table.decode(ids).encode()).hexdigest()
                                       for ids, _ in coded],
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
