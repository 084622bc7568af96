"""Classify texts by compression distance to toxic and to ordinary text.

Two zstandard dictionaries are trained on labelled texts, one on each kind. A
text is cut into windows; a window that the toxic dictionary compresses better
than the ordinary one speaks the toxic texts' language. Thresholds come from a
calibration on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ringside.llm.word_units import for_worker

SAMPLE_ROWS = 4_500  # labelled texts that a model is trained on, at most; a third of them toxic
SAMPLE_CHARS = 200_000  # longer texts are not trained on; all are scored whole
DICTIONARY_WORDS = 3_000
DEVIATIONS, RATIO = 4.0, 3.0
THRESHOLD = 0.7
KNOWN_WORDS = 600_000
CODES = np.random.default_rng(11).integers(0, (1 << 64) - 1, 1 << 16, np.uint64)
WORD = re.compile(r"\w+")


def _spread(text: str) -> bytes:
    """Eight fixed pseudo-random bytes for every three neighbouring bytes of the text.

    A stretch that a dictionary holds then saves far more than its reference
    costs, one that it lacks stays as long as it is, and shared single letters
    save nothing.
    """
    x = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    return CODES[(x[:-2] * 7919 + x[1:-1] * 263 + x[2:]) & 0xFFFF].tobytes()


def _content(words: list[str]) -> bytes:
    """Raw dictionary content with the most typical words last, where references are cheapest."""
    return _spread(" " + " ".join(words[:DICTIONARY_WORDS][::-1]) + " \n\n\n\n")


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Fill each dictionary with the words that are most typical of its texts.

    Toxic text is known by words that it uses significantly and several times
    more often; ordinary text by its most frequent other words. A word counts
    once for every word that follows it, so copies of a text add nothing.
    """
    counts = []
    for texts in (toxic, ordinary):
        pairs: set[tuple[str, str]] = set()
        for t in texts:
            words = WORD.findall(t.lower())
            pairs.update(zip(words, [*words[1:], ""], strict=True))
        counts.append(Counter(w for w, _ in pairs))
    both, sizes = counts[0] + counts[1], [max(1, c.total()) for c in counts]

    def excess(word: str) -> float:
        """Standard deviations by which toxic texts hold the word more often than chance explains."""
        expected = both[word] * sizes[0] / sum(sizes)
        return (counts[0][word] - expected) / max(expected * sizes[1] / sum(sizes), 1e-9) ** 0.5

    sure = {w: excess(w) for w, n in counts[0].items()
            if n / sizes[0] > RATIO * counts[1][w] / sizes[1] and excess(w) > DEVIATIONS}
    usual = sorted((w for w in counts[1] if w not in sure), key=lambda w: (-counts[1][w], w))
    return _content(sorted(sure, key=lambda w: (-sure[w], w))), _content(usual)


class Windows:
    """Compares window lengths under both dictionaries; a window is a word with its borders."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        options = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False,
            strategy=zstandard.STRATEGY_BTOPT, min_match=6, target_length=64, window_log=18,
            search_log=5, hash_log=17, chain_log=18)
        self.contents = toxic, ordinary
        self.compressors = []
        for content in (toxic, ordinary):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=options)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=data, compression_params=options))
        self.known: dict[str, float] = {}

    def gain(self, word: str) -> float:
        """The share of a window that the toxic dictionary saves over the ordinary one."""
        found = self.known.get(word)
        if found is None:
            window = _spread(f" {word} ")
            toxic, ordinary = (len(c.compress(window)) for c in self.compressors)
            found = (ordinary - toxic) / (len(window) + 8)
            if len(self.known) < KNOWN_WORDS:
                self.known[word] = found
        return found

    def evidence(self, text: str) -> list[float]:
        """Ten times the mean gain of the three most toxic windows, and a constant."""
        gains = sorted(map(self.gain, set(WORD.findall(text.lower()))), reverse=True)[:3]
        return [10 * sum(max(g, 0.0) for g in gains) / 3, 1.0]


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic weights by Newton's method, both kinds weighing the same."""
    weights = np.zeros(rows.shape[1])
    balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum())) * len(labels)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (balance * (labels - p)) - ridge * weights
        curve = (rows * (balance * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(toxic: list[str], ordinary: list[str]) -> tuple[Windows, np.ndarray]:
    """Train dictionaries on two thirds of the texts and calibrate on the others."""
    windows = Windows(*train_dictionaries(*[[t for i, t in enumerate(x) if i % 3] for x in (toxic, ordinary)]))
    rows = [(windows.evidence(t), label)
            for label, texts in ((1.0, toxic), (0.0, ordinary)) for i, t in enumerate(texts) if i % 3 == 0]
    return windows, fit_logistic(np.array([x for x, _ in rows]).reshape(-1, 2), np.array([y for _, y in rows]))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def train_on_labels(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[Windows, np.ndarray]:
    """Train on at most ``rows`` labelled texts, chosen by a hash of their ids.

    The ids are chosen from the label table alone, so the corpus is only read
    for them. Without toxic or without ordinary texts every score is 0.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for label, most in ((1, rows // 3), (0, rows - rows // 3))]
    texts = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text").join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("toxic", "doc_id", "text").collect()
    texts.sort(key=lambda r: (r.doc_id, r.text))
    toxic, ordinary = ([r.text for r in texts if r.toxic == label] for label in (1, 0))
    if len(toxic) < 2 or len(ordinary) < 2:
        return Windows(b"", b""), np.array([0.0, -30.0])
    return train(toxic, ordinary)


def toxicity_scores(docs: DataFrame, model: tuple[Windows, np.ndarray], name: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and ``name``, the probability that the text is toxic.

    Every text is read whole where it lies, without a shuffle. Null and empty
    texts and texts without words show no evidence and get the lowest score.
    """
    (toxic, ordinary), weights = model[0].contents, model[1].tolist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = for_worker(Windows, toxic, ordinary)
        for batch in batches:
            found = [windows.evidence(t or "") for t in batch.column("_document").field("text").to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(found).reshape(-1, 2) @ weights, -30, 30)))
            yield pa.record_batch([batch.column("_document"), pa.array(scores)], names=["_document", "_toxicity"])

    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document"))
    return whole.mapInArrow(score, StructType([*whole.schema.fields, StructField("_toxicity", DoubleType())])).select(
        "_document.*", F.col("_toxicity").alias(name))
