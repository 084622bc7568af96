"""Encode long texts with a BPE tokenizer by encoding each distinct word once.

A text is cut before every run of white space. The split patterns of the
tokenizers used here never join a word to the white space after it, so the ids
of the text are the ids of its pieces in order, and a piece seen before costs
one dictionary lookup instead of a merge loop.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np

# Unicode's White_Space property, which the split patterns call \s.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CACHED_UNITS = 900_000  # about 200 MB in each Python worker
CACHED_CHARS = 48
SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to str.split, but not to the tokenizers
MARK = "\x01"  # a control character that is a word, and an id, by itself
BORDER = f" {MARK}"
JOINED_UNITS = 256


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class UnitEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes, with a cache of words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Strings such as <|endoftext|> are one id of their own wherever they stand in a text.
        self.special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.around_special = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.border = self.tokenizer.encode(BORDER, add_special_tokens=False).ids
        alone, both, space, upper = (e.ids for e in self.tokenizer.encode_batch_fast(
            ["a", "a a", " ", "A"], add_special_tokens=False))
        self.only_words, self.one_case = not space and both == alone * 2, upper == alone
        self.known: dict[str, bytes] = {}

    def _encode(self, units: list[str]) -> dict[str, bytes]:
        """Encode words many at a time, with a border between them that has ids of its own."""
        apart = [u for u in units if u[0] not in " \n" or u[-1].isspace() or MARK in u]
        together = [u for u in units if not (u[0] not in " \n" or u[-1].isspace() or MARK in u)]
        found = self.tokenizer.encode_batch_fast(apart, add_special_tokens=False)
        out = {u: array("I", e.ids).tobytes() for u, e in zip(apart, found, strict=True)}
        runs = [together[i: i + JOINED_UNITS] for i in range(0, len(together), JOINED_UNITS)]
        for run, coded in zip(runs, self.tokenizer.encode_batch_fast(
                [BORDER.join(r) + BORDER for r in runs], add_special_tokens=False), strict=True):
            ids = np.array(coded.ids, "<u4")
            ends = np.flatnonzero(ids == self.border[-1]) + 1
            data, start = ids.tobytes(), 0
            for unit, end in zip(run, (4 * ends).tolist(), strict=True):
                out[unit] = data[start: end - 4 * len(self.border)]
                start = end
        return out

    def _has_special(self, text: str) -> bool:
        return any(map(text.__contains__, self.special))

    def _units(self, text: str) -> list[str]:
        """Cut a text; where white space or case change no id, words that differ in them are one."""
        if self._has_special(text):
            parts = filter(None, self.around_special.split(text))
            return [u for part in parts for u in ([part] if part in self.special else self._units(part))]
        if self.one_case and _is_latin(text) and not self._has_special(text.lower()):
            text = text.lower()
        if self.only_words and not SEPARATORS.search(text):
            return [f" {w}" for w in text.split()]
        return UNIT.findall(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null counts as empty."""
        split = [self._units(t) if t else [] for t in texts]
        known = self.known
        new = set(filterfalse(known.__contains__, chain.from_iterable(split)))
        known.update(self._encode(sorted(new)))
        out = [b"".join(map(known.__getitem__, units)) for units in split]
        full = len(known) > CACHED_UNITS
        for unit in new:
            if full or len(unit) > CACHED_CHARS:
                del known[unit]
        return out


@lru_cache(maxsize=1)
def for_worker(make, *arguments):
    """The one large helper that a Python worker keeps from task to task.

    Workers outlive a stage. Asking for another helper drops the last one and
    its cache, so a job's stages don't add up in memory.
    """
    return make(*arguments)


def unit_encoder(path: str) -> UnitEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark owns the cores
    return for_worker(UnitEncoder, path)


def slices(texts: list, most: int = 2_000_000):
    """Runs (from, to) of rows that hold about ``most`` characters, for bounded memory."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
