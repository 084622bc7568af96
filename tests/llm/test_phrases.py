"""Phrase counts and collocations against a plain count over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ringside.llm.phrases import LONGEST, TOTAL, collocations, frequent_phrases
from tests.llm.conftest import KINDS


def pieces(text: str) -> list[list[str]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return [re.findall("[^ \t]+", piece) for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower)]


def plain_counts(rows) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for row in rows:
        for words in pieces(row[1] or ""):
            for i in range(len(words)):
                counts[row[2] or "und"][TOTAL] += 1
                for n in range(1, min(LONGEST, len(words) - i) + 1):
                    counts[row[2] or "und"][" ".join(words[i: i + n])] += 1
    return counts


def plain_collocations(counts: Counter, top: int, least: int) -> list[tuple]:
    frequent = {p: a for p, a in counts.items() if a >= least and " " in p}
    out = []
    for phrase, a in frequent.items():
        if any(f" {phrase} " in f" {other} " and 100 * b >= 80 * a for other, b in frequent.items()
               if other.count(" ") > phrase.count(" ")):
            continue
        words = phrase.split(" ")
        cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
        left, right = min(cuts, key=lambda c: 2_000_000 * a // sum(c))
        out.append((2_000_000 * a // (left + right), a, phrase, left, right))
    out.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
    return [(k, p, a, left, right, counts[TOTAL], s) for k, (s, a, p, left, right) in enumerate(out[:top], 1)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    draw = random.Random(3)
    words = ["New", "york", "city", "the", "of", "ÀB", "a", "in", "\x00", " wide"]
    fixed = ["new york city hall", "once upon a time", "of the"]
    rows = []
    for i in range(240):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randint(0, 40))]
        rows.append((i, "".join(p + draw.choice([" ", " ", "  ", "\t", ", ", "\n"]) for p in parts),
                     draw.choice(["en", "en", "en", "de", None, "und"]), None, 0))
    # Frequent in all documents, though most samples hold little of them.
    rows += [(1000, "rare but repeated here " * 40, "en", None, 0), (1000, "rare but repeated here " * 40, "en", None, 0)]
    return rows + [(None, None, None, None, 0), (1, "", "fr", None, 0), (2, "single", "fr", None, 0)]


@pytest.mark.parametrize("sample", [0.0, 0.1, 1.0])
def test_counts_are_exact_whatever_the_sample(spark, texts, sample):
    expected = {(lang, p, a) for lang, counts in plain_counts(texts).items() for p, a in counts.items()
                if a >= 30 or p == TOTAL}
    docs = spark.createDataFrame(texts, KINDS).repartition(5)
    found = [tuple(r) for r in frequent_phrases(docs, 30, sample).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_collocations(spark, texts):
    docs = spark.createDataFrame(texts, KINDS).selectExpr("*", "1 as phrase", "2 as count")
    for top in (5, 2000):
        found = defaultdict(list)
        for r in sorted(collocations(docs, top).collect(), key=lambda r: r.rank):
            found[r.lang].append(tuple(r)[1:])
        expected = {lang: rows for lang, c in plain_counts(texts).items() if (rows := plain_collocations(c, top, 30))}
        assert found == expected


def test_no_documents(spark, no_docs):
    assert collocations(no_docs).count() == 0
