"""Small documents, odd ones included, that every operator must handle."""

from __future__ import annotations

import os
import random

import pytest

KINDS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "ne", "ti", "or", "lu"]) for _ in range(draw.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Made-up texts: copies, a near copy, nulls, empty and long texts, repeated rows and ids."""
    base, shared = prose(1, 200), prose(2, 60)
    near = base.split()
    near[100] = "changed"
    texts = [
        (1, base), (2, base), (3, " ".join(near)), (4, prose(3, 90)), (5, None), (6, ""), (7, "one"),
        (8, f"{prose(4, 40)} {shared} {prose(5, 40)}"), (9, f"{prose(6, 10)} {shared}"),
        (10, prose(7, 9_000)), (11, "  odd\t\n white  space   "), (12, "café \U0001f600 Ж \x00 x"),
        (12, "café \U0001f600 Ж \x00 x"), (13, prose(8, 30)), (13, prose(9, 30)), (None, prose(10, 20)),
        (14, "mail a.b@c.example.org or 10.0.0.255, 10.0.0.256 call +1 (017) 555-7713 card 4111 1111 1111 1111"),
    ]
    return [(i, t, "en", None, len(t or "")) for i, t in texts]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, KINDS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], KINDS)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
