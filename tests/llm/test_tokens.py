"""Token files, packing and piece encoding against the tokenizers' own results."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ringside.llm.best_fit import best_fit_decreasing, pack_documents
from ringside.llm.packed_ids import pack, unpack
from ringside.llm.piece_bpe import LONG_WORD, PieceTable, encode_and_decode
from ringside.llm.token_files import read_token_files, write_token_files
from ringside.llm.word_units import UnitEncoder, tokenizer_file


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3_000])
@pytest.mark.parametrize("high", [1, 2, 50_000, 1 << 32])
def test_packed_ids_round_trip(n, high):
    ids = np.random.default_rng(n).integers(0, high, n).astype(np.uint32)
    payload, starts = pack(ids)
    assert (unpack(payload, starts, n) == ids).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_whole_texts(tokenizers, rows, name):
    path = tokenizer_file(name, tokenizers)
    texts = [r[1] or "" for r in rows] + [
        "<|endoftext|>", "a <|endoftext|><|endoftext|> B\n", "Ж<|endoftext|>Ж <|EndOfText|>",
        "end<|ENDOFTEXT|> <|startoftext|>Of  <|endoftext|> text <|endoftext",
        "It's <|endoftext|>\x01 \x1c a", "A  b\n\nC d", "École É."]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert UnitEncoder(path).encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_token_files_keep_order_and_ids(spark, docs, no_docs, rows, tokenizers, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json", tokenizers)
    write_token_files(docs, f"{tmp_path}/ids", path)
    found = read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    encoder, start = UnitEncoder(path), 0
    expected = {(i, zlib.crc32(x + b"\0\0\0\0"), len(x) // 4 + 1)
                for (i, *_), x in zip(rows, encoder.encode([r[1] for r in rows]), strict=True)}
    assert {(r.doc_id, r.ids_crc32, r.n_tokens) for r in found} == expected and len(found) == len(rows)
    for row in found:
        assert row.start == start
        start += row.n_tokens
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids)
    write_token_files(no_docs, f"{tmp_path}/none", path)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = best_fit_decreasing(np.array([7, 6, 4, 3, 3]), 10)
    assert bins.tolist() == [0, 1, 1, 0, 2] and offsets.tolist() == [0, 0, 6, 7, 0]


def test_sequences_hold_every_token_once(docs, no_docs, rows, tokenizers):
    path = tokenizer_file("word_bpe_49k.json", tokenizers)
    found = pack_documents(docs, path, capacity=512).toPandas().sort_values(["sequence_id", "offset"])
    lengths = sorted(len(x) // 4 + 1 for x in UnitEncoder(path).encode([r[1] for r in rows]))
    assert found["length"].sum() == sum(lengths)
    assert (found["offset"] == found.groupby("sequence_id")["length"].cumsum() - found["length"]).all()
    assert found.groupby("sequence_id")["length"].sum().max() <= 512
    assert found["sequence_id"].nunique() <= -(-sum(lengths) // 512) + 1
    assert pack_documents(no_docs, path).count() == 0


def test_pieces_equal_the_library(docs, no_docs, rows, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model", tokenizers)
    model = SentencePieceProcessor(model_file=path)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [(i, len(ids), digest(",".join(map(str, ids))), digest(model.decode(ids)))
                for i, t, *_ in rows for ids in [model.encode(t or "")]]
    assert sorted(map(tuple, encode_and_decode(docs, path).collect()), key=repr) == sorted(expected, key=repr)
    assert encode_and_decode(no_docs, path).count() == 0


def test_unbroken_texts_encode_like_the_library(tokenizers):
    from sentencepiece import SentencePieceProcessor

    path, draw = tokenizer_file("piece_bpe_32k.model", tokenizers), random.Random(5)
    letters = ["etaoinsr", "abcdefghijklmnopqrstuvwxyz", "的一是不了人我在有他", "aé中\U0001f600Ж-1", "a"]
    texts = ["".join(draw.choices(some, k=n)) for some in letters for n in (2, 30, LONG_WORD, LONG_WORD + 1, 20_000)]
    model = SentencePieceProcessor(model_file=path)
    found = [np.frombuffer(ids, "<u4").tolist() for ids, _ in PieceTable(path).encode(texts)]
    assert found == [model.encode(t) for t in texts]
