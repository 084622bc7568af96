"""Shards, fingerprints, personal data and toxicity on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ringside.llm.identifiers import find_identifiers, identifier_report, redact
from ringside.llm.shard_tree import place, shard_documents, shard_tree
from ringside.llm.sketches import distinct_shingles, fingerprint_with_edits, resemblance, shingle_sketch, sketch_by
from ringside.llm.toxicity import held_out, toxicity_scores, train_on_labels
from tests.llm.conftest import KINDS, prose


def test_slots_are_gapless_and_growth_only_fills_the_new_shard(spark, docs, no_docs, rows):
    many = spark.range(5_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    found = shard_documents(many, 40).toPandas()
    slots = found.groupby("shard")["slot"]
    assert len(slots) == 40 and (slots.max() + 1 == slots.nunique()).all() and (slots.nunique() == slots.size()).all()
    moved = found[found["shard"] != found["grown_shard"]]
    assert set(moved["grown_shard"]) == {40} and 60 < len(moved) < 200
    assert shard_documents(docs).count() == len(rows) and shard_documents(no_docs).count() == 0


def test_a_heavier_shard_draws_from_others_only(spark):
    ids = spark.range(4_000)
    moved = ids.select(place(F.col("id"), shard_tree(12)).alias("a"),
                       place(F.col("id"), shard_tree(12, {5: 3.0})).alias("b")).where("a != b").distinct().collect()
    assert {r.b for r in moved} == {5}


def test_fingerprints_and_edits(docs, no_docs, rows):
    known = [r for r in rows if r[0] is not None and r[0] < 12]
    found = {r.doc_id: r for r in fingerprint_with_edits(docs.where("doc_id < 12")).collect()}
    order = sorted(known, key=lambda r: -r[0])
    for k, (i, text, *_) in enumerate(order):
        text, after = text or "", order[(k + 1) % len(order)][1] or ""
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[1].fingerprint == found[2].fingerprint and found[2].near_next == 1.0
    assert fingerprint_with_edits(docs).count() == len(rows) and fingerprint_with_edits(no_docs).count() == 0


def test_sketches_merge_over_parts(spark):
    texts = [prose(i, 400) for i in range(4)]
    docs = spark.createDataFrame([(0, t) for t in texts], "part int, text string")
    truth = len({tuple(w[j: j + 5]) for t in texts for w in [t.split()] for j in range(len(w) - 4)})
    row = sketch_by(docs, "part").select(distinct_shingles(F.col("sketch")).alias("n")).first()
    assert row.n == pytest.approx(truth, rel=0.25)
    same = docs.select(resemblance(shingle_sketch(F.col("text")), shingle_sketch(F.col("text"))).alias("r"))
    assert {r.r for r in same.collect()} == {1.0}


def test_fixed_forms_and_redaction(docs, no_docs, rows):
    row = identifier_report(docs).where("doc_id = 14").first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    clean = redact(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    assert clean.where("doc_id = 14").first().text == "mail [email] or [ip], 10.0.0.256 call [phone] card [card]"
    assert identifier_report(no_docs).count() == redact(no_docs).count() == 0


def test_contexts_find_new_identifiers(spark):
    # Made-up numbers: the last one has no fixed form but stands where card numbers stand.
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "6011000000000004", "30000000000004", "XK-99-1234"]
    rows = [(i, f"please charge member card {c} before friday", "en", None, 0) for i, c in enumerate(cards)]
    found = {r.doc_id: r.found for r in find_identifiers(spark.createDataFrame(rows, KINDS)).collect()}
    assert [s.start for s in found[5]] == [26] and not found[0]


def test_fixed_forms_without_digits_or_with_blanks_are_seeds(spark):
    # Made-up addresses and numbers: the last of each kind is short and has no fixed form.
    mails = [*(f"{name}@example.com" for name in ("jane.doe", "ann", "kim.lee", "bo", "max")), "ed7"]
    cards = ["4111 1111 1111 1111", "5500 0055 5555 5559", "3400 0000 0000 009", "6011 0000 0000 0004", "3000 0000 0000 04", "X-9"]
    texts = [f"please send letters to {m} before friday" for m in mails] + [f"now charge member card {c} at once" for c in cards]
    found = {r.doc_id: r.found for r in find_identifiers(
        spark.createDataFrame([(i, t, "en", None, 0) for i, t in enumerate(texts)], KINDS)).collect()}
    assert {i: [tuple(s) for s in spans] for i, spans in found.items() if spans} == {5: [(0, 23, 26)], 11: [(2, 23, 26)]}


def test_an_ordinary_number_in_many_contexts_is_not_found(spark):
    # Made-up numbers: 20240 stands once where card numbers stand, and in eight other contexts.
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "6011000000000004", "30000000000004", "20240"]
    texts = [f"please charge member card {c} before friday" for c in cards]
    texts += [f"{prose(40 + i, 5)} 20240 {prose(60 + i, 5)}" for i in range(8)]
    rows = [(i, t, "en", None, 0) for i, t in enumerate(texts)]
    assert not any(r.found for r in find_identifiers(spark.createDataFrame(rows, KINDS)).collect())


def test_toxic_texts_are_told_apart(spark, docs, no_docs, rows):
    insults = ["vrelk", "zoggish", "quaddle"]  # made up for the test
    made = [(i, prose(100 + i, 60) + (f" {insults[i % 3]} {prose(i, 5)} {insults[i % 2]}" if i % 2 else ""), "en", None, 0)
            for i in range(300)]
    corpus = spark.createDataFrame(made, KINDS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id bigint, toxic int")
    model = train_on_labels(corpus, labels)
    found = toxicity_scores(corpus, model).where(held_out()).select("doc_id", "toxicity").collect()
    right = sum((r.toxicity >= 0.7) == bool(r.doc_id % 2) for r in found)
    assert right >= 0.95 * len(found)
    scored = toxicity_scores(docs, model)
    assert scored.count() == len(rows) and scored.where("doc_id in (5, 6) and toxicity > 0.5").count() == 0
    assert toxicity_scores(no_docs, train_on_labels(no_docs, labels.limit(0))).count() == 0
