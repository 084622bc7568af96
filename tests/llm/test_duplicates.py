"""Exact and near copies and shared passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql.classic.dataframe import DataFrame

from corpus_pipeline import drop_near_copies
from ringside.llm.grace_dedup import distinct_documents, duplicate_groups
from ringside.llm.jaccard_forest import prefix_length, similar_documents
from ringside.llm.repeats import repeated_passages
from tests.llm.conftest import KINDS, prose


def test_largest_id_of_equal_texts_stays(docs, no_docs, rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    expected = Counter(
        (i, max((x for x in groups[t or ""] if x is not None), default=None), len(groups[t or ""]),
         hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows)
    for size in (32 << 20, 2_000):  # one bucket, and buckets split again and again
        found = duplicate_groups(docs, size).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
        assert sum(r.kept for r in found) == len(groups)
        kept = distinct_documents(docs, size)
        assert kept.columns == docs.columns and kept.count() == len(groups)
    assert duplicate_groups(no_docs).count() == distinct_documents(no_docs).count() == 0


def test_similar_documents_equal_all_pairs(docs, no_docs, rows):
    sets = []
    for _, t, *_ in rows:
        words = re.findall(r"\w+", (t or "").lower())
        sets.append({tuple(words[j: j + 5]) for j in range(max(1, len(words) - 4))})
    links = [sum(len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    found = similar_documents(docs).collect()
    assert Counter((r.doc_id, r.links) for r in found) == Counter((r[0], n) for r, n in zip(rows, links, strict=True))
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[1] == classes[2] == classes[3] == 1 and classes[4] == 4
    assert similar_documents(no_docs).count() == 0


def test_another_text_under_the_id_of_a_near_copy_stays(spark):
    # Made-up texts: id 2 has a near copy of document 1 and a text of its own.
    base, own = prose(30, 200), prose(31, 80)
    near = f"{base} changed"
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in ((1, base), (2, near), (2, own))], KINDS)
    kept = drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and {(r.doc_id, r.text) for r in kept.collect()} == {(1, base), (2, own)}


def test_prefixes_shorten_for_lower_thresholds():
    assert prefix_length(0.9) > prefix_length(0.8) > prefix_length(0.5) >= 1


def test_only_passages_of_several_documents_are_found(docs, no_docs):
    found = {(r.doc_id, r.first_word, r.n_words) for r in repeated_passages(docs).collect()}
    assert found == {(1, 0, 200), (2, 0, 200), (3, 0, 100), (3, 101, 99), (8, 40, 60), (9, 10, 60)}
    assert repeated_passages(no_docs).count() == 0


def test_passages_around_a_frequent_block_are_found_in_many_partitions(spark):
    # Made-up texts: one block in all of them; some share a few words before it, after it or on both sides.
    block = prose(20, 45)
    texts = [f"{prose(1000 + i, 20)} {prose(3000 + i % 97, 3 + i % 97 % 9)} {block} {prose(5000 + i % 89, i % 7)} {prose(7000 + i, 20)}"
             for i in range(400)]
    holders, expected = defaultdict(set), set()
    words = [t.split() for t in texts]
    for i, own in enumerate(words):
        for j in range(len(own) - 49):
            holders[tuple(own[j: j + 50])].add(i)
    for i, own in enumerate(words):
        expected |= {(i, w) for j in range(len(own) - 49) if len(holders[tuple(own[j: j + 50])]) > 1 for w in range(j, j + 50)}
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in enumerate(texts)], KINDS)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for key, value in zip(before, ("40", "false"), strict=True):
            spark.conf.set(key, value)
        found = repeated_passages(docs).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert expected and {(r.doc_id, w) for r in found for w in range(r.first_word, r.first_word + r.n_words)} == expected


def test_rows_of_found_places_do_not_grow_with_partitions(spark, monkeypatch):
    # Made-up texts: each shares all its words but for one in the middle with another.
    texts = [prose(40 + i // 2, 300).split() for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join([*t[:150], f"own{i}", *t[150:]]), "en", None, 0) for i, t in enumerate(texts)], KINDS)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    checkpoint, rows = DataFrame.checkpoint, []

    def counted(df, *args):
        stored = checkpoint(df, *args)
        if "other_id" in df.columns:
            rows.append(stored.count())
        return stored

    monkeypatch.setattr(DataFrame, "checkpoint", counted)
    try:
        for partitions in ("2", "40"):
            for key, value in zip(before, (partitions, "false"), strict=True):
                spark.conf.set(key, value)
            assert {(r.first_word, r.n_words) for r in repeated_passages(docs).collect()} == {(0, 150), (151, 150)}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert rows[1] <= 1.2 * rows[0]
