"""The filter audit against a plain count over small made-up rows."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from ringside.llm.filter_audit import audit_filters
from tests.llm.conftest import KINDS, prose

LABELS = "doc_id bigint, quality int, toxic int"


def fails(doc_id, text, others) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": doc_id is not None and any(i is not None and i < doc_id and t == text for i, t in others),
    }.items() if failed}


def brute_force(rows, labels) -> dict:
    texts = [(r[0], r[1] or "") for r in rows]
    parts = defaultdict(list)
    for r in rows:
        marks = [m for m in labels if m[0] is not None and m[0] == r[0]]
        parts[r[3] or ""].append((fails(r[0], r[1] or "", texts), any(m[1] == 1 for m in marks),
                                  any(m[2] == 1 for m in marks)))
    out = {}
    for part, docs in parts.items():
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                failing = sum(name in d[0] for d in docs)
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone),
                                                   sum(d[0] == {name} for d in docs),
                                                   sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), found in out.items():
            if p == part:
                found.append(shapley[order[step - 1]])
    return out


def test_every_step_of_every_order(spark, rows):
    many = prose(30, 300)
    extra = [(20, many, "en", "web", 0), (21, many, "en", "web", 0), (22, "SHOUT " * 250, "en", "web", 0),
             (23, "a b " * 200, "en", "", 0), (24, f"{many} #", "en", "web", 0), (25, many, "de", "news", 0),
             (None, many, "de", "news", 0), (None, many, "de", "news", 0), (26, prose(31, 400), "de", "good", 0)]
    rows = rows + extra
    labels = [(20, 1, 0), (21, 1, 1), (21, 0, None), (22, 0, 1), (None, 1, 1), (1, 1, 0), (99, 1, 1)]
    docs = spark.createDataFrame(rows, KINDS).selectExpr("*", "1 as part", "2 as key", "3 as filter")
    found = audit_filters(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert all(r.filter == r.filter_order[r.step - 1] for r in found)
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost,
                                               r.toxic_lost, r.shapley] for r in found} == brute_force(rows, labels)
    assert len(found) == 600 * len({r[3] or "" for r in rows})


def test_no_documents(spark, no_docs):
    assert audit_filters(no_docs, spark.createDataFrame([], LABELS)).count() == 0
