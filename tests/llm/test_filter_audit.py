"""The filter audit against a plain count over every order."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from cellforge.llm import filter_audit

DOCS = "doc_id long, text string, lang string, good long, documents string, part string"
PLAIN = " ".join(f"word{k}" for k in range(120))
TEXTS = [PLAIN, PLAIN, PLAIN + " #", "short", "short", "", None, "SHOUTED " * 130, "same " * 120, PLAIN.upper(), "a | b", PLAIN + " more", None, "É" * 9 + "A"]


def failed(text: str, copy: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             "D": re.search(r"[#$%&*|]", text) is not None, "E": copy}
    return {name for name, fails in tests.items() if fails}


def test_audit_matches_filters_applied_one_after_another(spark):
    rows = [(k * 7 % 14, text, [None, "en", "", "de"][k % 4], None, None, None) for k, text in enumerate(TEXTS)]
    rows.append(rows[3])  # the same document stored twice
    quality = {k: (k % 3 == 0, k % 4 == 0) for k in range(0, 14, 2)}
    labels = [(k, int(good), int(toxic)) for k, (good, toxic) in quality.items()] + [(0, None, None), (99, 1, 1)]
    first = {}
    for key, text, *_ in rows:
        first[text or ""] = min(key, first.get(text or "", key))
    docs = [(row[2] or "", failed(row[1] or "", first[row[1] or ""] < row[0]), *quality.get(row[0], (False, False))) for row in rows]
    want = {}
    for part in ("", "en", "de"):
        mine = [doc for doc in docs if doc[0] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                out = [doc for doc in left if name in doc[1]]
                left = [doc for doc in left if name not in doc[1]]
                want[part, "".join(order), step] = [len(left), len(out), sum(name in doc[1] for doc in mine) - len(out), sum(doc[1] == {name} for doc in mine),
                                                    sum(doc[2] for doc in out), sum(doc[3] for doc in out)]
    for (part, order, step), values in want.items():
        values.append(sum(found[1] for (p, o, s), found in want.items() if p == part and o[s - 1] == order[step - 1]))
    found = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(row[:3]): list(row[4:]) for row in found} == want and len(found) == len(want)
    assert all(row["filter"] == row["filter_order"][row["step"] - 1] for row in found)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None), (None, "x", None, None, None, None)]])
def test_audit_without_documents_or_labels(spark, rows):
    found = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert found.count() == (600 if rows else 0)
