"""The audit of filters against one that applies every order row by row; all texts are made up."""

import random
import re
from itertools import permutations

from tripmarts.llm import filter_audit

COLUMNS = "doc_id long, text string, source string, part string, `key` string"


def fails(text, smaller):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": text in smaller}.items() if failed}


def applied(rows, labels):
    texts = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            texts[text or ""] = min(doc_id, texts.get(text or "", doc_id))
    judged = [(source or "", fails(text or "", {text or ""} if doc_id is not None and texts[text or ""] < doc_id else ()), labels.get(doc_id, (0, 0)))
              for doc_id, text, source in rows]
    found, shapley = {}, {}
    for part in {p for p, *_ in judged}:
        for order in permutations("ABCDE"):
            left = [(failed, label) for p, failed, label in judged if p == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                all_failing = sum(p == part and name in failed for p, failed, _ in judged)
                unique = sum(p == part and failed == {name} for p, failed, _ in judged)
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                found[part, "".join(order), step] = (len(left), len(gone), all_failing - len(gone), unique,
                                                     sum(g == 1 for _, (g, _) in gone), sum(t == 1 for _, (_, t) in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_every_order_equals_applying_the_filters(spark):
    pick = random.Random(2)
    long = " ".join(f"w{i}" for i in range(220))
    texts = [None, "", "short", long, long + " #", long.upper(), " ".join(["same"] * 250), "SHORT & LOUD", long + " é", "a b\n"]
    rows = [(2**60 + i, pick.choice(texts), pick.choice(["s", "t", None, ""])) for i in range(80)]
    rows += [(None, long, "s"), (None, None, None), (7, "same id", "u"), (7, "same id", "u"), rows[0]]
    labels = {2**60 + i: (pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(0, 80, 2)}
    docs = spark.createDataFrame([(*r, "taken", "taken") for r in rows], COLUMNS)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audited(spark, docs, marks)
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found.collect()}
    want = applied(rows, labels)
    assert len(got) == 4 * 600 and got == want
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def test_no_documents_no_rows(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert filter_audit.audited(spark, none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
