"""The filter audit against applying the filters one after the other, for every order."""

import re
from itertools import permutations

from labelscope.llm.filter_audit import COUNTS, audit_filters, documents_filter_audit

PLAIN = " ".join(f"word{i}" for i in range(200))


def one_by_one(docs, labels):
    """The same table from plain loops over all documents."""
    fails = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs),
        }
        good, toxic = (any(i == doc_id and row[k] == 1 for i, *row in labels if i is not None) for k in (0, 1))
        fails.append((lang or "", {f for f, is_failing in failing.items() if is_failing}, good, toxic))
    rows = {}
    for part in {p for p, *_ in fails}:
        mine = [f for f in fails if f[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                before = set(order[:step - 1])
                removed = [f for f in mine if letter in f[1] and not f[1] & before]
                total[letter] += len(removed)
                rows[part, "".join(order), step] = (
                    sum(not f[1] & {*before, letter} for f in mine), len(removed), sum(letter in f[1] and bool(f[1] & before) for f in mine),
                    sum(f[1] == {letter} for f in mine), sum(f[2] for f in removed), sum(f[3] for f in removed),
                )
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                rows[part, "".join(order), step] += (total[letter],)
    return rows


def as_rows(df):
    got = df.collect()
    rows = {(r.part, r.filter_order, r.step): (*(r[c] for c in COUNTS), r.shapley) for r in got}
    assert len(rows) == len(got)
    return rows


def test_every_order_equals_filtering_one_by_one(spark):
    docs = [
        (1, PLAIN, "en"), (2, PLAIN, "de"), (3, PLAIN, "en"), (3, PLAIN, "en"), (4, PLAIN + " 5%", "en"), (5, "word " * 300, "en"),
        (6, "WORD " * 300, "en"), (7, "", "en"), (8, None, None), (9, "Ab\tc\x0bd\xa0e é😀|", ""), (None, PLAIN, "en"), (None, None, "de"),
        (10, PLAIN.replace("word", "W"), "de"), (11, "$ " * 200_000, "de"), (12, " ".join("ab" for _ in range(100)) + PLAIN, "en"),
    ]
    labels = [(1, 1, 0), (3, 1, 1), (3, 0, 0), (4, None, 1), (6, 1, None), (7, 0, 1), (None, 1, 1), (99, 1, 1), (8, 1, 0)]
    df = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, lang string, good int, digest string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert as_rows(audit_filters(spark, df, marks)) == one_by_one(docs, labels)
    assert audit_filters(spark, df.where("false"), marks).count() == 0
    assert as_rows(audit_filters(spark, df, marks.where("false"))) == one_by_one(docs, [])


def test_stored_documents(spark, sf0001):
    docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    labels = [(r.doc_id, r.quality, r.toxic) for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()]
    assert as_rows(documents_filter_audit(spark, sf0001)) == one_by_one(docs, labels)
