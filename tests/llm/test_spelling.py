"""Spelling variants against comparing every two words."""

import re
import zlib
from collections import Counter

import pyarrow as pa

from labelscope.llm import spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def by_all_pairs(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = h % len(run)
            counts[run[:at] + run[at + 1:] if h % 97 == 0 else run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    by_length = {}
    for w in n:
        by_length.setdefault(len(w), []).append(w)
    rows = {}
    for w in n:
        near = [v for k in (-1, 0, 1) for v in by_length.get(len(w) + k, ()) if one_edit(w, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        form = best if best and n[best] >= 2 * n[w] else None
        rows[w] = [form, n[w], len(near), n[form] if form else None]
    for w, row in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        row.append(root)
    return rows


def as_rows(df):
    got = df.collect()
    rows = {r.word: [r.form, r.n, r.n_near, r.form_n, r.root] for r in got}
    assert len(rows) == len(got)
    return rows


def test_made_up_words(spark):
    # Made-up texts: chains of variants, equal counts, runs of one letter, accents, repeated rows and long runs.
    chain = "colourful " * 3 + "colorful " * 6 + "colorfull " * 12 + "colourfull " * 3
    docs = [
        (1, chain), (1, chain), (2, "ÉÀÿ×÷ ÉÀÿ×÷ ÉÀÿ×÷ ÉÀÿ×x " * 3), (3, "aaaaa aaaaaa aaaaaaa aaaaaaaa " * 4 + "aaaaaa " * 9), (4, None), (5, ""),
        (None, "letter letter letter better better better setter setter setter letters " * 3), (6, "short word " * 5 + "shorts " * 3 + "short's"),
        (7, ("ab" * 40_000 + " ") * 3 + ("ab" * 20_000 + "x" + "ab" * 20_000 + " ") * 7), (8, " ".join(f"wordnumber{c}" for c in "abcdefghij" * 3)),
    ]
    df = spark.createDataFrame([(*d, "w", 1) for d in docs], "doc_id long, text string, word string, n int")
    got = as_rows(spelling.spelling_variants(spark, df))
    assert got == by_all_pairs(docs)
    assert got["colourful"][-1] == "colorfull" and got["colourful"][0] == "colorful"
    assert spelling.spelling_variants(spark, df.where("text is null")).count() == 0


def test_stored_documents(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = as_rows(spelling.document_spellings(spark, sf0001))
    assert len(got) > 1000 and got == by_all_pairs(docs)


def test_every_two_reduced_words_meet_once():
    words = sorted({w[:i] + c + w[j:] for w in ("aabbc", "hgfedcba", "aaaaaa") for i in range(len(w) + 1) for j in (i, i + 1) for c in ("", *"abcdefgh")})
    # One letter for each symbol, so that reduced words differ as the words do.
    symbol = {c: ord(c) % spelling.SYMBOLS for c in "abcdefgh"}
    assert len(set(symbol.values())) == spelling.SYMBOLS
    own, met = {}, Counter()
    for places, symbols in spelling.reduced(pa.array(words)):
        own |= dict(zip(spelling.prefix_sums(symbols)[1][:, -1].tolist(), places.tolist()))
    assert len(own) == len(words)
    for places, symbols in spelling.reduced(pa.array(words)):
        for row, key in zip(*spelling.neighbourhood(symbols)):
            if key in own:
                met[frozenset((words[places[row]], words[own[int(key)]]))] += 1
    assert met == Counter(frozenset((a, b)) for i, a in enumerate(words) for b in words[i:] if a == b or one_edit(a, b))
