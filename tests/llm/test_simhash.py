"""Fingerprints and their groups against plain versions of the rules; all texts are made up."""

import random
import re

import xxhash

from labelscope.llm.simhash import keep_one_per_group, simhash_near_duplicates
from tests.llm.test_vectors import components

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def make_texts():
    rng = random.Random(1)
    words = ["Über", "the", "Sea", "İ", "été", "x y", "a", "b", "CAT", "dog", "1", "2"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 4, 30, 300]))) for _ in range(60)]
    for text in texts[:30]:
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = "other"
        texts += [text, " ".join(changed), text + " tail"]
    return [*texts, None, "", " \n\t ", "word " * 70_000]


def test_fingerprints_and_groups_equal_brute_force(spark):
    rows = [(i * 3 + 1, t, "x") for i, t in enumerate(make_texts())]
    got = simhash_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    want = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{c:016x}" for i, c in want.items()}
    near = [(a, b) for a in want for b in want if a < b and (want[a] ^ want[b]).bit_count() <= 2]
    assert {r.doc_id: r.component_id for r in got} == components(want, near)
    assert any(want[a] != want[b] for a, b in near)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", "x"), (3, "A b C d", "y"), (3, "A b C d", "y"), (9, "quite another text here", "z"), (None, "a b c d", "n")]
    kept = keep_one_per_group(spark, spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "a b c d"), (3, "A b C d"), (9, "quite another text here")]
    empty = spark.createDataFrame([], SCHEMA)
    assert keep_one_per_group(spark, empty).collect() == simhash_near_duplicates(spark, empty).collect() == []
