"""Packing: exact reassembly of every document, dense sequences, and sound reductions; texts are made up."""

import functools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labelscope.llm.packing import ByteTokenizer, pack_documents, packed_documents, plan_packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def check(rows, texts, tokenizer, capacity):
    """Every document's ids come back piece by piece, and sequences are gapless and within the limit."""
    want = Counter()
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        want.update((doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([n for _, n in places])
        assert [o for o, _ in places] == [0, *ends[:-1]] and ends[-1] <= capacity
    return len(sequences), sum(r.length for r in rows)


def test_odd_texts_come_back_whole(spark, tokenizer):
    rng = random.Random(4)
    texts = ["", None, " ", "<|endoftext|>", "it's  ２３ ½ été 中文   😀\r\n\t x", "word " * 5000, "ab" * 3000]
    texts += ["".join(rng.choices("ab ä1.,\n'sé中", k=rng.randrange(200))) for _ in range(200)]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, "same id", "x"), (3, "same id", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    got = pack_documents(spark, df, RANKS, capacity=64).collect()
    sequences, tokens = check(got, [r[:2] for r in rows], tokenizer, 64)
    assert sequences <= tokens / 64 * 1.02 + 1
    assert pack_documents(spark, df.where("false"), RANKS).collect() == []


def test_very_long_blank_runs_are_tokenised_exactly(tokenizer):
    own = ByteTokenizer(RANKS)
    for run in (" " * 1_500_000, "\n" * 1_200_000, "\u3000 " * 60_000):
        for text in (run, f"a{run}", f"{run}b", f"x  {run}.y{run}\x1c", f"{run}\n1"):
            assert own.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_stored_documents_are_packed_densely(spark, sf001, tokenizer):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    sequences, tokens = check(packed_documents(spark, sf001, FOLDER).collect(), texts, tokenizer, 2048)
    assert sequences <= tokens / 2048 * 1.03 + 1


def fewest(sizes, capacity):
    """Least number of sequences by trying every choice for the longest item."""

    @functools.cache
    def solve(left):
        if not left:
            return 0
        first, rest = left[-1], left[:-1]

        def choices(i, room):
            yield ()
            for j in range(i, len(rest)):
                if rest[j] <= room and (j == i or rest[j] != rest[j - 1]):
                    yield from ((j, *more) for more in choices(j + 1, room - rest[j]))

        return 1 + min(solve(tuple(s for i, s in enumerate(rest) if i not in taken)) for taken in choices(0, capacity - first))

    return solve(tuple(sorted(sizes)))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=9))
def test_plan_holds_every_item_and_reductions_are_safe(sizes):
    plan = plan_packing(Counter(sizes), 12)
    held = Counter()
    for bins in plan:
        assert bins.count > 0 and sum(s * n for s, n in bins.items) + bins.room == 12 and bins.room >= 0
        held.update({s: n * bins.count for s, n in bins.items} if len(dict(bins.items)) == len(bins.items) else {})
    assert held == Counter(sizes)
    assert fewest(sizes, 12) <= sum(b.count for b in plan) <= fewest(sizes, 12) + 1
