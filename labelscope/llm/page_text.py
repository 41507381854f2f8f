"""Main text of web pages: flat text blocks classified by a small decision tree."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.html_blocks import Block, text_blocks
from labelscope.llm.tables import read_table

# Labelled blocks, one per line: what the enclosing element says (1 article, 0.5 article, but named like something
# else, 0 nothing, -0.5 a class that names something else, -1 something else, -2 reader comments) and, for such a
# class, the share of the page's words in that element; words and link density of the block, of the block before and
# of the one after; and whether it is article text.
LABELLED_BLOCKS = """
  1   0    8 0.0   6 1.0  60 0.0  1
  1   0   60 0.0   8 0.0  45 0.1  1
  1   0    1 0.0  60 0.0  40 0.0  1
  1   0    3 0.0   2 0.0   5 0.0  1
  1   0   12 1.0  50 0.0  40 0.0  1
  1   0  120 0.2   9 0.0   3 1.0  1
  1   0   25 0.0   0 0.0   0 0.0  1
  1   0    4 0.0   5 0.0   3 0.0  1
  1   0    1 0.0   1 0.0   1 0.0  1
  1   0    6 0.5   2 1.0   2 1.0  1
  1   0    2 0.0  90 0.0   0 0.0  1
  1   0    5 1.0  22 0.0  21 0.0  1
  1   0    3 1.0  60 0.0  45 0.0  1
  1   0    8 1.0  12 0.1  90 0.0  1
  1   0    6 1.0   5 1.0   7 1.0  0
  1   0    9 1.0  60 0.0   8 1.0  0
  1   0    7 1.0   9 1.0  50 0.0  0
  1   0    3 1.0   2 1.0   0 0.0  0
  1   0   12 0.9  10 1.0  11 1.0  0
  1   0    2 1.0   4 0.0   3 1.0  0
 .5   0   60 0.0   2 0.0  45 0.1  1
 .5   0  120 0.1  60 0.0   0 0.0  1
 .5   0    2 0.0  60 0.0  50 0.0  1
 .5   0    1 0.0  40 0.0   9 0.0  1
 .5   0    6 0.0   2 0.0   3 0.0  1
 .5   0   25 0.2  70 0.0   2 0.0  1
 .5   0    9 0.4   1 0.0  30 0.0  1
 .5   0    6 1.0   2 0.0   5 1.0  0
 .5   0    4 1.0   6 1.0  60 0.0  0
 .5   0   12 0.9   8 1.0   7 1.0  0
 .5   0   30 0.8  60 0.0   0 0.0  0
 .5   0    2 0.0  60 0.0   6 1.0  0
-.5  .3    1 1.0   0 0.0   1 1.0  0
-.5  .1    2 1.0   1 1.0   1 1.0  0
-.5  .3    9 0.0   1 1.0   8 0.0  0
-.5  .1   40 0.0   3 1.0  60 0.0  0
-.5  .3  110 0.0  70 0.0  80 0.0  0
-.5  .1   14 0.1  70 0.0   0 0.0  0
-.5  .3    3 0.0   0 0.0   0 0.0  0
-.5  .1   60 0.0   8 0.0  45 0.0  0
-.5  .3   35 0.1  50 0.0  70 0.0  0
-.5  .1  150 0.0   0 0.0   0 0.0  0
-.5  .3   28 0.0   3 1.0   4 0.5  0
-.5  .1   22 0.2  40 0.0  90 0.1  0
-.5  .3    9 0.0  40 0.0  55 0.0  0
-.5  .1    4 0.0  80 0.0  30 0.0  0
-.5 .95    2 0.0   0 0.0  22 0.0  1
-.5  .8    3 0.0   2 1.0  60 0.0  1
-.5  .9    4 0.0  25 0.0  30 0.0  1
-.5 .95   60 0.0   8 0.0  45 0.0  1
-.5  .7   35 0.1  50 0.0  70 0.0  1
-.5 .95  150 0.0   0 0.0   0 0.0  1
-.5  .7   28 0.0   3 1.0   4 0.5  1
-.5 .95   22 0.2  40 0.0  90 0.1  1
-.5  .7    9 0.0  40 0.0  55 0.0  1
-.5 .95    4 0.0  80 0.0  30 0.0  1
-.5  .7    7 0.0   5 1.0  50 0.0  1
-.5 .95    6 0.0   0 0.0  75 0.0  1
-.5  .7   25 0.0  60 0.0   2 1.0  1
-.5 .95   40 0.1  30 0.0   1 1.0  1
-.5  .7   18 0.1  45 0.0   2 0.5  1
-.5 .95   70 0.0   2 1.0   0 0.0  1
-.5  .7    5 0.0  60 0.0   2 1.0  0
-.5 .95    1 1.0   0 0.0   1 1.0  0
-.5  .7    2 1.0   1 1.0   3 1.0  0
-.5 .95    3 1.0   4 1.0  50 0.0  0
-.5  .7    5 0.8  70 0.0   4 1.0  0
-.5 .95   30 0.9   4 1.0   5 1.0  0
-.5  .7   45 0.7  20 0.9   6 1.0  0
-.5 .95   20 1.0  60 0.0  60 0.0  0
-.5  .7    4 0.0   2 1.0   3 1.0  0
-.5 .95    8 0.0   3 0.0   2 0.5  0
-.5  .7    6 0.3   8 0.0   0 0.0  0
-.5 .95    3 0.0   0 0.0   2 1.0  0
 -1   0    1 1.0   0 0.0   1 1.0  0
 -1   0    2 1.0   1 1.0   1 1.0  0
 -1   0    9 0.0   1 1.0   8 0.0  0
 -1   0   40 0.0   3 1.0  60 0.0  0
 -1   0  110 0.0  70 0.0  80 0.0  0
 -1   0   14 0.1  70 0.0   0 0.0  0
 -1   0    3 0.0   0 0.0   0 0.0  0
 -1   0   60 0.0   8 0.0  45 0.0  0
 -1   0   35 0.1  50 0.0  70 0.0  0
 -1   0  150 0.0   0 0.0   0 0.0  0
 -1   0   28 0.0   3 1.0   4 0.5  0
 -1   0   22 0.2  40 0.0  90 0.1  0
 -1   0    9 0.0  40 0.0  55 0.0  0
 -1   0    4 0.0  80 0.0  30 0.0  0
 -2   0   35 0.0   2 0.0  60 0.0  0
 -2   0  120 0.0  30 0.0  20 0.0  0
 -2   0    2 0.0  60 0.0  35 0.0  0
 -2   0    4 1.0  35 0.0   2 0.0  0
 -2   0   60 0.0  45 0.0  45 0.0  0
 -2   0   25 0.0  40 0.0  90 0.0  0
  0   0    2 0.0   0 0.0  22 0.0  1
  0   0    3 0.0   2 1.0  60 0.0  1
  0   0    4 0.0  25 0.0  30 0.0  1
  0   0   60 0.0   8 0.0  45 0.0  1
  0   0   35 0.1  50 0.0  70 0.0  1
  0   0  150 0.0   0 0.0   0 0.0  1
  0   0   28 0.0   3 1.0   4 0.5  1
  0   0   22 0.2  40 0.0  90 0.1  1
  0   0    9 0.0  40 0.0  55 0.0  1
  0   0    4 0.0  80 0.0  30 0.0  1
  0   0    7 0.0   5 1.0  50 0.0  1
  0   0    6 0.0   0 0.0  75 0.0  1
  0   0   25 0.0  60 0.0   2 1.0  1
  0   0   40 0.1  30 0.0   1 1.0  1
  0   0   18 0.1  45 0.0   2 0.5  1
  0   0   70 0.0   2 1.0   0 0.0  1
  0   0    5 0.0  60 0.0   2 1.0  0
  0   0    1 1.0   0 0.0   1 1.0  0
  0   0    2 1.0   1 1.0   3 1.0  0
  0   0    3 1.0   4 1.0  50 0.0  0
  0   0    5 0.8  70 0.0   4 1.0  0
  0   0   30 0.9   4 1.0   5 1.0  0
  0   0   45 0.7  20 0.9   6 1.0  0
  0   0   20 1.0  60 0.0  60 0.0  0
  0   0    4 0.0   2 1.0   3 1.0  0
  0   0    8 0.0   3 0.0   2 0.5  0
  0   0    6 0.3   8 0.0   0 0.0  0
  0   0    3 0.0   0 0.0   2 1.0  0
"""


class DecisionTree:
    """Binary splits by Gini impurity until every leaf is pure; equal splits go to the earlier feature."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.split: tuple | None = None
        self.label = bool(labels.mean() >= 0.5)
        best = (len(labels) * labels.mean() * (1 - labels.mean()) - 1e-9,)
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                right = rows[:, feature] > threshold
                impurity = sum(s.sum() * (1 - s.mean()) for s in (labels[right], labels[~right]))
                if impurity < best[0]:
                    best = (impurity, feature, threshold, right)
        if len(best) > 1:
            _, feature, threshold, right = best
            self.split = feature, threshold, DecisionTree(rows[~right], labels[~right]), DecisionTree(rows[right], labels[right])

    def predict(self, row: tuple) -> bool:
        node = self
        while node.split:
            feature, threshold, low, high = node.split
            node = high if row[feature] > threshold else low
        return node.label


@functools.cache
def block_tree() -> DecisionTree:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], dtype=float)
    return DecisionTree(table[:, :-1], table[:, -1])


def block_features(blocks: list[Block]) -> list[tuple]:
    """For each block: its place and share, and words and link density of itself, the one before and the one after."""
    sizes = [(0, 0.0), *((b.words, b.link_density) for b in blocks), (0, 0.0)]
    return [(b.place, b.share, *sizes[i], *sizes[i - 1], *sizes[i + 1]) for i, b in enumerate(blocks, 1)]


def main_text(page: str | None) -> str:
    """The article text of one whole page, its blocks joined by one space; empty if there is none."""
    blocks, tree = text_blocks(page or ""), block_tree()
    return " ".join(b.text for b, row in zip(blocks, block_features(blocks)) if tree.predict(row))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (page_id, url, html; others are ignored).

    A null or empty page has an empty text.  Null ids and urls, and repeated rows, are returned as they are.
    """

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages of the folder."""
    return extract_text(read_table(spark, folder, "pages"))
