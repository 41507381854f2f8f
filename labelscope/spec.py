"""The label set and the fixed values every operator agrees on."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LabelSpec:
    """An ordered label set with its parent label and its rare labels.

    Label order fixes array positions, pair order and list order everywhere.
    """

    labels: tuple[str, ...]
    parent: str | None = None
    rare: tuple[str, ...] = field(default_factory=tuple)
    id_col: str = "comment_id"
    text_col: str = "comment_text"

    @property
    def required(self) -> tuple[str, ...]:
        return (self.id_col, self.text_col, *self.labels)

    @property
    def k(self) -> int:
        return len(self.labels)

    def pos(self, label: str) -> int:
        return self.labels.index(label)

    @property
    def parent_pos(self) -> int | None:
        return None if self.parent is None else self.pos(self.parent)

    @property
    def children(self) -> tuple[str, ...]:
        return tuple(lab for lab in self.labels if lab != self.parent)

    @classmethod
    def from_catalog(cls, catalog: DataFrame, **kwargs) -> "LabelSpec":
        """Build the spec from a label catalog (label, label_pos, is_parent, is_rare).

        The catalog is a handful of rows, so it is collected to the driver.
        """
        rows = sorted(
            catalog.select("label", "label_pos", "is_parent", "is_rare").collect(),
            key=lambda r: r["label_pos"],
        )
        labels = tuple(r["label"] for r in rows)
        parents = [r["label"] for r in rows if r["is_parent"]]
        rare = tuple(r["label"] for r in rows if r["is_rare"])
        return cls(labels=labels, parent=parents[0] if parents else None, rare=rare, **kwargs)


# The six toxicity labels in their canonical order, the parent label and the rare labels.
DEFAULT_SPEC = LabelSpec(
    labels=("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"),
    parent="toxic",
    rare=("severe_toxic", "threat", "identity_hate"),
)

# Cell values that the common CSV readers treat as missing (pandas' default NA strings).
# Matched exactly: case-sensitive and unpadded.
NA_STRINGS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Spreadsheet error tokens; a cleaned text equal to one of them is a corrupted row.
ERROR_TOKENS = ("#NAME?", "#VALUE!", "#REF!", "#DIV/0!", "#N/A", "#NULL!", "#NUM!")

# One whitespace character: U+0009-U+000D, U+001C-U+001F, U+0085 and every Unicode
# space, line or paragraph separator (Java regex syntax, as Spark evaluates it).
WHITESPACE_CLASS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

# A term token: a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Seed and salts of the hash splits.
SPLIT_SEED = 42
TUNING_SALT = "inner"
