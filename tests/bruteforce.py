"""Plain pandas / Python versions of the corpus and evaluation rules, used as test oracles."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import regex

LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]
NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
      "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
WS = regex.compile(r"[\t-\r\x1c-\x1f\x85\p{Z}]+")
TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")


def clean(text: str) -> str:
    return WS.sub(" ", text).strip(" ")


def ingest(raw: pd.DataFrame) -> pd.DataFrame:
    df = raw.copy()
    for c in ["comment_id", "comment_text", *LABELS]:
        df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, str) and v in NA) else v)
    df = df.dropna(subset=["comment_id", "comment_text", *LABELS])
    out = pd.DataFrame({
        "comment_id": df["comment_id"],
        "comment_text_original": df["comment_text"],
        "comment_text_clean": df["comment_text"].map(clean),
    })
    for lab in LABELS:
        out[lab] = df[lab].map(lambda v: int(float(v)))
    out["posted_at"] = df["posted_at"]
    return out.reset_index(drop=True)


def unit_hash(s: str) -> float:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16) / 2 ** 32


def is_validation(cid: str) -> bool:
    return unit_hash(f"42:{cid}") < 0.2


def terms(text: str) -> list[str]:
    toks = TOKEN.findall(text.lower())
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def sigmoid(z: float) -> float:
    return 1.0 / (1.0 + math.exp(-z))


def output_probs(outputs: pd.DataFrame) -> pd.DataFrame:
    o = outputs.copy()
    o["_key"] = o.apply(lambda r: (r["model"], r["split"], r["comment_id"],
                                   None if r["probs"] is None else tuple(r["probs"]),
                                   None if r["logits"] is None else tuple(float(x) for x in r["logits"]),
                                   r["scored_at"]), axis=1)
    o = o.drop_duplicates("_key")
    o["prob"] = o.apply(lambda r: list(r["probs"]) if r["probs"] is not None
                        else [sigmoid(float(z)) for z in r["logits"]], axis=1)
    return o


def truth(ing: pd.DataFrame) -> pd.DataFrame:
    t = ing.drop_duplicates()
    t = t.assign(y=t[LABELS].values.tolist())
    return t[["comment_id", "comment_text_clean", "comment_text_original", "y"]]


def auc(y: np.ndarray, p: np.ndarray):
    pos, neg = p[y == 1], p[y != 1]
    if len(pos) == 0 or len(neg) == 0:
        return None
    gt = (pos[:, None] > neg[None, :]).sum()
    eq = (pos[:, None] == neg[None, :]).sum()
    return (gt + 0.5 * eq) / (len(pos) * len(neg))


def best_threshold(y: np.ndarray, p: np.ndarray):
    from fractions import Fraction
    P = int((y == 1).sum())
    best = None
    for t in sorted(set(p.tolist())):
        pred = p >= t
        tp = int(((y == 1) & pred).sum())
        fp = int(((y != 1) & pred).sum())
        fn = P - tp
        f1 = Fraction(2 * tp, 2 * tp + fp + fn) if (2 * tp + fp + fn) else Fraction(0)
        if best is None or f1 > best[1]:
            best = (t, f1)
    return best
