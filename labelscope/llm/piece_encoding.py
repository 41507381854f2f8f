"""Exact encoding of texts into sentence pieces, and back: longest matches, checked pair by pair."""

from __future__ import annotations

import functools
import os
import re
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.tables import read_table

SPACE = "▁"
UNKNOWN = " ⁇ "
# Texts are cut before every run of spaces: no piece reaches from a word over the space that follows it.
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Words and pairs of pieces that a Python worker remembers, and the longest word it does.
REMEMBERED = 1 << 19
REMEMBERED_CHARS = 64


class Remembered(dict):
    """Results of ``find(key)``; forgets all when it holds ``REMEMBERED`` of them."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        result = self.find(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = result
        return result


class PieceVocabulary:
    """The pieces of a model file that merges by score, falls back to bytes and leaves texts as they are."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.piece_size())
        names = [model.id_to_piece(i) for i in every]
        self.control = np.array([model.is_control(i) for i in every])
        self.end_id = model.eos_id()
        self.byte_ids = [i for i in every if model.is_byte(i)]
        self.ids = {names[i]: i for i in every if not (self.control[i] or model.is_byte(i) or model.is_unknown(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        if model.normalize("Å  ﬁ ") != f"{SPACE}Å{SPACE}{SPACE}ﬁ{SPACE}" or len(self.byte_ids) != 256:
            raise ValueError(f"{path}: needs a model with byte fallback that does not change texts")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{path}: has pieces of more than one word")

        surface = [piece.replace(SPACE, " ").encode() for piece in names]
        for i in every:
            if self.control[i]:
                surface[i] = b""
            elif model.is_unknown(i):
                surface[i] = UNKNOWN.encode()
        for byte, i in enumerate(self.byte_ids):
            surface[i] = bytes([byte])
        # The second half serves a text's first piece, which gives up the space that encoding put before the text.
        first = [s[1:] if names[i].startswith(SPACE) else s for i, s in enumerate(surface)]
        self.surface = pa.array(surface + first, pa.large_binary())

        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            self.matcher.add_word(piece, (len(piece) - 1, piece))
        self.matcher.make_automaton()
        self.shorter = Remembered(self._shorter)
        self.follows = Remembered(self._follows)
        self.word_ids = Remembered(self._word_ids)

    def merged(self, text: str) -> list[str]:
        """Merge neighbours that form a piece, the best score first and the leftmost of equals, until none do."""
        parts, score = list(text), lambda a, b: self.scores.get(a + b, -np.inf)
        scores = list(map(score, parts, parts[1:]))
        while scores and (best := max(scores)) > -np.inf:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1], parts[at])
            if at < len(scores):
                scores[at] = score(parts[at], parts[at + 1])
        return parts

    def _follows(self, pair: tuple[str, str]) -> bool:
        """Whether merging leaves the border between two pieces, and each of them whole."""
        return self.merged(pair[0] + pair[1]) == [piece for piece in pair if piece]

    def _shorter(self, piece: str) -> str | None:
        """The next shorter piece or single character that ``piece`` begins with."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids), None)

    def pieces(self, word: str) -> list[str]:
        """The pieces that merging the whole word gives, found from left to right.

        A row of pieces is that result exactly if every two neighbours in it follow each other.  So the longest match
        is tried first, then shorter ones.  Where none fits, the place cannot be a border, which a bit records, and
        the piece before it is shortened.
        """
        longest = list(word)
        for end, (reach, piece) in self.matcher.iter(word):
            longest[end - reach] = piece
        follows, shorter, length = self.follows, self.shorter, len(word)
        failed = bytearray(length // 8 + 1)
        found = [""]
        at, piece = 0, longest[0]
        while True:
            while piece:
                if follows[found[-1], piece]:
                    end = at + len(piece)
                    if not failed[end >> 3] >> (end & 7) & 1:
                        break
                piece = shorter[piece]
            if piece:
                found.append(piece)
                if end == length:
                    return found[1:]
                at = end
                piece = longest[at]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
                piece = shorter[piece]

    def _word_ids(self, word: str) -> tuple[int, ...]:
        pieces = self.pieces(word)
        try:
            return tuple(map(self.ids.__getitem__, pieces))
        except KeyError:  # A character without a piece becomes its bytes.
            known = (self.ids.get(piece) for piece in pieces)
            return tuple(chain.from_iterable(
                (i,) if i is not None else map(self.byte_ids.__getitem__, piece.encode()) for i, piece in zip(known, pieces)
            ))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, with the end id."""
        words = WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        return np.fromiter(chain(chain.from_iterable(map(self.word_ids.__getitem__, words)), (self.end_id,)), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids.  Bytes that are no UTF-8 become U+FFFD."""
        starts = ids.offsets.to_numpy().astype(np.int64)
        flat = ids.values.to_numpy()[starts[0]:starts[-1]].astype(np.int64)
        starts -= starts[0]
        shown = np.append(np.flatnonzero(~self.control[flat]), len(flat))
        first = shown[np.searchsorted(shown, starts[:-1])]
        flat[first[first < starts[1:]]] += len(self.control)
        pieces = pa.LargeListArray.from_arrays(pa.array(starts), self.surface.take(pa.array(flat)))
        texts = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.as_py().decode(errors="replace") for text in texts], pa.string())


@functools.cache
def vocabulary(path: str) -> PieceVocabulary:
    """One vocabulary per Python worker, with the words it has seen."""
    return PieceVocabulary(path)


def encode_batch(texts: pa.Array, pieces: PieceVocabulary) -> pa.ListArray:
    ids = [pieces.encode(text.as_py() or "") for text in texts]
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """All rows and columns of ``docs`` with ``piece_ids``, the ids of the whole ``text`` and the end id, and
    ``decoded_text``, what these ids say.

    The model file must exist on every executor.  Columns of these names are replaced.  A null or empty text has the
    end id only, and decodes to the empty text.  Repeated rows are encoded again.
    """

    # One function for both: Spark would encode once more for a second one that takes the ids.
    @F.arrow_udf("piece_ids array<int>, decoded_text string")
    def there_and_back(texts: pa.Array) -> pa.Array:
        pieces = vocabulary(model_path)
        ids = encode_batch(texts, pieces)
        return pa.StructArray.from_arrays([ids, pieces.decode(ids)], ["piece_ids", "decoded_text"])

    both = there_and_back("text")
    return docs.withColumns({"piece_ids": both["piece_ids"], "decoded_text": both["decoded_text"]})


def decode_ids(ids: Column, model_path: str) -> Column:
    """The texts of lists of piece ids; null for null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        texts = vocabulary(model_path).decode(pc.fill_null(ids, []) if ids.null_count else ids)
        return pc.if_else(ids.is_valid(), texts, None) if ids.null_count else texts

    return decode(ids)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the piece ids of every document, and a digest of the text they decode to.

    The model lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return both.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
