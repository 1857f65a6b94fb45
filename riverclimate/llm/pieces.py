"""Whole documents to sentencepiece ids and back."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from riverclimate.llm.words import WordTable, cut_packed

MARK = "▁"
_CHUNKS = re.compile(f"({MARK}+)([^{MARK}]*)")
#: Words encoded in one call, and texts whose words are looked up together.
JOINED, TEXTS = 100, 500


class PieceEncoder:
    """Encodes texts word by word from a table of distinct marked words.

    Valid where no piece holds a marker after another character and the model
    does not normalise text: then no merge reaches from one word into the
    next, and the ids of a text are those of its words in order. Both are
    checked when the model is loaded.
    """

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        plain = "ﬁ  　x"
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces) or self.model.decode(self.model.encode(plain)) != plain:
            raise ValueError("this model joins or normalises text across words; its words cannot be encoded apart")
        self.opens = np.array([p.startswith(MARK) for p in pieces])
        self.lone = np.uint32(self.model.piece_to_id(MARK)).tobytes()
        self.begin, self.end = (np.uint32(x).tobytes() for x in (self.model.bos_id(), self.model.eos_id()))
        self.table = WordTable(self.segment)

    def segment(self, words: list[str]) -> list[bytes]:
        """Ids of words, each with one marker in front; further markers lead the word as spaces."""
        plain = [w for w in words if w[0] not in (" ", MARK)]
        found = {MARK: self.lone}
        for i in range(0, len(plain), JOINED):
            part = plain[i:i + JOINED]
            ids = np.array(self.model.encode(" ".join(part)), "<u4")
            found.update(zip(part, cut_packed(ids.tobytes(), np.flatnonzero(self.opens[ids]).tolist()), strict=True))
        return [found[w] if w in found else np.array(self.model.encode(w), "<u4").tobytes() for w in words]

    @staticmethod
    def words(text: str | None) -> list[str]:
        if not text:
            return []
        marked = text.replace(" ", MARK)
        if MARK + MARK in marked or marked[0] == MARK or marked[-1] == MARK:
            return [" " * (len(marks) - 1) + word or MARK for marks, word in _CHUNKS.findall(MARK + marked)]
        return marked.split(MARK)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids with begin and end ids, as little-endian unsigned 32-bit integers."""
        joined = []
        for i in range(0, len(texts), TEXTS):
            joined += self.table.join([self.words(t) for t in texts[i:i + TEXTS]])
        return [self.begin + ids + self.end for ids in joined]


@lru_cache(maxsize=1)
def _encoder(model_path: str) -> PieceEncoder:
    return PieceEncoder(model_path)


def piece_ids(text: Column, model_path: str) -> Column:
    """Ids of the whole text with begin and end ids, as little-endian unsigned 32-bit integers.

    Equal to the library's own ids without sampling. NULL and empty text give
    the begin and end ids alone.
    """
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(_encoder(model_path).encode(batch.tolist()), dtype=object)

    return encode(text)


def pieces_and_text(text: Column, model_path: str) -> Column:
    """``ids`` as by :func:`piece_ids` and ``text``, decoded from them again, by one worker with one model."""
    @F.pandas_udf("ids binary, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model_path)
        for batch in batches:
            ids = encoder.encode(batch.tolist())
            yield pd.DataFrame({"ids": ids, "text": [encoder.model.decode(np.frombuffer(b, "<u4").tolist()) for b in ids]}, dtype=object)

    return both(text)


def pieces_text(ids: Column, model_path: str) -> Column:
    """The text that the library decodes from ids stored by ``piece_ids``; NULL ids give NULL."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _encoder(model_path).model
        for batch in batches:
            yield pd.Series([None if b is None else model.decode(np.frombuffer(b, "<u4").tolist()) for b in batch],
                            dtype=object)

    return decode(ids)
