"""Documents packed into fixed-length token sequences with little padding."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverclimate.llm.tables import stored, uniform, with_position
from riverclimate.llm.words import WordTable, cut_packed

#: Remainders up to this share of a sequence are packed as they are; longer ones are cut.
WHOLE_SHARE = 16
#: Words encoded in one call, and texts whose words are looked up together.
JOINED, TEXTS = 100, 500
#: Letters with marks behind them, which the tokenizer takes for two words.
_MARKED = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]+)")


def _letters(word: str) -> bool:
    """Whether a word is letters alone, in lower case too: one capital letter turns into a letter and a mark."""
    return word.isalpha() and word.lower().isalpha()


class WordEncoder:
    """Encodes texts word by word, for tokenizers that drop white space and merge inside words."""

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        size = self.tokenizer.get_vocab_size()
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if not self.closes.any() or not self.special or self.tokenizer.encode("a \n b", add_special_tokens=False).ids \
                != [i for w in "ab" for i in self.tokenizer.encode(w, add_special_tokens=False).ids]:
            raise ValueError("this tokenizer does not encode the words of a text apart")
        self.table = WordTable(self.segment)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _encoded(self, words: list[str], between: str, before: str = "") -> Iterator[tuple[list[str], np.ndarray]]:
        """Words by the hundred, and the ids of each hundred joined."""
        parts = [words[i:i + JOINED] for i in range(0, len(words), JOINED)]
        coded = self.tokenizer.encode_batch_fast([before + between.join(part) for part in parts], add_special_tokens=False)
        for part, ids in zip(parts, coded, strict=True):
            yield part, np.array(ids.ids, "<u4")

    def segment(self, words: list[str]) -> list[bytes]:
        """Ids of words without white space; letters alone make one word end, others are set apart by a special id."""
        found, mark = {"": b""}, self.special[0]
        stop = self.tokenizer.token_to_id(mark)
        # Marks behind a word are a word of their own, so "word," needs no ids but those of its parts.
        parted = {w: m.groups() for w in words if (m := _MARKED.fullmatch(w)) and _letters(m[1])}
        letters = list({*(stem for stem, _ in parted.values()), *filter(_letters, words)})
        mixed = list({*(marks for _, marks in parted.values()), *(w for w in words if w and w not in parted and not _letters(w))})
        for part, ids in self._encoded(letters, " "):
            starts = [0, *(np.flatnonzero(self.closes[ids]) + 1).tolist()][:-1]
            if len(starts) == len(part):
                found.update(zip(part, cut_packed(ids.tobytes(), starts), strict=True))
            else:  # a letter this tokenizer takes for something else
                mixed += part
        for part, ids in self._encoded(mixed, mark, mark):
            cut = cut_packed(ids.tobytes(), np.flatnonzero(ids == stop).tolist())
            found.update(zip(part, (c[4:] for c in cut), strict=True))
        return [found[parted[w][0]] + found[parted[w][1]] if w in parted else found[w] for w in words]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; NULL and empty texts have none."""
        lower = [t.lower() if t.isascii() else t for t in (t or "" for t in texts)]
        own = {i for i, t in enumerate(lower) if any(s in t for s in self.special)}
        joined: list[bytes] = []
        for i in range(0, len(lower), TEXTS):
            joined += self.table.join([[] if i + j in own else t.replace("\n", " ").split(" ")
                                       for j, t in enumerate(lower[i:i + TEXTS])])
        return [self._ids(texts[i]).tobytes() if i in own else ids for i, ids in enumerate(joined)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str) -> WordEncoder:
    return WordEncoder(tokenizer_path)


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document, so that equal numbers of them fill a sequence.

    Whole sequences come off first. A longer remainder gives its largest piece
    of length ``capacity // k``, of which ``k`` fill a sequence almost wholly;
    what is left, a sixteenth of a sequence at most, stays whole.
    """
    lengths = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left > capacity // WHOLE_SHARE:
        head = capacity // -(-capacity // left)
        lengths.append(head)
        left -= head
    return lengths + [left] * (left > 0)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of every document: ``doc_id, start, length, doc_tokens, ids``; each id lies in one piece."""
    end = np.uint32(end_id).tobytes()

    @F.pandas_udf("ids binary, lengths array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [x + end for x in _encoder(tokenizer_path).encode(batch.tolist())]
            yield pd.DataFrame({"ids": ids, "lengths": [cut_lengths(len(x) // 4, capacity) for x in ids]}, dtype=object)

    encoded = docs.select(F.col(id_column).alias("doc_id"), encode(F.col(text_column)).alias("coded"))
    sized = encoded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("doc_tokens"), F.col("coded.ids").alias("all_ids"), "coded.lengths")
    cuts = F.transform("lengths", lambda n, i: F.struct(
        F.aggregate(F.slice("lengths", F.lit(1), i), F.lit(0), lambda a, b: a + b).alias("start"), n.alias("length")))
    return (sized.select("doc_id", "doc_tokens", "all_ids", F.explode(cuts).alias("cut"))
            .select("doc_id", F.col("cut.start").cast("long").alias("start"), F.col("cut.length").cast("long").alias("length"),
                    "doc_tokens", F.substring("all_ids", F.col("cut.start") * 4 + 1, F.col("cut.length") * 4).alias("ids")))


def _first_fit(capacity: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        free: list[int] = []
        places = []
        for n in rows["length"]:
            at = next((i for i, room in enumerate(free) if room >= n), len(free))
            if at == len(free):
                free.append(capacity)
            places.append((at, capacity - free[at]))
            free[at] -= n
        # Negative numbers keep these apart from the sequences that one class fills.
        return rows.assign(sequence_id=[-1 - a for a, _ in places], offset=[b for _, b in places]).drop(columns="class")

    return pack


def harmonic_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place pieces (``doc_id, start, length`` and more) by harmonic packing.

    A piece of length n belongs to the class of the k = ``capacity // n`` that
    fit a sequence. Each class fills its sequences with k pieces each, by the
    pieces' positions, so workers need to know nothing of each other. What the
    classes have left over, fewer than k pieces each whatever the size of the
    input, is packed together by first fit.

    Adds ``sequence_id`` and ``offset``, gapless from 0 in each sequence.
    An empty table gives an empty result.
    """
    key = [F.col("doc_id"), F.col("start")]
    classed = pieces.withColumn("class", F.expr(f"{capacity} div length"))
    placed = with_position(classed, "place", "class_rows", uniform(*key), key, F.col("class").cast("string"))
    number = F.expr("place div class")
    full = placed.withColumn("number", number).where(F.col("number") < F.expr("class_rows div class"))
    before = Window.partitionBy("class", "number").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    filled = full.select(*pieces.columns, (F.col("number") * (capacity + 1) + F.col("class")).alias("sequence_id"),
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    rest = placed.where(number >= F.expr("class_rows div class")).select(*pieces.columns, "class")
    schema = ", ".join([*(f"`{c}` {t}" for c, t in pieces.dtypes), "sequence_id bigint", "offset bigint"])
    return filled.unionByName(rest.groupBy().applyInPandas(_first_fit(capacity), schema))


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenise all documents, cut them and pack the pieces into sequences of ``capacity`` ids.

    One row per piece: its document, place there and in its sequence, and a
    checksum of its ids. NULL and empty texts hold the end id alone; repeated
    rows are packed as often as they occur.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return harmonic_sequences(stored(pieces), capacity)
