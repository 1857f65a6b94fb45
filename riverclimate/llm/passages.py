"""Passages that repeat across documents, found with suffix arrays and removed from all but the first.

A byte goes if a string of ``width`` bytes that covers it also starts in a
document with a smaller id. Such strings are first dealt out by an anchor: of
the short grams inside a string the one with the least hash, which depends on
the string's content alone, so equal strings meet wherever they stand.
Neighbouring strings mostly share their anchor and travel as one snippet.
Snippets that are equal as a whole are settled by their hashes. Those that
agree in part, at the ends of repeated passages, are sorted by a suffix array.
An anchor with too many different snippets for one task has its strings
grouped by Spark instead.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, MutableSequence
from functools import partial
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverclimate.llm.tables import free_name, stored

GRAM = 16
#: Texts are hashed in parts of so many strings; the low bits of an anchor's key hold its position there.
PART, POSITION_BITS = 1 << 20, 24
#: A snippet's place packs a tag of the text, the start there, the anchor's distance from it and the number of strings.
TAG_BITS, RUN_BITS = 24, 6
PLACE = "doc_id bigint, place bigint"
#: Snippets of one anchor that a suffix array takes; those of larger groups get this in place of their anchor, which is never negative.
GROUP, SPLIT = 20_000, -1


def _numbers(size: int) -> Callable[[Iterable[int]], MutableSequence[int]]:
    """What holds so many numbers: a list, or packed integers where a list would take eight times the memory."""
    return list if size < 50_000 else partial(array, "i")


def suffix_array(text: list[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in order, by linear grouping.

    Suffixes are grouped by their first symbol. Groups are then taken from the
    largest down. For each suffix of the group, the previous one that lies in
    a smaller group is extended by the group's prefix: those extended most
    often move to the top of their own group as new groups. In the end a group
    holds the suffixes with one Lyndon prefix, and the order inside groups
    follows from the suffixes behind these prefixes, smallest first, without
    renaming anything or starting over on a shorter text.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    numbers = _numbers(n)
    at, group, end = (numbers([0]) * (n + 1) for _ in range(3))
    first = 0
    for k, i in enumerate(order):
        if text[i] != text[order[first]]:
            first = k
        at[i], group[i], end[first] = k, first, k + 1
    previous = numbers([-1]) * n
    top = n
    while top:
        low = group[order[top - 1]]
        extended: dict[int, int] = {}
        for i in sorted(order[low:top]) if top - low > 1 else (order[low],):
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                extended[j] = extended[j] + 1 if j in extended else 1
        top = low
        if not extended:
            continue
        by_count = sorted(extended, key=extended.__getitem__, reverse=True) if len(extended) > 1 else list(extended)
        for _, same in groupby(by_count, key=extended.__getitem__):
            moved: dict[int, int] = {}
            for i in same:
                g = group[i]
                last = end[g] = end[g] - 1
                other, k = order[last], at[i]
                order[k], at[other], order[last], at[i] = other, k, i, last
                moved[g] = moved.get(g, 0) + 1
            for g, size in moved.items():
                new = end[g]
                if new == g:  # the whole group moves, and stays what it is
                    end[g] = g + size
                    continue
                end[new] = new + size
                for i in order[new:new + size]:
                    group[i] = new
    result, free, placed = numbers([0]) * n, numbers(range(n)), bytearray(n)
    k, behind = -1, n
    while True:
        i = behind - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            result[free[g]] = i
            free[g] += 1
            placed[i] = 1
            i = previous[i]
        k += 1
        if k == n:
            return list(result)
        behind = result[k]


def shared_lengths(strings: list[bytes]) -> list[int]:
    """Length of the longest prefix that each string has in common with any of the others."""
    # In order, the string that has most in common with another stands next to it.
    order = sorted(range(len(strings)), key=strings.__getitem__)
    numbers = [int.from_bytes(strings[i], "little") for i in order]
    shared = [0] * len(strings)
    for k in range(1, len(order)):
        i, j = order[k - 1], order[k]
        length = min(len(strings[i]), len(strings[j]))
        if differ := numbers[k - 1] ^ numbers[k]:
            length = min(length, (differ & -differ).bit_length() - 1 >> 3)
        shared[i], shared[j] = max(shared[i], length), length
    return shared


def repeated_starts(snippets: list[tuple[int, bytes, bytes]], width: int) -> list[list[int]]:
    """Per snippet the starts of its strings that another with a smaller id has.

    A snippet is its document's id, the bytes before the anchor and those
    behind it. No common string reaches beyond what a snippet shares with
    any other on either side, so only that much of it is sorted, and nothing of one that
    shares less than a string.
    """
    found: list[list[int]] = [[] for _ in snippets]
    before = shared_lengths([before[::-1] for _, before, _ in snippets])
    behind = shared_lengths([behind for _, _, behind in snippets])
    kept = [k for k in range(len(snippets)) if before[k] + GRAM + behind[k] >= width]
    if len({snippets[k][0] for k in kept}) < 2:
        return found
    cut = [(snippets[k][0], snippets[k][1][len(snippets[k][1]) - before[k]:], snippets[k][2][:behind[k]]) for k in kept]
    for k, starts in zip(kept, _sorted_starts(cut, width), strict=True):
        gone = len(snippets[k][1]) - before[k]
        found[k] = [gone + i for i in starts]
    return found


def _sorted_starts(snippets: list[tuple[int, bytes, bytes]], width: int) -> list[list[int]]:
    """The same by a suffix array of all snippets. The anchor is one symbol, with whatever all have behind it."""
    found: list[list[int]] = [[] for _ in snippets]
    common = len(commonprefix([behind for _, _, behind in snippets]))
    text: list[int] = []
    numbers = _numbers(len(snippets) * width)
    owners, starts = numbers([]), numbers([])
    for k, (_, before, behind) in enumerate(snippets):
        text += [b + 2 for b in before] + [1] + [b + 2 for b in behind[common:]] + [0]
        # Starts of whole strings; those behind the anchor, and those with too little behind them, count for none.
        usable = max(0, min(len(before), len(before) + GRAM + len(behind) - width) + 1)
        owners.extend([k] * usable + [-1] * (len(before) + len(behind) - common + 2 - usable))
        starts.extend(range(len(before) + len(behind) - common + 2))
    sizes = [len(before) for _, before, _ in snippets]
    least = width - GRAM - common
    last, run = None, []

    def close() -> None:
        first = min(snippets[owners[p]][0] for p in run)
        for p in run:
            if snippets[owners[p]][0] > first:
                found[owners[p]].append(starts[p])

    for p in suffix_array(text):
        k = owners[p]
        if k < 0:
            continue
        content = text[p:p + max(sizes[k] - starts[p], least) + 1]
        if content == last:
            run.append(p)
            continue
        if len(run) > 1:
            close()
        last, run = content, [p]
    if len(run) > 1:
        close()
    return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def _grams(words: np.ndarray, length: int, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes at each start, from the 8 bytes at each position."""
    n = length - size + 1
    h = _mixed(words[:n])
    for at in [*range(8, size - 7, 8), *([size - 8] if size % 8 else [])]:
        h = _mixed(h ^ words[at:at + n])
    return h


def snippets(raw: bytes, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, content hash, hashes of both sides, start, anchor's distance and number of strings of each snippet.

    The anchor is the leftmost of the least grams. A common string reaches at
    least ``side`` bytes beyond the anchor to the left or to the right, so two
    snippets with one anchor and different sides have no string in common.
    """
    window, side = width - GRAM + 1, (width - GRAM + 1) // 2
    for offset in range(0, len(raw) - width + 1, PART):
        part = raw[offset:offset + PART + width - 1]
        n = len(part) - width + 1
        words = np.ndarray((len(part),), np.uint64, part + bytes(8), strides=(1,)).copy()
        grams = _grams(words, len(part), GRAM) >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)
        least, step = grams | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * step <= window:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        least = np.minimum(least[:n], least[window - step:window - step + n])
        start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        run = np.diff(np.append(start, n))
        anchor = least[start]
        at = (anchor & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
        whole = _grams(words, len(part), width)
        content = _mixed(whole[start] ^ _mixed(whole[start + run - 1] + run.astype(np.uint64)))
        near = _grams(words, len(part), side)
        left = np.where(at >= side, near[np.maximum(at - side, 0)] >> np.uint64(33) | np.uint64(1), 0)
        right = np.where(at + GRAM < len(near), near[np.minimum(at + GRAM, len(near) - 1)] >> np.uint64(33) | np.uint64(1), 0)
        yield ((anchor >> np.uint64(POSITION_BITS)).astype(np.int64), content.view(np.int64),
               (left << np.uint64(31) | right).astype(np.int64), start + offset, at - start, run)


def _places(docs: DataFrame, width: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, tag, raw in batch.itertuples(index=False):
                for anchor, content, sides, start, at, run in snippets(raw, width):
                    place = tag << 63 - TAG_BITS | start << 2 * RUN_BITS | at << RUN_BITS | run
                    parts.append((anchor, content, sides, np.full(len(start), doc), place))
                if sum(len(p[0]) for p in parts) > 1 << 17:
                    yield frame(parts)
                    parts = []
            if parts:
                yield frame(parts)

    def frame(parts: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("anchor", "content", "sides", "doc_id", "place"), map(np.concatenate, zip(*parts, strict=True)), strict=True)))

    return docs.where(F.octet_length("raw") >= width).select("doc_id", "tag", "raw").mapInPandas(cut, f"anchor bigint, content bigint, sides bigint, {PLACE}")


def _settled(places: DataFrame) -> DataFrame:
    """Snippets that a smaller id has as a whole (``anchor`` NULL), and those that may agree with others in part."""
    def frame(rows: pd.DataFrame, anchor: np.ndarray | None) -> pd.DataFrame:
        anchors = pd.array([None] * len(rows) if anchor is None else anchor, "Int64")
        return pd.DataFrame({"anchor": anchors, "doc_id": rows["doc_id"].to_numpy(), "place": rows["place"].to_numpy()})

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        """Of all snippets of some anchors, those that share a side with a different one."""
        anchor, content, sides = (rows[c].to_numpy() for c in ("anchor", "content", "sides"))
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]))
        partly = np.zeros(len(rows), bool)
        for side in (sides >> 31, sides & (1 << 31) - 1):
            key = _mixed(_mixed(anchor.view(np.uint64)) ^ side.view(np.uint64))
            values, count = np.unique(key[new], return_counts=True)
            partly |= (side != 0) & np.isin(key, values[count > 1])
        _, group, count = np.unique(anchor[partly], return_inverse=True, return_counts=True)
        return frame(rows[partly], np.where(count[group] > GROUP, SPLIT, anchor[partly]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Holds the snippets of an anchor until the next begins, without repeated ones and only up to ``GROUP`` and a batch."""
        last, split, held = None, None, []
        for batch in batches:
            if batch.empty:
                continue
            anchor, content, doc = (batch[c].to_numpy() for c in ("anchor", "content", "doc_id"))
            new = np.append((anchor[0], content[0]) != (last and last[:2]), (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]))
            first = np.maximum.accumulate(np.where(new, np.arange(len(batch)), -1))
            least = np.where(first < 0, last[2] if last else 0, doc[first])
            last = anchor[-1], content[-1], least[-1]
            out = [frame(batch[doc > least], None)]
            large = anchor == split if split is not None else np.zeros(len(batch), bool)
            if large.any():
                out.append(frame(batch[(doc == least) & large], np.full(((doc == least) & large).sum(), SPLIT)))
            rows = batch[(doc == least) & ~large]
            if rows.empty:
                yield pd.concat(out)
                continue
            current = rows["anchor"].iloc[-1]
            ends = rows["anchor"] != current
            if held and held[0]["anchor"].iloc[0] != current or ends.any():
                out.append(settle(pd.concat([*held, rows[ends]], ignore_index=True)))
                held = []
            held.append(rows[~ends])
            if sum(map(len, held)) > GROUP:
                out.append(frame(pd.concat(held), np.full(sum(map(len, held)), SPLIT)))
                split, held = current, []
            yield pd.concat(out)
        if held:
            yield settle(pd.concat(held, ignore_index=True))

    return (places.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id")
            .mapInPandas(run, f"anchor bigint, {PLACE}"))


def _repeated_strings(edges: DataFrame, width: int) -> DataFrame:
    """The same as :func:`_partly_repeated` for snippets of any number and anchors, each string compared as it is."""
    mask = F.lit((1 << RUN_BITS) - 1)
    strings = (edges.select("doc_id", "place", "snippet", F.explode(F.sequence(F.lit(0), F.col("place").bitwiseAND(mask).cast("int") - 1)).alias("i"))
               .select("doc_id", F.shiftleft(F.shiftright("place", 2 * RUN_BITS) + F.col("i"), 2 * RUN_BITS).bitwiseOR(F.lit(1)).alias("place"),
                       F.substring("snippet", F.col("i") + 1, F.lit(width)).alias("string")))
    least = strings.groupBy("string").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    return strings.join(least, "string").where("doc_id > least").select("doc_id", "place")


def _partly_repeated(edges: DataFrame, width: int) -> DataFrame:
    """Places of strings in snippets of one anchor, ``anchor, doc_id, place, snippet``, that a smaller id has too."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for batch in batches for r in batch.itertuples(index=False))
        out: list[tuple[int, int]] = []
        for _, group in groupby(rows, key=lambda r: r.anchor):
            group = list(group)
            distances = [r.place >> RUN_BITS & (1 << RUN_BITS) - 1 for r in group]
            cut = [(r.doc_id, r.snippet[:at], r.snippet[at + GRAM:]) for r, at in zip(group, distances, strict=True)]
            for r, starts in zip(group, repeated_starts(cut, width), strict=True):
                out += [(r.doc_id, (r.place >> 2 * RUN_BITS) + i << 2 * RUN_BITS | 1) for i in starts]
                if len(out) > 50_000:
                    yield pd.DataFrame(out, columns=["doc_id", "place"])
                    out = []
        yield pd.DataFrame(out, columns=["doc_id", "place"]).astype("int64")

    return edges.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, PLACE)


def without_spans(raw: bytes, places: np.ndarray, width: int, whole_characters: bool = False) -> tuple[bytes, int, int]:
    """What is left of a text without the strings at ``places``, the bytes removed and the runs they form.

    With ``whole_characters``, a character that would lose some of its bytes goes as well.
    """
    start = places >> 2 * RUN_BITS & (1 << 63 - TAG_BITS - 2 * RUN_BITS) - 1
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + (places & (1 << RUN_BITS) - 1) + width - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    if whole_characters:
        character = np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)
        gone = np.bincount(character, gone)[character] > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def without_repeats(docs: DataFrame, width: int = 50, id_column: str = "doc_id", text_column: str = "text",
                    whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept``, its text's UTF-8 bytes without repeated passages, ``n_removed`` and ``n_spans``.

    Texts are compared as they are given, not as removals leave them. NULL
    text counts as empty; one of 128 MiB or more is an error. Texts shorter than ``width`` bytes lose nothing. With
    ``whole_characters``, ``kept`` is valid text again. Rows
    that share an id take nothing from each other, and rows without an id are
    neither compared nor changed. Columns named like the new ones are replaced.
    """
    if not GRAM < width <= GRAM + (1 << RUN_BITS) - 2:
        raise ValueError(f"passages of {width} bytes do not fit the packed places")
    docs = docs.drop("kept", "n_removed", "n_spans")
    names = {c: free_name(docs, c) for c in ("span_id", "span_tag", "span_places", "span_result")}
    raw = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    raw = F.when(F.octet_length(raw) < 1 << 63 - TAG_BITS - 2 * RUN_BITS, raw).otherwise(F.raise_error(F.lit("text too long")).cast("binary"))
    tag = F.pmod(F.xxhash64(raw), F.lit(1 << TAG_BITS))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), tag.alias("tag"), raw.alias("raw")).where("doc_id is not null")
    settled = stored(_settled(_places(texts, width)))
    tag_of = F.shiftright("place", 63 - TAG_BITS)
    edges = (settled.where("anchor is not null").withColumn("tag", tag_of).groupBy("doc_id", "tag")
             .agg(F.collect_set(F.struct("anchor", "place")).alias("edges")))
    start = F.shiftright("place", 2 * RUN_BITS).bitwiseAND(F.lit((1 << 63 - TAG_BITS - 2 * RUN_BITS) - 1)).cast("int")
    length = F.col("place").bitwiseAND(F.lit((1 << RUN_BITS) - 1)).cast("int") + width - 1
    edges = (texts.join(edges, ["doc_id", "tag"]).select("doc_id", "raw", F.explode("edges").alias("e")).select("doc_id", "raw", "e.*")
             .select("anchor", "doc_id", "place", F.substring("raw", start + 1, length).alias("snippet")).distinct())
    partly = stored(_partly_repeated(edges.where(F.col("anchor") != SPLIT), width))
    if not settled.where(F.col("anchor") == SPLIT).isEmpty():
        partly = partly.unionByName(_repeated_strings(stored(edges.where(F.col("anchor") == SPLIT)), width))
    spans = (settled.where("anchor is null").select("doc_id", "place").unionByName(partly)
             .groupBy(F.col("doc_id").alias(names["span_id"]), tag_of.alias(names["span_tag"])).agg(F.collect_list("place").alias(names["span_places"])))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(raws: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = [(r, 0, 0) if p is None else without_spans(r, np.asarray(p, np.int64), width, whole_characters) for r, p in zip(raws, places, strict=True)]
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    here = (F.col(id_column).cast("long") == F.col(names["span_id"])) & (tag == F.col(names["span_tag"]))
    return (docs.join(spans, here, "left").withColumn(names["span_result"], cut(raw, F.col(names["span_places"])))
            .select(*[docs[c] for c in docs.columns], f"{names['span_result']}.*"))
