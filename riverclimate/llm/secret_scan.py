"""Secrets in texts: announced ones, known key formats, and random strings that a tokenizer finds hard to shorten.

A byte-pair vocabulary spends few tokens on words and identifiers of any
common language, but nearly one for every character or two of a random string.
So few characters to a token give away keys whose format nobody listed.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6
#: Random strings have this many characters at least, and at most so many to a token. Nearly all words have more.
LEAST_RANDOM, MOST_PER_TOKEN = 20, 1.8
_RUN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LEAST_RANDOM},}}")
_PART = re.compile(rf"[A-Za-z0-9]{{{LEAST_RANDOM},}}")
#: Digests: hexadecimal of the length of an MD5 or SHA sum, or a sum in base64 behind its name.
_DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})|sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*")
#: Identifiers: UUIDs, and words and numbers alone or joined by marks.
_IDENTIFIER = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|\d+)(?:[+/_=-]+|$))*")
#: Every span lies in a text with a match of this.
HINT = rf"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]|[A-Z0-9+/_=-]{{{LEAST_RANDOM}}}"""
#: How the vocabulary's tokenizer splits text, and characters encoded in one call.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CHUNK = 1000


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def characters_per_token(text: str, vocabulary: str) -> float:
    encode = _tokenizer(vocabulary).encode_ordinary
    return len(text) / sum(len(encode(text[i:i + _CHUNK])) for i in range(0, len(text), _CHUNK))


def random_parts(text: str, vocabulary: str) -> list[tuple[int, int]]:
    """Where a string is random: as a whole, or in parts if it is a path or a longer name. Digests and identifiers are not."""
    if _DIGEST.fullmatch(text) or _IDENTIFIER.fullmatch(text):
        return []
    if characters_per_token(text, vocabulary) <= MOST_PER_TOKEN:
        return [(0, len(text))]
    return [(p.start() + a, p.start() + b) for p in _PART.finditer(text) if len(p[0]) < len(text) for a, b in random_parts(p[0], vocabulary)]


def text_spans(text: str, vocabulary: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and kind; random strings only where no other kind was found."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)] + [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken = sorted(found, key=lambda s: s[1])
    at = end = 0
    for run in _RUN.finditer(text):
        while at < len(taken) and taken[at][1] < run.end():
            end, at = max(end, taken[at][2]), at + 1
        if end <= run.start():
            found += [("random", run.start() + a, run.start() + b) for a, b in random_parts(run[0], vocabulary)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, vocabulary: str) -> Column:
    """Where secrets stand in a text, as ``array<struct<kind, start, end>>`` in code points, the end exclusive.

    ``assign`` is a value of six characters or more behind a word like
    ``token =``, and includes that word; ``access`` a key id beginning with
    AKIA; ``hex`` 24 hexadecimal digits or more in lower case. ``random`` are
    other strings of ``LEAST_RANDOM`` letters, digits and ``+/_=-`` or more
    that have at most ``MOST_PER_TOKEN`` characters to a token of
    ``vocabulary``, a file of tiktoken ranks. UUIDs, common digests, numbers
    and names made of words are left out. NULL and empty texts have no spans.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[] if t is None else [dict(zip(("kind", "start", "end"), s, strict=True)) for s in text_spans(t, vocabulary)] for t in texts],
                         dtype=object)

    return spans(F.when(text.rlike(HINT), text))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
