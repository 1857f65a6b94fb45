"""Secret spans on made-up keys, compared with the plain patterns."""

from __future__ import annotations

import os
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from riverclimate.llm import secret_scan


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def listed(text):
    """Spans of the listed formats, each pattern run as it is defined."""
    plain = [("assign", r"""(?ia)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    return sorted(((kind, *m.span()) for kind, pattern, group, least in plain for m in re.finditer(pattern, text or "") if len(m[group]) >= least),
                  key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_listed_formats_are_found_exactly(spark, vocabulary):
    # All keys here are made up.
    key = "AKIA" + "Q7" * 8
    texts = [None, "", "é𝕏 token = \"abc12\" Password:'abc123", "token: token: abcdefgh", f"x{key}y {key}", "ſecret=abcdef apiKEY=abcdef", "AKIAAKIA" + "B" * 12,
             "g" + "0a" * 12 + "g" + "0a" * 11, "secret=" + "0f" * 20, "api_key  =  ==.--/x", "token=" + "deadbeef" * 100_000, "plain words"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = df.select("id", secret_scan.secret_spans(F.col("text"), vocabulary).alias("s")).collect()
    for r in rows:
        assert [tuple(s) for s in r["s"] if s["kind"] != "random"] == listed(texts[r["id"]]), texts[r["id"]]
    assert len(rows) == len(texts)


def test_random_strings_are_told_from_words_and_digests(vocabulary):
    rng = random.Random(2)
    signs = string.ascii_letters + string.digits
    made = ["".join(rng.choice(signs) for _ in range(rng.randint(24, 60))) for _ in range(300)]
    found = [s for s in made if secret_scan.text_spans(f"see {s}.", vocabulary) == [("random", 4, 4 + len(s))]]
    assert len(found) >= 0.98 * len(made)
    names = ["internationalisation2021Guide", "getUserProfileByIdentifier2", "d41d8cd98f00b204e9800998ecf8427e".upper(), "4111111111111111111111",
             "123e4567-E89B-12D3-a456-426614174000", "sha256-" + "Ab3" * 14 + "=", "x86_64-unknown-linux-gnu", "Donaudampfschifffahrtsgesellschaft"]
    assert [n for n in names if any(k == "random" for k, _, _ in secret_scan.text_spans(n, vocabulary))] == []


def test_a_random_part_of_a_path_is_found_alone(vocabulary):
    path = "documentation/internationalisation/configuration/" + "Zx8Kq2LmP0vTr5Yw9Bn3" + "/administration/documentation/organisation"
    assert secret_scan.text_spans(path, vocabulary) == [("random", 49, 69)]
