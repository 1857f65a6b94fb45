"""Corpus operators on small made-up rows, compared with plain Python."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riverclimate.llm import packing, passages, pieces, quality, sharding, simhash, sketches, surrogates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, KEPT string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, shared passages, odd characters, empty, NULL and very long ones."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéßΣж") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "  "]) for _ in range(n))
    shared = prose(40)
    out = [prose(rng.randint(0, 60)) for _ in range(40)] + [prose(9) + shared + prose(5) for _ in range(6)]
    return out + out[:5] + [None, "", " ", "\n\n", "a", "ab" * 400, prose(20_000), "▁ x  ▁▁y ", "<|endoftext|> THE the's", "\x1c\x85İ,"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, [None, "en"][i % 2], [None, "a", "a", "b"][i % 4], None if t is None else len(t), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_shards_are_equal_and_hold_the_mixture(docs, empty):
    rows = sharding.interleaved_shards(docs, 7).collect()
    assert len(rows) == docs.count() and sharding.interleaved_shards(empty, 7).count() == 0
    by_shard = [[r for r in rows if r["shard"] == s] for s in range(7)]
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    assert all(sorted(r["slot"] for r in part) == list(range(len(part))) for part in by_shard)
    for source in (None, "a", "b"):
        counts = [sum(r["source"] == source for r in part) for part in by_shard]
        assert max(counts) - min(counts) <= 2


def test_pieces_equal_the_library(docs, empty):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    coded = lambda df: (df.select("text", pieces.pieces_and_text(F.col("text"), path).alias("both"), pieces.piece_ids(F.col("text"), path).alias("ids"))
                        .withColumn("back", pieces.pieces_text(F.col("ids"), path)))
    assert coded(empty).count() == 0
    for r in coded(docs).collect():
        ids = library.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["back"] == library.decode(ids) and tuple(r["both"]) == (r["ids"], r["back"])


def test_packing_keeps_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    assert packing.packed_documents(empty, path, 64).count() == 0
    rows = packing.packed_documents(docs.dropDuplicates(["doc_id"]), path, 64).collect()
    library = Tokenizer.from_file(path)
    want = {r["doc_id"]: [*library.encode(r["text"] or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    got, sequences = {}, {}
    for r in rows:
        got.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    for doc, ids in want.items():
        at = 0
        for r in sorted(got[doc], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:at], "<u4").tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        parts.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in parts] == np.cumsum([0, *(r["length"] for r in parts)])[:-1].tolist()
        assert sum(r["length"] for r in parts) <= 64
    assert sum(map(len, want.values())) > 0.9 * 64 * len(sequences)


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(5)
    for _ in range(2000):
        text = [rng.randint(0, rng.choice([0, 1, 3])) for _ in range(rng.randint(0, 12))]
        assert passages.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_only_shared_parts_of_snippets_are_sorted(monkeypatch):
    sorted_symbols = []
    original = passages.suffix_array
    monkeypatch.setattr(passages, "suffix_array", lambda text: sorted_symbols.append(len(text)) or original(text))
    # Too little in common for a string of 50 bytes: 10 bytes before the anchor and 20 behind it.
    apart = [(1, b"a" * 24 + b"0123456789", b"b" * 20 + b"x" * 14), (2, b"c" * 24 + b"0123456789", b"b" * 20 + b"y" * 14)]
    assert passages.repeated_starts(apart, 50) == [[], []] and not sorted_symbols
    # One byte before the anchor and 34 behind it make one string more than the one at the anchor.
    near = [(1, b"a" * 33 + b"0", b"b" * 34), (2, b"c" * 33 + b"0", b"b" * 34)]
    assert [sorted(s) for s in passages.repeated_starts(near, 50)] == [[], [33, 34]]
    assert sum(sorted_symbols) < 10


def test_shared_lengths_against_all_pairs():
    rng = random.Random(6)
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    for _ in range(500):
        strings = [bytes(rng.choices(b"\0a", k=rng.randint(0, 9))) for _ in range(rng.randint(1, 6))]
        want = [max((common(s, t) for j, t in enumerate(strings) if j != i), default=0) for i, s in enumerate(strings)]
        assert passages.shared_lengths(strings) == want


def check_passages(docs, width=50):
    """Compare with the definition, string by string."""
    rows = docs.where("doc_id is not null").collect()
    first = {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        raw = (r["text"] or "").encode()
        for i in range(len(raw) - width + 1):
            first.setdefault(raw[i:i + width], r["doc_id"])
    got = {r["doc_id"]: r for r in passages.without_repeats(docs, width).collect()}
    for r in rows:
        raw = (r["text"] or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - width + 1):
            if first[raw[i:i + width]] < r["doc_id"]:
                gone[i:i + width] = b"\1" * width
        mine = got[r["doc_id"]]
        assert bytes(mine["kept"]) == bytes(b for b, g in zip(raw, gone) if not g)
        assert (mine["n_removed"], mine["n_spans"]) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_repeated_passages_equal_brute_force(docs, empty):
    assert passages.without_repeats(empty).count() == 0
    check_passages(docs)


@pytest.mark.parametrize("copies", [1, 10_500])
def test_passages_of_a_single_anchor(spark, copies):
    text = "The one text here has fifty bytes, not one more..."
    check_passages(spark.range(copies).select(F.col("id").alias("doc_id"), F.lit(text).alias("text")))


def test_notice_with_changing_surroundings(spark, monkeypatch):
    # Made-up notices: most differ near the middle, some in their ends only.
    text = "The river is closed to boats near the old mill, says {}, and will open again when the water has gone down."
    rows = [(i, f"{i % 7}{text.format(i * 7919 % 3001)}{i % 11}") for i in range(2500)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(passages, "GROUP", 1000)
    sizes = []
    whole = passages._partly_repeated
    monkeypatch.setattr(passages, "_partly_repeated", lambda edges, width: sizes.append(
        max((r["count"] for r in edges.groupBy("anchor").count().collect()), default=0)) or whole(edges, width))
    check_passages(df)
    assert max(sizes) <= passages.GROUP


def test_near_duplicate_groups_equal_brute_force(spark, docs, empty):
    assert simhash.near_duplicate_groups(empty).count() == 0
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(60)]
    keys = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (1 << 64) - 1 for b in base for _ in range(12)})
    signed = np.array(keys, np.uint64).view(np.int64).tolist()
    edges = simhash.fingerprint_links(spark.createDataFrame([(k,) for k in signed], "fingerprint long")).collect()
    place = {k: i for i, k in enumerate(signed)}

    def groups(pairs):
        root = list(range(len(keys)))
        find = lambda i: i if root[i] == i else find(root[i])
        for a, b in pairs:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return [find(i) for i in range(len(keys))]

    near = [(i, j) for i in range(len(keys)) for j in range(i) if (keys[i] ^ keys[j]).bit_count() <= 2]
    assert groups([(place[e["a"]], place[e["b"]]) for e in edges]) == groups(near)
    rows = simhash.near_duplicate_groups(docs).collect()
    blank = {r["component_id"] for r in rows if r["fingerprint"] == 0}
    assert len(rows) == docs.count() and len(blank) == 1


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    one, two, three, four = ("the first text of all", "some other words stand here", "nobody has written this before", "a last line without an id")
    rows = [(7, one), (7, one), (9, one), (None, one), (None, two), (None, three), (None, three), (7, four), (3, None), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, one), (None, two), (None, three), (7, four), (3, None)], key=str)


def test_sketches_recover_the_differing_paragraphs(spark):
    rng = random.Random(9)
    sets = [(rng.sample(range(1000), n), rng.sample(range(1000), m)) for n, m in [(0, 0), (0, 1), (3, 3), (30, 20), (200, 5), (300, 300)]]
    df = spark.createDataFrame([(i, [str(x) for x in a], [str(x) for x in b]) for i, (a, b) in enumerate(sets)], "i int, a array<string>, b array<string>")
    a, b = (sketches.paragraph_digests(F.array_join(c, "\n")) for c in "ab")
    df = df.select("i", a.alias("a"), b.alias("b"))
    table = lambda c: sketches.lookup_table(F.col(c), F.lit(sketches.CELLS))
    for r in df.select("i", "a", "b", sketches.differing_digests(F.col("a"), F.col("b"), table("a"), table("b")).alias("d")).collect():
        assert len(r["a"]) == len(sets[r["i"]][0]) and sorted(r["d"]) == sorted(set(r["a"]) ^ set(r["b"]))


def test_parts_are_bounded_by_the_digests(spark):
    # Made-up counts as a text of a million paragraphs would have them.
    crowded = "transform(sequence(1L, 24L), i -> struct(50000 AS n, i AS key, i AS check))"
    none = "transform(sequence(1, 24), i -> struct(0 AS n, 0L AS key, 0L AS check))"
    df = spark.range(1).select(F.expr("transform(sequence(1L, 40L), i -> xxhash64(i))").alias("a"), F.expr("array()").cast("array<bigint>").alias("b"),
                               F.expr(crowded).alias("x"), F.expr(none).alias("y"))
    row = df.select("a", sketches.differing_digests(F.col("a"), F.col("b"), F.col("x"), F.col("y")).alias("found")).first()
    assert sorted(row["found"]) == sorted(row["a"])


def test_likeness_of_versions(spark):
    # Made-up versions, some with repeated or blank paragraphs.
    lines = [f"Paragraph {i} of the made-up text." for i in range(60)]
    texts = [(lines[:n], lines[a:b]) for n, a, b in [(0, 0, 0), (0, 0, 1), (9, 0, 9), (9, 4, 12), (60, 0, 3), (60, 30, 60)]] + [([*lines[:3], " ", lines[0]], lines[:3])]
    df = spark.createDataFrame([(i, "\n".join(x), "\n".join(y)) for i, (x, y) in enumerate(texts)], "doc_id int, text string, edited_text string")
    rows = sketches.edited_fingerprints(df.withColumn("following", sketches.paragraph_digests(F.lit(lines[0])))).collect()
    for r in rows:
        own, edited = ({x for x in t if x.strip()} for t in texts[r["doc_id"]])
        like = lambda x, y: 1.0 if not x and not y else 2 * len(x & y) / (len(x) + len(y))
        assert r["near_edited"] == pytest.approx(like(own, edited)) and r["near_next"] == pytest.approx(like(own, {lines[0]}))
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (own == edited)


def test_surrogates_are_consistent_and_distinct(spark, empty):
    # Made-up personal data.
    rows = [(1, "Write to ann.lee@mail.test or +44 (020) 555-0199, says Mrs Ann Lee."), (2, "ANN.LEE@MAIL.TEST; +44-020-555-0199; Mr Lee"),
            (3, "card 4111 1111 1111 1111, host 10.0.0.7, token = 'abcdef0123456789abcd'"), (4, "nothing here, version 4.0"), (5, None), (6, "")]
    rows += [(100 + i, f"10.0.{i // 200}.{i % 200}") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in surrogates.with_surrogates(df, "key").collect()}
    assert surrogates.with_surrogates(empty, "key").count() == 0
    assert (out[4], out[5], out[6]) == ("nothing here, version 4.0", None, "")
    mail = re.search(r"\S+@\S+\.test", out[1])[0]
    assert mail != "ann.lee@mail.test" and mail.upper() in out[2]
    digits = lambda s: re.sub(r"\D", "", re.search(r"\+[\d ()-]+\d", s)[0])
    assert digits(out[1]) == digits(out[2]) != "440205550199"
    name = re.search(r"Mrs (\w+) (\w+)\.", out[1])
    assert name[1].endswith("a") and f"Mr {name[2]}" in out[2] and "Lee" not in out[1] + out[2]
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", out[3])[0]
    assert surrogates._luhn(card.replace(" ", "")) == 0 and "4111" not in card
    hosts = [out[100 + i] for i in range(400)]
    assert len(set(hosts)) == 400 and not set(hosts) & {t for _, t in rows}


@pytest.mark.parametrize("parts", [
    # Made-up personal data.
    ["+1 (826) 555-4081", "190.137.223.204"], ["+1 (826) 555-4081", "4111 1111 1111 1111"], ["+49 30 555 0199", "10.0.0.7"],
    ["+49 30 555 0199", "4111 1111 1111 1111"], ["+49 30 555 0199", "078-05-1120"], ["4111 1111 1111 1111", "10.0.0.7"],
    ["4111111111111111", "190.137.223.204"], ["4111-1111-1111-1111", "+1 826 555 4081"], ["+33 6 12 34 56 78", "+33 6 12 34 56 79"],
])
def test_entities_side_by_side_stay_apart(parts):
    text = " ".join(parts)
    assert [text[start:end] for start, end, _, _ in surrogates.entities(text)] == parts


def test_short_numbers_behind_entities_stay():
    # Made-up personal data.
    for value in ("+1 (826) 555-4081", "+44 (0)20 7946 0958", "4111 1111 1111 1111", "4111111111111111", "10.0.0.7"):
        text = f"{value} 12 times"
        assert [text[start:end] for start, end, _, _ in surrogates.entities(text)] == [value]


def test_each_kind_is_found_alone_in_a_text(spark):
    # Made-up personal data.
    values = ["a@b.test", "ToKen: abcdefghijkl", "PASSWD=abcdefghijkl", "1.2.3.4", "+33 6 12 34 56 78", "+33.6.12.34.56.78", "+1 (82) 65 55 40 81",
              "41 11 11 11 11 11 11 11", "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1", "078-05-1120", "Mr Lee", "г-жа Иванова",
              "(415) 555-0132", "415-555-0132", "1-800-555-0199", "020 7946 0958", "(020) 7946 0958", "01632 960001", "06 12 34 56 78", "0612345678",
              "030/1234567", "8 (912) 345-67-89", "(11) 98765-4321", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32",
              "Ms Lee", "Dr. Lee", "Herr Dr. Lee", "Prof. J. O'Neil"]
    df = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in surrogates.with_surrogates(df, "key").collect()}
    assert [v for i, v in enumerate(values) if out[i] == v] == []
    assert "Lee" not in out[values.index("Herr Dr. Lee")]
    iban = out[values.index("DE89370400440532013000")]
    assert iban[:2] == "DE" and len(iban) == 22 and surrogates._remainder(iban) == 1


def test_one_person_and_one_number_in_all_their_forms(spark):
    # Made-up personal data.
    texts = ["Mrs Ann Lee came. Later Ann Lee left in Lee's car; ANN LEE, Ann-Marie and the leeward side.", "Call +1 415 555 0132.", "Call (415) 555-0132 or 1-415-555-0132.",
             "Ruf +49 30 555 0199 an.", "Ruf 030/5550199 an."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r["text"] for r in surrogates.with_surrogates(df, "key").orderBy("doc_id").collect()]
    given, surname = re.match(r"Mrs (\w+) (\w+) came", out[0]).groups()
    assert out[0] == f"Mrs {given} {surname} came. Later {given} {surname} left in {surname}'s car; {given.upper()} {surname.upper()}, {given}-Marie and the leeward side."
    last = [re.findall(r"\d{9}(?!\d)", re.sub(r"(?<=\d)[ /()-]+(?=\d)", "", t)) for t in out[1:]]
    assert len({*last[0], *last[1]}) == 1 and last[2] == last[3] and len(last[1]) == 2 and not {"155550132", "305550199"} & {*last[0], *last[2]}


def test_other_numbers_are_no_entities():
    for text in ("01.02.2024 12:30", "2024-01-02 03:04:05", "from 1 200 300 to 2 500 000", "pages 100-200 and 300-4000", "0.123456789", "version 4.0.1",
                 "12.5 13.5 14.5", "AB12 CDEF", "NO12 PEOPLE"):
        assert list(surrogates.entities(text)) == []


def test_quality_on_held_out_labels(spark, empty):
    # Made-up pages: good ones are prose, bad ones are full of marks.
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8)))
    good = [" ".join(word() for _ in range(80)) + "." for _ in range(150)]
    bad = [" ".join(word() + "$$#" for _ in range(80)) for _ in range(150)]
    df = spark.createDataFrame([(i, t, "en", f"s{i % 9}", len(t)) for i, t in enumerate(good + bad)] + [(999, None, None, None, None)],
                               "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 2] + [(1, None), (None, 1)], "doc_id long, quality int")
    scored = quality.with_quality(df, quality.fit_quality(df, labels)).collect()
    assert len(scored) == 301
    unseen = [r for r in scored if r["doc_id"] < 300 and r["doc_id"] % 2 == 0]
    assert np.mean([(r["quality"] > 0.5) == (r["doc_id"] < 150) for r in unseen]) > 0.97
    for few in (labels.where("quality = 1"), labels.where("quality = 1 or doc_id = 151"), labels.limit(0)):
        with pytest.raises(ValueError, match="each class"):
            quality.fit_quality(df, few)
    four = spark.createDataFrame([(1, 1), (3, 1), (151, 0), (153, 0)], "doc_id long, quality int")
    assert quality.fit_quality(df, four) is not None
    assert quality.fit_quality(empty, labels) is None and quality.with_quality(empty, None).count() == 0


def test_fingerprint_of_short_texts():
    import xxhash

    assert simhash.text_fingerprint(None, 3) == simhash.text_fingerprint(" \t", 3) == 0
    assert simhash.text_fingerprint("One\ntwo", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    both = [xxhash.xxh64_intdigest(w, 42) for w in (b"a b c", b"b c d")]
    assert simhash.text_fingerprint("A b C d", 3) == both[0] & both[1]


def test_whole_pipeline_on_odd_rows(spark, tmp_path):
    """Made-up documents with NULLs, repeats and columns named like those the stages use."""
    tokenizer("word_bpe_49k.json")
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8)))
    texts = [" ".join(word() for _ in range(60)) + "." for _ in range(40)] + [" ".join(word() + "$$#" for _ in range(60)) for _ in range(40)]
    rows = [(i, t, "en", "s", len(t), f"k{i}", 7.0) for i, t in enumerate(texts)]
    rows += [rows[3], (None, None, None, None, None, None, None), (90, texts[0], "en", "s", None, "k90", 7.0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, Kept string, quality_score double"
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int")
    for name, table in (("full", spark.createDataFrame(rows, schema)), ("none", spark.createDataFrame([], schema))):
        base = str(tmp_path / name)
        table.write.parquet(f"{base}/documents.parquet")
        labels.write.parquet(f"{base}/labels.parquet")
        docs = spark.read.parquet(f"{base}/documents.parquet")
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
            after = stage(spark, docs, base)
            assert after.columns == docs.columns
            after.write.parquet(f"{base}/{number}")
            docs = spark.read.parquet(f"{base}/{number}")
        kept = {r["doc_id"]: r for r in docs.collect()}
        assert all(r["quality_score"] in (7.0, None) and r["Kept"] in (f"k{i}", None) for i, r in kept.items())
        packed = {r["doc_id"] for r in corpus_pipeline.run(spark, base).collect()}
        assert packed == set(kept)
        if name == "full":
            assert len(set(range(40)) & set(kept)) > 36 and not set(range(40, 80)) & set(kept) and 90 not in kept
