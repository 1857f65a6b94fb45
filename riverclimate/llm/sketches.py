"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table of paragraph digests. Two of
them are subtracted cell by cell, which cancels the paragraphs that both
versions have; the digests of the others are then peeled from cells that hold
a single one. All of it is built-in SQL functions on arrays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines are paragraphs; a longer one is cut at the first sentence end after so many characters.
LONG_LINE = 240
PARAGRAPH = rf"[^\n]{{{LONG_LINE},}}?(?:[.!?] |\n|$)|[^\n]+\n?"
#: Cells of the fingerprint, and cells that each digest has.
CELLS, HASHES = 24, 3
#: Differing digests to a part, and sizes tried for its table.
LOAD, RETRIES = 12, 8


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs with visible text; NULL text has none."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    kept = F.filter(F.transform(parts, lambda p: F.trim(F.translate(p, "\n\r\t", "   "))), lambda p: p != "")
    return F.array_distinct(F.transform(kept, lambda p: F.xxhash64(p)))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _entries(digests: Column, cells: Column) -> Column:
    """What each digest adds to the table: it has one cell in each third, chosen by its own bits."""
    third = (cells / HASHES).cast("int")
    return F.flatten(F.transform(digests, lambda d: F.array(*[F.struct(
        (F.pmod(F.shiftrightunsigned(d, 21 * i).bitwiseAND(F.lit(0x1FFFFF)), third) + i * third).cast("int").alias("cell"),
        F.lit(1).alias("n"), d.alias("key"), F.xxhash64(d).alias("check")) for i in range(HASHES)])))


def _added(cell: Column, entry: Column) -> Column:
    return F.struct((cell["n"] + entry["n"]).alias("n"), cell["key"].bitwiseXOR(entry["key"]).alias("key"),
                    cell["check"].bitwiseXOR(entry["check"]).alias("check"))


def lookup_table(digests: Column, cells: Column) -> Column:
    """The cells of a set of digests: how many each holds, and the XOR of them and of their checksums."""
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    return _let(_entries(digests, cells), lambda entries: F.transform(F.sequence(F.lit(0), cells - 1), lambda i: F.aggregate(
        F.filter(entries, lambda e: e["cell"] == i), nothing, _added)))


def subtracted(left: Column, right: Column) -> Column:
    """Cell by cell: what both tables hold is gone."""
    return F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check")))


def peeled(cells: Column, rounds: int = 60) -> Column:
    """``keys``, the digests that differ, and ``left``, the cells without them; peeling failed unless all are empty.

    Each round takes every cell that holds one digest, by its count and
    checksum, and removes these digests from all their cells.
    """
    def single(left: Column) -> Column:
        alone = F.filter(left, lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["key"])))
        return F.array_distinct(F.transform(alone, lambda c: F.struct(c["key"].alias("key"), c["n"].alias("n"))))

    def state(left: Column, keys: Column) -> Column:
        return F.struct(left.alias("left"), keys.alias("keys"), single(left).alias("now"))

    def without(left: Column, now: Column) -> Column:
        removed = F.flatten(F.transform(now, lambda x: F.transform(
            _entries(F.array(x["key"]), F.size(left)), lambda e: e.withField("n", -x["n"]))))
        return _let(removed, lambda entries: F.transform(left, lambda cell, i: F.aggregate(
            F.filter(entries, lambda e: e["cell"] == i), cell, _added)))

    def step(s: Column, _: Column) -> Column:
        return F.when(F.size(s["now"]) == 0, s).otherwise(_let(without(s["left"], s["now"]), lambda left: state(
            left, F.concat(s["keys"], F.transform(s["now"], lambda x: x["key"])))))

    none = F.array().cast("array<bigint>")
    return _let(cells, lambda c: F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), state(c, none), step))


def differing_digests(left: Column, right: Column, left_cells: Column, right_cells: Column) -> Column:
    """Digests that one of two sets has alone, from their tables of ``CELLS`` cells.

    If the difference of the tables can't be peeled, the digests are dealt into
    as many parts as the squares of the counts suggest, so that about ``LOAD``
    differ in each, but no more than all digests could need, and every part gets a table of its own, with twice as many
    cells each time that it fails. NULL if even the largest failed.
    """
    def attempt(cells: Column) -> Column:
        return _let(peeled(cells), lambda done: F.struct(
            F.forall(done["left"], lambda c: (c["n"] == 0) & (c["key"] == 0)).alias("ok"), done["keys"].alias("keys")))

    def part(parts: Column, i: Column) -> Column:
        own = lambda digests: F.filter(digests, lambda d: F.pmod(F.hash(d), parts) == i)
        failed = F.struct(F.lit(False).alias("ok"), F.array().cast("array<bigint>").alias("keys"))
        sizes = F.array(*[F.lit(2 * CELLS << i) for i in range(RETRIES)])
        return _let(F.struct(own(left).alias("a"), own(right).alias("b")), lambda d: F.aggregate(
            sizes, failed, lambda found, size: F.when(found["ok"], found).otherwise(
                attempt(subtracted(lookup_table(d["a"], size), lookup_table(d["b"], size))))))

    def retried(cells: Column) -> Column:
        squares = F.aggregate(cells, F.lit(0).cast("long"), lambda a, c: a + c["n"].cast("long") * c["n"])
        differ = F.least(squares / HASHES, F.size(left) + F.size(right))
        dealt = _let(F.ceil(differ / LOAD).cast("int"), lambda parts: F.transform(
            F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1), lambda i: part(F.greatest(parts, F.lit(1)), i)))
        joined = _let(dealt, lambda found: F.struct(F.forall(found, lambda f: f["ok"]).alias("ok"),
                                                    F.flatten(F.transform(found, lambda f: f["keys"])).alias("keys")))
        return F.when(differ > CELLS, joined).otherwise(
            _let(attempt(cells), lambda first: F.when(first["ok"], first).otherwise(joined)))

    return _let(_let(subtracted(left_cells, right_cells), retried), lambda found: F.when(found["ok"], found["keys"]))


def likeness(left: Column, right: Column, differing: Column) -> Column:
    """Share of the paragraphs of both versions that they have in common; 1 for two texts without any."""
    both = F.size(left) + F.size(right)
    return F.when(both == 0, F.lit(1.0)).otherwise((both - F.size(differing)) / both)


def fingerprint_text(cells: Column) -> Column:
    """The table as text: count, digests and checksums of each cell in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(":", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"]))), " ")


def edited_fingerprints(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited versions, with how alike versions are.

    ``rows`` has ``doc_id, text, edited_text`` and ``following``, the paragraph
    digests of another text. Returns ``doc_id, text, edited_text, fingerprint,
    edited_fingerprint, near_edited, near_next``: likeness of the text to the
    edited and to the other one. NULL texts and digests count as empty.
    """
    rows = rows.select("doc_id", "text", "edited_text", paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited_text")).alias("changed"),
                       F.coalesce("following", F.array().cast("array<bigint>")).alias("following"))
    size = F.lit(CELLS)
    for name in ("own", "changed", "following"):
        rows = rows.withColumn(f"{name}_cells", lookup_table(F.col(name), size))
    near = {to: likeness(F.col("own"), F.col(name), differing_digests(F.col("own"), F.col(name), F.col("own_cells"), F.col(f"{name}_cells")))
            for to, name in (("near_edited", "changed"), ("near_next", "following"))}
    return rows.select("doc_id", "text", "edited_text", fingerprint_text(F.col("own_cells")).alias("fingerprint"),
                       fingerprint_text(F.col("changed_cells")).alias("edited_fingerprint"),
                       *[c.alias(n) for n, c in near.items()])
