"""Personal data and secrets in texts replaced by keyed surrogates of the same kind and format.

Found are mail addresses, secrets behind a word that announces them, IPv4
addresses, phone numbers with a country code or in a national layout that only
phone numbers have, card and account numbers of 13 to 19 digits, IBANs, US
social security numbers, and names behind a title, with all other mentions of
these names in the same text. Not found are names that never have a title there, initials, postal and IPv6 addresses, shorter account numbers, other
identity numbers, and national phone numbers that look like any other number,
such as 912 345 678.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverclimate.llm.tables import free_name, stored

#: Titles that announce a name, by the gender they state.
TITLES = {"f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Signora", "госпожа", "г-жа"],
          "m": ["Mr", "Mister", "Herr", "Monsieur", "Señor", "Sr", "Signor", "господин", "г-н"],
          "n": ["Dr", "Doctor", "Prof", "Professor"]}
_TITLE = rf"(?:{'|'.join(t for g in TITLES.values() for t in g)})\.? "
_CAPITAL = r"[^\W\d_a-zà-ÿа-яё]"
_NAME = rf"{_CAPITAL}(?:[^\W\d_]+(?:['’-]{_CAPITAL}[^\W\d_]+)*|(?:['’-]{_CAPITAL}[^\W\d_]+)+)"
#: Countries by the length of their IBANs.
IBANS = {15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
         22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
         26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
         31: "MT|SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(rf"(?:{c})\d\d(?: ?[0-9A-Z]{{4}}){{{n // 4 - 1}}}" + (rf" ?[0-9A-Z]{{{n % 4}}}" if n % 4 else "") for n, c in IBANS.items())
_ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
_SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
#: The usual layouts of card numbers, which end where the card's digits do, whatever number stands behind them.
_CARD = r"(?<![\w.])(?:62\d\d(?:[ -]\d{4}){3}[ -]\d{3}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\w)"
#: Digits behind the country code, for countries where all numbers have as many. Elsewhere a short number behind a phone number joins it.
LENGTHS = {8: "45|47|65", 9: "27|31|33|34|41|48|61|351|380|420", 10: "1|7|44|52|90|91|92", 11: "86"}
_FIXED = "|".join(rf"(?:{codes})(?:[ .-]?\(?0\)?)?(?:[ .()-]{{0,2}}\d){{{n}}}" for n, codes in LENGTHS.items())
_GROUPS = rf"\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:[ .-]?(?!{_ADDRESS}|{_SOCIAL}|{_CARD}(?![ -]\d{{4}}))\d{{2,4}}){{2,4}}"
#: Layouts without a country code: North America, then numbers in brackets, with a leading 0 and with the Russian 8.
_NATIONAL = "|".join([
    r"(?:1[ .-])?(?:\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|[2-9]\d\d(?:-[2-9]\d\d-| [2-9]\d\d |\.[2-9]\d\d\.)\d{4})",
    r"\(0\d{1,4}\) ?(?:\d{3,4}[ -]?\d{3,4}|\d\d(?:[ -]?\d\d){2,3}|\d{5,8})", r"\(\d\d\) ?\d{4,5}-\d{4}",
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,9})",
    r"0[1-9]\d{0,2}(?: \d{3,4} \d{3,4}|-\d{3,4}-\d{4})", r"0[1-9]\d{3} (?:\d{3} ?\d{3}|\d{5})", r"0[1-9]\d{1,3}[ /-]{1,3}\d{6,8}",
    r"8[ -]?\(?\d{3}\)?[ -]?\d{3}-\d\d-\d\d"])
#: In order of preference where two could start at one place. The group holds what is replaced.
PATTERNS = {
    "email": r"([\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)([0-9A-Za-z+/_-]{12,})",
    "address": rf"({_ADDRESS})",
    "phone": rf"(?<![\w+])(\+(?:{_FIXED}|{_GROUPS})(?!\d)|(?<!\d[.-])(?!{_CARD})(?:{_NATIONAL})(?![.-]?\d))",
    "iban": rf"(?<!\w)({_IBAN})(?!\w)",
    "account": rf"({_CARD}|(?<![\w.])\d(?:[ -]?(?!{_ADDRESS})\d){{12,18}}(?!\w))",
    "social": rf"({_SOCIAL})",
    "person": rf"\b(?:{_TITLE})+(?:{_CAPITAL}\. ?)*({_NAME}(?: {_NAME})?)",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: Every number or name above holds one of these: four digits close together, the start of an IBAN, or a title. One look at a character
#: rules out most places.
HINT = (rf"(?=[\p{{Nd}}{''.join(sorted({t[0] for g in TITLES.values() for t in g}))}])(?:"
        r"\p{Nd}(?:(?:\P{Nd}{0,2}\p{Nd}){3}|(?<=[A-Z]{2}\p{Nd})\p{Nd})|"
        rf"(?:{'|'.join(t for g in TITLES.values() for t in g)})[. ])")
SECRET_HINT = "(?iu:token|secret|passw|key)"
NUMBERS = ("phone", "account", "social")
#: Digits of a phone number that are replaced. What stands before them differs between its national and international form.
PHONE_DIGITS = 9
SYLLABLES = {"latin": ("bdfgklmnprstv", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу")}
FOUND = "array<struct<kind:string,value:string>>"


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and canonical value of each entity, in order.

    Spellings of one thing share a value: numbers are their digits, phone
    numbers their last ones, and all but secrets ignore case. Each word of a
    name is an entity, the last one a surname, so that "Mr Al Bo" and "Mr Bo"
    keep the same surname. A word that is part of a name once counts as that
    name wherever it stands in the text with a capital letter.
    """
    found = list(_titled_entities(text))
    names: dict[str, tuple[str, str]] = {}
    for start, end, kind, value in found:
        if kind.startswith(("given", "surname")):
            word = text[start:end]
            for form in (word, word.upper(), word.capitalize()):
                names.setdefault(form, (kind, value))
    if not names:
        return found
    mentions = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?!\w)")
    merged, at = [], 0
    for entity in [*found, (len(text), len(text), "", "")]:
        merged += [(*m.span(), *names[m[0]]) for m in mentions.finditer(text, at, entity[0])]
        merged.append(entity)
        at = entity[1]
    return merged[:-1]


def _titled_entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """The entities that their own form or a title shows."""
    for m in _ANY.finditer(text):
        kind = m.lastgroup
        start, end = m.span(m.re.groupindex[kind] + 1)
        value = text[start:end]
        if kind == "person":
            title = re.split(r"\.? ", m[0])[0]
            gender = next(g for g, titles in TITLES.items() if title in titles)
            words = list(re.finditer(r"\S+", value))
            for i, w in enumerate(words):
                script = "cyrillic" if re.match("[Ѐ-ӿ]", w[0]) else "latin"
                part = "surname" if i == len(words) - 1 else f"given-{gender}"
                yield start + w.start(), start + w.end(), f"{part}-{script}", w[0].lower()
        elif kind in NUMBERS:
            digits = re.sub(r"\D", "", value)
            yield start, end, kind, digits[-PHONE_DIGITS:] if kind == "phone" else digits
        elif kind == "iban":
            yield start, end, kind, value.replace(" ", "")
        else:
            exact = kind == "secret" and not re.fullmatch("[0-9a-fA-F]+", value)
            yield start, end, kind, value if exact else value.lower()


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _remainder(iban: str) -> int:
    """1 if the check digits are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def surrogate(kind: str, value: str, key: bytes, attempt: int) -> str:
    """A stand-in that depends on the key, the value and the attempt alone, with the value's format.

    Digits stay digits and letters letters; phone numbers keep the digits
    before their last nine, mail addresses the top-level domain, IBANs the country,
    account numbers and IBANs the validity of their check digits; names keep
    script, gender and part.
    """
    seed = int.from_bytes(b"".join(hmac.new(key, f"{kind}\0{value}\0{attempt}\0{i}".encode("utf-8", "replace"), hashlib.sha256).digest()
                                   for i in range(1 + len(value) // 48)), "big")

    def draw(n: int) -> int:
        nonlocal seed
        seed, x = divmod(seed, n)
        return x

    if kind.startswith(("given", "surname")):
        consonants, vowels = SYLLABLES[kind.rsplit("-", 1)[1]]
        name = "".join(consonants[draw(len(consonants))] + vowels[draw(5)] for _ in range(3 + attempt // 2))
        return name + vowels[0] if kind.startswith("given-f") else name + consonants[draw(len(consonants))]
    if kind == "address":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind == "iban":
        body = "".join(str(draw(10)) if c.isdigit() else chr(65 + draw(26)) for c in value[4:])
        check = 98 - _remainder(f"{value[:2]}00{body}")
        return f"{value[:2]}{check if _remainder(value) == 1 else check % 97 + 1:02}{body}"
    keep = value.rfind(".") if kind == "email" else len(value)
    letters = "abcdef" if re.fullmatch("[0-9a-f]+", value) else "abcdefghijklmnopqrstuvwxyz"
    out = []
    for i, c in enumerate(value):
        if i >= keep or not c.isalnum():
            out.append(c)
        elif c.isdigit():
            out.append(str(draw(10)))
        else:
            x = letters[draw(len(letters))]
            out.append(x.upper() if c.isupper() else x)
    made = "".join(out)
    if kind == "account" and _luhn(value) == 0:
        made = next(made[:-1] + str(d) for d in range(10) if _luhn(made[:-1] + str(d)) == 0)
    return made


def rendered(kind: str, found: str, stand_in: str) -> str:
    """The surrogate in the layout and case of the words found."""
    if kind in NUMBERS:
        kept = re.sub(r"\D", "", found)[:-len(stand_in)]
        digits = iter(kept + stand_in)
        return re.sub(r"\d", lambda _: next(digits), found)
    if kind == "iban":
        characters = iter(stand_in)
        return re.sub(r"\w", lambda _: next(characters), found)
    if found.isupper():
        return stand_in.upper()
    return stand_in.capitalize() if kind.startswith(("given", "surname")) or found.istitle() and kind != "email" else stand_in


def replaced(text: str, stand_ins: dict[tuple[str, str], str]) -> str:
    out, at = [], 0
    for start, end, kind, value in entities(text):
        out += [text[at:start], rendered(kind, text[start:end], stand_ins[kind, value])]
        at = end
    return "".join([*out, text[at:]])


def _assigned(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each ``kind, value``, unlike all others of its kind and unlike every value found.

    Values whose surrogate is taken try again; who had it in an earlier
    attempt, or else the smallest value, keeps it.
    """
    @F.pandas_udf("string")
    def made(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, key.encode(), int(n)) for k, v, n in zip(kind, value, attempt, strict=True)], dtype=object)

    table = stored(values.withColumn("attempt", F.lit(0)).withColumn("surrogate", made("kind", "value", "attempt")))
    while True:
        owners = table.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value"))["value"].alias("owner"), F.count(F.lit(1)).alias("n"))
        real = values.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        clashes = owners.join(real, ["kind", "surrogate"], "left").where("n > 1 or real")
        clashing = (table.join(clashes, ["kind", "surrogate"]).where("real or value != owner").select("kind", "value", F.lit(1).alias("again")))
        clashing = stored(clashing)
        if clashing.isEmpty():
            return table
        again = table.join(clashing, ["kind", "value"], "left")
        retried = again.where("again is not null").withColumn("attempt", F.col("attempt") + 1).withColumn("surrogate", made("kind", "value", "attempt"))
        table = stored(again.where("again is null").unionByName(retried).drop("again"))


def _may_hold_entities(text: Column) -> Column:
    """False for most texts without entities, which are then left out of all steps, and for none with any."""
    secret = (text.contains("=") | text.contains(":")) & text.rlike(SECRET_HINT)
    return F.coalesce(text.contains("@") | secret | text.rlike(HINT), F.lit(False))


def with_surrogates(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with every entity of the kinds named above replaced in the text.

    One value has one surrogate in all documents, and two values never share
    one, so mentions can still be told apart and matched. The same ``key``
    gives the same surrogates, but for the few that had to avoid others. Texts
    without entities, NULL and empty ones included, are returned unchanged, as
    are all other columns. Row ids are not needed: equal texts share their
    surrogates.
    """
    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": v} for k, v in sorted({e[2:] for e in entities(t)})] for t in texts], dtype=object)

    @F.pandas_udf("string")
    def put(texts: pd.Series, stand_ins: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else replaced(t, {(x["kind"], x["value"]): x["surrogate"] for x in s})
                          for t, s in zip(texts, stand_ins, strict=True)], dtype=object)

    text = F.col(text_column)
    hint = _may_hold_entities(text)
    text_key, stand_ins = free_name(docs, "text_key"), free_name(docs, "stand_ins")
    held = docs.where(hint).withColumn(text_key, F.xxhash64(text))
    spotted = stored(held.select(text_key, F.explode(found(text)).alias("e")).select(text_key, "e.kind", "e.value").distinct())
    table = _assigned(stored(spotted.select("kind", "value").distinct()), key)
    by_text = (spotted.join(table, ["kind", "value"]).groupBy(text_key)
               .agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias(stand_ins)))
    changed = held.join(by_text, text_key, "left").withColumn(text_column, put(text, F.col(stand_ins)))
    return docs.where(~hint).unionByName(changed.select(docs.columns))
