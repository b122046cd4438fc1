"""Personal data replaced by keyed surrogates that read like the original.

The same entity gets the same surrogate everywhere, so texts stay coherent, and
two entities never share one.  A surrogate keeps the entity's type and format:
digits stay digits, a phone number its country code and punctuation, a card
number its check digit, a name its gender, script and capitals.  Without the key
the originals cannot be found again by trying candidates.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlake.llm.storage import read_table, stored
from pvlake.llm.words import split_words, text_parts

# Titles by the gender they state.  What follows is a name.
TITLES = {
    "m": ["Mr", "Mister", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Don", "Господин", "Κύριος"],
    "f": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mademoiselle", "Mme", "Señora", "Señorita", "Sra", "Doña",
          "Госпожа", "Κυρία"],
    "x": ["Dr", "Prof", "Professor", "Доктор"],
}
# Given names by script and gender: they tell the gender of a name, and surrogates are drawn from them.
GIVEN = {
    ("latin", "m"): ["James", "Robert", "William", "Thomas", "Michael", "Daniel", "Andreas", "Stefan", "Jürgen", "Pierre",
                     "Laurent", "Antoine", "Carlos", "Javier", "Miguel", "Edward"],
    ("latin", "f"): ["Mary", "Jennifer", "Elizabeth", "Susan", "Margaret", "Katharina", "Monika", "Sabine", "Claudia",
                     "Camille", "Juliette", "Sophie", "Carmen", "Lucía", "Isabel", "Emily"],
    ("cyrillic", "m"): ["Алексей", "Дмитрий", "Сергей", "Николай", "Михаил", "Павел"],
    ("cyrillic", "f"): ["Ольга", "Наталья", "Татьяна", "Екатерина", "Светлана", "Ирина"],
    ("greek", "m"): ["Γιώργος", "Νίκος", "Δημήτρης", "Κώστας"],
    ("greek", "f"): ["Μαρία", "Ελένη", "Κατερίνα", "Σοφία"],
}
GENDER = {name: gender for (_, gender), names in GIVEN.items() for name in names}
# Surnames are built from syllables, so that there are as many as are needed; Cyrillic ones take the gender's ending.
SYLLABLES = {
    "latin": ["bar", "cal", "den", "fer", "gan", "hol", "kel", "lan", "mor", "nor", "per", "ral", "sen", "tor", "ver", "wil"],
    "cyrillic": ["бар", "вол", "гор", "дан", "кар", "лев", "мор", "нов", "пет", "рог", "сол", "тар"],
    "greek": ["βασ", "γαλ", "δημ", "καρ", "λαμ", "μαν", "παπ", "σταμ"],
}
ENDINGS = {"latin": ("", ""), "cyrillic": ("ов", "ова"), "greek": ("ίδης", "ίδου")}

_NAME = r"[^\W\d_]+(?:[-'’][^\W\d_]+)*"
PERSON = re.compile(rf"\b({'|'.join(t for ts in TITLES.values() for t in ts)})\b\.?[ \xa0]+({_NAME})(?:[ \xa0]+({_NAME}))?"
                    rf"|\b({'|'.join(GENDER)})[ \xa0]+({_NAME})")
PATTERNS = {  # earlier kinds win where two overlap
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\w]|\.\d)", re.A),
    "iban": re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b", re.A),
    "card": re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])", re.A),
    "ssn": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", re.A),
    "phone": re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}|\(\d{3}\)[ ]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)", re.A),
}
_GENDER_OF_TITLE = {t: g for g, ts in TITLES.items() for t in ts}
# Every match of a pattern holds a word in which this is found.
_HINT = re.compile(rf"@|\d|\b(?:{'|'.join([*_GENDER_OF_TITLE, *GENDER])})\b")


# Country codes have one digit, two, or else three.
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})")


def script_of(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"


def _surname_gender(name: str, gender: str) -> str:
    """x where surnames have no gender, so that "Dr Lee" and "Ms Lee" can be one person."""
    if script_of(name) == "latin":
        return "x"
    return gender if gender != "x" else "f" if name[-1] in "аяου" else "m"


def find_entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of the personal data in a text, in order and without overlaps.

    A full name gives two entities, given name and surname, so that "Ms Lee"
    later in the text, or "Lee" alone, goes on to name the same person.  Kinds of
    names hold their gender: "given:f", "surname:x".  Spaces and dashes within numbers do
    not matter to whether two are the same; letter case in addresses doesn't either.
    """
    if not text:
        return []
    found = []
    for kind, pattern in PATTERNS.items():
        for m in pattern.finditer(text):
            found.append((m.start(), m.end(), kind, m[0]))
    for m in PERSON.finditer(text):
        if m[1]:
            gender = _GENDER_OF_TITLE[m[1]]
            parts = [g for g in (2, 3) if m[g] and m[g][0].isupper()]
            if not parts or parts[0] == 3:
                continue
            if gender == "x":
                gender = GENDER.get(m[2], "x")
            names = [("surname", parts[0])] if len(parts) == 1 else [("given", 2), ("surname", 3)]
        elif m[5][0].isupper():
            gender, names = GENDER[m[4]], [("given", 4), ("surname", 5)]
        else:
            continue
        found += [(*m.span(g), f"{kind}:{gender if kind == 'given' else _surname_gender(m[g], gender)}", m[g]) for kind, g in names]
    surnames = {value: kind for _, _, kind, value in found if kind.startswith("surname") and len(value) > 2}
    if surnames:  # the same people, named without a title
        bare = re.compile(rf"\b(?:{'|'.join(map(re.escape, surnames))})\b")
        found += [(*m.span(), surnames[m[0]], m[0]) for m in bare.finditer(text)]
    out, end = [], 0
    for start, stop, kind, value in sorted(found, key=lambda x: x[0]):
        if start >= end:
            out.append((start, stop, kind, value))
            end = stop
    return out


def identity(kind: str, value: str) -> str:
    """What two mentions of one entity have in common."""
    if kind == "email":
        return value.lower()
    if kind in ("card", "phone", "iban", "ssn"):
        return "+" * (kind == "phone" and value[0] == "+") + re.sub(r"[^0-9A-Za-z]", "", value)
    return value


def named_entities(text: str | None) -> list[dict]:
    """:func:`find_entities` with each one's identity as ``name``; that of a given name is the whole person's, "James Smith"."""
    out = [dict(start=a, end=b, kind=k, value=v, name=identity(k, v)) for a, b, k, v in find_entities(text)]
    for one, following in zip(out, out[1:]):
        if one["kind"].startswith("given") and following["kind"].startswith("surname"):
            one["name"] += f" {following['value']}"
    return out


class _Draw:
    """Keyed pseudo-random choices for one entity and attempt."""

    def __init__(self, key: bytes, kind: str, name: str, attempt: int):
        self.seed, self.at = hmac.new(key, f"{kind}\0{name}\0{attempt}".encode(), hashlib.sha256).digest(), 0

    def below(self, n: int) -> int:
        self.at += 1
        return int.from_bytes(hashlib.blake2b(self.seed, digest_size=8, salt=self.at.to_bytes(8, "big")).digest(), "big") % n

    def like(self, text: str) -> str:
        """Digits for digits and letters for letters, all else as it is."""
        return "".join(str(self.below(10)) if c.isdigit() else chr(self.below(26) + (65 if c.isupper() else 97)) if c.isascii() and c.isalpha() else c
                       for c in text)


def _luhn_digit(digits: str) -> int:
    doubled = [int(d) * 2 for d in digits[::-1][::2]]
    return -(sum(d - 9 * (d > 9) for d in doubled) + sum(map(int, digits[::-1][1::2]))) % 10


def _iban_checked(value: str) -> str:
    number = int("".join(str(int(c, 36)) for c in value[4:] + value[:2] + "00"))
    return f"{value[:2]}{98 - number % 97:02d}{value[4:]}"


def surrogate(key: bytes, kind: str, name: str, attempt: int = 0) -> str:
    """The replacement for the entity ``name`` (as :func:`identity` gives it); each ``attempt`` gives another.

    From the eighth attempt on the format widens by a character, so that kinds
    with few values do not run out; given names become double names from the third on.
    """
    draw, wide = _Draw(key, kind, name, attempt), attempt // 8
    if kind == "email":
        local, _, host = name.partition("@")
        labels = host.split(".")
        return ".".join([draw.like(local + "x" * wide) + "@" + draw.like(labels[0]), "example", labels[-1] if labels[-1] in ("org", "net") else "com"])
    if kind == "ip":
        spans = {1: (1, 9), 2: (10, 90), 3: (100, 156)}
        while True:
            lows = [spans[min(3, len(part) + wide)] for part in name.split(".")]
            made = ".".join(str(low + draw.below(size)) for low, size in lows)
            if ipaddress.ip_address(made).is_global or wide > 3 or not ipaddress.ip_address(name).is_global:
                return made
    if kind == "card":
        body = name[0] + draw.like(name[1:-1] + "0" * wide)
        digit = _luhn_digit(body)
        return body + str(digit if _luhn_digit(name[:-1]) == int(name[-1]) else (digit + 1 + draw.below(9)) % 10)
    if kind == "iban":
        return _iban_checked(name[:4] + draw.like(name[4:] + "0" * wide))
    if kind in ("phone", "ssn"):
        code = _COUNTRY.match(name)[0] if name[0] == "+" else ""
        return code + draw.like(name[len(code):] + "0" * wide)
    part, gender = kind.split(":")
    script = script_of(name)
    side = gender if gender in "mf" else "mf"[draw.below(2)]
    if part == "given":
        own = re.split("[- ]", name)
        names = [n for n in GIVEN[script, side] if n not in own]
        return "-".join(names[draw.below(len(names))] for _ in range(1 + attempt // 3))
    made = "".join(SYLLABLES[script][draw.below(len(SYLLABLES[script]))] for _ in range(3 + wide)) + ENDINGS[script][side == "f"]
    return made.capitalize()


def fitted(kind: str, made: str, value: str) -> str:
    """The surrogate in the dress of one mention: its punctuation and capitals."""
    if kind in ("card", "phone", "iban", "ssn"):
        rest = iter(made.lstrip("+"))
        return "".join(next(rest, "") if c.isalnum() else c for c in value) + "".join(rest)
    return made.upper() if len(value) > 1 and value.isupper() and ":" in kind else made


def text_keys(text: str = "text") -> dict:
    """128 bits that stand for a text in joins."""
    return {"_key": F.xxhash64(text), "_key2": F.xxhash64(F.lit(1), text)}


def entities_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """(_key, _key2, entities) of the texts that hold personal data, once per text or oftener."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string()), ("name", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 2):
            texts = batch.column(2)
            # A word decides whether its text is searched, so each distinct word is looked at once.
            offsets, codes, vocabulary = split_words(texts)
            hint = np.fromiter((_HINT.search(w) is not None for w in vocabulary), bool, len(vocabulary))
            hinted = np.concatenate(([0], np.cumsum(hint[codes])))
            rows, found = [], []
            for i in np.flatnonzero(hinted[offsets[1:]] > hinted[offsets[:-1]]):
                entities = named_entities(texts[i].as_py())
                if entities:
                    rows.append(i)
                    found.append(entities)
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(rows, pa.int64())) for c in (0, 1)] + [pa.array(found, kind)],
                                             names=["_key", "_key2", "entities"])

    return docs.select(*[c.alias(k) for k, c in text_keys(text).items()], text).mapInArrow(
        scan, "_key bigint, _key2 bigint, entities array<struct<start:int,end:int,kind:string,value:string,name:string>>")


def distinct_surrogates(entities: DataFrame, key: bytes, rounds: int = 64) -> DataFrame:
    """(kind, name, surrogate) for a table of distinct (kind, name).

    No two names of a kind share a surrogate, and none is another entity's
    original.  Given names are few, so theirs differ among people of one surname
    only, whose own surrogate tells them from all others.  Names that clash draw
    again, round by round; the first name in order keeps what it has, and settled
    names are never changed.
    """
    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["surrogate"] = [surrogate(key, k, n, a) for k, n, a in zip(frame["kind"], frame["name"], frame["attempt"])]
            yield frame

    # Names compete across genders: a surrogate must not name both a man and a woman of the originals.
    family = F.concat(F.split("kind", ":")[0], F.regexp_extract("name", " .*", 0))
    originals = entities.select(family.alias("_family"), F.col("name").alias("surrogate")).distinct()
    settled, open_ = None, entities.withColumn("attempt", F.lit(0))
    for _ in range(rounds):
        drawn = stored(open_.select("kind", "name", "attempt").mapInPandas(draw, "kind string, name string, attempt int, surrogate string")
                       .withColumn("_family", family))
        first = F.row_number().over(Window.partitionBy("_family", "surrogate").orderBy("name", "kind")) == 1
        judged = drawn.withColumn("_first", first)
        taken = originals if settled is None else originals.unionByName(settled.select("_family", "surrogate"))
        taken = taken.distinct().withColumn("_taken", F.lit(True))
        judged = stored(judged.join(taken, ["_family", "surrogate"], "left")
                        .withColumn("_ok", F.col("_first") & F.col("_taken").isNull()).drop("_first", "_taken"))
        good = judged.where("_ok").select("kind", "name", "surrogate", "_family")
        settled = good if settled is None else settled.unionByName(good)
        open_ = judged.where("NOT _ok").withColumn("attempt", F.col("attempt") + 1)
        if open_.isEmpty():
            return settled.drop("_family")
    raise RuntimeError(f"some entities still clash after {rounds} rounds")


def replace_personal_data(docs: DataFrame, key: bytes, text: str = "text", broadcast_entities: int = 500_000) -> DataFrame:
    """``docs`` with surrogates in ``text`` and ``n_entities``, the number of replacements in it.

    Null and empty texts stay as they are.  Replacements are worked out once
    per distinct text that holds personal data and joined back by text: by
    broadcast while they are measured to be few, by a shuffle beyond that.
    """
    found = stored(entities_of(docs, text).dropDuplicates(["_key", "_key2"]))
    mentions = found.select("_key", "_key2", F.explode("entities").alias("e")).select("_key", "_key2", "e.*")
    names = stored(distinct_surrogates(stored(mentions.select("kind", "name").distinct()), key))
    spans = stored(mentions.join(names, ["kind", "name"]).groupBy("_key", "_key2").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "kind", "value", "surrogate"))).alias("_spans")))
    few = (spans.agg(F.sum(F.size("_spans"))).first()[0] or 0) <= broadcast_entities

    @F.arrow_udf("string")
    def spliced(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, changes in zip(texts.to_pylist(), spans.to_pylist()):
            if value is not None:
                parts, at = [], 0
                for s in changes:
                    parts += value[at:s["start"]], fitted(s["kind"], s["surrogate"], s["value"])
                    at = s["end"]
                value = "".join([*parts, value[at:]])
            out.append(value)
        return pa.array(out, pa.string())

    names_kept = [c for c in docs.columns if c != "n_entities"]
    keyed = docs.select(F.struct(*names_kept).alias("_doc"), *[c.alias(k) for k, c in text_keys(text).items()])
    joined = keyed.join(F.broadcast(spans) if few else spans, ["_key", "_key2"], "left")
    old = F.col("_doc")[text]
    new = F.coalesce(spliced(F.when(F.col("_spans").isNotNull(), old), "_spans"), old)
    return joined.select(*[new.alias(c) if c == text else F.col("_doc")[c].alias(c) for c in names_kept],
                         F.coalesce(F.size("_spans"), F.lit(0)).cast("int").alias("n_entities"))


#: For trials and tests.  Pass a secret of your own for data that leaves the house.
EXAMPLE_KEY = b"example key, not secret"


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: bytes = EXAMPLE_KEY) -> DataFrame:
    """Every document with its personal data replaced, and how many replacements it has."""
    return remeasured(replace_personal_data(read_table(spark, data_dir, "documents"), key))


def remeasured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with texts that were changed."""
    return docs.withColumn("n_chars", F.when(F.col("n_entities") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
