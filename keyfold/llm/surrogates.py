"""Replaces personal data with keyed surrogates of the same type and format.

E-mail addresses, phone numbers, card numbers and IP addresses are found by
pattern.  Names are found where a title or an introduction announces them or
an e-mail address of the text spells them out, and then wherever the text repeats
one of their words.  A surrogate is computed from a secret key and the entity
itself, so the same entity gets the same surrogate in every document, however
it is written, and nothing can be turned back without the key.  Digits replace
digits and letters replace letters; names are replaced word by word and keep
their script and, by the title, their gender.

Two entities may draw the same surrogate, or one that is another real
entity.  Those are found by comparing all distinct entities, and draw again until
none is left.  Only these exceptions are sent to the documents that hold them.
"""

from __future__ import annotations

import hashlib
import heapq
import hmac
import re
import secrets
import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.documents import read_documents, small_side
from keyfold.session import ensure_checkpoint_dir, ship_with_tasks

#: Session setting with the secret key of the surrogates.
KEY_SETTING = "spark.keyfold.surrogates.key"

MALE_TITLES = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Letters of e-mail addresses beyond ASCII: accented Latin, combining accents, Greek and Cyrillic.
_MORE = "\u00c0-\u024f\u0300-\u03ff\u0400-\u04ff"
_GAP = "[ ./\u00a0\u2009\u202f\u2011-]"
_DIGIT = rf"(?:{_GAP}?\(?\d\)?)"
_TRUNK = rf"(?:{_GAP}?\(0\))?"
#: After + or 00: plans of fixed length first, so that a number that follows is not taken in; then 8 to 15 digits.
_ABROAD = (rf"(?:1{_DIGIT}{{10}}|7{_DIGIT}{{10}}|3[34]{_TRUNK}{_DIGIT}{{9}}|44{_TRUNK}{_DIGIT}{{10}}"
           rf"|[1-9]\d{{0,2}}{_TRUNK}{_DIGIT}{{7,14}})(?!\w)")
_FRENCH = rf"0[1-9](?:{_GAP}\d\d){{4}}"
_AT_HOME = "|".join((
    _FRENCH,
    rf"0[1-9]\d{{8,10}}|\(?0[1-9]\d{{1,3}}\)?{_GAP}?(?:\d{{5,8}}|\d{{2,4}}(?:{_GAP}\d{{2,5}}){{1,3}})",  # with a trunk 0, as in German
    rf"8{_GAP}?\(?\d{{3}}\)?{_GAP}?\d{{3}}{_GAP}?\d\d{_GAP}?\d\d|\(\d{{3}}\) ?\d{{3}}-\d\d-\d\d",  # Russian
    rf"[6-9]\d\d(?:{_GAP}\d\d){{3}}|[89]\d{_GAP}\d{{3}}{_GAP}\d\d{_GAP}\d\d",  # Spanish
    r"(?:1[ .-])?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}"))
NUMBERED = re.compile(
    rf"(?P<email>(?<![\w.+{_MORE}-])[\w{_MORE}][\w.%+{_MORE}-]*@[A-Za-z0-9{_MORE}-]+(?:\.[A-Za-z0-9{_MORE}-]+)+)"
    rf"|(?P<ip>(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\w.]*\d))"
    r"|(?P<card>(?<![\w+.-])(?:[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|3\d{3}[ -]\d{6}[ -]\d{4,5}|2\d{3}(?:[ -]?\d{4}){3})(?!\w))"
    rf"|(?P<phone>(?<!\w)\+{_ABROAD}|(?<![\w.+-])(?:00(?=[1-9]\d{{0,2}}{_GAP}){_ABROAD}|(?:{_AT_HOME})(?!\w)))", re.A)
#: Country codes of two digits; 1 and 7 have one, all others three.
TWO_DIGIT_CODES = re.compile("2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")
#: What people say before their name, in the languages of the titles.
INTRODUCTIONS = ("my name is", "My name is", "mein Name ist", "Mein Name ist", "ich heiße", "Ich heiße", "je m'appelle",
                 "Je m'appelle", "me llamo", "Me llamo", "mi nombre es", "Mi nombre es", "меня зовут", "Меня зовут")
_NAME = r"[^\W\d_a-zà-ÿа-яё][^\W\d_]+"
NAME_WORD = re.compile(rf"(?<!\w){_NAME}")
ANNOUNCED = re.compile(rf"\b(?:(?P<title>{'|'.join(MALE_TITLES + FEMALE_TITLES)})\b\.?|{'|'.join(INTRODUCTIONS)}) "
                       rf"(?P<name>{_NAME}(?: {_NAME})?)")
PAIR = re.compile(rf"(?<!\w)(?=({_NAME}) ({_NAME}))")
#: An e-mail address that starts with two words.
SPELLED_OUT = re.compile(r"([^\W\d_]{2,})[._-]([^\W\d_]{2,})@")
#: Only text around these characters is searched for the numbered kinds.
HINT = re.compile(r"[@0-9]")
HINTED = re.compile(r"(?<!\S)[^\s@0-9]*+[@0-9]\S*(?:\s[^\s@0-9]*+[@0-9]\S*)*")

#: Syllables that surrogate names are made of, and endings by gender, for each script.
SYLLABLES = {"latin": "ba be da do ka ke la le li lo ma me mi na ne no ra re ri ro sa se ta te ti to va ve vi".split(),
             "cyrillic": "ба бе да до ка ке ла ле ли ло ма ме ми на не но ра ре ри ро са се та те ти то ва ве ви".split()}
ENDINGS = {("latin", "f"): "na", ("latin", "m"): "n", ("latin", "n"): "",
           ("cyrillic", "f"): "на", ("cyrillic", "m"): "н", ("cyrillic", "n"): ""}


def _numbered(text: str) -> list[re.Match]:
    """All mentions but names, in order."""
    if not HINT.search(text):
        return []
    return [m for part in HINTED.finditer(text) for m in NUMBERED.finditer(text, *part.span())
            if not (m["card"] and re.fullmatch(r"2\d{15}", m["card"])) or m["card"][-1] == str(_luhn(m["card"][:-1]))]


def _name_words(text: str, emails: list[str]) -> dict[str, str]:
    """The words of the names in the text with their kind; a word keeps the first gender that a title gives it."""
    words = {}
    if any(sign in text for sign in MALE_TITLES + FEMALE_TITLES + INTRODUCTIONS):
        for m in ANNOUNCED.finditer(text):
            kind = "name-n" if m["title"] is None else "name-m" if m["title"] in MALE_TITLES else "name-f"
            for word in m["name"].split(" "):
                if words.get(word, "name-n") == "name-n":
                    words[word] = kind
    spelled = {m.groups() for m in map(SPELLED_OUT.match, emails) if m}
    if spelled:
        for m in PAIR.finditer(text):
            first, last = m.groups()
            if (first.lower(), last.lower()) in spelled or (last.lower(), first.lower()) in spelled:
                words.setdefault(first, "name-n")
                words.setdefault(last, "name-n")
    return {word: kind for word, kind in words.items() if word not in MALE_TITLES + FEMALE_TITLES}


def _phone(mention: str) -> str:
    """The number without layout: with + and country code if that is known, North American ones as ten digits."""
    digits = re.sub(r"\D", "", mention.replace("(0)", ""))
    if mention[0] != "+" and digits.startswith("00"):
        mention, digits = "+", digits[2:]
    if len(digits) == 11 and digits[0] == "1":
        return digits[1:]  # the same number with and without its country code
    if mention[0] == "+":
        return "+" + digits
    if re.fullmatch(_FRENCH, mention):
        return "+33" + digits[1:]
    if len(digits) == 11 and digits[0] == "8":
        return "+7" + digits[1:]
    return "+34" + digits if len(digits) == 9 and digits[0] in "6789" else digits


def _country_code(phone: str) -> str:
    """The + and country code that a number without layout starts with, if any."""
    if phone[0] != "+":
        return ""
    return phone[:2 if phone[1] in "17" else 3 if TWO_DIGIT_CODES.match(phone, 1) else 4]


def entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, entity) of every mention in order; the entity is its form without layout."""
    found = []
    for m in _numbered(text):
        kind = m.lastgroup
        entity = m[kind]
        if kind == "email":
            entity = unicodedata.normalize("NFC", entity).lower()
        elif kind == "phone":
            entity = _phone(entity)
        elif kind == "card":
            entity = re.sub(r"\D", "", entity)
        found.append((*m.span(), kind, entity))
    names = _name_words(text, [entity for _, _, kind, entity in found if kind == "email"])
    words = [(*m.span(), names[m[0]], m[0]) for m in NAME_WORD.finditer(text) if m[0] in names] if names else []
    last = 0
    for mention in heapq.merge(found, words):
        if mention[0] >= last:  # a name inside an address is part of the address
            yield mention
            last = mention[1]


def _numbers(key: bytes, kind: str, entity: str, draw: int) -> Iterator[int]:
    """An endless keyed stream of numbers below 2^32."""
    counter = 0
    while True:
        block = hmac.new(key, f"{kind}|{draw}|{counter}|{entity}".encode(), hashlib.sha256).digest()
        yield from (int.from_bytes(block[i:i + 4], "big") for i in range(0, 32, 4))
        counter += 1


def _luhn(digits: str) -> int:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -total % 10


def surrogate(key: bytes, kind: str, entity: str, draw: int = 0) -> str:
    """The entity's stand-in, in the same layout-free form."""
    numbers = _numbers(key, kind, entity, draw)
    if kind == "ip":
        return ".".join(str(next(numbers) % 254 + 1) for _ in range(4))
    if kind == "email":
        at = entity.rindex(".")  # the top-level domain stays
        return "".join(chr(97 + next(numbers) % 26) if c.isalpha() else str(next(numbers) % 10) if c.isdigit() else c
                       for c in entity[:at]) + entity[at:]
    if kind.startswith("name"):
        script = "cyrillic" if re.search("[а-яё]", entity, re.I) else "latin"
        syllables = SYLLABLES[script]
        # Every new draw is longer, so there are enough names however many people the corpus has.
        return "".join(syllables[next(numbers) % len(syllables)] for _ in range(3 + draw)).capitalize() + ENDINGS[script, kind[-1]]
    if kind == "phone" and entity[0] == "+":
        kept = len(_country_code(entity)) + 1  # the first digit tells mobile numbers from others
        return entity[:kept] + "".join(str(next(numbers) % 10) for _ in entity[kept:])
    digits = "".join(str(next(numbers) % 10) for _ in entity)
    if kind == "card":
        digits = entity[0] + digits[1:]
        return digits[:-1] + str(_luhn(digits[:-1])) if entity[-1] == str(_luhn(entity[:-1])) else digits
    first = str(2 + next(numbers) % 8)
    return "0" + first + digits[2:] if entity[0] == "0" else first + digits[1:]


def _laid_out(mention: str, stand_in: str) -> str:
    """The stand-in's digits in the layout of the mention; a country code stays."""
    stand_in = stand_in[len(_country_code(stand_in)):]
    places = [i for i, c in enumerate(mention.replace("(0)", "( )")) if c.isdigit()][-len(stand_in):]
    out = list(mention)
    for i, digit in zip(places, stand_in, strict=True):
        out[i] = digit
    return "".join(out)


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, kind, entity) for i, text in enumerate(batch.column(1))
                for kind, entity in {e[2:] for e in entities(text.as_py() or "")}]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array([r[0] for r in rows], pa.int32())), pa.array([r[1] for r in rows], pa.string()),
             pa.array([r[2] for r in rows], pa.string())], names=["doc", "kind", "entity"])


def _drawn(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [surrogate(key, *row) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], names=["kind", "entity", "draw", "made"])

    return run


def _draws(mentions: DataFrame, key: bytes) -> DataFrame:
    """(kind, entity, draw) of the entities whose first surrogate was taken.

    Of entities with one surrogate the first keeps it, unless it is itself an entity of the text.
    """
    known = mentions.select("kind", "entity").distinct().checkpoint()
    schema = "kind string, entity string, draw int, made string"
    made = known.withColumn("draw", F.lit(0)).mapInArrow(_drawn(key), schema).checkpoint()
    real = known.select("kind", F.col("entity").alias("made"), F.lit(True).alias("real"))
    while True:
        keeps = made.groupBy("kind", "made").agg(F.min(F.struct(-F.col("draw"), "entity")).getField("entity").alias("keeper"),
                                                 F.count(F.lit(1)).alias("n"))
        taken = (keeps.join(real, ["kind", "made"], "left").where((F.col("n") > 1) | F.col("real"))
                 .select("kind", "made", F.when(F.col("real").isNull(), F.col("keeper")).alias("keeper")))
        again = (made.join(taken, ["kind", "made"]).where(~F.col("entity").eqNullSafe(F.col("keeper")))
                 .select("kind", "entity", (F.col("draw") + 1).cast("int").alias("draw")).checkpoint())
        if again.isEmpty():
            return made.where("draw > 0").select("kind", "entity", "draw")
        made = (made.join(again.select("kind", "entity"), ["kind", "entity"], "left_anti").select(*made.columns)
                .union(again.mapInArrow(_drawn(key), schema)).checkpoint())


def _replaced(key: bytes):
    """Adds the rewritten text and the number of replaced mentions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, draws in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                special = {(d["kind"], d["entity"]): d["draw"] for d in draws or []}
                parts, last, n = [], 0, 0
                for start, end, kind, entity in entities(text or ""):
                    made = surrogate(key, kind, entity, special.get((kind, entity), 0))
                    made = _laid_out(text[start:end], made) if kind in ("phone", "card") else made
                    parts += [text[last:start], made]
                    last, n = end, n + 1
                texts.append(text if text is None else "".join(parts) + text[last:])
                counts.append(n)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(counts, pa.int32()), *batch.columns[2:]],
                                             names=["text", "replaced", *batch.schema.names[2:]])

    return run


def pseudonymize(documents: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """The documents with every detected entity replaced, and ``replaced``, the number of mentions.

    All other columns stay as they are; null and empty texts stay too.  Keep
    the key secret, and use one key for all corpora that must agree.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    ship_with_tasks(sys.modules[__name__])
    mentions = documents.select(F.xxhash64(text_column).alias("doc"), F.col(text_column).alias("text")).mapInArrow(
        _mentions, "doc long, kind string, entity string").checkpoint()
    special = (mentions.join(_draws(mentions, key), ["kind", "entity"]).groupBy("doc")
               .agg(F.collect_set(F.struct("kind", "entity", "draw")).alias("draws")).checkpoint())
    others = [c for c in documents.columns if c not in (text_column, "replaced")]
    rest = F.struct(*others) if others else F.lit(0)
    rows = (documents.select(F.col(text_column).alias("text"), F.xxhash64(text_column).alias("doc"), rest.alias("rest"))
            .join(small_side(special, 200), "doc", "left").select("text", "draws", "rest"))
    kept = rows.schema["rest"].dataType.simpleString()
    made = rows.mapInArrow(_replaced(key), f"text string, replaced int, rest {kept}")
    return made.select(*[F.col("text").alias(c) if c == text_column else F.col("rest").getField(c).alias(c)
                         for c in documents.columns if c != "replaced"], "replaced")


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table with surrogates for personal data.

    The key is the session's ``KEY_SETTING``.  Without it every run draws a new
    one that is stored nowhere: surrogates then agree within the run only, and
    nobody can test guesses against them.
    """
    key = spark.conf.get(KEY_SETTING, None)
    return pseudonymize(read_documents(spark, tables_dir), key.encode() if key else secrets.token_bytes(32))
