"""Personal data replaced by consistent surrogates.

Every detected entity is replaced by a value of its own kind that is drawn
with a secret key: digits by digits, letters by letters of the same script and
case, people by names of the same gender and script, account numbers by
numbers that keep a valid check digit. The same entity gets the same surrogate
in every document, also where it is written with other spacing or case, and a
family name keeps its surrogate with every title and given name. One full name
under titles of different gender stands for different people. Surrogates are
checked over the whole corpus: where two entities would share one, or one would
equal a real entity, the later entity is drawn again until all differ.

People are found by a title before their name, and from there on in the whole
document: every capitalised word equal to a part of a found name is taken for it.
Not found are people who have no title anywhere in the document, names after a
particle in lower case ('Mr van Dam'), names in inflected forms, postal addresses,
and secrets that have neither a label nor a known prefix. A labelled secret without
quotes is found if it holds a digit.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.tables import beside, read, short_batches, written

# Titles before names, with the gender they tell; "" tells none.
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "", "Prof": "",
    "Herr": "m", "Herrn": "m", "Frau": "f", "Monsieur": "m", "Madame": "f", "Mademoiselle": "f",
    "Mme": "f", "Mlle": "f", "Señor": "m", "Señora": "f", "Señorita": "f", "Sr": "m", "Sra": "f",
    "Господин": "m", "Госпожа": "f", "Κύριος": "m", "Κυρία": "f",
}
# Given names by script and gender; "" holds names used by all.
GIVEN = {
    ("LATIN", "m"): "Adam Anton Bruno David Emil Felix Hugo Jonas Leo Lucas Martin Oscar Paul Simon Theo",
    ("LATIN", "f"): "Alice Anna Clara Diana Elena Emma Eva Julia Laura Lena Maria Nina Olivia Sara Sofia",
    ("LATIN", ""): "Alex Andrea Charlie Dominique Kim Maxime Noa Robin Sam Sascha",
    ("CYRILLIC", "m"): "Андрей Борис Виктор Денис Иван Максим Олег Павел Роман Юрий",
    ("CYRILLIC", "f"): "Алина Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия",
    ("CYRILLIC", ""): "Женя Саша Слава Валя",
    ("GREEK", "m"): "Αλέξης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος",
    ("GREEK", "f"): "Άννα Ελένη Ειρήνη Κατερίνα Μαρία Σοφία",
    ("GREEK", ""): "Αδαμαντία Φώτης",
}
# Syllables that family names are made of.
SYLLABLES = {
    "LATIN": "ba del fen gor hal jun kel lor man nes pol ros sel tam vin wes",
    "CYRILLIC": "бор вел гор дан зор кал лев мир нов пет рад сав тих фед",
    "GREEK": "βα γε δη κα λα μα νι πα ρο στα τρι φα",
}
VOWELS, CONSONANTS = "aeiou", "bcdfghjklmnprstvwz"
LETTERS = {"CYRILLIC": "абвгдезиклмнопрстуф", "GREEK": "αβγδεζηθικλμνξοπρστυφ"}

INITIAL = r"[^\W\d_]\. ?"
NAME = r"[^\W\d_](?:[^\W\d_]|['’-](?=[^\W\d_]))+"
TITLE = rf"\b(?:{'|'.join(TITLES)})\b\.?"
LABEL = r"(?:passw(?:or)?d|passphrase|pwd|token|secret|(?:api|access|secret|private)[ _-]?key)"
ENTITY = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]+@[^\W_](?:[\w-]*[^\W_])?(?:\.[^\W_](?:[\w-]*[^\W_])?)+)"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    rf"|(?=[pPtTsSaA])(?i:(?P<label>{LABEL})[\"']?\s*(?:=>|:=|[:=])\s*)"
    r"(?:[\"'](?P<quoted>[^\"'\n]{6,200}(?=[\"'])|[^\"'\s]{6,})|(?P<bare>(?=[^\s\"',;]*\d)[^\s\"',;()<>&]{6,}))"
    r"|(?P<secret>(?<!\w)(?:AKIA|ASIA)[0-9A-Z]{16}(?!\w)|(?<!\w)gh[pousr]_\w{30,}|(?<!\w)sk-[\w-]{20,})"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?!\w))"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,5}){2,5}(?!\w)"
    r"|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<account>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    rf"|(?P<title>(?:{TITLE}\s+)+)(?:{INITIAL})*(?P<person>{NAME}(?: {NAME}| (?:{INITIAL})+{NAME}){{0,2}})")
#: Texts without a match of this hold no entity.
HINT = re.compile(rf"@|\d\D?\d\D?\d|AKIA|ASIA|gh[pousr]_|sk-|(?=[pPtTsSaA])(?i:{LABEL})|{TITLE}")
KEY_SETTING = "seatwise.surrogates.key"
LETTERS_ONLY = re.compile(r"[^\W\d_]+")


def entities(text: str | None) -> list[tuple[int, int, str]]:
    """Start, end and kind of the entities in a text, in order."""
    return [(start, end, kind) for start, end, kind, _ in spans(text)]


def spans(text: str | None) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of the entities in a text, in order. The value of
    a person is the name that the text gives with a title, also where only a part of
    it stands."""
    if not text or not HINT.search(text):
        return []
    found, people = [], {}
    for match in ENTITY.finditer(text):
        kind = match.lastgroup
        start, end = match.span(kind)
        if kind in ("quoted", "bare"):
            kind = "secret"
        if kind == "person":
            words = match[kind].split(" ")
            words = words[:next((i for i, w in enumerate(words) if not w[0].isupper()), len(words))]
            while words and words[-1].endswith("."):
                words.pop()
            name = re.sub(r"['’]s$", "", " ".join(words))
            if not name:
                continue
            end = start + len(name)
            kind += "_" + max(TITLES[t] for t in LETTERS_ONLY.findall(match["title"]))
            people.setdefault(name.lower(), (kind, name))
        found.append((start, end, kind, text[start:end]))
    return sorted(found + _mentions(text, found, people)) if people else found


def _mentions(text: str, found: list, people: dict[str, tuple[str, str]]) -> list:
    """Where names of ``people``, whole or in part, stand outside the spans found.
    A whole name goes before a family name, and that before a given name."""
    parts = dict(people)
    for at in (-1, 0, 1):
        for name, person in people.items():
            words = name.split(" ")
            for word in words[-1:] if at < 0 else words[at:-1]:
                if not word.endswith("."):
                    parts.setdefault(word, person)
    starts = {}
    for part in sorted(parts, key=len, reverse=True):
        starts.setdefault(LETTERS_ONLY.match(part)[0], []).append(part)
    more, at, taken = [], 0, iter([*found, (len(text), len(text))])
    begin, after = next(taken)[:2]
    for run in LETTERS_ONLY.finditer(text):
        start = run.start()
        while start >= after and after < len(text):
            begin, after = next(taken)[:2]
        if start < at or start >= begin or not text[start].isupper():
            continue
        for part in starts.get(run[0].lower(), ()):
            end = start + len(part)
            if end <= begin and text[start:end].lower() == part and not text[end:end + 1].isalpha():
                more.append((start, end, *parts[part]))
                at = end
                break
    return more


def _script(word: str) -> str:
    script = unicodedata.name(word[0], "").split(" ")[0]
    return script if script in SYLLABLES else "LATIN"


def canonical(kind: str, value: str) -> str:
    """One form for all ways of writing an entity. The surrogate of this form is
    the same form of the surrogate of every way of writing."""
    if kind in ("phone", "account", "iban", "ssn"):
        return "+" * value.startswith("+") + re.sub(r"[\W_]", "", value)
    return value if kind in ("ip", "secret") else value.lower()


def named(kind: str, value: str) -> list[tuple[str, str]]:
    """Kind and canonical value of what gets a surrogate of its own. A person's
    family name does, whatever the title; given names do within their family."""
    value = canonical(kind, value)
    if not kind.startswith("person"):
        return [(kind, value)]
    given, _, family = value.rpartition(" ")
    return [("family", family)] + [("given" + kind[6:], value)] * bool(given)


class _Draw:
    """A keyed stream of numbers for one entity and attempt."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        seed = hmac.new(key, f"{kind}\0{attempt}\0{value}".encode(), hashlib.sha256).digest()
        self.left = int.from_bytes(hashlib.shake_256(seed).digest(32 + 2 * len(value)), "big")

    def __call__(self, n: int) -> int:
        self.left, k = divmod(self.left, n)
        return k

    def like(self, text: str) -> str:
        """Signs of the same classes as ``text``; other signs stay."""
        return "".join(map(self.sign, text))

    def sign(self, c: str) -> str:
        if c.isdigit():
            return chr(ord(c) - int(c) + self(10)) if c.isdecimal() else c
        if not c.isalpha():
            return c
        lower = c.lower()
        letters = LETTERS.get(_script(c)) or (VOWELS if lower in VOWELS else CONSONANTS)
        new = letters[self(len(letters))]
        return new.upper() if c.isupper() else new


def _check_sum(digits: str) -> int:
    """Luhn sum modulo 10; 0 for a valid account number."""
    turned = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in turned) % 10


def _iban_rest(value: str) -> int:
    """The remainder by 97 that an IBAN's check digits settle; 1 for a valid one."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of an entity at the given attempt, in the form of ``value``.
    Later attempts lengthen names, addresses, phone numbers and secrets, so that
    short ones don't run out."""
    draw = _Draw(key, kind, canonical(kind, value), attempt)
    longer = attempt // 4
    if kind == "email":
        local, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        site = _Draw(key, "domain", host.lower(), 0).like(host)
        return f"{draw.like(local + 'x' * longer)}@{site}.{top}"
    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind == "iban":
        new = value[:2] + draw.like(value[2:])
        if _iban_rest(canonical(kind, value)) != 1:
            return new
        open_ = new[:2] + "00" + new[4:]
        return f"{new[:2]}{98 - _iban_rest(canonical(kind, open_)):02d}{new[4:]}"
    if kind == "secret" and value[:4] in ("AKIA", "ASIA"):
        return value[:4] + draw.like(value[4:])
    if kind == "secret" and re.fullmatch(r"[0-9a-f]+", value):
        return "".join("0123456789abcdef"[draw(16)] for _ in value + "0" * longer)
    if kind == "secret":
        return draw.like(value + "x" * longer)
    if kind == "account":
        new, digits = draw.like(value[:-1]), canonical(kind, value)
        if _check_sum(digits):
            return new + draw.like(value[-1])
        start = canonical(kind, new)
        return new + next(d for d in "0123456789" if not _check_sum(start + d))
    if kind == "family":
        parts = SYLLABLES[_script(value)].split()
        return _cased("".join(parts[draw(len(parts))] for _ in range(4 + attempt)), value)
    if kind.startswith("given"):
        # The family name stays here: given names need to differ within a family only.
        *given, family = value.split(" ")
        own = canonical(kind, value).split(" ")
        names = [n for n in GIVEN[_script(value), kind[6:]].split() if n.lower() not in own]
        new = [draw.like(word) if word.endswith(".") else
               _cased("-".join(names[draw(len(names))] for _ in range(1 + longer)), word) for word in given]
        return " ".join([*new, family])
    if kind == "phone":
        kept = 2 * value.startswith("+")
        return value[:kept] + draw.like(value[kept:] + "0" * longer)
    return draw.like(value)


def _cased(new: str, word: str) -> str:
    return new.upper() if word.isupper() else new.lower() if word.islower() else new.title()


def replacement(key: bytes, kind: str, value: str, written: str, attempts: dict[str, int]) -> str:
    """What replaces ``written``, which is an entity or a part of a person's name.
    ``attempts`` holds those above 0 by kind and canonical value, with a zero byte
    between."""
    def settled(kind: str, plain: str, form: str) -> str:
        return surrogate(key, kind, form, attempts.get(f"{kind}\0{plain}", 0))

    (first, plain), *given = named(kind, value)
    if not kind.startswith("person"):
        return settled(first, plain, written)
    new = {}
    for k, v in given:
        new = dict(zip(v.split(" ")[:-1], settled(k, v, value).split(" ")))
    return " ".join([settled(first, plain, word) if word.lower() == plain else _cased(new[word.lower()], word)
                     for word in written.split(" ")])


def _new_value(key: bytes):
    @F.pandas_udf("string")
    def drawn(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, k, v, a) for k, v, a in zip(kinds, values, attempts)],
                         dtype=object)

    return drawn("kind", "value", "attempt")


def distinct_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """``(kind, value, attempt, surrogate)`` for distinct canonical entities, such
    that no two share a surrogate and none equals an entity; given names may equal
    those of other families. Of entities that draw the
    same one, the one with fewer attempts keeps it, then the smaller."""
    known = written(found.select("kind", "value").distinct(), "entities")
    drawn = written(known.withColumn("attempt", F.lit(0)).withColumn("surrogate", _new_value(key)),
                    "surrogates")
    while True:
        owner = drawn.groupBy("surrogate").agg(
            F.min(F.struct("attempt", "kind", "value")).alias("owner"), F.count("*").alias("n"))
        shared = owner.where("n > 1").select("surrogate", "owner")
        real = known.where(~F.col("kind").startswith("given")).select(F.col("value").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        own = F.struct("attempt", "kind", "value")
        judged = written(
            drawn.join(shared, "surrogate", "left").join(real, "surrogate", "left")
            .withColumn("again", F.coalesce("real", F.lit(False))
                        | (F.col("owner").isNotNull() & (F.col("owner") != own))), "surrogates")
        if not judged.where("again").count():
            return drawn
        drawn = written(
            judged.where("again").withColumn("attempt", F.col("attempt") + 1)
            .withColumn("surrogate", _new_value(key)).select(drawn.columns)
            .unionByName(judged.where("not again").select(drawn.columns)), "surrogates")


def with_surrogates(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with every detected entity in ``text_col`` replaced and a new
    column ``n_entities`` with their number; a column of that name is replaced.

    A null text stays null and an empty one empty, with 0 entities. Repeated
    rows get equal texts. Other columns pass through.
    """
    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def detect(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": v} for k, v in
                           {e for _, _, kind, value in spans(t) for e in named(kind, value)}]
                          for t in texts], dtype=object)

    short_batches(docs.sparkSession)
    text_key = F.xxhash64(text_col)
    found = written(docs.select(text_key.alias("_text_key"), detect(text_col).alias("e"))
                    .select("_text_key", F.inline("e")).distinct(), "occurrences")
    redrawn = distinct_surrogates(found, key).where("attempt > 0")
    changes = written(found.join(redrawn, ["kind", "value"]).groupBy("_text_key").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws("\0", "kind", "value"), "attempt")))
        .alias("_redrawn")), "redrawn")

    @F.pandas_udf("text string, n int")
    def replace(texts: pd.Series, redrawn: pd.Series) -> pd.DataFrame:
        rows = []
        for text, other in zip(texts, redrawn):
            parts, at, found = [], 0, spans(text)
            other = dict(other) if other is not None else {}
            for start, end, kind, value in found:
                parts += text[at:start], replacement(key, kind, value, text[start:end], other)
                at = end
            rows.append(("".join([*parts, text[at:]]) if found else text, len(found)))
        return pd.DataFrame(rows, columns=["text", "n"])

    joined = beside(docs.withColumn("_text_key", text_key), changes, ["_text_key"], "left")
    return (joined.withColumn("_new", replace(text_col, "_redrawn"))
            .withColumn(text_col, F.col("_new.text")).withColumn("n_entities", F.col("_new.n"))
            .select(*[c for c in docs.columns if c != "n_entities"], "n_entities"))


def surrogates_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, by the session's key."""
    return with_surrogates(read(spark, folder, "documents"), secret_key(spark))


def secret_key(spark: SparkSession) -> bytes:
    """The key in the setting ``seatwise.surrogates.key``. Set it to a secret of your
    own to get the same surrogates in every session. A session without one draws a
    random key and keeps it, as a key that others know would let them test guesses."""
    key = spark.conf.get(KEY_SETTING, "")
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key.encode()
