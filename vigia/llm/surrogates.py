"""Replaces personal data in texts by keyed surrogates of the same type and format.

A surrogate is drawn from a keyed hash of the entity's canonical value, so all mentions of one
entity get the same surrogate, whatever their punctuation. Its digits, letters, case and
script follow the mention. Spark then checks the draws: where two entities share a surrogate,
or a surrogate is a value that occurs in the texts, all but the first draw again until no
clash is left. Only those entities have to be looked up when texts are rewritten.
"""

from __future__ import annotations

import hashlib
import ipaddress
import random
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.llm import words
from vigia.session import bounded_broadcast, cut_lineage

_MALE, _FEMALE = "Mr|Herr|Monsieur|Señor|Sr|Господин|Κύριος", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία"
_CAPITAL = r"[^\W\d_a-zà-öø-ÿа-яα-ω]"
# Titles and offices stay: they are no names, and a text has them in other places too.
_TITLE = ("Dr|Prof|Professor|Dipl|Ing|Jr|Sr|Junior|Senior|II|III|IV|President|Chairman|Speaker|Minister|Secretary|Commissioner"
          "|Ambassador|Präsident|Präsidentin|Ministerin|Président|Présidente|Ministre|Commissaire|Presidente|Ministro|Ministra"
          "|Президент|Председатель|Министр|Πρόεδρε|Υπουργέ")
_PARTICLE = (r"(?:(?:[Vv][ao]n|[Dd]e[nr]?|[Dd]el|[Dd]ella|[Dd][aiu]|[Dd]os|[Ll][ae]|[Ll]os|[Tt]e[nr]|vom|zu[mr]?|bin|ibn|al|el)[ -])")
# Letters with apostrophes inside, but without an English ending such as 's.
_LETTERS = r"[^\W\d_]++(?:['’](?!(?:s|d|ll|re|ve|S|D|LL|RE|VE)\b)[^\W\d_]++)*+"
_WORD = rf"(?!(?:{_TITLE})\b)(?={_CAPITAL}['’]?[^\W\d_]){_LETTERS}"
_NAME = rf"{_WORD}(?:-{_LETTERS})*+"
_INITIAL = rf"{_CAPITAL}(?:\.[ -]?| )"
_PLAIN = re.compile(rf"(?<!\w){_WORD}(?!\w)")
_PIECE = re.compile(_LETTERS)
_ENTITY = re.compile("|".join((
    r"(?P<email>(?<![\w.+-])[\w.+-]++@(?:[\w-]+\.)+[A-Za-z]{2,}(?![\w-]))",
    # In configuration files, JSON, YAML and query strings; without quotes only with letters and digits.
    r"(?P<assigned>(?i:passw(?:or)?d|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?(?: {0,3}[:=] {0,3}[\"']|=)"
    r"(?P<value>(?<=\")[^\s\"]{8,}|(?<=')[^\s']{8,}|(?<==)(?=[^\s&;,]*\d)(?=[^\s&;,]*[A-Za-z])[^\s\"'&;,<>()]{8,}))",
    r"(?P<secret>(?<=key = \")[^\s\"]{8,}|(?<![\w])(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?!\w))",
    r"(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d))",
    r"(?P<ip6>(?<![\w:.])(?=[A-Fa-f]{0,3}\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:]))",
    r"(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?!\w))",
    r"(?P<phone>(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-]))",
    r"(?P<national>(?<![\w.-])(?:\d{3}-\d{2}-\d{4}|\d{3}\.\d{3}\.\d{3}-\d{2})(?![\w-]))",
    r"(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))",
    rf"(?P<name>\b(?:(?P<male>{_MALE})|(?:{_FEMALE}))\.? (?:(?:{_TITLE})\.? )*"
    rf"(?P<given>(?:{_INITIAL}|(?!{_PARTICLE}){_NAME} ){{0,3}}){_PARTICLE}*(?P<surname>{_NAME})(?!\w))",
)))

# Every entity holds a digit or one of these, and none goes over a line's end.
_HINT = rf'[0-9@]|AKIA|[a-f]{{32}}|[A-F]{{32}}|= {{0,3}}["\']|(?:{_MALE}|{_FEMALE})\.? '
_LINE_HINT = re.compile(_HINT)

# Names are made of syllables; the last sound of a given name tells its gender.
_INITIALS = {"latin": string.ascii_lowercase, "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω"}
_SOUNDS = {"latin": ("bdfgklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу"), "greek": ("βγδζκλμνπρστ", "αειο")}
_ENDINGS = {"latin": {"male": ("n", "r", "s"), "female": ("la", "na", "ra")},
            "cyrillic": {"male": ("н", "р", "с"), "female": ("ла", "на", "ра")},
            "greek": {"male": ("νος", "ρης", "σης"), "female": ("λα", "να", "ρα")}}

NAMES = ("surname", "male", "female")
MOST_DRAWS = 100  # with half of a format's values free, a billion entities need about 30


def _script(text: str) -> str:
    c = next((c for c in text if c.isalpha()), "a")
    return "cyrillic" if "Ѐ" <= c <= "ӿ" else "greek" if "Ͱ" <= c <= "Ͽ" else "latin"


def _luhn(digits: str) -> int:
    """Sum that is 0 modulo 10 for a valid card number."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _is_ip6(found: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(found))
    except ValueError:
        return False


def _account_check(account: str) -> int:
    """Remainder that is 1 for a valid international bank account number."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _forms(secret: str) -> int:
    """How many secrets have letters, digits and other characters in the same places."""
    return 26 ** sum(map(str.isalpha, secret)) * 10 ** sum(map(str.isdigit, secret))


def _is_mask(secret: str) -> bool:
    """Whether a value such as ``********`` only stands where a secret was."""
    return len(set(secret)) == 1 and not secret[0].isalnum()


def canonical(kind: str, found: str) -> str:
    """The value that all mentions of one entity share."""
    if kind == "phone":
        return re.sub(r"\D", "", found)[-10:]
    if kind in ("card", "national"):
        return re.sub(r"\D", "", found)
    if kind == "iban":
        return found.replace(" ", "")
    if kind == "ip6":
        return str(ipaddress.IPv6Address(found))
    if kind in NAMES:
        return re.sub("['’]", "", found).lower()
    return found if kind == "secret" else found.lower()


def draw(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The surrogate of a canonical value: a function of the key, the value and the attempt alone."""
    rng = random.Random(hashlib.blake2b(f"{attempt}|{kind}|{value}".encode(), key=key).digest())
    word = lambda script, n: "".join(rng.choice(s) for _ in range(n) for s in _SOUNDS[script])
    if kind == "email":
        return f"{word('latin', 4)}.{rng.randrange(100):02d}@{word('latin', 3)}.example"
    if kind in NAMES:  # longer with each attempt, so names never run out
        script = _script(value)
        return word(script, 4 + attempt) if kind == "surname" else word(script, 2 + attempt) + rng.choice(_ENDINGS[script][kind])
    if kind == "initial":  # each letter takes the next one's place in a random circle, so different ones stay apart
        letter, surname = value.split(" ")
        letters = _INITIALS[_script(letter)]
        circle = random.Random(hashlib.blake2b(f"initial|{surname}".encode(), key=key).digest()).sample(letters, len(letters))
        return circle[circle.index(letter) - 1] if letter in letters else rng.choice(letters)
    if kind == "ip":
        return ".".join(str(rng.randrange(1, 255)) for _ in range(4))
    if kind == "ip6":  # within the range kept for examples
        return str(ipaddress.IPv6Address((0x20010DB8 << 96) + rng.getrandbits(96)))
    if kind == "secret" and (attempt > 3 or _forms(value) < 1_000_000):
        return "".join(rng.choice(string.ascii_letters + string.digits) for _ in value)
    letters = "abcdef" if kind == "secret" and re.fullmatch("[0-9a-fA-F]+", value) else "abcdefghijklmnopqrstuvwxyz"
    keep = 2 if kind == "iban" else 0  # the country
    made = value[:keep] + "".join(
        str(rng.randrange(1 if i == 0 and c != "0" else 0, 10)) if c.isdigit() else
        (rng.choice(letters).upper() if c.isupper() else rng.choice(letters)) if c.isalpha() else c
        for i, c in enumerate(value[keep:]))
    if kind == "card" and _luhn(value) == 0:
        made = next(made[:-1] + d for d in "0123456789" if _luhn(made[:-1] + d) == 0)
    if kind == "iban" and _account_check(value) == 1:
        made = f"{made[:2]}{98 - _account_check(made[:2] + '00' + made[4:]):02d}{made[4:]}"
    return made


def _in_format(found: str, made: str) -> str:
    """Puts the surrogate's characters where the mention has its own, from the end on."""
    left = [c for c in made if c.isalnum()]
    out = [left.pop() if c.isalnum() and left else c for c in reversed(found)]
    return "".join(reversed(out))


def _addressed(text: str) -> Iterator[tuple[int, int, str, str]]:
    """The mentions that show by their form or by a form of address before them."""
    at = 0
    for line in text.split("\n"):
        for m in _ENTITY.finditer(line) if _LINE_HINT.search(line) else ():
            if m.lastgroup != "name":
                kind, group = ("secret", "value") if m.lastgroup == "assigned" else (m.lastgroup, m.lastgroup)
                # After a colon, a quoted word without a digit is more likely prose.
                prose = group == "value" and "=" not in line[m.start():m.start("value")] and not re.search(r"\d", m["value"])
                if not (prose or kind == "secret" and _is_mask(m[group]) or kind == "ip6" and not _is_ip6(m[0])):
                    yield at + m.start(group), at + m.end(group), kind, m[group]
                continue
            for p in _PIECE.finditer(line, *m.span("given")):
                kind, found = ("male" if m["male"] else "female", p[0]) if len(p[0]) > 1 else (
                    "initial", f"{p[0]} {m['surname']}")
                yield at + p.start(), at + p.end(), kind, found
            for p in _PIECE.finditer(line, *m.span("surname")):
                yield at + p.start(), at + p.end(), "surname", p[0]
        at += len(line) + 1


def mentions(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, mention) of every entity in a text, in order.

    Each part of a name is one mention. A name that follows a form of address somewhere in the
    text is also found where it stands alone, before that place and after it.
    """
    found = list(_addressed(text))
    names = {canonical(k, f): k for kinds in (NAMES[1:], NAMES[:1]) for _, _, k, f in found if k in kinds}
    at = 0
    for mention in [*found, (len(text), len(text), "", "")]:
        for m in _PLAIN.finditer(text, at, mention[0]) if names else ():
            if kind := names.get(canonical("surname", m[0])):
                yield m.start(), m.end(), kind, m[0]
        start, at, kind, name = mention
        if kind in NAMES and names[canonical(kind, name)] == "surname":  # "Herr Weber Zeit" names no second Weber
            kind = "surname"
        if kind:
            yield start, at, kind, name


def _hinted(texts: pa.Array) -> np.ndarray:
    """Places of the texts that can hold an entity."""
    return np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _HINT), False).to_numpy(zero_copy_only=False))


def rewrite(text: str, surrogate: Callable[[str, str], str]) -> tuple[str, int]:
    """(text with every mention replaced, number of mentions)."""
    out, at, n = [], 0, 0
    for start, end, kind, found in mentions(text):
        value = canonical(kind, found)
        made = surrogate(kind, value)
        if kind == "initial":
            made = made.upper()
        elif kind in NAMES:
            made = made.upper() if found.isupper() else made.capitalize() if found[0].isupper() else made
        elif kind not in ("email", "ip", "ip6", "secret"):
            made = _in_format(found, made)
        out += text[at:start], made
        at, n = end, n + 1
    return "".join(out) + text[at:], n


def _checked_draws(values: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt) of the entities whose first draw clashed, with the attempt that does not."""
    def run(attempt: int):
        @words.frugal
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                made = [draw(key, k, v, attempt) for k, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(made, pa.string())],
                                                 ["kind", "value", "made"])
        return task

    waiting, settled, attempt = values, None, 0
    while True:
        drawn = cut_lineage(waiting.mapInArrow(run(attempt), "kind string, value string, made string"), "draws")
        taken = values.select("kind", F.col("value").alias("made"))
        if settled is not None:
            taken = taken.unionByName(settled.select("kind", "made"))
        first = drawn.groupBy("kind", "made").agg(F.min("value").alias("value"))
        good = first.join(taken, ["kind", "made"], "left_anti").withColumn("attempt", F.lit(attempt))
        settled = cut_lineage(good if settled is None else settled.unionByName(good), "draws")
        waiting = drawn.join(settled, ["kind", "value"], "left_anti").select("kind", "value")
        if waiting.isEmpty():
            return settled.where("attempt > 0").select("kind", "value", "attempt")
        attempt += 1
        if attempt == MOST_DRAWS:
            raise ValueError(f"the texts hold nearly all values of a format, so none is free for {waiting.first()['kind']} values")


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text",
                          count_col: str | None = None) -> DataFrame:
    """The documents with every entity in their texts replaced by its surrogate.

    All columns and rows stay; texts without personal data, NULL ones among them, are
    unchanged. ``count_col`` adds the number of replaced mentions. Found are e-mail and IP
    addresses, phone, card, bank account and national id numbers, secrets and tokens, and
    names after a form of address, with their other mentions in the same text. The result
    depends on ``key`` and on the values in the texts.
    """
    @words.frugal
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            rows = [(i, kind, value) for i in _hinted(texts).tolist()
                    for kind, value in sorted({(k, canonical(k, f)) for _, _, k, f in mentions(texts[i].as_py())})
                    if kind != "initial"]
            at, kinds, values = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), pa.array(kinds, pa.string()),
                                              pa.array(values, pa.string())], ["_id", "kind", "value"])

    kind_of_id = dict(docs.dtypes)[id_col]
    found = cut_lineage(docs.select(F.col(id_col).alias("_id"), text_col)
                        .mapInArrow(find, f"_id {kind_of_id}, kind string, value string"), "mentions")
    redraws = _checked_draws(found.select("kind", "value").distinct(), key)
    by_doc = found.join(redraws, ["kind", "value"]).groupBy(F.col("_id").alias("_mentioned_in")).agg(
        F.collect_set(F.concat_ws("\n", "kind", "attempt", "value")).alias("_redraw"))

    where = docs.columns.index(text_col)

    @words.frugal
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, redraws = batch.column(where), batch.column(batch.num_columns - 1)
            hinted, new, counts = _hinted(texts), [], np.zeros(len(batch), np.int32)
            for i in hinted.tolist():
                again = {(k, v): int(a) for k, a, v in (r.split("\n", 2) for r in redraws[i].as_py() or ())}
                text, counts[i] = rewrite(texts[i].as_py(), lambda k, v: draw(key, k, v, again.get((k, v), 0)))
                new.append(text)
            mask = np.zeros(len(batch), bool)
            mask[hinted] = True
            columns = batch.columns[:-1]
            columns[where] = pc.replace_with_mask(texts, mask, pa.array(new, texts.type))
            names = batch.schema.names[:-1]
            if count_col:
                columns.append(pa.array(counts))
                names.append(count_col)
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = docs.schema if not count_col else type(docs.schema)([*docs.schema.fields]).add(count_col, T.IntegerType())
    joined = docs.join(bounded_broadcast(by_doc), docs[id_col].eqNullSafe(by_doc["_mentioned_in"]), "left").drop("_mentioned_in")
    return joined.mapInArrow(replace, schema)
