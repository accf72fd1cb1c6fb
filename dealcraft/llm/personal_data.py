"""Find personal data in text, also where it is disguised, with spans in the original text.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found directly.
Disguised ones are found in a rewritten copy of the text: look-alike letters become ASCII,
invisible characters vanish, spelled digits become digits, and ``(at)`` or `` dot `` become
``@`` and ``.``. The rewriting remembers where each piece came from, so every finding maps
back to the characters it covers. Only findings that needed the rewriting, and that reach
beyond every other one, are added: of an address with one foreign letter, the plain pattern
may see only the end. Masking covers overlapping findings as one.

All patterns run in time proportional to the text. A null or empty text has no findings.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPAN = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

_MAIL_USER = re.compile(r"[A-Za-z0-9._%+-]+")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` is looked at once; a user name starts where the last address ended, at most."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _USER_CHARS:
            start -= 1
        host = _MAIL_HOST.match(text, at) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Every four parts of a dotted run of numbers, from its left end."""
    for m in _DOTTED.finditer(text):
        if m.end() - m.start() < 7 or len(parts := m[0].split(".")) < 4:
            continue
        start = m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in four):
                yield start, end
            start = end + 1


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of undisguised findings, by start, then kind."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *span) for span in _addresses(text)]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(n := _digits(m[0])) <= 19 and _passes_luhn(n):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


#: Letters of other scripts that look like ASCII ones, and what they look like.
LOOK_ALIKES = dict(
    zip("аеорсухіјѕԁһкмтвАВЕКМНОРСТУХІЈЅοαρνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhkmtbABEKMHOPCTYXIJSoapvABEZHIKMNOPTYX", strict=True)
)
#: Full-width forms lie at a fixed distance from ASCII.
FULL_WIDTH = {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
INVISIBLE = "­​‌‍⁠﻿"
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

_CHARACTERS = {**LOOK_ALIKES, **FULL_WIDTH, **dict.fromkeys(INVISIBLE, "")}
_WORD = "|".join(DIGIT_WORDS)
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_DOT = rf"(?:{_OPEN}dot{_CLOSE}|\s{{1,3}}dot\s{{1,3}})"
#: ``at`` between blanks is an address only before a name that ends like these do.
ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "co", "de", "fr", "es", "uk", "eu")
_DOMAIN = rf"(?:[a-z0-9-]{{1,63}}{_DOT}){{1,4}}(?:{'|'.join(ENDINGS)})\b"
_AT = rf"(?:{_OPEN}at{_CLOSE}|\s{{1,3}}at\s{{1,3}}(?={_DOMAIN}))"
_REWRITE = re.compile(
    rf"(?P<at>{_AT})|(?P<dot>{_DOT})"
    rf"|(?P<plus>\bplus\s{{1,3}}(?=(?:{_WORD})\b))"
    rf"|(?P<digits>\b(?:{_WORD})(?:[\s,-]{{1,3}}(?:{_WORD}))++\b)"
    rf"|(?P<other>[{re.escape(''.join(_CHARACTERS))}])",
    re.IGNORECASE,
)
_OTHER = re.compile(f"[{re.escape(''.join(_CHARACTERS))}]")
_BRACKETED = re.compile(r"[\[({<]\s{0,3}(?:dot|at)\b", re.IGNORECASE)
_DIGIT_PAIR = re.compile(rf"\b(?:{_WORD})[\s,-]{{1,3}}(?:{_WORD})\b", re.IGNORECASE)
_DIGIT_OF = {w: str(n) for n, w in enumerate(DIGIT_WORDS)}


def _rewritten(m: re.Match) -> str:
    if m.lastgroup == "digits":
        return "".join(_DIGIT_OF[w.lower()] for w in re.findall("[A-Za-z]+", m[0]))
    return {"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup) or _CHARACTERS[m[0]]


def normalise(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and its pieces: (start, end, source start, source end)."""
    out, pieces, length, done = [], [], 0, 0
    for m in _REWRITE.finditer(text):
        for piece, start, end in ((text[done : m.start()], done, m.start()), (_rewritten(m), *m.span())):
            if piece:
                out.append(piece)
                pieces.append((length, length + len(piece), start, end))
                length += len(piece)
        done = m.end()
    if done < len(text):
        out.append(text[done:])
        pieces.append((length, length + len(text) - done, done, len(text)))
    return "".join(out), pieces


def _source_span(pieces: list, start: int, end: int) -> tuple[int, int, bool]:
    """Where a span of the rewritten text came from, and whether rewriting touched it."""
    first = bisect_right(pieces, (start, float("inf"))) - 1
    last = bisect_right(pieces, (end - 1, float("inf"))) - 1
    copied = lambda p: p[1] - p[0] == p[3] - p[2]
    a, b = pieces[first], pieces[last]
    source_start = a[2] + start - a[0] if copied(a) else a[2]
    source_end = b[2] + end - b[0] if copied(b) else b[3]
    return source_start, source_end, first != last or a[1] - a[0] != a[3] - a[2]


def _spells_digits(lower: str) -> bool:
    """Whether two spelled digits follow each other; plain searches rule out most texts."""
    present = [w for w in DIGIT_WORDS if w in lower]
    if len(present) == 1 and not re.search(rf"{present[0]}[\s,-]{{1,3}}{present[0]}", lower):
        return False
    return bool(present and _DIGIT_PAIR.search(lower))


def _is_disguised(text: str) -> bool:
    lower = text.lower()
    return bool(
        (not text.isascii() and _OTHER.search(text))
        or _BRACKETED.search(text)
        or ("dot" in lower and re.search(r"\sdot\s", lower))
        or _spells_digits(lower)
    )


def find_personal_data(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of all findings; ends are exclusive."""
    if not text:
        return []
    found = [(*x, False) for x in find_plain(text)]
    if _is_disguised(text):
        plain, pieces = normalise(text)
        before, at, reached = list(found), 0, 0
        for kind, start, end in find_plain(plain):
            a, b, touched = _source_span(pieces, start, end)
            while at < len(before) and before[at][1] <= a:
                reached = max(reached, before[at][2])
                at += 1
            if touched and b > reached:  # no finding that starts earlier covers it
                found.append((kind, a, b, True))
                reached = b
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def mask(text: str | None) -> str | None:
    """The text with each finding replaced by its kind, such as ``[email]``; overlapping ones by the first kind."""
    if not text:
        return text
    out, done = [], 0
    for kind, start, end, _ in find_personal_data(text):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def personal_data(text: Column) -> Column:
    """All findings in a text column, as an array of kind, start, end and disguised."""

    @F.arrow_udf(SPAN)
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "disguised")
        rows = ([dict(zip(names, x, strict=True)) for x in find_personal_data(t.as_py())] for t in texts)
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]
        return pa.array(list(rows), pa.list_(pa.struct(fields)))

    return find(text)


def masked(text: Column) -> Column:
    """A text column with all findings replaced by their kinds."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py()) for t in texts], pa.string())

    return replace(text)
