"""Personal data and secrets: plain and disguised findings, spans, odd texts.

All addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import re
import time
import urllib.parse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealcraft.llm.personal_data import find_personal_data, find_plain, mask, masked, personal_data
from dealcraft.llm.secret_scan import find_secrets, secrets_in
from tests.llm.helpers import documents

SECRET = 'token = "cb1a9fee807a05366fcb8b6c95c7c565ede51a72"'


def encoded(text: str | bytes) -> str:
    return base64.b64encode(text if isinstance(text, bytes) else text.encode()).decode()


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("mail a.b@mail.example.com now", "email", "a.b@mail.example.com"),
        ("mail bob (at) example dot com now", "email", "bob (at) example dot com"),
        ("write bob at example dot com", "email", "bob at example dot com"),
        ("аnn@exаmple.com", "email", "аnn@exаmple.com"),
        ("host 10.0.0.1, not 300.1.1.1", "ip", "10.0.0.1"),
        ("card 4111 1111 1111 1111.", "card", "4111 1111 1111 1111"),
        ("call +1 (743) 555-3824!", "phone", "+1 (743) 555-3824"),
        ("call plus one five five five one two three four five six", "phone", "plus one five five five one two three four five six"),
    ],
)
def test_personal_data_is_found_where_it_stands(text, kind, found):
    assert [(k, text[a:b]) for k, a, b, _ in find_personal_data(text)] == [(kind, found)]
    assert mask(text) == text.replace(found, f"[{kind}]")


@pytest.mark.parametrize("address", ["anna.smіth@example.com", "anna.smi\u200bth@example.com", "anna@example.com dot org"])
def test_partly_disguised_addresses_are_masked_whole(address):
    text = f"write {address}, please"
    assert ("email", 6, 6 + len(address), True) in find_personal_data(text)
    assert mask(text) == "write [email], please"


def test_clean_text_has_no_personal_data():
    for text in (None, "", "look at the dot on it", "one two three", "4111 1111 1111 1112", "@" * 1000):
        assert find_personal_data(text) == []


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="a1.@+-() 5", max_size=60))
def test_masking_leaves_everything_but_the_findings(text):
    found = find_plain(text)
    assert all(0 <= a < b <= len(text) for _, a, b in found)
    if not found:
        assert mask(text) == text


@pytest.mark.parametrize(
    "wrap",
    [
        str,
        encoded,
        lambda s: encoded(encoded(s)),
        lambda s: encoded(gzip.compress(s.encode())),
        urllib.parse.quote,
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    ],
)
def test_secrets_are_found_below_encodings(wrap):
    text = f"before {wrap(SECRET)} after"
    found = {kind: text[a:b] for kind, a, b, _ in find_secrets(text)}
    assert set(found) == {"assign", "hex"}
    assert all(part in wrap(SECRET) for part in found.values())


@pytest.mark.parametrize("wrap", [encoded, urllib.parse.quote, lambda s: "".join(f"\\u{ord(c):04x}" for c in s)])
def test_repeated_secrets_are_found_at_each_place(wrap):
    text = f"first {wrap(SECRET)} then {wrap(SECRET)} end"
    second = text.index(" then ")
    assert [(k, a > second) for k, a, *_ in find_secrets(text)] == [(k, late) for late in (False, True) for k in ("assign", "hex")]


@pytest.mark.parametrize("charset", ["utf-8", "latin-1"])
@pytest.mark.parametrize("width", [64, 76])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_wrapped_base64_and_accents_hide_nothing(charset, width, pack):
    config = f"# réglages\nname = a, b, c, d, e, f\n{SECRET}\n# Schlüssel für später".encode(charset)
    code = encoded(pack(config))
    text = "file:\n" + "\n".join(code[i : i + width] for i in range(0, len(code), width)) + "\nend of file"
    found = {kind: text[a:b].replace("\n", "") for kind, a, b, _ in find_secrets(text)}
    assert set(found) == {"assign", "hex"}
    if pack is bytes:
        start = code.index(found["hex"])
        assert b"cb1a9fee807a05366fcb8b6c95c7c565ede51a72" in base64.b64decode(code[start // 4 * 4 : (start + len(found["hex"]) + 3) // 4 * 4])


@pytest.mark.parametrize("escape", ["\\u{:04x}", "%{:02x}"])
def test_keyword_stays_beside_its_escaped_value(escape):
    text = '{"user": "x", "password": "' + "".join(escape.format(ord(c)) for c in "hunter2hunter2") + '"}'
    (kind, start, end, layers), = find_secrets(text)
    assert (kind, text[start:end], layers) == ("assign", text[text.index("password") : -2], 1)


@pytest.mark.parametrize(
    "wrap",
    [
        lambda s: s.replace("=", "%" + "25" * 50_000 + "3D"),
        lambda s: s.replace("=", "\\" + "u005c" * 20_000 + "u003d"),
        lambda s: s.replace("=", "%5c" + "u00255c" * 10_000 + "u003d"),
    ],
)
def test_deeply_nested_escapes_take_little_time(wrap):
    text = f"x {wrap(SECRET)} é%C3%A9"
    start = time.monotonic()
    found = {kind: (a, b) for kind, a, b, _ in find_secrets(text)}
    assert time.monotonic() - start < 2
    assert found["assign"] == (2, text.index(SECRET[-4:]) + 3)


def test_each_escaped_character_keeps_its_place():
    text = "%70assword%3D%61bc%C3%A9 \\u0074oken: a%62cdefg%0A%20"
    assert [(text[a:b], n) for _, a, b, n in find_secrets(text)] == [("\\u0074oken: a%62cdefg", 1)]


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["token", "=", '"', " ", "AKIA", "A1B2C3D4", "deadbeef", "0123", "%3d", "Z", "\n", "é", "api_key:"]), max_size=30).map("".join))
def test_readable_secrets_match_plain_patterns(text):
    want = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    assert sorted(want) == sorted((k, a, b) for k, a, b, layers in find_secrets(text) if not layers)


def luhn(digits: str) -> bool:
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "b-c", "10", "255", "300", "+1", " ", "(", ")", "4111", "1111", "5", "-", "é"]), max_size=25).map("".join))
def test_readable_personal_data_matches_plain_patterns(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    want += [
        ("ip", *m.span())
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        if max(map(int, m[0].split("."))) <= 255
    ]
    want += [
        ("card", *m.span())
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
        if 12 <= len(digits(m)) <= 19 and luhn(digits(m))
    ]
    want += [
        ("phone", *m.span())
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
        if 9 <= len(digits(m)) <= 15
    ]
    assert sorted(want) == sorted((k, a, b) for k, a, b, disguised in find_personal_data(text) if not disguised)


def test_many_disguised_findings_take_little_time():
    text = "bob (at) example dot com, " * 8000
    start = time.monotonic()
    assert len(find_personal_data(text)) == 8000
    assert time.monotonic() - start < 3


def test_columns_keep_all_rows(spark):
    docs = documents(spark, [None, "", "a@b.example", SECRET, "x" * 100_000])
    rows = docs.select(personal_data(F.col("text")).alias("p"), secrets_in(F.col("text")).alias("s")).collect()
    assert [len(r.p) for r in rows] == [0, 0, 1, 0, 0]
    assert [len(r.s) for r in rows] == [0, 0, 0, 2, 0]
    assert docs.select(masked(F.col("text")).alias("t")).collect()[2].t == "[email]"
