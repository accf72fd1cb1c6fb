"""Operators over whole document tables, against plain versions or exact expectations."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealcraft.llm import decontamination, packs
from dealcraft.llm.decontamination import Items, edit_match, find_leaks
from dealcraft.llm.lattice_model import Lattice, score_documents
from dealcraft.llm.mixing import mix_sources, slots_of_period, whole_shares
from dealcraft.llm.near_duplicates import find_near_duplicates
from dealcraft.llm.quality_classifier import classify_quality
from dealcraft.llm.quality_rules import apply_quality_rules
from dealcraft.llm.repeated_text import find_repeated
from dealcraft.llm.url_filter import filter_urls
from dealcraft.llm.words import Words
from tests.llm.helpers import documents, sentence

ODD = [None, "", " \n\t ", "word", "same " * 40]


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["x"]).where("false")
    items = spark.createDataFrame([(1, sentence(1))], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, good int")
    results = [
        find_repeated(none, "doc_id", "text"),
        find_near_duplicates(none, "doc_id", "text"),
        find_leaks(none, "doc_id", "text", items, "item_id", "text"),
        find_leaks(documents(spark, ODD), "doc_id", "text", items.where("false"), "item_id", "text"),
        mix_sources(none, "source", "doc_id"),
        apply_quality_rules(none, "text", "lang", "source"),
        score_documents(none, "doc_id", "text", F.lit(True), {b" a": 0.0}),
        classify_quality(none, "doc_id", "text", "lang", "source", labels, F.col("good")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def without_repeats(texts: list[str | None]) -> dict:
    """What a plain search for repeated 50-byte strings leaves of each text."""
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + n for k, s in enumerate(strings) if s in seen for n in range(50)}
        seen.update(strings)
        kept = bytes(c for k, c in enumerate(data) if k not in gone)
        want[i] = (len(data), len(gone), hashlib.sha256(kept).hexdigest(), kept)
    return want


def test_repeated_text_matches_a_plain_search(spark):
    texts = [*ODD, sentence(1), "new start " + sentence(1)[20:] + " new end", sentence(1), sentence(2) * 2]
    got = find_repeated(documents(spark, texts), "doc_id", "text").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256, bytes(r.kept_text)) for r in got} == without_repeats(texts)


def test_repeated_text_in_edited_copies_across_packs(spark, monkeypatch):
    monkeypatch.setattr(packs, "PACK_BYTES", 3000)
    monkeypatch.setattr(packs, "BUCKET_BYTES", 5000)
    rng = np.random.default_rng(3)
    sources = [sentence(n, 80) for n in range(3)] + ["ab" * 150, "z" * 260]
    texts = []
    for _ in range(120):
        text = "".join(sources[i][a : a + 180] for i, a in zip(rng.integers(0, 5, 3), rng.integers(0, 200, 3), strict=True))
        at = int(rng.integers(0, len(text)))
        texts.append(text[:at] + "#" * int(rng.integers(0, 3)) + text[at + 1 :])
    got = find_repeated(documents(spark, texts), "doc_id", "text").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256, bytes(r.kept_text)) for r in got} == without_repeats(texts)


def test_near_duplicates_are_linked_through_others(spark):
    words = sentence(3, 200).split()
    chain = [" ".join([*words[n * 9 :], *sentence(50 + n, n * 9 + 1).split()]) for n in range(4)]
    texts = [*ODD, sentence(4), *chain, chain[0].upper(), sentence(4)]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[i] = component[j] = min(component[i], component[j])
    got = find_near_duplicates(documents(spark, texts), "doc_id", "text").collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component))
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r.kept == (r.component_id == r.doc_id) for r in got)


def test_rows_that_share_an_id_are_one_document(spark):
    one, two, three = (sentence(n, 50) for n in (20, 21, 22))
    rows = [(7, one), (3, one), (7, two), (5, two), (7, two), (9, three), (9, three), (None, one), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.component_id, r.kept) for r in find_near_duplicates(docs, "doc_id", "text").collect()]
    want = [(3, 3, True), (5, 3, False), *[(7, 3, False)] * 4, *[(9, 9, True)] * 2, (None, None, True)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_edited_benchmark_items_are_found_where_they_stand(spark):
    item = sentence(5, 40)
    edited = item.replace(item[30:34], "zz").replace(item[90:92], "qqq")
    texts = [*ODD, f"é {item} end", f"{sentence(6)} {edited} {sentence(7)}", sentence(8, 300)]
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    got = find_leaks(documents(spark, texts), "doc_id", "text", items, "item_id", "text").collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(5, 1), (6, 1)}
    exact = next(r for r in got if r.doc_id == 5)
    assert (texts[5][exact.start : exact.end], exact.edits) == (item, 0)


@pytest.mark.parametrize("share", [0.05, 0.1, 0.15, 0.2])
def test_copies_with_spread_edits_are_found(share):
    rng = np.random.default_rng(5)
    items = [(n, sentence(n, 60)[: 60 + 2 * n].replace(" ", "x" if n % 2 else " ").strip()) for n in range(100)]
    texts = []
    for _, item in items:
        edits, chars = int(share * len(item)), list(item)
        for place in np.linspace(2, len(item) - 1, edits).astype(int)[::-1]:
            chars[place : place + 1] = [[], ["#"], [chars[place], "#"]][rng.integers(0, 3)]
        texts.append(f"before {''.join(chars)} after".encode())
    found = {(doc, item) for doc, item, *_ in Items(items).found_in(texts)}
    assert sum((n, n) in found for n in range(100)) >= 97


def test_exact_items_are_found_without_blanks_and_when_short(spark):
    # Made-up text in scripts without blanks, and made-up questions.
    chinese = "".join(chr(0x4E00 + n * n * 37 % 5000) for n in range(40))
    items = [(1, chinese), (2, "x" + sentence(1)[:45].replace(" ", "")), (3, "What is 2+2?"), (4, "几点了"), (5, "art")]
    texts = [chinese, f"前{chinese}后", items[1][1], "So, what is 2+2? Four", "现在几点了呢", "a part, arté", "Art!"]
    rows = find_leaks(
        documents(spark, texts), "doc_id", "text", spark.createDataFrame(items, "item_id long, text string"), "item_id", "text"
    ).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, 1), (1, 1), (2, 2), (3, 3), (4, 4), (6, 5)}
    assert all(texts[r.doc_id][r.start : r.end].lower() == dict(items)[r.item_id].lower() for r in rows)


def test_leaks_in_long_texts_are_found_once_and_in_place(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SCAN_BYTES", 700)
    items = [(1, sentence(1, 20)), (2, "Wie spät ist es?"), (3, sentence(3, 15))]
    rng = np.random.default_rng(2)
    text, places = "", []
    for n in range(60):
        text += f" é{sentence(100 + n, int(rng.integers(3, 30)))} "
        i, item = items[rng.integers(0, 3)]
        places.append((i, len(text), len(text) + len(item)))
        text += item
    (batch,) = pa.table({"doc_id": pa.array([7, 8]), "text": pa.array([text, None])}).to_batches()
    rows = [r for found in decontamination._scan(items)([batch]) for r in found.to_pylist()]
    assert sorted((r["item_id"], r["start"], r["end"]) for r in rows) == sorted(places)


def test_edit_match_agrees_with_the_edit_table():
    rng = np.random.default_rng(1)
    for _ in range(50):
        item, text = (bytes(rng.integers(97, 100, n).tolist()) for n in (7, 15))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item):
            new = [i + 1]
            for j, b in enumerate(text):
                new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
            row = new
        assert edit_match(item, text)[0] == min(row)


def test_longest_address_rule_wins(spark):
    urls = ["http://a.Example.net/en/x?q", "http://example.net/fr/", "http://example.net", "no scheme", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "host int, url string")
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow")]
    rules = spark.createDataFrame(rules, "host string, path string, action string")
    got = {r.host: tuple(r.url_verdict) for r in filter_urls(pages, "url", rules).collect()}
    assert got == {
        0: ("a.example.net", "/en/x", "example.net/en/", "allow"),
        1: ("example.net", "/fr/", "net/", "block"),
        2: ("example.net", "", None, "allow"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
    }


def test_quality_rules_count_repeats_and_reject_junk(spark):
    junk = " ".join(f"{w}###" for w in sentence(1).split())
    clean = [sentence(n, 40) for n in range(12)]
    docs = documents(spark, [*clean, junk, "a b c d e x a b c d e " + sentence(2), "one line\n" * 3, *ODD])
    got = {r.doc_id: r.quality for r in apply_quality_rules(docs, "text", "lang", "source").collect()}
    assert sorted(i for i, q in got.items() if q.kept) == [*range(12)]
    assert not got[12].kept and not got[12].base_failed
    assert (got[13].n_repeat_words, got[14].n_dup_lines) == (10, 2)


def test_fences_follow_each_language_and_source(spark):
    long_words = lambda n, size: " ".join("x" * (size + (n + i) % 3) for i in range(40))
    texts = [(long_words(n, 4), "en", "a") for n in range(300)] + [(long_words(n, 20), "de", "b") for n in range(300)]
    texts += [(long_words(1, 20), "en", "a"), (long_words(1, 4), "de", "b"), (long_words(1, 60), "de", "b")]
    rows = [(n, " ".join(f"{w}{k}" for k, w in enumerate(t.split())), lang, source) for n, (t, lang, source) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    got = {r.doc_id: r.quality.kept for r in apply_quality_rules(docs, "text", "lang", "source").collect()}
    assert [n for n, kept in got.items() if not kept] == [600, 602]


def test_quality_counts_match_a_plain_count(spark):
    rng = np.random.default_rng(8)
    parts = ["a", "bc", "a b", " ", "\n", "\t", "#", "é|é", "one two three four five", "*", "\x0b"]
    texts = ["".join(rng.choice(parts, 40)) for _ in range(60)] + ODD
    docs = documents(spark, texts)
    got = {r.doc_id: r.quality for r in apply_quality_rules(docs, "text", "lang", "source").collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        many = Counter(windows)
        repeated = {k + n for k, w in enumerate(windows) if many[w] > 1 for n in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        counts = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"))
        q = got[i]
        assert (q.n_words, q.word_chars, q.n_symbols) == counts
        assert (q.n_dup_lines, q.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert q.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_word_scores_match_plain_counts_and_any_word_can_be_spelled(spark):
    pieces = {bytes([c]): math.log(0.001) for c in range(256)} | {b" wo": math.log(0.1), b"rd": math.log(0.2)}
    texts = ["Word other word", "word new", None, "x" * 3000]
    got = score_documents(documents(spark, texts), "doc_id", "text", F.col("doc_id") == 0, pieces).collect()
    counts = Counter(["word", "other", "word", None])
    n, v = 4, 3
    for r in got:
        tokens = [*(texts[r.doc_id] or "").lower().split(), None]
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens))
        assert math.isfinite(r.score) and r.score < 0 and r.train_tokens == n
    ways = 0.1 * 0.2 + 0.1 * 0.001**2 + 0.2 * 0.001**3 + 0.001**5
    assert Lattice(pieces).log_probabilities([b"word"])[0] == pytest.approx(math.log(ways))


def test_words_of_a_pack_are_listed_alike_in_any_order_of_texts():
    texts = [b"new words first", b"Other words", b""]
    there, back = Words(texts), Words(texts[::-1])
    assert there.distinct == back.distinct
    assert [c.tolist() for c in there.codes] == [c.tolist() for c in back.codes[::-1]]
    assert [there.distinct[c] for c in there.codes[1]] == [b"other", b"words", b""]


def farthest_from_target(weights: dict, periods: int) -> Fraction:
    """The greatest distance of any source from its exact share, in blocks, after any slot."""
    pairs = whole_shares(weights)
    total = sum(n for _, n in pairs)
    period = max(20, -(-total // min(n for _, n in pairs)))
    done, most = dict.fromkeys(weights, 0), 0
    for number in range(periods):
        taken = {slot: s for s, slots in slots_of_period(pairs, period, number).items() for slot in slots}
        assert sorted(taken) == list(range(number * period, (number + 1) * period))
        for slot in sorted(taken):
            done[taken[slot]] += 1
            most = max(most, *(abs(done[s] * total - n * (slot + 1)) for s, n in pairs))
    return Fraction(most, total)


def test_mixture_is_always_within_a_block_of_the_exact_weights():
    rng = random.Random(5)
    assert farthest_from_target({"a": 1}, 3) == 0
    assert farthest_from_target({"a": 5.0, "b": 2.5, "c": 1.0}, 20) < 1
    assert farthest_from_target({"a": 0.9, **{f"s{n}": 0.1 / 19 for n in range(19)}}, 20) < 1
    for sources in [2, 3, 5, 8, 13, 20, 30] * 6:
        assert farthest_from_target({f"s{n}": rng.random() ** 3 + 0.002 for n in range(sources)}, 6) < 1


def test_mixture_places_every_document_once_within_its_window(spark):
    docs = documents(spark, ["t"] * 900, sources="aaaabbc")
    docs = docs.withColumn("source", F.when(F.col("source") != "c", F.col("source")))
    mixed = mix_sources(docs, "source", "doc_id", {"a": 2, None: 1}, block_rows=4).collect()
    assert len({r.mix.position for r in mixed}) == 900

    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("source"))
    rows = mix_sources(docs, "source", "doc_id", {"a": 2.0005, "b": 1}, block_rows=1, period=10).orderBy("mix.slot").collect()
    assert len({r.mix.slot for r in rows}) == 6000 and all(r.mix.release <= r.mix.slot < r.mix.due for r in rows)
    placed = Counter()
    for r in rows:
        placed[r.source] += 1
        assert not r.mix.on_target or abs(placed["a"] - (r.mix.slot + 1) * 2.0005 / 3.0005) < 1


def test_classifier_learns_from_few_labels(spark):
    texts = [sentence(n) + (" rotten" if n % 2 else " fine") for n in range(400)]
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(0, 200)], "doc_id long, good int")
    docs = documents(spark, texts, sources="abc")
    got = classify_quality(docs, "doc_id", "text", "lang", "source", labels, F.col("good")).collect()
    right = [r.quality_score.kept == (r.doc_id % 2 == 0) for r in got if r.doc_id >= 200]
    assert len(right) == 200 and sum(right) > 180
