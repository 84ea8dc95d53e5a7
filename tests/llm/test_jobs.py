"""Corpus jobs over made-up tables, against plain Python: digests, formats, and what may be learned from."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import pytest

from tests.llm.test_documents import PLAIN, SPACED, brute_fingerprint, joined, lower
from triagelake.llm import jobs

WORDS = {"en": ["the", "river", "stone", "with", "house", "cold", "lamp", "and", "was"],
         "de": ["der", "fluss", "größe", "mit", "haus", "kalt", "und", "straße", "nicht"]}
#: Invented addresses and numbers; the card number is a well-known test number.
PERSONAL = ["a.b+c@mail.example.com", "x@y", "10.20.30.40", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "+1 (614) 555-8001", "+49", "é@b.example.org_d@e.example.net"]
#: Licence phrases as they stand in texts.
NOTICES = ["Under the MIT License.", "Apache License, Version 2.0", "cc-by-NC", "under the mit licenses"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def documents():
    """Rows of ``doc_id``, ``text`` and ``lang``; every third text is an insult."""
    r, rows = random.Random(8), []
    for i in range(240):
        lang = "de" if i % 2 else "en"
        words = r.choices(WORDS[lang], k=r.randint(40, 90)) + (["grumblefish"] * 3 if i % 3 == 0 else [])
        words += r.sample(PERSONAL, 2) + r.sample(NOTICES, r.randint(0, 2))
        r.shuffle(words)
        rows.append((i, " ".join(words).replace("lamp ", "lamp\n"), lang))
    odd = [None, "", " \t\n", "12 # 34", "A|b\n\n A|b\nA|b\x0b", "same words here " * 40, "the river\n" * 60]
    return rows + [(1000 + i, text, None) for i, text in enumerate(odd)] + [(1100 + i, rows[i][1], "en") for i in range(0, 20, 2)]


@pytest.fixture(scope="module")
def tables(spark):
    """Held-out documents have wrong languages and labels, which nothing may learn."""
    folder = tempfile.mkdtemp(prefix="corpus-tables-")
    rows = documents()
    items = [(1, " ".join(PLAIN.findall(rows[4][1])[5:30])), (20, " ".join(PLAIN.findall(rows[4][1])[10:22])), (3, "Größe und"), (4, None), (5, "")]
    toxic = lambda i: int((i % 3 == 0) != (fold(i, 5) == 0))
    urls = [None, "", "x.net/es/", "HTTP://A.Example.COM/en/x?y=/z", "http://www.example.com/en/", "http://example.com/EN/", "ftp://b.net/fr/#a?b",
            "http://c.net/fr", "http://xnet/es/", "https://d.org?u=http://example.com/en/", "://com/", "http://com"]
    given = {
        "documents": ([(i, t, "wrong" if lang and fold(i, 4) == 2 else lang, "web") for i, t, lang in rows], "doc_id long, text string, lang string, source string"),
        "labels": ([(i, int(i % 3 > 0), toxic(i)) for i in range(240)], "doc_id long, quality int, toxic int"),
        "benchmark": (items, "item_id long, text string"),
        "pages": (list(enumerate(urls)), "page_id long, url string"),
    }
    for name, (values, schema) in given.items():
        spark.createDataFrame(values, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def results(job, spark, tables, key="doc_id"):
    rows = job(spark, tables).collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_quality_rules(spark, tables):
    got = results(jobs.quality_rules, spark, tables)
    for i, text, _ in documents():
        words = SPACED.findall(text or "")
        runs = list(zip(words, words[1:], words[2:]))
        times = Counter(runs)
        repeated = len({at + k for at, run in enumerate(runs) if times[run] > 1 for k in range(3)})
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        r = got.pop(i)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r.kept)
    assert not got


def test_near_duplicate_documents(spark, tables):
    got = results(jobs.near_duplicate_documents, spark, tables)
    prints = {i: brute_fingerprint(text) for i, text, _ in documents()}
    points = sorted(set(prints.values()))
    root = joined(points, [(a, b) for a in points for b in points if a < b and (a ^ b).bit_count() <= 3])
    first = {root[p]: i for i, p in sorted(prints.items(), reverse=True)}
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", first[root[p]]) for i, p in prints.items()}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_spans(text):
    """Spans of the plain patterns by kind and place; what doesn't hold is dropped."""
    digits = lambda x: re.sub("[^0-9]", "", x)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: all(int(n) <= 255 for n in x.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text) if holds(m[0])]


def test_personal_data_spans(spark, tables):
    got = results(jobs.personal_data_spans, spark, tables)
    order = {"email": 0, "ip": 1, "card": 2, "phone": 3}
    for i, text, _ in documents():
        base, r = personal_spans(text or ""), got.pop(i)
        count = Counter(s.split(":")[0] for s in base)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) == (*(count[k] for k in order), sha(",".join(base)))
        spans = [s for s in r.spans.split(",") if s]
        assert set(base) <= set(spans)
        assert spans == sorted(spans, key=lambda s: (order[s.split(":")[0]], int(s.split(":")[1])))
    assert not got


def test_document_languages(spark, tables):
    got = results(jobs.document_languages, spark, tables)
    right = [got[i].lang_pred == lang for i, _, lang in documents() if lang and i < 1000 and fold(i, 4) == 2]
    assert len(right) > 40 and all(right)
    assert all(r.held_out == (fold(i, 4) == 2) and 0 <= r.score <= 1 for i, r in got.items())
    assert [got[1000 + i].lang_pred for i in range(4)] == ["und"] * 4 and len(got) == len(documents())


def test_benchmark_contamination(spark, tables):
    got = results(jobs.benchmark_contamination, spark, tables)
    of = {i: text for i, text, _ in documents()}
    items = {1: PLAIN.findall(lower(of[4]))[5:30], 20: PLAIN.findall(lower(of[4]))[10:22], 3: ["größe", "und"]}
    for i, text in of.items():
        words, hit, found = PLAIN.findall(lower(text)), set(), set()
        for item, own in items.items():
            size = min(10, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)}
            places = [k for k in range(len(words) - size + 1) if tuple(words[k:k + size]) in windows]
            hit.update(k + j for k in places for j in range(size))
            found |= {str(item)} if places else set()
        assert tuple(got.pop(i)) == (i, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    assert not got


def test_url_verdicts(spark, tables):
    got = results(jobs.url_verdicts, spark, tables, "page_id")
    rules = ["www.example.com/en/", "example.com/en/", "net/es/", "net/fr/", "com/"]
    want = [("", "", None), ("", "", None), ("", "", None), ("a.example.com", "/en/x", rules[1]), ("www.example.com", "/en/", rules[0]),
            ("example.com", "/EN/", rules[4]), ("b.net", "/fr/", rules[3]), ("c.net", "/fr", None), ("xnet", "/es/", None), ("d.org", "", None),
            ("com", "/", rules[4]), ("com", "", None)]
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(got))] == want
    assert [got[i].verdict for i in (3, 4, 5, 6, 10)] == ["block", "allow", "allow", "block", "allow"]


def test_sampled_segmentations(spark, tables):
    got = results(jobs.sampled_segmentations, spark, tables)
    assert len(got) == len(documents()) and all(r.lossless for r in got.values())
    assert {got[1000].pieces_sha256, got[1001].pieces_sha256} == {sha("")} and got[1000].n_pieces == 0


def test_document_toxicity(spark, tables):
    got = results(jobs.document_toxicity, spark, tables)
    held = [i for i in range(240) if fold(i, 5) == 0]
    assert len(held) > 30 and all(got[i].predicted == (i % 3 == 0) for i in held)
    assert all(r.held_out == (fold(i, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for i, r in got.items())
    assert len(got) == len(documents())


def test_license_notices(spark, tables):
    got = results(jobs.license_notices, spark, tables)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for i, text, _ in documents():
        words, r = PLAIN.findall(lower(text)), got.pop(i)
        found = [(at, label) for phrase, label in phrases.items() for own in [phrase.split()]
                 for at in range(len(words)) if words[at:at + len(own)] == own]
        places, labels = [at for at, _ in found], {label for _, label in found}
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
        named = [x for x in r.labels.split(",") if x]
        assert labels <= set(named) and named == sorted(set(named)) and 0 <= r.score <= 1
    assert not got


def test_token_totals_of_all_documents_and_of_distinct_texts(spark, scratch_dir):
    rows = [(None, "a", "one"), (None, "a", "two"), (None, "a", "two"), (1, "a", "three"), (2, "b", "three"), (1, "b", "four"),
            (3, "c", "three"), (4, "a", None), (5, "a", "five"), (5, "a", "five")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'en' as lang")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    got = {r.source: (r.documents, r.all_documents, r.tokens <= r.all_tokens) for r in jobs.corpus_token_totals(spark, scratch_dir).collect()}
    assert got == {"a": (4, 7, True), "b": (1, 2, True), "c": (0, 1, True)}
