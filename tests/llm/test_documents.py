"""Corpus operators against brute force, on small made-up texts with nulls, ties and repeats."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from triagelake.llm import (decontamination, language, licenses, personal_data, quality, segmentation, simhash,
                            token_counts, toxicity, url_filter)

SPACED, PLAIN = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts():
    """Made-up prose, copies with small changes, and odd texts."""
    r = random.Random(3)
    words = ["the", "of", "and", "river", "stone", "lamp", "é", "Über", "was", "in", "cold", "house", "x|y", "*", "10"]
    prose = [" ".join(r.choice(words) for _ in range(r.randint(1, 300))) for _ in range(40)]
    near = [prose[0] + f" end{i}" for i in range(6)]
    lines = ["same line\n" * 30, "a\n\n a \n\ta\x0b b", "word " * 3000]
    return [*prose, *near, *lines, prose[1], prose[1], "", " \n\t", None, None, "one", "€𝔘▁ x  y"]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids repeat and can be null; the extra columns have names that results use too."""
    rows = [(None if i == 5 else i, t, "en", "s", 0, i) for i, t in enumerate(texts())]
    rows += [rows[3], rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, fingerprint int")


def test_quality_counts(docs):
    got = quality.judge(docs, [0.0] * quality.BUCKETS, ["doc_id", "text"]).collect()
    assert len(got) == docs.count()
    for r in got:
        words = SPACED.findall(r["text"] or "")
        runs = list(zip(words, words[1:], words[2:], strict=False))
        times = Counter(runs)
        marked = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        full = [x for x in (r["text"] or "").split("\n") if SPACED.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(marked), len(full) - len(set(full)))
        assert r.kept == (not r.base_failed) == (len(words) >= 50 and 2 * len(marked) <= len(words))


def test_quality_prefers_trusted_words(spark):
    good, bad = "river stone lamp house " * 20, "buy now !! click "  * 20
    docs = spark.createDataFrame([(i, good if i % 2 else bad) for i in range(40)], "doc_id long, text string")
    weights = quality.fit_weights(docs, docs.where("doc_id % 2 = 1 and doc_id < 20").select("doc_id"))
    scores = {r.doc_id % 2: r.score for r in quality.judge(docs, weights, ["doc_id"]).collect()}
    assert scores[1] > 0 > scores[0]


def test_least_score_parts_labelled_documents(spark):
    r = random.Random(9)
    good, bad = [f"river{i}" for i in range(40)], [f"click{i}" for i in range(30)]
    text = lambda i: " ".join(r.choices(good + bad * (i % 3 == 0), k=80))  # bad ones are bad only in part
    docs = spark.createDataFrame([(i, text(i), 0) for i in range(300)], "doc_id long, text string, good int")
    labels = docs.where("doc_id < 150").selectExpr("doc_id", "int(doc_id % 3 > 0) as quality")
    weights, least = quality.fit(docs, labels)
    kept = {x.doc_id for x in quality.judge(docs, weights, ["doc_id"], least).where("kept").collect()}
    assert kept >= {i for i in range(300) if i % 3 > 0} and not any(i % 3 == 0 for i in kept if i < 150)
    assert sum(i % 3 == 0 for i in kept) <= 5  # a cut that keeps most lets a few others through
    assert quality.fit(docs, labels.limit(0))[1] == quality.fit(docs.limit(0), labels)[1] == quality.MIN_SCORE
    scored = lambda *rows: quality.least_score(spark.createDataFrame(rows, "good boolean, score double"))
    assert scored((False, 0.1), (True, -0.1)) == quality.MIN_SCORE
    assert scored((False, -0.1), (False, -0.9), (True, 0.2)) == -0.099


def test_least_score_counts_every_labelled_document(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(quality, "least_score", lambda scored: compared.append(scored.count()) or quality.MIN_SCORE)
    docs = spark.range(12_000).selectExpr("id as doc_id", "array_join(transform(sequence(1, 60), i -> concat('river', i, 'x', id % 7)), ' ') as text")
    quality.fit(docs, docs.selectExpr("doc_id", "0 as quality"))
    assert compared == [12_000]
    assert quality.trusted_ids(spark.range(30_000).selectExpr("id as doc_id", "1 as quality")).count() == 30_000


def brute_fingerprint(text):
    words = SPACED.findall(lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def joined(points, close):
    """The smallest member of each point's component."""
    root = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for a, b in close:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicates(docs):
    got = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: brute_fingerprint(t) for r, t in zip(docs.collect(), [x.text for x in docs.collect()], strict=True)}
    assert len(got) == docs.count()
    assert all(r.fingerprint % (1 << 64) == prints[r.doc_id] for r in got)
    points = sorted(set(prints.values()))
    root = joined(points, [(a, b) for a in points for b in points if a < b and (a ^ b).bit_count() <= 3])
    smallest = {}
    for i, p in prints.items():
        if i is not None:
            smallest[root[p]] = min(i, smallest.get(root[p], i))
    assert all(r.component_id == smallest.get(root[prints[r.doc_id]]) for r in got)


@pytest.mark.parametrize("most", [20_000, 150])
def test_links_connect_large_buckets(spark, most):
    r = random.Random(1)
    centre, points = r.getrandbits(64), set()
    for _ in range(250):
        point = centre
        for _ in range(r.randint(0, 10)):
            point ^= 1 << r.randrange(64)
        points.add(point)
    values = np.array(sorted(points), np.uint64).view(np.int64).tolist()
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), most).collect()
    want = [(a, b) for a in points for b in points if a < b and (a ^ b).bit_count() <= 3]
    got = [(r.a % (1 << 64), r.b % (1 << 64)) for r in found]
    assert joined(points, got) == joined(points, want)


def test_large_buckets_are_dealt_by_one_join_a_round(spark):
    points = spark.range(3_000).selectExpr("id as fingerprint")
    plan = simhash.buckets(points, 100)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("Join ") <= 4


def test_contamination(spark, docs):
    base = texts()
    items = [PLAIN.findall(base[0])[3:30], PLAIN.findall(base[2])[:10], ["river", "stone"], ["one"], [], ["no", "such"] * 8]
    rows = [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, " ".join(items[0]))]
    got = decontamination.contamination(docs, spark.createDataFrame(rows, "item_id long, text string"))
    of = {r.doc_id: r.text for r in docs.collect()}
    windows: dict = {}
    for i, text in rows:
        words = PLAIN.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(i))
    for r in got.collect():
        words, hit, found = PLAIN.findall(lower(of[r.doc_id])), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))


def test_personal_data():
    """The addresses and numbers are made up."""
    text = "a.b@mail.example.com_c@x.org 4111 1111 1111 1111, 10.2.33.4 999.1.1.1 +1 (614) 555-8001, 4111111111111112"
    found = [(k, text[a:b]) for k, a, b in personal_data.patterns(text)]
    assert found == [("email", "a.b@mail.example.com"), ("email", "_c@x.org"), ("ip", "10.2.33.4"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (614) 555-8001")]
    assert personal_data.patterns("1" * 100_000 + "@" * 100_000) == []
    assert personal_data.masked(text, personal_data.patterns(text)[:1]).startswith("[EMAIL]_c@x.org")


def test_addresses_with_a_written_at():
    """The addresses are made up."""
    text = "to jane.doe (at) example.com, bob[at]mail.example.org. Look (at) this: 10 sold (at) 3.50, JO (AT) EXAMPLE.COM; x7 (at) b9.net"
    (base, added), = personal_data.find([text], None)
    found = ["jane.doe (at) example.com", "bob[at]mail.example.org", "JO (AT) EXAMPLE.COM", "x7 (at) b9.net"]
    assert (base, [(k, text[a:b]) for k, a, b in added]) == ([], [("email", x) for x in found])
    assert personal_data.masked(text, added).startswith("to [EMAIL], [EMAIL]. Look (at) this")
    assert personal_data.written_emails("(at)" * 100_000 + "a" * 100_000 + "[at]") == []


def test_tagger_finds_other_writings(spark):
    """The numbers are made up; half of them are held out."""
    r = random.Random(2)
    number = lambda: f"{r.randint(200, 999)}) 555-{r.randint(1000, 9999)}"
    rows = [(i, f"please {r.choice(['call', 'ring', 'try'])} +1 ({number()} at {r.randint(1, 12)} or so") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = personal_data.fit(personal_data.labelled_windows(docs), steps=200)
    held = [f"please call 1 ({number()} at {r.randint(1, 12)} or so" for _ in range(50)]
    right = sum(any(k == "phone" for k, _, _ in added) for _, added in personal_data.find(held, tagger))
    assert right >= 45
    assert personal_data.fit([("no data", [])]) is None
    masked = personal_data.mask(docs.union(spark.createDataFrame([(None, None)], docs.schema)), tagger)
    assert masked.where("text like '%[PHONE]%'").count() == 400 and masked.where("text is null").count() == 1


def test_languages(spark):
    r = random.Random(4)
    words = {"xx": ["the", "river", "house", "with"], "yy": ["über", "straße", "und", "nicht"]}
    rows = [(i, " ".join(r.choices(words[lang], k=20)), lang) for i in range(60) for lang in words]
    docs = spark.createDataFrame(rows + [(None, None, None), (1, "12 34", None)], "doc_id long, text string, lang string")
    got = language.predict(docs, language.fit(docs.where("doc_id < 40"))).join(docs.select("doc_id", "lang").distinct(), "doc_id")
    assert {r.lang_pred for r in language.predict(docs.where("lang is null"), None).collect()} == {"und"}
    assert got.where("doc_id >= 40 and lang_pred in ('xx', 'yy')").count() == 80
    assert not language.has_letter("12 …".encode()) and language.has_letter("12 é".encode())


def test_segmentations_are_lossless_and_repeat(spark, docs):
    path = segmentation.model_path()
    got = segmentation.segment(docs, path, ["doc_id", "text"]).collect()
    with open(path, "rb") as file:
        segmenter = segmentation.Segmenter(file.read())
    assert all(segmenter.decode(np.array(r.pieces, np.int32)).decode() == (r["text"] or "") for r in got)
    again = segmentation.segment(docs.repartition(5), path, ["doc_id", "text"]).collect()
    assert Counter(map(str, got)) == Counter(map(str, again))
    drawn = Counter(map(len, segmenter.sample([b" tested"] * 5000, range(5000))))
    assert drawn[1] > drawn[2] > drawn[3] > 0
    odd = ["é€𝔘\x00" * 40 + "x" * 3000, "\x01" * 500, " " * 99 + "a"]
    odd = [*map(str.encode, odd), b"a\x80\xc3 \xff", None, b""]
    assert [segmenter.decode(x) for x in segmenter.sample(odd, range(-3, 3))] == [x or b"" for x in odd]


def test_segmentations_are_drawn_by_their_probability():
    with open(segmentation.model_path(), "rb") as file:
        segmenter = segmentation.Segmenter(file.read())
    weight = {piece: 1 / (i + 10) for i, piece in enumerate(segmenter.bytes_of) if i > 258}

    def ways(rest):
        """Every way to cut a text into pieces, with its weight."""
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in weight:
                for pieces, w in ways(rest[n:]):
                    yield (rest[:n], *pieces), w * weight[rest[:n]]

    due, draws = dict(ways(b" cold")), 40_000
    drawn = Counter(tuple(segmenter.bytes_of[i] for i in ids) for ids in segmenter.sample([b" cold"] * draws, range(draws)))
    assert set(drawn) <= set(due)
    for pieces, w in due.items():
        share = w / sum(due.values())
        assert abs(drawn[pieces] / draws - share) < 5 * (share / draws) ** 0.5 + 2 / draws


def test_token_ledger(spark, docs, scratch_dir):
    counted = token_counts.count_tokens(docs, token_counts.ranks_path())
    before, after = counted.where("doc_id < 10"), counted.where("doc_id < 10").withColumn("n_tokens", token_counts.F.lit(1))
    for _ in range(2):
        token_counts.commit(token_counts.changes(None, counted), scratch_dir, "load")
        token_counts.commit(token_counts.changes(before, after), scratch_dir, "revise")
        token_counts.commit(token_counts.changes(counted.where("doc_id >= 10"), None), scratch_dir, "delete")
    left = counted.where("doc_id is null").agg(token_counts.F.sum("n_tokens")).first()[0]
    total = token_counts.totals(spark, scratch_dir).first()
    assert (total.documents, total.tokens) == (before.count() + 1, before.count() + left)


def test_a_compacted_ledger_knows_its_batches(spark, docs, scratch_dir):
    counted = token_counts.count_tokens(docs, token_counts.ranks_path()).where("doc_id is not null").persist()
    ledgers = [f"{scratch_dir}/{name}" for name in ("first", "second", "third")]
    for k, batch in enumerate(["a", "b"]):
        token_counts.commit(token_counts.changes(None, counted.where(f"doc_id % 3 = {k}")), ledgers[0], batch)
    for old, new in zip(ledgers, ledgers[1:]):
        token_counts.compact(spark, old, new)
        token_counts.commit(token_counts.changes(None, counted.where("doc_id % 3 = 1")), new, "b")
        assert token_counts.totals(spark, new).collect() == token_counts.totals(spark, ledgers[0]).collect()
    token_counts.commit(token_counts.changes(None, counted.where("doc_id % 3 = 2")), ledgers[2], "c")
    assert token_counts.totals(spark, ledgers[2]).first().documents == counted.count()
    with pytest.raises(FileExistsError):
        token_counts.compact(spark, ledgers[0], ledgers[1])


def test_lexicon_allows_one_edit():
    lexicon = toxicity.Lexicon(["clown", "scum", "idiot"])
    near = {"clown": 0, "clwn": 1, "cloown": 1, "klown": 1, "cown": 1, "clo": None, "scum": 0, "scam": None, "idiots": 1, "xidiots": None}
    assert {w: lexicon.find(w.encode()) for w in near} == near


def test_swapped_letters_are_one_edit():
    lexicon = toxicity.Lexicon(toxicity.INSULTS)
    near = {"idoit": 1, "mroon": 1, "patehtic": 1, "lcown": 1, "idito": 1, "idoi": None, "scmu": None, "diiot": 1, "idtoi": None, "discussing": None}
    assert {w: lexicon.find(w.encode()) for w in near} == near


def test_only_the_quoted_use_of_a_term_counts_as_quoted():
    text = b"""He wrote down "you are an idiot, sir" and left. Idiot! l'idiot 'a moron' the idiots' club, 5" wide\n\nidiot" """
    words = toxicity.plain_words(text)
    assert [words[i] for i in sorted(toxicity._quoted(text))] == [b"you", b"are", b"an", b"idiot", b"sir", b"a", b"moron"]
    counts = toxicity._features(b'"idiot" ' + b"river " * 9 + b"idiot l'idiot", toxicity.Lexicon(["idiot"]), {})
    assert np.allclose(np.expm1(counts[:4]), [3, 0, 1, 0])


def test_copies_cannot_fill_the_lexicon(spark):
    copied = " ".join(f"copied{i}" for i in range(20 * toxicity.LEARNED_TERMS + 1))
    rows = [(i, copied, 1) for i in range(5)] + [(10 + i, f"grumblefish river{i}", 1) for i in range(3)] + [(20, "quiet river", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert "grumblefish" in toxicity.learn_terms(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), [])


def test_toxic_terms_of_a_text_while_known_words_are_emptied():
    # made-up terms, all of them read before; the text's only new word empties the full store of known words
    terms = [f"grumble{i}" for i in range(200)]
    seen = dict.fromkeys(map(str, range(500_001))) | {t.encode(): 0 for t in terms}
    counts = toxicity._features(" ".join([*terms, "river"]).encode(), toxicity.Lexicon(terms), seen)
    assert np.expm1(counts[:4]).round(6).tolist() == [200, 0, 0, 0]


def test_toxicity(spark):
    rows = [(i, "quiet river stone " * 5 + ("grumblefish you" if i % 3 == 0 else "lamp"), int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame([*rows, (None, None, None), (900, "", None)], "doc_id long, text string, toxic int")
    terms, weights = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 60").select("doc_id", "toxic"))
    assert "grumblefish" in terms
    got = toxicity.score(docs, terms, weights).join(docs, "doc_id")
    assert got.where("doc_id >= 60 and doc_id < 90 and (score >= 0.5) = (toxic = 1)").count() == 30


def test_licence_templates_against_all_pairs(spark):
    r = random.Random(6)
    pool = sorted({w for _, t in licenses.TEMPLATES for w in lower(t).split()})
    lines = [" ".join(r.sample(pool, r.randint(1, 30))) for _ in range(60)] + [t for _, t in licenses.TEMPLATES]
    rows = [(i, "\n".join(r.sample(lines, 3))) for i in range(60)] + [(None, None), (70, "x Apache License, Version 2 cc by nc cc by nc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for got, (_, text) in zip(sorted(licenses.scan(docs).collect(), key=lambda x: (x.doc_id is None, x.doc_id)),
                              sorted(rows, key=lambda x: (x[0] is None, x[0])), strict=True):
        want, own = set(), PLAIN.findall(lower(text))
        for label, template in licenses.TEMPLATES:
            words = PLAIN.findall(lower(template))
            width = int(licenses.SLACK * len(words))
            for at in range(max(1, len(own) - width + 1)):
                both = set(words) & set(own[at:at + width])
                named = both >= {w for w in words if w.encode() in licenses.TELLING}
                if named and len(both) >= licenses.THRESHOLD * len(set(words)) - 1e-9:
                    want.add(label)
        assert set(filter(None, got.labels.split(","))) == want | set(filter(None, got.base_labels.split(",")))
        if got.doc_id == 70:
            assert (got.n_base, got.first_word, got.last_word, got.base_labels) == (3, 1, 8, "apache-2,cc-by-nc")


def found_licences(text):
    """Labels of the templates that a text matches."""
    words = {w for _, t in licenses.TEMPLATES for w in licenses.plain_words(t.encode())}
    return set(licenses.Matcher(licenses.TEMPLATES, dict.fromkeys(words, 0)).match(licenses.plain_words(text.encode())))


def test_licence_notices_that_wrap():
    gpl = """# This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by"""
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"
    assert [found_licences(x) for x in (gpl, bsd, mpl)] == [{"gpl"}, {"bsd"}, {"mpl-2"}]


def test_licences_that_read_alike():
    far = "The film was released in May. " + "It ran for weeks. " * 20 + "MIT staff went under cover without a license."
    assert [found_licences(x) for x in (far, "Released under the Apache License", "Licensed under CC BY 4.0")] == [set()] * 3
    assert found_licences("Released under the terms of the MIT License") == {"mit"}
    assert found_licences("Licensed under CC BY-NC 4.0") == {"cc-by-nc"}


def test_url_rules(spark):
    """The hosts are made up."""
    urls = {"http://WWW.Example.com/en/1?x": "www.example.com/en/", "http://a.example.com/en/": "example.com/en/", "https://b.com/q#/": "com/",
            "https://b.com": None, "ftp://x.net/es/1": "net/es/", "x.net/es/": None, None: None, "": None, "http://b.org?u=://c.com/": None}
    urls |= {f"http://{'cheap-pills' if i % 2 else 'river'}{i}.org/{i}": None for i in range(40)}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    unwanted = F.when(F.col("rule").isNull(), F.contains("host", F.lit("pills")).cast("int"))
    got = {list(urls)[r.page_id]: r for r in url_filter.judge(pages, label=unwanted).collect()}
    assert {u: r.rule for u, r in got.items()} == urls
    assert all(got[u].verdict == ("block" if "pills" in u else "allow") for u in urls if u and u[7:].startswith(("cheap", "river")))
    assert (got["http://b.org?u=://c.com/"].host, got["http://b.org?u=://c.com/"].path) == ("b.org", "")


def test_trees_learn_from_urls_that_a_rule_decides(spark):
    """The URLs are made up; those with a short path are blocked by rule."""
    urls = [f"http://host{i}.{'net' if i < 400 else 'org'}/{'x' if i % 2 else 'a-long-name-of-a-river'}{i}" for i in range(600)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'' as suffix", "1 as block", "2 as host")
    decided = F.when(F.col("rule").isNotNull(), (F.col("rule") == "net/x").cast("int"))
    left = [r for r in url_filter.judge(pages, {"net/": "allow", "net/x": "block"}, decided).collect() if r.rule is None]
    assert len(left) == 200 and sum((r.verdict == "block") == r.path.startswith("/x") for r in left) >= 190


@pytest.mark.parametrize("run", [
    lambda d, s: quality.judge(d, quality.fit_weights(d, d.select("doc_id")), ["doc_id"]), lambda d, s: simhash.near_duplicates(d),
    lambda d, s: decontamination.contamination(d, s), lambda d, s: personal_data.spans(d, personal_data.fit(personal_data.labelled_windows(d))),
    lambda d, s: language.predict(d, language.fit(d)), lambda d, s: licenses.scan(d),
    lambda d, s: url_filter.judge(d.selectExpr("doc_id as page_id", "text as url")),
    lambda d, s: toxicity.score(d, *toxicity.fit(d, d.selectExpr("doc_id", "1 as toxic"))),
    lambda d, s: segmentation.segment(d, segmentation.model_path(), ["doc_id"]),
    lambda d, s: token_counts.count_tokens(d, token_counts.ranks_path())])
def test_empty_tables(spark, docs, run):
    items = spark.createDataFrame([], "item_id long, text string")
    assert run(docs.limit(0), items).count() == 0


def test_long_words_are_cut_the_same_one_at_a_time_and_together(monkeypatch):
    """The words are random letters, as in encoded data."""
    r = random.Random(6)
    segmenter = segmentation.Segmenter(open(segmentation.model_path(), "rb").read())
    words = ["".join(r.choice("ABCabc019+/é€") for _ in range(n)).encode() for n in (3_000, 700, 5_000, 40)]
    apart = segmenter.sample(words, [1, 2, 3, 4])
    monkeypatch.setattr(segmentation, "FEW", 0)
    together = segmenter.sample(words, [1, 2, 3, 4])
    assert [x.tolist() for x in apart] == [x.tolist() for x in together]
    assert [segmenter.decode(x) for x in apart] == words
