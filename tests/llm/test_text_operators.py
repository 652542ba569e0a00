"""Operators on single texts and pages, against plain references and round trips."""

from __future__ import annotations

import hashlib
import io
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from visitlens.llm import byte_bpe, byte_cnn, host_rules, html_text, licenses, toxicity, warc, word_tokens
from visitlens.llm.vocab_files import read_vocabulary, vocabulary_path

ALPHABET = "ab's'tre'vell'd  \n\t1 2é?!- 　中ΣİÅZ\x1c "


def odd_texts(count: int = 3000) -> list[str]:
    rng = random.Random(7)
    made = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40))) for _ in range(count)]
    return [*made, "", " ", "'ll", "'l", "\n's", "''s", "it's's", "a  ", "é É", "word " * 3000, "a" * 5000]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return read_vocabulary(vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_gives_the_librarys_ids_and_decodes_to_the_same_bytes(spark, ranks):
    import base64

    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("whole", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    texts = [None, *odd_texts()]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    encoded = rows.select("i", byte_bpe.encode(F.col("text"), ranks).alias("t"))
    for row in encoded.select("i", "t", byte_bpe.decode(F.col("t"), ranks).alias("back")).collect():
        text = texts[row.i] or ""
        assert row.t.ids == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
        ends = [*row.t.starts[1:], len(text.encode())]
        assert [ranked for ranked in (text.encode()[a:b] for a, b in zip(row.t.starts, ends))] == [library.decode_single_token_bytes(i) for i in row.t.ids]


def test_word_ids_equal_those_of_whole_texts():
    words = word_tokens.WordIds(read_vocabulary(vocabulary_path("word_bpe_49k.json")))
    for text in [*odd_texts(), "a<|endoftext|>b"]:
        assert words.of(text) == words.whole(text)


PAGE = """<!DOCTYPE html><html><head><title>Shop</title><style>p{}</style></head><body><header><a href="/">Home</a> Shop</header>
<nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav><div id="cookie-notice">We use cookies on this page.</div>
%s<aside>See also this.</aside><form><label>Mail</label><input></form><section class="comments"><p>I think that this is
the best that I have read in all of my life, and you should read it too.</p></section><footer>&copy; Shop</footer></body>"""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>Only this.</p>", "Only this."),
        (PAGE % "<article><h1>A &amp; B</h1><p>First&nbsp; <b>para</b>graph.<br>More<p>x | y | z<script>a('</p>')</script></article>", "A & B First paragraph. More x | y | z"),
        (PAGE % "<div><h2>Title</h2><p>The story of a town that is by the sea and of the people who live in it all of the year.</p><p>It ends.</p></div>",
         "Title The story of a town that is by the sea and of the people who live in it all of the year. It ends."),
        ("<article><p>Cut off &am", "Cut off &am"),
    ],
)
def test_page_text_is_the_article_alone(page, text):
    assert html_text.page_text(page) == text


STORY = "The story of a town that is by the sea and of the people who live in it all of the year."
COMMENTS = f"<section class='comments'><article class='comment'><p>{'I think that this is the best that I have read in all of my life. ' * 9}</p></article></section>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body><div class='layout has-sidebar'><article><p>{STORY}</p></article><div class='sidebar'>Other stories</div></div></body>",
        f"<body><div class='sidebar-right'><article><p>{STORY}</p></article><div class='sidebar'>Other stories</div></div></body>",
        f"<body><article class='post comments-open'><p>{STORY}</p></article>{COMMENTS}</body>",
        f"<body><div id='sidebar-layout'><article><p>{STORY}</p></article>{COMMENTS}</div></body>",
        f"<body><form id='page'><main><p>{STORY}</p></main></form></body>",
        f"<html><head><title>Town</title><meta charset=utf-8><body><p>{STORY}</p></body></html>",
        f"<html><head><title>Town</title><p>{STORY}</p></html>",
        f"<head><title>Town</title>{STORY}",
    ],
)
def test_wrappers_named_after_parts_and_open_heads_keep_the_story(page):
    assert html_text.page_text(page) == STORY


def test_stop_words_decide_inside_articles_and_outside_them():
    """The advert is made up for the test."""
    advert = "Turbo blender 3000: 50% off, free shipping, order today, limited stock, code SAVE50, blender-shop.example"
    cards = "<article><h3>Harbour</h3><p>New boats</p></article><article><h3>Market</h3><p>Fresh fish</p></article>"
    russian = "Город стоит у моря, и люди живут в нём круглый год, а летом сюда приезжают гости со всей страны."
    code = "for (int i = 0; i < count; i++) { total += price[i] * quantity[i]; } printf(total);"
    assert html_text.page_text(f"<article><p>{STORY}</p><p>{advert}</p><p>It ends.</p></article>") == f"{STORY} It ends."
    assert html_text.page_text(f"<div><h1>Town</h1><p>{STORY}</p><p>It ends.</p></div>{cards}") == f"Town {STORY} It ends."
    assert html_text.page_text(f"<article><p>{STORY}</p><pre>{code}</pre></article><div>Shop 2024</div>") == f"{STORY} {code}"
    assert html_text.page_text(f"<div class='sidebar-right'><p>{russian * 3}</p></div>") == russian * 3


def plain_stats(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    again = {i + s for i, w in enumerate(windows) if windows.count(w) > 1 for s in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    copies = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(again)


def test_rule_statistics_match_a_plain_count():
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a ", "b ", "é ", "# ", "a\n", "b|\n", " ", "\t"]) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    assert host_rules.text_stats(None) == (0,) * 5
    for text in texts:
        assert host_rules.text_stats(text) == plain_stats(text)


def test_hosts_that_mostly_fail_lose_their_good_documents_and_small_ones_do_not(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [("bad", bad)] * 60 + [("bad", good)] * 5 + [("fine", good)] * 60 + [("fine", bad)] * 5 + [("new", bad), ("new", good), (None, good), (None, None)]
    documents = spark.createDataFrame([(i, h, t, "x") for i, (h, t) in enumerate(rows)], "doc_id int, source string, text string, count string")
    judged = host_rules.judge(documents, ["doc_id"], "text", "source").collect()
    kept = {r.doc_id for r in judged if r.kept}
    assert kept == {i for i, (h, t) in enumerate(rows) if t == good and h != "bad"}
    stayed = host_rules.keep_good(documents, "text", "source")
    assert stayed.columns == documents.columns
    assert {r.doc_id for r in stayed.collect()} == kept
    assert host_rules.judge(documents.limit(0), ["doc_id"], "text", "source").count() == 0


@pytest.mark.parametrize("failing", [50, 4, 3])
def test_small_hosts_among_small_hosts_keep_their_good_documents(spark, failing):
    """Thousands of hosts with one document each, of which every so-manieth fails, and one with three."""
    rows = [(f"one{i}", i % failing == 0) for i in range(3000)] + [("three", True), ("three", True), ("three", False)]
    verdicts = host_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"))
    found = {r.host: r for r in verdicts.collect()}
    assert found["three"].host_kept and found["three"].fail_rate < 0.5
    assert found["one1"].host_kept


def test_good_documents_stay_where_most_hosts_fail(spark):
    rows = [(f"one{i}", i % 3 > 0) for i in range(3000)]
    verdicts = host_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"))
    assert verdicts.where("host_kept").count() == 1000


def test_the_priors_weight_is_found_again(spark):
    rng = np.random.default_rng(4)
    for weight in (1, 5, 80):
        documents = rng.integers(1, 12, 20_000)
        failures = rng.binomial(documents, rng.beta(0.3 * weight, 0.7 * weight, 20_000))
        hosts = spark.createDataFrame(list(zip(documents.tolist(), failures.tolist())), "documents long, failures long")
        assert 0.7 < host_rules.prior_weight(hosts, 0.3) / weight < 1.45


def test_passages_are_the_maximal_ones():
    """Against the definition: the best passage first, then the same on both sides of it."""

    def best(scores: list[float], start: int) -> list[tuple[int, int]]:
        sums = [(sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        _, _, a, b = max(sums)
        return best(scores[:a], start) + [(start + a, start + b)] + best(scores[b:], start + b)

    rng = random.Random(5)
    for _ in range(200):
        scores = [round(rng.uniform(1.01, 4), 3) if rng.random() < 0.3 else -toxicity.WORD_COST for _ in range(18)]
        at = [i for i, s in enumerate(scores) if s > 0]
        assert [p[:2] for p in toxicity.passages(at, [scores[i] for i in at])] == best(scores, 0)


def test_only_near_copies_share_a_signature():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    pairs = [f"{word()} {word()}" for _ in range(200)]
    texts = [" ".join(rng.sample(pairs, 80)) for _ in range(300)]  # any two share some pairs of words
    signatures = [r["signature"] for r in toxicity.signed(pa.array([*texts, "one", "two"])).to_pylist()]
    assert len(set(signatures)) > 290
    long = [" ".join(word() for _ in range(400)) for _ in range(200)]
    copies = toxicity.signed(pa.array([text + " more" for text in long])).to_pylist()
    assert sum(a["signature"] == b["signature"] for a, b in zip(toxicity.signed(pa.array(long)).to_pylist(), copies)) > 180


def test_toxic_words_are_learned_and_found(spark):
    """The insults are made up for the test."""
    rng = random.Random(1)
    words = [f"{a}{b}{c}" for a in "bdfglm" for b in "aeiou" for c in ("ran", "sto", "vel")]
    text = lambda extra: " ".join(rng.choice(words) for _ in range(80)) + extra + " ".join(rng.choice(words) for _ in range(80))
    rows = [(text(" zugbor " if i % 5 == 0 else " "), int(i % 5 == 0)) for i in range(400)]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate([*rows, (None, 0), ("x", None)])], "id int, text string, toxic int")
    model = toxicity.fit(rows.select("id", "text"), rows.select("id", "toxic"))
    assert toxicity.fit(rows.select("id", "text").limit(0), rows.select("id", "toxic").limit(0)).scores == {}
    texts = [text(" Zugbor, "), text(" "), "", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", toxicity.judged(F.col("text"), model).alias("j"))
    judged = {r.i: r.j for r in found.collect()}
    assert judged[0].score > 0.9
    assert [texts[0][p.start : p.end] for p in judged[0].passages] == ["Zugbor"]
    assert all(judged[i].score < 0.3 and not judged[i].passages for i in (1, 2, 3))


def test_licences_are_named_with_their_version():
    text = "Some text.\nLicensed under the Apache License, Version 2.0.\nMore.\nLicensed under CC BY-NC 4.0. A licence to kill.\n"
    found = licenses.text_licenses(text)
    assert [(f["license"], text[f["start"] : f["end"]]) for f in found] == [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ]
    assert licenses.text_licenses("Licensed under the Apache License, Version 1.1.") == []
    assert licenses.text_licenses(None) == []
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software."
    assert [f["license"] for f in licenses.text_licenses("Intro\n" + mit)] == ["MIT"]


GNU_NOTICE = """This %s is free software: you can redistribute it and/or modify
it under the terms of the GNU %s Public License as published by
the Free Software Foundation, either version %s of the License, or
(at your option) any later version."""


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (GNU_NOTICE % ("program", "General", "3"), ["GPL-3.0"]),
        (GNU_NOTICE % ("program", "Affero General", "3"), ["AGPL-3.0"]),
        (GNU_NOTICE % ("library", "Lesser General", "3"), ["LGPL-3.0"]),
        (GNU_NOTICE % ("library", "Lesser General", "2.1"), ["LGPL-2.1"]),
        (GNU_NOTICE % ("library", "Lesser General", "7"), []),
        ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", ["CC-BY-ND-4.0"]),
        ("Creative Commons Attribution-NoDerivatives 4.0 International", ["CC-BY-ND-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-Sampling 4.0 International License.", []),
        ("This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available at", ["EPL-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ],
)
def test_licences_with_similar_notices_are_told_apart(text, names):
    assert [f["license"] for f in licenses.text_licenses(f"Intro.\n{text}\nMore.")] == names


def test_compression_chooses_between_wordings_that_both_fit(monkeypatch):
    notice = GNU_NOTICE.replace("; you", ": you") % ("program", "General", "2")
    assert [f["license"] for f in licenses.text_licenses(notice)] == ["GPL-2.0"]
    licenses._notice.cache_clear()
    monkeypatch.setattr(licenses, "_savings", lambda content, closer: [1] * len(licenses._wordings()))
    assert [f["license"] for f in licenses.text_licenses(notice)] == ["LGPL-2.0"]  # one word longer
    licenses._notice.cache_clear()


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("MIT License", "MIT"),
        ("License: MIT", "MIT"),
        ("                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", "Apache-2.0"),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007", "GPL-3.0"),
    ],
)
def test_headings_of_whole_licences_are_found(text, name):
    assert [(f["license"], f["differences"]) for f in licenses.text_licenses(f"Intro.\n\n{text}\n\nCopyright (C) someone.")] == [(name, 0)]


def test_licences_of_a_column(spark):
    rows = spark.createDataFrame([(1, "Under: License: MIT."), (2, ""), (3, None)], "id int, text string")
    for table, expected in ((rows, {1: ["MIT"], 2: [], 3: []}), (rows.limit(0), {})):
        found = table.select("id", licenses.licenses(F.col("text")).alias("n")).collect()
        assert {r.id: [n.license for n in r.n] for r in found} == expected


def test_every_notice_on_one_long_line_is_found():
    from visitlens.llm.license_texts import WORDINGS

    wordings = [(name, " ".join(text.split())) for name, texts in WORDINGS.items() for text in texts]
    for between in (" ", " Some words of the story, with no licence at all. ", " word" * 400 + " "):
        text, expected = "Intro", []
        for name, wording in wordings + wordings[::-1]:
            text += between
            expected.append((name, len(text)))
            text += wording
        assert [(f["license"], f["start"]) for f in licenses.text_licenses(text)] == expected


def test_damaged_archives_are_refused():
    payload = b"<p>hello</p>"
    good = warc.record(1, "http://a.example/", payload, hashlib.sha1(payload).hexdigest(), None, "2025-01-01T00:00:00Z")
    assert [r[:3] for r in warc.read_records(io.BytesIO(good + good))] == [(1, "http://a.example/", payload)] * 2
    plain = zlib.decompress(good, 31)
    for broken in (good[:-9], zlib.compress(plain.replace(b"hello", b"jello"), wbits=31), zlib.compress(plain[:-6] + b"\r\n\r\n", wbits=31)):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(broken)))


def test_archives_hold_equal_payloads_once(spark, scratch):
    big = "x" * 1000
    pages = [(1, "http://a", big), (2, None, big), (3, "http://c\r\nd", "small"), (4, "http://d", "small"), (5, "http://e", None), (6, "http://f", "é" * 600)]
    records = warc.record_types(spark.createDataFrame(pages, "page_id long, url string, html string"))
    read = warc.read_archives(warc.write_archives(records, f"{scratch}/warc", "2025-01-01T00:00:00Z"))
    rows = {r.page_id: r for r in read.collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {i: ("revisit", 2) if i == 1 else ("response", None) for i in range(1, 7)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert rows[page_id].payload_bytes == len(payload)
        assert rows[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
        assert page_id == 1 or bytes(rows[page_id].payload) == payload


def drawn_network() -> byte_cnn.Network:
    rng = np.random.default_rng(5)
    wide = 2 * byte_cnn.STRIDE * byte_cnn.CHANNELS
    shapes = (256, byte_cnn.CHANNELS), (wide, byte_cnn.FILTERS), (byte_cnn.FILTERS, byte_cnn.TRAITS), (byte_cnn.TRAITS,), (1,)
    return byte_cnn.Network(*(rng.normal(size=shape).astype(np.float32) / 3 for shape in shapes))


@pytest.mark.parametrize("size", [0, 1, byte_cnn.CHUNK, byte_cnn.CHUNK + 1, 1000])
def test_network_scores_equal_plain_loops(size):
    net = drawn_network()
    text = "".join(random.Random(size).choices("ab c,é\n", k=size))
    data = text.encode().ljust(byte_cnn.CHUNK, b"\0")
    step = byte_cnn.POSITIONS * byte_cnn.STRIDE
    begins = [*range(0, len(data) - byte_cnn.CHUNK, step), len(data) - byte_cnn.CHUNK]
    traits = []
    for begin in begins:
        strongest = []
        for f in range(byte_cnn.FILTERS):
            seen = ([x for byte in data[at : at + 2 * byte_cnn.STRIDE] for x in net.bytes[byte]] for at in range(begin, begin + step, byte_cnn.STRIDE))
            strongest.append(max(sum(x * w for x, w in zip(window, net.filters[:, f])) for window in seen))
        traits.append([sum(s * w for s, w in zip(strongest, net.traits[:, t])) for t in range(byte_cnn.TRAITS)])
    logit = sum(max(column) * w for column, w in zip(zip(*traits), net.weights)) + net.offset[0]
    assert byte_cnn.score_texts(net, ["other", text])[1] == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-4)


@pytest.mark.parametrize("shift", [0, 1, 37])
def test_chunks_cover_every_byte(shift):
    for size in (1, byte_cnn.CHUNK, byte_cnn.CHUNK + 1, 3 * byte_cnn.CHUNK):
        text = "".join(chr(32 + i % 90) for i in range(size))
        rows = [bytes(row).rstrip(b"\0").decode() for row in byte_cnn.chunks(text, shift)]
        covered = 0
        for row in rows:
            begin = max(i for i in range(covered + 1) if text.startswith(row, i))
            covered = max(covered, begin + len(row))
        assert covered == size


def test_slopes_equal_small_changes_of_the_loss():
    net = byte_cnn.Network(*(x.astype(np.float64) for x in drawn_network()))
    texts, labels = ["abc " * 60, "The cat sat on a mat, and then. " * 9], np.array([0.0, 1.0])
    cut = [byte_cnn.chunks(t) for t in texts]
    found = byte_cnn.slopes(net, np.concatenate(cut), np.array([0, len(cut[0])]), labels)

    def loss() -> float:
        p = byte_cnn.score_texts(net, texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for value, slope in zip(net, found):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = value[at]
        value[at] = before + 1e-2
        above = loss()
        value[at] = before - 1e-2
        below = loss()
        value[at] = before
        assert slope[at] == pytest.approx((above - below) / 2e-2, rel=0.05, abs=1e-4)


def test_network_learns_to_tell_repetition_from_text(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioubdfgklmnprst") for _ in range(rng.randint(2, 9)))
    good = lambda: " ".join(word() for _ in range(rng.randint(40, 300)))
    bad = lambda: f"{word()} {word()} " * rng.randint(20, 150)
    rows = [(i, bad() if i % 4 == 0 else good(), int(i % 4 > 0)) for i in range(600)]
    rows = spark.createDataFrame([*rows, (-1, None, 1), (-2, "x", None)], "id int, text string, label int")
    network = byte_cnn.fit(rows.select("id", "text"), rows.select("id", "label"))
    scores = byte_cnn.score_texts(network, [good() for _ in range(50)] + [bad() for _ in range(50)])
    assert (scores[:50] >= 0.5).mean() > 0.95
    assert (scores[50:] < 0.5).mean() > 0.95
    assert np.isfinite(byte_cnn.score_texts(network, ["", None, "a", "b" * 100_000])).all()
    assert byte_cnn.score_texts(network, []).size == 0
    assert byte_cnn.fit(rows.select("id", "text").limit(0), rows.select("id", "label").limit(0)) == 1.0


def test_article_paragraphs_with_few_stop_words_stay():
    prose = "The reader will find that it was the best of all the years, and so it is for us and for them too."
    names = "Anna Berger, Paulo Ruiz, Jeanne Moreau, Tomas Nilsson, Ayumi Sato, Pedro Alves, Maria Rossi and Karl Braun"
    page = f"<nav><a href=/>Home</a></nav><article><p>{prose}</p><p>{names}</p><p>Short end.</p></article><footer>{names}</footer>"
    assert html_text.page_text(page) == f"{prose} {names} Short end."


@pytest.mark.parametrize(
    "page",
    ["<a " * 100_000, '<a "' * 100_000 + '">"', "<div>" * 100_000, "<div class=menu>" * 100_000, "<p>" + "<b>" * 50_000 + "<dd></dd>" * 50_000, "<title>" + "</title " * 100_000],
    ids=["unclosed tags", "open quotes", "nested elements", "nested menus", "open inline elements", "unclosed end tags"],
)
def test_time_grows_with_the_page(page):
    began = time.process_time()
    html_text.page_text(page)
    assert time.process_time() - began < 30  # quadratic time takes minutes


def test_main_text_of_a_column(spark):
    story = "It was the first day of the year, and all of us were on the way to the sea with the dogs."
    rows = [(1, f"<body><article><p>{story}</p></article></body>"), (2, None), (3, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page_id: r.text for r in pages.select("page_id", html_text.main_text(pages.html).alias("text")).collect()}
    assert found == {1: story, 2: "", 3: ""}
    assert pages.limit(0).select(html_text.main_text(pages.html)).count() == 0
