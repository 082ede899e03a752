"""Corpus operators against brute force, library tokenizers and held-out labels.

All texts, pages, messages and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from fraudflow.llm import bpe, merkle, packing, pages, quality, quotes, repeats, simhash, toxicity, urls
from fraudflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, simhash string, key string, kept string"


def documents(spark, texts):
    """A documents table whose further columns have names the operators use themselves."""
    rows = [(i, text, "x", None, "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(rnd, n, letters="abcdefgh"):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 7))) for _ in range(n))


ODD = [None, "", " \n\t ", "one", "Two words", "same text here again", "same text here again", "é" * 5000, "a b " * 3000]


# SimHash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, most=3):
    group = list(range(len(values)))
    for i, j in itertools.combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= most and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def test_near_duplicate_groups_match_all_pairs(spark):
    rnd = random.Random(1)
    base = prose(rnd, 400).split()
    near = []
    for _ in range(40):
        words = list(base)
        words[rnd.randrange(len(words))] = "new"
        near.append(" ".join(words))
    texts = ODD + near + [prose(rnd, rnd.randint(1, 60)) for _ in range(60)]
    values = [plain_fingerprint(t) for t in texts]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == {i: (f"{v:016x}", g) for i, (v, g) in enumerate(zip(values, plain_groups(values)))}


@pytest.mark.parametrize("block", [7, 10_000])
def test_links_connect_dense_groups(spark, block):
    rnd = random.Random(2)
    centre = rnd.getrandbits(64)
    values = {centre}
    while len(values) < 150:
        v = rnd.choice(sorted(values))
        for _ in range(rnd.randint(1, 5)):
            v ^= 1 << rnd.randrange(64)
        values.add(v)
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "simhash long"), block=block)
    place = {v: i for i, v in enumerate(signed)}
    labels = {r.node: r.component for r in connected_components(found).collect()}
    want = plain_groups(values)
    got = [labels.get(v, v) for v in signed]
    assert [got.index(g) for g in got] == [want.index(g) for g in want] and len(place) == len(values)


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (200, 201)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 200: 200, 201: 200}


# Quality


def plain_measures(text):
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_measures(spark):
    texts = [t for t in ODD if not t or len(t) < 5000] + ["a b c\nx\u00a0y # a b c d\n\nx\nx\n x", "| a | a | a | a |", "q\x1fr s"]
    got = {r[0]: tuple(r[1:6]) for r in quality.measures(documents(spark, texts)).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_quality_agrees_with_labels(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.judge_quality(docs).join(labels, "doc_id").where("not base_failed").select("kept", "quality").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.97


def test_accuracies_recover_made_up_rules():
    rnd = np.random.default_rng(3)
    good = rnd.random(20_000) < 0.7
    right = [0.95, 0.8, 0.7]
    votes = np.stack([np.where(rnd.random(len(good)) < r, 1, -1) * np.where(good, 1, -1) for r in right], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    found = quality.rule_accuracies(patterns, counts.astype(float))
    assert found.share == pytest.approx(0.7, abs=0.1)
    assert found.on_good == pytest.approx(right, abs=0.1)


# Packing


def test_bucket_tops_are_optimal():
    rnd = random.Random(4)
    tops = np.array(sorted(rnd.sample(range(1, 60), 9)))
    counts = np.array([rnd.randint(1, 9) for _ in tops])

    def padding(chosen):
        return sum(c * (next(t for t in chosen if t >= top) - top) for top, c in zip(tops, counts))

    best = min(padding([*cut, tops[-1]]) for cut in itertools.combinations(tops[:-1], 3))
    assert padding(packing.bucket_tops(tops, counts, tops * counts, 4)) == best


def test_every_document_is_packed_once(spark):
    texts = ODD + [prose(random.Random(i), i) for i in range(80)]
    rows = packing.pack(documents(spark, texts), token_budget=500, buckets=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    batches = {}
    for r in rows:
        assert r.n_tokens == len((texts[r.doc_id] or "").split()) <= r.bucket_tokens
        batches.setdefault(r.batch_id, []).append(r)
    for own in batches.values():
        assert len(own) == 1 or sum(r.bucket_tokens for r in own) <= 500
        assert sorted(r.position for r in own) == list(range(len(own)))


# Web pages


def test_articles_keep_a_headline_that_a_host_repeats(spark):
    """Made-up pages of one host with a menu, a repeated headline and own text."""
    page = "<body><div class='top'>Welcome to us</div><article><h1>Weekly report</h1><p>{}</p></article></body>"
    plain = "<body><div class='top'>Welcome to us</div><p>{}</p></body>"
    for form, head in ((page, "Weekly report\n"), (plain, "")):
        rows = [(i, f"http://a.example/{i}", form.format(f"number {i} of them")) for i in range(12)]
        found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
        assert {r.page_id: r.text for r in found} == {i: f"{head}number {i} of them" for i in range(12)}


def test_deep_and_long_pages_are_aligned():
    deep = ["<div>" * 5000 + word for word in ("one", "two")]
    assert [("one", "two")] == [p[1:] for p in pages.match(*(pages.folded(pages.parse(d)[0]) for d in deep)) if p[1]]
    rows = [[f"<div class='{'abc'[i * k % 3]}'><p>{i * k}</p><ul><li>{i}</ul></div>" for i in range(3000)] for k in (1, 2)]
    one, other = (pages.folded(pages.parse("".join(r))[0]) for r in rows)
    assert len(list(pages.match(one, other))) > 6000


# Toxicity


def test_toxicity_on_held_out_and_misspelt_words(spark):
    rnd = random.Random(5)
    texts, labels = [], []
    for i in range(700):
        words = prose(rnd, rnd.randint(5, 80), "abcdeghlst").split()
        toxic = i % 3 == 0
        for _ in range(toxic and 1 + len(words) // 20):
            words.insert(rnd.randrange(len(words)), "zonk" + rnd.choice(["er", "ed", "ish", "y", "ing"]))
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    docs = documents(spark, texts + ODD + ["what a zonkerz of text"])
    known = spark.createDataFrame([*labels, (5000, 1), (6000, None)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, known).collect()}
    held = [i for i, _ in labels if rows[i].held_out]
    assert np.mean([rows[i].predicted == labels[i][1] for i in held]) > 0.95
    assert rows[len(texts) + len(ODD)].predicted == 1
    assert all(0 <= r.score <= 1 for r in rows.values()) and len(rows) == len(texts) + len(ODD) + 1


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.score_toxicity(documents(spark, ODD), labels).collect()} == {0}


# Byte-level BPE


def test_bpe_equals_the_library(spark):
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(6)
    texts = ODD + ["<|endoftext|>", "x" * 3000, "日本語 текст 🎉\r\n  12,5 it's", "".join(rnd.choices("ab é'\n1🎉", k=4000))]
    rows = bpe.decode(bpe.encode(documents(spark, texts), ranks), ranks).collect()
    assert {r.doc_id: (list(r.ids), bytes(r.decoded)) for r in rows} == {
        i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)
    }
    for piece in ("x" * 3000, "unbelievably", "🎉é"):
        assert list(bpe.merge(piece.encode(), ranks)) == library._encode_single_piece(piece.encode())


# Fingerprints


def test_fingerprints_and_edits(spark, monkeypatch):
    monkeypatch.setattr(merkle, "GROUP", 4)
    rnd = random.Random(7)
    texts = ODD + ["\n".join(prose(rnd, 30) for _ in range(rnd.randint(1, 9))) for _ in range(40)]
    rows = {r.doc_id: r for r in merkle.compare_with_edits(documents(spark, texts)).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(t or "" for t in texts):
        following = texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (text == edited)
        assert (rows[i].near_next == 1) == (text == following)
        if i >= len(ODD) and i + 1 < len(texts):
            assert rows[i].near_edited > 0.3 > rows[i].near_next


def test_repeated_id_that_begins_a_group(spark, monkeypatch):
    monkeypatch.setattr(merkle, "GROUP", 1)  # every id begins a group
    ids = [1, 2, 3, 4, 4, 5, 6]
    docs = spark.createDataFrame([(i, f"text {n}") for n, i in enumerate(ids)], "doc_id long, text string")
    assert sorted(r.doc_id for r in merkle.compare_with_edits(docs).collect()) == ids


def test_differing_branches_locate_edits():
    one = merkle.fingerprint("a b c\nd e f\n\ng h\ni j")
    # Sections swapped as wholes agree; of the changed paragraph only the first phrase does.
    assert merkle.likeness(one, merkle.fingerprint("g h\ni j\n\na b c\nd e f")) == 1.0
    assert merkle.likeness(one, merkle.fingerprint("a b c\nd e f\n\ng h\ni k")) == 11 / 12
    assert merkle.likeness(one, merkle.fingerprint("x y z")) == 0.0
    assert merkle.differing_paragraphs(one, merkle.fingerprint("a b c\nd e f\n\ng h\ni k")) == [(1, 1)]
    assert merkle.differing_paragraphs(one, one) == []


# URLs


def test_url_parts_rules_and_classifier(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block")]
    cases = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "x://y.org": ("y.org", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
        "http://sub.bigwin.net/a": ("sub.bigwin.net", "/a", None, "block"),
        "http://quiet.news.net/b": ("quiet.news.net", "/b", None, "allow"),
    }
    known = [(f"http://{h}{i}.net/p{i}", h == "bigwin") for i in range(20) for h in ("bigwin", "news", "garden")]
    pages_ = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    rows = urls.judge_urls(pages_, spark.createDataFrame(known, "url string, unwanted boolean"), rules).collect()
    for r, want in zip(sorted(rows, key=lambda r: r.page_id), cases.values()):
        assert (r.host, r.path, r.rule) == want[:3]
        assert r.verdict == want[3] if want[3] else r.verdict in ("allow", "block")


# Web pages


@pytest.mark.parametrize("together", [4, pages.TOGETHER])
def test_main_text_and_template(spark, monkeypatch, together):
    monkeypatch.setattr(pages, "TOGETHER", together)

    def page(i):
        return (
            f"<html><head><title>T{i}</title><script>var a='</p>'</script></head><body><nav>Home {i}</nav>"
            f"<div class='top'>Our daily paper</div><div class=story><h1>Title&nbsp;{i}</h1><p>First   line {i}\n on"
            f"<br>and <b>bold &amp; more<p>Second {i * 7}</div><div id='comments'>I disagree {i}</div>"
            f"<div class=foot-note>All rights kept</div><form>Search {i}</form></body>"
        )

    rows = [(i, "http://a.example/x", page(i)) for i in range(12)] + [(90, None, None), (91, "u", ""), (92, "u", "plain")]
    got = {r.page_id: r for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    for i in range(12):
        assert got[i].text == f"Title {i}\nFirst line {i} on and bold & more\nSecond {i * 7}"
        assert got[i].n_chars == len(got[i].text)
    assert [got[i].text for i in (90, 91, 92)] == ["", "", "plain"]


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><div>Title</div><p>Story</p><div class=sidebar>Aside</div>",
        "<body class='nav-open'><main id=search><h1>Title</h1><p>Story</p></main><div class=menu>Aside</div>",
        "<article class='post has-comments'><h1>Title</h1><p>Story</p><div class=comments>Aside</div></article>",
        "<article><div class=entry-header><h2>Title</h2></div><p>Story</p><div class='share header'>Aside</div></article>",
        "<div class=sidebar-right><article><h1>Title</h1><p>Story</p></article><div class=ads>Aside</div></div><p>Outside</p>",
        "<div class=sidebar-right><h2>Title</h2><p>Story</p><div class=sidebar>Aside</div></div><footer>Aside</footer>",
        "<div class='story with-sidebar-left'><h2>Title</h2><p>Story</p></div><div class='ads no-print'>Aside</div>",
        "<div class=story><h1>Title</h1><p>Story</p></div><div class=related><article><h1>Aside</h1></article></div>",
    ],
)
def test_names_do_not_hide_the_main_text(page):
    assert pages.main_text(page) == "Title\nStory"


def page_texts(spark, bodies, partitions=1):
    """The main text of pages of one host with these bodies, read from so many partitions."""
    rows = [(i, f"http://a.example/{i}", body) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions, "page_id")
    return [r.text for r in sorted(pages.extract_text(table).collect(), key=lambda r: r.page_id)]


def test_template_does_not_depend_on_partitions(spark):
    bodies = [None, "", *(f"<div class=top>Our paper</div><p>{prose(random.Random(i), 9)}</p>" for i in range(12))]
    want = ["", "", *(prose(random.Random(i), 9) for i in range(12))]
    assert page_texts(spark, bodies) == page_texts(spark, bodies, 40) == want

def test_template_longer_than_the_content_and_copies(spark):
    notice = "<div class=top>" + "All rights are kept by our paper. " * 9 + "</div>"
    short = [f"<nav>{i}</nav>{notice}<p>Story {i}</p>" for i in range(12)]
    assert page_texts(spark, short, 3) == [f"Story {i}" for i in range(12)]
    copies = [f"<nav>{i}</nav><h1>Title</h1><p>Story</p>" for i in range(12)]
    assert page_texts(spark, copies, 3) == ["Title\nStory"] * 12


# Quotations


def test_conversations_from_quotes(spark):
    said = [
        (1, 0, "ann", "Shall we meet?\nMonday is fine."),
        (1, 1, "bob", "> shall  we meet?\n> Monday is fine.\nYes."),
        (1, 2, "cat", ">> Shall we meet?\n> Yes.\nMe too."),
        (1, 3, "dan", "Something else"),
        (1, 4, "eve", "> Monday is fine.\nNot for me.\n> unknown words"),
        (1, 5, "fay", "> Something else\nWhat?"),
        (2, 0, "ann", None),
        (2, 1, "bob", "> Shall we meet?\nOther thread"),
        (None, None, None, "> x"),
    ]
    rows = quotes.build_conversations(spark.createDataFrame(said, "thread_id long, position long, role string, text string"))
    got = {(r.thread_id, r.position): (r.conversation, r.replies_to, r.depth, r.text) for r in rows.collect()}
    assert got == {
        (1, 0): (0, None, 0, "Shall we meet?\nMonday is fine."),
        (1, 1): (0, 0, 1, "Yes."),
        (1, 2): (0, 1, 2, "Me too."),
        (1, 3): (3, None, 0, "Something else"),
        (1, 4): (0, 0, 1, "Not for me.\n> unknown words"),
        (1, 5): (3, 3, 1, "What?"),
        (2, 0): (0, None, 0, ""),
        (2, 1): (1, None, 0, "> Shall we meet?\nOther thread"),
        (None, None): (None, None, 0, "> x"),
    }


def test_short_replies_link_to_the_latest_that_says_the_same(spark):
    """Made-up threads in which few different words are said again and again."""
    rnd, said, want = random.Random(9), [], {}
    for thread in range(20):
        own = []
        for position in range(15):
            words = rnd.choice(["Yes.", "No.", "Why?", ">>> print(1)"])
            quoted = rnd.choice(["yes.", "No.", "why?", None])
            said.append((thread, position, "x", f"> {quoted}\n{words}" if quoted else words))
            earlier = [i for i, text in enumerate(own) if quoted and text.lower() == quoted.lower()]
            unknown = f"> {quoted}\n" if quoted and not earlier else ""
            want[thread, position] = (earlier[-1] if earlier else None, unknown + words)
            own.append(words)
    rows = quotes.build_conversations(spark.createDataFrame(said, "thread_id long, position long, role string, text string"))
    # A quote right before a line with marks of another depth is still a passage of its own.
    assert {(r.thread_id, r.position): (r.replies_to, r.text) for r in rows.collect()} == want


def test_conversations_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "thread_id long, position long, role string, text string")
    assert quotes.build_conversations(empty).count() == 0


def test_long_and_branching_reply_chains(spark):
    rnd = random.Random(8)
    answers = {(t, i): i - 1 if t == 1 else rnd.randrange(i) for t in (1, 2) for i in range(1, 70)}
    want = {}
    for (t, i), target in answers.items():
        want[t, i] = (target, 0, want[t, target][2] + 1 if target else 1)
    links = spark.createDataFrame([(t, i, a) for (t, i), a in answers.items()], "thread_id long, position long, replies_to long")
    rows = quotes.reply_trees(links).collect()
    assert len(rows) == len(want)
    assert {(r.thread_id, r.position): (r.replies_to, r.root, r.depth) for r in rows} == want


@pytest.mark.parametrize(
    "operator",
    [simhash.near_duplicate_groups, quality.judge_quality, packing.pack, merkle.compare_with_edits],
)
def test_empty_tables(spark, operator):
    assert operator(documents(spark, []).limit(0)).count() == 0


def test_missing_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(merkle, "GROUP", 2)
    ids = [None, None, 1, 1, 1, 2, 2, 3, 4, 4, 5]
    rows = [(i, text, "x", None, "y") for i, text in zip(ids, [*ODD, "more", "one"])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame([(None, 1), (1, 0), (1, 0), (4, 1)], "doc_id long, toxic int")
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    for result in (
        simhash.near_duplicate_groups(docs),
        quality.judge_quality(docs),
        packing.pack(docs),
        toxicity.score_toxicity(docs, labels),
        bpe.round_trip(docs, ranks),
        merkle.compare_with_edits(docs),
        repeats.remove_repeats(docs),
    ):
        got = [row.doc_id for row in result.select("doc_id").collect()]
        assert sorted(got, key=lambda i: i or 0) == ids, result.columns
