"""Secrets, chat formatting, archives, main text and the quality classifier.  All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.llm import chat, html_text, quality, secrets, warc

DOCS = "doc_id long, text string, source string"


def test_secret_patterns_and_random_strings():
    key = "AKIA" + "Q7RT2MXK9PLW4ZNB"
    text = f'password = "hunter2hunter2" {key} deadbeefdeadbeef0 token: short é Zx9Qk2Lm8Rt4Vw7Yp3Ns6Bd'
    spans = secrets.secret_spans(text)
    assert [kind for *_, kind in spans] == ["assign", "access", "hex", "random"]
    assert text[spans[1][0]:spans[1][1]] == key
    assert secrets.mask(text, spans) == '[secret]" [secret] [secret] token: short é [secret]'


def test_public_and_plain_strings_are_no_secrets():
    for text in ("", "https://example.org/a/Zx9Qk2Lm8Rt4Vw7Yp3Ns6Bd", "Donaudampfschifffahrtsgesellschaft",
                 "--------------------------------", "123e4567-e89b-12d3-a456-426614174000"):
        assert not [s for s in secrets.secret_spans(text) if s[2] == "random"]


def test_the_whole_of_a_key_is_masked():
    key = "iK2ZxQ9vLmT4RbW7sYgJ" + "0123456789abcdef" + "yBMWq8PfXr5CtN3dHkVz"  # made up, with a hexadecimal number inside
    spans = secrets.secret_spans(f"use {key} now")
    assert {kind for *_, kind in spans} == {"hex", "random"} and secrets.mask(f"use {key} now", spans) == "use [secret] now"


def test_a_link_is_public_however_long():
    key = "Zx9Qk2Lm8Rt4Vw7Yp3Ns6Bd"
    for length in (0, 100, 310, 5000):
        link = "https://example.org/" + "a.b/" * (length // 4) + "?" + key
        assert secrets.secret_spans(link) == [] and len(secrets.secret_spans(f"{link} {key}")) == 1
    assert secrets.secret_spans(f"sha256-{key} md5:{key}") == []


def test_spans_match_a_plain_version():
    rng = random.Random(6)
    parts = ["AKIA", "0123456789abcdef", "password=", "token: ", "https://x.y/", " ", "\n", "é", "sha1:", "-", "word"]

    def entropy(window):
        return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())

    for _ in range(400):
        text = "".join(rng.choice(parts) if rng.random() < 0.4 else "".join(rng.choices(
            rng.choice(["abcdef0123456789", string.ascii_letters + string.digits, string.ascii_lowercase]), k=rng.randint(1, 40))) for _ in range(8))
        expected, covered = set(), set()
        for kind, pattern, group, least in secrets.PATTERNS:
            for m in pattern.finditer(text):
                if len(m.group(group)) >= least:
                    expected.add((m.start(), m.end(), kind))
                    covered.update(range(*m.span()))
        public = {i for m in secrets.PUBLIC.finditer(text) for i in range(*m.span())}
        for m in secrets.CANDIDATE.finditer(text):
            word = m.group()
            bits = next(bits for _, members, bits in secrets.CLASSES if members.fullmatch(word))
            if not set(range(*m.span())) <= covered and not secrets.ALLOWED.fullmatch(word) and m.start() not in public and any(
                    entropy(word[i:i + 20]) >= bits - 1e-9 for i in range(len(word) - 19)):
                expected.add((*m.span(), "random"))
        assert set(secrets.secret_spans(text)) == expected


def test_a_failed_match_uses_up_its_text():
    assert secrets.secret_spans("token: password: abcdefghijklmnop") == []


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "AKIA" + "A1" * 8, "x"), (2, None, None), (2, "clean", "x")], DOCS)
    assert sorted(map(tuple, secrets.mask_secrets(docs).collect()), key=str) == [
        (1, "[secret]", "x"), (2, "clean", "x"), (2, None, None)]


@pytest.mark.parametrize("record, turns", [
    ('{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "</turn>\\\\ <turn:x>"}]}',
     [("user", "a"), ("assistant", "</turn>\\ <turn:x>")]),
    ('{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": null}]}', [("user", "q"), ("assistant", "")]),
    ('{"instruction": "do", "input": "it", "output": "done"}', [("user", "do\nit"), ("assistant", "done")]),
    ('{"unknown": 1}', None),
])
def test_layouts_become_turns_and_read_back(spark, record, turns):
    records = spark.createDataFrame([(record,)], "json string").select(F.parse_json("json").alias("record"))
    row = chat.format_records(records).select(
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert (row.turns and [tuple(t) for t in row.turns]) == turns
    if turns:
        assert row.learned == "".join(text for role, text in turns if role == "assistant")


def test_conversation_digests_of_odd_turns(spark):
    rows = [(1, 1, "assistant", "b\\<turn"), (1, 0, "user", None), (1, 1, "assistant", "b\\<turn"), (None, None, None, "x")]
    got = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = "user\n\n" + "assistant\nb\\<turn\n" * 2
    assert (got[1].n_turns, got[1].turns_sha256) == (3, hashlib.sha256(said.encode()).hexdigest())
    assert got[1].loss_chars == 14 and got[None].n_turns == 1


def test_archive_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(3, "http://a.b/3", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "v", "")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, scratch_dir), scratch_dir).collect()}
    assert (got[3].record_type, got[3].refers_to, got[3].payload_bytes) == ("revisit", 1, 9)
    assert (got[1].record_type, got[1].html) == ("response", "<p>é</p>")
    assert (got[2].html, got[5].refers_to) == ("", 2)
    assert got[3].payload_digest == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()


def test_damaged_archives_are_refused():
    record = warc.write_record({"WARC-Type": "resource"}, b"x" * 5000)
    assert [r.block for r in warc.read_records(io.BytesIO(record * 2))] == [b"x" * 5000] * 2
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-20])))


def test_main_text_of_an_article():
    html = ('<html class="no-js"><nav>Menu</nav><div class="cookie-banner">No</div><article><h1> A &amp; B </h1><p>One<br>two'
            '<p>three<script>x("</p>")</script><aside>ad</aside><ul class="comments"><li>nice</ul></article><footer>F</footer>')
    assert [text for _, text in html_text.page_blocks(html)] == ["A & B", "One two", "three"]


@pytest.mark.parametrize("part", [
    'section id="comments"', 'div class="comment-body"', 'div class="reader-comments"', 'ol class="user-comments"', 'div class="comment-thread"',
    'div class="google-ads"', 'p class="alert"', 'div class="site-header"', 'div class="related-articles"', "p hidden"])
def test_comments_and_adverts_inside_an_article_go(part):
    tag = part.split()[0]
    html = (f'<article><header class="entry-header"><h1>Title</h1></header><p>Story<{part}><b>2 replies</b> <span class="author">Ann</span>'
            f'<time>1 May</time> Nice!<time>2 May</time> So so.</{tag}><p>End</article>')
    assert [text for _, text in html_text.page_blocks(html)] == ["Title", "Story", "End"]


@pytest.mark.parametrize("around", ['<article class="post category-cookies">{}</article>', '<div role="main">{}</div>'])
def test_parts_named_after_their_titles_stay(around):
    html = ('<section id="related-work"><h2>Related work</h2><p>Others</section><h2 id="notice-periods">Notice periods</h2>'
            '<section id="login-api"><p>Log in</section><div class="section" id="comments"><p>Comments start with #</div>'
            '<div id="menu-planning"><p>Plan</div><div class="related-posts">More</div><div id="ad_3">Buy</div>')
    assert [text for _, text in html_text.page_blocks(around.format(html))] == [
        "Related work", "Others", "Notice periods", "Log in", "Comments start with #", "Plan"]


def test_text_that_pages_of_a_host_share_is_dropped(spark):
    menu = "home news sport weather about the paper and its many authors contact"
    pages = [(i, f"http://a.b/{i}", f"<div>{menu}</div><div>Page {i} tells a story of its own, number {i * 7}</div>") for i in range(3)]
    pages += [(9, "http://c.d/", f"<div>{menu}</div>"), (10, None, None)]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == "Page 1 tells a story of its own, number 7" and got[9] == menu and got[10] == ""


def test_copies_and_shared_headings_keep_their_text(spark):
    """Only what a good share of a host's different pages repeats is boilerplate."""
    menu = "home news sport weather about the paper and its many authors contact"
    story = "<p>The ferry left at nine with all its lamps lit and came back two days later without them</p>"
    pages = [(i, f"http://a.b/{i}", f"<p>{menu}</p><h2>Topic {i} this week</h2><p>Report {i} on its own matter</p>") for i in range(6)]
    pages += [(i, f"http://a.b/{i}", f"<p>{menu}</p><h2>Summary</h2><p>2019</p><p>Entry {i}</p>") for i in (6, 7)]
    pages += [(10, "http://copy.b/x", story), (11, "http://copy.b/x", story), (12, "http://copy.b/mirror/x", story)]
    pages += [(i, "http://again.b/x", f"{story}<p>Read {i} times</p>") for i in range(20, 25)]
    pages += [(i, f"page-{i}", f"{story}<p>Part {i}</p>") for i in range(30, 35)]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    text = story[3:-4]
    assert [got[i] for i in range(6)] == [f"Topic {i} this week\nReport {i} on its own matter" for i in range(6)]
    assert [got[i] for i in (6, 7)] == ["Summary\n2019\nEntry 6", "Summary\n2019\nEntry 7"]
    assert [got[i] for i in (10, 11, 12)] == [text] * 3
    assert [got[i] for i in range(20, 25)] == [f"{text}\nRead {i} times" for i in range(20, 25)]
    assert [got[i] for i in range(30, 35)] == [f"{text}\nPart {i}" for i in range(30, 35)]


def test_classifier_on_held_out_documents(spark):
    """Toxic texts use invented words, so only labels can teach them."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    docs, labels = [], []
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.randint(20, 200))]
        kind = i % 6
        if kind == 0:
            for _ in range(3):
                text[rng.randrange(len(text))] = "zorgle" + rng.choice("abc")
        elif kind == 1:
            text = [word + "%%%" for word in text]
        docs.append((i, " ".join(text), "s"))
        if i % 2 or i % 7 == 0:
            labels.append((i, int(kind != 1), int(kind == 0)))
    docs += [(None, None, None), (900, "", "s")]
    got = quality.classify(spark.createDataFrame(docs, DOCS),
                           spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    wrong = [r.doc_id for r in got if r.doc_id is not None and r.rejected != (r.doc_id < 900 and r.doc_id % 6 < 2)]
    assert len(got) == 902 and len(wrong) <= 9
    assert not [r for r in got if not r.text and r.rejected]


def test_classifier_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(i, "a plain text of a few words" if i % 3 else "BUY!! NOW!! " * 9, "s") for i in range(30)], DOCS)
    assert {r.doc_id % 3 for r in quality.classify(docs).where("rejected").collect()} == {0}
    assert quality.classify(docs.limit(0)).count() == 0
