"""Extraction, fingerprints, chat format and packing, by exact round trips and worked examples."""

import hashlib
import os
import time

import numpy as np
import pytest

from areastats.llm import chat, fingerprints, main_text, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_main_text_leaves_out_page_furniture():
    page = """<html><head><title>t</title><script>"</p>"</script></head><body><div class="menu"><a href=x>Home</a></div>
    <div class=post><h2>Head</h2><p>One, two &amp; three <b>bold</b>text.<p>Next   line<br>here</div>
    <div class="comments"><p>Nice, really, very nice, and a long comment too</p></div><form>Name</form></body></html>"""
    assert main_text.main_text(page) == "Head One, two & three boldtext. Next line here"
    assert [main_text.main_text(p) for p in ("", "just text", "<p>a", "a < b", "<nav>x</nav>")] == ["", "just text", "a", "a < b", ""]


def test_only_real_attributes_and_whole_names_hide_text():
    shown = ['<p><a href="/posts/hidden-costs">one</a> more words here</p>', '<p title="A hidden gem">two</p>', '<p data-hidden="false">three</p>',
             '<p class="share-price">four</p>', '<div aria-hidden="false">five</div>', '<p data-class="ad">six</p>', "<p title='class=ad'>seven</p>"]
    gone = ['<div class="site-header">x</div>', '<p class="big ad">x</p>', "<div hidden>x</div>", '<p STYLE="display: none">x</p>',
            '<section id="cookie_consent">x</section>', '<div aria-hidden=true>x</div>', '<ul role="navigation">x</ul>']
    page = "<body><article>" + "".join(a + b for a, b in zip(shown, gone)) + "</article>"
    assert main_text.main_text(page) == "one more words here two three four five six seven"


@pytest.mark.parametrize("piece", ["<script", "<a ", '<a "', "<div>", "</b>", "<b>x", "<p>x", "<!-- ", "<li>", "<", "<div></x>", "<?", "<td><b>"])
def test_time_grows_with_the_length_of_broken_markup(piece):
    began = time.process_time()
    main_text.main_text(piece * 100_000)
    main_text.main_text("<div>a" * 50_000 + piece * 50_000)
    assert time.process_time() - began < 10


def test_main_text_keeps_all_parts_around_the_best_container():
    long, short = "word " * 70, "plain words " * 25
    page = f"""<body><ul><li><a href=x>Home</a> <li><a href=y>About us</a></ul><div><div class=post><h2>Head</h2>bare <b>bold</b> text, <a href=z>link</a>
    <div>{f"<p>{long}</p>" * 5}</div><div><p>{short}</p><p>{short}</p></div><ul><li>item</ul><table><tr><td>cell</table>
    <blockquote>quote</blockquote><pre>code</pre>end</div><p><a href=x>More</a></p></div><section><div>last part</div></section></body>"""
    assert main_text.main_text(page) == " ".join(
        f"Head bare bold text, link {long * 5} {short * 2} item cell quote code end last part".split())


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, "u"), (2, "<p>a</p>", None), (2, "<p>a</p>", None)], "page_id long, html string, text string")
    assert sorted((r.page_id, r.text) for r in main_text.extract_main_text(pages).collect()) == [(1, ""), (2, "a"), (2, "a")]


def test_fingerprints_tell_equal_edited_and_other_texts():
    words = [f"word{i}" for i in range(900)]
    texts = [" ".join(words), " ".join(words[:600] + [f"new{i}" for i in range(300)]), " ".join(f"x{i}" for i in range(900)), None, ""]
    import pyarrow as pa

    a, b, c, d, e = fingerprints.fingerprints(pa.array(texts)).to_pylist()
    assert d == e and fingerprints.likeness(d, e) == 1 and a != b
    assert fingerprints.likeness(a, b) == pytest.approx(2 / 3, abs=0.1) and fingerprints.likeness(a, c) < 0.05


def test_fingerprints_locate_edits_and_weigh_them_alike_at_every_length():
    import pyarrow as pa

    for n in (1_000, 100_000):
        words = [f"word{i}" for i in range(n)]
        edited = [f"new{i}" if i % 100 == 50 else w for i, w in enumerate(words)]
        a, b = fingerprints.fingerprints(pa.array([" ".join(words), " ".join(edited)])).to_pylist()
        assert 0.9 < fingerprints.likeness(a, b) < 0.99
    lines = [f"é line {i} with some words of its own" for i in range(200)]
    text, other = "\n".join(lines), "\n".join(lines[:120] + ["one more"] + lines[120:150] + ["changed"] + lines[151:])
    one, two = fingerprints.edited_places(*fingerprints.fingerprints(pa.array([text, other])).to_pylist())
    cut = lambda t, places: [t.encode()[x:y].decode().strip() for x, y in places]
    assert cut(text, one) == [lines[150]] and cut(other, two) == ["one more", "changed"]


# Made-up chat turns that hold the format's own marks.
@pytest.mark.parametrize("role, text", [
    ("user", r"\### Assistant: </turn> ok"), ('a"\n:\\n', "### a\n</turn>\n"), ("", ""), ("x", "\\"), ("x", "a\\\n</turn>"),
    ("u", "\\\\\\</turn>###  #### </tur\n</turn"), ("x:\ny", "### ")])
def test_turns_read_back(role, text):
    rendered, at = chat.format_turn(role, text)
    assert chat.parse(rendered * 2) == [(role, text)] * 2
    assert chat.unescape(rendered[at:-9]) == text


def test_transcript_digests(spark):
    rows = [(1, 1, "assistant", "b </turn>"), (1, 0, "user", "a"), (1, 2, "assistant", None), (2, None, None, "x")]
    found = {r.conv_id: r for r in chat.transcript_digests(chat.format_turns(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("user\na\nassistant\nb </turn>\nassistant\n\n") and found[1].n_turns == 3
    assert (found[1].loss_chars, found[1].loss_sha256) == (9, digest("b </turn>"))
    assert found[2].turns_sha256 == digest("\nx\n")


def test_word_tokenizer_gives_the_tokenizer_files_ids():
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(TOKENIZER)
    ours = packing.WordTokenizer(TOKENIZER)
    for text in ["a  b", "a   b c", " a", "a ", "  ", "", "\n b", "a \n b", "a\x1cb !\x1c x", "<|endoftext|> a", "a b<|endoftext|><|endoftext|>  c <|endoftext|", "é\u3000 b", "don't  've", "x \n\n  y z"]:
        assert ours.encode(text).tolist() == full.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_token_is_packed_once(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, None)], "doc_id long, text string"))
    pieces = packing.pack(docs, TOKENIZER).toPandas()
    ours, texts = packing.WordTokenizer(TOKENIZER), {r.doc_id: r.text or "" for r in docs.collect()}
    assert set(pieces.doc_id) == set(texts)
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.array_equal(np.frombuffer(b"".join(own.ids), "<u4"), np.append(ours.encode(texts[doc]), 0))
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and (own.doc_tokens == own.length.sum()).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
    assert pieces.length.sum() / (1024 * pieces.sequence_id.nunique()) > 0.98
