"""Classifiers on held-out texts, page text, tokenizers and packing."""

import itertools
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paytide.llm import filters, language, letters, packing, pagetext, pieces, toxicity
from tests.llm.conftest import sentence


def test_languages_of_unseen_texts(docs, rows, no_docs):
    model = language.learn(docs.where("doc_id < 80"))
    got = {r.id: r for r in language.predict(docs, model).collect()}
    assert all(got[i].lang_pred == lang and got[i].score > 0.5 for i, _, lang in rows if i is not None and 80 <= i < 400)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (400, 401, 402, 403, 406))
    assert language.learn(no_docs) is None and language.predict(docs, None).where("lang_pred = 'und'").count() == len(rows)
    kept = {r.doc_id for r in filters.with_language(docs).collect()}
    assert kept == {i for i, t, _ in rows if i is None or i not in (400, 401, 402, 403, 406)}


def test_texts_in_unknown_languages_are_dropped(docs):
    """The third language, the key and the address are made up for this test."""
    rng = random.Random(4)
    unknown = [(1000 + i, " ".join("".join(rng.choices(["pfi", "wuq", "che", "yad", "jsy"], k=2)) for _ in range(n))) for i, n in enumerate((12, 60, 900))]
    clean = [(2000 + 10 * i + n, sentence(lang, n, rng)) for i, lang in enumerate(("xa", "xb")) for n in (1, 2, 5, 9)]
    clean += [(3000, 'token = "9f8e7d6cab" ' + sentence("xa", 4, rng)), (3001, sentence("xb", 9, rng) + " pfi.wuq@example.com")]
    more = docs.sparkSession.createDataFrame(unknown + clean, "doc_id long, text string")
    kept = filters.with_language(docs.select("doc_id", "text", "lang").unionByName(more, allowMissingColumns=True))
    assert {r.doc_id for r in kept.where("doc_id >= 1000").collect()} == {i for i, _ in clean}


def test_every_labelled_language_is_learnt(spark):
    """Each made-up language has letters of its own, and the later ones have fewer texts."""
    rng = random.Random(3)
    texts = [(lang, " ".join("".join(chr(0x4E00 + 9 * lang + rng.randrange(9)) for _ in range(4)) for _ in range(30)))
             for lang in range(90) for _ in range(2 + (lang < 64))]
    docs = spark.createDataFrame([(i, text, f"l{lang}") for i, (lang, text) in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.id: r.lang_pred for r in language.predict(docs, language.learn(docs)).collect()}
    assert got == {i: f"l{lang}" for i, (lang, _) in enumerate(texts)}


def test_long_texts_count_each_trigram_once(monkeypatch):
    texts = ["abcd efgh " * 40, "x" * 500, None, "a"]
    count = lambda: sorted((r, b) for row, bucket in language.trigrams(texts) for r, b in zip(row.tolist(), bucket.tolist()))
    whole = count()
    monkeypatch.setattr(letters, "PORTION", 64)
    assert count() == whole


def test_toxic_texts_are_found(spark):
    """Texts and the offensive word stems `blarg` and `snorf` are made up for this test."""
    rng = random.Random(2)
    rows = []
    for i in range(600):
        bad = i % 5 == 0
        words = sentence("xa" if i % 2 else "xb", 40, rng).split()
        if bad:
            words[rng.randrange(40)] = rng.choice(["blarg", "snorf"]) + rng.choice(["", "kor", "lia", "zag"])
        rows.append((i, " ".join(words), int(i % 3 > 0), int(bad)))
    table = spark.createDataFrame([*rows, (900, None, 1, 0), (901, "", None, None)], "doc_id long, text string, quality int, toxic int")
    got = toxicity.judge(table.select("doc_id", "text"), table.where("doc_id % 4 != 3").select("doc_id", "quality", "toxic")).collect()
    assert len(got) == 602
    wrong = [r.doc_id for r in got if r.doc_id < 600 and r.toxic != (r.doc_id % 5 == 0)]
    assert len(wrong) <= 6
    assert not any(r.toxic for r in got if r.doc_id >= 900)
    nobody = toxicity.judge(table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic").limit(0))
    assert nobody.count() == 602


PAGE = """<!DOCTYPE html><html><body class="no-sidebar"><header><a href=/>Home</a></header><nav><li><a>One</a><li><a>Two</a></nav>
<script>var x = "</p>";</script><div class="ad">Buy these things now and save a lot of money today</div>
<article><h1>A &amp; B</h1><p>First   paragraph <b>with</b>\n some&nbsp;words &lt;here&gt;.<br><p>Short.
<aside>Read this other thing</aside><section id=comments><p>I liked this text very much and read it twice</section></article>
<form>Your name <input></form><footer>&copy; Somebody</footer>"""


def test_main_text():
    tree = pagetext.trained()
    assert pagetext.main_text(PAGE, tree) == "A & B\nFirst paragraph with some words <here>.\nShort."
    for odd in (None, "", "<", "<p", "<!-- never closed", "</div></div>", "<script>", "\x00", '<a href="x' * 3000):
        assert isinstance(pagetext.main_text(odd, tree), str)


def test_ordinary_pages():
    """Made-up pages whose parts resemble page furniture without being any."""
    tree, long = pagetext.trained(), ("A long paragraph of the text " * 9).strip()

    def text(page):
        return pagetext.main_text(page, tree).split("\n")

    assert text(f"<article><video-js x=1></video-js><p>{long}<button-group></button-group><p>{long}</article>") == [long] * 2
    assert text(f"<body><form id=all><nav><a href=/>Home</a></nav><h1>Title</h1><p>{long}</p></form>") == ["Title", long]
    assert text(f"<body><h1>Title</h1><p>{long}</p><form><p>Please write your name and your answer to us here</form>") == ["Title", long]
    assert text(f'<div class="post social-science"><p>{long}</div><div class="social-links"><p>{long}</div><div class=site-footer>{long}</div>') == [long]
    related = "<a href=/b><h3>Another story that you may like to read today</h3></a>"
    assert text(f"<article><p>{long}</article><div>{related * 3}</div>") == [long]
    assert text(f"<header><h1>Site</h1></header><div class=content><header><h2>A good title</h2></header><p>{long}</div>") == ["A good title", long]
    assert text(f"<p>{long}<ul><li><a href=/a>One<li><a href=/b>Two</ul><p>{long}<p>{long}")[-1] == long


def test_links_beside_a_text_do_not_reject_it():
    tree = pagetext.trained()
    for inside, words in ((1, (1, 2, 5, 20, 400)), (0, (12, 20, 400))):
        for own, before, after in itertools.product(words, (0, 1, 5, 80), (0, 1, 5, 80)):
            for links in itertools.product((0, 50, 100), repeat=2):
                assert pagetext.is_content(tree, [own, 0, before, links[0] * (before > 0), after, links[1] * (after > 0), 0, inside])
    long, links = "A long paragraph of the text " * 9, "<ul><li><a href=/a>More</a><li><a href=/b>Even more</a></ul>"
    for footer in ("<footer>", "<div class=sidebar>", "<div>"):
        page = f"<nav>{links}</nav><article><p>{long}<p>Short one.{links}<p>{long}<p>The end.</article>{footer}{links}"
        assert pagetext.main_text(page, tree).split("\n") == [long.strip(), "Short one.", long.strip(), "The end."]
    page = f"<nav>{links}</nav><h1>Title</h1><p>{long}<p>Last words.<p>The end.<footer>{links}</footer>"
    assert pagetext.main_text(page, tree).split("\n") == ["Title", long.strip(), "Last words.", "The end."]


def test_every_example_is_learnt():
    table = np.array([x.split() for x in pagetext.EXAMPLES.strip().splitlines()], float)
    tree = pagetext.trained()
    assert [pagetext.is_content(tree, r) for r in table[:, :-1].tolist()] == (table[:, -1] == 1).tolist()


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, None, PAGE, "x"), (2, "u", None, "x"), (None, "u", "", "x")], "page_id long, url string, html string, text string")
    got = {r.id: r for r in pagetext.extract_text(pages).collect()}
    assert got[1].text.startswith("A & B\n") and got[2].text == got[None].text == ""
    assert pagetext.extract_text(pages.limit(0)).count() == 0


def test_packing_round_trip(docs, rows, no_docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    found = packing.pack(docs.repartition(5), path).where("id is not null").collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text, _ in rows:
        if i is not None:
            own = sorted((r for r in found if r.id == i), key=lambda r: r.start)
            ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            assert [r.start for r in own] == [0, *itertools.accumulate(len(r.ids) // 4 for r in own)][:-1]
            assert {r.doc_tokens for r in own} == {len(ids)}
    whole = packing.pack(docs, path).persist()
    used = whole.groupBy("sequence_id").agg(F.sum(F.octet_length("ids") / 4).alias("n"), F.max("offset").alias("last")).orderBy("sequence_id").collect()
    assert [r.sequence_id for r in used] == list(range(len(used))) and {r.n for r in used[:-1]} == {1024}
    assert {len(r.ids) for r in packing.sequences(whole).collect()[:-1]} <= {4096, 4 * int(used[-1].n)}
    assert packing.pack(no_docs, path).count() == 0


def test_fast_encoder_equals_the_tokenizer(tokenizers):
    with open(f"{tokenizers}/byte_bpe_50k.json", encoding="utf-8") as f:
        spec = f.read()
    encode, slow = packing.encoder(spec), Tokenizer.from_str(spec)
    for text in ("", " " * 400000 + "a", "it's 12\n\n x", "<|endoftext|>", "é\x00\U0001f600"):
        assert encode(text).tolist() == slow.encode(text, add_special_tokens=False).ids


def test_pieces_equal_the_library(docs, rows, no_docs, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.id: r for r in pieces.encode_pieces(docs, path).where("id is not null").collect()}
    for i, text, _ in rows:
        if i is not None:
            ids = library.encode(text or "", add_eos=True)
            assert got[i].ids == ids and got[i].decoded == library.decode(ids)
    assert pieces.encode_pieces(no_docs, path).count() == 0


@pytest.mark.parametrize("text", ["  a  b ", "a▁▁b", "m². x²y", "\n\n \t", "�́", "__init__(self):", "-" * 99 + "  a", "kortukzag" * 30])
def test_odd_pieces(text, tokenizers):
    with open(f"{tokenizers}/piece_bpe_32k.model", "rb") as f:
        model = pieces.PieceModel(f.read())
    assert model.encode([text]) == [model.library.encode(text)]
    assert model.decode(model.encode([text])[0]) == model.library.decode(model.library.encode(text))


def test_the_library_decodes(tokenizers, monkeypatch):
    with open(f"{tokenizers}/piece_bpe_32k.model", "rb") as f:
        model = pieces.PieceModel(f.read())
    asked = []
    monkeypatch.setattr(model.library, "decode", lambda ids: asked.append(ids) or "its answer")
    assert model.decode([5, 6]) == "its answer" and asked == [[5, 6]]
