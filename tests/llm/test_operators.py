"""Text operators against plain versions, on small tables with odd rows."""

import base64
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import bytepair, htmltext, language, leaks, neardup, quality, repeats, tokenfiles, vectors, warc
from cardrisk.session import fresh_dir
from tests.llm import plain
from tests.llm.conftest import documents

RNG = random.Random(7)
# Invented words; the texts made of them are not real language.
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 7))) for _ in range(400)]


def prose(n):
    return [RNG.choice(WORDS) for _ in range(n)]


def changed(words, n):
    out = list(words)
    for _ in range(n):
        out[RNG.randrange(len(out))] = RNG.choice(WORDS)
    return out


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, nulls, blanks, short and long texts."""
    base, passage = prose(150), prose(70)
    out = [" ".join(base)] * 3 + [" ".join(changed(base, k % 6)) for k in range(40)]
    out += [" ".join(prose(40) + passage + prose(k)) for k in range(12)]
    out += [" ".join(prose(n)) for n in (1, 3, 5, 49, 50, 63, 64, 65, 129, 3000)]
    return out + [None, "", " \n\t ", "One two", "ONE two", "ÄÖ x é", " ".join(base[:60]), "a " * 300]


def test_near_duplicates(spark, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(documents(spark, texts)).collect()}
    assert got == plain.near_duplicates(dict(enumerate(texts)))


@pytest.mark.parametrize("most", [1000, 2])
def test_remove_repeats(spark, texts, most, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_PIECES", most)
    rows = repeats.remove_repeats(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, plain.sha(" ".join(plain.SPACED.findall(r.text or "")))) for r in rows}
    assert got == plain.remove_repeats(dict(enumerate(texts)))


def test_texts_with_added_tokens_get_the_library_ids():
    from tokenizers import Tokenizer

    definition = tokenfiles.read_tokenizer()
    library = Tokenizer.from_str(definition)
    texts = ["<|endoftext|>", "one<|startoftext|>Two <|endoftext|><|endoftext|> é\u0301 three's", "<|ENDOFTEXT|> <|endoftext |>", "e<|endoftext|>\u0301 a\x1cb", "plain"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in tokenfiles.WordTokenizer(definition).encode(texts)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_find_leaks(spark, texts):
    items = [(1, " ".join(plain.SPACED.findall(texts[0])[20:45])), (2, "one, TWO"), (3, None), (4, "..."), (5, "one two"), (10, texts[50])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in leaks.find_leaks(documents(spark, texts), table).collect()}
    assert got == plain.find_leaks(dict(enumerate(texts)), items)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert neardup.near_duplicates(none).count() == repeats.remove_repeats(none).count() == leaks.find_leaks(none, items).count() == 0
    assert vectors.nearest_by_product(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_byte_pairs_match_the_library(spark, texts):
    import tiktoken

    ranks = bytepair.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=bytepair.PATTERN, mergeable_ranks=table, special_tokens={})
    odd = [*texts, "-" * 2000, "ab" * 1500, "<|endoftext|>  it's\n\n 12345", "日本語 🙂 ñ"]
    for r in bytepair.decode_ids(bytepair.encode_texts(documents(spark, odd), ranks), ranks).collect():
        text = odd[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert r.decoded.decode() == text


def test_token_files_round_trip(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    folder = fresh_dir(spark, "tokens")
    odd = [*texts, "a\x1cb It's ΣΑΣ É", "é ́x"]
    tokenfiles.write_tokens(documents(spark, odd), folder, tokenfiles.read_tokenizer())
    start = 0
    for r in sorted(tokenfiles.read_tokens(spark, folder).collect()):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, ids) == (start, library.encode(odd[r.doc_id] or "", add_special_tokens=False).ids + [2])
        start += len(ids)


def test_archives_round_trip(spark):
    pages = [(5, "http://a/é\r\nX: y", "x" * 200), (2, None, "x" * 200), (9, "u", "x" * 200), (3, "u", "short"), (4, "u", "short"), (6, "u", None)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_dir(spark, "archives"))
    rows = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        2: ("response", None, 200), 5: ("revisit", 2, 200), 9: ("revisit", 2, 200), 3: ("response", None, 5), 4: ("response", None, 5), 6: ("response", None, 0)}
    assert rows[5].payload_digest == plain.sha("x" * 200)
    assert [bytes(r.payload) for r in warc.find_records(index, [3]).collect()] == [b"short"]


def test_damaged_archives_are_refused(spark):
    # The damaged payload and the wrong reference are made up for this test.
    record = warc.make_record(1, "u", b"x" * 200, plain.sha("x" * 200), None, "2025-01-01T00:00:00Z")
    assert warc.parse_record(record)[0][-1] == b"x" * 200
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(record.replace(b"xxxx", b"xxxy", 1))
    folder = fresh_dir(spark, "archives")
    index = warc.write_archives(spark.createDataFrame([(i, "u", "x" * 200) for i in (1, 2)], "page_id long, url string, html string").coalesce(1), folder)
    bundle = warc._Bundle(folder)
    bundle.add(2, warc.make_record(2, "u", b"x" * 200, plain.sha("x" * 200), 1, "2025-01-01T00:00:00Z"))
    lone = spark.createDataFrame(bundle.write().to_pylist(), index.schema)
    assert warc.read_archives(index.unionByName(lone)).count() == 3
    with pytest.raises(Exception, match="not there"):
        warc.read_archives(lone).collect()


@pytest.mark.parametrize("percent", [60, 74, 75])
def test_pairs_at_the_limit_share_enough_blocks(percent):
    """A quarter of 64 on average; fewer than three are then shared once in hundreds of thousands of pairs."""
    rng, shared = np.random.default_rng(5), []
    for _ in range(300):
        large = rng.integers(0, 2**64, 256, np.uint64)
        small = large[: -(-256 * percent // 100)]
        shared.append(len(np.intersect1d(*(neardup.block_keys(np.sort(x), percent) for x in (large, small)))))
    assert np.mean(shared) > neardup.BLOCKS / 4


def test_main_text():
    page = """<head><title>t</title></head><body><nav><a>Menu</a></nav><div class="cookie-notice">We</div><article><header><h1>A &amp; B</h1></header>
    <p><b>one<br>two <p>three<script>"</p>"</script><div class=comments>nice</div></article><p>after<footer>f"""
    assert htmltext.main_text(page) == "A & B\none two\nthree"
    assert htmltext.main_text(None) == "" and htmltext.main_text("just text") == "just text"


@pytest.mark.parametrize("page", [
    '<body class="single no-sidebar"><article>{}</article>',
    '<body class="sidebar"><p>{}</p>',
    '<body><div class="has-sidebar"><article>{}</article><div class=sidebar>Side</div></div>',
    '<body><div class="has-sidebar"><p>{}</p></div>',
    '<body><div class="share"><main>{}</main></div>',
    '<body><main><div class="social"><article>{}</article></div><div class=comments><article>Nice</article></div></main>',
    '<body><article class="post comments-open comment">{}<article class=comment>Nice</article></article>',
    '<body><form><nav>Menu</nav><article>{}</article></form>',
    '<body><a>Skip</a><form><nav>Menu</nav><p>{}</p></form>',
])
def test_containers_of_articles_stay(page):
    text = "The text of the page, which is longer than what stands around it."
    assert htmltext.main_text(page.format(text)).removeprefix("Skip\n") == text


@pytest.mark.parametrize("part, text", [
    ("<p title=it's>One</p><p>Two 'it's</p>", "One\nTwo 'it's"),
    ('<p class="a"">One</p>', "One"),
    ("<p title='a>b' class=x>One</p><p data-x=a=\"b>Two</p>", "One\nTwo"),
    ('<p class="social-science">One</p><p id="ad-hoc">Two</p><section class="related-work">Three</section>', "One\nTwo\nThree"),
    ('<p>One</p><div class="gdpr-consent">No</div><div class="reader-feedback">No</div><div id=related-posts>No</div>', "One"),
    ('<p data-class="footer" title="class=footer">One</p>', "One"),
])
def test_attributes_are_read_as_browsers_do(part, text):
    assert htmltext.main_text(f"<body><article>{part}</article>") == text


def test_small_sites_have_a_style_tree(spark):
    texts = [[" ".join(prose(8)) for _ in range(2)] for _ in range(5)]
    pages = [f"<body><div class=x1>Our motto</div><div class=x2><p>{a}</p><p>{b}</p></div></body>" for a, b in texts]
    assert page_texts(spark, pages) == ["\n".join(t) for t in texts]
    # Two pages prove nothing.
    assert page_texts(spark, pages[:2]) == ["\n".join(["Our motto", *t]) for t in texts[:2]]


def test_style_tree_finds_layout(spark):
    pages = [("h", f"<body><div class=top><span>Same line</span></div><div class=text>{''.join(f'<p>{w}</p>' for w in prose(3 + i % 4))}</div>") for i in range(30)]
    low = htmltext.unimportant_branches(spark.createDataFrame(pages, "host string, html string")).first()
    assert any("top" in b for b in low.branches) and not any("text" in b for b in low.branches)


def page_texts(spark, pages):
    """Main texts in order of made-up pages of one site."""
    rows = [(i, f"http://site.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in sorted(htmltext.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())]


def test_layout_inside_articles_goes(spark):
    articles = [[" ".join(prose(8)) for _ in range(3)] for _ in range(20)]
    pages = [f"<body><article><div class=app-box>Read this in our app</div>{''.join(f'<p>{p}</p>' for p in a)}</article>" for a in articles]
    assert page_texts(spark, pages) == ["\n".join(a) for a in articles]


@pytest.mark.parametrize("articles, copies", [(1, 10), (20, 50)])
def test_copies_of_a_page_are_not_layout(spark, articles, copies):
    texts = [" ".join(prose(8)) for _ in range(articles)] * copies
    pages = [f"<html><body><nav>{i}</nav><div class=text><p>{t}</p></div></body></html>" for i, t in enumerate(texts)]
    assert page_texts(spark, pages) == texts


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(v) for v in rng.normal(size=8).round(2)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 420)] + [(420, None), (421, [1.0, None]), (422, [float("nan")]), (423, [0.5])]
    got = vectors.nearest_by_product(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0).collect()
    known = [(i, np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 8 - len(v))))) for i, v in rows if v and None not in v and v[0] == v[0]]
    for q, x in known:
        if q % 10 == 0:
            best = sorted((-int(x @ y), i) for i, y in known if i != q)[:5]
            assert [(-r.score, r.vec_id) for r in sorted(got) if r.query_id == q] == best


def test_language_on_held_out_rows(spark, mid_documents):
    held = language.held_out(F.col("doc_id"))
    model = language.fit_languages(mid_documents.where(~held))
    rows = language.identify_languages(mid_documents.where(held), model).join(mid_documents, "doc_id").where("lang is not null")
    assert rows.where("lang_pred = lang").count() >= 0.97 * rows.count()
    assert language.identify([None, "123 ..."], model)[0] == ["und", "und"]


def test_quality_grades(spark):
    good, bad, rude = prose(20), ["!!!"] * 5, ["nastyword"]
    rows = [(i, " ".join(changed(good, 15) + (bad if i % 3 == 0 else rude if i % 3 == 1 else [])), i % 3) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_documents(docs.where("doc_id < 2400"), docs.where("doc_id < 2400").select("doc_id", "grade"))
    graded = quality.grade_documents(docs.where("doc_id >= 2400"), model).collect()
    assert np.mean([r.selected == (r.doc_id % 3 == 2) for r in graded]) > 0.95
    assert quality.grade_texts([None, ""], model)[0].shape == (2,)
