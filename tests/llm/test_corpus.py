"""Corpus operators against brute force, exact round trips and small hand-made tables."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import (
    bpe,
    exact_search,
    forest_search,
    html_text,
    language,
    packing,
    repeats,
    simhash,
    toxicity,
    url_filter,
)
from orderlens.llm.vectors import usable

#: Invented texts: null, empty, blank, tiny, repeated, mixed spaces, long and non-Latin.
ODD_TEXTS = [None, "", "  ", "a", "one two", "one two", "a" * 3000, "x  y \n\n z \t", "don't 12345!?  ",
             "é́ ñ 🙂🙂 日本語のテキスト", "\x1cfoo\x85 bar　baz", "word " * 400, "<|endoftext|> stays text"]
SCHEMA = "doc_id long, text string, source string, token_ids string, toxic string, lang_pred string"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, None, "mine", "mine", "mine") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_matches_the_reference_library_and_decodes_to_the_text(spark, odd):
    ranks = bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(odd, ranks), ranks).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.token_ids == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert bpe.encode_texts(odd.limit(0), ranks).count() == 0
    at_once = bpe.encode_texts(odd, ranks, with_decoded=True).select("doc_id", "token_ids", "decoded").collect()
    assert sorted(map(tuple, at_once)) == sorted((r.doc_id, r.token_ids, r.decoded) for r in rows)


def brute_repeats(texts, window):
    seen, kept = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - window + 1):
            part = data[at:at + window]
            gone[at:at + window] |= part in seen
            seen.add(part)
        kept[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return kept


def test_repeated_passages_go_as_by_brute_force(spark, odd):
    draw = np.random.default_rng(3)
    words = ["alpha", "beta", "gamma", "delta", "öl", "naïve"]
    passage = " ".join(draw.choice(words, 60))
    texts = dict(enumerate(ODD_TEXTS))
    for i in range(40):
        own = " ".join(draw.choice(words, int(draw.integers(1, 120))))
        cut = int(draw.integers(0, 200))
        texts[100 + i] = own + passage[cut:cut + int(draw.integers(50, 250))] + own[::-1]
    texts[200] = texts[199] = passage
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    expected = brute_repeats(texts, repeats.WINDOW)
    assert {i: bytes(r.kept) for i, r in rows.items()} == expected
    assert all(len(expected[i]) + sum(s.stop - s.start for s in r.removed) == len((texts[i] or "").encode())
               for i, r in rows.items())
    cut = repeats.without_repeats(odd)
    assert cut.columns == odd.columns and cut.count() == len(ODD_TEXTS)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_first_of_repeated_rows_keeps_its_text(spark):
    # Invented texts.
    long, other = (" ".join(f"{word}{i}" for i in range(40)) for word in ("stone", "cloud"))
    rows = [(7, long, "a"), (7, long, "a"), (7, long, "a"), (7, other, "b"), (8, "short", "c"), (8, "short", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    expected = sorted([(7, long), (7, ""), (7, ""), (7, other), (8, "short"), (8, "short")])
    assert sorted((r.doc_id, r.kept.decode()) for r in repeats.remove_repeats(docs).collect()) == expected
    assert sorted((r.doc_id, r.text) for r in repeats.without_repeats(docs).collect()) == expected
    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, single.collect())) == sorted(set(rows))


def test_documents_without_an_id_keep_their_text(spark):
    # Invented texts; the large id has no exact float.
    stone, cloud, river = (" ".join(f"{word}{i}" for i in range(40)) for word in ("stone", "cloud", "river"))
    large = 2**60 + 1
    rows = [(None, stone), (None, cloud), (None, cloud), (large, river), (None, river)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = [(r.doc_id, r.kept.decode()) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(kept, key=str) == sorted(
        [(None, stone), (None, cloud), (None, ""), (large, river), (None, "")], key=str)
    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    left = [(None, stone), (None, cloud), (large, river)]
    assert sorted(map(tuple, single.collect()), key=str) == sorted(left, key=str)
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as text:
        packed = packing.pack_documents(single.coalesce(1), text.read()).collect()
    assert sorted((r.doc_id for r in packed), key=str) == [large, None, None]


def test_packing_encodes_odd_texts_as_the_library_does():
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as text:
        encode = packing.text_encoder(text.read())
    draw = np.random.default_rng(2)
    letters = [*"abtheXYZ09 \n\t\r'.,!", "  ", "'s", "'ll", "é", "日", "\x1c", "\x85", "\u3000", "🙂", "<|endoftext|>"]
    texts = ["".join(draw.choice(letters, draw.integers(1, 80))) for _ in range(3000)]
    texts += ["a" * 100_000, " " * 1_200_000 + "x", "x" + "\n" * 999 + " y", "\n" * 5000]
    for text in texts:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, odd):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as text:
        rows = packing.pack_documents(odd, text.read(), capacity=64, with_ids=True).collect()
    for i, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in pieces for x in r.token_ids] == ids
        assert all(r.length == 64 for r in pieces[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4")) for r in pieces)
    by_sequence = {}
    for row in sorted(rows, key=lambda r: r.offset):
        assert row.offset == by_sequence.get(row.sequence_id, 0)
        by_sequence[row.sequence_id] = row.offset + row.length
    assert max(by_sequence.values()) <= 64


def test_packing_plan_uses_each_piece_once_and_is_close_to_the_bound():
    histogram = np.bincount(np.random.default_rng(5).integers(1, 257, 20_000), minlength=257)
    plan = packing.plan_sequences(histogram)
    used = np.zeros_like(histogram)
    for parts, count in plan:
        assert sum(parts) <= 256
        np.add.at(used, parts, count)
    assert (used == histogram).all()
    bound = histogram @ np.arange(257) / 256
    assert sum(count for _, count in plan) <= 1.02 * bound


def test_languages_of_unseen_texts(spark, odd):
    # Invented sentences of two made-up languages.
    draw = np.random.default_rng(1)
    spoken = {"xx": ["kala", "mika", "taka", "lami"], "yy": ["þorn", "gruð", "skeiþ", "œgru"]}
    rows = [(i, " ".join(draw.choice(spoken[lang], 20)), lang)
            for i in range(60) for lang in [("xx", "yy")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 40"))
    assert language.identify(docs.where("doc_id >= 40"), model).where("lang != lang_pred").count() == 0
    found = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert found[0].lang_pred == found[2].lang_pred == "und" and found[2].score == 0
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify(odd, language.train(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_toxicity_chain_on_unseen_documents(spark, odd):
    # Invented texts; every fifth one insults.
    draw = np.random.default_rng(2)
    plain = ["tree", "river", "stone", "cloud", "bread", "table"]
    rows = [(i, " ".join([*draw.choice(plain, 15), *(["idiot", "scum"] if i % 5 == 0 else [])]), int(i % 5 == 0))
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = docs.where("doc_id < 150").selectExpr("doc_id", "truth as toxic")
    chain = toxicity.train(docs, labels.union(labels.limit(3)))
    assert chain.categories == ["insult", "contempt", "toxic"]
    judged = toxicity.classify(docs.where("doc_id >= 150"), chain)
    assert judged.where(F.col("toxic") != (F.col("truth") == 1)).count() == 0
    assert toxicity.classify(odd, chain).where("toxic").count() == 0
    assert toxicity.classify(odd, toxicity.train(docs, labels.limit(0))).count() == len(ODD_TEXTS)


def test_near_duplicates_as_by_brute_force(spark):
    draw = np.random.default_rng(4)
    texts = dict(enumerate(ODD_TEXTS))
    base = draw.choice(["red", "green", "blue", "grey"], 300).tolist()
    for i in range(60):
        changed = base.copy()
        for at in draw.integers(0, 300, i % 4):
            changed[at] = "Black"
        texts[100 + i] = " ".join(changed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    prints = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[j:j + 3]) for j in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in texts}
    for _ in texts:
        root = {i: min(root[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {
        i: (prints[i], root[i]) for i in texts}


def test_large_buckets_link_like_small_ones(monkeypatch):
    values = np.unique(np.random.default_rng(6).integers(0, 1 << 12, 300))
    pairwise = simhash.bucket_links(values, 0)
    monkeypatch.setattr(simhash, "PAIRWISE", 0)
    assert sorted(simhash.bucket_links(values, 0)) == sorted(pairwise)


def test_main_text_of_pages(spark):
    # Invented pages.
    menu = "<div>Home of the very best invented news</div>"
    pages = [
        ("http://a.example/1", "<nav>Menu</nav><article><h1>Title &amp; more</h1><p>One <b>two</b>\n three<p>Four"
                               "<div class='comments'>Nice!</div></article><footer>End</footer>"),
        ("http://a.example/2", "<script>if (a < b) '<p>no</p>'</script><p>Only text"),
        *((f"http://b.example/{i}", f"{menu}<p>Story number {'xyz'[i]} is its own</p>") for i in range(3)),
        (None, None), ("http://c.example", ""), ("http://c.example", "plain < text"),
    ]
    docs = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(docs).collect()}
    assert found == {0: "Title & more\n\nOne two three\n\nFour", 1: "Only text",
                     2: "Story number x is its own", 3: "Story number y is its own",
                     4: "Story number z is its own", 5: "", 6: "", 7: "plain < text"}


@pytest.mark.parametrize(("page", "expected"), [
    ("<div class='content has-sidebar'><div class=sidebar>Links</div><article>Story</article></div>", ["Story"]),
    ("<div class='no-sidebar'><main>Story</main></div><p>A longer line below the story", ["Story"]),
    ("<p>Skip</p><form><nav>Menu</nav><article>Story<div class=ad>Buy</div></article></form>", ["Story"]),
    ("<form><nav>Menu</nav><p>Story</form>", ["Story"]),
    ("<div id=social-page><main>Story</main><div class=related><article>Other</article></div></div>", ["Story"]),
    ("<p>Story</p><div class=comments><article>A long answer</article><article>Another</article></div>", ["Story"]),
    ("<p>Story</p><aside><article>A longer teaser</article></aside>", ["Story"]),
    ("<nav>Menu</nav><footer>End</footer>", []),
    ("<article><h2 id=related-work>Related work</h2><section id=search>Searching</section>"
     "<p class=notice>Read <a class=share>this part</a> too</p><section id=comments>Nice!</section></article>",
     ["Related work", "Searching", "Read this part too"]),
    ("<main>An <svg/>icon<svg width='1' />, <title-card>a card</title-card> and <svg><title>x</title></svg>more</main>",
     ["An icon, a card and more"]),
])
def test_wrappers_of_main_text_are_not_site_furniture(page, expected):
    # Invented pages.
    blocks = html_text.page_blocks(page)
    assert ([text for text, in_main in blocks if in_main] or [text for text, _ in blocks]) == expected


def test_copied_articles_and_common_phrases_stay(spark):
    # Invented pages.
    menu = "<div>Home of the very best invented news</div>"
    article = "An article that one site serves under three addresses"
    phrases = ["at the end of the day", "as a matter of plain fact"]
    mixed = " ".join(phrases)
    pages = [("http://copies.example/", f"<p>{article}</p>")] * 3
    pages += [("http://large.example/", f"{menu}<p>{mixed if i == 0 else phrases[i % 2] + f' tale{i}' * 3}</p>")
              for i in range(30)]
    pages += [("http://large.example/", f"{menu}<p>{article}</p>")] * 12
    docs = spark.createDataFrame([(i, f"{url}{i}", page) for i, (url, page) in enumerate(pages)],
                                 "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(docs).collect()}
    assert [found[i] for i in (0, 1, 2, *range(33, 45))] == [article] * 15
    assert found[3] == mixed
    assert not any("Home" in text for text in found.values())


def test_url_rules_and_classifier(spark):
    rules = {"com/": "allow", "shop.com/en/": "block"}
    urls = ["http://WWW.Shop.com/en/1?x#y", "http://shop.com/de", "http://shop.com", "no url", None,
            "https://free-casino-pills.example.org/buy", "https://www.city-library.example.org/books", "a://b.c?d/e"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(
        pages, rules, url_filter.train()).orderBy("page_id").collect()]
    assert rows[0] == ("www.shop.com", "/en/1", "shop.com/en/", "block")
    assert rows[1] == ("shop.com", "/de", "com/", "allow")
    assert rows[2][:3] == ("shop.com", "", None) and rows[3][:3] == rows[4][:3] == ("", "", None)
    assert rows[5][3] == "block" and rows[6][3] == "allow" and rows[7][:2] == ("b.c", "")


@pytest.fixture(scope="module")
def vectors(spark, odd):
    draw = np.random.default_rng(8)
    points = draw.integers(-9, 9, (600, 6)).astype(float)
    points[100:180] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(900, None), (901, [float("nan")] * 6), (902, [1.0, None] * 3), (903, [0.0] * 6)]
    return usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))


def brute_neighbours(vectors, k):
    rows = vectors.collect()
    ids, points = np.array([r.vec_id for r in rows]), np.array([r.vector for r in rows])
    found = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = points @ points[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        found[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in best]
    return found


@pytest.mark.parametrize("search", [exact_search.nearest_by_product, forest_search.nearest_approximately])
def test_vector_searches_against_brute_force(vectors, search):
    found = {}
    for row in search(vectors, vectors.where("vec_id % 20 = 0"), 15).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    expected = brute_neighbours(vectors, 15)
    if search is exact_search.nearest_by_product:
        assert found == expected
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in near}) for q, near in expected.items())
    assert hits >= 0.9 * sum(map(len, expected.values()))
    assert search(vectors.limit(0), vectors.limit(0), 5).count() == 0
    few = vectors.where("vec_id < 4")
    assert search(few, few.where("vec_id = 0"), 5).count() == 3


@pytest.mark.parametrize("search", [exact_search.nearest_by_product, forest_search.nearest_approximately])
def test_repeated_rows_hide_no_neighbour(spark, search):
    # Invented vectors: one row eight times, others equal to it, and rows without an id.
    rows = [(20, [1.0, 0.0])] * 8 + [(i, [1.0, 0.0]) for i in range(21, 27)] + [(None, [1.0, 0.0])] * 3
    vectors = usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = search(vectors, vectors.where("vec_id = 20"), 5).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(20, i + 1, 21 + i) for i in range(5)]
