"""Embedding groups, page texts and packing against plain versions."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np

from postlens.llm import html_extract
from postlens.llm.embedding_dedup import embedding_groups
from postlens.llm.packing import configurations, pack_documents
from tests.llm.rows import ODD_TEXTS, documents, invented


def test_embedding_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(150, 12)))
    for _ in range(250):  # chains of small changes
        vectors.append(vectors[rng.integers(len(vectors))] + rng.normal(size=12) * rng.choice([0, 0.1, 0.3]))
    rows = [(i, [float(x) for x in v], int(i % 3)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] + [1.0] * 11, [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, [2.0, 4.0], 1)]
    got = {r.id: (r.n_links, r.component_id) for r in embedding_groups(spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int").repartition(4)).collect()}
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    label = np.arange(len(unit)) % 3
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        root = np.where(linked, root, len(unit)).min(axis=1)
    want = {i: (int(linked[i].sum()) - 1, int(root[i])) for i in range(len(unit))}
    want |= {1000 + i: (0, 1000 + i) for i in range(6)} | {2000: (0, 2000), 1006: (1, 1006), 2001: (1, 1006)}
    assert got == want


def test_page_texts(spark):
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; tail</h1><p>One<br>two <b>th</b>ree
      <div class="ad">Buy</div><ul><li>x</li><li>y &lt; z</li></ul><script>var a = "</p>";</script><p>last</article>
      <aside>More</aside><div id="comments"><p>first!</p></div><footer>&copy; us</footer>"""
    pages = [page, None, "", "<p>No article here</p><nav><a>Home</a></nav>", "plain &eacute; text", "<", "<a href='", "1 < 2"]
    table = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string")
    weights = html_extract.fit_weights(table)
    got = [r.main_text for r in html_extract.extract_main_text(table, weights, ["page_id"]).orderBy("page_id").collect()]
    assert got == ["Head & tail\nOne two three\nx\ny < z\nlast", "", "", "No article here", "plain é text", "<", "", "1 < 2"]


def test_page_texts_keep_the_whole_article():
    long = " ".join(["alpha beta gamma"] * 8)  # pages made up for the test, some of them broken
    buy = " ".join(["buy"] * 20)
    cases = {
        f"<article><p>{long}<svg/><p>after</article>": f"{long}\nafter",
        f"<article><p>{long} <button>Save<p>after</article>": f"{long} Save\nafter",
        f"<article><p>{long} <button><b>Save</b></button><p>after</article>": f"{long}\nafter",
        f"<article><p data-x=don't>{long}</p><p>it's</article>": f"{long}\nit's",
        f"<div class='elementor-widget-container'><p>{long}</div>": long,
        f"<div class='site has-sidebar'><nav>x y</nav><p>{long}</p><div class=sidebar>buy</div></div>": long,
        f"<div class=banner><p>{long}</div><div class=ad>buy</div>": long,
        f"<article><p>{long}<section class='related-work'>other work</section></article>": f"{long}\nother work",
        f"<article><p>{long} <math><mi>x</mi><annotation>tex</annotation></math></article>": f"{long} x",
        f"<p>{long} one</p><div class=ad>{buy}</div><p>{long} two</p>": f"{long} one\n{long} two",
        f"<div>Skip to text</div><nav>{buy}</nav><p>{long}</p>": long,
        f"<p>{long}</p><div id=comments><p>{long} {long} {long}</div>": long,
        "<div class=ad>" * 3000 + "x": "x",
    }
    for page, text in cases.items():
        assert html_extract.main_text(page, {}) == text


def test_configurations_place_every_item():
    rng = random.Random(6)
    histogram = {rng.randrange(1, 2049): rng.randrange(1, 60) for _ in range(700)}
    found = configurations(histogram)
    placed = defaultdict(int)
    for times, pattern in found:
        assert sum(n * k for n, k in pattern.items()) <= 2048
        for n, k in pattern.items():
            placed[n] += times * k
    assert placed == histogram
    room = [0] * 2049  # best fit, longest first: sequences by the room left in them
    for n in sorted((n for n, k in histogram.items() for _ in range(k)), reverse=True):
        best = next((r for r in range(n, 2049) if room[r]), None)
        if best is not None:
            room[best] -= 1
        room[(2048 if best is None else best) - n] += 1
    assert sum(times for times, _ in found) <= 1.002 * sum(room) and configurations({}) == []


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    rng, tokenizer = random.Random(9), Tokenizer.from_str(definition)
    texts = [*ODD_TEXTS, "<|endoftext|>A.b's", "x≮ (don't) U.S.A. 3.14", *(invented(rng, n) for n in (3, 900, 2500, 40))]
    rows = pack_documents(documents(spark, texts), definition).collect()
    used = defaultdict(list)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [
            (k, a, min(2048, len(ids) - a)) for k, a in enumerate(range(0, len(ids), 2048))]
        assert [r.ids_crc32 for r in own] == [
            zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in own]
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert pack_documents(documents(spark, []), definition).count() == 0
