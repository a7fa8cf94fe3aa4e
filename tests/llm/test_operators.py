"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketlens.llm import bpe, html_text, language_model, licenses, packing, quality_rules, sharding, simhash, toxicity, vafile

SCHEMA = "doc_id long, text string, lang string, size string, row int"

ODD = [None, "", " ", "a", "A  b\tc", "\n\n", "same words here", "same words here", "ß é 日本語 😀", "x" * 30_000, "word " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and repeated rows beside random prose; ``size`` and ``row`` clash with names the operators use."""
    draw = random.Random(5)
    words = ["the", "of", "and", "to", "in", "that", "is", *("".join(draw.choices("aeioulnrst", k=6)) for _ in range(300))]
    prose = [" ".join(draw.choices(words, k=draw.randint(20, 200))) for _ in range(150)]
    near = [prose[0] + " end", prose[0] + " stop", prose[1]]
    texts = [*ODD, *prose, *near]
    return spark.createDataFrame([(i, t, draw.choice(["en", "de", None]), "s", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_bpe_equals_the_library(docs, nothing):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = {r["doc_id"]: r for r in bpe.encode_digests(docs, path).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.encode_digests(nothing, path).count() == 0


def test_bpe_handles_spaces_and_special_tokens():
    path = tokenizer("byte_bpe_50k.json")
    library, draw = Tokenizer.from_file(path), random.Random(3)
    alphabet = [" ", "  ", "\n", "\t", "a", "b's", "é", "1", "!", "\0", " ", "<|endoftext|>", "日", "aaaa"]
    texts = ["".join(draw.choices(alphabet, k=draw.randint(1, 30))) for _ in range(1500)]
    for text, (n, ids, decoded) in zip(texts, bpe.TextCodec(path).digests(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert (n, ids) == (len(want), hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()), text
        assert decoded == hashlib.sha256(text.encode()).hexdigest(), text


def test_packing_keeps_every_token_and_wastes_little(docs, nothing):
    path, capacity = tokenizer("word_bpe_49k.json"), 256
    library = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, capacity).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc in docs.collect():
        ids = [*library.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        parts = [ids[a : a + capacity] for a in range(0, len(ids), capacity)]
        want = [(k, k * capacity, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for k, p in enumerate(parts)]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in pieces[doc["doc_id"]]) == want
    total = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
        total += end
    assert len(sequences) <= 1.05 * total / capacity + 2
    assert packing.pack_documents(nothing, path, capacity).count() == 0


def test_near_duplicates_equal_brute_force(docs, nothing):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    prints = {i: simhash.fingerprint(t) & (1 << 64) - 1 for i, t in texts.items()}
    component = dict.fromkeys(texts)
    for i in sorted(texts):
        if component[i] is None:
            component[i], open_ = i, [i]
            while open_:
                a = open_.pop()
                for b in texts:
                    if component[b] is None and (prints[a] ^ prints[b]).bit_count() <= 3:
                        component[b] = i
                        open_.append(b)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", component[i]) for i in texts}
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_pigeonring_filter_loses_no_pair(spark, distance):
    draw = random.Random(distance)
    values = {draw.getrandbits(64) for _ in range(30)}
    for v in [*values]:
        for _ in range(8):
            for bit in draw.sample(range(64), draw.randint(0, 6)):
                v ^= 1 << bit
            values.add(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    prints = spark.createDataFrame([(v,) for v in signed], "fp long")
    assert {tuple(r) for r in simhash.similar_fingerprints(prints, distance).collect()} == want


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(0, 0.3, (600, 8)).astype(np.float32)
    vectors[50:60] = vectors[40]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(600, None), (700, [float("nan")] * 8), (701, [None] * 8), (None, rows[0][1]), (800, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    want = set()
    for q in range(0, 600, 100):
        scores = whole @ whole[q]
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-scores[i], i))[:10]
        want |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in vafile.top_k(table).collect()} == want
    assert vafile.top_k(table.limit(0)).count() == 0


def test_shards_are_balanced_and_gapless(spark, docs, nothing):
    hot = spark.range(3000).selectExpr("id + 1000 AS doc_id", "if(id % 3 = 0, 'hot text', concat('text ', id)) AS text")
    rows = sharding.balanced_shards(hot).collect()
    load, slots = Counter(), defaultdict(list)
    for r in rows:
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == 3000 and len(load) == 8
    assert max(load.values()) < 1.02 * min(load.values())
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    sizes = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in sharding.balanced_shards(docs).collect()}
    text = lambda r: (r["text"] or "").encode()
    assert sizes == {r["doc_id"]: (len(text(r)) + 1, zlib.crc32(text(r))) for r in docs.collect()}
    assert sharding.balanced_shards(nothing).count() == 0


@pytest.mark.parametrize("share, shards", [(5, 1), (10, 1), (30, 8)])
def test_equal_texts_share_a_shard_if_one_can_hold_them(spark, share, shards):
    text = f"if(id % 100 < {share}, 'the same text', concat('some text ', lpad(id, 3, '0')))"
    rows = sharding.balanced_shards(spark.range(40_000).selectExpr("id AS doc_id", f"{text} AS text", "'x' AS shard")).collect()
    load, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        where[r["text_crc32"]].add(r["shard"])
    assert max(load.values()) < 1.02 * min(load.values())
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    hot = where.pop(zlib.crc32(b"the same text"))
    assert len(hot) == 1 if shards == 1 else len(hot) > 2
    assert all(len(w) == 1 for w in where.values())


def test_page_text():
    page = """<!doctype html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
    <header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>Tea &amp; buns</h1><p>First   paragraph with <a href=x>a link</a> inside.<p><b>Second<br>one</b></p>
    <form><input name=q> Search</form></article><div id="comments"><p>Nice article, thank you all!</p></div><footer>f</footer>"""
    assert html_text.main_text(page) == "Tea & buns\nFirst paragraph with a link inside.\nSecond one"
    for odd in (None, "", "<", "<p", "<!-- open", "</p></p>", "<script>x"):
        assert isinstance(html_text.main_text(odd), str)
    assert html_text.main_text("only words") == "only words"
    assert html_text.main_text("<div>" * 3000 + "deep") == "deep"


LINES = [f"Paragraph {i} tells how the baker kneads, proofs and bakes the bread." for i in range(5)]


def test_short_dense_and_formula_blocks_stay():
    prose = "".join(f"<p>{x}</p>" for x in LINES)
    links = "<div><a href=a>More pages to read</a> <a href=b>And others</a></div>"
    page = f"<body><nav>Home</nav><div><div>{prose}</div><div><p>The end.</p></div></div>{links}</body>"
    assert html_text.main_text(page) == "\n".join([*LINES, "The end."])
    page = f"""<article>{prose}<section class="social-history"><p>Guilds came later.</p></section>
    <p>So <math><mi>a</mi><mo>=</mo><mi>b</mi><annotation>a=b</annotation></math>.</p><div class="social-links x">Share it</div></article>"""
    assert html_text.main_text(page) == "\n".join([*LINES, "Guilds came later.", "So a=b."])


@pytest.mark.parametrize("page", ["<div>" * 100_000 + "deep", "<p><b>" * 50_000 + "deep", "<div>" * 50_000 + "</p>" * 50_000 + "deep", "deep" + "<a " * 100_000])
def test_deep_pages_take_time_by_their_length(page):
    start = time.monotonic()
    assert html_text.main_text(page).startswith("deep")
    assert time.monotonic() - start < 10


def test_extraction_of_odd_rows(spark):
    pages = [(1, "u", "<p>One</p>", 5), (1, "u", "<p>One</p>", 5), (2, None, None, 5), (3, "u", "", 5), (None, "u", "é" * 200_000, 5)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text int")
    found = Counter((r["page_id"], r["url"], r["text"], r["n_chars"]) for r in html_text.extract_text(table).collect())
    assert found == Counter([(1, "u", "One", 3), (1, "u", "One", 3), (2, None, "", 0), (3, "u", "", 0), (None, "u", "é" * 200_000, 200_000)])
    assert html_text.extract_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", ["form id=aspnetForm", 'div class="content-sidebar-wrap"'])
@pytest.mark.parametrize("inner", ["div", "article", "main"])
def test_article_inside_form_or_named_wrapper(wrapper, inner):
    body = f"<{inner}>{''.join(f'<p>{x}</p>' for x in LINES)}</{inner}>"
    side = '<div class="sidebar"><a href=a>Other pages</a></div><div id="comments"><p>Nice, thank you!</p></div>'
    end = wrapper.split()[0]
    assert html_text.main_text(f"<body><nav>Home</nav><{wrapper}>{body}{side}</{end}></body>") == "\n".join(LINES)
    assert html_text.main_text(f"<{wrapper}>only words</{end}>") == "only words"


def test_quality_counts_and_verdicts(spark, docs, nothing):
    good = "the cat and the dog sat in the garden for a while and it was warm "
    made_up = [
        (1, " ".join(f"{good} {i}" if i % 2 else f"and in the end number {i} of that list is to be read" for i in range(9)), "en"),
        (2, "LOUD!! WORDS!! " * 3 + " ".join(f"SHOUT{i}!!" for i in range(90)), "en"), (3, "too short", "en"), (4, None, None),
    ] + [(i, " ".join(random.Random(i).choices(good.split() + ["tea", "bun", "milk", "oven"], k=120)), "en") for i in range(5, 60)]
    judged = {r["doc_id"]: r["quality"] for r in quality_rules.judge(spark.createDataFrame(made_up, "doc_id long, text string, lang string")).collect()}
    assert judged[3]["base_failed"] and judged[4]["base_failed"]
    assert not judged[2]["kept"] and judged[10]["kept"]
    for r in quality_rules.judge(docs).collect():
        words, lines = (r["text"] or "").split(), [x for x in (r["text"] or "").split("\n") if x.strip()]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        q = r["quality"]
        assert (q["n_words"], q["n_dup_lines"], q["n_repeat_words"]) == (len(words), len(lines) - len({*lines}), len(covered))
        assert q["word_chars"] == sum(map(len, words))
    assert quality_rules.judge(nothing).count() == 0


def test_texts_without_common_words_diverge(spark):
    draw = random.Random(8)
    common, rare = quality_rules.COMMON_WORDS["en"], ["".join(draw.choices("aeioulnrst", k=6)) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choice(common) if draw.random() < 0.2 else draw.choice(rare) for _ in range(n))
    made_up = [(i, prose(draw.choice([50, 200, 300])), "en") for i in range(300)]
    made_up += [(1000 + n, " ".join(draw.choices(rare, k=n)), "en") for n in (40, 60, 500)]  # 40 words have under 250 characters
    made_up += [(2000, " ".join(draw.choices(rare, k=60)), "it")]  # no words are listed for this language
    rows = quality_rules.judge(spark.createDataFrame(made_up, "doc_id long, text string, lang string")).collect()
    kept = {r["doc_id"]: r["quality"]["kept"] for r in rows}
    assert not any(kept[1000 + n] for n in (40, 60, 500)) and kept[2000]
    assert sum(kept[i] for i in range(300)) >= 297  # texts without a fault stay, short ones too


def test_license_places_and_labels(spark, nothing):
    made_up = [
        (1, "Released under the MIT License. mit license"), (2, "GNU General Public License, version 3"), (3, None), (4, "mit"),
        (5, "Permission is hereby granted, free of charge, to every person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so"),
        (6, "General Public License General Public License"),
        (7, "source and binary forms with or without modification are permitted " * 2),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(made_up, "doc_id long, text string"))
    got = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in found.collect()}
    assert got[1] == (7, 2, 3, 5, "mit", "mit")
    assert got[2] == (6, 1, 1, 1, "gpl", "gpl,gpl-3.0")
    assert got[3] == (0, 0, None, None, "", "") and got[4] == (1, 0, None, None, "", "")
    assert got[5][1:] == (0, None, None, "", "mit")
    assert got[6] == (6, 2, 0, 3, "gpl", "gpl") and got[7][-1] == ""  # repeated words count once
    assert licenses.scan_licenses(nothing).count() == 0


def test_toxicity_on_held_out_documents(spark, nothing):
    draw = random.Random(9)
    plain = ["".join(draw.choices("aeioulnrst", k=5)) for _ in range(400)]
    bad = ["grumblewort", "snarlbag", "mockfoot"]  # invented insults
    texts, labels = [], []
    for i in range(900):
        toxic = i % 8 == 0
        words = draw.choices(plain, k=60) + (draw.choices(bad, k=2) if toxic else [])
        draw.shuffle(words)
        texts.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*texts, (1000, None), (1001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.score_documents(docs, known).collect()}
    held = [(rows[i]["predicted"], t) for i, t in labels if rows[i]["held_out"]]
    assert len(held) > 100 and sum(p == t for p, t in held) / len(held) > 0.97
    assert rows[1000]["score"] == rows[1001]["score"] < 0.5
    assert toxicity.score_documents(docs, known.limit(0)).where("predicted = 1").count() == 0
    assert toxicity.score_documents(nothing, known).count() == 0


def test_language_model_beats_word_counts(spark, nothing):
    draw = random.Random(4)
    tongues = [["".join(draw.choices(letters, k=4)) for _ in range(60)] for letters in ("aeioulnr", "bcdfghjk")]
    rows = [(i, " ".join(draw.choices(tongues[i % 2], k=80))) for i in range(1200)] + [(5000, None), (5001, "unseen")]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    counts = Counter()
    for i, text in rows:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update([*language_model.words_of(text), None])
    total, texts = sum(counts.values()), dict(rows)
    for r in scored:
        tokens = [*language_model.words_of(texts[r["doc_id"]]), None]
        want = sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert r["base_score"] == pytest.approx(want) and r["train_tokens"] == total
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(counts[t] > 0 for t in tokens))
    held = [r for r in scored if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 0.1 * sum(r["n_tokens"] for r in held)
    assert language_model.score_texts(nothing).count() == 0


def test_normalised_probabilities_sum_to_one():
    noise = np.full(language_model.SYMBOLS, 1 / language_model.SYMBOLS)
    model, past = language_model.LogBilinear(noise), [5, 200, 7]
    chances = [
        model.log_probabilities(np.array([*past, s], np.int32), np.zeros(4, np.int64))[-1] for s in range(language_model.SYMBOLS)
    ]
    assert np.exp(chances).sum() == pytest.approx(1, abs=1e-4)


def test_learned_words_share_their_class():
    blocks = language_model.END + 1 + np.arange(language_model.CLASSES + 1) * 3  # two learned words a class
    within = np.tile([0.5, 0.3, 0.2], language_model.CLASSES)
    noise = np.full(language_model.SYMBOLS, 1 / language_model.SYMBOLS)
    model, draw = language_model.LogBilinear(noise, blocks, within), np.random.default_rng(1)
    for _ in range(3):
        model.step(draw.integers(0, blocks[-1], 500).astype(np.int32), noise, draw)
    chances = [model.log_probabilities(np.array([5, 900, s], np.int32), np.zeros(3, np.int64))[-1] for s in range(blocks[-1])]
    assert np.exp(chances).sum() == pytest.approx(1, abs=1e-4)


def test_few_scores_lead_to_each_word():
    shares = 1 / np.arange(1, 100_001)
    tree, outputs = language_model.Tree(shares), np.arange(len(shares))
    scores, split = np.zeros(len(shares)), tree.first
    for some, rows, _ in tree.choices(outputs):
        scores[some] += rows.stop - rows.start
    while split.any():
        scores += split > 0
        split = tree.next[2 * split + (outputs >= split)]
    assert 0 < scores.min() and scores.max() < 100


def test_context_tells_less_frequent_words_apart(spark):
    draw = random.Random(6)
    tongues = [["".join(draw.choices(letters, k=5)) for _ in range(350)] for letters in ("aeioulnr", "bcdfghjk")]
    lamps = ["redlamp", "tealamp"]  # equally frequent, with the same ending
    text = lambda i: " ".join(draw.choices(tongues[i % 2], k=30) + [lamps[i % 2]] * (i % 20 < 2) + draw.choices(tongues[i % 2], k=30))
    trained = [i for i in range(4000) if zlib.crc32(str(i).encode()) % 7 != 2]
    rows = [(i, text(k)) for k, i in enumerate(trained[:3000])]
    probe = " ".join(draw.choices(tongues[0], k=30))
    held = [i for i in range(9000, 9100) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    rows += [(i, f"{probe} {lamp}") for i, lamp in zip(held, lamps)]
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scores[held[0]] > scores[held[1]] + 0.01


def test_packing_needs_hardly_more_sequences_than_the_tokens_fill():
    draw = np.random.default_rng(4)
    lengths = np.minimum(np.exp(draw.normal(6.3, 0.9, 6000)).astype(np.int64) + 1, 2048)
    bins, offsets = packing.pack_lengths(lengths, 2048)
    ends = {}
    for b, start, size in sorted(zip(bins.tolist(), offsets.tolist(), lengths.tolist())):
        assert start == ends.get(b, 0)  # no gaps and no overlaps
        ends[b] = start + size
    assert max(ends.values()) <= 2048
    assert len(ends) <= 1.002 * lengths.sum() / 2048
    assert [len(x) for x in packing.pack_lengths(lengths[:0], 2048)] == [0, 0]
