"""Corpus operators against brute-force versions, round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from newslake.llm import exact_copies, language_id, main_text, near_copies, nearest_vectors, quality, repeated_passages, source_mix, subwords, toxicity

SCHEMA = "doc_id long, text string, source string, keep_id string, row string, id string, digest string"
SPACES = "[\x20\x09-\x0d]+"


def words(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls, blanks, copies, near copies, shared passages and a very long text."""
    rng = np.random.default_rng(3)
    plain = lambda n: " ".join(rng.choice([f"word{i}" for i in range(400)], n))
    passage = plain(45)
    texts = [None, "", " \n\t", "one", "One", "one two", "é à ê", "a  b\nc", "a b c", "\x00 x", "日本 語", "word " * 60]
    texts += [plain(30_000), passage, f"{plain(12)} {passage}", f"{passage} {plain(5)} {passage}"]
    base = plain(120).split()
    for i in range(25):
        copy = list(base)
        copy[4 * i] = f"new{i}"
        texts.append(" ".join(copy))
    texts += [plain(30)] * 8 + [plain(n) for n in range(1, 40, 2)]
    return [(i * 3, t, [None, "a", "b", "ü"][i % 4], "x", "y", "z", "q") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(odd, odd_rows, empty):
    groups = defaultdict(list)
    for i, text, *_ in odd_rows:
        groups[hashlib.sha256(re.sub(SPACES, " ", text or "").encode()).digest()].append(i)
    expected = {i: (min(g), len(g), i == min(g), d) for d, g in groups.items() for i in g}
    found = {r.id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in exact_copies.find_exact_copies(odd).collect()}
    assert found == expected
    kept = exact_copies.drop_exact_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())
    assert exact_copies.find_exact_copies(empty).count() == exact_copies.drop_exact_copies(empty).count() == 0


def test_exact_copies_with_a_saturated_filter(odd):
    """A filter that is far too small only costs time."""
    digests = odd.select("doc_id", exact_copies.digest(odd.text).alias("digest")).withColumnRenamed("doc_id", "id")
    bloom = exact_copies.repeat_filter(digests, max_blocks=1)
    suspects = {r.digest for r in exact_copies.flag_suspects(digests, bloom).filter("suspect").select("digest").collect()}
    repeated = {r.digest for r in digests.groupBy("digest").count().filter("count > 1").collect()}
    assert set(map(bytes, repeated)) <= set(map(bytes, suspects))


def near_groups(rows, size, percent=80):
    sets = {}
    for i, text, *_ in rows:
        w = [x.lower() for x in words(text)]
        sets[i] = {tuple(w[j : j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("block", [1 << 21, 600])
def test_near_copies(odd, odd_rows, empty, monkeypatch, block):
    """Large families are dealt out in blocks with the same result."""
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    found = {r.id: (r.n_shingles, r.group_id, r.kept) for r in near_copies.group_near_copies(odd, words=2).collect()}
    assert found == near_groups(odd_rows, 2)
    assert near_copies.group_near_copies(empty).count() == 0


def test_drop_near_copies(odd, odd_rows):
    kept = near_copies.drop_near_copies(odd, words=5)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, _, stays) in near_groups(odd_rows, 5).items() if stays}


def test_repeated_passages(odd, odd_rows, empty):
    seen, expected = set(), {}
    for i, text, *_ in odd_rows:
        w = words(text)
        gone = [False] * len(w)
        for j in range(len(w) - 19):
            window = tuple(w[j : j + 20])
            if window in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
    found = {r.id: tuple(r)[1:] for r in repeated_passages.remove_repeated_passages(odd).collect()}
    assert found == expected
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_document_sizes_need_no_python_process(spark):
    texts = [None, "", " \n", "a", "a\tb\x0bc\r\nd ", "a\xa0b c\x1cd", "日本 語\u3000é", "word " * 5000]
    sizes = source_mix.document_sizes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s")))
    assert [r.size for r in sizes.orderBy("id").collect()] == [len(words(text)) for text in texts]
    assert "Arrow" not in sizes._jdf.queryExecution().toString()


def test_source_mix(odd, odd_rows, empty):
    plan = source_mix.plan_mix(odd).collect()
    assert {r.id: r["size"] for r in plan} == {i: len(words(t)) for i, t, *_ in odd_rows}
    by_source, names = defaultdict(list), {i: row[0] for i, _, *row in odd_rows}
    for r in plan:
        assert 0 <= r.copies <= 2
        by_source[names[r.id]].append(r)
    total = sum(r["size"] for r in plan)
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(1.5 * total)
    for rows in by_source.values():
        assert {r.source_size for r in rows} == {sum(r["size"] for r in rows)}
        assert rows[0].target <= 2 * rows[0].source_size + 1e-6
        taken = sum(r["size"] * r.copies for r in rows)
        # Whole copies can miss a target by half of a document that outweighs its source.
        largest, *rest = sorted((r["size"] for r in rows), reverse=True)
        assert abs(taken - rows[0].target) <= max(5, 0.02 * rows[0].target, largest / 2 if largest > sum(rest) else 0)
    assert sorted(map(tuple, plan)) == sorted(map(tuple, source_mix.plan_mix(odd).collect()))
    mixed = source_mix.mix_documents(odd)
    assert mixed.columns == odd.columns and mixed.count() == sum(r.copies for r in plan)
    assert source_mix.plan_mix(empty).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 330)]  # ties
    rows += [(400, None), (500, [0.0] * 8), (600, [float("nan")] * 8), (700, [None] + [1.0] * 7), (None, [1.0] * 8), (800, []), (900, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = defaultdict(list)
    for r in nearest_vectors.nearest_vectors(table, table.filter("vec_id % 100 = 0 or vec_id = 7")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    good = {i: np.array(v) for i, v in rows[:330]}
    for query in (0, 7, 100, 200, 300):
        expected = sorted((float(np.sqrt(((v - good[query]) ** 2).sum())), i) for i, v in good.items() if i != query)[:10]
        assert found.pop(query) == expected
    assert not found
    assert nearest_vectors.nearest_vectors(table, table.limit(0)).count() == 0


def test_subwords_match_the_library_and_round_trip(odd, odd_rows, empty):
    with open(subwords.default_model_path(), "rb") as file:
        library = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    encoded = subwords.encode_subwords(odd)
    assert {r.id: r.tokens for r in encoded.collect()} == {i: library.encode(t or "") for i, t, *_ in odd_rows}
    assert {r.id: r.text for r in subwords.decode_subwords(encoded).collect()} == {i: t or "" for i, t, *_ in odd_rows}
    assert subwords.encode_subwords(empty).count() == 0


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href=/a>menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p>First <b>para</b>graph<br>with a break that goes on for a while.<p>Second &lt;one&gt;.
<form><input><button>Send</button></form><div class="ad">Buy</div><section id="comments"><p>Great read!</p></section></article>
<aside>More</aside><footer>&copy; x"""


def test_main_text(spark):
    assert main_text.main_text(PAGE) == "A & B First paragraph with a break that goes on for a while. Second <one>."
    assert main_text.main_text("<div>" * 5000 + "deep") == "deep"
    rows = [(1, None, 9), (2, "", 9), (3, PAGE, 9), (4, "<p>" + "long " * 50_000, 9), (5, "plain", 9)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text int")).collect()}
    assert found == {1: "", 2: "", 3: main_text.main_text(PAGE), 4: ("long " * 50_000).strip(), 5: "plain"}


def test_classifiers_take_odd_rows(odd, odd_rows, empty):
    for docs, count in ((odd, len(odd_rows)), (empty, 0)):
        model = language_id.fit_language_model(docs, label_col="source")
        assert language_id.identify_languages(docs, model).filter("score between 0 and 1").count() == count
        assert quality.score_quality(docs, quality.fit_quality_model(docs)).filter("score between 0 and 1").count() == count
        marks = toxicity.fit_toxicity_model(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
        assert toxicity.score_toxicity(docs, marks).filter("score between 0 and 1").count() == count
        assert toxicity.drop_toxic(docs, marks, limit=2.0).count() == count


def test_languages_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_id.document_languages(spark, f"{data_root}/sf0.01").filter("held_out").join(docs, "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()
    model = language_id.fit_language_model(docs)
    assert model.predict(None) == model.predict("12 + 3") == (language_id.UNKNOWN, 0.0)


def test_quality_and_toxicity_on_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = quality.document_quality(spark, f"{data_root}/sf0.01").join(labels, "doc_id")
    assert judged.filter("keep = (quality = 1)").count() >= 0.97 * judged.count()
    judged = toxicity.document_toxicity(spark, f"{data_root}/sf0.01").filter("held_out").join(labels, "doc_id")
    assert judged.filter("predicted = toxic").count() >= 0.9 * judged.count()


def test_disguised_words_are_restored():
    letters = toxicity.LetterModel.fit({"nasty": 9, "villain": 9, "silly": 5, "plain": 50, "words": 50})
    for disguised in ("n@sty", "n.a.s.t.y", "nassssty", "na5ty"):
        assert toxicity.restore(disguised, letters) == "nasty"
    decode = lambda word: toxicity.restore(word, letters)
    assert "villain" in toxicity.plain_words("you v i l l a i n there", True, decode)


def test_clean_texts_stay_however_few_are_sampled(spark):
    """A word that half of its holders use harmlessly marks nothing, even if few clean texts are looked at."""
    rows = [(i, f"reply number{i} " + ("nasty" if i % 5 < 3 else "plain"), 1) for i in range(200)]
    rows += [(i, f"{'reply' if i % 10 == 0 else 'story'} number{i} plain", 0) for i in range(200, 2200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for sample_rows in (10_000, 400):
        model = toxicity.fit_toxicity_model(docs, docs, sample_rows=sample_rows)
        kept = toxicity.drop_toxic(docs, model)
        assert kept.filter("toxic = 0").count() == 2000
        assert kept.filter("toxic = 1").count() == 80


def test_letters_are_learned_from_unlabelled_texts_too(spark):
    """The made-up word stands in texts without a label only."""
    rows = [(i, "tell all well hello", i % 2) for i in range(20)] + [(i, "xilo", None) for i in range(20, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.restore("x1lo", toxicity.fit_toxicity_model(docs, docs).letters) == "xilo"


def test_spaced_and_doubled_letters_are_restored():
    """Made-up disguises; gaps between single signs may or may not end a word."""
    letters = toxicity.LetterModel.fit({"a": 90, "what": 40, "villain": 9, "bad": 9, "silly": 5, "nasty": 9, "plain": 50, "words": 50})
    for text, word in (("what a v i l l a i n", "villain"), ("n a s t y.", "nasty"), ("(b a d)!!", "bad"), ("b @ d", "bad"), ("naasty", "nasty")):
        spaced = toxicity.spaced_texts(pa.array([text]))[0]
        assert word in toxicity.plain_words(text, spaced, letters.decoder()), text
    assert toxicity.restore("a v i l l a i n", letters) == "a villain"


@pytest.mark.parametrize("around", ["<select>{}</select>", "<aside><ul>{}</ul></aside>", "<nav><table>{}</table></nav>", "<nav><dl>{}</dl></nav>"])
@pytest.mark.parametrize("item", ["<option>x", "<li>x", "<tr><td>x", "<dt>x<dd>y"])
def test_main_text_after_many_unclosed_items(around, item):
    assert main_text.main_text(f"<body>{around.format(item * 100)}<p>The article itself.</p></body>") == "The article itself."


@pytest.mark.parametrize("name", ["layout has-sidebar", "post no-comments"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_in_a_wrapper_named_after_its_surroundings(name, tag):
    story = "The article itself, a paragraph that goes on for a while."
    aside = '<div class="related"><article><a href=/x>Another</a></article></div><div class="comments"><p>Great!</p></div>'
    wrapped = f'<body><nav>menu</nav><div class="{name}"><{tag}><p>{story}</p><p>{story}</p></{tag}>{aside if tag != "div" else ""}</div>'
    assert main_text.main_text(wrapped) == f"{story} {story}"
    inner = f'<body><article><div class="{name}"><p>{story}</p></div><div class="comments"><p>Great!</p></div></article>'
    assert main_text.main_text(inner) == story


def test_counting_letters_takes_little_memory():
    import tracemalloc

    # Made-up words of few different letters.
    words = {f"{i:b}": i % 3 + 1 for i in range(1, 150_000)}
    tracemalloc.start()
    try:
        found = toxicity.letter_sequences(words)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = defaultdict(int)
    for word, n in words.items():
        marked = "^" * toxicity.CONTEXT + word + "$"
        for at in range(len(word) + 1):
            expected[marked[at : at + toxicity.CONTEXT + 1]] += n
    assert found == expected
    assert peak < 60e6


def test_workers_forget_words_after_encoding(spark):
    docs = spark.range(0, 4000, 1, 4).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"))
    assert subwords.encode_subwords(docs).filter(F.size("tokens") > 0).count() == 4000
    with open(subwords.default_model_path(), "rb") as file:
        model = file.read()

    def remembered(batches):
        for _ in batches:
            yield pa.record_batch([pa.array([len(subwords._loaded(model).words)], pa.int64())], ["n"])

    assert spark.range(0, 8, 1, 8).mapInArrow(remembered, "n long").agg(F.max("n")).first()[0] == 0
