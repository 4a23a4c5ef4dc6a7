"""Token files, token alignment and collocations against direct encoding and plain counting.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newslake.llm import byte_bpe, collocations, subwords, token_alignment, token_files
from newslake.session import run_folder

SCHEMA = "doc_id long, text string, lang string, id string, part string, chunk string"
SIGNS = [" ", " ", " ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "　", "a", "B", "é", "the", "'s", "'", "7", ".", ",", "<|endoftext|>", "日", "</s>", "\x00", "😀"]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    mixed = ["".join(rng.choice(SIGNS, n)) for n in rng.integers(1, 60, 400)]
    return [None, "", " ", "\n\n", "one", "one", "a▁b", "  two  words ", "word " * 3000, *mixed]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Two rows have no id and two share one; other columns have names that the operators use."""
    ids = [None, None, 1, 1, *range(4, len(texts))]
    return spark.createDataFrame([(i, t, ["en", "fr", None][n % 3], "x", "y", "z") for n, (i, t) in enumerate(zip(ids, texts))], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(byte_bpe.default_tokenizer_path())
    found.encode_special_tokens = True
    return found


def test_units_give_the_ids_of_whole_texts(texts, library):
    with open(byte_bpe.default_tokenizer_path()) as file:
        encoder = byte_bpe.ByteBpe(file.read())
    ids, first = encoder.units.ids(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_ranks_of_every_width_survive_the_file_format():
    rng = np.random.default_rng(1)
    many = np.concatenate([np.arange(70_000), rng.integers(0, 300, 50_001)]).astype(np.uint32)
    for ids in (many, many[:1], many[:6], np.full(9, 4_000_000, np.uint32)):
        assert token_files.unpack(*token_files.pack(ids), len(ids)).tolist() == ids.tolist()


def test_token_files(spark, docs, empty, texts, library, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT", 500)
    folder = run_folder(spark, "test-tokens")
    token_files.write_token_files(docs, folder, end_id=2)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == [None, None, 1, 1, *range(4, len(texts))]
    start, expected = 0, {}
    for i, text in enumerate(texts):
        expected.setdefault(i if i > 3 else i // 2, []).append(library.encode(text or "", add_special_tokens=False).ids + [2])
    for r in rows:
        assert r.start == start
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        expected[{None: 0}.get(r.id, r.id)].remove(ids)
        start += len(ids)
    token_files.write_token_files(empty, f"{folder}-empty", end_id=2)
    assert token_files.read_token_files(spark, f"{folder}-empty").count() == 0


def test_a_file_of_a_lost_task_is_not_read(spark, docs):
    folder = run_folder(spark, "test-tokens")
    token_files.write_token_files(docs, folder, end_id=2)
    before = token_files.read_token_files(spark, folder).count()
    files, path = token_files._open_folder(folder)
    with files.open_output_stream(f"{path}/000000-left-behind.tokens") as file:
        file.write(b"cut short")
    assert token_files.read_token_files(spark, folder).count() == before == docs.count()


def aligned(texts, library):
    """Tokens, overlapping token pairs and groups of every text, by comparing byte ranges one by one."""
    letters = byte_bpe.byte_letters()
    spell_a = {i: bytes(letters[c] for c in token) for token, i in library.get_vocab(with_added_tokens=False).items()}
    pieces = sentencepiece.SentencePieceProcessor(model_file=subwords.default_model_path())
    spell_b = [bytes([int(p[3:-1], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(pieces.id_to_piece, range(len(pieces)))]
    for text in texts:
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if b"".join(spell_b[i] for i in b) != (" " + text if text else "").encode():
            a, b = [], []
        ends = [np.cumsum([len(spell[i]) for i in ids]).astype(int).tolist() for spell, ids in ((spell_a, a), (spell_b, b))]
        ranges = [list(zip([0, *e], e)) for e in ends]
        links = [(i, j) for i, (s, e) in enumerate(ranges[0]) for j, (t, f) in enumerate(ranges[1]) if s < f and t < e]
        groups, lo = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[k for k, (s, e) in enumerate(r) if lo <= s and e <= end] for r in ranges])
            lo = end
        yield a, b, links, groups


def test_token_alignment(spark, docs, empty, texts, library):
    short = [t for t in texts if len(t or "") < 1000]
    found = list(aligned(short, library))
    pairs = Counter((a[i], b[j]) for a, b, links, _ in found for i, j in links)
    most = Counter()
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    expected = []
    for a, b, links, groups in found:
        counts = [(pairs[a[i], b[j]], most[b[j]]) for i, j in links]
        text = ";".join(",".join(str(a[k]) for k in x) + "|" + ",".join(str(b[k]) for k in y) for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        shared = sum(len(x) * len(y) for x, y in groups)
        expected.append((len(a), len(b), len(groups), len(links), sum(n == m for n, m in counts), sum(n for n, _ in counts), digest, shared))
    rows = docs.filter("text is null or length(text) < 1000")
    for frequent in (token_alignment.FREQUENT_PAIRS, 7, 0):  # a small table leaves most pairs to the join
        result = token_alignment.align_tokens(rows, frequent_pairs=frequent).drop("id").collect()
        assert sorted(map(tuple, result)) == sorted(expected)
    assert token_alignment.align_tokens(empty).count() == token_alignment.token_links(empty).count() == 0


def test_links_by_overlap_and_by_group(spark, library):
    texts = ["unbelievable stories", "naïve 日本", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for shared in (False, True):
        rows = token_alignment.token_links(docs, shared_groups=shared).collect()
        expected = set()
        for i, (a, b, links, groups) in enumerate(aligned(texts, library)):
            chosen = [(x, y) for g in groups for x in g[0] for y in g[1]] if shared else links
            expected |= {(i, x, y, a[x], b[y]) for x, y in chosen}
        assert set(map(tuple, rows)) == expected and len(rows) == len(expected)


def plain_collocations(rows, min_count, top):
    counts, words = {}, Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        lang = lang or "und"
        for part in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            found = re.findall("[^ \t]+", part)
            words[lang] += len(found)
            counts.setdefault(lang, Counter()).update(tuple(found[i : i + n]) for n in range(1, 6) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        held = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p in frequent.keys() - held:
            score, k = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations(spark, docs, empty):
    rng = np.random.default_rng(2)
    vocabulary = ["new", "York", "is", "a", "big", "city", "Été", "of", "\t", "  ", ".", "\n", ",x"]
    rows = [(" ".join(rng.choice(vocabulary, n)), ["en", "fr", None][n % 3]) for n in rng.integers(0, 200, 60)]
    rows += [("New York is a big city", "en")] * 40 + [("again " * 900, "fr"), (None, "en"), ("", None)]
    many = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("x")).repartition(3)
    found = collocations.find_collocations(many, min_count=5, top=150)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, 150)
    plain = [(r.text, r.lang) for r in docs.collect()]
    assert sorted(map(tuple, collocations.find_collocations(docs, min_count=2).collect())) == plain_collocations(plain, 2, 2000)
    assert collocations.find_collocations(empty).count() == 0


def test_queries(spark, tmp_path, texts, library):
    """The same for the documents of a folder of tables."""
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    start, expected = 0, []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_files(spark, str(tmp_path)).collect())) == expected
    alignment = token_alignment.document_alignment(spark, str(tmp_path))
    assert alignment.columns[:8] == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert alignment.count() == len(texts)
    found = collocations.document_collocations(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == plain_collocations([(t, "en") for t in texts], 100, 2000)
