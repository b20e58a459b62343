"""Text operators against plain re-computations, on small made-up rows with nulls, empty, long and repeated texts."""

import os
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from sparkmine.llm import bpe, line_quality, packing, rare_windows, simhash, toxicity

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ODD = ["", " ", "\n\n", "a", "The cat's  hat, \n 12", "été́ ß", "x" * 5000, "<|endoftext|> end", "日本 語\x85!", "The cat's  hat, \n 12", None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD)] + [(None, "no id", None), (3, "a repeated id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_tokens_equal_the_library_and_decode_back(spark, docs):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = docs.select("text", bpe.encode(path).alias("ids"))
    for row in ids.withColumn("back", bpe.decode(path)).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_packing_holds_every_token_once(spark, docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, window=16).collect()
    texts = {row.doc_id: row.text or "" for row in docs.collect() if row.doc_id != 3}
    filled = {}
    for piece in pieces:
        filled.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
        if piece.doc_id in texts:
            ids = library.encode(texts[piece.doc_id], add_special_tokens=False).ids + [1]
            assert piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == crc32(np.array(ids[piece.start : piece.start + piece.length], "<u4").tobytes())
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 16 and end & (end - 1) == 0  # full, or a power of two that needs no padding
    assert sum(p.length for p in pieces if p.doc_id == 6) == len(library.encode("x" * 5000, add_special_tokens=False).ids) + 1


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(rng.choice(words, 120)) for _ in range(60)]
    near = [t.replace("w7 ", "w8 ", 1) for t in texts] + [" ".join(t.split()[:-1]) for t in texts]
    texts = ["", "one two", *texts, *near, texts[0], "  "]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.near_duplicates(rows).collect()}

    def plain(text):
        w = text.lower().split()
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0

    prints = [plain(t) for t in texts]
    root = list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
    assert [found[i]["print"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == root


def test_classifiers_learn_and_survive_odd_rows(spark, docs):
    # Made-up texts: one insulting word marks the toxic ones, symbols mark the bad ones.
    rng = np.random.default_rng(2)
    words = [f"plain{k}" for k in range(80)]
    rows = []
    for k in range(600):
        text = " ".join(rng.choice(words, 30))
        rows.append((k, text + (" clownish" * (k % 2)), k % 2, 1 - k % 2, ))
    texts = spark.createDataFrame([(a, b if c else b.replace(" ", "\n", 3)) for a, b, c, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(a, c) for a, _, c, _ in rows], "doc_id long, toxic int")
    model = toxicity.learn(texts, labels.where("doc_id < 400"))
    got = texts.where("doc_id >= 400").select("doc_id", toxicity.toxicity(spark, model).alias("s")).collect()
    assert sum((r.s >= 0.5) == bool(r.doc_id % 2) for r in got) >= 0.95 * len(got)
    junk = spark.createDataFrame([(a, b.replace(" ", "!! | ") if c else b) for a, b, c, _ in rows], "doc_id long, text string")
    quality = spark.createDataFrame([(a, d) for a, _, _, d in rows], "doc_id long, quality int")
    lines = line_quality.learn(junk, quality.where("doc_id < 400"))
    got = junk.where("doc_id >= 400").select("doc_id", line_quality.quality(spark, lines).alias("s")).collect()
    assert sum((r.s >= 0.5) == (r.doc_id % 2 == 0) for r in got) >= 0.95 * len(got)
    for score in (toxicity.toxicity(spark, model), line_quality.quality(spark, lines)):
        assert all(0 <= r.s <= 1 for r in docs.select(score.alias("s")).collect())
    assert toxicity.learn(docs, labels.limit(0))[0].tolist() == [-1]
    assert docs.select(line_quality.quality(spark, line_quality.learn(docs, quality.limit(0))).alias("s")).first().s > 0.5


def test_rare_windows_tell_edits_from_strangers(spark):
    rng = np.random.default_rng(3)
    texts = ["".join(chr(c) for c in rng.integers(97, 123, 4000)) for _ in range(3)]
    a, edited, other, short, empty = rare_windows.fingerprints(__import__("pyarrow").array([texts[0], texts[0][:3000] + texts[1][:1000], texts[2], "short", None]))
    assert rare_windows.shared_bits(a, edited) > 0.6 > 0.2 > rare_windows.shared_bits(a, other)
    assert short and empty == "" and rare_windows.shared_bits(empty, empty) == 1 and rare_windows.shared_bits(a, empty) == 0
    row = spark.createDataFrame([(texts[0],), (texts[0],)], "text string").select(rare_windows.fingerprint().alias("f")).distinct().collect()
    assert [r.f for r in row] == [a]  # equal wherever a text stands
