"""Archives, vectors, quotes, links and language-model scores against plain re-computations, on small made-up rows."""

import base64
import hashlib
import os

import numpy as np

from sparkmine.llm import attention_lm, quotes, vector_forest, warc
from sparkmine.operators.components import components


def test_archives_give_back_every_payload(spark, scratch_dir):
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"  # made up
    html = ["x", record, "a" + record + "WARC/1.0\r\n" + record, "x", None, "", "WARC/1.0\r\n" * 5, record[10:] + record, "é" * 300]
    pages = spark.createDataFrame([(k, "a b", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")  # so that records and magic lines cross splits
    try:
        warc.write_archives(pages.coalesce(1), scratch_dir + "/archives")
        found = {r.record_id: r for r in warc.index_archives(spark, scratch_dir + "/archives").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == len(html)
    for k, h in enumerate(html):
        row, data = found[f"<urn:page:{k}>"], (h or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert row.refers_to == {3: "<urn:page:0>", 5: "<urn:page:4>"}.get(k)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    points = np.concatenate([centres, centres + 0.12 * rng.standard_normal((40, 16)), np.repeat(centres[:1], 5, axis=0)])
    rows = [(k, p.tolist(), k % 2) for k, p in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [], 0), (905, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vector_forest.near_vectors(table).collect()}
    unit = points.astype("f").astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.arange(len(points)) % 2
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    assert [found[k].n_links for k in range(len(points))] == near.sum(axis=1).tolist()
    assert all(found[k].n_links == 0 and found[k].component_id == k for k in range(900, 906))


def test_components_of_chains_stars_and_nothing(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 51)} | {k: 100 for k in range(101, 130)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_quotes_rebuild_conversations(spark):
    # Made-up messages: each answer quotes what it answers, the third one two levels deep.
    texts = ["Hello there", "> hello  there\nHi", ">> Hello there\n> Hi\nBye", "alone", None, "> never said\nodd", "> alone\n"]
    rows = [(k, t, "user") for k, t in enumerate(texts)] + [(None, "> alone\nx", None)]
    found = {r.message_id: r for r in quotes.conversations(spark.createDataFrame(rows, "message_id long, text string, role string")).collect()}
    assert {k: (r.conversation_id, r.depth, r.reply_to) for k, r in found.items() if k is not None} == {
        0: (0, 0, None), 1: (0, 1, 0), 2: (0, 2, 1), 3: (3, 0, None), 4: (4, 0, None), 5: (5, 0, None), 6: (3, 1, 3),
    }
    assert found[2].content == "Bye" and found[6].content == ""


def test_repeated_passages_stay_in_their_conversations(spark):
    # Made-up chats: copies of one chat, then chats that share single turns with it; answers quote two turns.
    chats = [["hi", "hello", "ok", "ok", "bye"]] * 30 + [["hi", "ok", "hello", "bye", "ok"], ["hello", "ok", "", "ok", "hi"]] * 5
    rows, expected = [], {}
    for chat in chats:
        first = len(rows)
        for k, text in enumerate(chat):
            quotes_of = [f"{marks} {chat[k - back]}" for back, marks in ((2, ">>"), (1, ">")) if k >= back]
            expected[len(rows)] = (first, k, len(rows) - 1 if k else None)
            rows.append((len(rows), "\n".join([*quotes_of, text])))
    table = spark.createDataFrame(rows, "message_id long, text string")
    found = {r.message_id: (r.conversation_id, r.depth, r.reply_to) for r in quotes.conversations(table).collect()}
    assert found == expected


def test_scores_count_words_exactly(spark):
    texts = ["The cat sat", "the cat ran", None, "the dog", "the Zebra cat"]
    rows = [(k, t, k == 4) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r for r in attention_lm.score_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()}
    counts = {"the": 3, "cat": 2, "sat": 1, "ran": 1, "dog": 1, "": 4}
    total, distinct = sum(counts.values()), len(counts)
    expected = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (distinct + 1))) for w in ("the", "zebra", "cat", ""))
    assert (found[4].n_tokens, found[4].n_known, found[4].train_tokens) == (4, 3, total)
    assert abs(found[4].base_score - expected) < 1e-9
    assert all(np.isfinite(r.score) and r.score < 0 for r in found.values())


def test_every_subword_is_scored_with_context():
    lm = attention_lm
    starts, scored = lm.windows(np.array([100, 3]))
    assert (scored[(starts > 0) & (starts < 100)] >= lm.WINDOW // 2).all()
    ids, sizes = np.array([5, 6, 7, 8]), np.array([3, 1])
    model = lm.fit_model([ids, ids[::-1]] * 3, [sizes] * 6, 20, rounds=5)
    count = np.bincount(ids, minlength=20)
    model |= lm.subword_shares(model["group"], count, 2 * count, count)
    spelled = lm.word_scores(model, [ids], [sizes])[0]
    group, closes = model["group"][ids], np.array([0, 0, 1, 1])
    state = np.full((1, lm.WINDOW), 2 * lm.END + 1)
    state[0, 1:5] = 2 * group + closes
    chance, whole = lm.forward(model, state)[:2]
    each = np.log(chance[np.arange(5), [*group, lm.END]] / whole[:5])
    each[:4] += np.where([1, 0, 0, 1], model["first"][ids], model["later"][ids]) + np.where(closes, model["closes"][ids], model["goes_on"][ids])
    assert np.allclose(spelled, [each[:3].sum(), each[3], each[4]], atol=1e-4)


def test_training_takes_every_subword(monkeypatch):
    lm, seen = attention_lm, []
    learn_from = lm.gradients
    monkeypatch.setattr(lm, "gradients", lambda p, state, target, counts: seen.append(counts.sum()) or learn_from(p, state, target, counts))
    texts = [np.arange(k, k + 63) for k in range(64)]  # each with its end fills two windows
    lm.fit_model(texts, [np.ones(63, int)] * 64, 200, rounds=1, batch=8)
    assert len(seen) == 16 and sum(seen) == 64 * 64


def test_chances_of_all_texts_add_up_to_at_most_one(spark):
    # Made-up texts of one word each, so that the chances of the known words take up nearly everything.
    rng = np.random.default_rng(4)
    known = [a + b for a in ("sun", "rain", "cloud", "the", "un") for b in ("", "s", "ny", "der", "like", "qx", "est", "ing", "ful", "ly", "42", "!")]
    drawn = rng.choice(known, 2000, p=np.arange(1, 61) / np.arange(1, 61).sum())
    rows = [(k, str(t), k < 60) for k, t in enumerate([*known, *drawn])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    scored = attention_lm.score_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert 0.8 < sum(10**r.score for r in scored.where("held_out").collect()) <= 1
