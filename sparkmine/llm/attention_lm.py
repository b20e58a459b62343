"""Scoring texts with a small causal self-attention model over subword ids.

The model predicts the class of the next subword from the classes of those
before it. A known word's probability is for the most part the chance of its
class here times the word's share of that class in the whole training corpus. A
tenth comes from the spelling alone, subword by subword, so that new words have
a probability too. The chances of all words that may come next never add up to
more than one. Long texts are read in windows that overlap by
half, and each subword is scored in the one window that gives it most context.

All training texts are learnt from, subword by subword. Every task trains on its
own texts, and the tasks' weights are averaged after each of a few rounds
(iterative parameter mixing, McDonald, Hall and Mann 2010).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmine.llm.samples import id_remainder
from sparkmine.llm.text_bytes import mix, powers, slices
from sparkmine.session import output_dir
from sparkmine.sources.tables import read_table

CLASSES = 64
WIDTH = 16
WINDOW = 32
STEP = 16
BLOCK_BYTES = 8 << 20
RUN = 1 << 19  # subwords handled at once
SKETCH = 24  # places that a subword's neighbours on one side are counted in
FIRST_STEPS = 600  # training steps before the work is spread over tasks
ROUNDS = 3  # rounds that share the texts after those first steps
CACHED_WORDS = 300_000
END = CLASSES  # the class that closes a text, and that stands before its first word
TRUST = 0.9


class Subwords:
    """Subword ids of lower-cased words, remembered from one text to the next."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.line_end = self._ids("\n")[0]
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<i4")

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of further words, read in one go as a line each.

        Line ends merge with nothing but white space beside them, so words that
        begin or end with white space beyond ASCII are read alone.
        """
        text = {w: w.decode() for w in words}
        plain = [w for w, x in text.items() if not (x[0].isspace() or x[-1].isspace())]
        ids = self._ids("".join([text[w] + "\n" for w in plain]))
        ends = (4 * np.flatnonzero(ids == self.line_end)).tolist()
        ids = ids.tobytes()
        self.known.update(zip(plain, (ids[a + 4 : b] for a, b in zip([-4, *ends], ends)), strict=True))
        for word in words.difference(plain):
            self.known[word] = self._ids(text[word]).tobytes()

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words of a text, and how many each word has."""
        found = text.lower().split()
        parts = list(map(self.known.get, found))
        if None in parts:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            self._learn({w for w in found if w not in self.known})
            parts = list(map(self.known.__getitem__, found))
        return np.frombuffer(b"".join(parts), "<i4"), np.fromiter(map(len, parts), np.int64, len(parts)) // 4


@lru_cache(maxsize=1)
def subwords_of(path: str) -> Subwords:
    """The vocabulary with the words it remembers, kept by a worker from one task to the next."""
    return Subwords(path)


def shares(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials in place, and their sums over the last axis; the limit keeps single precision from overflowing."""
    np.minimum(x, 80, out=x)
    np.exp(x, out=x)
    return x, x @ np.ones(x.shape[-1], np.float32)


def forward(p: dict[str, np.ndarray], state: np.ndarray, at: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, ...]:
    """For the positions ``at`` of a batch of windows, the unscaled chances of the next class and their sum; then what training needs.

    ``state`` is twice the class of a subword, plus one if a word ends with it.
    """
    x = (p["embed"][:, None] + p["ended"]).reshape(-1, WIDTH)[state.ravel()]
    q, k, v = ((x @ p[name]).reshape(*state.shape, WIDTH) for name in ("query", "key", "value"))
    seen = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    seen += p["mask"]
    seen, total = shares(seen)
    heard = (seen @ v / total[..., None]).reshape(-1, WIDTH)
    z = np.tanh((x[at] + heard[at]) @ p["hidden"])
    out = z @ p["out"]
    out += p["pairs"][state.ravel()[at]]
    return *shares(out), x, q, k, v, seen, total, heard, z


def gradients(p: dict[str, np.ndarray], state: np.ndarray, target: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss of the next classes; ``counts`` marks the positions that count."""
    out, whole, x, q, k, v, seen, total, heard, z = forward(p, state)
    boxed, flat = (lambda a: a.reshape(*state.shape, -1)), (lambda a: a.reshape(-1, a.shape[-1]))
    out /= whole[:, None]
    out[np.arange(len(out)), target.ravel()] -= 1
    out *= (counts / counts.sum()).reshape(-1, 1)
    g = {"out": z.T @ out}
    dz = out @ p["out"].T * (1 - z * z)
    g["hidden"] = (x + heard).T @ dz
    dy = dz @ p["hidden"].T
    seen /= total[..., None]
    dv, da = seen.transpose(0, 2, 1) @ boxed(dy), boxed(dy) @ v.transpose(0, 2, 1)
    ds = seen * (da - (da * seen).sum(-1, keepdims=True))
    dx = dy.copy()
    for name, d in (("query", ds @ k), ("key", ds.transpose(0, 2, 1) @ q), ("value", dv)):
        g[name] = x.T @ flat(d)
        dx += flat(d) @ p[name].T
    # Sums per state as one product, which is faster than adding row by row.
    member = np.zeros((len(p["pairs"]), state.size), np.float32)
    member[state.ravel(), np.arange(state.size)] = 1
    g["pairs"] = member @ out
    each = (member @ dx).reshape(-1, 2, WIDTH)
    return g | {"embed": each.sum(axis=1), "ended": each.sum(axis=0)}


def company(ids: np.ndarray, size: int) -> np.ndarray:
    """Per subword its neighbours before and after, counted with a sign in a few places each (a sparse random projection)."""
    drawn = mix(np.arange(1, size + 1, dtype=np.uint64))
    place, sign = (drawn % np.uint64(SKETCH)).astype(np.int64), 1.0 - 2.0 * (drawn >> np.uint64(63))
    here, after = ids[:-1].astype(np.int64), ids[1:].astype(np.int64)
    found = np.bincount(2 * SKETCH * here + place[after], sign[after], 2 * SKETCH * size)
    found += np.bincount(2 * SKETCH * after + SKETCH + place[here], sign[here], 2 * SKETCH * size)
    return found.reshape(size, -1)


def subword_classes(profile: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Group subwords by the company they keep: k-means on their neighbours' counts, weighted by how often each comes."""
    profile = profile / (np.linalg.norm(profile, axis=1, keepdims=True) + 1e-9)
    centre = profile[np.argsort(-weight, kind="stable")[:CLASSES]]
    for _ in range(10):
        nearest = (profile @ centre.T).argmax(axis=1)
        for c in range(CLASSES):
            if (mine := nearest == c).any():
                total = weight[mine] @ profile[mine]
                centre[c] = total / (np.linalg.norm(total) + 1e-9)
    return nearest


def windows(lengths: np.ndarray, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """First position of every window over texts of these lengths, and from which of its places it scores."""
    amount = 1 + np.maximum(0, -(-(lengths - WINDOW) // step))
    nth = np.arange(amount.sum()) - np.repeat(np.cumsum(amount) - amount, amount)
    starts = np.repeat(np.cumsum(lengths) - lengths, amount) + step * nth
    return starts, np.where(nth > 0, WINDOW - step, 0)


def start_weights() -> dict[str, np.ndarray]:
    """Weights before any training."""
    rng = np.random.default_rng(5)
    normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    square = {name: normal(WIDTH, WIDTH) for name in ("query", "key", "value", "hidden")}
    p = {"embed": normal(CLASSES + 1, WIDTH) * 4, "ended": normal(2, WIDTH), **square, "out": normal(WIDTH, CLASSES + 1) * 0.1}
    p["pairs"] = np.zeros((2 * CLASSES + 2, CLASSES + 1), np.float32)
    return p | {"mask": np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)}


def fit_model(texts: list[np.ndarray], sizes: list[np.ndarray], vocabulary: int, rounds: int = FIRST_STEPS, batch: int = 256,
              model: dict[str, np.ndarray] | None = None, pace: float = 0.02) -> dict[str, np.ndarray]:
    """Train on every subword of texts given as subword ids and subwords per word, in ``rounds`` steps or as many more as that takes.

    Training goes on from ``model``; without one, the classes come from these texts too.
    """
    ids = np.concatenate([*texts, np.zeros(1, np.int32)])
    closes = np.zeros(len(ids), np.int64)
    closes[np.cumsum(np.concatenate([*sizes, [1]])) - 1] = 1
    if model is None:
        model = {"group": subword_classes(company(ids, vocabulary), np.bincount(ids, minlength=vocabulary).astype(float))} | start_weights()
    group, p = model["group"], {k: v.copy() for k, v in model.items() if k != "group"}
    lengths = np.array([len(t) + 1 for t in texts])
    own = np.ones(lengths.sum(), bool)
    own[np.cumsum(lengths) - lengths] = False
    state = np.full(len(own), 2 * END + 1)
    state[own] = 2 * group[ids[:-1]] + closes[:-1]
    target = np.append(state[1:] // 2, END)
    # Windows end to end: every subword is learnt from once before any comes again.
    starts = windows(lengths, WINDOW)[0]
    last = np.repeat(np.cumsum(lengths), 1 + np.maximum(0, -(-(lengths - WINDOW) // WINDOW)))
    order = np.random.default_rng(5).permutation(len(starts))
    rounds = max(rounds, -(-len(starts) // batch))
    slope, scale = ({k: np.zeros_like(v) for k, v in p.items() if k != "mask"} for _ in range(2))
    for t in range(1, rounds + 1):
        pick = order[np.arange((t - 1) * batch, t * batch) % len(starts)]
        at = starts[pick, None] + np.arange(WINDOW)
        counts = (at < last[pick, None]).astype(np.float32)
        at = np.minimum(at, len(own) - 1)
        for name, g in gradients(p, state[at], target[at], counts).items():
            slope[name] = 0.9 * slope[name] + 0.1 * g
            scale[name] = 0.99 * scale[name] + 0.01 * g * g
            rate = pace * min(1, 2 - 2 * t / (rounds + 1))
            p[name] -= (rate * (slope[name] / (1 - 0.9**t)) / (np.sqrt(scale[name] / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
    return {"group": group} | p


def subword_shares(group: np.ndarray, first: np.ndarray, later: np.ndarray, closes: np.ndarray) -> dict[str, np.ndarray]:
    """Logarithms of each subword's share of its class, and of how often a word ends with it.

    The arguments count how often each subword of the vocabulary begins a word,
    stands further back in one, and ends one.
    """
    shares = {}
    for name, count in (("first", first + 0.05), ("later", later + 0.05)):
        shares[name] = np.log(count / np.bincount(group, count, CLASSES)[group]).astype(np.float32)
    share = (closes + 0.5) / (first + later + 1)
    return shares | {"closes": np.log(share).astype(np.float32), "goes_on": np.log(1 - share).astype(np.float32)}


def word_scores(model: dict[str, np.ndarray], texts: list[np.ndarray], sizes: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """For every word of the texts in turn, each text closed by its end: what the context says, in natural logarithms.

    The values are the word's probability by its spelling, the chance that its
    first subword's class comes here, and that class.
    """
    lengths = np.array([len(t) + 1 for t in texts])
    row = np.cumsum(lengths) - lengths
    own = np.ones(lengths.sum(), bool)
    own[row] = False
    ids = np.concatenate(texts)
    per_word = np.concatenate(sizes)
    closes = np.zeros(len(ids), np.int64)
    closes[np.cumsum(per_word) - 1] = 1
    state = np.full(len(own), 2 * END + 1)
    state[own] = 2 * model["group"][ids] + closes
    target = np.append(state[1:] // 2, END)
    # Subwords add up to words; a text's end is a word of its own.
    tokens = np.ones(len(per_word) + len(texts), np.int64)
    end = np.cumsum([len(s) + 1 for s in sizes]) - 1
    inner = np.ones(len(tokens), bool)
    inner[end] = False
    tokens[inner] = per_word
    first = np.cumsum(tokens) - tokens
    starts, scored = windows(lengths)
    amount = 1 + np.maximum(0, -(-(lengths - WINDOW) // STEP))
    last = np.repeat(np.cumsum(lengths), amount)
    score = np.zeros(len(own), np.float32)
    for k in range(0, len(starts), 256):
        at = starts[k : k + 256, None] + np.arange(WINDOW)
        here = (at < last[k : k + 256, None]) & (np.arange(WINDOW) >= scored[k : k + 256, None])
        inside = np.minimum(at, len(own) - 1)
        here = np.flatnonzero(here)
        at = at.ravel()[here]
        chance, whole = forward(model, state[inside], here)[:2]
        score[at] = np.log(chance[np.arange(len(at)), target[at]] / whole + 1e-30)
    here = score[first].astype(np.float64)
    # A position scores what follows it: a subword of the text, or its end.
    follows = np.append(own[1:], False)
    opens = np.concatenate([[1], closes[:-1]])[: len(ids)]
    share = np.where(opens == 1, model["first"][ids], model["later"][ids]) + np.where(closes == 1, model["closes"][ids], model["goes_on"][ids])
    score[follows] += share
    return np.add.reduceat(score.astype(np.float64), first), here, target[first]


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Texts (doc_id, held_out, turn, text) as subwords, in blocks of neighbouring texts.

    ``pieces`` holds a 32-bit number per subword: twice its id, plus one if a word ends with it.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, read = subwords_of(vocabulary), 0
        for batch in batches:
            first = 0
            for data, offsets in slices(batch.column("text")):
                pieces = []
                for a, b in zip(offsets, offsets[1:]):
                    ids, sizes = subwords(data[a:b].tobytes())
                    ids = 2 * ids
                    ids[np.cumsum(sizes) - 1] += 1
                    pieces.append(ids.tobytes())
                rows = batch.slice(first, len(pieces))
                block = (rows.column("part").to_numpy().astype(np.int64) << 32) + read // BLOCK_BYTES
                yield pa.RecordBatch.from_arrays([pa.array(block), *(rows.column(c) for c in ("doc_id", "held_out", "turn")), pa.array(pieces, pa.binary())],
                                                 names=["block", "doc_id", "held_out", "turn", "pieces"])
                first, read = first + len(pieces), read + len(data)

    rows = docs.select(F.spark_partition_id().alias("part"), "doc_id", "held_out", "turn", "text")
    return rows.mapInArrow(encode, "block long, doc_id long, held_out boolean, turn int, pieces binary")


def encoded_runs(column: pa.Array, size: int = RUN) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut encoded texts into runs of whole texts of about ``size`` subwords: their numbers, and the offsets of the texts."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer((column.buffers()[2] or b"")[: offsets[-1]], "<i4")
    offsets, first = offsets // 4, 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first subword of every word of a run, and how many words each text has. Different words have different subwords."""
    ends = np.flatnonzero(data & 1) + 1
    starts = np.append(0, ends)[: len(ends)]
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(((data >> 1) + 1).astype(np.uint64) * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), data[starts] >> 1, np.diff(np.searchsorted(ends, offsets, "right"))


def texts_of(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Subword ids of every text of a run, and subwords per word."""
    ends = np.flatnonzero(data & 1) + 1
    sizes = np.diff(ends, prepend=0)
    return np.split(data >> 1, offsets[1:-1]), np.split(sizes, np.searchsorted(ends, offsets[1:-1], "right"))


def _summed(parts: DataFrame) -> np.ndarray:
    """Sum of the vectors of all tasks, given as raw numbers in the only column."""
    return parts.rdd.map(lambda r: np.frombuffer(r[0], np.float64)).treeAggregate(0.0, np.add, np.add)


def _vector(value: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([value.tobytes()], pa.binary())], names=["total"])


def learn(training: DataFrame, size: int) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Fit the attention model on all encoded texts; also how often each subword begins a word, runs on in one and ends one.

    The texts of turn 0, a block's worth, are learnt from in one task, so that
    all later tasks start from the same useful weights. What reaches the driver
    has the size of the vocabulary or of the model, whatever the number of texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, 2 * SKETCH + 3))
        for batch in batches:
            for data, _ in encoded_runs(batch.column("pieces")):
                ids, closes = data >> 1, data & 1
                opens = np.append(1, closes)[: len(ids)]
                total[:, 3:] += company(ids, size)
                for k, marks in enumerate((opens, 1 - opens, closes)):
                    total[:, k] += np.bincount(ids, marks, size)
        yield _vector(total)

    total = (np.zeros(size * (2 * SKETCH + 3)) + _summed(training.select("pieces").mapInArrow(count, "total binary"))).reshape(size, -1)
    pieces = dict(zip(("first", "later", "closes"), total.T))
    model = {"group": subword_classes(total[:, 3:], total[:, 0] + total[:, 1])} | start_weights()
    names = [name for name in model if name not in ("group", "mask")]
    for turn in range(ROUNDS + 1):
        shared = training.sparkSession.sparkContext.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fitted, seen = shared.value, 0
            for batch in batches:
                for data, offsets in encoded_runs(batch.column("pieces"), 2 * RUN):
                    read = [x for x in zip(*texts_of(data, offsets)) if len(x[0])]
                    if read:
                        steps, pace = (FIRST_STEPS, 0.02) if turn == seen == 0 else (1, 0.002)
                        fitted = fit_model(*map(list, zip(*read)), size, steps, model=fitted, pace=pace)
                        seen += len(data)
            if seen:
                yield _vector(seen * np.concatenate([*(fitted[name].ravel() for name in names), [1.0]], dtype=np.float64))

        rows = training.where(F.col("turn") == turn).select("pieces")
        mean = _summed((rows if turn else rows.repartition(1)).mapInArrow(train, "total binary"))
        if np.ndim(mean):
            parts = np.split(mean[:-1] / mean[-1], np.cumsum([model[name].size for name in names])[:-1])
            model = model | {name: part.reshape(model[name].shape).astype(np.float32) for name, part in zip(names, parts)}
    return model, pieces


def _block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block with their count in training texts and their first subword."""
    for batch in batches:
        block, trains = batch.column("block").to_numpy(), ~batch.column("held_out").to_numpy(zero_copy_only=False)
        for k in np.unique(block):
            mine = np.flatnonzero(block == k)
            found, first = [], 0
            for data, offsets in encoded_runs(batch.column("pieces").take(pa.array(mine))):
                hashes, opens, amount = split_words(data, offsets)
                word, at, which = np.unique(hashes, return_index=True, return_inverse=True)
                marks = np.repeat(trains[mine[first : first + len(amount)]], amount)
                found.append((word, np.bincount(which, marks, len(word)), opens[at]))
                first += len(amount)
            hashes, counts, opens = map(np.concatenate, zip(*found))
            word, at, which = np.unique(hashes, return_index=True, return_inverse=True)
            count = np.bincount(which, counts, len(word)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(word), k)), pa.array(word.view(np.int64)), pa.array(count), pa.array(opens[at].astype(np.int32))], names=["block", "word", "n", "opens"])


def score_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Log10 probability of every text (doc_id, text, held_out), learning from all those not held out.

    ``vocabulary`` is a byte-level tokenizers file that all tasks can read.
    Returns doc_id, held_out, n_tokens (words and one end), n_known, train_tokens,
    base_score (word frequencies only) and score. Null and empty texts are a
    single end; a text without a hold-out mark is learnt from. Rows with repeated ids are texts of their own.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    total, train_texts = docs.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    drawn = F.xxhash64("doc_id", F.length("text"))
    turn = F.when(F.pmod(drawn, F.lit(1 + (total or 0) // BLOCK_BYTES)) == 0, 0).otherwise(1 + F.pmod(F.xxhash64(drawn), F.lit(ROUNDS))).cast("int")
    folder = output_dir(spark, f"text-scores-{uuid.uuid4().hex}")
    encode_texts(docs.withColumn("turn", turn), vocabulary).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    size = subwords_of(vocabulary).tokenizer.get_vocab_size()
    model, pieces = learn(texts.where("not held_out"), size)

    # Every block gets the corpus counts of its own words, so no task holds the whole vocabulary.
    of_word = Window.partitionBy("word")
    counted = texts.select("block", "held_out", "pieces").mapInArrow(_block_words, "block long, word long, n long, opens int").select(
        "block", "word", "opens", F.sum("n").over(of_word).alias("count"), (F.row_number().over(of_word.orderBy("block")) == 1).alias("first")
    )
    counted.write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    # At most one row per entry of the vocabulary is collected.
    begun = counts.where("first and count > 0").groupBy("opens").agg(F.count("*").alias("words"), F.sum("count").alias("tokens")).toPandas()
    distinct, tokens = int(begun["words"].sum()) + (train_texts > 0), int(begun["tokens"].sum()) + train_texts
    whole = tokens + 0.1 * (distinct + 1)
    group = model["group"]
    model |= subword_shares(group, *(pieces[name] for name in ("first", "later", "closes")))
    # How often the known words of each class, and the ends of texts, come anywhere; the same smoothing as for single words.
    begins = np.append(np.bincount(group, pieces["first"] + 0.1 * np.bincount(begun["opens"], begun["words"], size), CLASSES), train_texts + 0.1)
    model["begins"] = np.log(np.maximum(begins, 0.1) / whole)
    model = spark.sparkContext.broadcast(model)

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        word = known["word"].to_numpy().view(np.uint64)
        order = np.argsort(word)
        word, count = word[order], known["count"].to_numpy()[order]
        columns = {name: [] for name in ("n_tokens", "n_known", "base_score", "score")}
        for data, offsets in (run for chunk in texts["pieces"].chunks for run in encoded_runs(chunk)):
            hashes, _, amount = split_words(data, offsets)
            n = amount + 1
            end = np.cumsum(n) - 1
            seen = np.full(n.sum(), train_texts)
            inner = np.ones(len(seen), bool)
            inner[end] = False
            seen[inner] = count[np.searchsorted(word, hashes)]
            base = np.log((seen + 0.1) / whole)
            spelled, here, group = word_scores(model.value, *texts_of(data, offsets))
            known_word = np.where(seen > 0, here + base - model.value["begins"][group], -np.inf)
            mixed = np.logaddexp(known_word + np.log(TRUST), spelled + np.log(1 - TRUST))
            for name, value in (("n_tokens", n), ("n_known", np.add.reduceat(seen > 0, end + 1 - n, dtype=np.int64)), ("base_score", np.add.reduceat(base, end + 1 - n) / np.log(10)), ("score", np.add.reduceat(mixed, end + 1 - n) / np.log(10))):
                columns[name].append(value)
        out = texts.select(["doc_id", "held_out"])
        for name, value in columns.items():
            out = out.append_column(name, pa.array(np.concatenate(value)))
        return out.append_column("train_tokens", pa.array(np.full(len(out), tokens)))

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, train_tokens long"
    encoded = texts.select("block", "doc_id", "held_out", "pieces").groupBy("block")
    scored = encoded.cogroup(counts.select("block", "word", "count").groupBy("block")).applyInArrow(score, schema)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score all documents; a tenth of the ids is held out. ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (id_remainder("doc_id", 10) == 0).alias("held_out"))
    return score_texts(docs, path)
