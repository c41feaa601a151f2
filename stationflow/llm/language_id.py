"""Which language a text is in.

Each word is cut into its subwords, runs of two to four bytes with the blanks
around the word.  A subword's hash picks a row of an embedding table; the mean of
a text's rows goes through a linear softmax.  Table and softmax are trained by
stochastic gradient descent on a bounded sample, in one task.

Part of the sample is held back from training.  It sets the softmax temperature,
so that scores are probabilities, and the least score at which an answer is
accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.words import ALPHANUMERIC, Words, mixed, slices, split_words

UNDETERMINED = "und"
#: Texts that one language gives to the sample at most, and words of one text that make a training example.
TEXTS_PER_LANGUAGE = 1500
EXAMPLE_WORDS = 40

SUBWORDS = (2, 3, 4)
BUCKETS = 1 << 16
WIDTH = 16
BATCH = 32
#: Passes over the sample; a small one is passed more often, for so many steps.
EPOCHS = 6
LEAST_STEPS = 800
RATE = 0.5
#: Accepted answers are right this often on texts held back from training.
ACCEPTED_PRECISION = 0.99

MODEL = "languages array<string>, weights binary, accept double"


@dataclass
class Model:
    """``weights`` has, for each subword bucket, its embedding times the softmax matrix, over the temperature.

    The softmax is linear, so the mean of these rows is the text's logits.
    """

    languages: list[str]
    weights: bytes
    accept: float

    def table(self) -> np.ndarray:
        return np.frombuffer(self.weights, np.float32).reshape(BUCKETS, max(1, len(self.languages)))


def subwords(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords of every vocabulary entry, and where each entry's begin (one end more)."""
    joined = (" " + "  ".join(words.vocabulary.to_pylist()) + " ").encode() if len(words.vocabulary) else b""
    data = np.frombuffer(joined, np.uint8).astype(np.uint64)
    # Each entry has a blank on both sides.
    word = np.repeat(np.arange(len(words.vocabulary)), pc.binary_length(words.vocabulary).to_numpy(zero_copy_only=False) + 2)
    buckets, owners = [], []
    for size in SUBWORDS:
        n = len(data) - size + 1
        if n <= 0:
            continue
        inside = word[:n] == word[size - 1 :]
        key = np.full(n, size, np.uint64)
        for j in range(size):
            key = key << np.uint64(8) | data[j : j + n]
        buckets.append((mixed(key[inside]) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(word[:n][inside])
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(buckets)[order], np.searchsorted(owner[order], np.arange(len(words.vocabulary) + 1))


def logits(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Logits of each text; 0 for texts without a word."""
    words = split_words(texts, ALPHANUMERIC)
    buckets, ends = subwords(words)
    up_to = lambda rows: np.concatenate([np.zeros((1, rows.shape[1])), np.cumsum(rows, axis=0, dtype=np.float64)])
    per_word = np.diff(up_to(table[buckets])[ends], axis=0)
    sums = np.diff(up_to(per_word[words.codes])[words.ends], axis=0)
    counts = np.diff(np.concatenate([[0], np.cumsum(np.diff(ends)[words.codes])])[words.ends])
    return sums / np.maximum(1, counts)[:, None]


def probabilities(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _examples(texts: pa.Array, chance: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two examples from each text, a long and a short run of its words: subword buckets, ends, texts."""
    words = split_words(texts, ALPHANUMERIC)
    buckets, ends = subwords(words)
    pieces, sizes, owners = [], [0], []
    for i, (a, b) in enumerate(zip(words.ends[:-1].tolist(), words.ends[1:].tolist())):
        for most in (EXAMPLE_WORDS, 1 + int(chance.integers(5))):
            if a < b:
                start = a + int(chance.integers(max(1, b - a - most + 1)))
                run = words.codes[start : min(b, start + most)].tolist()
                pieces += [buckets[ends[w] : ends[w + 1]] for w in run]
                sizes.append(sizes[-1] + sum(int(ends[w + 1] - ends[w]) for w in run))
                owners.append(i)
    return np.concatenate(pieces) if pieces else np.zeros(0, np.int64), np.array(sizes), np.array(owners, np.int64)


def _descend(buckets: np.ndarray, ends: np.ndarray, labels: np.ndarray, n_labels: int, chance: np.random.Generator) -> np.ndarray:
    """Embeddings times softmax matrix after stochastic gradient descent on the cross entropy."""
    embeddings = chance.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    softmax = np.zeros((WIDTH, n_labels), np.float32)
    per_epoch = -(-len(labels) // BATCH)
    steps = per_epoch * max(EPOCHS, -(-LEAST_STEPS // per_epoch))
    # Rare languages weigh as much as common ones.
    weight = len(labels) / n_labels / np.maximum(1, np.bincount(labels, minlength=n_labels))
    for step in range(steps):
        if step % per_epoch == 0:
            order = chance.permutation(len(labels))
        some = order[step % per_epoch * BATCH :][:BATCH]
        n = ends[some + 1] - ends[some]
        ids = np.concatenate([buckets[a:b] for a, b in zip(ends[some].tolist(), ends[some + 1].tolist())])
        hidden = np.add.reduceat(embeddings[ids], np.cumsum(n) - n) / n[:, None]
        wrong = probabilities(hidden @ softmax)
        wrong[np.arange(len(some)), labels[some]] -= 1
        wrong *= weight[labels[some], None] * RATE * (1 - step / steps)
        change = wrong @ softmax.T / n[:, None]
        softmax -= (hidden.T @ wrong / len(some)).astype(np.float32)
        np.subtract.at(embeddings, ids, np.repeat(change, n, axis=0).astype(np.float32))
    return embeddings @ softmax


def fit_texts(texts: pa.Array, langs: list[str], seed: int = 17) -> Model:
    """Fit a model on labelled texts; every fifth is held back to set the temperature and the accepted score."""
    languages = sorted(set(langs))
    labels = np.searchsorted(np.array(languages, object), np.array(langs, object)).astype(np.int64) if langs else np.zeros(0, np.int64)
    chance = np.random.default_rng(seed)
    back = np.arange(len(texts)) % 5 == 4
    buckets, ends, owner = _examples(texts.filter(pa.array(~back)), chance)
    if not len(owner):
        return Model(languages, np.zeros((BUCKETS, max(1, len(languages))), np.float32).tobytes(), 1.0)
    table = _descend(buckets, ends, labels[~back][owner], len(languages), chance)
    if not back.any():
        return Model(languages, table.tobytes(), 1.0)
    raw, truth = logits(texts.filter(pa.array(back)), table), labels[back]
    loss = lambda scale: -np.log(np.maximum(1e-12, probabilities(raw * scale)[np.arange(len(truth)), truth])).mean()
    scale = min(2.0 ** np.arange(-3, 5.1, 0.25), key=loss)
    chances = probabilities(raw * scale)
    best = np.argsort(-chances.max(axis=1), kind="stable")
    right = np.cumsum(chances.argmax(axis=1)[best] == truth[best]) / np.arange(1, len(best) + 1)
    enough = np.flatnonzero(right >= ACCEPTED_PRECISION)
    accept = float(chances.max(axis=1)[best[enough[-1]]]) if len(enough) else 1.0
    return Model(languages, (table * np.float32(scale)).astype(np.float32).tobytes(), accept)


def fit(documents: DataFrame) -> Model:
    """Fit on a sample of ``documents`` (``text``, ``lang``) in one task.

    Each language gives up to ``TEXTS_PER_LANGUAGE`` texts, in the order of a
    hash of the text; copies count once.  Rows without ``lang`` or letters are
    not used.
    """
    known = documents.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    in_order = Window.partitionBy("lang").orderBy("key")
    chosen = (
        known.select("lang", F.xxhash64("text").alias("key")).distinct()
        .withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= TEXTS_PER_LANGUAGE)
        .select("lang", "key")
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("lang", pa.string())])).combine_chunks()
        model = fit_texts(pa.concat_arrays(rows["text"].chunks or [pa.array([], pa.string())]), rows["lang"].to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in astuple(model)], names=list(model.__dataclass_fields__))

    sample = known.withColumn("key", F.xxhash64("text")).join(chosen, ["lang", "key"]).groupBy("key", "lang").agg(F.min("text").alias("text"))
    # Rows reach the task in any order; sorted, a repeated or recovered run fits the same model.
    ordered = sample.repartition(1).sortWithinPartitions("key", "lang").select("text", "lang")
    found = ordered.mapInArrow(learn, MODEL).first()  # no row where Spark sees that the sample is empty
    return Model(*found) if found else fit_texts(pa.array([], pa.string()), [])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``lang_pred``, its probability ``score`` and whether to trust it, ``accepted``.

    Needs ``text``; input columns with a result's name are replaced.  Texts that
    are NULL or have no letter are ``und`` with score 0.
    """
    table = documents.sparkSession.sparkContext.broadcast(model.table())

    @F.arrow_udf("struct<best int, score double>")
    def judged(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, np.int32)], [np.zeros(0)]
        for piece in slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
            chances = probabilities(logits(piece.column("text"), table.value))
            best.append(chances.argmax(axis=1).astype(np.int32))
            score.append(chances.max(axis=1))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(best)), pa.array(np.concatenate(score))], ["best", "score"])

    known = has_letter(F.col("text")) if model.languages else F.lit(False)
    names = F.array(*map(F.lit, model.languages or [UNDETERMINED]))
    plain = documents.drop("lang_pred", "score", "accepted").withColumn("__judged", judged("text"))
    return (
        plain.withColumn("lang_pred", F.when(known, F.get(names, F.col("__judged.best"))).otherwise(UNDETERMINED))
        .withColumn("score", F.when(known, F.col("__judged.score")).otherwise(0.0))
        .withColumn("accepted", known & (F.col("score") >= model.accept))
        .drop("__judged")
    )
