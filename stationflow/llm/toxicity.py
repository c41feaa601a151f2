"""Toxic documents by a subsequence string kernel and a support vector machine.

The kernel compares two strings by the letters they share in order, gaps
allowed: each common subsequence counts less the wider it is spread.  An insult
that is inflected, spaced out or has characters put into it stays close to its
plain form.

A model is fitted on a bounded sample of labelled texts, cut into the words of
their sentences.  Word stems that mark toxic texts become the landmarks of a Nyström
approximation; a word is described by its kernel values with them, and a linear
support vector machine separates the words of toxic sentences that have such a
stem from the words of clean ones.  A text is as toxic as its worst few words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass, field
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.words import distinct, mixed, shingle_sets, slices, split_words

#: Labelled texts of each kind that a model is fitted on, at most.
TOXIC_TEXTS, CLEAN_TEXTS = 1500, 3000
#: Length of the common subsequences, and the weight of each place they spread over.
ORDER, DECAY = 3, 0.7
#: Times each landmark with a character put into it is shown to the support vector machine.
GAPPED = 20
#: Raises close matches over the many faint ones that a long word has.
POWER = 2
#: Stands twice before each word, so that the kernel also tells where a word begins.
START = "^^"
#: Lengths of the stems that can become landmarks, and how many may.
STEMS, LANDMARKS = range(4, 11), 64
#: Toxic texts a stem must be in: so many without a stem chosen before it, or this share of all.
LEAST_NEW, LEAST_SHARE = 3, 0.03
#: Longer words are compared piece by piece, each overlapping half of the next.
PIECE = 24
#: Words that count towards a text's score: one plain insult is enough, a doubtful word must come with others.
WORST = 3
#: A score from which a text is taken for toxic.
TOXIC_SCORE = 0.7

MODEL = "landmarks array<string>, weights array<double>, bias double, cut double, scale double"


@dataclass
class Model:
    landmarks: list[str] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    bias: float = -1.0
    cut: float = 1.0
    scale: float = 4.0

    def words(self, features: np.ndarray) -> np.ndarray:
        return features @ np.array(self.weights) + self.bias

    def score(self, worst: np.ndarray) -> np.ndarray:
        """From the sum over the worst words to a score that is 0.7 at the cut."""
        return 1 / (1 + np.exp(-np.clip(self.scale * (worst - self.cut) + np.log(TOXIC_SCORE / (1 - TOXIC_SCORE)), -50, 50)))


def _letters(strings: list[str], width: int = PIECE) -> np.ndarray:
    """Code points of each string in a row, zeros behind."""
    return np.array(strings, f"U{width}").view(np.uint32).reshape(len(strings), width) if strings else np.zeros((0, width), np.uint32)


def subsequence_kernel(letters: np.ndarray, landmark: str, order: int = ORDER, decay: float = DECAY) -> np.ndarray:
    """Kernel of each row of code points with ``landmark``, over that of the landmark with itself.

    Sums ``decay`` to the spread in both strings over all common subsequences of
    ``order`` letters, for all rows at once.
    """

    def raw(rows: np.ndarray) -> np.ndarray:
        codes = [ord(c) for c in landmark]
        # inner[k][j]: common subsequences of k letters within the first j letters of the landmark, weighted up to here
        inner = [np.ones((len(codes) + 1, len(rows)))] + [np.zeros((len(codes) + 1, len(rows))) for _ in range(order - 1)]
        total = np.zeros(len(rows))
        for i in range(rows.shape[1]):
            same = [rows[:, i] == c for c in codes]
            if not any(s.any() for s in same):
                for k in range(1, order):
                    inner[k] *= decay
                continue
            for j, s in enumerate(same):
                total += s * inner[order - 1][j] * decay**2
            for k in range(order - 1, 0, -1):
                run = np.zeros(len(rows))
                for j, s in enumerate(same):
                    run = decay * run + s * inner[k - 1][j] * decay**2
                    inner[k][j + 1] = decay * inner[k][j + 1] + run
        return total

    return raw(letters) / raw(_letters([landmark]))[0]


def _marks(letters: np.ndarray) -> np.ndarray:
    """For each row, a bit for each letter in it."""
    bits = np.where(letters > 0, np.uint64(1) << (letters % np.uint32(61)).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def features(letters: np.ndarray, landmarks: list[str]) -> np.ndarray:
    """Powers of the kernel with each landmark (a kernel too); 0 for rows that lack two or more of its letters."""
    marks, out = _marks(letters), np.zeros((len(letters), len(landmarks)))
    for k, landmark in enumerate(landmarks):
        own = _marks(_letters([landmark]))[0]
        able = np.flatnonzero(np.bitwise_count(marks & own) >= np.bitwise_count(own) - 1)
        for some in np.array_split(able, len(able) // 20_000 + 1):
            out[some, k] = np.minimum(subsequence_kernel(letters[some], landmark), 1.0) ** POWER
    return out


def _instances(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words or pieces of words, and pairs of a text and one of them.

    Four or more single characters in a row also count as words: one may begin at each of them.
    """
    words = split_words(texts)
    strings = [START + w.lstrip(punctuation) for w in pc.utf8_lower(words.vocabulary).to_pylist()]
    owner = words.owners()
    pairs = distinct(owner * max(1, len(strings)) + words.codes)
    text, word = np.divmod(pairs, max(1, len(strings)))
    more: list[tuple[int, str]] = []
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    for w in np.flatnonzero(lengths > PIECE).tolist():
        pieces = [strings[w][a : a + PIECE] for a in range(PIECE // 2, lengths[w], PIECE // 2)]
        more += [(t, p) for t in text[word == w].tolist() for p in pieces]
    single = lengths[words.codes] == len(START) + 1
    joined = single[1:] & single[:-1] & (owner[1:] == owner[:-1])
    starts = np.flatnonzero(single & ~np.concatenate([[False], joined])[: len(single)])
    ends = np.flatnonzero(single & ~np.concatenate([joined, [False]])[: len(single)]) + 1
    for a, b in zip(starts.tolist(), ends.tolist()):
        if b - a >= 4:
            run = "".join(strings[c][-1] for c in words.codes[a:b])
            more += [(int(owner[a]), p) for p in sorted({START + run[i : i + PIECE - len(START)] for i in range(len(run) - 3)})]
    if more:
        text = np.concatenate([text, [t for t, _ in more]])
        word = np.concatenate([word, len(strings) + np.arange(len(more))])
        strings = strings + [s for _, s in more]
    return strings, text, word


def _guilt(values: np.ndarray, text: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
    """For each text, the sum of its ``WORST`` highest word values above 0."""
    bad = values[word] > 0
    text, value = text[bad], values[word[bad]]
    order = np.lexsort((-value, text))
    text, value = text[order], value[order]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    return np.bincount(text[place < WORST], value[place < WORST], minlength=n)


def _landmarks(letters: np.ndarray, text: np.ndarray, word: np.ndarray, toxic: np.ndarray) -> list[str]:
    """Stems of words in toxic texts, each the best mark of those that the ones before it leave."""
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    groups: list[tuple[str, np.ndarray, float]] = []
    for length in (n + len(START) for n in STEMS):
        hashed = np.zeros(len(letters), np.uint64)
        for j in range(length):
            hashed = mixed(hashed + letters[:, j])
        whole = (letters[:, length - 1] > 0) & (letters[:, 0] == ord(START[0]))
        _, first, code = np.unique(np.where(whole, hashed, np.uint64(0)), return_index=True, return_inverse=True)
        able = whole[word]
        code, texts = np.divmod(distinct(code[word[able]] * len(toxic) + text[able]), len(toxic))
        bad, good = (np.bincount(code[kind[texts]], minlength=len(first)) for kind in (toxic, ~toxic))
        # Chernoff's bound: among so many stems, none would be this toxic by chance.
        n = np.maximum(bad + good, 1)
        rate, share = np.clip(bad / n, 1e-9, 1 - 1e-9), np.clip(n_toxic / len(toxic), 1e-9, 1 - 1e-9)
        surprise = n * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
        for g in np.flatnonzero((bad >= LEAST_NEW) & (rate > share) & (surprise > np.log((n >= LEAST_NEW).sum() + 1))):
            held_by = texts[np.searchsorted(code, g) : np.searchsorted(code, g, side="right")]
            groups.append(("".join(map(chr, letters[first[g], :length])), held_by[toxic[held_by]], float(good[g]) / max(1, n_clean)))
    chosen: list[str] = []
    unmarked = toxic.copy()
    while groups and len(chosen) < LANDMARKS:
        new = np.array([unmarked[texts].sum() for _, texts, _ in groups])
        every = np.array([len(texts) for _, texts, _ in groups])
        rarity = np.log(every / max(1, n_toxic) / (np.array([clean for *_, clean in groups]) + 0.5 / max(1, n_clean)))
        value = (new + 0.2 * every) * rarity + [1e-3 * len(stem) for stem, *_ in groups]
        value[(new < LEAST_NEW) & (every < max(LEAST_NEW, LEAST_SHARE * n_toxic))] = 0
        best = int(value.argmax())
        if value[best] <= 0:
            break
        stem = groups[best][0]
        chosen.append(stem)
        unmarked[groups[best][1]] = False
        groups = [g for g in groups if not g[0].startswith(stem) and not stem.startswith(g[0])]
    return chosen


def _separate(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps over its support vectors."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ w) < 1
        near = x[inside]
        new = np.linalg.solve(near.T @ near + penalty * np.eye(x.shape[1]), near.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = 0.5 * (w + new)
    return w


def fit_texts(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Fit a model on labelled texts.  Without enough toxic ones to learn from, it calls nothing toxic.

    Copies teach nothing new: of texts that share their first or last shingle
    in hash order, as near copies mostly do, only one is used.
    """
    pieces = slices(pa.RecordBatch.from_arrays([texts], names=["text"]))
    sets = (s for piece in pieces for s in shingle_sets(piece.column("text")))
    ends = np.array([(s[0], s[-1]) if len(s) else (0, i) for i, s in enumerate(sets)], np.uint64).reshape(-1, 2)
    own = np.zeros((2, len(texts)), bool)
    for k in range(2):
        own[k, np.unique(ends[:, k], return_index=True)[1]] = True
    keep = own.all(axis=0)
    texts, toxic = texts.filter(pa.array(keep)), toxic[keep]
    strings, text, word = _instances(texts)
    pa.default_memory_pool().release_unused()
    letters = _letters(strings)
    landmarks = _landmarks(letters, text, word, toxic) if len(strings) else []
    if not landmarks:
        return Model()
    values = features(letters, landmarks)
    in_clean = np.zeros(len(strings), bool)
    in_clean[word[~toxic[text]]] = True
    guilty = np.array([s.startswith(tuple(landmarks)) for s in strings]) & ~in_clean
    # Insults with one character put in, at each place, belong to the toxic words too.
    gapped = [mark[:i] + "*" + mark[i:] for mark in landmarks for i in range(len(START) + 1, len(mark))] * GAPPED
    x = np.concatenate([values[guilty], features(_letters(gapped), landmarks), values[in_clean]])
    y = np.concatenate([np.ones(guilty.sum() + len(gapped)), -np.ones(in_clean.sum())])
    # Nyström: kernel values with the landmarks, times the inverse root of the landmarks' own kernel matrix.
    own = features(_letters(landmarks), landmarks)
    size, axes = np.linalg.eigh((own + own.T) / 2)
    root = axes @ np.diag(np.maximum(size, 1e-2) ** -0.5) @ axes.T
    x = np.column_stack([x @ root, np.ones(len(x))])
    w = _separate(x, y)
    del x  # as large as the values of all words, which are needed on
    model = Model(landmarks, (root @ w[:-1]).tolist(), float(w[-1]))
    worst = _guilt(model.words(values), text, word, len(toxic))
    # Toxic texts count once more with a character put into each of their insults, at a place that varies.
    insults = np.flatnonzero(guilty)
    veiled = values.copy()
    inside = [len(START) + 1 + k % 3 for k in range(len(insults))]
    veiled[insults] = features(_letters([strings[w][:i] + "*" + strings[w][i:] for w, i in zip(insults.tolist(), inside)]), landmarks)
    able = np.zeros(len(toxic), bool)
    able[text[guilty[word]]] = True
    worst = np.concatenate([worst, _guilt(model.words(veiled), text, word, len(toxic))[able]])
    toxic = np.concatenate([toxic, toxic[able]])
    # The cut that errs least on whole texts, in the middle of its gap.
    order = np.argsort(worst)
    wrong = np.concatenate([[0], np.cumsum(toxic[order])]) + np.concatenate([np.cumsum(~toxic[order][::-1])[::-1], [0]])
    least = np.flatnonzero(wrong == wrong.min())
    ranked = np.concatenate([[-1.0], worst[order], [worst.max() + 1]])
    widths = ranked[least + 1] - ranked[least]
    at = least[int(widths.argmax())]
    model.cut = float((ranked[at] + ranked[at + 1]) / 2)
    model.scale = max(model.scale, 3 / max(model.cut, 1e-3))  # a text without a bad word scores low
    return model


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on a sample of the ``documents`` that ``labels`` (``doc_id``, ``toxic``) covers, in one task.

    The sample is bounded by ``TOXIC_TEXTS`` and ``CLEAN_TEXTS``, taken in the
    order of a hash of ``doc_id``.  Labels that are NULL are not used.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    by = F.xxhash64("doc_id")
    chosen = known.where("toxic").orderBy(by).limit(TOXIC_TEXTS).union(known.where("NOT toxic").orderBy(by).limit(CLEAN_TEXTS))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.bool_())])).combine_chunks()
        model = fit_texts(pa.concat_arrays(rows["text"].chunks or [pa.array([], pa.string())]), rows["toxic"].to_numpy().astype(bool))
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in astuple(model)], names=list(model.__dataclass_fields__))

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    # Rows reach the task in any order; sorted, a repeated or recovered run fits the same model.
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "toxic")
    found = ordered.mapInArrow(learn, MODEL).first()  # no row where Spark sees that the sample is empty
    return Model(*found) if found else Model()


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC_SCORE`` on).

    Needs ``text``; input columns named ``score`` or ``predicted`` are replaced.
    NULL and empty texts have no words and get the lowest score.
    """

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for piece in slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
            strings, text, word = _instances(piece.column("text"))
            values = model.words(features(_letters(strings), model.landmarks)) if model.landmarks else np.full(len(strings), model.bias)
            out.append(model.score(_guilt(values, text, word, piece.num_rows)))
        return pa.array(np.concatenate(out))

    plain = documents.drop("score", "predicted")
    return plain.withColumn("score", scored("text")).withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
