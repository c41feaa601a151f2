"""Tokenizer alignment, source divergence and language identification over small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stationflow.llm import language_id, source_divergence, tokenizer_alignment

# Made-up texts: white space of all kinds, special tokens as text, other scripts, copies.
TEXTS = [
    "The cat sat.", "The cat sat.", " leading  double   spaces ", "tab\tand\nline \n end", "x\n y\r\n z", "", None, " ", "    wide",
    "<|endoftext|> and </s> <s> <unk>", "Straße naïve 北京 🙂 ﬁne", "▁ already ▁there", "a" * 300, "é ① Å", "12,5 % of 3000 don't we'll", "\x00 \x1c x", "end\n",
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts, files):
    """Every text encoded whole, all pairs of tokens compared."""
    a, b = tokenizer_alignment.ByteLevelTokenizer(files[0]), tokenizer_alignment.PieceTokenizer(files[1])
    held, docs = [], Counter()
    for text in texts:
        x, y = (a.encode([text])[0], b.encode([text])[0]) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(a.tokens[t] for t in x) != whole or b"".join(b.tokens[t] for t in y) != whole:
            x, y = [], []
        ends = [np.cumsum([0] + [len(t.tokens[i]) for i in ids]) for t, ids in ((a, x), (b, y))]
        links = [
            (s, t) for i, s in enumerate(x) for j, t in enumerate(y)
            if max(ends[0][i], ends[1][j]) < min(ends[0][i + 1], ends[1][j + 1])
        ]
        cuts = sorted(set(ends[0].tolist()) & set(ends[1].tolist()))
        groups = [
            "|".join(",".join(str(t) for t, start in zip(ids, e) if low <= start < high) for ids, e in ((x, ends[0]), (y, ends[1])))
            for low, high in zip(cuts, cuts[1:])
        ]
        docs.update(set(links))
        held.append((len(x), len(y), groups, links))
    most = defaultdict(int)
    for (s, _), n in docs.items():
        most[s] = max(most[s], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in held
    ]


def test_alignment_equals_comparing_all_tokens(spark, tokenizers):
    rows = [(i, t, "made up") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string").repartition(3)
    found = {r["doc_id"]: tuple(r)[1:] for r in tokenizer_alignment.align_tokenizers(docs, *tokenizers).collect()}
    assert found == dict(enumerate(plain_alignment(TEXTS, tokenizers)))
    assert tokenizer_alignment.align_tokenizers(docs.where("doc_id < 0"), *tokenizers).count() == 0


def plain_divergence(rows, least):
    lower = {c: c + 32 for c in range(65, 91)}
    count, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(lower) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        count[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = set()
    for lang, seen in held.items():
        kept = [w for w, n in seen.items() if n >= least]
        sources = [s for of, s in count if of == lang]
        whole = sum((count[lang, s] for s in sources), Counter())

        def rates(c):
            size = sum(c[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (c[w] + 5) // size for w in kept}

        own, all_of_it = {s: rates(count[lang, s]) for s in sources}, rates(whole)
        for s in sources:
            pair = [(-sum(abs(own[s][w] - own[o][w]) for w in kept), o.encode()) for o in sources if o != s]
            term = [(all_of_it[w] - own[s][w], w.encode()) for w in kept if count[lang, s][w] and own[s][w] > all_of_it[w]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:50])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_divergence_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "CELLS", 300)  # several blocks of terms
    chance = np.random.default_rng(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)] + ["Été", "ÉTÉ", "naïve", "x y"]
    rows = []
    for i in range(900):
        source = None if i % 50 == 0 else f"s{i % 7}"
        some = chance.zipf(1.3, 60) % len(words) if i % 9 else []
        rows.append((None if i % 31 == 0 else " ".join(words[w].upper() if i % 2 else words[w] for w in some), ["en", "fr", None][i % 3], source))
    rows += [("", "lone", "s1"), ("7 %", "none", "s1"), (None, "none", "s2")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    found = source_divergence.source_divergence(docs).collect()
    assert {tuple(r) for r in found} == plain_divergence(rows, source_divergence.LEAST_DOCUMENTS)
    assert sum(r["part"] == "term" for r in found) > 200
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_what_fewer_than_k_beat():
    chance = np.random.default_rng(1)
    n = 1500
    count, in_lang = chance.integers(0, 40, n), chance.integers(0, 40, n)
    terms = [f"{i:05}" for i in chance.permutation(n)]
    table = pa.table({"count": count, "in_lang": in_lang, "term": terms})
    name = np.array([int(t) for t in terms])
    beaten = ((count[None] >= count[:, None]) & (in_lang[None] <= in_lang[:, None]) & (name[None] < name[:, None])).sum(axis=1)
    assert sorted(source_divergence.skyband(table, 7)["term"].to_pylist()) == sorted(np.array(terms)[beaten < 7].tolist())


def test_rates_are_exact_for_counts_of_any_size(spark):
    pairs = [(0, 5), (3, 11), (10**13 - 5, 3 * 10**13 + 1), (4 * 10**14, 9 * 10**14 + 7)]
    rows = spark.createDataFrame(pairs, "count bigint, size bigint")
    got = rows.select(source_divergence.rate(rows["count"], rows["size"])).collect()
    assert [r[0] for r in got] == [1 + 10**9 * (c + 5) // size for c, size in pairs]


def made_up_language(letters: str, n: int, seed: int) -> list[str]:
    """Sentences of invented words over a few letters."""
    chance = np.random.default_rng(seed)
    word = lambda: "".join(chance.choice(list(letters), chance.integers(2, 8)))
    return [" ".join(word() for _ in range(chance.integers(2, 30))) for _ in range(n)]


def test_languages_of_unseen_texts_are_told(spark):
    letters = {"la": "aeioulmnr", "lb": "aeiszkptr", "lc": "жзиклмно"}
    train = [(t, lang) for i, (lang, own) in enumerate(letters.items()) for t in made_up_language(own, 150, i)]
    model = language_id.fit(spark.createDataFrame([*train, ("nobody knows", None), (None, "la")], "text string, lang string"))
    assert model.languages == ["la", "lb", "lc"]
    unseen = [(t, lang) for i, (lang, own) in enumerate(letters.items()) for t in made_up_language(own, 60, 10 + i)]
    told = language_id.identify(spark.createDataFrame(unseen, "text string, score string"), model).collect()
    right = [r["lang_pred"] == lang for r, (_, lang) in zip(told, unseen)]
    accepted = [ok for ok, r in zip(right, told) if r["accepted"]]
    assert np.mean(right) > 0.95 and len(accepted) > 100 and np.mean(accepted) > 0.97
    assert all(0 <= r["score"] <= 1 for r in told)


def test_texts_without_letters_have_no_language(spark):
    model = language_id.fit(spark.createDataFrame([("eins zwei", "de"), ("un deux", "fr")] * 20, "text string, lang string"))
    odd = spark.createDataFrame([(None,), ("",), ("12 % \n",), ("eins",)], "text string")
    told = language_id.identify(odd, model).collect()
    assert [(r["lang_pred"], r["score"], r["accepted"]) for r in told[:3]] == [("und", 0.0, False)] * 3
    assert told[3]["lang_pred"] in ("de", "fr")
    nothing = language_id.fit(odd.selectExpr("text", "CAST(NULL AS STRING) AS lang"))
    assert {r["lang_pred"] for r in language_id.identify(odd, nothing).collect()} == {"und"}


def test_a_text_gets_the_same_score_beside_any_others():
    chance = np.random.default_rng(3)
    table = chance.normal(size=(language_id.BUCKETS, 3))
    texts = ["  blanks first", "über all", "a", "", "x" * 5000, "b c d"]
    together = language_id.logits(pa.array(texts), table)
    assert np.allclose(together, np.concatenate([language_id.logits(pa.array([t]), table) for t in texts]))
