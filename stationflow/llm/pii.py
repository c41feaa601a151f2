"""Personal data in texts: exact patterns, and spans learned from labelers that disagree.

E-mail addresses, IP addresses, payment cards and international phone numbers
are found by pattern and always kept.  Access keys, names, street addresses and
national phone numbers have no such pattern.  For each of these kinds, several
simple labelers vote on every candidate or abstain: known formats, gazetteers,
the words around the string, and how it is made up.

No candidate is labelled by hand.  Expectation-maximisation over the votes of
the whole corpus estimates how reliable each labeler of a kind is, and a
classifier of the candidates' shapes is trained on the outcome; it decides on
each span.  Votes and shapes take few distinct values, so both are fitted on
counts that Spark makes.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stationflow.llm.personal_labelers import ABSTAIN, NO, YES, addresses, names, national_phones
from stationflow.llm.storage import written

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret", "address", "name")
#: Probability from which a candidate is taken for what it may be.
SURE = 0.9
SPANS = "array<struct<kind:int,start:bigint,end:bigint>>"
FOUND = f"doc_id bigint, spans {SPANS}, candidates array<struct<kind:int,start:bigint,end:bigint,votes:string,shape:string>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
#: Digits and dots are matched from the start of a run and never given back, so long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LONG = re.compile(r"[A-Za-z0-9_+/-]{12,}+")
_DIGIT, _LETTER, _CAMEL = re.compile("[0-9]"), re.compile("[A-Za-z]"), re.compile("[a-z][A-Z]")
_ASSIGNED = re.compile(r"[=:]\s*[\"']?\Z")

#: Formats of widely used access keys.
_KEY_FORMATS = re.compile(r"AKIA[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}")
_KNOWN = re.compile(rf"(?<![A-Za-z0-9])(?:{_KEY_FORMATS.pattern})(?![A-Za-z0-9])")
#: Words that announce a key, and words that announce something harmless.
_ANNOUNCES = re.compile(r"(?i)\b(?:token|secret|key|password|passwd|pwd|auth|bearer|credentials?)\b")
_HARMLESS = re.compile(r"(?i)\b(?:page|version|figure|model|isbn|doi|http|https|www|chapter)\b")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of everything the four patterns find, by kind and start."""
    spans: list[tuple[int, int, int]] = []
    at, free = text.find("@"), 0
    while at >= 0:  # an address has one @: look at both sides of each instead of trying every letter
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > free and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
                start -= 1
            if start < at:
                spans.append((0, start, domain.end()))
                free = domain.end()
        at = text.find("@", max(at + 1, free))
    if re.search("[0-9]", text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *m.span()))
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def key_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of strings that may be keys.

    They have a known format, or are long and mix letters with digits or small
    with capital letters, or are long and assigned to something.
    """
    for m in _LONG.finditer(text):
        at = m.start()
        known = [k.span() for k in _KNOWN.finditer(text, *m.span())]
        for a, b in [*known, (m.end(), m.end())]:
            if a - at >= 12 and _LETTER.search(text, at, a) and (
                _DIGIT.search(text, at, a) or _CAMEL.search(text, at, a) or _ASSIGNED.search(text[max(0, at - 4) : at])
            ):
                yield at, a
            if b > a:
                yield a, b
            at = b


def votes(text: str, start: int, end: int) -> str:
    """What each labeler says of a candidate: yes, no or nothing."""
    span, before = text[start:end], text[max(0, start - 24) : start]
    known = YES if _KEY_FORMATS.fullmatch(span) else NO if sum(c.isdigit() for c in span) < 3 else ABSTAIN
    announced = YES if _ANNOUNCES.search(before) else NO if _HARMLESS.search(before) else ABSTAIN
    around = YES if _ASSIGNED.search(before) else NO if before.endswith("/") or text[end : end + 1] == "/" else ABSTAIN
    spread = len(set(span)) / min(len(span), 16)
    return known + announced + around + (YES if spread >= 0.75 else NO if spread < 0.5 else ABSTAIN)


def shape(text: str, start: int, end: int) -> str:
    """Features of the string itself, coarse enough to be counted."""
    span = text[start:end]
    digits, changes = sum(c.isdigit() for c in span), sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    return "".join(
        str(x)
        for x in (
            min(len(span) // 8, 8), digits * 4 // len(span), min(changes * 8 // len(span), 7), int(span.isupper()), int(span.islower()),
            int(all(c in "0123456789abcdefABCDEF" for c in span)), int(any(c in "-/+_" for c in span)),
            int(bool(_KEY_FORMATS.fullmatch(span))),
        )
    )


def keys(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, votes and shape of strings that may be keys."""
    for a, b in key_candidates(text):
        yield a, b, votes(text, a, b), shape(text, a, b)


#: Learned kinds; where candidates overlap, the earlier kind has them.
LEARNED = (("secret", keys), ("phone", national_phones), ("address", addresses), ("name", names))


def candidates(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, str, str]]:
    """Kind, start, end, votes and shape of all candidates outside the spans that are ``taken``."""
    for kind, propose in LEARNED:
        taken = sorted(taken)
        starts, own = [a for a, _ in taken], []
        for a, b, said, form in propose(text):
            i = bisect_left(starts, b)
            if i == 0 or max(e for _, e in taken[max(0, i - 4) : i]) <= a:
                own.append((a, b))
                yield KINDS.index(kind), a, b, said, form
        taken = taken + own


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))),
            ("candidates", pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.string()), ("shape", pa.string())]))),
        ]
    )
    for batch in batches:
        spans, maybe = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = pattern_spans(text)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            proposed = candidates(text, [(a, b) for _, a, b in found])
            maybe.append([{"kind": k, "start": a, "end": b, "votes": v, "shape": s} for k, a, b, v, s in proposed])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, schema.field(1).type), pa.array(maybe, schema.field(2).type)], schema=schema)


def reliabilities(patterns: list[str], counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that candidates with each vote pattern are what they may be, and each labeler's reliability.

    Expectation-maximisation for two classes: a labeler has a probability of
    each answer for either class.  It starts from the majority of the votes.
    """
    answers = np.array([["10-".index(v) for v in p] for p in patterns])
    lead = (answers == 0).sum(axis=1) - (answers == 1).sum(axis=1)
    secret = 1 / (1 + np.exp(-1.5 * (lead - 0.5)))
    for _ in range(rounds):
        belief = np.stack([secret, 1 - secret]) * counts
        prior = (belief.sum(axis=1) + 1) / (counts.sum() + 2)
        given = np.array([[[belief[c][answers[:, k] == a].sum() + 1 for a in range(3)] for k in range(answers.shape[1])] for c in range(2)])
        given /= given.sum(axis=2, keepdims=True)
        log = np.log(prior)[:, None] + sum(np.log(given[:, k, answers[:, k]]) for k in range(answers.shape[1]))
        secret = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
    return secret, given


def shape_classifier(shapes: list[str], secret: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of a true candidate by shape alone: logistic regression on soft labels, by Newton steps."""
    known = sorted({(i, c) for s in shapes for i, c in enumerate(s)})
    x = np.array([[float(s[i] == c) for i, c in known] + [1.0] for s in shapes])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w + np.linalg.solve(bend, x.T @ (counts * (secret - p)) - 0.1 * w)
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def sure_shapes(seen: list[Row]) -> list[str]:
    """The shapes that mark true candidates of one kind, from the ``count`` of each ``votes`` and ``shape``."""
    total = lambda column, value: sum(r["count"] for r in seen if r[column] == value)
    patterns, shapes = sorted({r.votes for r in seen}), sorted({r.shape for r in seen})
    by_votes = dict(zip(patterns, reliabilities(patterns, np.array([total("votes", p) for p in patterns], float))[0]))
    counts = np.array([total("shape", s) for s in shapes], float)
    true = np.array([sum(r["count"] * by_votes[r.votes] for r in seen if r.shape == s) for s in shapes]) / counts
    return [s for s, p in zip(shapes, shape_classifier(shapes, true, counts)) if p >= SURE]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``base_spans`` of the patterns and ``spans`` with the learned ones added.

    A span is a struct of ``kind`` (an index of ``KINDS``), ``start`` and
    ``end`` in code points, end exclusive; spans are ordered by kind and start.
    Needs ``doc_id`` and ``text``; other columns are ignored.  NULL and empty
    texts have no spans; repeated rows are all returned.
    """
    found = written(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_search, FOUND), "personal-data")
    groups = found.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes", "c.shape").count()
    seen = groups.collect()  # a few hundred vote patterns and shapes
    sure = [F.struct(F.lit(kind).alias("kind"), F.lit(s).alias("shape")) for kind in sorted({r.kind for r in seen}) for s in sure_shapes([r for r in seen if r.kind == kind])]
    accepted = F.array(*sure) if sure else F.array().cast("array<struct<kind:int,shape:string>>")
    learned = F.transform(
        F.filter("candidates", lambda c: F.array_contains(accepted, F.struct(c["kind"].alias("kind"), c["shape"].alias("shape")))),
        lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")),
    )
    base = F.sort_array("spans")
    return found.select("doc_id", base.alias("base_spans"), F.sort_array(F.concat("spans", learned.cast(SPANS))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
