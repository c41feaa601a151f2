"""Names, addresses and national phone numbers: learned spans against made-up persons and look-alikes."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from stationflow.llm import pii

# All persons, places and numbers here are made up; brackets mark the span to find.
TRUE = [
    ("name", "Dear [{p}], thanks"), ("name", "we met Dr. [{p}] there"), ("name", "my name is [{p}]."), ("name", "signed by [{p}]"),
    ("address", "she lives at [{n} {f} Street], Springfield"), ("address", "wohnt [{f}straße {n}], 10115 Berlin"),
    ("address", "habite [{n} rue de {f}]"), ("address", "address: [Calle de {f}, {n}]"),
    ("phone", "call [(555) 123-{n}]"), ("phone", "tel [555-123-{n}]"), ("phone", "phone: [01 23 45 67 89]"),
]
FALSE = [
    "saw the Mary College Fund today", "near the John Day River", "page {n} Long Way ahead", "in {n} Market Place was", "top {n} Broad Street",
    "order 555-123-{n}", "isbn 0123 45678 12", "total 100 200 300 400", "It Was Very Cold", "{n} {n} {n}",
]


def made_up(draw, template):
    given, family = draw.choice(["Mary", "John", "Hans", "Carmen"]), draw.choice(["Muster", "Beispiel", "Ejemplo", "Quill"])
    return template.format(p=f"{given} {family}", f=family, n=draw.randint(1000, 9999))


def test_persons_are_found_and_look_alikes_left_alone(spark):
    draw = random.Random(2)
    rows = []
    for _ in range(900):
        kind, template = draw.choice(TRUE)
        marked = made_up(draw, template)
        start, end = marked.index("["), marked.index("]") - 1
        rows += [(re.sub(r"[\[\]]", "", marked), f"{kind}:{start}:{end}"), (made_up(draw, draw.choice(FALSE)), "")]
    documents = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id bigint, text string")
    found = pii.find_personal_data(documents).select("doc_id", pii.spans_text(F.col("spans")).alias("spans"), F.size("base_spans").alias("base")).collect()
    right = sum(r.spans == rows[r.doc_id][1] for r in found if rows[r.doc_id][1])
    wrong = sum(r.spans != "" for r in found if not rows[r.doc_id][1])
    assert right >= 0.95 * 900 and wrong <= 0.02 * 900 and not any(r.base for r in found)


def test_long_runs_take_linear_time():
    runs = ["Ab " * 100_000, "A" * 300_000, "1 " * 150_000, "1" * 300_000, "Ab" * 150_000, "(12) " * 60_000, "12 Ab " * 50_000]
    began = time.process_time()
    for text in runs:
        list(pii.candidates(text, []))
    assert time.process_time() - began < 20
