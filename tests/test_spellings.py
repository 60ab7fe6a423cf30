"""Spelling groups against a comparison of all forms with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from crashlens.plans.spellings import free_text_spelling_groups, run_free_text_spelling_groups
from crashlens.sources.tables import CrashTables


def plain(text: str) -> str:
    upper = re.sub("[a-z]", lambda m: m[0].upper(), text)
    return re.sub(r"[\x00-\x40\x5B-\x60\x7B-\x7F]+", " ", upper).strip(" ")


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def linked(a: str, b: str) -> bool:
    longer = max(len(a), len(b))
    errors = 0 if longer < 6 else 1 if longer < 16 else 2
    return abs(len(a) - len(b)) <= errors and distance(a, b) <= errors


def expected_groups(column: str, texts: list[str | None]) -> set[tuple]:
    rows = Counter(t for t in texts if t is not None)
    forms: Counter = Counter()
    for text, n in rows.items():
        forms[plain(text)] += n
    label, left = {}, set(forms)
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {b for b in left if any(linked(a, b) for a in new)}
            left -= new
        best = min(group, key=lambda f: (-forms[f], f.encode()))
        label |= dict.fromkeys(group, best)
    return {(column, t, n, label[plain(t)]) for t, n in rows.items()}


def misspelt(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(0, 3)):
        i, kind = rng.randint(0, len(text)), rng.randint(0, 2)
        text = text[:i] + (rng.choice("AEé梦 ") if kind else "") + text[i + (kind != 1):]
    return text


def test_groups_of_made_up_texts(spark):
    rng = random.Random(4)
    bases = ["FENCE", "FENCES", "MAILBOX", "UTILITY POLES", "STREET LIGHT PO", "STREET LIGHT POL", "WOODEN MAILBOX POST",
             "FAIL TO CONTROL SPEED", "ÉCOLE ÉLÉMENTAIRE", "AAAAAAAAAAAAAAAAAA", "fail to yield - right of way!"]
    charges = [misspelt(rng, rng.choice(bases)) for _ in range(500)] + [None, "", " ", "12-3", "mailbox", "Mail\nbox", "ß", "x" * 3000]
    damages = [misspelt(rng, rng.choice(bases[:6])) for _ in range(200)] + [None]
    found = free_text_spelling_groups(spark.createDataFrame([(t, 1) for t in charges], "CHARGE string, form int"),
                                      spark.createDataFrame([(t, 1) for t in damages], "DAMAGED_PROPERTY string, text int"))
    expected = expected_groups("CHARGE", charges) | expected_groups("DAMAGED_PROPERTY", damages)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_groups_of_the_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        tables = CrashTables.from_folder(spark, folder)
        texts = {c: [r[0] for r in t.select(F.col(c)).collect()]
                 for t, c in ((tables.charges, "CHARGE"), (tables.damages, "DAMAGED_PROPERTY"))}
        expected = set().union(*(expected_groups(c, t) for c, t in texts.items()))
        assert {tuple(r) for r in run_free_text_spelling_groups(spark, folder).collect()} == expected


def test_no_texts(spark):
    none = spark.createDataFrame([], "CHARGE string, DAMAGED_PROPERTY string")
    assert free_text_spelling_groups(none, none).count() == 0
