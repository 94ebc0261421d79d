"""Personal data left in redacted texts, against a plain scan of every text."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from traitlens.operators import known_values
from traitlens.plans.redaction_jobs import write_redaction_audit
from traitlens.session import work_dir
from traitlens.sources.tables import SCHEMAS, Tables


def words(text: str | None) -> list[str]:
    """Letter by letter, without patterns."""
    out = [""]
    for char in unicodedata.normalize("NFKD", text or "").lower():
        category = unicodedata.category(char)
        if category[0] == "L" or category == "Nd":
            out[-1] += char
        elif category[0] != "M":
            out.append("")
    return [word for word in out if word]


def scan(texts: dict[str, str], details: set[tuple]) -> dict[tuple, tuple]:
    listed = {(vlog, kind, "".join(words(value))) for vlog, kind, value in details}
    kinds = defaultdict(set)
    for _, kind, value in listed:
        if value:
            kinds[value].add(kind)
    longest = max(map(len, kinds), default=0)
    found = defaultdict(int)
    for vlog, text in texts.items():
        parts = words(text)
        for at in range(len(parts)):
            run = ""
            for word in parts[at:]:
                run += word
                if len(run) > longest:
                    break
                for kind in kinds.get(run, ()):
                    found[vlog, kind, run] += 1
        between = [text[i - 1] + text[i + 1] for i in range(1, len(text) - 1) if text[i] == "@"]
        found[vlog, "any_email", ""] += sum(pair.isalnum() for pair in between)
        stretches = re.split(r"[^0-9 +\-.()]", text)
        found[vlog, "any_phone", ""] += sum(sum(c.isdigit() for c in s) >= 7 for s in stretches)
    return {key: (n, key in listed) for key, n in found.items() if n}


def audit(spark, tables):
    left, summary = write_redaction_audit(tables, work_dir(spark, "test-audit"))
    rows = left.collect()
    found = {(r.vlog_id, r.kind, r.found): (r.n, r.own) for r in rows}
    assert len(found) == len(rows)
    return found, {r.kind: (r.n_values, r.n_texts, r.n_left) for r in summary.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_equals_a_plain_scan(spark, folder, request):
    tables = Tables(spark, request.getfixturevalue(folder))
    texts = {r.vlog_id: r.text for r in tables.redacted_texts.collect()}
    details = {tuple(r) for r in tables.personal_details.collect()}
    found, summary = audit(spark, tables)
    assert found == scan(texts, details)
    assert {kind for _, kind, _ in details} | {"any_email", "any_phone"} == set(summary)
    assert sum(n for n, _ in found.values()) == sum(left for _, _, left in summary.values())


def test_spellings_copies_and_empty_values(spark):
    # Made-up people and texts.
    details = [
        ("a", "name", "Ánn  Lee"), ("a", "name", "ann lee"), ("b", "first_name", "ANN"),
        ("b", "phone", "(212) 555-0142"), ("b", "street", None), ("b", "street", " - "),
    ]
    texts = [
        ("a", "Ánn-lee, annual Ann"), ("a", "Ánn-lee, annual Ann"),
        ("b", "2 1 2 555 0142 x@y @ me@ 123-456"), ("c", ""),
    ]
    tables = Tables(spark, "").replaced(
        personal_details=spark.createDataFrame(details, SCHEMAS["personal_details"]),
        redacted_texts=spark.createDataFrame(texts, SCHEMAS["redacted_texts"]),
    )
    found, summary = audit(spark, tables)
    assert found == {
        ("a", "name", "annlee"): (1, True),
        ("a", "first_name", "ann"): (2, False),
        ("b", "phone", "2125550142"): (1, True),
        ("b", "any_phone", ""): (1, False),
        ("b", "any_email", ""): (1, False),
    }
    assert summary == {
        "name": (1, 3, 1), "first_name": (1, 3, 2), "phone": (1, 3, 1), "street": (0, 3, 0),
        "any_email": (0, 3, 1), "any_phone": (0, 3, 1),
    }
    empty = tables.replaced(
        personal_details=tables.personal_details.limit(0), redacted_texts=tables.redacted_texts.limit(0)
    )
    assert audit(spark, empty) == ({}, {"any_email": (0, 0, 0), "any_phone": (0, 0, 0)})


def test_only_runs_that_may_be_values_are_compared(spark):
    values = spark.createDataFrame([("annlee",), ("2125550142",), ("é𝒳",)], "found string")
    table = known_values._hash_table(values, 16)
    text = "Ann Lee met " + "other people " * 40_000 + "at 212-555-0142, ann lee. 𝒳"
    runs = sum(known_values._word_runs(text, np.array([2, 6, 10]), table), Counter())
    assert runs["annlee"] == 2 and runs["2125550142"] == 1
    assert len(runs) == 2
