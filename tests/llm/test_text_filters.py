"""Quality rules, toxicity, licences and personal data on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from odd_rows import documents, no_documents, sentence

from traitlens.llm import quality
from traitlens.llm.licenses import LicenceIndex, fit_licence_index, scan_licences
from traitlens.llm.pii import estimate_reliabilities, find_pii, fit_span_classifier, redact
from traitlens.llm.quality import apply_quality_rules, fit_quality_model, text_counts
from traitlens.llm.toxicity import LexiconAutomaton, fit_toxicity_model, score_toxicity


def _plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    covered = {
        place
        for k in range(len(words) - 7)
        if windows[tuple(words[k : k + 8])] > 1
        for place in range(k, k + 8)
    }
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_counts():
    passage = sentence(3, 11)
    for text in ("", " \n", "é b\x0bc\x85d", "a\na\n\na", f"{passage} x {passage}\n{passage}", "go " * 40, "#a|b\n" * 9):
        assert text_counts(text) == _plain_counts(text)


def test_quality_rules_reject_junk(spark):
    good = [sentence(seed, 60) for seed in range(120)]
    junk = [" ".join(f"{word}&&&***" for word in sentence(seed, 60).split()) for seed in range(200, 220)]
    docs = documents(spark, good + junk, kept="'old'")
    trusted = spark.createDataFrame([(k,) for k in [*range(100), None]], "doc_id long")
    judged = {r.doc_id: r for r in apply_quality_rules(docs, fit_quality_model(docs, trusted)).collect()}
    assert len(judged) == 143
    assert sum(judged[k].kept for k in range(120)) >= 116
    assert not any(judged[k].kept for k in range(120, 143))
    nobody = fit_quality_model(docs, trusted.limit(0))
    assert apply_quality_rules(docs, nobody).filter("kept").count() == 140
    assert apply_quality_rules(no_documents(spark), nobody).count() == 0


def test_automaton_finds_beginnings_and_misspellings():
    automaton = LexiconAutomaton(["rotten", "scoundrel"])
    assert automaton.find("rottenness") == (0, 0)
    for word in ("roten", "rottten", "r0tten", "otten", "rotte"):
        assert automaton.find(word) == (0, 1)
    for word in ("rot", "potion", "rattan", "", "scandal"):
        assert automaton.find(word) is None


def test_toxicity_learns_words_and_forgives_quotation(spark):
    # "gnarfel" is an insult made up for the test.
    texts = [sentence(k, 40) + (" gnarfel, you gnarfels" if k % 4 == 0 else "") for k in range(400)]
    direct, misspelt, quoted = "you gnarfel " * 2, "you gnarfal " * 2, 'he said "gnarfel" '
    docs = documents(spark, [*texts, direct, misspelt, quoted, "nothing here"], toxicity="'old'")
    labels = spark.createDataFrame(
        [*((k, int(k % 4 == 0)) for k in range(400)), (None, 1), (3, None)], "doc_id long, toxic int"
    )
    score = {r.doc_id: r.toxicity for r in score_toxicity(docs, fit_toxicity_model(docs, labels)).collect()}
    assert len(score) == 407 and all(0 <= value <= 1 for value in score.values())
    assert all((score[k] >= 0.3) == (k % 4 == 0) for k in range(400))
    assert score[400] > 0.3 and score[400] > score[402] and score[401] >= score[403]
    unlearnt = fit_toxicity_model(docs, labels.limit(0))
    assert score_toxicity(docs, unlearnt).filter("toxicity >= 0.3").count() == 0


def test_misspelt_insults_count_unless_the_word_is_ordinary(spark):
    # "gnarfel" is an insult made up for the test, "gnarfer" a harmless word that looks like it.
    texts = [
        sentence(k, 40) + (" gnarfel, you gnarfels" if k % 4 == 0 else " you gnarfer" if k % 4 == 1 else "")
        for k in range(400)
    ]
    docs = documents(spark, [*texts, f"{sentence(500, 20)} you gnarfal", f"{sentence(500, 20)} you gnarfer"])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    score = {r.doc_id: r.toxicity for r in score_toxicity(docs, fit_toxicity_model(docs, labels)).collect()}
    assert all((score[k] >= 0.3) == (k % 4 == 0) for k in range(400))
    assert score[400] >= 0.3 > score[401]


def test_licences(spark):
    texts = [
        "Released under the MIT License. Again: under  the-MIT license!",
        "This work is licensed under the GNU General Public License, version 3.",
        "general version 3 license public gnu",
        "CC BY-NC and Apache License, Version 2.0",
        "Permission is hereby granted, free of charge, to any person getting a copy of this software "
        "and associated documentation files (the Software), to deal in the Software without restriction",
    ]
    docs = documents(spark, texts, n_words="'old'")
    found = {r.doc_id: r for r in scan_licences(docs, fit_licence_index(docs)).collect()}
    assert found[0].phrase_starts == [1, 6] and found[0].phrase_labels == ["mit"]
    assert found[1].phrase_labels == [] and found[1].notice_labels == ["gpl-3"]
    assert found[2].notice_labels == [] and found[2].licence_score == 0
    assert found[3].phrase_labels == ["apache-2", "cc-by-nc"] and found[3].licence_score == 1
    assert found[4].notice_labels == ["mit"] and 0 < found[4].licence_score < 1
    assert [found[k].n_words for k in (5, 6, 7)] == [0, 0, 0]
    assert scan_licences(no_documents(spark), LicenceIndex({})).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits[::-1])]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_spans_equal_plain_patterns(spark):
    # Addresses, numbers and a credential made up for the test.
    texts = [
        "🙂 mail a.b@x.example.com_d@e.f.g, or a@b c@d.e",
        "ip 1.2.3.4.5 300.1.1.1 0001.2.3.255 7.8.9",
        "card 4111 1111 1111 1111, 4111-1111-1111-1112 1234567890123456789012",
        "call +1 (201) 555-0123. or +49.30..1234567) +1",
        'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"',
        "1 22 " * 3000 + "q@r.st " + "x" * 20000,
        "a@b.cd " * 700,
    ]
    docs = documents(spark, texts, pii="1", email="'old'", _text="2", _card="3", _row="4")
    found = find_pii(docs, fit_span_classifier(docs))
    rows = {r.doc_id: r for r in found.collect()}
    for at, text in enumerate([*texts, "", "", " \n\t "]):
        expected = [
            (kind, match.start(), match.end())
            for kind, pattern in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if _valid(kind, match.group())
        ]
        assert [(s.kind, s.start, s.end) for s in rows[at].pii if s.base] == expected
    redacted = {r.doc_id: r.text for r in redact(found).select("doc_id", "text").collect()}
    assert redacted[3].startswith("call <PHONE>. or <PHONE>)")
    assert redacted[6] == "<EMAIL> " * 700 and redacted[7] is None
    assert fit_span_classifier(no_documents(spark)).log_odds == {}


def test_reliable_labelers_outvote_noise():
    # The first two labelers agree with each other, the third votes at random.
    patterns = {(1, 1, 1): 50, (1, 1, -1): 50, (-1, -1, 1): 50, (-1, -1, -1): 50, (1, -1, 1): 2}
    share, reliability, belief = estimate_reliabilities(patterns)
    assert belief[1, 1, -1] > 0.9 and belief[-1, -1, 1] < 0.1 and 0.4 < share < 0.6
    yes, no = reliability["by_context", 1]
    assert abs(yes - no) < 0.1


def test_repeated_words_of_a_small_alphabet():
    choose = random.Random(9)
    texts = ["a b b a c d e f x1 x2 b a a b c d e f"]
    texts += [" ".join(choose.choices("abc", k=choose.randint(0, 400))) for _ in range(300)]
    for text in texts:
        assert text_counts(text) == _plain_counts(text)


def test_classifier_leaves_broken_numbers_and_long_words_alone(spark):
    # Credentials and numbers made up for the test.
    choose = random.Random(10)
    secrets = ["".join(choose.choices("0123456789abcdef", k=40)) for _ in range(30)]
    texts = [f'{sentence(k, 9)} token = "{secret}"' for k, secret in enumerate(secrets)]
    clean = ["ein erberbeeinheitkeiterwort steht", "host 999.1.1.1", "card 4111 1111 1111 1112", "tel +1 23 45"]
    docs = documents(spark, texts + clean * 8)
    rows = {r.doc_id: r.pii for r in find_pii(docs, fit_span_classifier(docs)).collect()}
    assert all([s.kind for s in rows[k]] == ["secret"] for k in range(30))
    assert not any(rows[k] for k in range(30, 62))
    assert find_pii(no_documents(spark), fit_span_classifier(no_documents(spark))).count() == 0


def test_every_trusted_document_shapes_the_quality_model(spark):
    texts = [sentence(seed, 20 + seed) for seed in range(40)]
    model = fit_quality_model(documents(spark, texts), spark.range(30).toDF("doc_id"))
    size = 1 << quality.BUCKET_BITS
    single = [np.bincount(quality.hashed_trigrams(text), minlength=size) for text in [*texts, "", "", " \n\t "]]
    # An empty text still has the line feeds around it.
    expected = quality.log_ratios(sum(single[:30]), sum(single))
    assert np.array_equal(model.weights, expected)


def test_threshold_compares_each_trusted_document_with_all_others(spark):
    texts = [sentence(seed, 20 + seed) for seed in range(40)]
    docs, trusted = documents(spark, texts), spark.range(30).toDF("doc_id")
    size = 1 << quality.BUCKET_BITS
    single = [np.bincount(quality.hashed_trigrams(text), minlength=size) for text in [*texts, "", "", " \n\t "]]
    scores = [
        quality.ratio_score(quality.log_ratios(sum(single[:30]) - single[at], sum(single)), texts[at])
        for at in range(30)
    ]
    expected = np.quantile(scores, quality.TRUSTED_LOSS)
    assert abs(fit_quality_model(docs, trusted).threshold - expected) < 1e-6
