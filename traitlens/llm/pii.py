"""Personal data in texts by weak supervision, in SQL expressions alone.

Patterns propose spans. Three kinds of labelers vote on each: its own format, a
gazetteer of known parts, and the words before it. Expectation-maximisation over
the vote patterns estimates how reliable each labeler is and how likely each
pattern marks personal data. Those probabilities train the final classifier,
which judges a span by its features. Only counts of vote and feature patterns,
whose number is bounded, are gathered for that.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds whose valid spans always count, in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")

# Possessive repeats and the look behind the first character find what plain
# patterns would find, in one pass even over very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}+",
}
# A text without this has no span of the kind.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}

# Words that often stand before a span of each kind.
CUES = {
    "email": "mail|e-mail|email|contact|write|from|to",
    "ip": "ip|host|server|address|from",
    "card": "card|visa|mastercard|amex|credit|account|iban",
    "phone": "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "secret": "token|key|secret|password|passwd|bearer|apikey|credential",
}
# Parts that real spans of each kind have: mail suffixes, card issuers, country codes, key names.
KNOWN_PARTS = {
    "email": r"\.(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$",
    "ip": r"^(?!0\.|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^\+(?:1|7|20|27|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(?:sk_|pk_|ghp_|AKIA|xox|[0-9a-f]+$)",
}
CONTEXT_CHARS = 24
LABELERS = ("by_format", "by_part", "by_context")
FEATURES = ("kind_format", "size_class", "digit_class", "led_by", "known_part", "cue")
# Values that each vote can have: against, silent, for.
VOTES = (-1, 0, 1)


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _luhn(value: str) -> str:
    """SQL: the check sum of the digits of ``value`` is a multiple of ten."""
    doubled = "if(d > 4, 2 * d - 9, 2 * d)"
    return f"""aggregate(transform(split(reverse({_digits(value)}), ''), (c, i) ->
        transform(array(cast(c as int)), d -> if(i % 2 = 1, {doubled}, d))[0]),
        0, (total, d) -> total + coalesce(d, 0)) % 10 = 0"""


def _valid(kind: str, value: str) -> str:
    """SQL: ``value`` meets the format rules of its kind."""
    size = f"length({_digits(value)})"
    return {
        "email": "true",
        "ip": rf"{value} rlike r'^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){{4}}$'",
        "card": f"if({size} between 16 and 19, {_luhn(value)}, false)",
        "phone": f"{size} between 8 and 15",
        "secret": f"{value} rlike '[0-9]' and {value} rlike '[A-Za-z]'",
    }[kind]


# Start of match i: all gaps up to it and all matches before it. Sums of
# stretches keep that short for texts with very many matches.
_STRETCH = 256


def _candidates(kind: str) -> tuple[str, str, str]:
    """SQL for the steps that turn a text into candidate spans of one kind."""
    pattern = f"r'{PATTERNS[kind]}'"
    need = f"contains(_text, '{NEEDS[kind]}')" if kind in NEEDS else "true"
    found = f"""if({need}, named_struct('values', regexp_extract_all(_text, {pattern}, 0),
        'gaps', split(_text, {pattern}, -1)), null)"""
    sizes = f"""transform(_{kind}.values, (v, i) ->
        length(_{kind}.gaps[i]) + if(i = 0, 0, length(_{kind}.values[i - 1])))"""
    stretches = f"""transform(sequence(0, size(_{kind}_sizes) div {_STRETCH}), j ->
        aggregate(slice(_{kind}_sizes, j * {_STRETCH} + 1, {_STRETCH}), 0, (a, b) -> a + b))"""
    return found, sizes, stretches


def _spans(kind: str) -> str:
    start = f"""aggregate(slice(_{kind}_stretches, 1, i div {_STRETCH}), 0, (a, b) -> a + b)
        + aggregate(slice(_{kind}_sizes, (i div {_STRETCH}) * {_STRETCH} + 1, i % {_STRETCH} + 1),
            0, (a, b) -> a + b)"""
    return f"""coalesce(transform(_{kind}.values, (v, i) -> named_struct(
        'kind', '{kind}', 'start', {start}, 'value', v,
        'before', lower(right(_{kind}.gaps[i], {CONTEXT_CHARS})), 'valid', {_valid(kind, 'v')})),
        array())"""


def propose_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``proposed``: every span that a pattern finds, by kind and start.

    Starts count code points. ``valid`` says whether the format rules of the kind
    hold. A null text has no spans.
    """
    steps = {kind: _candidates(kind) for kind in KINDS}
    # Numbers as names, so that the caller's columns may have any name.
    docs = docs.drop("proposed")
    numbered = docs.toDF(*map(str, range(len(docs.columns))))
    found = numbered.withColumn("_text", F.coalesce(str(docs.columns.index(text)), F.lit("")))
    found = _settled(found, {f"_{kind}": step[0] for kind, step in steps.items()}).drop("_text")
    found = _settled(found, {f"_{kind}_sizes": step[1] for kind, step in steps.items()})
    found = _settled(found, {f"_{kind}_stretches": step[2] for kind, step in steps.items()})
    found = _settled(found, {"proposed": f"concat({', '.join(map(_spans, KINDS))})"})
    return found.select(*numbered.columns, "proposed").toDF(*docs.columns, "proposed")


def _settled(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add columns that are computed once per row, however often later steps use them.

    Plain projections may be merged, which would search the text again for every
    span; a generated row is not.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in columns.items())
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")


def _votes(span: str) -> dict[str, str]:
    """SQL for each labeler's vote on a span: 1 for, -1 against, 0 silent."""

    def by_kind(choices: dict[str, str]) -> str:
        return " ".join(f"when '{kind}' then {choice}" for kind, choice in choices.items())

    part = {kind: f"{span}.value rlike r'{known}'" for kind, known in KNOWN_PARTS.items()}
    cue = {kind: rf"{span}.before rlike r'(?:^|[^\p{{L}}])(?:{cues})[^\p{{L}}]*$'" for kind, cues in CUES.items()}
    return {
        "by_format": f"if({span}.valid, 1, -1)",
        "by_part": f"if(case {span}.kind {by_kind(part)} end, 1, -1)",
        "by_context": f"if(case {span}.kind {by_kind(cue)} end, 1, 0)",
    }


def _features(span: str) -> dict[str, str]:
    """SQL for the features by which the classifier judges a span; each has few values."""
    digits = f"length({_digits(span + '.value')}) / length({span}.value)"
    return {
        "kind_format": f"concat({span}.kind, if({span}.valid, ' valid', ' broken'))",
        "size_class": f"cast(least(length({span}.value) div 4, 12) as string)",
        "digit_class": f"cast(cast(floor({digits} * 4) as int) as string)",
        "led_by": f"case when {span}.before = '' then 'start' when {span}.before rlike r'\\s$' then 'space' "
        f"when {span}.before rlike r'[\\p{{L}}\\p{{N}}]$' then 'word' else 'mark' end",
        "known_part": f"cast({_votes(span)['by_part']} as string)",
        "cue": f"cast({_votes(span)['by_context']} as string)",
    }


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds of each feature value, the labelers' reliabilities, and the prior log-odds."""

    prior: float
    log_odds: dict[str, float]
    reliability: dict[tuple[str, int], tuple[float, float]]

    def accepts(self, span: str) -> str:
        """SQL: the classifier takes ``span`` for personal data."""
        if not self.log_odds:
            return "false"
        known = ", ".join(f"'{name}', {odds!r}D" for name, odds in sorted(self.log_odds.items()))
        terms = " + ".join(
            f"coalesce(map({known})[concat('{name}=', {value})], 0D)"
            for name, value in _features(span).items()
        )
        return f"{self.prior!r}D + {terms} > 0"


def estimate_reliabilities(
    patterns: dict[tuple[int, ...], int], rounds: int = 50
) -> tuple[float, dict[tuple[str, int], tuple[float, float]], dict[tuple[int, ...], float]]:
    """Expectation-maximisation over how often each pattern of votes occurs.

    Returns the share of personal data, each labeler's probability of each vote
    for personal data and for other spans, and each pattern's probability.
    """
    total = sum(patterns.values())
    # Begin with the majority, and trust no vote entirely.
    belief = {votes: 1 / (1 + math.exp(-1.5 * sum(votes))) for votes in patterns}
    share, reliability = 0.5, {}
    for _ in range(rounds):
        true = sum(count * belief[votes] for votes, count in patterns.items())
        share = (true + 1) / (total + 2)
        for at, labeler in enumerate(LABELERS):
            for vote in VOTES:
                same = [(count, belief[votes]) for votes, count in patterns.items() if votes[at] == vote]
                yes = sum(count * p for count, p in same)
                no = sum(count * (1 - p) for count, p in same)
                reliability[labeler, vote] = ((yes + 1) / (true + 3), (no + 1) / (total - true + 3))
        for votes in patterns:
            odds = math.log(share / (1 - share))
            for labeler, vote in zip(LABELERS, votes):
                yes, no = reliability[labeler, vote]
                odds += math.log(yes / no)
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return share, reliability, belief


def fit_span_classifier(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Learn from all documents which spans are personal data.

    Without any span, the classifier accepts none.
    """
    spans = propose_spans(docs.select(text), text).select(F.explode("proposed").alias("span"))
    names = [*LABELERS, *FEATURES]
    rows = (
        spans.selectExpr(*[f"{sql} as {name}" for name, sql in (_votes("span") | _features("span")).items()])
        .groupBy(*names)
        .count()
        .collect()
    )
    patterns: dict[tuple[int, ...], int] = defaultdict(int)
    for row in rows:
        patterns[tuple(row[name] for name in LABELERS)] += row["count"]
    if not patterns:
        return SpanClassifier(0.0, {}, {})
    _, reliability, belief = estimate_reliabilities(patterns)
    yes: dict[str, float] = defaultdict(float)
    no: dict[str, float] = defaultdict(float)
    for row in rows:
        p = belief[tuple(row[name] for name in LABELERS)]
        for value in ["", *(f"{name}={row[name]}" for name in FEATURES)]:
            yes[value] += row["count"] * p
            no[value] += row["count"] * (1 - p)
    total_yes, total_no = yes.pop("") + 1, no.pop("") + 1
    log_odds = {
        value: math.log((yes[value] + 0.5) / total_yes) - math.log((no[value] + 0.5) / total_no)
        for value in yes
    }
    return SpanClassifier(math.log(total_yes / total_no), log_odds, reliability)


def find_pii(docs: DataFrame, classifier: SpanClassifier, text: str = "text") -> DataFrame:
    """Add ``pii``: spans (kind, start, end, base) of personal data in each whole text.

    Spans are ordered by kind, then start; ends are exclusive and both count code
    points. ``base`` marks valid spans of the base kinds, which always count; the
    classifier decides on others. No span counts that breaks the format rules of its
    kind, such as a card number with a wrong check sum. A null text has no spans.
    """
    base = ", ".join(f"'{kind}'" for kind in BASE_KINDS)
    kept = f"filter(proposed, s -> s.valid and (s.kind in ({base}) or {classifier.accepts('s')}))"
    span = f"""named_struct('kind', s.kind, 'start', s.start, 'end', s.start + length(s.value),
        'base', s.kind in ({base}))"""
    return (
        propose_spans(docs.drop("pii"), text)
        .withColumn("pii", F.expr(f"transform({kept}, s -> {span})"))
        .drop("proposed")
    )


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span of ``pii`` in ``text`` by its kind in angle brackets.

    Of overlapping spans the first gives the name, and all their characters go.
    """
    ordered = "array_sort(pii, (a, b) -> coalesce(nullif(a.start - b.start, 0), b.end - a.end))"
    redacted = f"""aggregate({ordered}, named_struct('done', '', 'at', 0),
        (r, s) -> if(s.start < r.at, named_struct('done', r.done, 'at', greatest(r.at, s.end)),
            named_struct('done', concat(r.done, substring({text}, r.at + 1, s.start - r.at),
                '<', upper(s.kind), '>'), 'at', s.end)),
        r -> concat(r.done, substring({text}, r.at + 1)))"""
    return docs.withColumn(text, F.expr(f"if(size(pii) > 0, {redacted}, {text})"))
