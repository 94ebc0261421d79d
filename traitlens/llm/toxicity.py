"""Toxicity scores from a learned lexicon that tolerates misspelling and weighs context.

The lexicon holds word beginnings that are much more frequent in documents
labelled toxic than in others. A trie of them is intersected with Levenshtein
automata: one walk over the characters of a word tracks every lexicon entry that
is still within one edit, and the reached state sets are remembered, so that the
automaton is built only as far as texts need it. A misspelt entry counts nearly as
much as a well-spelt one, unless the word is an ordinary one that only looks like
it. Each hit is weighed by the words around it: in quotation marks or after a
reporting verb it counts less than in direct address.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.arrow_batches import text_slices, with_arrays, with_fields
from traitlens.session import stored

# Largest number of labelled documents that the lexicon and the weights are learned from.
MAX_LABELLED = 8_000
# One in so many of them serves the weights of the score instead of the lexicon.
WEIGHT_SHARE = 3
MIN_STEM, MAX_STEM = 4, 12
# Least evidence (G statistic) and least ratio of rates for a lexicon entry.
MIN_EVIDENCE, MIN_RATIO = 20.0, 6.0
# Least number of uses in toxic texts.
MIN_COUNT = 4
MAX_EDITS = 1
# Shortest entry for which one edit still leaves a recognisable word.
MIN_FUZZY = 5
# What a misspelt entry counts, as a share of a well-spelt one.
MISSPELT_SHARE = 0.8
# Clean texts that use a word one edit away from an entry before it can be an ordinary word.
MIN_ORDINARY = 2
CONTEXT_WORDS = 4

# Words that often introduce a quotation, and words of direct address (en, de, fr, es).
REPORTING = set(
    "said says say called calls wrote writes quote quoted word term "
    "sagte sagt schrieb nannte wort dit disait écrit mot dijo dice escribió palabra".split()
)
ADDRESS = set("you your u ya du dich dir dein ihr tu toi te ton vous tú eres usted".split())
QUOTES = "\"'“”„«»‘’‹›"

WORD = re.compile(r"[^\W_]+")


class LexiconAutomaton:
    """Levenshtein automata of all entries at once, walked along a trie.

    An entry matches exactly as the beginning of a word, and with one edit as a
    whole word. :meth:`find` gives (entry number, edits) or None.
    """

    def __init__(self, entries: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.entry_at: dict[int, int] = {}
        self.depth = [0]
        for number, entry in enumerate(entries):
            node = 0
            for letter in entry:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][letter]
            self.entry_at.setdefault(node, number)
        self.states: list[frozenset[tuple[int, int]]] = []
        self.number_of: dict[frozenset[tuple[int, int]], int] = {}
        self.moves: list[dict[str, int]] = []
        self.exact: list[int] = []
        self.fuzzy: list[int] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        todo = list(places)
        while todo:  # a letter missing from the text moves on in the trie alone
            node, edits = todo.pop()
            if edits < MAX_EDITS:
                for child in self.children[node].values():
                    if (child, edits + 1) not in places:
                        places.add((child, edits + 1))
                        todo.append((child, edits + 1))
        state = frozenset(places)
        if state not in self.number_of:
            self.number_of[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            hits = [(n, e) for n, e in state if n in self.entry_at]
            self.exact.append(max((self.entry_at[n] for n, e in hits if e == 0), default=-1))
            self.fuzzy.append(
                max((self.entry_at[n] for n, e in hits if e and self.depth[n] >= MIN_FUZZY), default=-1)
            )
        return self.number_of[state]

    def _move(self, number: int, letter: str) -> int:
        places = set()
        for node, edits in self.states[number]:
            for edge, child in self.children[node].items():
                if edge == letter:
                    places.add((child, edits))
                elif edits < MAX_EDITS:
                    places.add((child, edits + 1))
            if edits < MAX_EDITS:
                places.add((node, edits + 1))
        self.moves[number][letter] = state = self._state(places) if places else -1
        return state

    def find(self, word: str) -> tuple[int, int] | None:
        state = self.start
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if state < 0:
                return None
            if self.exact[state] >= 0:
                return self.exact[state], 0
        return (self.fuzzy[state], 1) if self.fuzzy[state] >= 0 else None


def stem_counts(texts: Iterable[str], wanted: frozenset[str] | None = None) -> Counter[str]:
    """In how many words the texts use each word beginning; a word counts once a text.

    The empty beginning counts all words.
    """
    counts: Counter[str] = Counter()
    for text in texts:
        words = {word for word in WORD.findall(text.lower()) if len(word) >= MIN_STEM}
        counts[""] += len(words)
        stems = (word[:end] for word in words for end in range(MIN_STEM, min(len(word), MAX_STEM) + 1))
        counts.update(stems if wanted is None else filter(wanted.__contains__, stems))
    return counts


def learn_lexicon(toxic: dict[str, int], clean: dict[str, int]) -> dict[str, float]:
    """Word beginnings typical of toxic texts, with the log ratio of their rates.

    Takes what :func:`stem_counts` gives for either class. A beginning is left
    out if a shorter one says about as much, and made longer while nearly all
    words that have it go on alike.
    """
    total_toxic, total_clean = toxic.get("", 0) + 1, clean.get("", 0) + 1
    share = total_toxic / (total_toxic + total_clean)
    longer: dict[str, str] = {}
    for stem, count in toxic.items():
        if count > toxic.get(longer.get(stem[:-1], ""), 0) or stem[:-1] not in longer:
            longer[stem[:-1]] = stem
    found: dict[str, float] = {}
    for stem, count in sorted(toxic.items()):
        if count < MIN_COUNT or not stem:
            continue
        other = clean.get(stem, 0)
        ratio = (count + 0.5) / total_toxic / ((other + 0.5) / total_clean)
        expected = (count + other) * share
        evidence = 2 * count * np.log(count / expected)
        if other:
            evidence += 2 * other * np.log(other / (count + other - expected))
        if ratio >= MIN_RATIO and evidence >= MIN_EVIDENCE:
            shorter = [found.get(stem[:end], 0.0) for end in range(MIN_STEM, len(stem))]
            if np.log(ratio) > max(shorter, default=0.0) + 1:
                found[stem] = float(np.log(ratio))
    lexicon = {}
    for stem, weight in found.items():
        while toxic.get(longer.get(stem, ""), 0) >= 0.95 * toxic[stem] and longer.get(stem):
            stem = longer[stem]
        lexicon[stem] = weight
    return lexicon


def ordinary_words(
    toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int
) -> frozenset[str]:
    """Words near a lexicon entry that clean texts use about as readily as toxic ones.

    ``toxic`` and ``clean`` say how many of the ``n_toxic`` and ``n_clean`` texts use each word.
    """
    return frozenset(
        word
        for word, count in clean.items()
        if count >= MIN_ORDINARY
        and (toxic.get(word, 0) + 0.5) / (n_toxic + 1) < MIN_RATIO * (count + 0.5) / (n_clean + 1)
    )


@dataclass
class ToxicityModel:
    """Lexicon entries with their weights, and the coefficients of the document score.

    Words in ``ordinary`` are no misspelt entries, though they are one edit away from one.
    """

    entries: list[str]
    weights: list[float]
    ordinary: frozenset[str] = frozenset()
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_automaton"}

    @property
    def automaton(self) -> LexiconAutomaton:
        if "_automaton" not in self.__dict__:
            self._automaton = LexiconAutomaton(self.entries)
        return self._automaton

    def misspelt(self, text: str) -> set[str]:
        """Words of the text that are one edit away from a lexicon entry."""
        find = self.automaton.find
        return {word for word in set(WORD.findall(text.lower())) if (hit := find(word)) and hit[1]}

    def features(self, text: str) -> list[float]:
        """What the score is made of: hits, misspelt ones included, by context and text length."""
        lower = text.lower()
        find = self.automaton.find
        words = WORD.findall(lower)
        hits = {
            word: hit
            for word in set(words)
            if (hit := find(word)) and not (hit[1] and word in self.ordinary)
        }
        total = quoted = best = 0.0
        if hits:
            spans = [m.span() for m in WORD.finditer(lower)]
            for at, word in enumerate(words):
                if word not in hits:
                    continue
                entry, edits = hits[word]
                window = words[max(0, at - CONTEXT_WORDS) : at + CONTEXT_WORDS + 1]
                start, end = spans[at]
                marked = lower[start - 1 : start] in QUOTES and lower[end : end + 1] in QUOTES
                marked = marked and 0 < start and end < len(lower)
                weight = self.weights[entry] * (MISSPELT_SHARE if edits else 1)
                if marked or not REPORTING.isdisjoint(window):
                    quoted += weight
                    weight *= 0.3
                elif not ADDRESS.isdisjoint(window):
                    weight *= 1.5
                total += weight
                best = max(best, weight)
        length = len(words) + 20
        return [1.0, best, np.log1p(total), 100 * total / length, np.log1p(quoted)]

    def score(self, text: str) -> float:
        """Probability that the document is labelled toxic."""
        return float(_logistic(np.dot(self.features(text), self.coefficients)))


FEATURES = 5


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_coefficients(features: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Penalised logistic regression by Newton steps."""
    coefficients = np.zeros(features.shape[1])
    ridge = penalty * np.eye(len(coefficients))
    for _ in range(30):
        p = _logistic(features @ coefficients)
        gradient = features.T @ (toxic - p) - ridge @ coefficients
        curvature = (features * (p * (1 - p))[:, None]).T @ features + ridge
        step = np.linalg.solve(curvature, gradient)
        coefficients += step
        if np.abs(step).max() < 1e-6:
            break
    return coefficients


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Learn lexicon and weights from documents with a ``toxic`` label of 0 or 1.

    ``labels`` has ``doc_id`` and ``toxic``; rows where either is null are left
    out. At most ``max_labelled`` of them are used, chosen by a hash of the id.
    Without toxic examples every score is close to 0.
    """
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("_toxic"))
        .filter("doc_id is not null and _toxic in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "_toxic")
        .limit(max_labelled)
    )
    sample = stored(
        docs.select("doc_id", F.coalesce(text, F.lit("")).alias("_text"))
        .join(F.broadcast(chosen), "doc_id")
        .withColumn("_weighs", F.expr(f"pmod(xxhash64(doc_id, 7), {WEIGHT_SHARE}) = 0")),
        "toxicity-sample",
    )

    def counted(toxic: int, wanted: frozenset[str] | None, least: int) -> dict[str, int]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter[str] = Counter()
            for _, texts in text_slices(batches, "_text"):
                counts += stem_counts(texts, wanted)
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                names=["stem", "n"],
            )

        rows = (
            sample.filter(f"_toxic = {toxic} and not _weighs")
            .select("_text")
            .mapInArrow(count, "stem string, n long")
            .groupBy("stem")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least)
            .collect()
        )
        return {row.stem: row.n for row in rows}

    toxic = counted(1, None, MIN_COUNT)
    lexicon = learn_lexicon(toxic, counted(0, frozenset(toxic), 1))
    model = ToxicityModel(list(lexicon), list(lexicon.values()))

    def look_alikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The empty word counts all texts.
        counts: Counter[tuple[int, str]] = Counter()
        for batch, texts in text_slices(batches, "_text"):
            for label, text in zip(batch.column("_toxic").to_pylist(), texts):
                counts.update((label, word) for word in {"", *model.misspelt(text)})
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([label for label, _ in counts], pa.int32()),
                pa.array([word for _, word in counts], pa.string()),
                pa.array(counts.values(), pa.int64()),
            ],
            names=["label", "word", "n"],
        )

    used: dict[int, dict[str, int]] = {0: {}, 1: {}}
    for row in (
        sample.filter("not _weighs")
        .select("_toxic", "_text")
        .mapInArrow(look_alikes, "label int, word string, n long")
        .groupBy("label", "word")
        .agg(F.sum("n").alias("n"))
        .collect()
    ):
        used[row.label][row.word] = row.n
    n_toxic, n_clean = used[1].pop("", 0), used[0].pop("", 0)
    model.ordinary = ordinary_words(used[1], used[0], n_toxic, n_clean)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "_text"):
            features = pa.array([model.features(x) for x in texts], pa.list_(pa.float64()))
            yield with_arrays(batch.select(["_toxic"]), features=features)

    rows = (
        sample.filter("_weighs")
        .select("_toxic", "_text")
        .mapInArrow(measure, "_toxic int, features array<double>")
        .collect()
    )
    observed = np.array([row._toxic for row in rows], float)
    if observed.any():
        model.coefficients = fit_coefficients(np.array([row.features for row in rows]), observed)
    else:
        model.coefficients = np.array([-6.0, 1.0, 0.0, 0.0, 0.0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability from 0 to 1 that each whole text is toxic.

    A null text counts as an empty one; both have the score of a text without hits.
    """
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text):
            yield with_arrays(batch, toxicity=pa.array(map(model.score, texts), pa.float64()))

    return docs.mapInArrow(score, with_fields(docs, "toxicity double"))
