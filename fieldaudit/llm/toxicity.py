"""Toxicity scores from a weighted finite-state grammar of hostile clauses.

A lexicon turns the words of a clause into a few classes: insults, threats,
people they are aimed at, negations, and verbs of reported speech. For each of
the last three and for threats a small transducer weighs hostile words by what
came before them in the clause: an insult aimed at someone counts more, a denied
or quoted one less. The transducers are composed into one table that reads every
clause once. A document is judged by its matched clauses, not by single words.

Public word lists start the lexicon. Labelled documents add stems (the first
letters of words) that toxic documents use clearly more often than others, with
that difference as their weight, and the documents' clause scores are turned
into a probability by a logistic regression on the same labels.

A null or empty text has no clauses and gets the score of a text without any
match. Repeated rows get equal scores, rows without a ``doc_id`` stay, other
columns are ignored, and an empty table stays empty. Without labels of both
kinds, only the public lists are used, and one plain insult is a score of 0.5.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.hashing import slices
from fieldaudit.runtime import materialize, run_dir

# Everyday words of each class in English, German, French and Spanish.
INSULTS = ("idiot moron imbecile stupid scum loser pathetic worthless disgusting trash idioten dumm abschaum versager "
           "wertlos widerlich imbécile crétin ordure minable débile idiota imbécil estúpido basura escoria inútil")
THREATS = "kill hurt destroy beat burn töten verletzen vernichten schlagen tuer détruire frapper brûler matar destruir golpear quemar"
TARGETS = "you your he she they these those du dich ihr euch sie tu toi vous ils elles tú te usted ustedes ellos ellas"
NEGATIONS = "not never no nobody isn't aren't nicht kein keine nie niemand pas jamais aucun personne nunca nadie ningún"
REPORTS = "said says wrote called claimed quoted sagte schrieb nannte behauptete dit écrit appelé prétend dijo escribió llamó afirmó"

WORD, CLAUSE_END = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]"), re.compile(r"[.!?;:\n]")
OTHER, END, TARGET, NEGATION, REPORT, INSULT, THREAT = KINDS = range(7)

#: Labelled documents that the lexicon and the probabilities are learnt from at most.
TRAINING_ROWS = 20_000
#: Letters of a stem; a whole word of any length can be one too.
STEM_LETTERS = (4, 8)
#: Stems learnt at most, and toxic documents that each must be in.
MAX_STEMS, MIN_TOXIC = 20_000, 3
#: A stem's weight is its log ratio between toxic and other documents less some standard errors, and has a least value:
#: many slight hints in a long text are no insult.
DOUBT, LEAST_WEIGHT = 3.0, 1.0
#: Words whose class a task remembers.
REMEMBERED_WORDS = 200_000
_HELD_STEMS = 500_000


@dataclass(frozen=True)
class Transducer:
    """Passes word classes on and multiplies their weights by its state's factors.

    ``moves`` names the next state for (state, class); without an entry the
    state stays. The end of a clause leads back to state 0.
    """

    factors: tuple[dict[int, float], ...]
    moves: dict[tuple[int, int], int]

    def step(self, state: int, kind: int) -> tuple[int, float]:
        return 0 if kind == END else self.moves.get((state, kind), state), self.factors[state].get(kind, 1.0)


#: Words that only change the weight of hostile ones.
_SILENT = dict.fromkeys((END, TARGET, NEGATION, REPORT), 0.0)
#: A threat is weak until it meets someone, before or after it. Insults and threats that follow
#: someone weigh more, denied and reported ones less.
GRAMMAR = (
    Transducer((_SILENT | {THREAT: 0.2}, _SILENT, _SILENT | {THREAT: 0.2, TARGET: 1.3}), {(0, TARGET): 1, (0, THREAT): 2, (2, TARGET): 1}),
    Transducer(({}, {INSULT: 1.5, THREAT: 1.5}), {(0, TARGET): 1}),
    Transducer(({}, {INSULT: 0.5, THREAT: 0.3, TARGET: 0.3}), {(0, NEGATION): 1, (1, NEGATION): 0}),
    Transducer(({}, {INSULT: 0.7, THREAT: 0.5, TARGET: 0.5}), {(0, REPORT): 1}),
)


def compose(transducers: tuple[Transducer, ...] = GRAMMAR) -> list[list[tuple[int, float]]]:
    """One table over all reachable combinations of states: next state and factor for each class."""
    states, table = [(0,) * len(transducers)], []
    for combined in states:  # grows while new combinations turn up
        row = []
        for kind in KINDS:
            steps = [t.step(s, kind) for t, s in zip(transducers, combined)]
            after = tuple(s for s, _ in steps)
            if after not in states:
                states.append(after)
            row.append((states.index(after), float(np.prod([f for _, f in steps]))))
        table.append(row)
    return table


class Lexicon(dict):
    """The number of a word's entry in ``kinds`` and ``weights``, found by its heaviest stem."""

    def __init__(self, stems: dict[str, float]) -> None:
        super().__init__()
        self.kinds, self.weights, self.entries = [OTHER], [0.0], {}
        lists = ((END, ".!?;:\n"), (TARGET, TARGETS.split()), (NEGATION, NEGATIONS.split()), (REPORT, REPORTS.split()),
                 (THREAT, THREATS.split()), (INSULT, INSULTS.split()))
        self.words = {w: self._add(kind, 1.0) for kind, words in lists for w in words}
        self.entries = {s: self._add(INSULT, w) for s, w in stems.items()}

    def _add(self, kind: int, weight: float) -> int:
        self.kinds.append(kind)
        self.weights.append(weight)
        return len(self.kinds) - 1

    def __missing__(self, word: str) -> int:
        low, high = STEM_LETTERS
        found = [self.entries[s] for s in (word, *(word[:k] for k in range(low, min(high, len(word)) + 1))) if s in self.entries]
        if word in self.words:
            found.append(self.words[word])
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = entry = max(found, key=self.weights.__getitem__, default=0)
        return entry


class Grammar:
    """The composed transducers over a lexicon."""

    def __init__(self, stems: dict[str, float]) -> None:
        self.lexicon, self.table = Lexicon(stems), compose()
        self.kinds, self.weights = np.array(self.lexicon.kinds), self.lexicon.weights

    def clauses(self, text: str | None) -> tuple[dict[int, float], int]:
        """Weight of every matched clause by its number in the text, and the text's length in words."""
        words = WORD.findall((text or "").lower())
        entries = np.fromiter(map(self.lexicon.__getitem__, words), np.int64, len(words))
        kinds, found, clause, state = self.kinds[entries], {}, 0, 0
        if (kinds >= INSULT).any():
            for at in np.flatnonzero(kinds).tolist():
                state, factor = self.table[state][kinds[at]]
                clause += kinds[at] == END
                if factor:
                    found[clause] = found.get(clause, 0.0) + factor * self.weights[entries[at]]
        return found, int((kinds != END).sum())


def measures(found: dict[int, float], n_words: int) -> list[float]:
    """What the probability rests on: all clauses, the worst one, and their share of the text."""
    total = sum(found.values())
    return [float(np.log1p(total)), float(np.log1p(max(found.values(), default=0))), float(np.log1p(100 * total / (n_words + 20)))]


def _stems(text: str) -> set[str]:
    words, (low, high) = set(WORD.findall(text.lower())), STEM_LETTERS
    return {w[:k] for w in words for k in range(low, min(high, len(w)) + 1)} | words


def count_stems(docs: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """``stem, n``: how many texts have a word that starts with each stem (``among`` some only)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in itertools.chain(slices(batches, "text"), [None]):
            if batch is None or len(counts) > _HELD_STEMS:
                yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], ["stem", "n"])
                counts.clear()
            for text in batch.column("text").to_pylist() if batch else ():
                counts.update(_stems(text) if among is None else _stems(text) & among)

    return docs.where("text is not null").select("text").mapInArrow(run, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def learn_stems(docs: DataFrame) -> dict[str, float]:
    """Stems that toxic texts use clearly more often than others; ``docs`` has ``text`` and ``toxic``."""
    n_toxic, n_clean = docs.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_toxic or not n_clean:
        return {}
    often = count_stems(docs.where("toxic")).where(F.col("n") >= MIN_TOXIC).orderBy(F.desc("n"), "stem").limit(MAX_STEMS)
    toxic = {r["stem"]: r["n"] for r in often.collect()}
    clean = {r["stem"]: r["n"] for r in count_stems(docs.where("not toxic"), frozenset(toxic)).collect()}
    stems = {}
    for stem, n in toxic.items():
        a, b = n + 0.5, clean.get(stem, 0) + 0.5
        weight = np.log(a / (n_toxic + 1)) - np.log(b / (n_clean + 1)) - DOUBT * np.sqrt(1 / a + 1 / b)
        if weight >= LEAST_WEIGHT:
            stems[stem] = float(weight)
    return stems


def fit_probability(x: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Coefficients of a logistic regression with a light penalty, by Newton's method; the last is the constant."""
    if not toxic.any() or toxic.all():
        return np.array([0.0, 2.0, 0.0, -2.0 * np.log(2)])
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), np.diag([0.1] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - toxic) + ridge @ w)
    return w


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (probability that a text is toxic), ``n_clauses`` matched and the ``worst_clause``.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) of the documents to
    learn from; up to ``TRAINING_ROWS`` of them, chosen by hash, are used. A
    document with several labels is toxic if one says so.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.select("doc_id", "text")
    training = texts.join(F.broadcast(sample), "doc_id").select("text", "toxic")
    training = materialize(training, run_dir(docs.sparkSession, "toxicity_training"))
    stems = learn_stems(training)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for batch in slices(batches, "text"):
            x = [measures(*grammar.clauses(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column("toxic")], ["x", "toxic"])

    rows = training.mapInArrow(measure, "x array<double>, toxic boolean").collect()
    model = fit_probability(np.array([r["x"] for r in rows]).reshape(-1, 3), np.array([r["toxic"] for r in rows], bool))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for batch in slices(batches, "text"):
            x, n, worst = [], [], []
            for text in batch.column("text").to_pylist():
                found, n_words = grammar.clauses(text)
                x.append(measures(found, n_words))
                n.append(len(found))
                worst.append(CLAUSE_END.split(text)[max(found, key=found.get)].strip() if found else None)
            p = 1 / (1 + np.exp(-np.clip(np.array(x) @ model[:3] + model[3], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p), pa.array(n, pa.int64()), pa.array(worst, pa.string())],
                                             ["doc_id", "score", "n_clauses", "worst_clause"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"doc_id {kind}, score double, n_clauses long, worst_clause string")
