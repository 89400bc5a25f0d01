"""Toxicity of documents by a weighted finite-state grammar over clauses.

Insults and threats are found by an automaton over the whole text. The clause
round each hit is then read by small weighted transducers. The first reads it
backwards and marks hits that name their target afterwards ("kill you"). A chain
composed into a single machine then reads it forwards: negation, reported speech
and an earlier target rewrite the hit's symbol ("not an idiot", "they said
idiot", "you idiot"), and the rewritten symbols add up to a clause weight. A
document's score is a logistic function of its clause weights and of how dense
they lie in the text. Time grows with the length of a text, not faster.

The lexicon starts from a short word list; :func:`fit` adds words and word
beginnings that are far more common in labelled toxic texts than in clean ones,
as threats where a target mostly follows them and as insults otherwise, and fits
the logistic function. It reads at most ``max_labelled`` labelled rows, in order of
a hash of their id. Only texts are looked at, never other columns.

Null and empty texts get the score of a text without matches. Repeated rows are
each scored alike; a table without rows, or without usable labels, is fine: the
built-in list and weights then stand alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import read_table

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = ".!?;:\n"
NEXT_END = re.compile(f"[{CLAUSE_END}]")

# Words that open the lexicon; a trailing * matches every word that begins so.
INSULTS = ("idiot*", "moron*", "stupid*", "imbecile*", "loser*", "scum", "scumbag*", "worthless", "pathetic",
           "dumm*", "trottel*", "arschloch*", "connard*", "crétin*", "abruti*", "estúpid*", "imbécil*", "gilipollas")
THREATS = ("kill", "murder", "strangle", "stab", "umbringen", "töten", "tuer", "matar", "mataré")
TARGETS = frozenset("you your you're yourself u they them he she du dich dir ihr euch tu te toi vous ti usted ustedes".split())
NEGATIONS = frozenset("not no never isn't aren't nicht kein keine nie pas jamais nunca jamás".split())
REPORTS = frozenset("said says called calls wrote claimed quoted sagte schrieb nannte dit disait écrit dijo llamó escribió".split())

# Symbols: I insult, H threat, Y target, N negation, R reporting verb, _ any other word.
# Rewritten: J insult at a target, K threat at a target, i negated or reported hit.
NEGATION_REACH = 3
TARGET_REACH = 3  # words between a hit and a target after it
WEIGHTS = {"I": 1.0, "J": 1.5, "H": 0.3, "K": 1.5, "i": 0.5}

Arcs = dict[tuple[object, str], tuple[object, str]]


def negation_arcs() -> Arcs:
    """Hits up to ``NEGATION_REACH`` words after a negation are rewritten to ``i``."""
    arcs: Arcs = {}
    for left in range(NEGATION_REACH + 1):
        for s in "IHJKYR_":
            arcs[left, s] = (max(0, left - 1), "i" if left and s in "IHJK" else s)
        arcs[left, "N"] = (NEGATION_REACH, "_")
    return arcs


def report_arcs() -> Arcs:
    """Hits after a reporting verb in the same clause are rewritten to ``i``."""
    arcs: Arcs = {(seen, s): (seen, "i" if seen and s in "IHJK" else s) for seen in (0, 1) for s in "IHJKYi_"}
    return arcs | {(seen, "R"): (1, "_") for seen in (0, 1)}


def target_arcs(reach: int = 0) -> Arcs:
    """Hits after a target become ``J`` and ``K``: up to ``reach`` words after it, or in all of the clause."""
    aimed = {"I": "J", "H": "K"}
    arcs: Arcs = {}
    for left in range(max(1, reach) + 1):
        for s in "IHJKNRi_":
            arcs[left, s] = (max(0, left - 1) if reach else left, aimed.get(s, s) if left else s)
        arcs[left, "Y"] = (max(1, reach), "Y")
    return arcs


def compose(first: Arcs, second: Arcs) -> Arcs:
    """The transducer that feeds what ``first`` writes to ``second``."""
    states = {s for s, _ in second}
    return {((a, b), symbol): ((a2, second[b, out][0]), second[b, out][1])
            for (a, symbol), (a2, out) in first.items() for b in states if (b, out) in second}


BACKWARDS = target_arcs(TARGET_REACH)
GRAMMAR = compose(compose(negation_arcs(), report_arcs()), target_arcs())
START = ((0, 0), 0)


@dataclass
class Model:
    """Lexicon (term to weight) and logistic weights (bias, total, strongest clause, density)."""

    insults: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 1.0))
    threats: dict[str, float] = field(default_factory=lambda: dict.fromkeys(THREATS, 1.0))
    logistic: tuple[float, ...] = (-3.0, 3.0, 2.0, 1.0)

    def automaton(self):
        """Finds every lexicon term in a lower-cased text."""
        import ahocorasick

        found = ahocorasick.Automaton()
        for symbol, terms in (("H", self.threats), ("I", self.insults)):
            for term, weight in terms.items():
                stem = term.rstrip("*")
                found.add_word(stem, (len(stem), term.endswith("*"), symbol, weight))
        found.make_automaton()
        return found


def clause_weights(text: str, automaton) -> list[float]:
    """The weight of every clause of ``text`` that holds an insult or a threat."""
    low = text.lower()
    hits: dict[int, tuple[str, float]] = {}
    for end, (size, open_end, symbol, weight) in automaton.iter(low):
        start = end - size + 1
        if (start == 0 or not low[start - 1].isalpha()) and (open_end or end + 1 == len(low) or not low[end + 1].isalpha()):
            hits[start] = max(hits.get(start, ("", 0.0)), (symbol, weight), key=lambda x: x[1])
    out, begin, done = [], 0, -1
    for at in sorted(hits):
        if at < done:
            continue
        begin = max(done, *(low.rfind(c, done + 1, at) for c in CLAUSE_END)) + 1
        end = NEXT_END.search(low, at)
        done = end.start() if end else len(low)
        words = [(hits.get(w.start()) or (role(w.group()), 0.0)) for w in WORD.finditer(low, begin, done)]
        symbols, near = [], 0
        for symbol, _ in reversed(words):
            near, wrote = BACKWARDS[near, symbol]
            symbols.append(wrote)
        state, total = START, 0.0
        for symbol, (_, weight) in zip(reversed(symbols), words):
            state, wrote = GRAMMAR[state, symbol]
            total += weight * WEIGHTS.get(wrote, 0.0)
        out.append(total)
    return out


def role(word: str) -> str:
    """The symbol of a word that is neither an insult nor a threat."""
    return "Y" if word in TARGETS else "N" if word in NEGATIONS else "R" if word in REPORTS else "_"


def features(text: str, automaton) -> tuple[float, float, float]:
    """Log of one plus the total clause weight, the strongest clause capped at 2, and the log of one plus the weight per 1,000 characters."""
    found = clause_weights(text, automaton)
    if not found:
        return 0.0, 0.0, 0.0
    return math.log1p(sum(found)), min(2.0, max(found)), math.log1p(1000 * sum(found) / max(len(text), 200))


def stems(word: str, shortest: int = 4, longest: int = 7) -> list[str]:
    """The terms that match ``word``: its beginnings and the word itself."""
    return [word[:k] + "*" for k in range(shortest, min(len(word), longest) + 1)] + [word]


def learn_terms(texts: list[str], toxic: list[int], times: float = 3.0) -> tuple[dict[str, float], dict[str, float]]:
    """Insults and threats: words and word beginnings that mark toxic texts, far beyond chance over all terms tried.

    The odds that a text with the term is toxic are at least ``times`` those of any text; the higher
    they are, the larger the term's weight. A term counts once per word it follows, so a passage that was copied into
    many toxic texts doesn't make its ordinary words suspicious. Of terms that match the same words
    the most telling one stays. Terms that a target mostly follows are threats.
    """
    held, n = (Counter(), Counter()), [0, 0]
    for text, y in zip(texts, toxic, strict=True):
        n[y] += 1
        held[y].update({t for w in set(WORD.findall(text.lower())) for t in stems(w)})
    if not n[0] or not n[1]:
        return {}, {}
    share, bar = n[1] / sum(n), math.log(len(held[1]) + 1) + 1

    def evidence(a: int, b: int) -> float:
        if a * n[0] <= times * b * n[1]:
            return 0.0
        p = a / (a + b)
        return a * math.log(p / share) + (b * math.log((1 - p) / (1 - share)) if b else 0)

    after = {t: set() for t, a in held[1].items() if len(t) >= 3 and evidence(a, held[0][t]) >= bar}
    seen, aimed = Counter(), Counter()
    for text, y in zip(texts, toxic, strict=True):
        words = WORD.findall(text.lower()) if y else []
        for k, word in enumerate(words):
            for t in stems(word):
                if t in after:
                    after[t].add(words[k - 1] if k else "")
                    seen[t] += 1
                    aimed[t] += any(w in TARGETS for w in words[k + 1:k + 1 + TARGET_REACH])
    told = {t: evidence(min(held[1][t], len(after[t])), held[0][t]) for t in after}
    insults: dict[str, float] = {}
    threats: dict[str, float] = {}
    chosen: list[str] = []
    for t in sorted(told, key=lambda t: (-told[t], len(t), t)):
        stem = t.rstrip("*")
        if told[t] < bar or any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            continue
        chosen.append(stem)
        odds = (held[1][t] + 0.5) / (held[0][t] + 0.5) * (1 - share) / share
        (threats if 2 * aimed[t] > seen[t] else insults)[t] = round(min(1.0, math.log(odds) / 4), 3)
    return insults, threats


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 30) -> tuple[float, ...]:
    """Ridge logistic regression by Newton steps; a column of ones leads ``x``."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return tuple(float(v) for v in w)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 8_000) -> Model:
    """A model from at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1)."""
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("of"), F.col("toxic").cast("int").alias("y"))
              .orderBy(F.xxhash64("of"), "of", "y").limit(max_labelled))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of"))
            .select(F.coalesce("text", F.lit("")).alias("text"), "y").toPandas())
    model = Model()
    if rows["y"].nunique() < 2:
        return model
    insults, threats = learn_terms(rows["text"].tolist(), rows["y"].tolist())
    model.insults, model.threats = insults | model.insults, threats | model.threats
    automaton = model.automaton()
    x = np.array([(1.0, *features(t, automaton)) for t in rows["text"]])
    model.logistic = fit_logistic(x, rows["y"].to_numpy(float))
    return model


def score(text: str | Column, model: Model) -> Column:
    """The score of a text column, between 0 and 1."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        for rows in batches:
            x = np.array([(1.0, *features(t or "", automaton)) for t in rows]).reshape(-1, len(model.logistic))
            z = np.clip(x @ np.array(model.logistic), -30, 30)
            yield pd.Series(1 / (1 + np.exp(-z)))

    return run(text)


def held_out(doc_id: str = "doc_id"):
    """True for the third of ids that no model may learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def toxicity_job(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document with a model learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
