"""Toxicity scores from weak supervision: many simple voters, a model of their accuracy, a linear classifier."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkscape.llm.common import settle, text_function

#: Insults in English, German, French and Spanish; a star stands for any ending.
INSULTS = (
    "idiot*", "moron*", "stupid*", "scum*", "loser*", "pathetic*", "worthless*", "disgusting*", "dumb*", "bastard*",
    "bitch*", "asshole*", "fuck*", "retard*", "whore*", "trottel*", "dummkopf*", "arschloch*", "scheiss*", "hurensohn*",
    "connard*", "salaud*", "imbécile*", "débile*", "merde*", "estúpid*", "imbécil*", "gilipollas*", "mierda*", "cabrón*",
)
STEMS = (4, 5, 6)
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Classifier:
    """Voters, each a word or a stem with a star, and the weights of a logistic regression over them."""

    voters: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def reader(self) -> Callable[[str | None], list[int]]:
        """A function that lists the voters a text sets off; it remembers the words it has met."""
        memory = _Memory({v: k for k, v in enumerate(self.voters)})

        def read(text: str | None) -> list[int]:
            if len(memory) > 200_000:
                memory.clear()
            found = set(map(memory.__getitem__, set(WORD.findall((text or "").lower()))))
            return sorted({k for group in found for k in group})

        return read


class _Memory(dict):
    """Voters that a word sets off, remembered by word."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers
        self.stems = sorted({len(v) - 1 for v in numbers if v.endswith("*")})

    def __missing__(self, word: str) -> tuple[int, ...]:
        keys = [word, *(word[:n] + "*" for n in self.stems if len(word) >= n)]
        found = self[word] = tuple(self.numbers[k] for k in keys if k in self.numbers)
        return found


def find_voters(sample: DataFrame, most: int, support: int) -> list[str]:
    """Words and stems that are far more common in texts labelled toxic than in others.

    ``sample`` has ``text`` and ``toxic``.  A voter occurs in at least
    ``support`` toxic texts and at most a tenth of the texts it occurs in are
    labelled clean; those in most toxic texts come first.
    """
    tokens = F.array_distinct(F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}_]+"),
                                       lambda w: F.length(w) >= min(STEMS)))
    stems = [F.transform(F.filter("tokens", lambda w, n=n: F.length(w) >= n),
                         lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS]
    marks = sample.select("toxic", tokens.alias("tokens")).select(
        "toxic", F.explode(F.array_distinct(F.concat("tokens", *stems))).alias("mark"))
    counted = marks.groupBy("mark").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    best = (counted.where((F.col("bad") >= support) & (F.col("bad") >= 0.9 * F.col("n")))
            .orderBy(F.desc("bad"), "mark").limit(most))
    return [r["mark"] for r in best.collect()]


def label_model(votes: np.ndarray, stated: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from voters of unknown accuracy.

    ``votes`` has a row per text and a 0/1 column per voter; ``stated`` is the
    label given to the text, one more voter that may err.  Expectation
    maximisation estimates how often each voter speaks up on toxic and on clean
    texts.  A silent voter abstains; only the stated label always counts.  Voters
    that go together beyond what the class explains share their say: each counts
    by one over the sum of its larger correlations within the classes.
    """
    everyone = np.column_stack([votes, stated]).astype(np.float32)
    belief = np.where(stated > 0, 0.95, 0.05)
    for _ in range(rounds):
        share = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        rates = [np.clip((p @ everyone + 0.5 * base) / (p.sum() + 1), 1e-4, 1 - 1e-4)
                 for p, base in ((belief, 0.5), (1 - belief, 0.02))]
        rest = everyone - np.outer(belief, rates[0]) - np.outer(1 - belief, rates[1])
        joint = (rest.T @ rest) / len(rest)
        scale = np.sqrt(np.diag(joint)) + 1e-6
        linked = joint / np.outer(scale, scale)
        say = 1 / np.where(linked > 0.2, linked, 0).sum(axis=1).clip(1)
        say[-1] = 1
        present, absent = np.log(rates[0] / rates[1]) * say, np.log((1 - rates[0]) / (1 - rates[1]))[-1]
        odds = np.log(share / (1 - share)) + everyone @ present + (1 - stated) * absent
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities by Newton's method with a squared penalty on the weights."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(float)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (target - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 12_000, most_voters: int = 400) -> Classifier:
    """Fit the classifier on at most ``most_rows`` labelled texts, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of the rows that may be
    learnt from; rows without either are ignored.  The bounds keep what is
    fitted on the driver small.  Without any label the built-in insults vote alone.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    sample = settle(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(16))
    toxic = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0))).first()[0]
    found = find_voters(sample, most_voters, max(3, int(0.003 * toxic))) if toxic else []
    voters = tuple(dict.fromkeys([*INSULTS, *found]))
    votes_of = text_function("array<int>")(Classifier(voters, np.zeros(len(voters)), 0.0).reader())
    rows = sample.select("toxic", votes_of("text").alias("votes")).collect()
    if not toxic:
        return Classifier(voters, np.full(len(voters), 3.0), -3.0)
    votes = np.zeros((len(rows), len(voters)), np.float32)
    for k, row in enumerate(rows):
        votes[k, row["votes"]] = 1
    belief = label_model(votes, np.array([r["toxic"] for r in rows], np.float32))
    return Classifier(voters, *fit_linear(votes, belief))


def score(docs: DataFrame, classifier: Classifier) -> Column:
    """The probability that ``text`` is toxic.  Null and empty texts get the score of a text without any vote."""

    read, weights, bias = classifier.reader(), classifier.weights.tolist(), classifier.bias

    @text_function("double")
    def of(text):
        odds = math.fsum(weights[k] for k in read(text)) + bias
        return 1 / (1 + math.exp(-min(max(odds, -30.0), 30.0)))

    return of(docs["text"])
