"""Document quality from the text itself and from where it was found.

A small classifier, trained on labelled documents, judges each text. Sites
differ, though: the mean judgement of a host, and of each section of it, is
further evidence on its documents. Sites with few documents say little, so
their means are drawn towards those of the level above (empirical Bayes), the
hosts' towards the mean of all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.workspace import checkpointed, run_dir

#: Labelled documents used for training, taken by the hash of their ids.
TRAINING_ROWS = 8_000
#: Labelled documents that must hold a word before it counts as a sign of abuse.
WORD_SUPPORT = 5
#: Documents that a site's prior counts for, and the weight of site evidence beside the text's own.
PRIOR_ROWS = 50
SITE_WEIGHT = 0.5


def shape(text: str, signs: dict[str, float]) -> list[float]:
    """Measures of a text's characters, words and repetition, and of abusive words in it."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    size = max(len(data), 1)
    counts = np.bincount(data, minlength=256)
    upper, lower = int(counts[65:91].sum()), int(counts[97:123].sum())
    digits, spaces = int(counts[48:58].sum()), int(counts[9:14].sum() + counts[32])
    marks = int(counts[:128].sum()) - upper - lower - digits - spaces
    words = text.split()
    n = max(len(words), 1)
    distinct = set(words)
    repeats = sum(map(str.__eq__, words, words[1:]))
    abuse = sum(signs.get(w.strip(".,;:!?\"'()|").lower(), 0.0) for w in distinct) if signs else 0.0
    return [
        min(marks / size, 0.3), min(upper / max(upper + lower, 1), 0.5), min(digits / size, 0.3),
        min(repeats / n, 0.5), math.log(len(distinct) + 1) / math.log(n + 2), min(math.log(n + 1), 7) / 7,
        min((size - spaces) / n, 30) / 30, math.log1p(abuse), abuse / math.sqrt(n),
    ]


@dataclass
class Classifier:
    """Two logistic models over :func:`shape`: good quality, and abuse."""

    signs: dict[str, float]
    centre: np.ndarray
    spread: np.ndarray
    quality: np.ndarray
    abuse: np.ndarray

    def features(self, texts: list[str | None]) -> np.ndarray:
        rows = np.array([shape(t or "", self.signs) for t in texts]).reshape(len(texts), len(self.centre))
        return _expand((rows - self.centre) / self.spread)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is of good quality and free of abuse."""
        rows = self.features(texts)
        return _sigmoid(rows @ self.quality) * _sigmoid(-(rows @ self.abuse))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _expand(rows: np.ndarray) -> np.ndarray:
    """The measures, their products and a constant."""
    pairs = [rows[:, i] * rows[:, j] for i in range(rows.shape[1]) for j in range(i + 1)]
    return np.column_stack([np.ones(len(rows)), rows, *pairs])


def _logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    weights = np.zeros(rows.shape[1])
    penalty = ridge * np.eye(len(weights))
    penalty[0, 0] = 1e-6
    for _ in range(25):
        p = _sigmoid(rows @ weights)
        slope = rows.T @ (p - labels) + penalty @ weights
        step = np.linalg.solve((rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + penalty, slope)
        weights -= step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def abusive_words(texts: list[str], abusive: np.ndarray) -> dict[str, float]:
    """Words far more frequent in abusive texts, each with its weight."""
    inside, outside = Counter(), Counter()
    for text, is_abusive in zip(texts, abusive, strict=True):
        words = {w.strip(".,;:!?\"'()|").lower() for w in text.split()}
        (inside if is_abusive else outside).update(words)
    rate = (len(texts) - abusive.sum() + 1) / (abusive.sum() + 1)
    odds = {w: math.log((n + 0.5) / (outside[w] + 0.5) * rate) for w, n in inside.items() if n >= WORD_SUPPORT}
    return {w: round(x, 3) for w, x in odds.items() if x > 2.5}


def train(texts: list[str | None], good: list[int], abusive: list[int]) -> Classifier:
    """Fit the classifier. Without any labelled text it finds every text good."""
    texts = [t or "" for t in texts]
    good, abusive = np.array(good, float), np.array(abusive, float)
    half = np.arange(len(texts)) % 2 == 0
    # each half's abuse is measured with words learned from the other, as it will be on new texts
    signs = [abusive_words([t for t, h in zip(texts, half) if h == side], abusive[half == side]) for side in (False, True)]
    width = len(shape("", {}))
    rows = np.array([shape(t, signs[0 if h else 1]) for t, h in zip(texts, half)]).reshape(len(texts), width)
    centre = rows.mean(axis=0) if len(rows) else np.zeros(width)
    spread = rows.std(axis=0) + 1e-6 if len(rows) else np.ones(width)
    found = _expand((rows - centre) / spread)
    if not len(rows):
        constant = np.eye(1, found.shape[1])[0] * 5
        return Classifier({}, centre, spread, constant, -constant)
    return Classifier(abusive_words(texts, abusive), centre, spread, _logistic(found, good), _logistic(found, abusive))


def train_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Classifier:
    """Fit on at most ``rows`` of the labelled documents, chosen by the hash of their ids."""
    chosen = (
        labels.select("doc_id", "quality", "toxic").dropna().dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).toPandas()
    sample = sample.sort_values("doc_id")
    return train(sample["text"].tolist(), sample["quality"].tolist(), sample["toxic"].tolist())


def text_score(text: Column, classifier: Classifier) -> Column:
    """The classifier's score of each text; null texts count as empty."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(classifier.score(texts.tolist()))

    return scores(text)


def _log_odds(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def site_evidence(scored: DataFrame, levels: list[str], prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """(levels..., site_score, evidence) per lowest site of ``scored(levels..., score)``.

    Level by level, a site's score is its mean over all its documents and
    ``prior_rows`` imaginary ones that score like the level above. ``evidence``
    is by how much the log-odds of the lowest level differ from those of all documents.
    """
    sites = scored.groupBy(*levels).agg(F.count("score").alias("n"), F.sum("score").alias("total"))
    overall = sites.agg((F.sum("total") / F.sum("n")).alias("_all"))
    above, keys = overall.withColumn("_above", F.col("_all")), []
    for level in levels:
        keys = [*keys, level]
        here = sites.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        parent = above.withColumnsRenamed({k: f"_{k}" for k in keys[:-1]})
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys[:-1]]
        joined = here.join(parent, same) if same else here.crossJoin(parent)
        drawn = (F.col("total") + prior_rows * F.col("_above")) / (F.col("n") + prior_rows)
        above = joined.select(*keys, "_all", drawn.alias("_above"))
    return above.select(*levels, F.col("_above").alias("site_score"), (_log_odds(F.col("_above")) - _log_odds(F.col("_all"))).alias("evidence"))


def judge(
    documents: DataFrame,
    classifier: Classifier,
    levels: list[str],
    text_col: str = "text",
    with_text: bool = True,
    least: float = 0.3,
    weight: float = SITE_WEIGHT,
) -> DataFrame:
    """All rows of ``documents`` with ``_quality``, a struct of text_score, site_score, posterior and keep.

    ``levels`` names the columns of host and path, broadest first; null is a
    site like any other. ``posterior`` adds ``weight`` times the site's evidence
    to the log-odds of the text's own score, and ``keep`` is whether it reaches
    ``least``: below one half, so that a document goes only if it is likely to
    be bad. Each text is scored once; ``with_text=False`` leaves the texts out of
    the result and of what is stored on the way. Repeated rows are judged alike;
    an empty table gives an empty result.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    scored = documents.withColumns(
        {"_score": text_score(F.col(text_col), classifier), **{n: F.col(c) for n, c in zip(names, levels, strict=True)}}
    )
    scored = checkpointed(scored if with_text else scored.drop(text_col))
    # Spark sends a written table to all tasks if it is small, and shuffles otherwise
    table = run_dir(documents.sparkSession, "site-scores")
    site_evidence(scored.select(*names, F.col("_score").alias("score")), names).write.parquet(table)
    sites = documents.sparkSession.read.parquet(table).select(
        *[F.col(n).alias(f"{n}_site") for n in names], F.struct("site_score", "evidence").alias("_site")
    )
    same = [F.col(n).eqNullSafe(F.col(f"{n}_site")) for n in names]
    posterior = 1 / (1 + F.exp(-(_log_odds(F.col("_score")) + weight * F.coalesce("_site.evidence", F.lit(0.0)))))
    verdict = F.struct(
        F.col("_score").alias("text_score"), F.col("_site.site_score").alias("site_score"),
        posterior.alias("posterior"), (posterior >= least).alias("keep"),
    )
    return (
        scored.join(sites, same, "left").withColumn("_quality", verdict)
        .drop("_score", "_site", *names, *[f"{n}_site" for n in names])
    )
