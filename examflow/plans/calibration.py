"""Item difficulties and student abilities on one scale, whatever form a student sat.

The model (one per domain): a student of ability t answers an item of difficulty d rightly with probability
1 / (1 + exp(d - t)), answers are independent given t, and abilities follow the standard normal distribution. The
difficulties maximise the likelihood of all answers, with abilities integrated out over a grid of points.

What a student's answers say depends only on which items were answered how often and on the number of right ones.
Students who agree in these are counted together once. Each round then reads these counts and returns a gradient
and a matrix as large as the domain's items; a handful of rounds reaches the maximum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.relational import materialize
from examflow.plans import scoring as SC
from examflow.plans.item_statistics import answers
from examflow.sources.tables import Tables

# Abilities over which the normal distribution is integrated. The spacing stays below the spread of an ability after 1,000 answers.
ABILITIES = np.linspace(-10, 10, 201)
CENTRE, UNIT = 500, 100
# Largest change of a difficulty in the last round; the error left is of the order of its square.
TOLERANCE = 1e-4

Difficulties = dict[str, dict[str, float]]


def item_counts(answered: DataFrame) -> DataFrame:
    """Per item (domain, qtiLabel) the number of answers and of right ones: as many rows as the codebook has items."""
    return answered.groupBy("domain", "qtiLabel").agg(F.count("*").alias("n_answers"), F.sum("worth").alias("n_right"))


def student_answers(answered: DataFrame, items: DataFrame) -> DataFrame:
    """`(domain, login, n_right, items)`: how often a student answered each item, without items that all or none got right."""
    informative = items.filter("n_right > 0 and n_right < n_answers").select("domain", "qtiLabel")
    per_item = answered.join(informative, ["domain", "qtiLabel"]).groupBy("domain", "login", "qtiLabel").agg(F.count("*").alias("n"), F.sum("worth").alias("r"))
    return per_item.groupBy("domain", "login").agg(F.sum("r").alias("n_right"), F.array_sort(F.collect_list(F.struct("qtiLabel", "n"))).alias("items"))


def _posterior(of_domain: pd.DataFrame, difficulty: dict[str, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Answers by student and item, right-answer probabilities by ability and item, the distribution of each student's ability,
    and the logarithm of the likelihood (up to a constant) of each student's answers."""
    place = {label: i for i, label in enumerate(difficulty)}
    counts = np.zeros((len(of_domain), len(place)))
    for row, items in enumerate(of_domain["items"]):
        for item in items:
            counts[row, place[item["qtiLabel"]]] = item["n"]
    above = ABILITIES[:, None] - np.array(list(difficulty.values()))
    log = of_domain["n_right"].to_numpy(float)[:, None] * ABILITIES - counts @ np.logaddexp(0, above).T - ABILITIES ** 2 / 2
    top = log.max(axis=1, keepdims=True)
    weight = np.exp(log - top)
    total = weight.sum(axis=1, keepdims=True)
    return counts, 1 / (1 + np.exp(-above)), weight / total, (top + np.log(total))[:, 0]


def _expectations(difficulties: Difficulties) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sums over students: the likelihood (place -1), expected right answers per item (places 0 to n - 1), and their slopes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for domain, rows in batch.groupby("domain"):
                students = rows["students"].to_numpy(float)
                counts, right, ability, log = _posterior(rows, difficulties[domain])
                expected = counts * (ability @ right)
                slopes = np.diag(students @ (counts * (ability @ (right * (1 - right))))) + (expected * students[:, None]).T @ expected
                for at_ability, p in zip(ability.T, right):
                    slopes -= (counts * (students * at_ability)[:, None]).T @ counts * np.outer(p, p)
                sums[domain] = sums.get(domain, 0) + np.concatenate([[students @ log], students @ expected, slopes.ravel()])
        for domain, values in sums.items():
            yield pd.DataFrame({"domain": domain, "place": np.arange(len(values)) - 1, "value": values})
    return run


def calibrate(students: DataFrame, items: DataFrame) -> Difficulties:
    """The difficulty of every item in `items` that some but not all answers got right, by domain."""
    rows = [r for r in items.orderBy("domain", "qtiLabel").collect() if 0 < r.n_right < r.n_answers]
    domains = sorted({r.domain for r in rows})
    right = {d: np.array([r.n_right for r in rows if r.domain == d], float) for d in domains}
    labels = {d: [r.qtiLabel for r in rows if r.domain == d] for d in domains}
    current = {d: np.array([np.log((r.n_answers - r.n_right) / r.n_right) for r in rows if r.domain == d]) for d in domains}
    alike = materialize(students.groupBy("domain", "n_right", "items").agg(F.count("*").alias("students")))

    step, best = {d: np.zeros(len(labels[d])) for d in domains}, dict.fromkeys(domains, -np.inf)
    going = set(domains)
    while going:
        tried = {d: current[d] + step[d] for d in going}
        named = {d: dict(zip(labels[d], tried[d].tolist())) for d in going}
        found = alike.filter(F.col("domain").isin(*going)).mapInPandas(_expectations(named), "domain string, place int, value double") \
            .groupBy("domain", "place").agg(F.sum("value").alias("value")).toPandas()
        for domain, values in found.sort_values("place").groupby("domain"):
            log, sums, n = values["value"].iloc[0], values["value"].to_numpy()[1:], len(labels[domain])
            log -= right[domain] @ tried[domain]
            if log < best[domain] - 1e-9 * abs(log):
                step[domain] = step[domain] / 2  # too far
                continue
            best[domain], current[domain] = log, tried[domain]
            step[domain] = np.linalg.solve(sums[n:].reshape(n, n), sums[:n] - right[domain])
            if np.abs(step[domain]).max() < TOLERANCE:
                current[domain] = current[domain] + step[domain]
                going.discard(domain)
    return {d: dict(zip(labels[d], current[d].tolist())) for d in domains}


def rasch_calibration(answered: DataFrame) -> DataFrame:
    """`(domain, qtiLabel, n_answers, difficulty)` per item; an item that all or none got right has no difficulty."""
    items = materialize(item_counts(answered))
    found = calibrate(student_answers(answered, items), items)
    rows = [(r.domain, r.qtiLabel, r.n_answers, CENTRE + UNIT * found[r.domain][r.qtiLabel] if 0 < r.n_right < r.n_answers else None) for r in items.collect()]
    return answered.sparkSession.createDataFrame(rows, "domain string, qtiLabel string, n_answers bigint, difficulty double")


def _scores(difficulties: Difficulties) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for domain, rows in batch.groupby("domain"):
                counts, _, ability, _ = _posterior(rows, difficulties[domain])
                mean = ability @ ABILITIES
                spread = np.sqrt((ability * (ABILITIES - mean[:, None]) ** 2).sum(axis=1))
                yield pd.DataFrame({"domain": domain, "login": rows["login"], "n_answers": counts.sum(axis=1).astype("int64"),
                                    "score": CENTRE + UNIT * mean, "score_sd": UNIT * spread})
    return run


def student_scale_scores(answered: DataFrame) -> DataFrame:
    """`(domain, login, n_answers, score, score_sd)`: mean and standard deviation of a student's ability given the answers."""
    items = materialize(item_counts(answered))
    students = materialize(student_answers(answered, items))
    return students.mapInPandas(_scores(calibrate(students, items)), "domain string, login string, n_answers bigint, score double, score_sd double")


def _answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(answers(SC.ScoringPlan(Tables(spark, base_dir)).long_file()))


def run_rasch_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return rasch_calibration(_answers(spark, base_dir))


def run_student_scale_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return student_scale_scores(_answers(spark, base_dir))
