"""Item difficulties and student scores against a plain maximisation over made-up answers."""

import math
import random
from collections import defaultdict

import numpy as np

from examflow.plans.calibration import rasch_calibration, student_scale_scores


def made_up_answers(seed=3, students=150):
    """Three forms with common items; one item is answered twice, one always rightly, one never."""
    rng, rows = random.Random(seed), []
    items = {f"I{i:02d}": -2 + 0.4 * i for i in range(11)}
    for s in range(students):
        ability, form = rng.gauss(0, 1), s % 3
        for label, d in list(items.items())[form * 2:form * 2 + 7]:
            for _ in range(2 if label == "I05" else 1):
                rows.append((f"s{s}", "FLA-R", label, int(rng.random() < 1 / (1 + math.exp(d - ability)))))
        rows += [(f"s{s}", "FLA-R", "all", 1), (f"s{s}", "FLA-R", "none", 0), (f"s{s}", "FLA-L", "I01", int(rng.random() < 0.3))]
    return rows + [("only-all", "FLA-R", "all", 1)]


def plain_maximum(rows):
    """Difficulties by many small steps of expectation and maximisation on another, finer grid."""
    t = np.arange(-9, 9, 0.07)
    labels = sorted({r[2] for r in rows if 0 < sum(x[3] for x in rows if x[2] == r[2]) < sum(x[2] == r[2] for x in rows)})
    place, counts, right = {x: i for i, x in enumerate(labels)}, defaultdict(lambda: np.zeros(len(labels))), defaultdict(int)
    total = np.zeros(len(labels))
    for login, _, label, worth in rows:
        if label in place:
            counts[login][place[label]] += 1
            right[login] += worth
            total[place[label]] += worth
    n, r, d = np.array(list(counts.values())), np.array([right[s] for s in counts]), np.zeros(len(labels))
    for _ in range(600):
        p = 1 / (1 + np.exp(d - t[:, None]))
        w = np.exp(r[:, None] * t + n @ np.log(1 - p).T - t ** 2 / 2)
        w /= w.sum(axis=1, keepdims=True)
        seen = w.T @ n
        d = d + ((seen * p).sum(axis=0) - total) / (seen * p * (1 - p)).sum(axis=0)
    mean = w @ t
    return dict(zip(labels, d)), {s: (int(n[i].sum()), mean[i], math.sqrt(w[i] @ (t - mean[i]) ** 2)) for i, s in enumerate(counts)}


def test_difficulties_and_scores_match_a_plain_maximum(spark):
    rows = made_up_answers()
    answered = spark.createDataFrame(rows, "login string, domain string, qtiLabel string, worth int")
    found = {(r.domain, r.qtiLabel): r for r in rasch_calibration(answered).collect()}
    scores = {(r.domain, r.login): r for r in student_scale_scores(answered).collect()}
    n_scores = 0
    for domain in ("FLA-R", "FLA-L"):
        of_domain = [r for r in rows if r[1] == domain]
        difficulty, students = plain_maximum(of_domain)
        for label in {r[2] for r in of_domain}:
            row = found[domain, label]
            assert row.n_answers == sum(r[2] == label for r in of_domain)
            assert row.difficulty is None if label not in difficulty else abs(row.difficulty - 500 - 100 * difficulty[label]) < 0.1
        for login, (n, mean, spread) in students.items():
            row = scores[domain, login]
            assert row.n_answers == n and abs(row.score - 500 - 100 * mean) < 0.1 and abs(row.score_sd - 100 * spread) < 0.1
        n_scores += len(students)
    assert len(scores) == n_scores and ("FLA-R", "only-all") not in scores


def test_no_answers_give_no_items(spark):
    none = spark.createDataFrame([], "login string, domain string, qtiLabel string, worth int")
    assert rasch_calibration(none).count() == 0 and student_scale_scores(none).count() == 0
    same = spark.createDataFrame([("a", "D", "I", 1), ("b", "D", "I", 1)], none.schema)
    assert [tuple(r) for r in rasch_calibration(same).collect()] == [("D", "I", 2, None)]
    assert student_scale_scores(same).count() == 0
