"""Grid search by k-fold cross-validation over fixed folds, with shared features.

A term's IDF weight depends on the rows it is fitted on, but the number of rows
that hold it is a plain sum. So texts are hashed once for each width, rows per
bucket are counted once for each fold, and a fold's training weights come from
the total less its own counts. MLlib's ``CrossValidator`` would hash and count again
in every fit.

Every (candidate, fold) fit of a classifier is an ordinary distributed MLlib fit.
All are submitted together from a thread pool of ``parallelism`` threads, because
on small grids an iterative fit spends most of its time waiting for short jobs.

The folds come from a column of the data (assigned by a hash of the text), so
they are repeatable and independent of partitioning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.plans.pipeline import Stages


def training_weights(hashed: DataFrame, vector_col: str, fold_col: str, num_folds: int) -> list[np.ndarray]:
    """For each fold the IDF weights over all rows outside it."""
    counts = hashed.groupBy(fold_col).agg(
        F.count("*").alias("n"), Summarizer.numNonZeros(F.col(vector_col)).alias("held")).collect()
    total = sum(r["n"] for r in counts)
    held = sum(r["held"].toArray() for r in counts)
    own = {r[fold_col]: (r["n"], r["held"].toArray()) for r in counts}
    rest = [(total - own[i][0], held - own[i][1]) if i in own else (total, held) for i in range(num_folds)]
    return [np.log((n + 1.0) / (with_term + 1.0)) for n, with_term in rest]


def cross_validate(stages: Stages, grid: list[dict], evaluator: Evaluator, data: DataFrame,
                   fold_col: str = "fold", num_folds: int = 5, parallelism: int = 8) -> tuple[list[float], int]:
    """Mean validation metric of each candidate in ``grid``, and the number of the best.

    Candidates set the hashing width and parameters of the classifier. The best is
    the first with the highest mean, so the order of ``grid`` decides ties.
    Memory holds the hashed rows once per width plus what each running fit keeps
    (iterative MLlib fits cache their own rows); lower ``parallelism`` for large
    training sets.
    """
    hashing, classifier = stages.hashing, stages.classifier
    width_of = [candidate[hashing.numFeatures] for candidate in grid]
    raw, scaled = hashing.getOutputCol(), classifier.getFeaturesCol()
    hashed = {width: hashing.copy({hashing.numFeatures: width}).transform(data).select(raw, classifier.getLabelCol(), fold_col).persist()
              for width in sorted(set(width_of))}
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            weights = dict(zip(hashed, pool.map(lambda rows: training_weights(rows, raw, fold_col, num_folds), hashed.values())))

            def score(task: tuple[int, int]) -> float:
                fold, number = task
                width = width_of[number]
                weigh = ElementwiseProduct(scalingVec=Vectors.dense(weights[width][fold]), inputCol=raw, outputCol=scaled)
                rows = weigh.transform(hashed[width])
                own = {p: v for p, v in grid[number].items() if p.parent == classifier.uid}
                model = classifier.fit(rows.filter(F.col(fold_col) != fold), own)
                return evaluator.evaluate(model.transform(rows.filter(F.col(fold_col) == fold)))

            scores = list(pool.map(score, [(fold, number) for fold in range(num_folds) for number in range(len(grid))]))
    finally:
        for rows in hashed.values():
            rows.unpersist()
    means = [sum(scores[number::len(grid)]) / num_folds for number in range(len(grid))]
    return means, max(range(len(means)), key=lambda j: (means[j], -j))
