"""Model selection: compare classifiers by accuracy on a holdout split of the training set."""

from __future__ import annotations

import ast
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscope.functions.bins import lookup
from buyerscope.models.classifiers import (
    LEARNERS,
    PREDICTED,
    SEED,
    Learner,
    fit_classifier,
    predict,
)
from buyerscope.models.training_set import LABEL
from buyerscope.operators.ranking import RangePartitionedTable
from buyerscope.operators.rfm import RISK_CODES
from buyerscope.runtime import run_concurrently_by_key, materialize_as_parquet
from buyerscope.sources.schemas import PERSON
from buyerscope.sources.tables import InputError

CANDIDATES = (
    "forest depth=8",
    "forest depth=16",
    "boosted depth=3 learning_rate=0.1 rounds=100",
    "boosted depth=5 learning_rate=0.3 rounds=30",
    "network hidden=32,32",
    "network hidden=64,16",
)
HOLDOUT_ONE_IN = 5


class Score(NamedTuple):
    """Row count and prediction accuracy; accuracy is None if there are no rows."""

    rows: int
    accuracy: float | None


class Trial(NamedTuple):
    """A candidate's scores on the training and holdout splits."""

    learner: Learner
    fit: Score
    holdout: Score


def parse_candidate(spec: str) -> Learner:
    """Parse a model name and hyperparameters, such as ``network hidden=64,16 rounds=80``."""
    try:
        name, *settings = spec.split()
        params = {
            key: ast.literal_eval(value)
            for key, value in (s.split("=") for s in settings)
        }
        if isinstance(params.get("hidden"), int):
            params["hidden"] = (params["hidden"],)
        return LEARNERS[name](**params)
    except (KeyError, SyntaxError, TypeError, ValueError) as error:
        names = ", ".join(LEARNERS)
        raise InputError(f"{spec!r} is not one of {names} with its settings") from error


def mark_holdout(
    train_df: DataFrame, holdout_divisor: int = HOLDOUT_ONE_IN, seed: int = SEED
) -> DataFrame:
    """Materialize the rows with a stratified random ``held_out`` flag, rounding down per class."""
    indicator_cols = {f"is_class_{code}": code for code in RISK_CODES}
    indicators = {
        name: (F.col(LABEL) == code).cast("int")
        for name, code in indicator_cols.items()
    }
    shuffled = RangePartitionedTable(
        train_df.withColumns({**indicators, "draw": F.xxhash64(PERSON, F.lit(seed))}),
        ["draw", PERSON],
        list(indicator_cols),
    )
    holdout_sizes = {
        code: shuffled.total(name) // holdout_divisor
        for name, code in indicator_cols.items()
    }
    ranked_df = shuffled.with_running_totals(
        shuffled.rows, {name: name for name in indicator_cols}
    )
    class_rank = F.coalesce(
        *(F.when(F.col(LABEL) == c, F.col(name)) for name, c in indicator_cols.items())
    )
    is_held_out = (class_rank <= lookup(F.col(LABEL), holdout_sizes)).alias("held_out")
    return materialize_as_parquet(ranked_df.select(*train_df.columns, is_held_out))


def run_trials(train_df: DataFrame, learners: Sequence[Learner]) -> list[Trial]:
    """Fit and score all candidates concurrently; return no trials if the holdout set is empty."""
    split_df = mark_holdout(train_df)
    fit_df = split_df.filter("NOT held_out")
    holdout_df = split_df.filter("held_out")
    if holdout_df.isEmpty():
        return []

    def run_trial(index: int) -> Trial:
        model = fit_classifier(learners[index], fit_df)
        rows = (
            predict(model, split_df)
            .groupBy("held_out")
            .agg(*_score_aggregates())
            .collect()
        )
        scores = {is_held_out: Score(*metrics) for is_held_out, *metrics in rows}
        return Trial(learners[index], scores[False], scores[True])

    return list(
        run_concurrently_by_key(
            train_df.sparkSession, range(len(learners)), run_trial
        ).values()
    )


def score(classifier: PipelineModel, df: DataFrame) -> Score:
    """Evaluate a classifier on labelled, encoded rows."""
    return Score(*predict(classifier, df).agg(*_score_aggregates()).first())


def _score_aggregates() -> tuple[Column, Column]:
    return F.count("*"), F.avg((F.col(PREDICTED) == F.col(LABEL)).cast("int"))
