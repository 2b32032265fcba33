"""Naive Bayes over categorical features, trained with one aggregation and applied with one join.

The model has one row per feature value and grows with the data, so it stays in a DataFrame. Only
the labels, which must have low cardinality, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    create_map,
    lit,
    log1p,
    map_entries,
    map_from_entries,
    posexplode,
    struct,
    transform,
)

from cupel.operators.joins import lookup_join

# Scores are log-likelihoods scaled to integers, so their sums do not depend on row order.
_SCORE_SCALE = 1000


@dataclass(frozen=True)
class Feature:
    """A categorical feature, defined by a string expression.

    `weight` discounts correlated features. `doubt` is the smoothing strength: the number of rows
    a value needs before it counts as much as the label prior.
    """

    value: Column
    weight: float = 1.0
    doubt: float = 1.0


class NaiveBayes:
    """A categorical Naive Bayes classifier trained on `rows`."""

    def __init__(self, rows: DataFrame, label: str, features: Sequence[Feature]):
        self._clues = features
        label_counts = dict(rows.groupBy(label).count().collect())
        self._shares = {
            name: count / sum(label_counts.values())
            for name, count in label_counts.items()
        }
        self._evidence = self._weigh_evidence(rows, label)

    def predict(
        self, rows: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Return each row's unique `keys` and most likely label (null without training data)."""
        joined_df = lookup_join(
            self._observe(rows, keys), self._evidence, ["clue", "value"]
        )
        scores_df = joined_df.groupBy(*keys).agg(collect_list("votes").alias("ballots"))

        def score_label(prior: Column) -> Column:
            def add_score(acc: Column, label_scores: Column) -> Column:
                return acc + coalesce(label_scores[prior["key"]], lit(0))

            score = aggregate("ballots", prior["value"].cast("long"), add_score)
            return struct((-score).alias("deficit"), prior["key"].alias("label"))

        log_priors = _label_map(
            {label: math.log(p) * _SCORE_SCALE for label, p in self._shares.items()}
        )
        prediction = array_min(transform(map_entries(log_priors), score_label))["label"]
        return scores_df.select(*keys, prediction.alias(output_col))

    def _observe(self, rows: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        values = array(*(feature.value for feature in self._clues))
        return rows.select(*passthrough_cols, posexplode(values).alias("clue", "value"))

    def _weigh_evidence(self, rows: DataFrame, label: str) -> DataFrame:
        """Compute each feature value's score contribution to every label it was observed with."""
        counts = self._observe(rows, [label]).groupBy("clue", "value", label).count()
        weight = lit([feature.weight for feature in self._clues])[col("clue")]
        smoothing = lit([feature.doubt for feature in self._clues])[col("clue")]
        pseudocount = smoothing * _label_map(self._shares)[col(label)]
        score = (_SCORE_SCALE * weight * log1p(col("count") / pseudocount)).cast("long")
        label_scores = map_from_entries(collect_list(struct(label, score)))
        return counts.groupBy("clue", "value").agg(label_scores.alias("votes"))


def _label_map(values: dict[str, float]) -> Column:
    pairs = (lit(item) for pair in values.items() for item in pair)
    return create_map(*pairs).cast("map<string, double>")
