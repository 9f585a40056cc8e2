"""Unsupervised anomaly detection with the histogram-based outlier score (HBOS).

A histogram is fitted per feature over a training period, and a transaction's score is the sum of
the negative log densities of its values (Goldstein and Dengel, 2012). Training is a single
aggregation, and scoring is a projection.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    ln,
    log1p,
    log2,
    map_from_arrays,
    signum,
)

from swipelake.operators.features import MODEL_FEATURES, filter_complete_rows
from swipelake.scaling.ranks import flag_top_percent
from swipelake.scaling.staging import stage
from swipelake.schema import DISTANCE

# Long-tailed features use log2-scale bins. The others use fixed-width bins.
_LONG_TAILED = ("amt", DISTANCE)
_BIN_WIDTHS = {"transaction_hour": 2, "customer_age": 20, "is_night_transaction": 1}

# Additive smoothing for every bin count, so that an unseen value has a high but finite score.
_PSEUDO_COUNT = 0.5


def _bin_feature(name: str) -> Column:
    value = col(name)
    if name in _LONG_TAILED:
        return floor(signum(value) * log2(1 + F.abs(value)))
    return floor(value / _BIN_WIDTHS[name])


@dataclass(frozen=True)
class Histograms:
    """Training counts by feature and bin. The range of a double allows about 2,000 bins each."""

    counts: dict[str, dict[int, int]]

    @classmethod
    def fit(cls, silver: DataFrame) -> Histograms:
        """Build the histograms from all rows with finite features, regardless of label."""
        bins = filter_complete_rows(silver).select(
            *(_bin_feature(name).alias(name) for name in MODEL_FEATURES)
        )
        unpivoted = bins.unpivot([], list(MODEL_FEATURES), "feature", "bin")
        counts = defaultdict(dict)
        for name, bin_number, count in (
            unpivoted.groupBy("feature", "bin").count().collect()
        ):
            counts[name][bin_number] = count
        return cls(
            {
                name: dict(sorted(bin_counts.items()))
                for name, bin_counts in sorted(counts.items())
            }
        )

    def score(self) -> Column:
        """Return the anomaly score of a row with finite features. Higher is more anomalous."""
        return sum(map(self._surprise, self.counts), lit(0.0))

    def _surprise(self, name: str) -> Column:
        bin_counts = self.counts[name]
        count_map = map_from_arrays(
            lit(list(bin_counts)), lit(list(bin_counts.values()))
        )
        count = count_map[_bin_feature(name).cast("int")]
        neg_log_prob = math.log(sum(bin_counts.values())) - ln(
            coalesce(count, lit(0)) + _PSEUDO_COUNT
        )
        # Normalise by bin width to get a density. A log2 bin's width is about its values' magnitude.
        return (
            neg_log_prob + log1p(F.abs(name)) if name in _LONG_TAILED else neg_log_prob
        )


def anomaly_scores(train: DataFrame, test: DataFrame, percent: float = 1) -> DataFrame:
    """Score the complete ``test`` rows against ``train``, and flag the top ``percent``."""
    score = Histograms.fit(train).score().alias("anomaly_score")
    scores = stage(filter_complete_rows(test).select("trans_id", "is_fraud", score))
    return flag_top_percent(scores.frame, "anomaly_score", percent, "is_anomaly")
