"""Spreading CPU-heavy work over the cluster.

A small table stored in one Parquet row group is read by one task. Before
work that costs far more than reading (JSON parsing, type checks), such input
is spread evenly over the cluster's cores. A large file makes more tasks, not
larger ones. Input stored in enough files, as any large table is, is left
alone and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df``, rebalanced when it is read from fewer files than there are cores.

    Adaptive execution picks the number of partitions by their measured size.
    Only the list of files is looked at: no part of ``df`` runs here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if len(df.inputFiles()) < cores else df
