"""Deterministic train/test split for model training and evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def holdout_split(is_labelled: Column, key: Column | str) -> Column:
    """Assign each row to 'unlabelled', 'test' or 'train'. Keys ending in 0-3 (25% of UUIDs) are held out.

    The train/test split depends only on the key, so assignments stay stable as the table grows.
    """
    is_test = F.right(key, F.lit(1)).isin("0", "1", "2", "3")
    return (
        F.when(is_labelled, F.when(is_test, "test").otherwise("train"))
        .otherwise("unlabelled")
        .alias("split")
    )
