"""Synthetic text and query plan helpers for testing the training-data operators."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words from a vocabulary large enough that different texts share no phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=5)) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with `word`."""
    return " ".join(
        word if i in positions else old for i, old in enumerate(text.split())
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", get_executed_plan(df)))
