"""Language identification using a recurrent network that classifies every byte of a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    length,
    lit,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from feedgate.functions.names import column, lookup_value
from feedgate.llm.batches import slice_batches, to_list_array
from feedgate.llm.expressions import text_or_empty, uniform_hash
from feedgate.llm.gru import WINDOW_BYTES, ByteGru, split_into_windows

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_SLICE_BYTES = 4 * 2**20
# Small enough for each step's arrays to fit in the CPU cache.
_WINDOWS_PER_BATCH = 384


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and the trained network, which is None without training data."""

    languages: tuple[str, ...]
    network: ByteGru | None

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean-pool per-byte language probabilities for each text. Empty texts get zeros."""
        totals = np.zeros((len(texts), len(self.languages)))
        if self.network:
            windows, text_indices = split_into_windows(texts)
            for start in range(0, len(windows), _WINDOWS_PER_BATCH):
                batch = slice(start, start + _WINDOWS_PER_BATCH)
                np.add.at(
                    totals,
                    text_indices[batch],
                    self.network.probabilities(windows[batch]).sum(0).T,
                )
        return totals / np.maximum(totals.sum(1, keepdims=True), 1e-9)


def train_language_model(
    docs: DataFrame,
    sample_windows: int = 20_000,
    units: int = 16,
    steps: int = 250,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train the network on at most `sample_windows` windows, sampled evenly across languages.

    Windows are sampled from anywhere in the texts by content hash, so the model does not depend on
    row order or partitioning. Rows with a null label or no letters are ignored, and texts are not
    deduplicated. Raises ValueError if there are more than MAX_LANGUAGES languages.
    """
    labelled = docs.select(
        column(label_col).cast("string"), text_or_empty(text_col)
    ).toDF("lang", "text")
    text_bytes = col("text").cast("binary")
    valid_docs = labelled.where(col("lang").isNotNull() & col("text").rlike(_LETTER))
    windows_per_text = ceil(length(text_bytes) / WINDOW_BYTES)
    window_counts = (
        valid_docs.groupBy("lang")
        .agg(F.sum(windows_per_text))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(window_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {label_col} holds more than {MAX_LANGUAGES} languages"
        )
    if not window_counts:
        return LanguageModel((), None)

    # Scale each window's hash by its language's window count to balance the sample.
    lang_window_count = lookup_value("lang", dict(window_counts), "long")
    starts = sequence(lit(1), length(text_bytes), lit(WINDOW_BYTES))
    text_windows = transform(
        starts, lambda start: substring(text_bytes, start, WINDOW_BYTES)
    )
    sample = (
        valid_docs.withColumns({"places": lang_window_count, "salt": xxhash64("text")})
        .withColumn("window", explode(text_windows))
        .select(
            "lang",
            "window",
            (uniform_hash("salt", "window") * col("places")).alias("draw"),
        )
        .where(col("draw") < sample_windows / len(window_counts))
        .orderBy("draw", "lang", "window")
        .limit(sample_windows)
        .toArrow()
    )
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    windows, _ = split_into_windows(sample["window"].to_pylist())
    return LanguageModel(
        tuple(languages.tolist()), ByteGru.fit(windows, labels, units, steps)
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add a struct column with the predicted `lang`, its `score`, and per-language `shares`.

    Every byte is classified in the context of its window. `shares` holds the mean probabilities
    over all bytes, so it also indicates mixed-language text. Ties resolve to the first language.
    The result is `und` with score 0 if the text is null or has no letters, or if the model is
    untrained. Rows are processed independently without a shuffle, so duplicates are preserved.
    """
    language_codes = pa.array([UNDETERMINED, *model.languages], pa.string())

    @arrow_udf("lang string, score double, shares array<double>")
    def language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, _SLICE_BYTES):
            shares = model.pooled(texts.to_pylist()).round(5)
            scores = np.column_stack([np.zeros(len(texts)), shares])
            share_lists = to_list_array(
                shares.ravel(), [len(model.languages)] * len(texts)
            )
            yield pa.StructArray.from_arrays(
                [
                    language_codes.take(scores.argmax(1)),
                    pa.array(scores.max(1)),
                    share_lists,
                ],
                ["lang", "score", "shares"],
            )

    input_text = when(
        column(text_col).rlike(_LETTER), text_or_empty(text_col)
    ).otherwise("")
    return docs.withColumn(output_col, language_udf(input_text.cast("binary")))
