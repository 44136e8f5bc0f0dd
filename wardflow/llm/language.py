"""Language identification with a byte-level convolutional neural network.

The network embeds the bytes of a fixed-length window, applies filters of several widths, max-pools
each filter and classifies with a softmax layer (Kim, "Convolutional neural networks for
sentence classification", 2014). It is trained in numpy on a bounded sample. Inference needs
no shuffle: every window of a text is scored, and their log-probabilities are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.words import SLICE_BYTES, expand_ranges, offsets, chunk_ranges_by_size

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_LETTER_PATTERN = r"\p{L}"
_PADDING_TOKEN = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDED_BYTES = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
_BATCH_WINDOWS = 32
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and network weights. Narrow filters are zero-padded to the maximum width."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        max_texts: int = 8000,
        steps: int = 800,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on the `text` and `lang` columns of a sample balanced across languages.

        The sample has at most `max_texts` distinct texts, and at least one per language. Training
        windows are sampled independently from anywhere in the full text. Rows with no language or
        no letters are ignored; if no rows remain, the model predicts `und` for every text.
        """
        sample = _sample_training_windows(
            labelled_df, max_texts, steps * _BATCH_WINDOWS
        ).toArrow()
        languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
        rng = np.random.default_rng(seed)
        model = cls._untrained(tuple(languages.tolist()), rng)
        if len(languages) > 1:
            windows = np.frombuffer(b"".join(sample["windows"].to_pylist()), np.int16)
            windows = windows.reshape(-1, _PADDED_BYTES)
            model._train(
                windows, labels.repeat(len(windows) // len(labels)), steps, rng
            )
        return model

    @classmethod
    def from_fields(cls, languages: list[str], **weights: list) -> "LanguageModel":
        """Rebuild a model from its JSON-deserialized fields."""
        arrays = {
            name: np.array(values, np.float32) for name, values in weights.items()
        }
        return cls(tuple(languages), **arrays)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace `lang_pred` and its probability `score`, based on each row's full `text`.

        A text that is null or has no letters gets `und` with score 0. Ties between languages are
        broken alphabetically. Other columns and duplicate rows are preserved, and an empty input
        gives an empty result.
        """

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.predict, batches)

        prediction = predict(
            F.when(F.col("text").rlike(_LETTER_PATTERN), F.col("text"))
        )
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, or `und` and 0 if empty."""
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for start, end in (
            chunk_ranges_by_size(sizes + WINDOW_BYTES, SLICE_BYTES)
            if self.languages
            else ()
        ):
            windows, text_indices, window_sizes = _split_into_windows(texts[start:end])
            logit_sums = np.zeros((end - start, len(self.languages)))
            np.add.at(
                logit_sums, text_indices, self._logits(windows) * window_sizes[:, None]
            )
            non_empty = np.flatnonzero(sizes[start:end])
            probs = _softmax(logit_sums[non_empty] / sizes[start + non_empty, None])
            lang_ids[start + non_empty], scores[start + non_empty] = probs.argmax(
                1
            ), probs.max(1)
        lang_codes = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [lang_codes, pa.array(scores)], ["lang_pred", "score"]
        )

    def _logits(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            pooled[batch] = self._convolve(windows[batch])[-1].max(axis=0)
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte patches, their embeddings and the feature maps, by position and window.

        One small matrix product per position runs single-threaded, which matters on a busy machine.
        """
        patches = np.lib.stride_tricks.sliding_window_view(
            windows.T, _MAX_FILTER_WIDTH, axis=0
        )
        embedded = self.embedding.take(patches, axis=0).reshape(
            WINDOW_BYTES, len(windows), -1
        )
        return patches, embedded, embedded @ self.filters

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of `weights`."""
        patches, embedded, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        pooled = np.maximum(
            np.take_along_axis(feature_maps, max_indices, 0)[0] + self.filter_bias, 0
        )
        d_logits = _softmax(pooled @ self.output + self.output_bias)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)

        d_pooled = (d_logits @ self.output.T) * (pooled > 0)
        d_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(d_feature_maps, max_indices, d_pooled[None], 0)
        d_embedded = (d_feature_maps @ self.filters.T).reshape(-1, EMBEDDING_SIZE)
        tokens = patches.ravel()
        return [
            np.stack(
                [
                    np.bincount(tokens, grad, _PADDING_TOKEN + 1)
                    for grad in d_embedded.T
                ],
                axis=1,
            ),
            (embedded.swapaxes(1, 2) @ d_feature_maps).sum(axis=0) * _filter_mask(),
            d_pooled.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    @classmethod
    def _untrained(
        cls, languages: tuple[str, ...], rng: np.random.Generator
    ) -> "LanguageModel":
        mask = _filter_mask()
        weights = (
            rng.normal(0, 0.5, (_PADDING_TOKEN + 1, EMBEDDING_SIZE)),
            rng.normal(0, 0.2, mask.shape) * mask,
            np.zeros(mask.shape[1]),
            np.zeros((mask.shape[1], len(languages))),
            np.zeros(len(languages)),
        )
        return cls(languages, *(weight.astype(np.float32) for weight in weights))

    def _train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Run Adam with learning rate decay. Some windows are truncated to support short texts."""
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self.weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
            lengths = rng.integers(
                _MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, size=(_BATCH_WINDOWS, 1)
            )
            batch = np.where(
                np.arange(windows.shape[1]) < lengths, windows[indices], _PADDING_TOKEN
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = self.gradients(batch, labels[indices])
            for weight, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)


def _sample_training_windows(
    labelled_df: DataFrame, max_texts: int, n_windows: int
) -> DataFrame:
    """Sample about `n_windows` windows, returning one row of `lang` and `windows` per text.

    Each distinct text is hashed to a sampling key (`lot`), and each language keeps its lowest keys.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 1).alias("lot")
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    keys_df = valid_df.select("lang", sample_key).distinct()
    lang_stats = (
        keys_df.groupBy("lang").agg(F.count("*"), F.min("lot")).take(max_texts + 1)
    )
    if len(lang_stats) > max_texts:
        raise ValueError(
            f"A sample of {max_texts} texts cannot cover all the languages."
        )

    quota = max_texts // max(len(lang_stats), 1)
    cutoffs = {
        lang: max((2**63 - 1) * min(quota, n) // n, min_key)
        for lang, n, min_key in lang_stats
    }
    cutoff_map = F.create_map(
        *(F.lit(value) for entry in cutoffs.items() for value in entry)
    )
    sample_df = valid_df.filter(
        sample_key <= cutoff_map.cast("map<string, long>")[F.col("lang")]
    )
    n_texts = sum(min(quota, n) for _, n, _ in lang_stats)
    sample_windows = partial(
        _sample_window_batches, count=-(-n_windows // max(n_texts, 1))
    )
    return (
        sample_df.select("lang", sample_key, "text")
        .distinct()
        .mapInArrow(sample_windows, "lang string, lot long, windows binary")
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .orderBy("turn", "lang")
        .limit(max_texts)
    )


def _sample_window_batches(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Replace each text with `count` windows sampled at random byte offsets."""
    for batch in batches:
        sampled_windows = []
        for sample_key, text in zip(batch["lot"].tolist(), batch["text"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            n_starts = max(len(data) - WINDOW_BYTES, 0) + 1
            starts = np.random.default_rng(sample_key).integers(
                n_starts, size=(count, 1)
            )
            positions = starts + np.arange(_PADDED_BYTES)
            windows = data.take(positions, mode="clip").astype(np.int16)
            windows[positions >= len(data)] = _PADDING_TOKEN
            sampled_windows.append(windows.tobytes())
        yield batch.drop_columns("text").append_column(
            "windows", pa.array(sampled_windows, pa.binary())
        )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows; also return each window's text index and size in bytes.

    Consecutive windows overlap slightly, so that every byte n-gram is convolved exactly once.
    """
    encoded = texts.fill_null("").cast(pa.large_binary())
    data = np.frombuffer(b"".join(encoded.to_numpy(zero_copy_only=False)), np.uint8)
    sizes = pc.binary_length(encoded).to_numpy()
    window_counts = -(-sizes // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(sizes)), window_counts)
    window_offsets = (
        expand_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
    )
    remaining = sizes[text_indices] - window_offsets

    padded = np.concatenate([data, np.zeros(_PADDED_BYTES, np.uint8)]).astype(np.int16)
    starts = offsets(sizes)[text_indices] + window_offsets
    windows = np.lib.stride_tricks.sliding_window_view(padded, _PADDED_BYTES)[starts]
    windows[np.arange(_PADDED_BYTES) >= remaining[:, None]] = _PADDING_TOKEN
    return windows, text_indices, np.minimum(remaining, WINDOW_BYTES)


def _filter_mask() -> np.ndarray:
    """Return a boolean mask of the weights that lie within each filter's width."""
    positions = np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)
    return positions[:, None] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
