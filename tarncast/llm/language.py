"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2016).

The kernel counts the character n-grams, of all lengths up to `longest`, that two texts share, normalised so that
self-similarity is 1. A one-vs-rest kernel ridge regression is fitted for each language in
the span of a few landmark texts (the Nyström method). The kernel is an inner product of presence vectors, so the
landmarks can be combined into one weight matrix and scoring a batch is a single matrix product.

Presence features saturate on long texts, so each text is split into equal windows and their scores are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarncast.llm.columns import utf8
from tarncast.llm.tasks import iter_blocks, broadcast, map_rows
from tarncast.sources.workspace import materialise_as_parquet

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang: string, score: double, familiarity: double>"
_WINDOW_BATCH_SIZE = 16
_FITTING_TASKS = 8
# Maximum length of the snippet added for each sampled text, so the model is also trained on short texts.
_SNIPPET_CHARS = 96
_MIN_LANDMARKS_PER_LANGUAGE = 2


@dataclass(frozen=True)
class Spectrum:
    """Kernel features: lower-cased character n-grams of length 1 to `longest`, hashed into `2 ** bits` buckets."""

    longest: int = 4
    bits: int = 15
    window_chars: int = 2000

    def windows(self, text: str) -> list[str]:
        """Split the text into equal-length windows that overlap so no n-gram is lost at a boundary."""
        step = (
            math.ceil(len(text) / math.ceil(len(text) / self.window_chars))
            if text
            else 1
        )
        return [
            text[start : start + step + self.longest - 1]
            for start in range(0, len(text) or 1, step)
        ]

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a binary feature matrix with one row per text and one column per hash bucket."""
        # This padding ensures that an n-gram spanning two texts contains only spaces, a feature both already have.
        padding = " " * self.longest
        padded = [padding + text.lower() + padding for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        row_starts = np.repeat(
            np.arange(len(texts)) << self.bits, [len(text) for text in padded]
        )
        features = np.zeros(len(texts) << self.bits, bool)
        ngram_hashes = np.zeros(len(code_points), np.uint32)
        for offset in range(self.longest):
            ngram_hashes = (
                ngram_hashes[: len(code_points) - offset] ^ code_points[offset:]
            ) * np.uint32(0x9E3779B1)
            features[
                row_starts[: len(ngram_hashes)]
                + (ngram_hashes >> np.uint32(32 - self.bits))
            ] = True
        return features.reshape(len(texts), -1).astype(np.float32)

    def project(
        self,
        texts: Sequence[str],
        matrix: np.ndarray,
        at_once: int = _WINDOW_BATCH_SIZE,
    ) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by `matrix`, in batches of `at_once`.

        The last column of `matrix` must be all ones. It counts n-grams for normalisation and is not returned.
        """
        products = np.concatenate(
            [self.presence(batch) @ matrix for batch in batched(texts, at_once)],
            dtype=float,
        )
        return products[:, :-1] / np.sqrt(np.maximum(products[:, -1:], 1))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size depends on the spectrum and the number of languages, not on the corpus.

    Weights are quantised to integer multiples of `unit`, so their sums are exact and scores do not depend on batching.
    """

    spectrum: Spectrum
    languages: tuple[str, ...]
    weights: np.ndarray
    unit: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its `score` in [0, 1], replacing any existing columns with those names.

        Only `text` is read. Texts that are null or contain no letters get `und` and a score of 0, as do all texts if
        the model has no languages. Ties are broken by language sort order.
        """
        prediction = self.verdict(docs.sparkSession)
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def verdict(self, spark: SparkSession) -> Column:
        """Return a struct column of `lang`, `score` (see `predict`) and `familiarity`, the sum of all scores."""
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(0.0)).cast(
            _PREDICTION_SCHEMA
        )
        if not self.languages:
            return undetermined
        model = broadcast(spark, self)
        fields = {
            "lang": pa.string(),
            "score": pa.float64(),
            "familiarity": pa.float64(),
        }

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def classify(texts: pa.Array) -> pa.Array:
            predictions = [
                pred
                for (block,) in iter_blocks(zip(texts.to_pylist()))
                for pred in model.value.classify(block)
            ]
            return pa.array(predictions, pa.struct(fields))

        return F.when(_has_letter(), classify(utf8("text"))).otherwise(undetermined)

    def classify(self, texts: Sequence[bytes]) -> list[tuple[str, float, float]]:
        """Return (top language, its score, sum of all scores) for each UTF-8 text, with scores clipped to [0, 1]."""
        windows_per_text = [
            self.spectrum.windows(text.decode(errors="replace")) for text in texts
        ]
        counts = np.array([len(windows) for windows in windows_per_text])
        scores = self.spectrum.project(
            [window for windows in windows_per_text for window in windows], self.weights
        )
        mean_scores = (
            np.add.reduceat(scores, np.cumsum(counts) - counts)
            * self.unit
            / counts[:, None]
        )
        top_languages = [self.languages[k] for k in mean_scores.argmax(axis=1)]
        return list(
            zip(
                top_languages,
                mean_scores.max(axis=1).clip(0, 1),
                mean_scores.sum(axis=1).clip(0, 1),
            )
        )


def fit_language_model(
    labelled: DataFrame,
    spectrum: Spectrum = Spectrum(),
    sample_per_language: int = 1000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit a model on (text, lang) rows, sampling up to `sample_per_language` distinct texts per language by hash.

    Only the `max_languages` labels with the most texts are used, which bounds the sample and model size. Rows with a
    null language or no letters are ignored. Landmarks are allocated equally across languages, with a minimum of two
    each even if the total exceeds `n_landmarks`.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    counts_df = labelled.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("n_texts")
    )
    counts = dict(
        counts_df.orderBy(F.desc("n_texts"), "lang").limit(max_languages).collect()
    )
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel(spectrum, (), np.empty(0), 0.0)

    examples = materialise_as_parquet(
        _build_training_examples(
            _sample_by_language(labelled, counts, sample_per_language), spectrum
        ),
        "language-examples",
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("example"), "example")
    )
    landmarks_per_language = max(
        n_landmarks // len(languages), _MIN_LANDMARKS_PER_LANGUAGE
    )
    landmarks_df = examples.withColumn("place", rank).filter(
        F.col("place") <= landmarks_per_language
    )
    landmarks = sorted({row.example for row in landmarks_df.collect()})

    gram, moments = _compute_normal_equations(examples, landmarks, languages, spectrum)
    basis = _build_landmark_basis(landmarks, spectrum)[:, :-1]
    penalty = ridge * (basis.T @ basis) + 1e-6 * np.eye(len(landmarks))
    weights = basis @ np.linalg.solve(gram + penalty, moments).astype(np.float32)
    # Keep every sum of weights within 2 ** 24, above which float32 cannot represent all integers exactly.
    unit = float(np.abs(weights).sum(axis=0).max()) / 2**23
    return LanguageModel(
        spectrum, languages, _append_ones_column(np.rint(weights / unit)), unit
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.35,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score` and is in `wanted`, if given.

    All input columns are preserved. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    scored_df = model.predict(docs.select("text", F.struct("*").alias("row")))
    is_allowed = F.col("lang_pred").isin(
        [lang for lang in wanted or model.languages if lang != UNDETERMINED]
    )
    return scored_df.filter(is_allowed & (F.col("score") >= min_score)).select("row.*")


def assign_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.75,
    min_familiarity: float = 0.35,
) -> DataFrame:
    """Keep rows whose text resembles the model's languages and set `lang`, preserving all other columns.

    `lang` is the prediction if it scores at least `min_score`, falling back to the existing label and then to `und`.
    An unknown language in an unfamiliar script is therefore dropped, while one written like the known languages is
    kept as `und`. If the model has no languages, only texts without letters are dropped.
    """
    scored_df = docs.select("text", F.struct("*").alias("row")).withColumn(
        "verdict", model.verdict(docs.sparkSession)
    )
    confident_lang = F.when(F.col("verdict.score") >= min_score, F.col("verdict.lang"))
    row = F.col("row").withField(
        "lang", F.coalesce(confident_lang, "row.lang", F.lit(UNDETERMINED))
    )
    is_familiar = (
        F.col("verdict.familiarity") >= min_familiarity
        if model.languages
        else _has_letter()
    )
    # Use inline because a filter would be pushed below the projection, scoring every text twice.
    return scored_df.select(F.inline(F.when(is_familiar, F.array(row))))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_by_language(
    labelled: DataFrame, counts: dict[str, int], size: int
) -> DataFrame:
    """Sample up to `size` texts per language, pre-filtering to slightly more to limit the rows shuffled and ranked."""
    rates = F.create_map(
        *(
            F.lit(x)
            for lang, count in counts.items()
            for x in (lang, (1.25 * size + 20) / count)
        )
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "text"), 11) / 2**53
    candidates_df = (
        labelled.withColumn("draw", uniform_hash)
        .filter(F.col("draw") < rates[F.col("lang")])
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates_df.withColumn("place", rank).filter(F.col("place") <= size)


def _build_training_examples(sample: DataFrame, spectrum: Spectrum) -> DataFrame:
    """Expand each text into its windows, whose weights sum to 1, plus a centred snippet with weight 1."""

    def generate_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lang, text_bytes, rank in rows:
            text = text_bytes.decode(errors="replace")
            snippet_length = _SNIPPET_CHARS >> rank % 4
            windows, start = (
                spectrum.windows(text),
                max(len(text) - snippet_length, 0) // 2,
            )
            yield from ((lang, window, 1 / len(windows)) for window in windows)
            yield lang, text[start : start + snippet_length], 1.0

    texts_df = sample.select("lang", utf8("text").alias("text"), "place")
    return map_rows(
        texts_df, generate_examples, "lang string, example string, weight double"
    )


def _compute_normal_equations(
    examples: DataFrame,
    landmarks: list[str],
    languages: tuple[str, ...],
    spectrum: Spectrum,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'WK and K'WY for the example-by-landmark kernel matrix K. Each task returns only its partial sums."""

    def compute_partial_sums(rows: Iterator[tuple]) -> Iterator[tuple]:
        basis = _build_landmark_basis(landmarks, spectrum)
        total = np.zeros((len(landmarks), len(landmarks) + len(languages)))
        for langs, texts, weights in iter_blocks(rows):
            kernels = spectrum.project(texts, basis, at_once=128)
            targets = np.eye(len(languages))[[languages.index(lang) for lang in langs]]
            total += (kernels.T * weights) @ np.hstack([kernels, targets])
        yield (total.tobytes(),)

    partition_id = F.pmod(F.hash("example"), F.lit(_FITTING_TASKS))
    partitioned_df = examples.repartitionById(
        _FITTING_TASKS, partition_id
    ).sortWithinPartitions(*examples.columns)
    partial_sums = map_rows(
        partitioned_df, compute_partial_sums, "sums binary"
    ).collect()
    total = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(landmarks), -1
    )
    return total[:, : len(landmarks)], total[:, len(landmarks) :]


def _build_landmark_basis(landmarks: list[str], spectrum: Spectrum) -> np.ndarray:
    """Return the landmarks' L2-normalised presence vectors as columns, plus the ones column for `Spectrum.project`."""
    features = spectrum.presence(landmarks)
    features /= np.sqrt(features.sum(axis=1, keepdims=True))
    return _append_ones_column(features.T)


def _append_ones_column(matrix: np.ndarray) -> np.ndarray:
    return np.hstack([matrix, np.ones((len(matrix), 1), np.float32)], dtype=np.float32)
