"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. An n-gram is encoded by rotating each letter
vector by its position and binding them (element-wise product). A text's profile bundles (sums) its
n-gram vectors, and a language's prototype bundles the profiles of its texts. The predicted language
is the one whose prototype has the highest cosine similarity to the text's profile.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode, struct

from downrange.llm.arrays import (
    GOLDEN_GAMMA,
    to_struct_array,
    iter_blocks,
    mix64,
    lengths_to_offsets,
    iter_slices,
    to_utf8_bytes,
)
from downrange.llm.frames import with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_BLOCK_BYTES, _ROW_BYTES = 192 << 10, 2 << 10
_GRAMS_BOUND_AT_ONCE = 1 << 15
_GRAMS_ADDED_AT_ONCE = 256
_SPACE = ord(" ")


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as hyperdimensional profiles. `dimensions` must be a multiple of 64."""

    dimensions: int = 2048
    n: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64 or self.n < 1:
            raise ValueError(
                "dimensions must be a positive multiple of 64, and n at least 1"
            )

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams of `texts` as code points, and their weights in each text.

        A weight is the square root of the n-gram's relative frequency. This stops frequent words
        from dominating a profile and long texts from outweighing short ones in a prototype.
        """
        letters, offsets = _normalize_letters(texts, self.n)
        count = max(len(letters) - self.n + 1, 0)
        hashes = letters[:count].astype(np.uint64)
        for position in range(1, self.n):
            hashes *= GOLDEN_GAMMA
            hashes += letters[position : position + count]
        text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        starts = np.flatnonzero(text_idx[:count] == text_idx[self.n - 1 :])
        encoded = pa.array(hashes[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)
        start_by_id = np.empty(vocab_size, np.int64)
        start_by_id[ngram_ids] = starts
        ngrams = letters[start_by_id[:, None] + np.arange(self.n)]
        counts = np.bincount(
            text_idx[starts] * vocab_size + ngram_ids, minlength=len(texts) * vocab_size
        )
        counts = counts.reshape(len(texts), vocab_size).astype(np.float32)
        counts[:, (ngrams == _SPACE).all(axis=1)] = 0
        return ngrams, np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        )

    def bundle(self, ngrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the n-gram vectors for each row of `weights`."""
        negative_sums = np.zeros((len(weights), self.dimensions), np.float32)
        for batch in iter_slices(len(ngrams), _GRAMS_BOUND_AT_ONCE):
            bits = self.bind(ngrams[batch])
            batch_weights = weights[:, batch]
            for chunk in iter_slices(len(bits), _GRAMS_ADDED_AT_ONCE):
                negative_sums += batch_weights[:, chunk] @ np.unpackbits(
                    bits[chunk], axis=1
                ).astype(np.float32)
        return weights.sum(axis=1, keepdims=True) - 2 * negative_sums

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's bit-packed vector. A set bit is -1, so XOR is multiplication."""
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        seeds = mix64(alphabet.astype(np.int64) + (self.seed << 32))
        vectors = mix64(
            seeds[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )
        vectors = vectors.astype("<u8").view(np.uint8)
        ngram_vectors = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for position, letters in enumerate(letter_ids.reshape(ngrams.shape).T):
            ngram_vectors ^= np.roll(vectors, position, axis=1)[letters]
        return ngram_vectors


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one L2-normalized prototype per entry of `languages`, in order."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        profiles = _l2_normalize_rows(self.encoder.bundle(*self.encoder.weigh(texts)))
        undetermined_scores = np.where(profiles.any(axis=1), -np.inf, 0)
        similarities = np.column_stack(
            (undetermined_scores, profiles @ self.prototypes.T)
        )
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                similarities.argmax(axis=1)
            ),
            score=similarities.max(axis=1).clip(0, 1).round(4),
        )


def train_language_model(
    labelled_df: DataFrame, encoder: Encoder = Encoder()
) -> LanguageModel:
    """Train one prototype per language from the `text` and `lang` columns.

    Rows with no label or no letters are ignored, and duplicate rows count every time. Each task
    emits one partial sum per language, so imbalanced labels do not skew the shuffle. More than
    `MAX_LANGUAGES` labels raise `ValueError`, which bounds the size of the broadcast model.
    """

    def sum_partition_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(encoder.dimensions))
        for block in iter_blocks(batches, _BLOCK_BYTES, _ROW_BYTES):
            ngrams, weights = encoder.weigh(block["text"])
            labels = block["lang"].dictionary_encode()
            one_hot = (
                np.arange(len(labels.dictionary))[:, None] == labels.indices.to_numpy()
            )
            profiles = encoder.bundle(ngrams, one_hot.astype(np.float32) @ weights)
            for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                if profile.any():
                    sums[language] += profile
            _validate_language_count(len(sums))
        if sums:
            yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})

    examples = labelled_df.select("text", col("lang").cast("string")).dropna()
    totals = (
        examples.mapInArrow(
            sum_partition_profiles, "lang string, profile array<double>"
        )
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit((MAX_LANGUAGES + 1) * encoder.dimensions)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    languages = tuple(totals["lang"].unique().to_pylist())
    _validate_language_count(len(languages))
    prototypes = totals["value"].to_numpy().reshape(len(languages), encoder.dimensions)
    return LanguageModel(encoder, languages, _l2_normalize_rows(prototypes))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` in [0, 1], based only on each row's full `text`.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    has no languages. Ties are broken by language name in ascending order.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.05,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows predicted to be in `languages` (default: any trained language).

    Texts with no letters or a score below `min_score` are dropped. The default threshold is about
    what an unrelated text scores by chance in 2048 dimensions. A model with no languages cannot
    classify texts, so it drops only those with no letters.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = docs.select(
        struct("*").alias("row"), _predict_language(model).alias("found")
    )
    is_allowed = col("found.lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return predictions.where(is_allowed & (col("found.score") >= min_score)).select(
        "row.*"
    )


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(model.predict, iter_blocks(batches, _BLOCK_BYTES, _ROW_BYTES))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in filters on its result.
    return predict.asNondeterministic()("text")


def _normalize_letters(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points, with one space around each word, and the text offsets.

    Each text is padded with enough trailing spaces for a single letter to form an n-gram.
    """
    pad_length = max(n - 2, 1)
    padded = [
        f" {text.decode(errors='replace').lower()}{' ' * pad_length}"
        for text in to_utf8_bytes(texts)
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(
        np.arange(code_points.max() + 1, dtype="<u4").view("<U1")
    )[code_points]
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = True
    keep_mask[offsets[1:, None] - np.arange(1, pad_length)] = True
    keep_idx = np.flatnonzero(keep_mask)
    return np.where(is_letter, code_points, _SPACE)[keep_idx], np.searchsorted(
        keep_idx, offsets
    )


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _validate_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang holds more than {MAX_LANGUAGES} different labels"
        )
