"""Language identification from averaged embeddings of hashed byte n-grams, with a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is
fitted on a bounded sample and then scores each full text within its partition, without a shuffle.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_extract_all,
    try_element_at,
    when,
    xxhash64,
)

from doortally.llm.arrays import (
    ODD_MULTIPLIER,
    sliding_uint64,
    flatten_binary_column,
    offsets_to_row_indices,
    run_offsets,
    chunk_texts,
)
from doortally.llm.corpus import configure_arrow_batch_size

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4, 5)
BUCKET_BITS = 17
PASSAGE_CHARS = 256

_LETTER = r"\p{L}"
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
_POSITIONS_PER_CHUNK = 2**15
_CALIBRATION_EXAMPLES = 4000


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over hashed byte n-grams.

    ``logits`` holds each bucket's embedding times the softmax weights, which commutes with averaging.
    The mean logits of a text with ``n`` n-gram positions are scaled by ``sharpness * n ** growth``, since
    longer texts provide more evidence. Softmax sums to 1 even for an unseen script, so probabilities are
    weighted by the fraction of the text's byte bigrams seen during fitting (``familiar``).
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0

    def probabilities(self, mean_logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _softmax(
            mean_logits * (self.sharpness * lengths[:, None] ** self.growth)
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each language for each text."""
        byte_windows, positions, offsets = _ngram_positions(texts)
        logit_sums = np.zeros((len(texts), len(self.languages)))
        row_indices = offsets_to_row_indices(offsets)
        seen_counts = np.zeros(len(texts))
        for start in range(0, len(positions), _POSITIONS_PER_CHUNK):
            chunk = slice(start, start + _POSITIONS_PER_CHUNK)
            windows, row_starts = (
                byte_windows[positions[chunk]],
                run_offsets(row_indices[chunk])[:-1],
            )
            logits = sum(
                self.logits.take(buckets, axis=0)
                for buckets in _hash_ngrams_to_buckets(windows)
            )
            logit_sums[row_indices[chunk][row_starts]] += np.add.reduceat(
                logits, row_starts, dtype=np.float64
            )
            seen_counts[row_indices[chunk][row_starts]] += np.add.reduceat(
                self.familiar[windows.astype(np.uint16)], row_starts, dtype=int
            )
        lengths = np.maximum(np.diff(offsets), 1)
        return (
            self.probabilities(
                logit_sums / (len(NGRAM_ORDERS) * lengths[:, None]), lengths
            )
            * (seen_counts / lengths)[:, None]
        )


def fit_language_model(
    docs: DataFrame,
    max_passages: int = 20_000,
    dimensions: int = 16,
    steps: int = 30_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Up to ``max_passages`` passages of ``PASSAGE_CHARS`` characters are sampled by hash from anywhere
    in the texts, with an equal quota per language. A tenth of the texts is held out to calibrate
    the probabilities. With no training data, the model predicts only ``und``.
    """
    sample = _sample_passages(docs, max_passages)
    seen_bigrams = np.zeros(2**16, bool)
    if not len(sample):
        return LanguageModel(
            (UNDETERMINED,), np.zeros((2**BUCKET_BITS, 1), np.float32), seen_bigrams
        )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    byte_windows, positions, offsets = _ngram_positions(
        sample["passage"].combine_chunks()
    )
    passages = np.split(byte_windows[positions], offsets[1:-1])
    seen_bigrams[byte_windows[positions].astype(np.uint16)] = True
    is_holdout = sample["held_back"].to_numpy()
    is_holdout = is_holdout & np.isin(labels, labels[~is_holdout])

    rng = np.random.default_rng(seed)
    sample_indices = rng.choice(
        np.flatnonzero(~is_holdout), min(steps, 2000 + 20 * len(passages))
    )
    logits = _train_sgd(
        passages, labels, sample_indices, (dimensions, len(languages)), rng
    )
    model = LanguageModel(tuple(languages), logits, seen_bigrams)
    if not is_holdout.any():
        return model
    sample_indices = rng.choice(np.flatnonzero(is_holdout), _CALIBRATION_EXAMPLES)
    return _calibrate(
        model,
        [_sample_excerpt(passages[i], rng) for i in sample_indices],
        labels[sample_indices],
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, based only on ``text``.

    A text is rejected if its top probability is below ``min_score``. Null texts and texts without
    letters are labelled ``und`` with score 0. Ties between languages are broken alphabetically.
    All rows are kept, including duplicates and rows without an id, and other columns pass through.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("struct<best: int, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        probs = np.concatenate(
            [local_model.predict(chunk) for chunk in chunk_texts(texts)]
        )
        return pa.StructArray.from_arrays(
            [probs.argmax(1).astype(np.int32), probs.max(1)], ["best", "score"]
        )

    has_letters = coalesce(col("text").rlike(_LETTER), lit(False))
    language = when(
        has_letters, get(lit(list(model.languages)), col("score.best"))
    ).otherwise(UNDETERMINED)
    score = when(has_letters, col("score.score")).otherwise(0.0)
    is_rejected = (language == UNDETERMINED) | (score < min_score)
    predictions = docs.withColumn("score", predict_language("text"))
    return predictions.withColumns(
        {"lang_pred": language, "score": score, "rejected": is_rejected}
    )


def _sample_passages(docs: DataFrame, max_passages: int) -> pa.Table:
    labelled = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    sample_key = pmod(xxhash64("text"), lit(2**40)) / 2**40
    passage_count = F.sum(ceil(octet_length("text") / PASSAGE_CHARS))
    lang_stats = (
        labelled.groupBy("lang").agg(passage_count, F.min(sample_key)).collect()
    )
    rates = {
        lang: max(max_passages / len(lang_stats) / count, min_key)
        for lang, count, min_key in lang_stats
    }
    rate_by_lang = map_from_arrays(
        lit(list(rates)).cast("array<string>"), lit(list(rates.values()))
    )
    passages = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    is_holdout = pmod(xxhash64("text"), lit(10)) == 0
    return (
        labelled.filter(sample_key <= try_element_at(rate_by_lang, col("lang")))
        .select("lang", is_holdout.alias("held_back"), passages.alias("passages"))
        .select("lang", "held_back", explode_outer("passages").alias("passage"))
        .filter(col("passage").rlike(_LETTER))
        .distinct()
        .orderBy(xxhash64("passage", "lang", "held_back"))
        .limit(max_passages)
        .toArrow()
    )


def _ngram_positions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 8-byte window at each position, the n-gram start positions, and their offsets per text.

    Non-letter ASCII is replaced with spaces, and each text is padded so n-grams do not cross text boundaries.
    """
    prefix, suffix, separator = (
        pa.scalar(pad, texts.type) for pad in (" ", " " * max(NGRAM_ORDERS), "")
    )
    data, offsets = flatten_binary_column(
        pc.binary_join_element_wise(prefix, texts.fill_null(""), suffix, separator)
    )
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    positions = np.flatnonzero((letters[:-1] != 32) | (letters[1:] != 32))
    return sliding_uint64(letters), positions, positions.searchsorted(offsets)


def _hash_ngrams_to_buckets(byte_windows: np.ndarray) -> list[np.ndarray]:
    hashes_by_order = (
        (byte_windows & (2 ** (8 * order) - 1)) * ODD_MULTIPLIER
        for order in NGRAM_ORDERS
    )
    return [(hashes >> (64 - BUCKET_BITS)).view(np.int64) for hashes in hashes_by_order]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_excerpt(passage: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the hash buckets of a random span of 8 or more positions, so training also covers short texts."""
    length_exponent, start_fraction = rng.random(2)
    length = min(len(passage), int(8 * (PASSAGE_CHARS / 8) ** length_exponent))
    start = int(start_fraction * (len(passage) - length + 1))
    return np.concatenate(_hash_ngrams_to_buckets(passage[start : start + length]))


def _train_sgd(
    passages: list[np.ndarray],
    labels: np.ndarray,
    sample_indices: np.ndarray,
    shape: tuple[int, int],
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimize cross-entropy with SGD, one excerpt per step, decaying the learning rate linearly to 0."""
    embeddings = np.zeros((2**BUCKET_BITS, shape[0]), np.float32)
    weights = rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    for step, index in enumerate(sample_indices):
        learning_rate = 1 - step / len(sample_indices)
        buckets, counts = np.unique(
            _sample_excerpt(passages[index], rng), return_counts=True
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        bucket_embeddings = embeddings[buckets]
        hidden = frequencies @ bucket_embeddings
        error = _softmax(hidden @ weights)
        error[labels[index]] -= 1
        # Each embedding gets a small fraction of the gradient, so it needs a much higher learning rate than the weights.
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, 30 * learning_rate * (weights @ error)
        )
        weights -= np.outer(0.01 * learning_rate * hidden, error)
    return embeddings @ weights


def _calibrate(
    model: LanguageModel, excerpts: list[np.ndarray], labels: np.ndarray
) -> LanguageModel:
    mean_logits = np.array(
        [model.logits[buckets].mean(axis=0) for buckets in excerpts], np.float64
    )
    lengths = np.array([len(buckets) // len(NGRAM_ORDERS) for buckets in excerpts])

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(mean_logits, lengths)[
                np.arange(len(labels)), labels
            ]
            + 1e-6
        ).mean()

    param_grid = product(
        np.geomspace(0.02, 4, 24).tolist(), (0.0, 0.25, 0.5, 0.75, 1.0)
    )
    return min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in param_grid
        ),
        key=log_loss,
    )
