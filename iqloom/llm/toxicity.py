"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

No negative labels are required. The risk on non-toxic text is estimated as the risk on unlabelled text minus the
contribution of its toxic fraction. The estimate is constrained to be non-negative, because a negative value means
the model is overfitting.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from iqloom.llm.batches import to_list_array, parent_indices, run_starts
from iqloom.llm.frames import sample_texts, text_udf, with_struct_fields
from iqloom.llm.words import fold, hash_strings, split_words
from iqloom.sources.workspace import materialize


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for the toxicity model.

    Training samples at most `max_confirmed` toxic and `max_unlabelled` unlabelled documents by id. The features are
    the `max_words` words most over-represented in the toxic ones. `sparsity` is the L1 penalty on their weights, in
    units of one confirmed example's share of the risk. Each step masks a `dropout` fraction of the words, so that
    an insult which usually co-occurs with others still learns its own weight.
    """

    max_confirmed: int = 20_000
    max_unlabelled: int = 40_000
    max_words: int = 512
    steps: int = 400
    learning_rate: float = 0.2
    sparsity: float = 0.1
    dropout: float = 0.4
    seed: int = 42


class ToxicityModel(NamedTuple):
    """A logistic model over binary bag-of-words features. `words` holds the sorted word hashes."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    confirmed_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on confirmed toxic documents and unlabelled documents, of which a `prior` fraction is toxic.

    Both inputs need `doc_id` and `text` columns. Duplicate texts count once, and null texts are treated as empty.
    If either input is empty, or no word is discriminative, the model scores every text as `prior`.
    """

    @text_udf("array<long>")
    def hash_distinct_words(texts: pa.Array) -> pa.Array:
        return to_list_array(*_distinct_word_hashes(texts))

    def sample_examples(
        documents: DataFrame, sample_size: int, is_toxic: bool
    ) -> DataFrame:
        texts = sample_texts(documents, "doc_id", "text", sample_size)
        return texts.select(
            lit(is_toxic).alias("toxic"), hash_distinct_words("text").alias("words")
        )

    toxic_df = sample_examples(confirmed_df, config.max_confirmed, True)
    sample_df = materialize(
        toxic_df.union(sample_examples(unlabelled_df, config.max_unlabelled, False))
    )
    vocabulary = _select_discriminative_words(sample_df, config.max_words)
    prior_log_odds = float(np.log(max(prior, 1e-12) / max(1 - prior, 1e-12)))
    if not len(vocabulary):
        return ToxicityModel(vocabulary, np.zeros(0), prior_log_odds)
    features = expr(
        f"array_sort(filter(words, word -> word IN ({', '.join(f'{word}L' for word in vocabulary)})))"
    )
    # Collapse identical examples into one row with a count. Sort by hash so the order is independent of partitioning.
    counts_df = (
        sample_df.groupBy("toxic", features.alias("words"))
        .count()
        .withColumn("draw", xxhash64("toxic", "words"))
    )
    table = counts_df.toArrow().sort_by("draw")
    word_lists = table["words"].combine_chunks()
    rows = word_lists.value_parent_indices().to_numpy()
    columns = np.searchsorted(vocabulary, word_lists.flatten().to_numpy())
    params = minimise_risk(
        rows,
        columns,
        table["toxic"].to_numpy(),
        table["count"].to_numpy(),
        prior,
        config,
    )
    return ToxicityModel(vocabulary, params[:-1], float(params[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, based on the distinct words in the full `text`, regardless of position.

    A null or empty text gets the same score as any text with no vocabulary words. Rows are scored independently,
    including duplicates. Other columns are preserved, and an existing `toxicity` column is overwritten. Empty input
    returns an empty DataFrame.
    """

    @text_udf("double")
    def predict_toxicity(texts: pa.Array) -> np.ndarray:
        offsets, word_hashes = _distinct_word_hashes(texts, among=model.words)
        weights = model.weights[np.searchsorted(model.words, word_hashes)]
        return _sigmoid(
            model.bias + np.bincount(parent_indices(offsets), weights, len(texts))
        )

    return with_struct_fields(
        documents, struct(predict_toxicity("text").alias("toxicity"))
    )


def nnpu_risk_gradient(
    margins: np.ndarray, toxic_weights: np.ndarray, unlabelled_weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the non-negative risk estimator (sigmoid loss) with respect to each example's margin.

    `toxic_weights` covers the confirmed examples and sums to the prior; `unlabelled_weights` covers the rest and
    sums to 1. If the estimated risk on non-toxic text is negative, the gradient only pushes that term back up.
    """
    scores = _sigmoid(margins)
    clean_weights = unlabelled_weights - toxic_weights
    return (
        (
            clean_weights - toxic_weights
            if clean_weights @ scores >= 0
            else -clean_weights
        )
        * scores
        * (1 - scores)
    )


def minimise_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    is_toxic: np.ndarray,
    counts: np.ndarray,
    prior: float,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Minimise the risk with Adam and return the column weights of a sparse binary matrix, followed by the bias.

    Weights are clipped at zero, so no word can lower a text's toxicity.
    """
    toxic_weights = prior * counts * is_toxic / (counts @ is_toxic)
    unlabelled_weights = counts * ~is_toxic / (counts @ ~is_toxic)
    l1_penalty = config.sparsity * prior / (counts @ is_toxic)
    params, momentum, variance = np.zeros((3, columns.max() + 2))
    rng = np.random.default_rng(config.seed)
    for step in range(1, config.steps + 1):
        keep_mask = rng.random(len(params) - 1) >= config.dropout
        margins = params[-1] + np.bincount(
            rows, (params[:-1] * keep_mask)[columns], len(counts)
        )
        margin_grads = nnpu_risk_gradient(margins, toxic_weights, unlabelled_weights)
        gradient = np.append(
            (np.bincount(columns, margin_grads[rows]) + l1_penalty) * keep_mask,
            margin_grads.sum(),
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        params -= (
            config.learning_rate
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _select_discriminative_words(sample_df: DataFrame, max_words: int) -> np.ndarray:
    """Return the sorted hashes of the words most over-represented in toxic versus unlabelled texts, by z-score."""
    num_toxic, num_unlabelled = sample_df.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not num_toxic or not num_unlabelled:
        return np.zeros(0, np.int64)
    doc_freqs = sample_df.select("toxic", explode("words").alias("word")).groupBy(
        "word"
    )
    doc_freqs = doc_freqs.agg(
        count_if("toxic").alias("in_toxic"), count("*").alias("in_all")
    )
    rate_diff = (
        col("in_toxic") / num_toxic - (col("in_all") - col("in_toxic")) / num_unlabelled
    )
    ranked_df = doc_freqs.filter((col("in_toxic") > 1) & (rate_diff > 0)).orderBy(
        desc(rate_diff / sqrt("in_all")), "word"
    )
    return np.array(
        sorted(row.word for row in ranked_df.limit(max_words).collect()), np.int64
    )


def _distinct_word_hashes(
    texts: pa.Array, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of each text's distinct words, optionally restricted to the hashes in `among`."""
    tokenized = split_words(fold(texts))
    hashes = hash_strings(tokenized.vocabulary).view(np.int64)
    pairs = parent_indices(tokenized.bounds) << 32 | tokenized.codes
    pairs = np.sort(
        pairs if among is None else pairs[np.isin(hashes, among)[tokenized.codes]]
    )
    pairs = pairs[run_starts(pairs)]
    return (
        np.searchsorted(pairs, np.arange(len(texts) + 1) << 32),
        hashes[pairs & 0xFFFFFFFF],
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
