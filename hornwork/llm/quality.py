"""A k-nearest-neighbours classifier for document quality.

Latent semantic analysis embeds texts as low-dimensional vectors. The labelled examples' vectors
are broadcast and each document is compared with all of them in blocks, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.llm.kernels import with_text_columns
from hornwork.llm.text_terms import N_TERMS, compute_term_vectors

# Unit vectors are quantized to integer multiples of 1 / _QUANTIZATION_SCALE. Their dot products are
# then exact in single precision, so scores do not depend on how documents are split into blocks.
_QUANTIZATION_SCALE = 4000
_BLOCK_ROWS = 256
_POWER_ITERATIONS = 8


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model. ``projection`` maps terms to the latent space of the labelled ``examples``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def scores(self, texts: Sequence[bytes], n_neighbours: int) -> np.ndarray:
        """Return the mean label of each text's nearest examples, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = _project_to_latent(compute_term_vectors(texts), self.projection)
        return np.concatenate(
            [self._vote(block, n_neighbours) for block in _split_row_blocks(vectors)]
        )

    def _vote(self, vectors: np.ndarray, n_neighbours: int) -> np.ndarray:
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - n_neighbours, 0)
        cutoff = np.partition(similarities, kth, axis=1)[:, [kth]]
        row_idx, example_idx = np.nonzero(similarities >= np.maximum(cutoff, 1))
        weights = similarities[row_idx, example_idx]
        weight_sums = np.bincount(row_idx, weights, len(vectors))
        votes = np.bincount(row_idx, weights * self.labels[example_idx], len(vectors))
        return np.where(
            weight_sums > 0, votes / np.maximum(weight_sums, 1), self.labels.mean()
        )


def train_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8192,
    dimensions: int = 64,
) -> NeighbourModel:
    """Fit the latent space on the ``(doc_id, text)`` rows labelled 1 or 0 in ``labels``.

    At most ``max_examples`` rows are sampled by id hash, which bounds both the training cost and
    the broadcast size. Rows with a null id or no label are ignored. Multiple labels for an id are
    averaged, and multiple texts for an id are deduplicated to one.
    """
    mean_labels = (
        labels.where(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg((F.col(label_col).cast("int") == 1).cast("int")).alias("label"))
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    ordered_labels = mean_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(*sample_order)
    texts = docs.select("doc_id", "text").join(
        F.broadcast(ordered_labels.limit(max_examples)), "doc_id"
    )
    sample = (
        with_text_columns(texts, _serialize_term_vectors, "terms binary")
        .groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    term_matrix = np.frombuffer(
        b"".join(sample["terms"].to_pylist()), np.float16
    ).reshape(-1, N_TERMS)
    projection = _fit_projection(term_matrix, dimensions)
    examples = np.vstack(
        [
            _project_to_latent(block, projection)
            for block in _split_row_blocks(term_matrix)
        ]
    )
    return NeighbourModel(projection, examples, sample["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: NeighbourModel, n_neighbours: int = 7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``) based on ``text``.

    Examples tied with the last of the ``n_neighbours`` also vote. A null or empty text has no
    neighbours and gets the mean label, and a model without examples returns 0.5. Long texts are not
    truncated. Each row is scored independently on its text, so ids and duplicate rows have no
    effect. Other columns are preserved unless they share a name with an output column. Empty input
    produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        scores = NeighbourModel(**broadcast_model.value).scores(texts, n_neighbours)
        return scores, (scores >= 0.5).astype(np.int32)

    return with_text_columns(docs, score_batch, "score double, predicted int")


def _serialize_term_vectors(texts: Sequence[bytes]) -> tuple[list[bytes]]:
    return ([row.tobytes() for row in compute_term_vectors(texts).astype(np.float16)],)


def _fit_projection(term_matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a basis of the top right singular vectors, scaled by inverse document frequency."""
    idf = 1 + np.log(
        (1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0))
    )
    basis = np.random.default_rng(0).standard_normal(
        (N_TERMS, min(dimensions, len(term_matrix)))
    )
    for _ in range(_POWER_ITERATIONS):
        tfidf_blocks = (block * idf for block in _split_row_blocks(term_matrix))
        basis = np.linalg.qr(sum(block.T @ (block @ basis) for block in tfidf_blocks)).Q
    return idf[:, None] * basis


def _project_to_latent(term_matrix: np.ndarray, projection: np.ndarray) -> np.ndarray:
    vectors = term_matrix @ projection
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.rint(
        _QUANTIZATION_SCALE * vectors / np.where(norms > 0, norms, 1)
    ).astype(np.float32)


def _split_row_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    return np.split(matrix, range(_BLOCK_ROWS, len(matrix), _BLOCK_ROWS))
