"""Document quality classifier: a small calibrated MLP over pooled random-indexing vectors."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.network import MLPClassifier, fit_mlp
from tillhouse.llm.random_indexing import POOLED_SIZE, fit_context_vectors, pool_vectors
from tillhouse.llm.texts import map_texts

THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Scores documents using only their text. Null, empty and blank texts get the same score."""

    vectors: Broadcast
    network: MLPClassifier

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Add `score` (probability of good quality) and `predicted` (0 or 1) columns."""
        scored_df = documents_df.withColumn("score", self._probability())
        return scored_df.withColumn(
            "predicted", (F.col("score") >= THRESHOLD).cast("int")
        )

    def keep_good(
        self, documents_df: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return rows scoring at least `threshold`, including duplicates and rows with null ids."""
        return documents_df.filter(self._probability() >= threshold)

    def _probability(self) -> Column:
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(pool_vectors(texts, self.vectors.value))
            )

        return map_texts(predict_proba, "double")


def fit_quality_model(
    documents_df: DataFrame, labels_df: DataFrame, *, max_examples: int = 40_000
) -> QualityModel:
    """Fit word vectors on all documents and train the classifier on the labelled ones.

    `labels_df` has `doc_id` and `quality` (1 for good, 0 for bad). Other labels and null ids are
    ignored; duplicate ids are reduced to one example with the minimum label. Training uses at most
    `max_examples` documents, sampled by id hash. With no training examples, every score is 0.5.
    """
    vectors = documents_df.sparkSession.sparkContext.broadcast(
        fit_context_vectors(documents_df)
    )
    sample_key = F.xxhash64("doc_id").alias("draw")
    sampled_labels_df = (
        labels_df.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .join(documents_df.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    features_col = map_texts(
        lambda texts: arrays.matrix_to_list_array(pool_vectors(texts, vectors.value)),
        "array<float>",
    )
    examples = (
        documents_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select(sample_key, "label", features_col.alias("features"))
        .groupBy("draw", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = pc.list_flatten(examples["features"]).to_numpy().reshape(-1, POOLED_SIZE)
    return QualityModel(vectors, fit_mlp(features, examples["label"].to_numpy()))
