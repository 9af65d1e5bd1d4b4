"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve their input
columns. Null texts, null ids and duplicate rows are handled as documented by each operator, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm import jobs
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.substring_dedup import remove_duplicate_passages
from tillhouse.llm.tables import read_corpus_table
from tillhouse.llm.texts import WHITE_SPACE


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter `docs` with a quality classifier trained on the documents and labels in `sf_dir`."""
    return jobs.train_quality_model(spark, sf_dir).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, update `n_chars`, and drop emptied documents."""
    # Make the name longer than any existing column name to avoid a collision.
    spans_col = "spans" + "_" * max(map(len, docs.columns))
    has_removed_spans = F.size(spans_col) > 0
    deduped_df = remove_duplicate_passages(docs, spans_column=spans_col).filter(
        ~(has_removed_spans & F.col("text").rlike(rf"\A{WHITE_SPACE}*\z"))
    )
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        n_chars = F.when(has_removed_spans, F.length("text")).otherwise(
            F.col("n_chars")
        )
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of up to 2,048 tokens."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet under `spark.checkpoint.dir` and read back, so losing
    an executor never triggers recomputation of earlier stages.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.stage(stage(spark, docs, sf_dir))
    return docs
