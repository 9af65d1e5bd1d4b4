"""Read corpus tables, each stored as a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.tables import resolve_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings`, `pages`, `captures` or `url_list`.

    The schema is inferred from the files so that all of the corpus's columns are preserved.
    """
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))
