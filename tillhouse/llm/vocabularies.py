"""Locate and read pretrained tokenizer files."""

import os

from pyspark.sql import SparkSession

from tillhouse.files import Location


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a text file given a URI, a local path, or a file name in `$TOKENIZER_DIR`.

    The file is read only on the driver, so executors do not need a copy.
    """
    if "/" not in path:
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    return Location(
        spark, path if ":/" in path else f"file:{os.path.abspath(path)}"
    ).read_text()
