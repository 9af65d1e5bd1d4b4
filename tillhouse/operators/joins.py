"""Joins between large, possibly skewed fact tables and dimensions of unknown size."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillhouse import scratch
from tillhouse.operators.partitions import get_shuffle_partitions

_WORD_BYTES = 8
# Bloom filter sizing: keys per 64-bit word, and a 16 MB cap beyond which false positives increase.
_KEYS_PER_WORD, _MOST_FILTER_WORDS = 4, 1 << 21


class Dimension:
    """A dimension table that is checkpointed and sized once for reuse across joins.

    It is broadcast if its estimated size is within `spark.sql.autoBroadcastJoinThreshold`, which
    avoids shuffling the facts. Larger dimensions use a shuffle join with hot keys salted.
    """

    def __init__(self, rows: DataFrame):
        self.rows = scratch.checkpoint(rows)
        row_bytes = sum(
            _estimate_size_bytes(F.col(field.name), field.dataType)
            for field in rows.schema
        )
        self.count, size_bytes = self.rows.agg(F.count("*"), F.sum(row_bytes)).first()
        self.is_small = (size_bytes or 0) <= get_broadcast_threshold(rows.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the rows with a broadcast or merge hint, for joining to facts with unique keys."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def attach(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `facts` to this dimension; `how` is `inner`, `left`, `semi` or `anti`."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), list(keys), how)
        return SkewedKeys(facts, keys).join(facts, self.rows, how)

    def attach_to_few(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join like `attach`, optimized for facts with no hot keys and a low match rate.

        Only facts that pass a Bloom filter on the join keys are shuffled. The rest cannot match
        and bypass the join.
        """
        if self.is_small:
            return self.attach(facts, keys, how)
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(self.rows.schema[key].dataType) for key in keys)
        )
        word_index = F.pmod(
            key_hash, F.lit(min(self.count // _KEYS_PER_WORD + 1, _MOST_FILTER_WORDS))
        )
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63) for shift in (40, 46, 52, 58)
        )
        one = F.lit(1).cast("bigint")
        bit_mask = reduce(
            lambda acc, bit: acc.bitwiseOR(bit),
            (
                F.call_function("shiftleft", one, position.cast("int"))
                for position in bit_positions
            ),
        )
        words = self.rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        bloom = F.broadcast(scratch.checkpoint(words))
        might_match = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(bit_mask) == bit_mask
        )
        joined = facts.join(bloom, might_match, "semi").join(
            self.hinted(), list(keys), how
        )
        if how in ("inner", "semi"):
            return joined
        return joined.unionByName(
            facts.join(bloom, might_match, "anti"), allowMissingColumns=True
        )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a single-use `Dimension`."""
    return Dimension(dimension).attach(facts, keys, how)


class SkewedKeys:
    """The hot keys of a DataFrame and the number of salt buckets for each.

    A key is hot if it has more than half the rows of an average shuffle partition. There are fewer
    than two such keys per shuffle partition, so they can always be broadcast.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        total_buckets = 2 * get_shuffle_partitions(rows.sparkSession)
        key_counts = rows.groupBy(F.xxhash64(*keys).alias("_key")).count()
        total_rows = key_counts.agg(F.sum("count")).scalar()
        salt_buckets = (
            F.ceil(F.col("count") / total_rows * total_buckets)
            .cast("int")
            .alias("_ways")
        )
        self._hot = F.broadcast(
            scratch.checkpoint(
                key_counts.select("_key", salt_buckets).filter("_ways > 1")
            )
        )

    def salt(self, rows: DataFrame, salt_source: Column) -> DataFrame:
        """Add the key hash `_key`, bucket count `_ways` and `_salt` (`salt_source` mod `_ways`)."""
        return self._with_ways(rows).withColumn("_salt", F.pmod(salt_source, "_ways"))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those with a hot key and the rest."""
        is_hot = F.xxhash64(*self._keys) == F.col("_key")
        return rows.join(self._hot, is_hot, "semi"), rows.join(
            self._hot, is_hot, "anti"
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per `_salt` value of its key."""
        salt = F.expr("explode(sequence(0, _ways - 1))")
        return self._with_ways(rows).withColumn("_salt", salt).drop("_key", "_ways")

    def join(
        self, facts: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted sort-merge join that distributes each hot key across its salt buckets.

        The salt is a hash of the fact row and its source partition ID. This spreads even exact
        duplicates and, unlike a random salt, is deterministic across task retries.
        """
        salted = self.salt(
            facts, F.hash(F.spark_partition_id(), *_get_hashable_columns(facts))
        )
        replicated = self.replicate(dimension).hint("merge")
        return salted.join(replicated, [*self._keys, "_salt"], how).drop(
            "_key", "_ways", "_salt"
        )

    def _with_ways(self, rows: DataFrame) -> DataFrame:
        joined = rows.withColumn("_key", F.xxhash64(*self._keys)).join(
            self._hot, "_key", "left"
        )
        return joined.fillna(1, "_ways")


def _get_hashable_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _estimate_size_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's uncompressed size as one word plus any variable-length content."""
    if isinstance(dtype, (StringType, BinaryType)):
        content_bytes = F.octet_length(value)
    elif isinstance(dtype, StructType):
        content_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        content_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_size_bytes(x, dtype.elementType),
        )
    else:
        return F.lit(_WORD_BYTES)
    return F.coalesce(content_bytes, F.lit(0)) + _WORD_BYTES
