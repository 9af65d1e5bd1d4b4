"""Rank-ordered byte-level BPE merges, implemented as a fold with Spark's higher-order functions."""

import base64
import json
import zlib
from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

Ranks = Mapping[bytes, int]


class MergeExpressionBuilder:
    """Builds the expression that encodes one word.

    A word's tokens are stored in one byte array as fixed-width codes: a space and the zero-padded
    id. Each step of the fold looks up all adjacent pairs in a literal rank map, then uses `replace`
    to merge every occurrence of the pair with the lowest rank, left to right. A long run of
    repeated tokens therefore takes only a few steps.
    """

    def __init__(self, ranks: Ranks):
        self._digits = len(str(max(ranks.values())))
        self._width = self._digits + 1
        self._most_merges = len(ranks)
        codes = {token: f" {rank:0{self._digits}}" for token, rank in ranks.items()}
        # The top eight bits of a single byte's CRC-32 identify it uniquely and are cheap to compute.
        byte_tokens = sorted((bytes([byte]) for byte in range(256)), key=zlib.crc32)
        self._byte_codes = _json_literal(
            [codes[byte] for byte in byte_tokens], "array<string>"
        )

        # Spark map lookups are linear scans, so split the rank map into buckets by checksum.
        self._buckets = 1 << len(ranks).bit_length() - 1
        buckets = [{} for _ in range(self._buckets)]
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
            if len(token) > 1:
                pair = "".join(codes[part] for part in _find_merge_pair(token, ranks))
                buckets[zlib.crc32(pair.encode()) % self._buckets][pair] = rank << 32
        self._rank_map = _json_literal(buckets, "array<map<string,bigint>>")

    def encode_word(self, word: Column) -> Column:
        """Encode a non-empty word as little-endian 32-bit token ids."""
        positions = F.sequence(F.lit(1), F.length(word))
        codes = F.transform(
            positions, lambda pos: self._byte_code(F.substring(word, pos, 1))
        )
        initial_state = self._with_best_pair(concat_binary(codes))
        steps = F.sequence(F.lit(1), F.least(F.length(word), F.lit(self._most_merges)))
        return F.aggregate(
            steps, initial_state, lambda state, _: self._merge(state), self._ids
        )

    def _byte_code(self, byte: Column) -> Column:
        return self._byte_codes[F.shiftright(F.crc32(byte), 24)]

    def _places(self, codes: Column) -> Column:
        return F.sequence(F.lit(1), F.length(codes), F.lit(self._width))

    def _with_best_pair(self, tokens: Column) -> Column:
        """Build the fold state: `codes`, and the `best` pair's bit-packed rank and position."""

        def rank_pair(codes: Column, pos: Column) -> Column:
            pair = F.substring(codes, pos, 2 * self._width)
            bucket = self._rank_map[F.crc32(pair).bitwiseAND(self._buckets - 1)]
            return bucket[pair.cast("string")].bitwiseOR(pos)

        def build_state(codes: Column) -> Column:
            best = F.array_min(
                F.transform(self._places(codes), lambda pos: rank_pair(codes, pos))
            )
            return F.struct(codes.alias("codes"), best.alias("best"))

        return let(tokens, build_state)

    def _merge(self, state: Column) -> Column:
        codes, best = state["codes"], state["best"]
        pair = F.substring(
            codes, best.bitwiseAND(2**31 - 1).cast("int"), 2 * self._width
        )
        padded_id = F.lpad(F.shiftright(best, 32).cast("string"), self._digits, "0")
        merged = F.replace(
            codes.cast("string"), pair.cast("string"), F.concat(F.lit(" "), padded_id)
        )
        return F.when(best.isNull(), state).otherwise(
            self._with_best_pair(merged.cast("binary"))
        )

    def _ids(self, state: Column) -> Column:
        codes = state["codes"]
        byte_lookup = _json_literal(
            [base64.b64encode(bytes([n])).decode() for n in range(256)], "array<binary>"
        )
        token_ids = F.transform(
            self._places(codes),
            lambda pos: F.substring(codes, pos, self._width).cast("string").cast("int"),
        )

        def to_little_endian(token_id: Column) -> Column:
            return F.concat(
                *(
                    byte_lookup[F.shiftright(token_id, 8 * n).bitwiseAND(255)]
                    for n in range(4)
                )
            )

        return concat_binary(F.transform(token_ids, to_little_endian))


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. The casts to and from string preserve every byte."""
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _find_merge_pair(token: bytes, ranks: Ranks) -> list[bytes]:
    """Find the two tokens that merge into `token` by applying earlier merges to its bytes."""
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(
                f"The token {token!r} is no merge of two tokens that rank before it"
            )
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def _json_literal(value: object, sql_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), sql_type)
