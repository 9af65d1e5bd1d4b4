"""Language identification for texts that may mix languages.

A word's script narrows its candidates to the languages that use that script. Each candidate is
scored on the word's hashed character n-grams. The Viterbi algorithm then labels the words with a
penalty for each language switch, producing contiguous spans instead of noisy per-word labels.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.scripts import NO_LETTER, NUM_SCRIPTS, script_numbers
from tillhouse.llm.texts import Words, chunks, map_texts, sanitize_text
from tillhouse.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_SIZE = 4
_BUCKETS = 1 << 16
# Weight of the cross-language mean when smoothing each language's n-gram probabilities.
_SMOOTHING = 0.01
# A language is considered to use a script if at least this fraction of its words do.
_SCRIPT_SHARE = 0.01
# Divided by the number of languages, this limits the bytes of text that a task scores at once.
_LATTICE_BYTES = 8 << 20
_CHUNK_BYTES = 2 << 20

_SPAN_TYPE = "struct<start:bigint,end:bigint,lang:string>"
_PREDICTION_SCHEMA = f"lang_pred string, score double, spans array<{_SPAN_TYPE}>"


@dataclass(frozen=True)
class LanguageModel:
    """Each language's n-gram bucket log probabilities and the scripts it is a candidate for."""

    languages: list[str]
    log_probabilities: np.ndarray
    is_candidate: np.ndarray

    def identify(
        self, documents: DataFrame, *, switch_penalty: float = 10.0
    ) -> DataFrame:
        """Add `lang_pred`, `score` and `spans` to every row, regardless of its id.

        `spans` lists the single-language spans as character offsets [start, end). `lang_pred` is
        the language with the most letters, with ties broken by name, and `score` is its fraction
        of the letters. Null texts and texts without letters get `und`, score 0 and no spans, as
        does every text if the model was trained on no languages.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        chunk_bytes = min(_CHUNK_BYTES, _LATTICE_BYTES // len(self.languages))
        prediction = map_texts(
            lambda texts: broadcast_model.value._judge(texts, switch_penalty),
            _PREDICTION_SCHEMA,
            chunk_bytes,
        )
        fields = {
            name: F.col("spans")[name] for name in ("lang_pred", "score", "spans")
        }
        return documents.withColumn("spans", prediction).withColumns(fields)

    def _word_scores(self, vocabulary: "_Vocabulary") -> np.ndarray:
        """Return a score matrix with a row per language and a column per distinct word."""
        scores = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        for buckets, word_idx in vocabulary.grams():
            for language_scores, log_probs in zip(scores, self.log_probabilities):
                language_scores += np.bincount(
                    word_idx, log_probs[buckets], len(vocabulary)
                )
        return np.where(
            self.is_candidate[:, vocabulary.scripts], scores / _MAX_NGRAM_SIZE, -np.inf
        )

    def _judge(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        words = Words(texts)
        vocabulary = _Vocabulary(words)
        scores = self._word_scores(vocabulary).take(vocabulary.numbers, axis=1)
        labels = viterbi_decode(scores, words.offsets, switch_penalty)

        text_idx = arrays.parent_indices(words.counts)
        languages = pa.array(self.languages)
        letter_counts = np.zeros((len(texts), len(languages)), np.int64)
        np.add.at(
            letter_counts.ravel(),
            text_idx * len(languages) + labels,
            vocabulary.letters[vocabulary.numbers],
        )
        is_known = letter_counts.any(axis=1) & (self.languages != [UNDETERMINED])
        predictions = pc.if_else(
            is_known, languages.take(letter_counts.argmax(axis=1)), UNDETERMINED
        )
        letter_fractions = (
            is_known
            * letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1)
        )

        boundaries = np.flatnonzero(
            np.diff(text_idx * len(languages) + labels, prepend=-1, append=-1)
        )
        span_starts, span_ends = (
            bound[is_known[text_idx[boundaries[:-1]]]]
            for bound in (boundaries[:-1], boundaries[1:])
        )
        char_offsets = map(
            words.code_points_before,
            (words.starts[span_starts], words.ends[span_ends - 1]),
        )
        spans = pa.StructArray.from_arrays(
            [*char_offsets, languages.take(labels[span_starts])],
            ["start", "end", "lang"],
        )
        spans_by_text = arrays.list_array(
            np.searchsorted(span_starts, words.offsets), spans
        )
        return pa.StructArray.from_arrays(
            [predictions, letter_fractions, spans_by_text],
            ["lang_pred", "score", "spans"],
        )


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram and script counts of every `text` whose `lang` is not null.

    Duplicate rows are counted each time. The model takes 256 KB per language regardless of corpus
    size. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = examples.where(F.col("lang").isNotNull()).select("lang", sanitize_text())
    language_rows = (
        labelled.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The examples have more than {MAX_LANGUAGES} languages")
    languages = [row.lang for row in language_rows] or [UNDETERMINED]

    language_idx = F.array_position(F.lit(languages), F.col("lang")) - 1
    totals = (
        labelled.select(language_idx.alias("language"), "text")
        .mapInArrow(_count_features, "cell bigint, count bigint")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS + NUM_SCRIPTS))
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    counts[:, _BUCKETS + NO_LETTER] = 0
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [_BUCKETS])
    )
    smoothed = ngram_freqs + _SMOOTHING * (ngram_freqs.mean(axis=0) + 1 / _BUCKETS)
    uses_script = script_freqs >= _SCRIPT_SHARE
    is_candidate = uses_script | ~uses_script.any(axis=0)
    return LanguageModel(languages, np.log(smoothed).astype(np.float32), is_candidate)


class _Vocabulary:
    """The distinct words of a chunk, with each word's letter count and first letter's script.

    `numbers` maps each word of the chunk to its vocabulary index.
    """

    def __init__(self, words: Words):
        encoded = words.strings().dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(encoded.dictionary), "", " "
        )
        code_points = np.frombuffer(
            "".join(padded.to_pandas()).encode("utf-32-le"), "<u4"
        )
        scripts = script_numbers()[code_points]
        self._word = arrays.parent_indices(pc.utf8_length(padded).to_numpy())
        self._points = np.where(scripts == NO_LETTER, 0, code_points).astype(np.uint64)

        letter_positions = np.flatnonzero(self._points)
        self.letters = np.bincount(self._word[letter_positions], minlength=len(padded))
        first_scripts = np.append(scripts[letter_positions], NO_LETTER)[
            arrays.sizes_to_offsets(self.letters)[:-1]
        ]
        self.scripts = np.where(self.letters > 0, first_scripts, NO_LETTER)

    def __len__(self) -> int:
        return len(self.letters)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the hash buckets and word indices of n-grams that contain a letter."""
        hashes = np.zeros_like(self._points)
        has_letter = np.zeros(len(self._points), bool)
        for offset in range(_MAX_NGRAM_SIZE):
            next_chars = self._points[offset:]
            hashes = arrays.splitmix64(hashes[: len(next_chars)] ^ next_chars)
            has_letter = has_letter[: len(next_chars)] | (next_chars > 0)
            valid_idx = np.flatnonzero(
                has_letter & (self._word[: len(next_chars)] == self._word[offset:])
            )
            yield hashes.view(np.int64)[valid_idx] & _BUCKETS - 1, self._word[valid_idx]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS + NUM_SCRIPTS))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            language_batch = batch.filter(pc.equal(batch["language"], language))
            for chunk in chunks([language_batch], _CHUNK_BYTES):
                vocabulary = _Vocabulary(Words(chunk["text"]))
                word_counts = np.bincount(vocabulary.numbers).astype(np.float64)
                counts[language][_BUCKETS:] += np.bincount(
                    vocabulary.scripts, word_counts, NUM_SCRIPTS
                )
                for buckets, word_idx in vocabulary.grams():
                    counts[language][:_BUCKETS] += np.bincount(
                        buckets, word_counts[word_idx], _BUCKETS
                    )
    for language, feature_counts in counts.items():
        nonzero_idx = np.flatnonzero(feature_counts)
        flat_idx = language * len(feature_counts) + nonzero_idx
        yield pa.record_batch(
            {"cell": flat_idx, "count": feature_counts[nonzero_idx].astype(np.int64)}
        )
