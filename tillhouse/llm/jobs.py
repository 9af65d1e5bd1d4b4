"""Jobs that apply a corpus operator to a whole table and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm import bpe, exact_dedup, search, simhash, warc
from tillhouse.llm.language import fit_language_model
from tillhouse.llm.packing import pack_sequences
from tillhouse.llm.passages import PassageMatchRule
from tillhouse.llm.pieces import split_into_pieces
from tillhouse.llm.quality import QualityModel, fit_quality_model
from tillhouse.llm.substring_dedup import remove_duplicate_passages
from tillhouse.llm.tables import read_corpus_table
from tillhouse.llm.url_filter import apply_url_rules
from tillhouse.llm.vocabularies import read_vocabulary
from tillhouse.operators.partitions import ensure_min_parallelism

SEQUENCE_TOKENS = 2048
_WORD_TOKENIZER = "word_bpe_49k.json"
_END_OF_DOCUMENT = 0


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each row of `captures` against the `url_list` rules in effect at fetch time."""
    captures, rules = (
        read_corpus_table(spark, data_dir, t) for t in ("captures", "url_list")
    )
    return apply_url_rules(captures, rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. Labels of the `held_out` third are not used in training."""
    scored = train_quality_model(spark, data_dir).score(_read_texts(spark, data_dir))
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and select one to keep per group."""
    texts = _read_texts(spark, data_dir)
    digests = texts.select(
        "doc_id", F.sha2(exact_dedup.normalised_bytes(), 256).alias("text_sha256")
    )
    return exact_dedup.find_exact_duplicates(texts).join(digests, "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans. The `held_out` fifth is not used in training."""
    held_out = _in_fold(0, of=5)
    model = fit_language_model(_read_texts(spark, data_dir, "lang").filter(~held_out))
    return model.identify(_read_texts(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Find the exact top-k neighbours by inner product for every hundredth embedding.

    Components are scaled by 1,024 and rounded down, so that scores are the same on any machine.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize(F.col("embedding"), 1024).alias("vector")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=k)


def archive_pages(
    spark: SparkSession, data_dir: str, *, archive: str | None = None
) -> DataFrame:
    """Write the pages to a new WARC archive, then read it back and summarise each record."""
    archive_dir = archive or scratch.create_temp_folder(spark, "warc")
    index = warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    summary = F.struct(
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    return warc.resolve_revisits(warc.read_records(index, archive_dir), summary).select(
        "page_id", "content.*", "record_type", F.col("original_id").alias("refers_to")
    )


def near_copies(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component of near-duplicates."""
    components = simhash.find_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=shingle_words, radius=radius
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Remove passages duplicated from earlier documents, and return the texts and removed spans."""
    deduplicated = remove_duplicate_passages(
        _read_texts(spark, data_dir), PassageMatchRule(min_words=min_words)
    )
    removed_words = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id", "text", removed_words.alias("removed_words"), "spans"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize all documents and pack their pieces into as few training sequences as possible."""
    return build_packing_plan(_read_texts(spark, data_dir), capacity)


def token_round_trip(
    spark: SparkSession, data_dir: str, *, rank_file: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Encode and decode each text with byte-level BPE, and return digests of both results."""
    ranks = bpe.parse_ranks(read_vocabulary(spark, rank_file))
    ids = F.col("ids")
    return bpe.encode(_read_texts(spark, data_dir), ranks).select(
        "doc_id",
        (F.length(ids) / 4).cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the `documents` table and two thirds of `labels`."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return fit_quality_model(_read_texts(spark, data_dir), labels)


def build_packing_plan(
    documents: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each document piece to a sequence, replacing its token ids with a checksum."""
    tokenizer = read_vocabulary(documents.sparkSession, _WORD_TOKENIZER)
    pieces = split_into_pieces(
        documents, tokenizer, capacity=capacity, end_id=_END_OF_DOCUMENT, by_word=True
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=capacity
    )


def _read_texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    _set_default_arrow_batch_size(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    return ensure_min_parallelism(
        documents.select("doc_id", "text", *extra_columns), "doc_id"
    )


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to workers, unless the session already sets a limit."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "8m")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the given fold. Documents with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
