"""Remove passages that are exact or near duplicates of passages in a document with a smaller id.

1. Compute the compact windows of each text under several MinHash functions.
2. Link each window to the first occurrence of its signature.
3. Interval-join the links of each document pair to find where enough hash functions collide.
4. For those pairs, fetch the source pages and verify every aligned passage.
5. The first occurrence of a signature may not be the true source, so compare each window that is not
   yet fully removed with all earlier occurrences of its signature, using the same similarity measure.

No passage remains verbatim in two documents. A near duplicate is missed only if it shares no MinHash
value with its source, regardless of the rest of the corpus. With the defaults, that probability is
0.16% for a single passage at the similarity threshold.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm import excerpts, passages
from tillhouse.llm.passages import ALL_TIES, PAGE_SIZE, RUN_FIELDS, PassageMatchRule
from tillhouse.llm.texts import sanitize_text
from tillhouse.operators.joins import Dimension, SkewedKeys

# Fraction of documents sampled to estimate signature skew. This affects only partitioning;
# every window of every document is still linked.
_PLANNING_SHARE = 1 / 32
# A signature with n times this many occurrences is split into sqrt(n) shards (`lanes`), so that both
# bucket size and excerpt replication grow sublinearly with the number of occurrences.
_HOT_SIGNATURE_SIZE = 512


def remove_duplicate_passages(
    documents: DataFrame,
    rule: PassageMatchRule = PassageMatchRule(),
    *,
    spans_column: str = "spans",
) -> DataFrame:
    """Return all rows with duplicate passages removed from `text` and listed in `spans_column`.

    A span is a word range [start, end) in the original text, with the `source_id` of an earlier
    document that contains it. Whitespace following a span is removed too. Repeats within a document,
    null or short texts, and rows with a null id are left unchanged. Rows with the same id count as one
    document: they are not compared with each other, and the same spans are removed from each.
    """
    df = documents.drop(spans_column)
    has_id = F.col("doc_id").isNotNull()
    spans = find_duplicate_passages(documents, rule).withColumnRenamed(
        "spans", spans_column
    )
    annotated = df.filter(~has_id).unionByName(
        _with_spans(df.filter(has_id), spans), allowMissingColumns=True
    )
    has_no_spans = F.col(spans_column).isNull()
    remove_spans = F.arrow_udf(passages.cut_words, "string")
    deduplicated_text = remove_spans(
        F.when(has_no_spans, "").otherwise(sanitize_text()), spans_column
    )
    text = F.when(has_no_spans, F.col("text")).otherwise(deduplicated_text)
    return annotated.withColumns(
        {"text": text, spans_column: F.coalesce(spans_column, F.array())}
    )


def find_duplicate_passages(
    documents: DataFrame, rule: PassageMatchRule = PassageMatchRule()
) -> DataFrame:
    """Return `doc_id` and the `spans` that `remove_duplicate_passages` would remove, per affected document."""
    # Reuse this DataFrame in every join with the texts so that the joins share one shuffle.
    texts = documents.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    occurrences = _holders(texts, rule)
    requests = scratch.stage(
        _build_page_requests(_link_to_first_occurrence(occurrences), rule)
    )
    source_pages = (
        _with_source_pages(requests, texts, rule)
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("source_id", "tokens", "origins")).alias("evidence")
        )
    )
    verified_runs = _select_task_input(
        texts.join(source_pages, "doc_id"), "evidence"
    ).mapInArrow(partial(passages.verify, rule=rule), passages.RUNS_SCHEMA)
    # Apply the null filter a join would add, so all consumers share one shuffle and verification pass.
    known_runs = (
        verified_runs.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(*RUN_FIELDS)).alias("known"))
    )
    remaining_runs = _find_remaining_runs(
        _select_candidate_windows(occurrences, known_runs, rule), texts, rule
    )
    return _merge_spans(
        known_runs.select("doc_id", F.inline("known")).unionByName(remaining_runs), rule
    )


def _with_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join the spans onto the documents.

    Input with only `doc_id` and `text` reuses the search's shuffle. Wider input cannot, so only its
    rows with spans are shuffled.
    """
    if df.columns == ["doc_id", "text"]:
        return df.join(spans, "doc_id", "left")
    return Dimension(spans).attach_to_few(df, ["doc_id"], "left")


def _select_task_input(texts: DataFrame, *extra_columns: str) -> DataFrame:
    return texts.select(F.col("doc_id").cast("bigint"), sanitize_text(), *extra_columns)


def _compute_windows(texts: DataFrame, rule: PassageMatchRule) -> DataFrame:
    return _select_task_input(texts).mapInArrow(
        partial(passages.windows, rule=rule), passages.WINDOWS_SCHEMA
    )


def _holders(texts: DataFrame, rule: PassageMatchRule) -> DataFrame:
    """Return windows whose signature occurs in multiple documents, with that signature's first occurrence.

    `crowd` is the number of windows with the signature. Windows are shuffled once. Hot signatures are
    salted, then aggregated across salts to find the global first occurrence.
    """
    skewed_keys = SkewedKeys(
        _compute_windows(texts.sample(_PLANNING_SHARE, seed=0), rule), ["signature"]
    )
    salt_window = Window.partitionBy("signature", "_salt").orderBy("doc_id", "centre")
    salt_window = salt_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    source = F.struct(
        *(F.first(name).over(salt_window).alias(name) for name in ("doc_id", "centre"))
    )
    last_id = F.max("doc_id").over(salt_window)
    occurrence_count = F.count("*").over(salt_window)
    is_hot = F.col("_ways") > 1
    is_shared = F.col("source.doc_id") != F.col("last_id")
    linked = scratch.stage(
        skewed_keys.salt(_compute_windows(texts, rule), F.hash("doc_id"))
        .withColumns({"source": source, "last_id": last_id, "crowd": occurrence_count})
        .filter(is_hot | is_shared)
        .select(
            "signature",
            "doc_id",
            "centre",
            "shape",
            "source",
            "crowd",
            is_hot.alias("is_hot"),
        )
    )
    hot_signature_stats = (
        linked.filter("is_hot")
        .groupBy("signature")
        .agg(
            F.min("source").alias("overall_source"), F.count("*").alias("overall_crowd")
        )
    )
    global_columns = {
        name: F.coalesce(f"overall_{name}", name) for name in ("source", "crowd")
    }
    return (
        linked.join(F.broadcast(hot_signature_stats), "signature", "left")
        .withColumns({**global_columns, **passages.unpack_shape(rule)})
        .select(
            "signature", "doc_id", "centre", "first", "last", "ties", "source", "crowd"
        )
    )


def _link_to_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """Return the windows of later documents, each with the `shift` aligning it to the first occurrence."""
    shift = F.when(F.col("ties") != ALL_TIES, F.col("source.centre") - F.col("centre"))
    return (
        occurrences.withColumns({"source_id": F.col("source.doc_id"), "shift": shift})
        .filter("source_id != doc_id")
        .select("doc_id", "source_id", "first", "last", "shift")
    )


def _build_page_requests(links: DataFrame, rule: PassageMatchRule) -> DataFrame:
    """Return each source `page` and its `origins` in the document, for pairs with enough hash collisions.

    Windows from the same hash function never overlap, so a sweep line over a pair's interval endpoints
    joins them across functions: the overlap depth is the number of functions that collide on a passage.
    """
    endpoints = F.array(
        F.struct(F.col("first").alias("place"), F.lit(1).alias("step")),
        F.struct((F.col("last") + 1).alias("place"), F.lit(-1).alias("step")),
    )
    sweep_window = Window.partitionBy("doc_id", "source_id").orderBy("place", "step")
    pair_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_page, last_page = (
        F.expr(f"int(if({bound} + shift < 0, 0, {bound} + shift) div {PAGE_SIZE})")
        for bound in ("first", "last")
    )
    origin = F.coalesce(F.col("page") * PAGE_SIZE - F.col("shift"), F.lit(0))
    return (
        links.repartition("doc_id")
        .select("*", F.inline(endpoints))
        .withColumn("depth", F.sum("step").over(sweep_window))
        .withColumn("deepest", F.max("depth").over(pair_window))
        .filter((F.col("step") == 1) & (F.col("deepest") >= rule.min_collisions))
        .withColumn("page", F.explode(F.sequence(first_page, last_page)))
        .groupBy("doc_id", "source_id", "page")
        .agg(F.collect_set(origin).alias("origins"))
    )


def _with_source_pages(
    requests: DataFrame, texts: DataFrame, rule: PassageMatchRule
) -> DataFrame:
    """Add the `tokens` of each requested page. Each source is read once, and hot pages are salted."""
    requested_pages = requests.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("page").alias("pages")
    )
    pages = _select_task_input(
        texts.join(requested_pages, "doc_id"), "pages"
    ).mapInArrow(partial(passages.pages, rule=rule), passages.PAGES_SCHEMA)
    return SkewedKeys(requests, ["source_id", "page"]).join(requests, pages)


def _select_candidate_windows(
    occurrences: DataFrame, known_runs: DataFrame, rule: PassageMatchRule
) -> DataFrame:
    """Collect unresolved windows and earlier occurrences of their signatures into `wanted`, per document.

    A window is unresolved (`is_open`) if its signature occurs in an earlier document and no known run
    fully covers it.
    """
    first = F.col("first")
    last = F.col("last")
    doc_id = F.col("doc_id")
    overlapping_runs = F.filter(
        "known", lambda run: (run["first"] <= last) & (run["last"] >= first)
    )
    is_covered = F.exists(
        "known",
        lambda run: (run["start"] <= first) & (run["end"] >= last + rule.min_words),
    )
    is_later = F.col("source.doc_id") != doc_id
    num_shards = F.ceil(F.sqrt(F.max("crowd") / _HOT_SIGNATURE_SIZE)).cast("int")
    unresolved_signatures = (
        occurrences.filter(is_later)
        .join(known_runs, "doc_id", "left")
        .withColumn("known", F.coalesce("known", F.array()))
        .filter(~is_covered)
        .groupBy("signature")
        .agg(F.max(doc_id).alias("last_open"), num_shards.alias("lanes"))
    )
    # Join the known runs only after the windows are partitioned by document again.
    projected = occurrences.select(
        "signature", "doc_id", "first", "last", is_later.alias("is_later")
    )
    window = F.struct("signature", "lanes", "is_open", "known", "first", "last")
    return (
        SkewedKeys(occurrences, ["signature"])
        .join(projected, unresolved_signatures)
        .filter("doc_id <= last_open")
        .withColumn("is_source", doc_id < F.col("last_open"))
        .join(known_runs, "doc_id", "left")
        .withColumn("known", F.coalesce(overlapping_runs, F.array()))
        .withColumn("is_open", F.col("is_later") & ~is_covered)
        .withColumn(
            "known", F.when(F.col("is_open"), F.col("known")).otherwise(F.array())
        )
        .filter("is_open OR is_source")
        .groupBy("doc_id")
        .agg(F.collect_list(window).alias("wanted"))
    )


def _find_remaining_runs(
    candidates: DataFrame, texts: DataFrame, rule: PassageMatchRule
) -> DataFrame:
    """Find matching runs between unresolved windows and any earlier occurrence of their signature.

    The documents of a hot signature are hashed into shards, and each pair of shards forms a bucket.
    Every pair of its windows therefore shares a bucket, but no single task receives all of them.
    """
    excerpts_df = _select_task_input(
        texts.join(candidates, "doc_id"), "wanted"
    ).mapInArrow(partial(excerpts.excerpts, rule=rule), excerpts.EXCERPTS_SCHEMA)
    num_shards = F.greatest("lanes", F.lit(2))
    shard = F.pmod(F.hash("doc_id"), num_shards)
    bucket = F.xxhash64(
        "signature", F.least(shard, "other"), F.greatest(shard, "other")
    )
    return (
        excerpts_df.withColumn(
            "other",
            F.explode(F.array_remove(F.sequence(F.lit(0), num_shards - 1), shard)),
        )
        .select(bucket.alias("bucket"), "doc_id", "first", "tokens", "is_open", "known")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id", "first", "tokens")
        .mapInArrow(partial(excerpts.compare, rule=rule), passages.RUNS_SCHEMA)
    )


def _merge_spans(runs: DataFrame, rule: PassageMatchRule) -> DataFrame:
    """Merge each document's runs, then merge the resulting spans that meet the minimum passage length."""
    merged_runs = _merge_overlapping_runs(
        runs.repartition("doc_id"), "first", F.col("last") + rule.width
    )
    qualifying_runs = merged_runs.filter(
        F.col("end") - F.col("start") >= rule.min_words
    )
    return (
        _merge_overlapping_runs(qualifying_runs, "start", F.col("end"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "source_id"))).alias(
                "spans"
            )
        )
    )


def _merge_overlapping_runs(
    runs: DataFrame, start_column: str, end: Column
) -> DataFrame:
    """Merge a document's runs whose ranges [`start_column`, `end`) overlap or are adjacent."""
    doc_window = Window.partitionBy("doc_id").orderBy(start_column, *RUN_FIELDS)
    max_previous_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregations = zip((F.min, F.max, F.min, F.max, F.min), RUN_FIELDS)
    return (
        runs.withColumn("opens", F.col(start_column) > max_previous_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(*(agg_func(name).alias(name) for agg_func, name in aggregations))
    )
