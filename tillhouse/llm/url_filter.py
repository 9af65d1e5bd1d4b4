"""Check each URL capture against the blocklist and allowlist as of its fetch time.

A list is a changelog of effective-dated entries with these columns:

- `pattern`: a domain, which also matches its subdomains, and an optional path prefix, which matches
  on whole segments: `example.org` or `example.org/forum`.
- `action`: `block`, `allow`, or `remove`, which deletes the pattern from the list.
- `effective_at`: when the entry supersedes the pattern's previous entry.
- `expires_at`: when the entry expires; nullable.

Uses only native DataFrame operations, so no rows pass through Python.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import with_next_position

# In ascending order of precedence for entries with the same pattern and timestamp.
_ACTIONS = ("remove", "allow", "block")
# Microsecond timestamps are bucketed into periods of about 19 hours, used as a key in the as-of join.
_PERIOD_BITS = 36
_MAX_TIMESTAMP = 2**63 - 1
# An optional scheme and user, then the host, an optional port and the path (RFC 3986, section 3).
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each `action` and its [`valid_from`, `valid_to`) interval per `rule` (normalised pattern).

    Times are in microseconds, and a rule's intervals never overlap. Timestamp ties are broken by action
    (`block`, then `allow`, then `remove`), then by latest expiry. Entries are deduplicated, and those
    without a host, a known action or an effective date are ignored.
    """
    labels, segments = _split_url(F.col("pattern"))
    changes = scratch.stage(
        entries.select(
            _rule(labels, segments).alias("rule"),
            F.size(labels).alias("labels"),
            F.size(segments).alias("segments"),
            _to_epoch_micros(entries, "effective_at").alias("valid_from"),
            F.array_position(F.lit(list(_ACTIONS)), F.lower("action")).alias(
                "precedence"
            ),
            F.coalesce(
                _to_epoch_micros(entries, "expires_at"), F.lit(_MAX_TIMESTAMP)
            ).alias("expiry"),
        )
        .filter("labels > 0 AND precedence > 0 AND valid_from IS NOT NULL")
        .groupBy("rule", "labels", "segments", "valid_from")
        .agg(F.max(F.struct("precedence", "expiry")).alias("winner"))
    )
    action = F.lit(list(_ACTIONS))[F.col("winner.precedence") - 1]
    return (
        with_next_position(
            changes, "rule", "valid_from", "replaced", block_bits=_PERIOD_BITS
        )
        .withColumns(
            {"action": action, "valid_to": F.least("replaced", "winner.expiry")}
        )
        .filter("action <> 'remove' AND valid_from < valid_to")
        .select("rule", "labels", "segments", "action", "valid_from", "valid_to")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the best matching `rule`, its `action` and a `blocked` flag, based on `url` and `fetched_at`.

    Among the rules that match the URL and are valid at fetch time, the longest host takes precedence,
    then the longest path. Host case, user info, port, query and fragment are ignored. Captures with no
    matching rule, host or timestamp are not blocked. Every input row is returned exactly once,
    including duplicates.
    """
    intervals = scratch.stage(build_validity_intervals(entries))
    join_keys = F.col("url").cast("string"), _to_epoch_micros(
        captures, "fetched_at"
    ).alias("time")
    candidates = scratch.stage(
        _match_candidate_rules(
            captures.select(*join_keys).dropna().distinct(), intervals
        )
    )
    is_valid = (F.col("valid_from") <= F.col("time")) & (
        F.col("time") < F.col("valid_to")
    )
    best_matches = (
        join_dimension(
            candidates, _bucket_intervals(intervals, candidates), ["rule", "period"]
        )
        .filter(is_valid)
        .groupBy("url", "time")
        .agg(F.max(F.struct("labels", "segments", "rule", "action")).alias("verdict"))
    )
    keyed_captures = captures.drop("rule", "action", "blocked").select(
        *join_keys, F.struct("*").alias("capture")
    )
    is_blocked = F.col("verdict.action").eqNullSafe("block").alias("blocked")
    return join_dimension(keyed_captures, best_matches, ["url", "time"], "left").select(
        "capture.*", "verdict.rule", "verdict.action", is_blocked
    )


def _to_epoch_micros(df: DataFrame, column: str) -> Column:
    """Convert to epoch microseconds, treating naive values as UTC regardless of the session time zone."""
    if dict(df.dtypes)[column] == "timestamp":
        return F.unix_micros(column)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_diff(
        "MICROSECOND", epoch, F.col(column).try_cast("timestamp_ntz")
    )


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercased host labels and path segments, which keep their case."""
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    return F.array_remove(F.split(host, r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _rule(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _match_candidate_rules(capture_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per capture and matching rule, regardless of when the rule is valid.

    Expansion is capped at the longest host and path in the list, which limits fan-out for long URLs.
    """
    max_sizes = intervals.agg(F.max("labels"), F.max("segments")).first()
    max_labels, max_segments = (F.lit(size or 0) for size in max_sizes)
    labels, segments = _split_url(F.col("url"))
    host_suffix = F.slice("labels", -F.col("width"), F.col("width"))
    rule = _rule(host_suffix, F.slice("segments", F.lit(1), F.col("depth")))
    candidates = (
        capture_keys.withColumns({"labels": labels, "segments": segments})
        .filter(F.size("labels") > 0)
        .withColumn("width", _explode_range(1, F.least(F.size("labels"), max_labels)))
        .withColumn(
            "depth", _explode_range(0, F.least(F.size("segments"), max_segments))
        )
        .select("url", "time", rule.alias("rule"), _time_bucket("time"))
    )
    return join_dimension(
        candidates, intervals.select("rule").distinct(), ["rule"], "semi"
    )


def _explode_range(first: int, last: Column) -> Column:
    return F.explode(F.sequence(F.lit(first), F.greatest(last, F.lit(first))))


def _time_bucket(time_column: str) -> Column:
    return F.shiftright(time_column, _PERIOD_BITS).alias("period")


def _bucket_intervals(intervals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign each interval to its start period and forward-fill it into later periods with candidates.

    Each such period gets the last interval that started before it. The window has one row per rule and
    period, so neither a frequently fetched host nor a frequently updated rule makes it large.
    """
    bucketed = intervals.withColumn("period", _time_bucket("valid_from"))
    interval = F.struct("valid_from", "valid_to", "labels", "segments", "action").alias(
        "interval"
    )
    preceding_window = (
        Window.partitionBy("rule")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    requested_periods = candidates.select("rule", "period", F.lit(True).alias("asked"))
    forward_filled = (
        bucketed.select("rule", "period", interval)
        .unionByName(requested_periods, allowMissingColumns=True)
        .groupBy("rule", "period")
        .agg(F.max("interval").alias("interval"), F.max("asked").alias("asked"))
        .withColumn("interval", F.max("interval").over(preceding_window))
        .filter("asked AND interval IS NOT NULL")
        .select("rule", "period", "interval.*")
    )
    return bucketed.unionByName(forward_filled)
