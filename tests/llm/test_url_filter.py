"""Test the temporal join on URL rules against handwritten cases and a per-capture replay."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from tests.support import sort_rows, collect_sorted_rows
from tillhouse import scratch
from tillhouse.llm.url_filter import apply_url_rules

ENTRY_SCHEMA = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def run_url_filter(spark, captures, entries, time_type="timestamp_ntz", others=()):
    input_dfs = (
        spark.createDataFrame(captures, f"url string, fetched_at {time_type}"),
        spark.createDataFrame(entries, ENTRY_SCHEMA),
    )
    extra_columns = dict.fromkeys(others, F.lit("own"))
    return apply_url_rules(
        *(scratch.stage(df.coalesce(2).withColumns(extra_columns)) for df in input_dfs)
    )


def test_time_boundaries_rule_precedence_and_edge_case_rows(spark):
    entries = [
        *[("Ads.example", "block", day(10), None)] * 2,
        ("ads.example", "remove", day(20), None),
        ("ads.example", "allow", day(400), None),
        ("ads.example", "block", day(400), day(401)),
        ("ok.ads.example", "allow", day(0), None),
        ("ads.example/news/", "ALLOW", day(15), None),
        *[(None, "block", day(0), None), ("", "block", day(0), None)],
        *[("x.example", None, day(0), None), ("x.example", "block", None, None)],
    ]
    blocked = ("ads.example", "block", True)
    unmatched = (None, None, False)
    cases = [
        ("http://ads.example", day(10) - ONE_MICROSECOND, *unmatched),
        *[("http://ads.example", day(10), *blocked)] * 2,
        (
            "HTTPS://user@WWW.ADS.example.:8080/a?b#c",
            day(20) - ONE_MICROSECOND,
            *blocked,
        ),
        ("http://ads.example/", day(20), *unmatched),
        ("ads.example?next=/news", day(400), *blocked),
        ("http://ads.example/", day(401), *unmatched),
        ("http://a.ok.ads.example/news", day(16), "ok.ads.example", "allow", False),
        ("http://ads.example/news/1", day(14), *blocked),
        ("http://ads.example/news/1", day(15), "ads.example/news", "allow", False),
        ("http://ads.example/newsletter", day(15), *blocked),
        ("http://" + "a." * 5000 + "ads.example" + "/b" * 50_000, day(15), *blocked),
        ("http://roads.example/ads.example", day(15), *unmatched),
        ("http://ads.example@x.example/", day(15), *unmatched),
        *[
            (None, day(15), *unmatched),
            ("", day(15), *unmatched),
            ("http://ads.example", None, *unmatched),
        ],
    ]
    extra_columns = ("time", "period", "verdict", "capture", "labels", "_salt")
    result_df = run_url_filter(
        spark, [case[:2] for case in cases], entries, others=(*extra_columns, "rule")
    )
    assert result_df.columns == [
        "url",
        "fetched_at",
        *extra_columns,
        "rule",
        "action",
        "blocked",
    ]
    assert collect_sorted_rows(result_df.drop(*extra_columns)) == sort_rows(cases)


def test_matches_replay_with_frequent_rule_changes_and_host_skew(
    spark, as_if_large, capsys
):
    rng = random.Random(0)
    rules = ["b.a.example/x", "b.a.example", "a.example/x", "a.example"]
    entries = [
        (
            rng.choice(rules),
            action,
            day(start / 8),
            rng.choice([None, day(start / 8 + 3)]),
        )
        for start in rng.sample(range(-400, 4000), 300)
        for action in [rng.choice(["block", "allow", "remove"])]
    ]

    def replay_rules(matching_rules, time):
        for rule in matching_rules:
            history = [
                entry for entry in entries if entry[0] == rule and entry[2] <= time
            ]
            _, action, _, expiry = max(
                history, key=lambda e: e[2], default=(rule, "remove", 0, None)
            )
            if action != "remove" and (expiry is None or time < expiry):
                return rule, action, action == "block"
        return None, None, False

    rules_by_url = {
        "http://b.a.example/x/1": rules,
        "http://a.example/x": rules[2:],
        "c.example": [],
    }
    times = [day(rng.randrange(-500, 5000) / 8) for _ in range(600)] + [day(100)] * 300
    captures = [(rng.choices(list(rules_by_url), [6, 3, 1])[0], time) for time in times]
    utc_captures = [(url, time.replace(tzinfo=UTC)) for url, time in captures]
    result_df = run_url_filter(spark, utc_captures, entries, time_type="timestamp")
    expected = [(url, *replay_rules(rules_by_url[url], time)) for url, time in captures]
    assert collect_sorted_rows(result_df.drop("fetched_at")) == sort_rows(expected)
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
