"""Tests for CLI argument parsing and scratch directory configuration."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from tillhouse import cli, scratch
from tillhouse.plans.reviews.flags import mentions_good
from tillhouse.registry import all_jobs


def parse_cli_args(arguments):
    return cli.build_parser(all_jobs()).parse_args(
        [*arguments.split(), "--data", "tables"]
    )


def test_cli_options_match_job_parameters():
    watch_args = parse_cli_args("watch_bucket --check-every 5m --keep-watching")
    assert watch_args.check_every == timedelta(minutes=5) and watch_args.keep_watching
    assert watch_args.wait_limit == timedelta(hours=18)
    assert parse_cli_args("approx_line_amount_quantiles --percents 10 20").percents == [
        10,
        20,
    ]
    daily_args = parse_cli_args(
        "daily_run --rule tillhouse.plans.reviews.flags:mentions_good"
    )
    assert daily_args.rule is mentions_good and daily_args.run_date is None


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
