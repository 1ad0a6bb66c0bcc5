"""Tests for running all services, recovery after an interruption, and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from buyerscope import cli
from buyerscope.catalog import JOBS
from buyerscope.runtime import get_shared_folder
from buyerscope.sources import files
from tests.shops import Shop


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"


def run_command(spark, *args):
    cli.run(spark, **vars(cli.build_parser().parse_args([*map(str, args)])))


def test_cli_runs_batch_and_streaming_jobs(spark, sample_shop, tmp_path):
    run_command(spark, "cohort_retention", sample_shop, tmp_path)
    run_command(
        spark, "stream_order_state", sample_shop, tmp_path, "--files-per-batch", 1
    )
    assert list(tmp_path.glob("cohort_retention/retention/*.parquet"))
    assert list(tmp_path.glob("stream_order_state/orders/*/*.parquet"))


def test_help_and_readme_list_every_job():
    usage = cli.build_parser().format_help()
    readme = Path(cli.__file__).parents[1].joinpath("README.md").read_text()
    assert [
        name for name in JOBS if name not in usage or f"`{name}`" not in readme
    ] == []
