"""Test running corpus jobs from the CLI and on executors that do not have this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from evenkeel.llm.__main__ import main
from evenkeel.llm.batches import set_default_arrow_batch_size
from evenkeel.llm.jaccard import Similarity
from evenkeel.llm.secret_scan import tagged_spans
from evenkeel.llm.tokenizing import Encoder
from evenkeel.plans.tuning import tuned
from tests.llm.corpora import read_rows


def test_cli_writes_job_result(spark, odd_corpus, tmp_path):
    main(["line_dedup", "--input", odd_corpus, "--result", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_rows(odd_corpus, "documents")
    )


def test_task_code_unpickles_without_package_installed():
    load_script = "import pickle, sys; sys.modules['evenkeel'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps([Similarity(), Encoder, tagged_spans])
    subprocess.run([sys.executable, "-c", load_script], input=payload, check=True)


def test_default_arrow_batch_size_does_not_override_session_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with tuned(spark, {config_key: "1000000"}):
        set_default_arrow_batch_size(spark)
        assert spark.conf.get(config_key) == "1000000"
