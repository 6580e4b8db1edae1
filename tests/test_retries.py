"""Retried tasks: a job whose tasks fail on their first attempt still gives exact results and metrics.

Runs in a separate process, because only a new local session can allow task retries
(``local[N,F]``).
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent('''
    import json, sys, tempfile
    import pandas as pd
    from pyspark import TaskContext
    from pyspark.sql import functions as F
    from riverbed.session import build_session
    from riverbed.plans import words

    spark = build_session("local[2,3]", 4, extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="retries-")})

    @F.pandas_udf("string")
    def flaky(s: pd.Series) -> pd.Series:
        # fails every task's first attempt, after part of the input went through
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("injected first-attempt failure")
        return s

    lines = spark.createDataFrame([("a b",), ("",), ("...",), (" c",), ("a",)] * 20, "line string").repartition(4)
    counts, stages = words.run_word_count(spark, lines.select(flaky("line").alias("line")),
                                          tempfile.mkdtemp(prefix="retries-out-"))
    print(json.dumps({"stages": stages, "counts": {r.word: r.n for r in counts.collect()}}))
''')


def test_metrics_and_counts_survive_task_retries(tmp_path):
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    out = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, env=env, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    result = json.loads(out.stdout.strip().splitlines()[-1])
    assert result["stages"] == {"lines": 100, "empty_lines": 20, "tokens": 120, "empty_tokens": 40, "words": 4}
    assert result["counts"] == {"a": 40, "b": 20, "": 40, "c": 20}
