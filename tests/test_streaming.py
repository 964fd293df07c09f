"""The incremental chart extract: same rows as one batch pass, across stops, restarts and re-deliveries."""

import os
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens.plans import renal, renal_sql
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.streaming.extract import run_chart_extract_stream
from tests.helpers import assert_same_rows, duck


def _arrivals(root: str, folder: str, parts: int = 3) -> list[str]:
    """Split the chart table into ``parts`` files in shuffled row order, staged beside ``folder``; the last
    file re-delivers rows of the first (same bytes, as a retried export would) and carries them late."""
    table = pq.read_table(f"{root}/chart_events.parquet")
    order = np.random.default_rng(3).permutation(table.num_rows)
    chunks = [table.take(pa.array(ix)) for ix in np.array_split(order, parts)]
    chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, max(1, chunks[0].num_rows // 10))])
    staging = folder + "-staging"
    os.makedirs(folder, exist_ok=True)
    os.makedirs(staging, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(staging, f"part-{i}.parquet"))
        paths.append(os.path.join(folder, f"part-{i}.parquet"))
    return paths


def _land(path: str) -> None:
    """Make one staged file visible to the stream (an atomic rename, as a file drop would be)."""
    folder, name = os.path.split(path)
    os.rename(os.path.join(folder + "-staging", name), path)


def test_matches_sql(spark, sf001):
    assert_same_rows(renal.chart_extract_incremental(spark, sf001), duck(renal_sql.CHART_EXTRACT_INCREMENTAL_SQL, sf001))


def test_matches_sql_odd(spark, odd):
    assert_same_rows(renal.chart_extract_incremental(spark, odd), duck(renal_sql.CHART_EXTRACT_INCREMENTAL_SQL, odd))


def test_rerun_and_new_files_add_only_new_rows(spark, sf001, tmp_path):
    folder, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    paths = _arrivals(sf001, folder)
    _land(paths[0])
    first = renal.chart_extract_incremental(spark, sf001, out_dir=out, source=folder).count()
    assert renal.chart_extract_incremental(spark, sf001, out_dir=out, source=folder).count() == first
    for p in paths[1:]:
        _land(p)
    got = renal.chart_extract_incremental(spark, sf001, out_dir=out, source=folder, max_files_per_trigger=1)
    assert_same_rows(got, duck(renal_sql.CHART_EXTRACT_INCREMENTAL_SQL, sf001))


def test_stop_mid_run_then_resume(spark, sf001, tmp_path):
    folder, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    for p in _arrivals(sf001, folder):
        _land(p)
    cohort = renal.renal_replacement_cohort(spark, sf001, out)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    query = run_chart_extract_stream(spark, folder, SCHEMAS["chart_events"], sink, ckpt,
                                     max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while (query.lastProgress is None or query.lastProgress["batchId"] < 0) and time.time() < deadline:
        time.sleep(0.5)
    query.stop()
    partial = spark.read.parquet(sink).count()
    resumed = run_chart_extract_stream(spark, folder, SCHEMAS["chart_events"], sink, ckpt,
                                       max_files_per_trigger=1)
    resumed.awaitTermination()
    got = spark.read.parquet(sink).join(cohort, "hadm_id", "left_semi").select("row_id", "hadm_id", "item", "charttime", "value")
    expected = duck(renal_sql.CHART_EXTRACT_INCREMENTAL_SQL, sf001)
    assert 0 < partial < spark.read.parquet(sink).count()
    assert_same_rows(got, expected)
