"""The command-line runner."""

import os

from orgledger.__main__ import job_names, main


def test_lists_jobs_and_writes_output(spark, data_root, tmp_path):
    names = job_names()
    assert {"profile_extract", "incremental_ingest", "registry_state_summary"} <= set(names)
    out = str(tmp_path / "summary")
    main(["registry_state_summary", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
