"""The command line: listing the jobs and running one into a Parquet table."""

from __future__ import annotations

import pytest

from tablewise.__main__ import main
from tablewise.jobs import JOBS, describe


def test_every_job_is_described():
    assert len(JOBS) >= 80
    assert all(describe(name) for name in JOBS)


def test_run_writes_the_result(spark, sf0001, scratch, capsys):
    assert main(["list"]) == 0
    assert "mortality_rate_by_country:" in capsys.readouterr().out
    out = f"{scratch}/rates"
    assert main(["run", "mortality_rate_by_country", "--input", sf0001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == JOBS["mortality_rate_by_country"](spark, sf0001).count()


def test_run_a_stream_job_over_a_landing_folder(spark, sf0001, scratch, capsys):
    from tablewise.sources import write_csv
    write_csv(spark.read.parquet(f"{sf0001}/vehicle_ratings.parquet"), f"{scratch}/ratings")
    assert main(["run", "vehicles_count", "--input", f"{scratch}/ratings", "--show", "5"]) == 0
    assert "count" in capsys.readouterr().out


def test_a_second_run_reads_only_new_messages(spark, sf0001, scratch, capsys):
    messages = spark.read.parquet(f"{sf0001}/mortality_feed.parquet")
    rows = []
    for part in range(2):
        messages.where(f"feed_offset % 2 = {part}").write.mode("append").parquet(f"{scratch}/mortality_feed.parquet")
        assert main(["run", "feed_ingest", "--input", scratch, "--output", f"{scratch}/out{part}",
                     "--run-folder", f"{scratch}/job"]) == 0
        rows.append(spark.read.parquet(f"{scratch}/out{part}"))
    assert rows[1].count() == messages.count()
    assert rows[1].select("feed_offset").distinct().count() == messages.count()
    with pytest.raises(SystemExit):
        main(["run", "mortality_count", "--input", sf0001, "--run-folder", scratch])
