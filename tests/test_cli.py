"""The command line runs the jobs once per call."""

from __future__ import annotations

import os

from loglake.__main__ import main

HEADER = "log_id,timestamp,user_id,action,status_code\n"


def test_drain_and_report_from_the_command_line(spark, tmp_path, data_root, capsys):
    root = tmp_path / "lake"
    (root / "raw/logs").mkdir(parents=True)
    # made-up log lines for the test
    (root / "raw/logs/a.csv").write_text(HEADER + "a1,2024-03-01,u1,VIEW,500\na2,2024-03-01,,view,200\n")
    assert main(["drain", str(root)]) == 0
    assert "1 file(s) processed and archived" in capsys.readouterr().out
    assert os.path.exists(root / "archive/logs/a.csv")
    assert main(["drain", str(root)]) == 0
    assert "nothing pending" in capsys.readouterr().out
    out = tmp_path / "report"
    assert main(["report", "status_partition_counts", f"{data_root}/sf0.001", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
