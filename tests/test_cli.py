"""The command-line runner shows or writes a job's result."""

import tempfile

from stridekit.__main__ import main


def test_cli_shows_a_job(spark, data_root, capsys):
    main(["overall_roi", f"{data_root}/sf0.001", "--show", "1"])
    assert "campaigns" in capsys.readouterr().out


def test_cli_writes_into_a_new_folder(spark, data_root, capsys):
    out = tempfile.mkdtemp(prefix="cli-")
    main(["daily_traffic", f"{data_root}/sf0.001", "--out", out])
    path = capsys.readouterr().out.strip().splitlines()[-1]
    assert path.startswith(out) and spark.read.parquet(path).count() > 0
