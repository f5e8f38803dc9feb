"""The command-line entry lists the ready-made jobs and runs one."""

from __future__ import annotations

from rivulet.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    for name in ("number_records", "trim_log", "top_lines", "generator_runs", "records_csv_round_trip"):
        assert name in found
    assert all(fn.__doc__ for fn in found.values())


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.strip().splitlines()) == len(jobs())
