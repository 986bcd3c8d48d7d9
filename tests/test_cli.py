"""The command-line runner lists every job and runs one."""

from cardspend.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    table = available_jobs()
    assert {"monthly_spend", "load_star_full", "predict_missing_category"} <= set(table)
    assert all(fn.__doc__ for fn in table.values())
    main(["--list"])
    out = capsys.readouterr().out
    assert all(name in out for name in table)


def test_runs_a_job(spark, small_dir, capsys):
    main(["installment_mix", small_dir, "--show", "5"])
    out = capsys.readouterr().out
    assert "payment_type" in out and "Parcelado (7x+)" in out
