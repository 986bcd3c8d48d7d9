"""Physical plans stay on the JVM and push work to the scan."""

from cardspend.operators import reports
from cardspend.plans import jobs
from cardspend.plans.load import prepared


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_and_aggregate_before_joining(spark, small_dir):
    star = prepared(spark, small_dir).star
    for report in (reports.monthly_spend, reports.top_merchants, reports.spend_by_holder_month):
        text = plan_text(report(star))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "HashAggregate" in text


def test_purchase_filter_reaches_the_scan(spark, small_dir):
    star = prepared(spark, small_dir).star
    text = plan_text(reports.top_merchants(star))
    assert "GreaterThan(amount_brl,0.00)" in text.split("PushedFilters:")[1]


def test_cleaning_has_no_python(spark, small_dir):
    text = plan_text(jobs.clean_statement_lines(spark, small_dir))
    assert "Python" not in text


def test_fact_numbering_window_is_partitioned(spark, small_dir):
    from cardspend.operators.star import build_fact

    p = prepared(spark, small_dir)
    dims = {k: v for k, v in p.star.tables().items() if k != "fact_transaction"}
    text = plan_text(build_fact(p.clean, dims))
    numbering = [line for line in text.splitlines() if "row_number()" in line]
    assert numbering and all("windowspecdefinition(_file" in line for line in numbering)
    assert "Python" not in text


def test_fact_numbering_moves_ids_not_names(spark, small_dir):
    from cardspend.operators.star import build_fact

    p = prepared(spark, small_dir)
    dims = {k: v for k, v in p.star.tables().items() if k != "fact_transaction"}
    text = build_fact(p.clean, dims)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    numbering = next(i for i, line in enumerate(text) if "Window" in line and "row_number()" in line)
    assert "merchant_id" in text[numbering + 1] and "merchant_name" not in text[numbering + 1]


def test_only_files_with_repeats_are_searched_for_copies(spark, small_dir):
    from cardspend.sources.landing import kept_lines

    p = prepared(spark, small_dir)
    text = kept_lines(p.landing, classified=p.files)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    search = next(i for i, line in enumerate(text) if "Window" in line and "row_number()" in line)
    assert any("LeftSemi" in line for line in text[search : search + 4])
    assert any("LeftAnti" in line for line in text)
