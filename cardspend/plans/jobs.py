"""Runnable jobs over a landing folder.

Each job takes a ``SparkSession`` and the folder holding the landed tables
(``statement_files``, ``statement_lines``, ``cards``) and returns a
DataFrame. Jobs that read the star share one prepared load per session and
folder (see ``cardspend.plans.load.prepared``), so running many reports
builds the warehouse once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.operators import affinity, approx, audit, clean, identity, insights, levels, measures, quality, refunds, reports, statements, timelines, typos
from cardspend.operators import star as star_ops
from cardspend.operators.keys import with_dense_line_key
from cardspend.plans import incremental, load, maintained
from cardspend.plans.load import prepared
from cardspend.session import materialize, scratch_path
from cardspend.sources import landing as src
from cardspend.sources import warehouse
from cardspend.sources.schema import RAW_FIELDS


def _star(spark: SparkSession, folder: str):
    return prepared(spark, folder).star


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines with empty fields as null, stored once per session."""
    return src.missing_as_null(prepared(spark, folder).raw())


# ---- extraction -----------------------------------------------------------


def validate_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load status of every delivered file, with line count and missing columns."""
    land = src.read_landing(spark, folder)
    return src.validate_statement_files(land.files, land.lines)


def scan_statements(spark: SparkSession, folder: str) -> DataFrame:
    """All-string fields of every kept line; fails when no statement file was delivered."""
    return src.scan_statements(src.read_landing(spark, folder))


def source_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """File path, file name, account and line number of every kept line."""
    return _kept(spark, folder).select(
        "source_file", src.file_name("source_file").alias("file_name"), "account_id", "line_no"
    )


def union_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines of all header layouts stacked by column name."""
    return prepared(spark, folder).raw().select("source_file", "line_no", *RAW_FIELDS)


# ---- cleaning ---------------------------------------------------------------


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase dates parsed day-first; invalid text gives null."""
    return clean.parse_dates(_kept(spark, folder)).select("source_file", "line_no", "purchase_date")


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed purchase date with day, month, quarter, year and weekday."""
    df = clean.calendar_parts(clean.parse_dates(_kept(spark, folder)))
    return df.select(
        "source_file",
        "line_no",
        "purchase_date",
        *[F.col(c).cast("int").alias(c) for c in ("day", "month", "quarter", "year")],
        "weekday",
    )


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """BRL, USD and rate as exact decimals; unparseable text gives 0."""
    return clean.parse_amounts(_kept(spark, folder)).select(
        "source_file", "line_no", "amount_brl", "amount_usd", "fx_rate"
    )


def clean_category(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned category with the fallback label for missing ones."""
    return clean.clean_category(_kept(spark, folder)).select("source_file", "line_no", "category_name")


def clean_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned merchant descriptor with the fallback label for missing ones."""
    return clean.clean_merchant(_kept(spark, folder)).select("source_file", "line_no", "merchant_name")


def clean_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned holder name with the fallback label for missing ones."""
    return clean.clean_holder(_kept(spark, folder)).select("source_file", "line_no", "holder_name")


def clean_card(spark: SparkSession, folder: str) -> DataFrame:
    """Card digits as stripped text."""
    return clean.clean_card(_kept(spark, folder)).select("source_file", "line_no", "card_last4")


def split_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Installment number and count from the installment text."""
    return clean.split_installments(_kept(spark, folder)).select(
        "source_file", "line_no", "installment_text", "installment_number", "installment_count"
    )


def clean_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The typed staging table: every cleaning rule applied to every kept line."""
    return clean.clean_statement_lines(_kept(spark, folder))


# ---- star schema ------------------------------------------------------------


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense transaction ids in (file, line) order."""
    kept = _kept(spark, folder).select("source_file", "line_no")
    return with_dense_line_key(kept, "transaction_id")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension."""
    return _star(spark, folder).dim_date


def dim_holder(spark: SparkSession, folder: str) -> DataFrame:
    """The holder dimension (name and card)."""
    return _star(spark, folder).dim_holder


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """The category dimension."""
    return _star(spark, folder).dim_category


def dim_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """The merchant dimension."""
    return _star(spark, folder).dim_merchant


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The four dimension ids of every kept line."""
    p = prepared(spark, folder)
    s = p.star
    return star_ops.resolve_keys(p.clean, s.dim_date, s.dim_holder, s.dim_category, s.dim_merchant).select(
        "source_file", "line_no", "date_id", "holder_id", "category_id", "merchant_id"
    )


def fact_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction fact."""
    return _star(spark, folder).fact_transaction


# ---- audits -----------------------------------------------------------------


def audit_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines per loadable file, with a total row."""
    p = prepared(spark, folder)
    return audit.audit_extract(p.files, p.clean)


def audit_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned categories, merchants and holder names."""
    return audit.audit_cardinality(_star(spark, folder))


def audit_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each star table."""
    return audit.audit_tables(_star(spark, folder))


# ---- reports ----------------------------------------------------------------


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of all transactions, net of credits."""
    return reports.overall_kpis(_star(spark, folder))


def spend_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per holder name and card, largest first."""
    return reports.spend_by_card(_star(spark, folder))


def spend_by_holder_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly purchases per holder name."""
    return reports.spend_by_holder_month(_star(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten categories with the largest purchase totals."""
    return reports.top_categories(_star(spark, folder))


def monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly purchase series by purchase date."""
    return reports.monthly_spend(_star(spark, folder))


def holder_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holder names compared over all their cards."""
    return reports.holder_comparison(_star(spark, folder))


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """The ten merchants with the largest purchase totals."""
    return reports.top_merchants(_star(spark, folder))


def installment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases by single payment, 2 to 6 and 7 or more installments."""
    return reports.installment_mix(_star(spark, folder))


def spend_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per weekday of the purchase date."""
    return reports.spend_by_weekday(_star(spark, folder))


def refunds_by_holder_category(spark: SparkSession, folder: str) -> DataFrame:
    """Credits per holder name and category, most negative first."""
    return reports.refunds_by_holder_category(_star(spark, folder))


def foreign_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every row charged in US dollars."""
    return reports.foreign_transactions(_star(spark, folder))


def quarterly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per calendar quarter."""
    return reports.quarterly_spend(_star(spark, folder))


def category_month_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase totals per month and category."""
    return reports.category_month_heatmap(_star(spark, folder))


def holder_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase totals per holder and category with subtotals and a grand total."""
    return reports.holder_category_rollup(_star(spark, folder))


def top_merchants_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest merchants of each month."""
    return reports.top_merchants_by_month(_star(spark, folder))


def month_over_month_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly purchase totals with the change from the month before."""
    return reports.month_over_month_spend(_star(spark, folder))


# ---- measures and dashboards ---------------------------------------------------


def measure_total_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend measure over all transactions."""
    return measures.measure_table(_star(spark, folder), "total_spend")


def measure_avg_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Average ticket measure over all transactions."""
    return measures.measure_table(_star(spark, folder), "avg_ticket")


def measure_purchase_count(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase count measure over all transactions."""
    return measures.measure_table(_star(spark, folder), "purchase_count")


def measure_refund_total(spark: SparkSession, folder: str) -> DataFrame:
    """Refund total measure over all transactions."""
    return measures.measure_table(_star(spark, folder), "refund_total")


def measure_category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of spend within each year."""
    return measures.category_share(_star(spark, folder), by=("year",))


def measure_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The four measures per holder name and year for the years 2024 and 2025."""
    return measures.measure_slice(_star(spark, folder))


def dash_kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """KPI cards per year."""
    return measures.dash_kpi_cards(_star(spark, folder))


def dash_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase total and count of every category."""
    return measures.dash_category_spend(_star(spark, folder))


def dash_holder_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each holder name's share of all purchases."""
    return measures.dash_holder_share(_star(spark, folder))


def dash_single_vs_installment(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases paid at once versus in installments."""
    return measures.dash_single_vs_installment(_star(spark, folder))


def dash_overview_slicers(spark: SparkSession, folder: str) -> DataFrame:
    """The overview dashboard's data for every choice of its slicers."""
    return measures.dash_overview_slicers(_star(spark, folder))


def dash_detail_slicers(spark: SparkSession, folder: str) -> DataFrame:
    """The holder and payment dashboards' data for every choice of their slicers."""
    return measures.dash_detail_slicers(_star(spark, folder))


def report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """All business reports stored over one published run, with their rows and totals."""
    run = warehouse.write_warehouse(_star(spark, folder), scratch_path(spark, "warehouse"))
    return reports.store_reports(warehouse.read_run(spark, run), f"{run.location}/reports/{run.run_id}")


# ---- statements -------------------------------------------------------------


def statement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Line count, purchases, credits and balance per statement file."""
    p = prepared(spark, folder)
    return statements.statement_totals(p.files, p.clean)


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines inside each statement file."""
    return quality.duplicate_line_report(prepared(spark, folder).raw())


def restatement_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Lines added and removed by each corrected statement."""
    p = prepared(spark, folder)
    return statements.restatement_diff(p.files, p.raw())


def restatement_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the latest file of every statement, merged batch by batch
    as files arrive (one half-year of arrivals per batch).

    Each batch appends its lines to the stored state and rewrites only the
    list of files seen (one row per file); the merged fact is the view of
    that state in which every statement keeps its latest file's lines.
    """
    p = prepared(spark, folder)
    files = statements.loadable(p.files).select("account_id", "closing_date", "received_at", "source_file")
    period = F.year("received_at") * 10 + F.when(F.month("received_at") <= 6, 1).otherwise(2)
    periods = [r[0] for r in files.select(period.alias("_p")).distinct().orderBy("_p").collect()]
    location = scratch_path(spark, "restatements")
    seen = None
    for value in periods:
        batch_files = files.where(period == value)
        batch_lines = p.clean.join(batch_files.select("source_file"), "source_file", "left_semi")
        batch_lines.write.mode("append").parquet(f"{location}/lines")
        merged_files = batch_files if seen is None else seen.unionByName(batch_files)
        seen = materialize(merged_files.distinct(), "merge_files")
    merged = statements.merged_view(seen, spark.read.parquet(f"{location}/lines"))
    return merged.select(
        "account_id",
        "closing_date",
        "source_file",
        "line_no",
        "purchase_date",
        "holder_name",
        "card_last4",
        "category_name",
        "merchant_name",
        "amount_brl",
    )


def maintained_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly purchase totals kept up to date month by month as files arrive,
    with every change; the first month is delivered twice."""
    p = prepared(spark, folder)
    month = F.date_format("received_at", "yyyy-MM-01").alias("batch")
    files = materialize(statements.loadable(p.files).select(*maintained.FILE, month), "files")
    # Dealt by month of arrival once, so each batch reads its own lines only.
    lines = materialize(p.clean.select(*maintained.FILE, "card_last4", "purchase_date", "amount_brl", month), "lines", ["batch"])
    figures = maintained.MaintainedFigures(spark, scratch_path(spark, "maintained"))
    batches = [r[0] for r in files.select("batch").distinct().orderBy("batch").collect()]
    for batch in batches + batches[:1]:
        of = F.col("batch") == batch
        figures.apply(batch, files.where(of), lines.where(of), {"months": maintained.monthly_changes})
    log = figures.read("months")
    return log.select(F.to_date("batch").alias("batch_month"), "year", "month", "purchases", "total", "change")


def out_of_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed after a later statement of the same account."""
    return statements.out_of_order_files(src.read_landing(spark, folder).files)


def installment_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Installment purchases linked across statements."""
    return statements.installment_chains(prepared(spark, folder).clean)


def installment_commitments(spark: SparkSession, folder: str) -> DataFrame:
    """Installments still to be billed after each account's latest statement."""
    p = prepared(spark, folder)
    return statements.installment_commitments(p.files, p.clean)


def bill_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement split among the registered card holders."""
    p = prepared(spark, folder)
    return statements.bill_split(p.current(), p.landing.cards)


def refund_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every credit with the purchase that it reverses."""
    return refunds.refund_matches(prepared(spark, folder).current())


def fx_rate_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase valued in US dollars at the latest rate seen by its date."""
    return timelines.fx_rate_in_force(prepared(spark, folder).current())


def card_holder_history(spark: SparkSession, folder: str) -> DataFrame:
    """Who held each card from when to when."""
    return timelines.card_holder_history(prepared(spark, folder).current())


def spending_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Three or more charges by one merchant on one card within days."""
    return timelines.spending_bursts(prepared(spark, folder).current())


def spend_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Statements from which a holder's spending stays on another level."""
    p = prepared(spark, folder)
    return levels.spend_change_points(p.files, p.current())


# ---- quality ----------------------------------------------------------------


def account_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Running balance of each account across its statements."""
    p = prepared(spark, folder)
    return statements.account_ledger(p.files, p.clean)


def installment_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Expected billing month of every installment still open."""
    return statements.installment_schedule(prepared(spark, folder).clean)


def statement_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Months for which an account has no statement that can be loaded."""
    return statements.statement_gaps(src.read_landing(spark, folder).files)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every field the cleaning had to replace, per line and reason."""
    return quality.quarantine_bad_lines(prepared(spark, folder).raw())


def match_cards_to_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's card checked against the card registry."""
    p = prepared(spark, folder)
    return quality.match_cards_to_registry(p.clean, p.landing.cards, cleaned=True)


def category_drift_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants whose lines carry several categories."""
    return quality.category_drift_by_merchant(prepared(spark, folder).clean)


def holder_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Name spellings and cards grouped into holder identities."""
    return identity.holder_identity_components(prepared(spark, folder).clean)


def holder_spend_by_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per holder identity."""
    return identity.holder_spend_by_identity(prepared(spark, folder).clean)


# ---- estimates --------------------------------------------------------------


def approx_distinct_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct merchants per month."""
    return approx.approx_distinct_merchants(_star(spark, folder))


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile purchase per category."""
    return approx.approx_ticket_quantiles(_star(spark, folder))


def approx_top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants with at least one percent of all purchases."""
    return approx.approx_top_merchants(_star(spark, folder))


# ---- publishing -------------------------------------------------------------


def load_star_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full load into a new warehouse location under the checkpoint folder;
    returns the published fact as read back."""
    _, run = load.load_star_full(spark, folder, scratch_path(spark, "warehouse"))
    return warehouse.read_run(spark, run).fact_transaction


def etl_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run into a new warehouse location; rows per published
    table as read back from storage."""
    star = load.run_pipeline(spark, folder, scratch_path(spark, "warehouse"))
    return audit.audit_tables(star)


def write_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star as a new run; rows per table as read back."""
    run = warehouse.write_warehouse(_star(spark, folder), scratch_path(spark, "warehouse"))
    return audit.table_counts(warehouse.read_run(spark, run).tables())


def read_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load, publish and reopen a run; rows and orphan fact rows per table."""
    location = scratch_path(spark, "warehouse")
    load.load_star_full(spark, folder, location)
    return warehouse.orphan_report(warehouse.read_warehouse(spark, location))


def load_star_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Offer the delivered files in arrival order, one half-year of
    arrivals per batch, then offer the first half-year again; return the
    loaded lines with their natural values."""
    land = src.read_landing(spark, folder)
    wh = incremental.IncrementalWarehouse(spark, scratch_path(spark, "incremental"))
    quarter = F.year("received_at") * 10 + F.when(F.month("received_at") <= 6, 1).otherwise(2)
    tagged = land.files.select("source_file", quarter.alias("_q"))
    periods = [r[0] for r in tagged.select("_q").distinct().orderBy("_q").collect()]
    for q in periods + periods[:1]:
        incremental.load_batch(wh, land, tagged.where(F.col("_q") == q))
    return incremental.natural_rows(wh)


# ---- insights ---------------------------------------------------------------


def predict_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted category for every uncategorized line."""
    return insights.predict_missing_category(prepared(spark, folder).clean)


def category_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the category model and its baseline."""
    return insights.category_model_accuracy(prepared(spark, folder).clean)


def merchant_cluster_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per merchant, however its name is written."""
    return insights.merchant_cluster_spend(_star(spark, folder))


def merchant_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants whose names are one or two typing errors apart."""
    return typos.merchant_typos(insights.merchant_cluster_spend(_star(spark, folder)))


def merchant_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants favoured by the customers of the tenth largest merchant."""
    lines = prepared(spark, folder).current()
    return affinity.merchant_affinity(lines, affinity.nth_merchant(lines, 10))


def merchant_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptor variants grouped into canonical merchants."""
    return insights.merchant_name_clusters(_star(spark, folder))


def spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's purchase total per holder name."""
    return insights.spend_forecast(_star(spark, folder))


def unusual_amount_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases unusual for their card and merchant history."""
    return insights.unusual_amount_flags(_star(spark, folder))


def recurring_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants that charge a card month after month."""
    return insights.recurring_charges(_star(spark, folder))
