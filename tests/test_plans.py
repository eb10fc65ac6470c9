"""Plan properties on the landed tables: no Python in report plans, pushdown, partition independence."""

from ledgerspark.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_evaluation(spark, sf001):
    for job in [jobs.bank_summary, jobs.monthly_cashflow, jobs.spending_by_category, jobs.securities_portfolio,
                jobs.running_bank_balance, jobs.wealth_overview]:
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.standardize_amounts(spark, sf001))
    assert "ReadSchema: struct<source_file:string,line_no:int,amount:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        a = sorted(tuple(r) for r in jobs.bank_summary(spark, sf001).collect())
        spark.conf.set(key, "11")
        b = sorted(tuple(r) for r in jobs.bank_summary(spark, sf001).collect())
    finally:
        spark.conf.set(key, old)
    assert a == b


def test_ledger_law_read_equals_kept_plus_rejected(spark, sf001):
    from ledgerspark.plans import ledger as L

    lines = L.bank_lines_table(spark, sf001)
    kept = lines.where("reject_reason is null").count()
    rejected = lines.where("reject_reason is not null").count()
    distinct = spark.read.parquet(f"{sf001}/bank_export_rows.parquet").join(
        spark.read.parquet(f"{sf001}/source_registry.parquet").where("kind = 'bank_csv' and enabled"), "source_id"
    ).select("source_file", "line_no").distinct().count()
    assert kept + rejected == distinct


def test_learned_category_holdout_accuracy(spark, sf001):
    p = jobs.learned_spending_category(spark, sf001).where("is_holdout")
    n = p.count()
    hits = p.where("predicted_category = label").count()
    assert n > 0 and hits / n >= 0.9
