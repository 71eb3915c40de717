import pytest

from stockroom.plans import ingest, ingest_sql, marts, marts_sql, reports, reports_sql
from tests.helpers import assert_same, duck

CASES = [
    (marts.run_dim_product, marts_sql.DIM_PRODUCT_SQL),
    (marts.run_dim_address, marts_sql.DIM_ADDRESS_SQL),
    (marts.run_dim_customer, marts_sql.DIM_CUSTOMER_SQL),
    (marts.run_dim_credit_card, marts_sql.DIM_CREDIT_CARD_SQL),
    (marts.run_dim_order_status, marts_sql.DIM_ORDER_STATUS_SQL),
    (marts.run_dim_date, marts_sql.DIM_DATE_SQL),
    (marts.run_fct_sales, marts_sql.FCT_SALES_SQL),
    (marts.run_obt_sales, marts_sql.OBT_SALES_SQL),
    (reports.run_distinct_values, reports_sql.DISTINCT_CATEGORIES_SQL),
    (reports.run_monthly_sales, reports_sql.MONTHLY_SALES_SQL),
    (reports.run_revenue_breakdown, reports_sql.REVENUE_BREAKDOWN_SQL),
    (reports.run_annual_revenue_report, reports_sql.ANNUAL_REVENUE_SQL),
    (reports.run_top_products_report, reports_sql.TOP_PRODUCTS_SQL),
    (reports.run_rank_in_period, reports_sql.RANK_IN_PERIOD_SQL),
    (reports.run_share_of_total, reports_sql.SHARE_OF_TOTAL_SQL),
    (reports.run_period_rollup, reports_sql.PERIOD_ROLLUP_SQL),
    (reports.run_moving_average, reports_sql.MOVING_AVERAGE_SQL),
    (reports.run_order_rollup, reports_sql.ORDER_ROLLUP_SQL),
    (reports.run_sort_limit, reports_sql.SORT_LIMIT_SQL),
    (reports.run_union_all, reports_sql.UNION_ALL_SQL),
    (reports.run_sequence_key, reports_sql.SEQUENCE_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_expected_sql(spark, job, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


INGEST_CASES = [
    (ingest.run_drop_null_keys, ingest_sql.DROP_NULL_KEYS_SQL),
    (ingest.run_dedupe_last_wins, ingest_sql.LAST_TAG_ROWS_SQL),
    (ingest.run_group_having, ingest_sql.GROUP_HAVING_SQL),
    (ingest.run_ingest_ratings, ingest_sql.RATINGS_TABLE_SQL),
    (ingest.run_ingest_tags, ingest_sql.TAGS_TABLE_SQL),
    (ingest.run_upsert_rating_batch, ingest_sql.RATINGS_TABLE_SQL),
    (ingest.run_replay_ratings, ingest_sql.RATINGS_TABLE_SQL),
    (ingest.run_replace_by_keys, ingest_sql.REPLACE_BY_KEYS_SQL),
    (ingest.run_snapshot_table, ingest_sql.RATINGS_TABLE_SQL),
    (ingest.run_check_unique, ingest_sql.CHECK_UNIQUE_SQL),
    (ingest.run_check_not_null, ingest_sql.CHECK_NOT_NULL_SQL),
]


@pytest.mark.parametrize("job,sql", INGEST_CASES, ids=[c[0].__name__ for c in INGEST_CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ingest_matches_expected_sql(spark, job, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_incremental_fact_equals_full_fact(spark, sf01):
    assert_same(marts.run_incremental_fct_sales(spark, sf01), duck(sf01), marts_sql.FCT_SALES_SQL)


def test_incremental_rerun_changes_nothing(spark, sf01, tmp_path):
    from stockroom.sources.tables import sales_tables
    t = sales_tables(spark, sf01)
    root, state = str(tmp_path / "f"), str(tmp_path / "hwm.json")
    assert marts.incremental_fact(spark, t["order_headers"], t["order_details"], root, state).inserted > 0
    assert marts.incremental_fact(spark, t["order_headers"], t["order_details"], root, state) == (0, 0, 0)


def test_build_warehouse_reports_43_tests(spark, sf01, tmp_path):
    out = marts.build_warehouse(spark, sf01, str(tmp_path / "wh")).collect()
    assert len(out) == 43
    got = {(r.model, r.column_name, r.test): r.failures for r in out}
    assert got[("fct_sales", "sales_key", "unique")] == 0
    assert got[("obt_sales", "sales_key", "not_null")] == 0
    # Orders without a card still get the key of NULL, so the key is never NULL.
    assert got[("fct_sales", "creditcard_key", "not_null")] == 0
    assert got[("dim_order_status", "order_status", "not_null")] == 1


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_natural_id_lines_equal_the_star_join(spark, folder, request):
    from tests.helpers import rows_of
    d = request.getfixturevalue(folder)
    obt = marts.sales_wide(spark, d)
    cols = [c for c in obt.columns if c != "sales_key"]
    assert rows_of(marts.sales_lines(spark, d).select(*cols)) == rows_of(obt.select(*cols))


def test_build_warehouse_matches_expected_sql(spark, sf01, tmp_path):
    out = marts.build_warehouse(spark, sf01, str(tmp_path / "wh"))
    assert_same(out, duck(sf01), marts_sql.WAREHOUSE_TESTS_SQL)


def test_wide_table_is_widened_after_its_shuffles(spark, sf01):
    plan = marts.run_obt_sales(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line and "_key#" in line]
    # The outermost join comes first.
    assert ["strategy=broadcast" in line for line in joins] == [True] * 3 + [False] * 3
