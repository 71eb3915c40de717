"""Order reports and audits against expected-result SQL."""

import pytest

from stockroom.plans import marts, orders, orders_sql
from tests.helpers import assert_same, duck

CASES = [
    (orders.run_customer_cohorts, orders_sql.CUSTOMER_COHORTS_SQL),
    (orders.run_missing_references, orders_sql.MISSING_REFERENCES_SQL),
    (orders.run_order_weather, orders_sql.ORDER_WEATHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_expected_sql(spark, job, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_cohorts_and_missing_orders_add_up_to_the_fact(spark, odd):
    cohorts, fact = orders.run_customer_cohorts(spark, odd), marts.run_fct_sales(spark, odd)
    assert cohorts.groupBy().sum("revenue").first()[0] == fact.groupBy().sum("revenue").first()[0]
    lost = orders.run_missing_references(spark, odd).where("table_name = 'order_details' and column_name = 'salesorderid'")
    lines = spark.read.parquet(f"{odd}/order_details.parquet").count()
    assert (lost.groupBy().sum("row_count").first()[0] or 0) == lines - fact.count()


def test_weather_matches_cities_however_they_are_written(spark):
    # Made-up orders: two places with weather, one unknown address.
    headers = spark.sql("""select * from values (1L, 10L, timestamp'2025-01-02 23:30:00'), (2L, 11L, timestamp'2025-01-02 00:00:00'),
        (3L, 99L, timestamp'2025-01-02 00:00:00') as t(salesorderid, shiptoaddressid, orderdate)""")
    lines = spark.sql("""select 1L as salesorderid, cast(2.5 as decimal(19,4)) as unitprice, cast(n as smallint) as orderqty
        from values (1), (3) as t(n)""")
    places = spark.createDataFrame([(10, " São Paulo "), (11, "Sao Paulo")], "addressid long, city string")
    seen = spark.sql("""select * from values ('SÃO PAULO', timestamp_ntz'2025-01-02 08:00:00', 20D, null),
        ('são paulo', timestamp_ntz'2025-01-02 09:00:00', 30D, 4D), (null, timestamp_ntz'2025-01-02 09:00:00', 1D, 1D)
        as t(city, time, temperature, wind_speed)""")
    found = {r.salesorderid: (r.city_name, r.total_revenue and float(r.total_revenue), r.observations, r.mean_temperature,
                              r.mean_wind_speed) for r in orders.order_weather(headers, lines, places, seen).collect()}
    assert found == {1: (" São Paulo ", 10.0, 2, 25.0, 4.0), 2: ("Sao Paulo", None, 0, None, None), 3: (None, None, 0, None, None)}
