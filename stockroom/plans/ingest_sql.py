"""Expected-result SQL (DuckDB dialect) for the keyed loads, over the landed row tables."""

_LAST = """
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
           ORDER BY run_date DESC, batch_id DESC, source_file DESC, source_row DESC) AS rn
  FROM {table} WHERE {filled} {extra})
WHERE rn = 1
"""


def _filled(key: list[str]) -> str:
    return " AND ".join(f"{k} IS NOT NULL AND {k} <> ''" for k in key)


def last_row_sql(table: str, key: list[str], cols: str, extra: str = "") -> str:
    return _LAST.format(cols=cols, key=", ".join(key), table=table, filled=_filled(key),
                        extra=extra)


RATINGS_TABLE_SQL = last_row_sql("rating_rows", ["userid", "movieid"],
                                 "userid, movieid, rating, rated_at, channel")
TAGS_TABLE_SQL = last_row_sql("tag_rows", ["userid", "movieid", "tagged_at"],
                              "userid, movieid, tagged_at, tag")
LAST_TAG_ROWS_SQL = last_row_sql(
    "tag_rows", ["userid", "movieid", "tagged_at"],
    "batch_id, run_date, source_file, source_row, userid, movieid, tag, tagged_at")

DROP_NULL_KEYS_SQL = f"SELECT * FROM rating_rows WHERE {_filled(['userid', 'movieid'])}"

GROUP_HAVING_SQL = """
SELECT userid, movieid, count(*) AS row_count FROM rating_rows
GROUP BY userid, movieid HAVING count(*) > 1
"""

REPLACE_BY_KEYS_SQL = f"""
WITH t AS ({last_row_sql('rating_rows', ['userid', 'movieid'],
                         'userid, movieid, rating, rated_at, channel',
                         "AND run_date < '20250701'")}),
     b AS ({last_row_sql('rating_rows', ['userid', 'movieid'],
                         'userid, movieid, rating, rated_at, channel',
                         "AND run_date >= '20250701'")})
SELECT * FROM t WHERE userid NOT IN (SELECT userid FROM b)
UNION ALL SELECT * FROM b
"""

# The columns of order_headers, in table order.
ORDER_HEADER_COLUMNS = [
    "salesorderid", "revisionnumber", "orderdate", "duedate", "shipdate", "status",
    "onlineorderflag", "purchaseordernumber", "accountnumber", "customerid", "salespersonid",
    "territoryid", "billtoaddressid", "shiptoaddressid", "shipmethodid", "creditcardid",
    "creditcardapprovalcode", "currencyrateid", "subtotal", "taxamt", "freight", "totaldue",
    "comment", "modifieddate", "rowguid",
]

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT 'order_headers' AS model, '{c}' AS column_name, 'not_null' AS test, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM order_headers"
    for c in ORDER_HEADER_COLUMNS)

_UNIQUE = """
SELECT '{t}' AS model, '{name}' AS column_name, 'unique' AS test, count(*) AS failures FROM (
  SELECT {cols} FROM {t} WHERE {present} GROUP BY {cols} HAVING count(*) > 1)
"""

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    _UNIQUE.format(t=t, name=",".join(c), cols=", ".join(c),
                   present=" AND ".join(f"{x} IS NOT NULL" for x in c))
    for t, c in [("rating_rows", ["userid", "movieid"]),
                 ("tag_rows", ["userid", "movieid", "tagged_at"]),
                 ("weather_payloads", ["request_id"]),
                 ("landing_files", ["path"]),
                 ("order_details", ["salesorderdetailid"])])
