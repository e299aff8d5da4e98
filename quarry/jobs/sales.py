"""Sales jobs over store receipts (``store_receipts``) and ticket lines (``ticket_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import load, sql_round
from quarry.plans import sales as S
from quarry.sources import read_csv_typed


def store_price_in_dollars(spark: SparkSession, root: str) -> DataFrame:
    """Store sales with the price converted to dollars."""
    return S.convert_currency(load(spark, root, "store_receipts"))


STORE_PRICE_IN_DOLLARS_SQL = """
SELECT receipt_id, tienda, color, precio_venta, precio_venta / CAST(3.71 AS DOUBLE) AS precio_venta_usd
FROM store_receipts
"""


def ticket_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored ticket lines with the declared schema."""
    return load(spark, root, "ticket_lines", S.TICKET_LINES_SCHEMA)


def line_total_and_tax(spark: SparkSession, root: str) -> DataFrame:
    """Each sales line with total and tax."""
    return S.line_total_and_tax(ticket_lines(spark, root))


_LINE_TOTAL = sql_round("CAST(CANTIDAD AS DOUBLE) * CAST(PRECIO AS DOUBLE)", 4)
LINE_TOTAL_AND_TAX_SQL = f"""
SELECT *, {sql_round("CAST(0.18 AS DOUBLE) * precio_total", 4)} AS impuesto FROM (
  SELECT *, {_LINE_TOTAL} AS precio_total FROM ticket_lines)
"""


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product and client: total quantity and the sum of unit prices."""
    return S.sales_summary(ticket_lines(spark, root))


SALES_SUMMARY_SQL = """
SELECT PRODUCTO, CLIENTE, sum(CAST(CANTIDAD AS DOUBLE)) AS CANTIDAD_TOTAL,
       sum(CAST(PRECIO AS DOUBLE)) AS VENTA_TOTAL
FROM ticket_lines GROUP BY PRODUCTO, CLIENTE ORDER BY PRODUCTO DESC NULLS LAST, CLIENTE ASC NULLS LAST
"""


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return S.top_products_by_revenue(ticket_lines(spark, root))


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT PRODUCTO, sum({_LINE_TOTAL}) AS revenue
FROM ticket_lines WHERE PRODUCTO IS NOT NULL GROUP BY PRODUCTO
ORDER BY revenue DESC NULLS LAST, PRODUCTO LIMIT 10
"""


def load_ticket_lines(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Ticket lines from a text file with header, bound by position to the declared five columns."""
    return read_csv_typed(spark, path, S.TICKET_LINES_SCHEMA, sep)
