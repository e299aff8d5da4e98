"""Sales reports over store receipts and ticket lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType, StringType, StructField, StructType

from quarry.functions import round_half_up, widen
from quarry.operators import asc, desc, top_k

# Ticket-line files as declared by their source, in file order.
TICKET_LINES_SCHEMA = StructType(
    [
        StructField("CODIGO", LongType()),
        StructField("PRODUCTO", StringType()),
        StructField("CLIENTE", StringType()),
        StructField("CANTIDAD", FloatType()),
        StructField("PRECIO", FloatType()),
    ]
)

USD_RATE = 3.71  # local currency units per dollar
TAX_RATE = 0.18


def convert_currency(receipts: DataFrame, rate: float = USD_RATE) -> DataFrame:
    """Add ``precio_venta_usd = precio_venta / rate``, unrounded."""
    return receipts.withColumn("precio_venta_usd", widen("precio_venta") / F.lit(rate))


def line_total(quantity: str = "CANTIDAD", price: str = "PRECIO") -> F.Column:
    """``round(quantity * price, 4)`` computed in double precision."""
    return round_half_up(widen(quantity) * widen(price), 4)


def line_total_and_tax(lines: DataFrame, rate: float = TAX_RATE) -> DataFrame:
    """Line total rounded to 4 places and tax on that rounded total, also 4 places."""
    with_total = lines.withColumn("precio_total", line_total())
    return with_total.withColumn("impuesto", round_half_up(F.lit(rate) * F.col("precio_total"), 4))


def sales_summary(lines: DataFrame) -> DataFrame:
    """Per product and client: summed quantity and summed unit price (quantity ignored), product descending.

    Clients break ties within a product, so the output order is fixed and a
    best-selling product's rows can be split across sort tasks.
    """
    return (
        lines.groupBy("PRODUCTO", "CLIENTE")
        .agg(
            F.sum(widen("CANTIDAD")).alias("CANTIDAD_TOTAL"),
            F.sum(widen("PRECIO")).alias("VENTA_TOTAL"),
        )
        .orderBy(desc("PRODUCTO"), asc("CLIENTE"))
    )


def top_products_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest summed line totals (null product excluded)."""
    revenue = (
        lines.filter(F.col("PRODUCTO").isNotNull())
        .groupBy("PRODUCTO")
        .agg(F.sum(line_total()).alias("revenue"))
    )
    return top_k(revenue, [desc("revenue"), asc("PRODUCTO")], k)
