"""Business rules for purchase line items, shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY_TYPE


def has_customer_id(column: str = "customerid") -> Column:
    """Check that the id is neither null nor empty, which excludes guests. The id is not trimmed."""
    return F.col(column) != ""


def is_sale() -> Column:
    """Check that quantity and price are positive, which excludes returns, gifts and corrections."""
    return (F.col("quantity") > 0) & (F.col("unitprice") > 0)


def is_valid() -> Column:
    """Check for a sale to a known customer. All three predicates push down to a Parquet scan."""
    return has_customer_id() & is_sale()


def is_valid_and_dated() -> Column:
    return is_valid() & F.col("invoicedate").isNotNull()


def line_amount() -> Column:
    """Return the exact, signed product of quantity and unit price."""
    return F.col("quantity") * F.col("unitprice")


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null monetary amount with zero."""
    return F.coalesce(amount, F.lit(0).cast(MONEY_TYPE))


def truncate_to_day(column: str = "invoicedate") -> Column:
    return F.col(column).cast("date")


def truncate_to_month(column: str = "invoicedate") -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(column), "month")


def normalize_customer_id(customer_id: Column) -> Column:
    """Strip padding and a `.0` suffix: ` 123`, `0123` and `123.0` all become `123`.

    The id remains a string, so it can be any length. Non-numeric ids are only trimmed.
    """
    return F.regexp_replace(F.trim(customer_id), r"\A0*([0-9]+)(?:\.0)?\z", "$1")
