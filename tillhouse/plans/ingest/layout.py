"""Purchase file schema: expected header, missing-value markers and field types."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column

from tillhouse.functions import fields
from tillhouse.schemas import PRICE_TYPE

# Strings treated as missing: the empty string and the default pandas NA values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A text field that is exactly these four characters is stored as one apostrophe.
QUOTE_PLACEHOLDER = r"[\"]"


@dataclass(frozen=True)
class Field:
    """A field definition. `convert` builds SQL that parses the value, yielding null if invalid."""

    header: str
    convert: Callable[[str], str]
    empty_if_missing: bool = False
    required: bool = False
    limit: int | None = None
    number_type: str | None = None

    @property
    def name(self) -> str:
        return self.header.lower()


Layout = tuple[Field, ...]


def is_missing(expr: str) -> str:
    return f"{expr} IN {MISSING_MARKERS}"


def _text(header: str, limit: int, **options: bool) -> Field:
    def convert(expr: str) -> str:
        return rf"if({expr} = r'{QUOTE_PLACEHOLDER}', '\'', {fields.to_varchar(expr, limit)})"

    return Field(header, convert, limit=limit, **options)


def replace_field(layout: Layout, new_field: Field) -> Layout:
    return tuple(
        new_field if field.header == new_field.header else field for field in layout
    )


def constrain_field(
    field: Field,
    *,
    limit: int | None = None,
    number_type: str | None = None,
    required: bool = False,
) -> Field:
    """Return the field with a lower length limit, narrower numeric type or not-null constraint."""
    convert = field.convert
    if field.limit and limit and limit < field.limit:
        field = replace(field, convert=_text(field.header, limit).convert, limit=limit)
    elif field.number_type and number_type not in (None, field.number_type):
        field = replace(
            field,
            convert=lambda expr: fields.null_if_inexact(convert(expr), number_type),
        )
    return replace(field, required=field.required or required)


PURCHASES_LAYOUT: Layout = (
    _text("InvoiceNo", 10),
    _text("StockCode", 20),
    _text("Description", 70, empty_if_missing=True),
    Field("Quantity", fields.to_int, number_type="int"),
    Field("InvoiceDate", fields.to_timestamp),
    Field("UnitPrice", fields.to_price, number_type=PRICE_TYPE),
    _text("CustomerID", 10, empty_if_missing=True),
    _text("Country", 30),
)

# For targets that key on a numeric customer ID and keep missing descriptions null.
NUMERIC_CUSTOMER_ID_LAYOUT: Layout = replace_field(
    replace_field(PURCHASES_LAYOUT, _text("Description", 70)),
    Field("CustomerID", fields.to_whole_number, required=True, number_type="bigint"),
)

# For loads that replace whole invoices and therefore need an invoice number on every line.
REQUIRED_INVOICE_LAYOUT: Layout = replace_field(
    PURCHASES_LAYOUT, _text("InvoiceNo", 10, required=True)
)


def is_valid_header(text: Column) -> Column:
    """Check that the header matches the field names in order and case. Allow quotes and a BOM."""
    header_pattern = ",".join(
        f'(?:{field.header}|"{field.header}")' for field in PURCHASES_LAYOUT
    )
    return text.rlike(rf"\A\x{{FEFF}}?{header_pattern}\z")
