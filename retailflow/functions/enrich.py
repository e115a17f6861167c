"""Scalar columns of the enriched ingest: invoice time, line total, message key.

Invoice dates are wall-clock text `M/d/yyyy H:mm` (one or two digits for month,
day and hour, four for the year, two for minutes). The text is matched with a
regular expression and the instant is built with `make_timestamp(..., 'UTC')`,
so the result never depends on the session time zone and never accepts
seconds, two-digit years or surrounding spaces. Calendar parts (day, month) are
taken from the same text, again independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted invoice date text: month/day/four-digit year, hour:two-digit minutes.
INVOICE_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(text: Column):
    """month, day, year, hour, minute of text already known to match the pattern.

    Plain delimiter searches (`substring_index`) rather than a second regular
    expression; the pattern check in `_parse` guarantees the layout.
    """
    date, clock = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    pieces = [
        F.substring_index(date, "/", 1),
        F.substring_index(F.substring_index(date, "/", 2), "/", -1),
        F.substring_index(date, "/", -1),
        F.substring_index(clock, ":", 1),
        F.substring_index(clock, ":", -1),
    ]
    return [p.try_cast("int") for p in pieces]


def _parse(text: Column) -> Column:
    month, day, year, hour, minute = _parts(text)
    return F.when(text.rlike(INVOICE_DATE_PATTERN),
                  F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC")))


def invoice_time(date_text="InvoiceDate", strict: bool = True) -> Column:
    """Instant of an invoice date taken as UTC.

    Strict: text that does not match or names no real time (30 February, hour
    24) fails the query. Lenient: such text gives null. Null text is null.
    The text is matched once and split once per row.
    """
    text = _col(date_text)
    ts = _parse(text)
    if not strict:
        return ts
    failure = F.raise_error(F.concat(F.lit("unparseable InvoiceDate: "), text)).cast("timestamp")
    return F.coalesce(ts, F.when(text.isNotNull(), failure))


def invoice_day(date_text="InvoiceDate") -> Column:
    """Calendar date of the invoice text; text that is not a real time fails the query."""
    text = _col(date_text)
    month, day, year, _, _ = _parts(text)
    return F.when(invoice_time(text).isNotNull(), F.make_date(year, month, day))


def invoice_month(date_text="InvoiceDate") -> Column:
    """First day of the invoice's month."""
    return F.trunc(invoice_day(date_text), "month")


def line_total(quantity="Quantity", unit_price="UnitPrice") -> Column:
    """Quantity times UnitPrice as one unrounded double product (NaN price gives NaN)."""
    return _col(quantity).cast("double") * _col(unit_price)


def revenue_term(quantity="Quantity", unit_price="UnitPrice") -> Column:
    """Line total for revenue sums: NaN-price lines contribute nothing."""
    price = _col(unit_price)
    return F.when(~F.isnan(price), line_total(quantity, price))


def message_key(invoice_no="InvoiceNo") -> Column:
    """UTF-8 bytes of the invoice number, the key of every message."""
    return F.encode(_col(invoice_no), "UTF-8")


def is_sale(invoice_no="InvoiceNo") -> Column:
    """True for invoices that are neither cancellations (C...) nor adjustments (A...)."""
    no = _col(invoice_no)
    return ~(no.startswith("C") | no.startswith("A"))


def is_cancellation(invoice_no="InvoiceNo") -> Column:
    return _col(invoice_no).startswith("C")


def enrich(df, strict_dates: bool = True):
    """Add InvoiceDateParsed and TotalAmount, keeping every input column."""
    return df.withColumns({
        "InvoiceDateParsed": invoice_time("InvoiceDate", strict=strict_dates),
        "TotalAmount": line_total(),
    })
