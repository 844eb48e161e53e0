"""Convert spreadsheet cells to typed values.

A cell is a struct with either ``text_value`` or ``number_value`` set. Values that cannot be converted to the
target type become null, so a malformed cell cannot fail an import. Dates are stored as the number of days
since the row's ``epoch`` column.
"""

from datetime import date

from ledgerlens.functions.expressions import literal

# Spreadsheet serial dates count days since SERIAL_EPOCH, unless the workbook uses the 1904 date system.
SERIAL_EPOCH = date(1899, 12, 30)
EPOCH_1904 = date(1904, 1, 1)

_MIN_SERIAL_DAY = f"datediff({literal(date.min)}, epoch)"
_MAX_SERIAL_DAY = f"datediff({literal(date.max)}, epoch)"
_SECONDS_PER_DAY = 86_400


def cast_cell(cell: str, data_type: str) -> str:
    """Cast a cell to the declared column type."""
    match data_type:
        case "STRING":
            return as_text(cell)
        case "INT":
            return f"try_cast({_whole_number(cell)} AS INT)"
        case "DATE":
            return as_date(cell)
        case "TIMESTAMP_NTZ":
            return as_timestamp(cell)
        case _:
            return f"try_cast({cell}.number_value AS {data_type})"


def as_text(cell: str) -> str:
    """Return a text or integer cell as a string, since spreadsheets auto-convert IDs to numbers."""
    integer_value = _whole_number(cell)
    # Adding zero normalizes -0.0 to 0.0.
    return f"IF({integer_value} IS NULL, {cell}.text_value, format_string('%.0f', {integer_value} + 0D))"


def as_date(cell: str) -> str:
    days = f"floor({cell}.number_value)"
    date_expr = f"date_add(epoch, CAST({days} AS INT))"
    return (
        f"IF({days} BETWEEN {_MIN_SERIAL_DAY} AND {_MAX_SERIAL_DAY}, {date_expr}, NULL)"
    )


def as_timestamp(cell: str) -> str:
    """Convert a serial date to a timestamp, rounding to the nearest second to remove floating-point error."""
    seconds = f"round({cell}.number_value * {_SECONDS_PER_DAY})"
    min_sec = f"{_MIN_SERIAL_DAY} * {_SECONDS_PER_DAY}L"
    max_sec = f"({_MAX_SERIAL_DAY} + 1) * {_SECONDS_PER_DAY}L - 1"
    timestamp = f"CAST(epoch AS TIMESTAMP_NTZ) + INTERVAL '1' SECOND * CAST({seconds} AS BIGINT)"
    return f"IF({seconds} BETWEEN {min_sec} AND {max_sec}, {timestamp}, NULL)"


def parse_amount_cell(cell: str, data_type: str) -> str:
    """Parse an amount from a numeric cell or a plain decimal string."""
    text = f"trim({cell}.text_value)"
    decimal_text = rf"IF({text} RLIKE r'\A[+-]?[0-9]+(\.[0-9]+)?\z', {text}, NULL)"
    return f"coalesce({cast_cell(cell, data_type)}, try_cast({decimal_text} AS {data_type}))"


def parse_month_cell(cell: str) -> str:
    """Parse a serial date, a 'yyyy-MM-dd' string, or a 'yyyy-MM' string (as the first of the month)."""
    text = f"{cell}.text_value"
    date_text = (
        rf"IF({text} RLIKE r'\A(?!0000)[0-9]{{4}}(-[0-9]{{2}}){{1,2}}\z', {text}, NULL)"
    )
    return f"coalesce({as_date(cell)}, try_cast({date_text} AS DATE))"


def _whole_number(cell: str) -> str:
    return f"IF({cell}.number_value = rint({cell}.number_value), {cell}.number_value, NULL)"
