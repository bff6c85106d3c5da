"""Print DataFrames to the console without truncation."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAGE_ROWS = 1000
# Longer values are printed in full but do not widen the column for other rows.
_MAX_COLUMN_WIDTH = 60


def print_rows(df: DataFrame) -> None:
    """Print every row without truncating values, fetching one partition at a time."""
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    string_columns = [
        F.coalesce(
            F.hex(name) if dtype == "binary" else F.col(name).cast("string"),
            F.lit("NULL"),
        )
        for name, dtype in renamed_df.dtypes
    ]
    row_iterator = renamed_df.select(*string_columns).toLocalIterator()
    page = list(islice(row_iterator, _PAGE_ROWS))
    widths = [
        min(max(map(len, column)), _MAX_COLUMN_WIDTH)
        for column in zip(df.columns, *page)
    ]

    def format_row(values: Sequence[str]) -> str:
        return f"|{'|'.join(map(str.ljust, values, widths))}|"

    border = f"+{'+'.join('-' * width for width in widths)}+"
    print(border, format_row(df.columns), border, sep="\n")
    while page:
        print(*map(format_row, page), sep="\n")
        page = list(islice(row_iterator, _PAGE_ROWS))
    print(border, flush=True)
