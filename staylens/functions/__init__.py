"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
it runs inside whole-stage code generation and never calls Python per row.
"""

from staylens.functions.dates import parse_iso_date, calendar_parts
from staylens.functions.money import parse_money
from staylens.functions.text import whitespace_tokens, word_runs, STOP_WORDS
from staylens.functions.missing import is_missing
from staylens.functions.grid import grid_cell

__all__ = [
    "parse_iso_date", "calendar_parts", "parse_money", "whitespace_tokens",
    "word_runs", "STOP_WORDS", "is_missing", "grid_cell",
]
