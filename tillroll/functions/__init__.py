"""Column expressions: text parsers and calendar helpers."""
from tillroll.functions.parsing import blank_to_null, parse_money, parse_sale_time

__all__ = [
    "blank_to_null",
    "parse_money",
    "parse_sale_time",
]
