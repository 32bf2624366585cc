"""Column expressions: all built-in Spark functions, so they stay inside whole-stage code generation."""

from snapcast.functions.cleaning import fill_key, map_aliases, map_containing
from snapcast.functions.rules import minimum_rule, plausibility_rule, register_rule_functions
from snapcast.functions.timestamps import file_date, file_name, parse_timestamp, utc_date

__all__ = [
    "fill_key",
    "map_aliases",
    "map_containing",
    "minimum_rule",
    "plausibility_rule",
    "register_rule_functions",
    "file_date",
    "file_name",
    "parse_timestamp",
    "utc_date",
]
