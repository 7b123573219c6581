"""Format numbers as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(column: str) -> Column:
    """Format a double as the shortest decimal string that round-trips, without an exponent.

    The result has at least one decimal place: 97.0, 0.00025, 12000000.0.
    """
    # A cast works for typical values, but uses scientific notation for very large or small ones
    # and may then emit extra digits. Between 15 and 17 significant digits are always enough.
    candidates_sql = ", ".join(
        f"format_string('%.{precision}e', {column})" for precision in (14, 15, 16)
    )
    round_trip_sql = f"filter(array({candidates_sql}), text -> double(text) = {column})"
    expanded_sql = (
        f"transform({round_trip_sql}, text -> {_expand_scientific_notation('text')})[0]"
    )
    return F.expr(
        f"if(contains(string({column}), 'E'), {expanded_sql}, string({column}))"
    )


def _expand_scientific_notation(expr: str) -> str:
    """Build SQL that converts a string like '-1.50e+07' to plain decimal notation."""
    sign = f"regexp_extract({expr}, '^-?', 0)"
    digits = f"regexp_replace({expr}, '^-|[.]|0*e.*', '')"
    point_pos = f"(int(substring_index({expr}, 'e', -1)) + 1)"
    padded = f"repeat('0', 1 - {point_pos}) || {digits} || repeat('0', {point_pos} + 1 - length({digits}))"
    return f"{sign} || overlay({padded} PLACING '.' FROM greatest({point_pos}, 1) + 1 FOR 0)"
