"""Column-level helpers: quarter labels and bounds, lenient numbers, exact rounding."""

from cardlake.functions.quarters import (
    QuarterError, in_quarter, parse_quarter, quarter_bounds, quarter_label,
)
from cardlake.functions.numbers import (
    half_away_div, lenient_integer, rounded_ratio,
)
from cardlake.functions.times import ntz_literal
