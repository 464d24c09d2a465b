"""Default month, municipality and facility parameters for jobs."""

DEFAULT_MONTH = "2024/03"
DEFAULT_NEXT_MONTH = "2024/04"
DEFAULT_MUNICIPALITY = "431490"
DEFAULT_FACILITY = "4314900000001"
