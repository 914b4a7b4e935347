"""Column expressions shared by the operators."""

from jobcells.functions.columns import (
    edition_for_year,
    establishment_id,
    government_code,
    half_even_count,
    monthly_jobs_share,
    parse_withheld_number,
    safe_ratio,
)

__all__ = [
    "edition_for_year",
    "establishment_id",
    "government_code",
    "half_even_count",
    "monthly_jobs_share",
    "parse_withheld_number",
    "safe_ratio",
]
