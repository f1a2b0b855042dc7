"""Column expressions for athlete names, profile URLs and identity keys."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the site uses for an unnamed opponent, and the placeholder that replaces them.
UNNAMED_SPELLINGS = ("n/a", "na")
PLACEHOLDER_NAME = "Unknown"

IDENTITY_COLUMNS = ("key_kind", "key_value")


def full_name(first: Column, last: Column) -> Column:
    """Join the first and last name with a space, replacing each double space with a single one."""
    return F.replace(F.concat(first, F.lit(" "), last), F.lit("  "), F.lit(" "))


def name_or_placeholder(name: Column) -> Column:
    """Return the name, or the placeholder if it is a missing-value marker such as 'N/A'."""
    return F.when(F.lower(name).isin(*UNNAMED_SPELLINGS), PLACEHOLDER_NAME).otherwise(
        name
    )


def absolute_url(base_url: str, href: Column) -> Column:
    """Return the absolute URL of a site link, or null if ``href`` is null."""
    return F.concat(F.lit(base_url), href)


def has_profile(url: str = "url") -> Column:
    """Return whether an athlete has a profile URL. The result is never null."""
    return F.expr(f"{url} IS NOT NULL AND {url} <> ''")


def build_identity_columns(url: str = "url", name: str = "name") -> dict[str, Column]:
    """Build the ``IDENTITY_COLUMNS``, keying athletes by URL and falling back to name."""
    return {
        "key_kind": F.expr(f"IF({url} <> '', 'url', 'name')"),
        "key_value": F.expr(f"IF({url} <> '', {url}, {name})"),
    }


def normalize_text(column: str) -> Column:
    """Apply NFKD normalization, strip accents, lowercase, and collapse and trim whitespace."""

    # Spark has no built-in Unicode normalization, so use Arrow's vectorized implementation.
    @F.arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFKD")

    unaccented = F.regexp_replace(decompose(column), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), r"(?U)\s+", " "))
