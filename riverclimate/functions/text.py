"""String and array helpers for feed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator placed between name variants when a feed lists several.
NAME_SEPARATOR = " / "


def merge_names(variants: Column) -> Column:
    """Join name variants with ``' / '`` in list order; an empty or NULL list gives NULL."""
    return F.when(F.size(variants) > 0, F.array_join(variants, NAME_SEPARATOR))


def last_uri_segment(uri: Column) -> Column:
    """The part of a URI after its last ``/``."""
    return F.substring_index(uri, "/", -1)


def nan_to_null(c: Column) -> Column:
    """Turn a floating NaN into NULL so that it never passes a comparison."""
    return F.nanvl(c, F.lit(None).cast("double"))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, NULL when empty."""
    return F.when(F.length(F.trim(c)) > 0, F.trim(c))
