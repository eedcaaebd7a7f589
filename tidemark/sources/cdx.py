"""Archive CDX answer pages: JSON array of arrays, first row names the fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import whole_json

CDX_FIELDS = ["timestamp", "original", "mimetype", "statuscode", "digest", "length"]


def cdx_rows(pages: DataFrame) -> DataFrame:
    """One row per listed capture: host, page and the six CDX fields as text.

    Fields are looked up by header name, so a page whose header lists the
    fields in another order still reads right.  Pages that are not a valid
    JSON array, or '[]', give no rows; repeated captures are kept.
    """
    arr = whole_json("body", T.ArrayType(T.ArrayType(T.StringType())))
    p = pages.select("host", "page", arr.alias("_a")).filter(F.size("_a") > 1)
    ex = p.select("host", "page", F.col("_a")[0].alias("_h"),
                  F.explode(F.slice("_a", 2, F.size("_a") - 1)).alias("_r"))
    cols = []
    for f in CDX_FIELDS:
        i = F.array_position("_h", f).cast("int")
        cols.append(F.when(i > 0, F.try_element_at("_r", i)).alias(f))
    return ex.select("host", "page", *cols)


def url_key(original) -> F.Column:
    """Normalised URL: lower case, no scheme, no leading 'www.', no fragment."""
    u = F.lower(original)
    u = F.regexp_replace(u, r"^https?://", "")
    u = F.regexp_replace(u, r"^www\.", "")
    return F.regexp_replace(u, r"#.*$", "")
