"""Column builders over free text: tags, blanks, words, contacts, slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAG_PATTERN = r"<[^>]*>"
BLANK_RUN = r"[ \t\r\n]+"
# E-mail: local part, '@', then a host with at least one dot.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# Phone: optional '+', then 9+ digits, single blanks or dashes between them.
PHONE_PATTERN = r"\+?[0-9](?:[ -]?[0-9]){8,}"
EMAIL_TOKEN = "[email]"
PHONE_TOKEN = "[phone]"

DISPLAY_ID_PREFIX = "JJ-"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tags(html: Column | str) -> Column:
    """Tags replaced by a blank, blank runs collapsed, both ends trimmed."""
    no_tags = F.regexp_replace(_c(html), TAG_PATTERN, " ")
    return F.trim(F.regexp_replace(no_tags, BLANK_RUN, " "))


def word_count(text: Column | str) -> Column:
    """Number of non-empty parts of the text split on white space."""
    parts = F.split(F.coalesce(_c(text), F.lit("")), r"\s+")
    return F.size(F.filter(parts, lambda p: p != ""))


def count_matches(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(pattern), 0))


def mask_contacts(text: Column | str) -> tuple[Column, Column]:
    """(masked text, number of replacements): e-mails first, then phones."""
    t = _c(text)
    n_email = count_matches(t, EMAIL_PATTERN)
    no_email = F.regexp_replace(t, EMAIL_PATTERN, EMAIL_TOKEN)
    n_phone = count_matches(no_email, PHONE_PATTERN)
    masked = F.regexp_replace(no_email, PHONE_PATTERN, PHONE_TOKEN)
    return masked, (n_email + n_phone).cast("int")


def slug(title: Column | str) -> Column:
    """Lower case, blanks to '-', commas dropped, first 50 characters."""
    s = F.replace(F.replace(F.lower(_c(title)), F.lit(" "), F.lit("-")), F.lit(","), F.lit(""))
    return F.substring(s, 1, 50)


def display_id(guid: Column | str, prefix: str = DISPLAY_ID_PREFIX) -> Column:
    return F.concat(F.lit(prefix), F.upper(F.substring(F.md5(_c(guid)), 1, 12)))


def missing_text(c: Column | str) -> Column:
    """True for text that stands for a missing value: blank or 'None'."""
    x = _c(c)
    return (F.trim(x) == "") | (x == "None")


def nonempty(c: Column | str) -> Column:
    """NULL for blank text, else the value as given."""
    x = _c(c)
    return F.when(F.trim(x) != "", x)


def whole_json(text: Column | str, schema: T.DataType) -> Column:
    """The value of a text that is one valid JSON value of ``schema``, else NULL.

    A JSON reader stops at the end of the first value, so the text is read as
    one field with another field behind it, which must still be found.
    """
    corrupt = "_corrupt"
    around = T.StructType([T.StructField("value", schema), T.StructField("end", T.IntegerType()), T.StructField(corrupt, T.StringType())])
    read = F.from_json(F.concat(F.lit('{"value":'), _c(text), F.lit(',"end":1}')), around,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt})
    return F.when(read[corrupt].isNull() & (read["end"] == 1), read["value"])
