"""Column builders over capture URLs: class, host, listing ids, path words.

All are native Catalyst expressions (regex, string and hash functions), so
they stay inside whole-stage codegen and push no rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing id inside a URL: '-m' followed by a run of 15+ ASCII letters/digits.
LISTING_ID_PATTERN = r"-m([A-Za-z0-9]{15,})"
# Legacy tail id: the last 18..32 slug characters of the last path segment.
TAIL_ID_PATTERN = r"([A-Za-z0-9_-]{18,32})$"
# Path marker of the marketplace JSON API.
API_MARKER = "api_web/v1/"

CAPTURE_CLASSES = ("api", "item_html", "cat_html", "api_other", "junk")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_query(url: Column | str) -> Column:
    """URL text before the first '?' or '#'."""
    return F.regexp_replace(_c(url), r"[?#].*$", "")


def effective_mime(mime: Column | str, mime_detected: Column | str) -> Column:
    """Detected mime type when present, else the declared one."""
    return F.coalesce(_c(mime_detected), _c(mime))


def capture_class(url: Column | str, mime: Column | str, mime_detected: Column | str) -> Column:
    """Class of a capture: api, api_other, item_html, cat_html or junk.

    Rules apply in order: API path; robots / sitemap / xml files; HTML pages,
    which are listing pages when the last dash token of the file name is 18 to
    32 characters long and category pages otherwise; everything else is junk.
    """
    path = F.lower(without_query(url))
    base = F.substring_index(path, "/", -1)
    m = F.lower(F.coalesce(_c(mime_detected), _c(mime), F.lit("")))
    seg = F.regexp_replace(base, r"\.[^.]*$", "")
    tail = F.when(seg.contains("-"), F.substring_index(seg, "-", -1)).otherwise(F.lit(""))
    return (
        F.when(path.contains(API_MARKER),
               F.when(path.contains("/item") | path.contains("/listing"), F.lit("api"))
               .otherwise(F.lit("api_other")))
        .when((base == "robots.txt") | base.contains("sitemap") | base.endswith(".xml"), F.lit("junk"))
        .when(m.startswith("text/html"),
              F.when(F.length(tail).between(18, 32), F.lit("item_html")).otherwise(F.lit("cat_html")))
        .otherwise(F.lit("junk"))
    )


def url_host(url: Column | str) -> Column:
    """Lower-cased host: text after '://' up to '/', ':', '?' or '#'."""
    return F.lower(F.regexp_extract(_c(url), r"://([^/:?#]*)", 1))


def url_host_no_www(url: Column | str) -> Column:
    return F.regexp_replace(url_host(url), r"^www\.", "")


def url_path(url: Column | str) -> Column:
    """Path of an absolute URL, without query and fragment."""
    return F.regexp_extract(without_query(url), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(.*)$", 1)


def listing_id(url: Column | str) -> Column:
    """The '-m' id run of a listing URL, else the first 16 hex of its MD5."""
    u = _c(url)
    return F.coalesce(F.nullif(F.regexp_extract(u, LISTING_ID_PATTERN, 1), F.lit("")),
                      F.substring(F.md5(u), 1, 16))


def has_listing_id(url: Column | str) -> Column:
    return _c(url).rlike(LISTING_ID_PATTERN)


def tail_id(url: Column | str) -> Column:
    """Legacy id: up to the last 32 slug characters of the last path segment."""
    t = F.regexp_replace(without_query(url), r"/+$", "")
    t = F.substring_index(t, "/", -1)
    t = F.regexp_replace(t, r"\.html$", "")
    return F.nullif(F.regexp_extract(t, TAIL_ID_PATTERN, 1), F.lit(""))


def capitalize_first(word: Column) -> Column:
    """First character upper-cased, the rest as given."""
    return F.concat(F.upper(F.substring(word, 1, 1)), F.substring(word, 2, 1 << 30))


def path_segments(url: Column | str) -> Column:
    """Non-empty lower-cased path segments of a URL."""
    return F.filter(F.split(F.lower(url_path(url)), "/"), lambda s: s != "")


def first_path_word(url: Column | str, default: str) -> Column:
    """First path segment with its first letter upper-cased, else ``default``."""
    first = F.element_at(path_segments(url), 1)
    return F.coalesce(capitalize_first(first), F.lit(default))


def absolute_url(href: Column | str, domain: Column | str) -> Column:
    """Absolute URL of an href: relative paths are joined to the site domain."""
    h = _c(href)
    return F.when(h.startswith("/"), F.concat(F.lit("https://"), _c(domain), h)).otherwise(h)
