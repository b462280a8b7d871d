"""Listing rules as Catalyst expressions (``Column -> Column``).

Everything here runs JVM-side inside whole-stage code generation.  Regular
expressions use Java syntax; ``(?U)`` makes ``\\s``, ``\\w`` and ``\\d``
Unicode-aware so that text such as ``Montréal, QÉ`` behaves like the
Unicode-aware text handling of the page parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as understood by Python's str.strip / str.isspace: Unicode
# White_Space plus the four ASCII information separators.
WS = r"[\s\x{1c}-\x{1f}]"

# Positions a listing's info cell may name, matched exactly.
POSITION_WORDS = ("Left", "Right", "Front", "Rear")
# Upper-case words of the info cell that are labels, never a colour.
NON_COLOR_WORDS = ("VIN", "SHOW", "INFO")
# Grade letter -> condition text shown to buyers.
CONDITION_BY_GRADE = {"A": "Very Good", "B": "Good", "C": "Fair"}

CATALOG_PATH = "/catalog-6/vehicle/"
PAGE_SUFFIX = "&currentpage="


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"(?U)^{WS}+|{WS}+$", "")


def norm_text(c: Column) -> Column:
    """Normalise an application or fitment text for matching.

    NULL reads as ''; lower-case; drop one trailing ``(digits)`` group at the
    very end; collapse white-space runs to one space; trim.  Trimming comes
    last, so ``'x (3) '`` keeps its count.
    """
    s = F.lower(F.coalesce(c, F.lit("")))
    s = F.regexp_replace(s, r"(?U)\(\d+\)$", "")
    s = F.regexp_replace(s, rf"(?U){WS}+", " ")
    return F.trim(s)


def strip_trailing_count(c: Column) -> Column:
    """Drop one trailing ``(digits)`` group; any space before it stays."""
    return F.regexp_replace(c, r"(?U)\(\d+\)$", "")


def is_found(flag: Column) -> Column:
    """Link flag test: 'true' in any case, not trimmed; NULL is not found."""
    return F.lower(F.coalesce(flag, F.lit(""))) == F.lit("true")


def has_text(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def record_key(make: Column, year: Column, model: Column, slug: Column) -> Column:
    """make_year_model_slug; NULL parts read 'None'; non [A-Za-z0-9_] -> '_'."""
    parts = [F.coalesce(x, F.lit("None")) for x in (make, year, model, slug)]
    return F.regexp_replace(F.concat_ws("_", *parts), r"[^A-Za-z0-9_]", "_")


def catalog_url(site: Column, make: Column, year: Column, model: Column, slug: Column) -> Column:
    """Catalog link, verbatim: no URL encoding, no trimming."""
    return F.concat(site, F.lit(CATALOG_PATH), make, F.lit("/"), year, F.lit("/"), model, F.lit("/"), slug)


# ------------------------------------------------------------ pagination

_PAGE_RE = r"&currentpage=([0-9]+)$"


def page_no_of(url: Column) -> Column:
    """Page number encoded in a landed url; 1 without the suffix.

    A number too large for an integer reads as the largest one, which lies
    outside every run of pages.
    """
    number = F.coalesce(F.regexp_extract(url, _PAGE_RE, 1).try_cast("int"), F.lit(2**31 - 1))
    return F.when(url.rlike(_PAGE_RE), number).otherwise(F.lit(1))


def base_url_of(url: Column) -> Column:
    return F.when(url.rlike(_PAGE_RE), F.regexp_replace(url, _PAGE_RE, "")).otherwise(url)


def page_url(target_url: Column, page_no: Column) -> Column:
    return F.when(page_no == 1, target_url).otherwise(
        F.concat(target_url, F.lit(PAGE_SUFFIX), page_no.cast("string"))
    )


# ------------------------------------------------------------ listing fields

def condition_description(grade: Column) -> Column:
    expr = None
    for letter, label in CONDITION_BY_GRADE.items():
        expr = (F.when(grade == letter, F.lit(label)) if expr is None else expr.when(grade == letter, F.lit(label)))
    return expr


def price_old(price_text: Column) -> Column:
    """Old layout: '$' removed, then surrounding white space stripped."""
    return strip_ws(F.replace(price_text, F.lit("$"), F.lit("")))


def price_new(price_text: Column) -> Column:
    """New layout: '$' removed, nothing trimmed ('$ 100' -> ' 100')."""
    return F.replace(price_text, F.lit("$"), F.lit(""))


def named_struct(**fields: Column) -> Column:
    """Struct with explicit field names (safe inside higher-order lambdas)."""
    args = []
    for name, value in fields.items():
        args.extend([F.lit(name), value])
    return F.named_struct(*args)


def _last(arr: Column, pred) -> Column:
    return F.try_element_at(F.filter(arr, pred), F.lit(-1))


def is_vin_token(t: Column) -> Column:
    return t.startswith("Vin:")


def is_position_token(t: Column) -> Column:
    return t.isin(*POSITION_WORDS)


def is_color_token(t: Column) -> Column:
    """Python-style isupper(): a cased letter and no lower-case letter; length >= 3."""
    return (
        (t == F.upper(t))
        & (t != F.lower(t))
        & (F.length(t) >= 3)
        & ~t.isin(*NON_COLOR_WORDS)
    )


def vin_from_tokens(tokens: Column) -> Column:
    """Last token starting 'Vin:', every 'Vin:' removed, trimmed."""
    return strip_ws(F.replace(_last(tokens, is_vin_token), F.lit("Vin:"), F.lit("")))


def position_from_tokens(tokens: Column, vin_first: bool) -> Column:
    if vin_first:
        return _last(tokens, lambda t: ~is_vin_token(t) & is_position_token(t))
    return _last(tokens, is_position_token)


def color_from_tokens(tokens: Column, vin_first: bool) -> Column:
    if vin_first:
        return _last(tokens, lambda t: ~is_vin_token(t) & ~is_position_token(t) & is_color_token(t))
    return _last(tokens, lambda t: ~is_position_token(t) & is_color_token(t))


def vin_old(vin_bold: Column) -> Column:
    """Old layout: bold text with every 'Vin:' removed, not trimmed."""
    return F.replace(vin_bold, F.lit("Vin:"), F.lit(""))


_CITY_STATE = r"(?U)^(.+),\s*(\w\w)"


def seller_city(address: Column) -> Column:
    line = F.try_element_at(address, F.lit(3))
    ok = (F.size(address) >= 3) & line.rlike(_CITY_STATE)
    return F.when(ok, strip_ws(F.regexp_extract(line, _CITY_STATE, 1)))


def seller_state(address: Column) -> Column:
    line = F.try_element_at(address, F.lit(3))
    ok = (F.size(address) >= 3) & line.rlike(_CITY_STATE)
    return F.when(ok, strip_ws(F.regexp_extract(line, _CITY_STATE, 2)))


def seller_phone(address: Column) -> Column:
    last = F.try_element_at(address, F.lit(-1))
    return F.when((F.size(address) >= 1) & last.contains("("), strip_ws(last))


_YARD_OLD = r"/([a-zA-Z0-9]{4})/images/"
_YARD_NEW = r"//.*?/(.*?)/inventory/"


def yard_id_old(thumbnail: Column) -> Column:
    return F.when(thumbnail.rlike(_YARD_OLD), F.upper(F.regexp_extract(thumbnail, _YARD_OLD, 1)))


def yard_id_new(thumbnail: Column) -> Column:
    return F.when(thumbnail.rlike(_YARD_NEW), F.upper(F.regexp_extract(thumbnail, _YARD_NEW, 1)))


def gallery_images(script_text: Column) -> Column:
    """Every ``"src":"..."`` value of the gallery script; [] without one."""
    return F.coalesce(
        F.regexp_extract_all(script_text, F.lit(r'"src":"(.*?)"'), F.lit(1)),
        F.array().cast("array<string>"),
    )


def single_image(thumbnail: Column) -> Column:
    return F.when(has_text(thumbnail), F.array(thumbnail)).otherwise(F.array().cast("array<string>"))


# ------------------------------------------------------------ facets

_DISTANCE = r"(?U)\(([0-9]+)\s*mi\.\)"


def yard_distance(label_text: Column) -> Column:
    """Digits of the first '(N mi.)' in a yard facet label, NULL when absent."""
    return F.when(label_text.rlike(_DISTANCE), F.regexp_extract(label_text, _DISTANCE, 1))


def yard_key(href: Column) -> Column:
    """Upper-cased text after the first 'yard=' up to any next 'yard='."""
    return F.upper(F.get(F.split(href, "yard="), 1))


def application_id(href: Column) -> Column:
    """Text after the first 'application=' up to any next one; NULL without it."""
    return F.when(href.contains("application="), F.get(F.split(href, "application="), 1))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
