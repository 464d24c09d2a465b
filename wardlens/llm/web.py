"""Column expressions for parsing URLs and HTML, tolerant of malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country-code TLDs whose sites are mostly in one language, keyed by ISO 639-1 language code.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_HOST_PATTERN = (
    r"^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?+([^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])"""
)

# Matches comments, script and style blocks, properly closed nav and footer elements, any other
# tag, and oversized numeric entities.
_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style)(?=[\s/>]).*?(?:</\1\s*+>|\z)"
    r"|(nav|footer)(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*+>"
    r"|[a-z/!?][^<>]*+>)"
    r"|&#[0-9]{100,}+;?"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def extract_domain(host: Column) -> Column:
    """Return the last two labels of a host, or three for a suffix such as ``co.uk``."""
    return F.coalesce(
        F.nullif(F.regexp_extract(host, _DOMAIN_PATTERN, 1), F.lit("")), host
    )


def extract_tld(host: Column) -> Column:
    """Return the top-level domain (last label) of a host."""
    return F.substring_index(host, ".", -1)


def infer_language_from_tld(tld: Column) -> Column:
    """Map a country-code TLD to its likely language, or null for an unmapped TLD."""
    return F.coalesce(
        *(F.when(tld.isin(*tlds), lang) for lang, tlds in COUNTRY_SUFFIXES.items())
    )


def declared_language(html: Column) -> Column:
    """Return the primary language from the ``html`` tag's ``lang`` attribute, or null if absent."""
    return F.nullif(F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1)), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Strip tags, scripts, navigation and footers from a page. Entities are not decoded."""
    return F.regexp_replace(html, _BOILERPLATE_PATTERN, " ")
