"""Phone numbers and country names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar.functions.text import remap, squeeze

INVALID_NUMBER = "Invalid Number"

# Words and phrases removed from country names, ignoring case, between word boundaries.
COUNTRY_STOP_WORDS = ["province", "republic", "democratic", "federal", "state", "united",
                      "kingdom", "people", "of", "the"]
COUNTRY_STOP_PHRASES = [", Republic of", ", Democratic Republic of the", ", State of",
                        ", United Republic of"]

# Exact aliases applied after simplification; several repair mis-decoded UTF-8.
COUNTRY_ALIASES = {
    "Ã land Islands": "Åland Islands",
    "Saint BarthÃ©lemy": "Saint Barthélemy",
    "RÃ©union": "Réunion",
    "CuraÃ§ao": "Curaçao",
    "CÃ´te d'Ivoire": "Ivory Coast",
    "Viet Nam": "Vietnam",
    "Lao 's": "Laos",
    "Taiwan, China": "China",
}

_STOP_PATTERN = r"(?iU)\b(?:" + "|".join(COUNTRY_STOP_WORDS + COUNTRY_STOP_PHRASES) + r")\b"


def phone(c: Column) -> Column:
    """Keep digits; eleven digits starting with 1 lose it; ten give ``ddd-ddd-dddd``, else ``Invalid Number``."""
    digits = F.regexp_replace(c, r"(?U)\D", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    formatted = F.concat_ws("-", F.substring(national, 1, 3), F.substring(national, 4, 3), F.substring(national, 7, 4))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.length(national) == 10, formatted)
            .otherwise(F.lit(INVALID_NUMBER)))


def simplify_country(c: Column) -> Column:
    """Delete parenthesised parts and the stop words and phrases, then collapse whitespace."""
    no_parens = F.regexp_replace(c, r"\([^)]*\)", "")
    return squeeze(F.regexp_replace(no_parens, _STOP_PATTERN, ""))


def country(c: Column, aliases: dict[str, str] | None = None) -> Column:
    """Standardised country: simplification, then exact aliases. ``United Kingdom`` gives ``''``."""
    return remap(simplify_country(c), COUNTRY_ALIASES if aliases is None else aliases)
