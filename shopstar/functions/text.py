"""Text helpers with Python string semantics, as native Spark expressions.

Python's ``strip``, ``split`` and ``title`` are Unicode-aware; Spark's ``trim``
removes spaces only and ``initcap`` splits on spaces only, so these helpers use
Java regular expressions with ``(?U)`` instead. Null in gives null out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LEN = 2147483647


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def squeeze(c: Column) -> Column:
    """Collapse whitespace runs to one space, then strip."""
    return strip(F.regexp_replace(c, r"(?U)\s+", " "))


def cap(c: Column) -> Column:
    """Upper-case the first character and lower-case the rest."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, _MAX_LEN)))


def title(c: Column) -> Column:
    """In every maximal run of letters, upper-case the first letter and lower-case the rest.

    ``o'neil-SMITH`` becomes ``O'Neil-Smith`` and ``12th`` becomes ``12Th``.
    """
    runs = F.regexp_extract_all(c, F.lit(r"\p{L}+|\P{L}+"), F.lit(0))
    any_text = F.array_join(F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), cap(r)).otherwise(r)), "")
    # Where only spaces part the words, ``initcap`` gives the same at a fraction of the time.
    return F.when(c.rlike(r"^[A-Za-z ]*\z"), F.initcap(c)).otherwise(any_text)


def title_case(c: Column) -> Column:
    """Title case without stripping (user streets, line-item product names)."""
    return title(c)


def upper_case(c: Column) -> Column:
    return F.upper(c)


def product_name(c: Column) -> Column:
    """Catalogue product names: strip, then upper-case."""
    return F.upper(strip(c))


def person_name(c: Column) -> Column:
    """Strip, title-case, then insert a space after every '.' and '-'.

    ``mary-ann o'neil`` becomes ``Mary- Ann O'Neil``; double or trailing spaces may remain.
    """
    return F.regexp_replace(title(strip(c)), r"([.\-])", "$1 ")


def street(c: Column) -> Column:
    """Merchant and staff streets: title case, whitespace collapsed and stripped."""
    return squeeze(title(c))


def first_word_capital(c: Column) -> Column:
    """Collapse whitespace; capitalise the first word only (``sENIOR  VP`` -> ``Senior VP``)."""
    s = squeeze(c)
    first = F.regexp_extract(s, r"(?s)^(\S*)(.*)$", 1)
    rest = F.regexp_extract(s, r"(?s)^(\S*)(.*)$", 2)
    return F.when(s.isNull(), F.lit(None)).otherwise(F.concat(cap(first), rest))


def category_label(c: Column) -> Column:
    """Capitalise each whitespace-separated word, keep ``and`` lower case, join with one space."""
    words = F.split(strip(c), r"(?U)\s+")
    return F.array_join(
        F.transform(words, lambda w: F.when(F.lower(w) == "and", F.lit("and")).otherwise(cap(w))), " ")


def sentence_case(c: Column) -> Column:
    """Capitalise the string, then restore every standalone word ``i`` to ``I``."""
    return F.regexp_replace(cap(c), r"(?U)\bi\b", "I")


def strip_quotes(c: Column) -> Column:
    """Remove every double quote."""
    return F.translate(c, '"', "")


def remap(c: Column, *mappings: dict[str, str]) -> Column:
    """Apply exact, case-sensitive lookups in order; values without a match pass through."""
    out = c
    for mapping in mappings:
        if not mapping:
            continue
        lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        out = F.coalesce(F.try_element_at(lookup, out), out)
    return out


def blank_to_null(c: Column) -> Column:
    """Empty text becomes null."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
