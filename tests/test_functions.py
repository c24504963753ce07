"""Column functions against worked examples and against Python's string methods."""

import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstar import functions as fn


def apply(spark, func, values, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(func(F.col("v"))).collect()]


CASES = [
    (fn.catalog_product_id, ["product-00042", "P12345", " Product 00042", None], ["P00042", "P", "P00042", None]),
    (fn.line_product_id, [" product00042", "PRODUCT42", "PRODUCT-00042"], ["P00042", "P42", "P-00042"]),
    (fn.user_id, ["user-123", "123", "u 9", "U-01234", "User01234", None], ["U123", "U123", "U9", "U01234", "U01234", None]),
    (fn.order_user_id, [" user00007", "USER-00007"], ["U00007", "U-00007"]),
    (fn.merchant_id, ["MERCHANT0012", "merchant12", "xMERCHANT7y"], ["M0012", "merchant12", "xM7y"]),
    (fn.staff_id, ["STAFF0012345", "staff1"], ["S0012345", "staff1"]),
    (fn.campaign_id, ["CAMPAIGN03110", "campaign00012"], ["C03110", "campaign00012"]),
    (fn.person_name, ["mary-ann o'neil", "dr. li jr."], ["Mary- Ann O'Neil", "Dr.  Li Jr. "]),
    (fn.street, [" 12th  main st"], ["12Th Main St"]),
    (fn.first_word_capital, ["sENIOR  VP", None], ["Senior VP", None]),
    (fn.category_label, ["TOYS AND GAMES", "Unknown"], ["Toys and Games", "Unknown"]),
    (fn.sentence_case, ["WHAT i'm after", "summer sale i guess"], ["What I'm after", "Summer sale I guess"]),
    (fn.strip_quotes, ['"""text"" - author"'], ["text - author"]),
    (fn.phone, ["1 (555) 010-2030", "555-0102", "(883)555 0121", None], ["555-010-2030", "Invalid Number", "883-555-0121", None]),
    (fn.country, ["Korea, Republic of", "United States of America", "United Kingdom",
                  "Lao People's Democratic Republic", "Bolivia (Plurinational State of)",
                  "Congo, Democratic Republic of the", "  brazil ", "RÃ©union"],
     ["Korea", "States America", "", "Laos", "Bolivia", "Congo", "brazil", "Réunion"]),
    (fn.percentage, ["12.5%", "-5%", "none", None, "1.2.3", "1pct", "10%%"], [0.125, 0.05, 0.0, 0.0, None, 0.01, 0.1]),
    (fn.quantity, ["4pcs", "2.5kg", "many", None, "x3"], [4, 25, 0, 0, 3]),
    (fn.days_from_suffix, ["3days", "-3 days", "1day", "7", "tbd", "2.5days", None], [3, -3, None, 7, None, None, None]),
    (fn.days_from_digits, ["1day", "3-5days", "soon", None], [1, 35, None, None]),
    (fn.availed_flag, ["1", "0.0", " True ", "yes", None, "FALSE"], [True, False, True, None, None, False]),
    (fn.price_text, ["12.5", "12.4999", "$12.50", " 12.50", "N/A", "free", "1,299.00", "", None, "0.125", "1.015", "2.675"],
     ["12.50", "12.50", None, "12.50", None, None, None, None, None, "0.12", "1.01", "2.67"]),
    (fn.iso_timestamp, ["2021-02-30", "2021-02-03", "02/03/2021", "2021-02-03 04:05:06", "2021-02-03T04:05:06",
                        "yesterday", None],
     ["Invalid Data", "2021-02-03T00:00:00", "2021-02-03T00:00:00", "2021-02-03T04:05:06", "2021-02-03T04:05:06",
      "Invalid Data", "Invalid Data"]),
]


@pytest.mark.parametrize("func,values,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_worked_examples(spark, func, values, expected):
    assert apply(spark, func, values) == expected


def test_iso_date_fails_to_null(spark):
    got = apply(spark, fn.iso_date, ["2021-02-30", "2022-13-01", "12/31/2023", "not a date"])
    assert [str(x) if x else None for x in got] == [None, None, "2023-12-31", None]


def test_round_price_half_even(spark):
    assert apply(spark, fn.round_price, [1.015, 0.125, 2.5, None], "double") == [1.01, 0.12, 2.5, None]


def test_hash_card_is_hex_sha256_of_text(spark):
    import hashlib
    got = apply(spark, fn.hash_card, ["9859-1212 2066", None])
    assert got == [hashlib.sha256("9859-1212 2066".encode()).hexdigest(), None]


def test_remap_is_ordered_and_case_sensitive(spark):
    from shopstar.plans.cleaning import PRODUCT_TYPE_MERGED, PRODUCT_TYPE_REASSIGNED, PRODUCT_TYPE_TYPOS

    def func(c):
        return F.upper(fn.remap(c, PRODUCT_TYPE_TYPOS, PRODUCT_TYPE_REASSIGNED, PRODUCT_TYPE_MERGED))

    got = apply(spark, func, ["toolss", "TOOLSS", "technology", "TECHNOLOGY", "BOW TIE", None])
    assert got == ["TOOLS", "TOOLSS", "TECHNOLOGY", "ELECTRONICS AND TECHNOLOGY", "ACCESSORY", None]


_TEXT = st.text(alphabet=string.ascii_letters + " '-.\t\n0123456789éÉßüÜ", max_size=30)


def _python_title(s):
    out, prev_letter = [], False
    for ch in s:
        out.append((ch.lower() if prev_letter else ch.upper()) if ch.isalpha() else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


@settings(max_examples=25, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=20))
def test_title_strip_cap_match_python(spark, values):
    # Title case is compared on ASCII letters and accented letters whose case maps one to one.
    assert apply(spark, fn.strip, values) == [v.strip() for v in values]
    assert apply(spark, fn.title, values) == [_python_title(v) for v in values]
    assert apply(spark, fn.cap, values) == [v[:1].upper() + v[1:].lower() for v in values]
