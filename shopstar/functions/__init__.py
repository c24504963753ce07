"""Column -> Column functions for cleaning raw shop exports."""

from shopstar.functions.dates import (calendar_attributes, holiday_name, iso_date, iso_timestamp,
                                      marker_to_timestamp, parse_timestamp)
from shopstar.functions.hashing import hash_card, require_hashed
from shopstar.functions.ids import (campaign_id, catalog_product_id, line_product_id, merchant_id,
                                    order_user_id, staff_id, user_id)
from shopstar.functions.numbers import (availed_flag, days_from_digits, days_from_suffix, integer_text,
                                        percentage, price_text, price_value, quantity, round_price,
                                        two_decimals_text)
from shopstar.functions.places import country, phone, simplify_country
from shopstar.functions.text import (blank_to_null, cap, category_label, first_word_capital, person_name,
                                     product_name, remap, sentence_case, squeeze, street, strip,
                                     strip_quotes, title, title_case, upper_case)

__all__ = [
    "availed_flag", "blank_to_null", "calendar_attributes", "campaign_id", "cap", "catalog_product_id",
    "category_label", "country", "days_from_digits", "days_from_suffix", "first_word_capital",
    "hash_card", "holiday_name", "integer_text", "iso_date", "iso_timestamp", "line_product_id",
    "marker_to_timestamp", "merchant_id", "order_user_id", "parse_timestamp", "percentage",
    "person_name", "phone", "price_text", "price_value", "product_name", "quantity", "remap", "require_hashed",
    "round_price", "sentence_case", "simplify_country", "squeeze", "staff_id", "street", "strip",
    "strip_quotes", "title", "title_case", "two_decimals_text", "upper_case", "user_id",
]
