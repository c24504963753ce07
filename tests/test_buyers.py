"""Queries about single buyers against plain Python over orders made up for these tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations
from types import SimpleNamespace

import pytest

from shopstar.plans import buyers
from tests.conftest import rows

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def shop(spark):
    """Orders of few buyers, some under two buyers, two dates or none, some with lines of unknown products or no price."""
    r = random.Random(5)
    first = dt.date(2021, 1, 1)
    headers = [(f"O{r.randrange(300)}", f"U{int(r.random() ** 2 * 40):05}", r.choice([None, *[first + r.randrange(200) * DAY] * 9]))
               for _ in range(420)]
    lines = [(f"O{r.randrange(320)}", f"P{int(r.random() ** 2 * 30):05}", r.choice([None, "2.50", "10.00"]), r.randrange(1, 5))
             for _ in range(900)]
    campaigns = [(f"O{i}", r.choice([None, "C1", "C2", "C3"])) for i in range(0, 300, 3)]
    people = [(f"U{i:05}", r.choice([" france", "FRANCE ", "Peru", "", None]), r.choice(["m", "F ", None]),
               r.choice(["1987-05-01T00:00:00", "1992-01-01T00:00:00", "Invalid Data"])) for i in range(35)]
    products = [(f"P{i:05}",) for i in range(25)]
    known = {p for p, in products}
    fact = [(o, u, p) for o, u, _ in headers for o2, p, _, _ in lines if o == o2 and p in known]
    sold = spark.createDataFrame(lines, "order_id string, product_id string, price string, quantity int")
    return SimpleNamespace(
        headers=headers, lines=lines, campaigns=dict(campaigns), people=people, known=known, fact=fact,
        orders=spark.createDataFrame(headers, "order_id string, user_id string, transaction_date date"),
        order_lines=sold, priced_lines=sold.where("price IS NOT NULL"),
        campaign_orders=spark.createDataFrame(campaigns, "order_id string, campaign_id string"),
        user_profiles=spark.createDataFrame(people, "user_id string, country string, gender string, birthdate string"),
        products=spark.createDataFrame(products, "product_id string"),
        fact_lines=spark.createDataFrame(fact, "order_id string, user_id string, product_id string"))


def test_campaign_lift_counts_other_orders_around_the_first_contact(shop):
    value = Counter()
    for order, product, price, quantity in shop.lines:
        if product in shop.known and price:
            value[order] += float(price) * quantity
    dates = [d for *_, d in shop.headers if d]
    want = {}
    for campaign in ("C1", "C2", "C3"):
        reached = defaultdict(list)
        for order, user, day in shop.headers:
            if day and shop.campaigns.get(order) == campaign:
                reached[user].append(day)
        starts = {u: min(days) for u, days in reached.items() if min(days) - 30 * DAY >= min(dates) and min(days) + 30 * DAY <= max(dates)}
        sides = {-1: set(), 1: set()}
        for order, user, day in shop.headers:
            if day and user in starts and shop.campaigns.get(order) != campaign and 1 <= abs((day - starts[user]).days) <= 30:
                sides[1 if day > starts[user] else -1].add((user, order))
        before, after = (sum(value[o] for _, o in sides[s]) for s in (-1, 1))
        if starts:
            want[campaign] = (len(starts), len(sides[-1]), len(sides[1]), before, after, after / before if before else None)
    assert len(want) == 3
    assert {r[0]: tuple(r)[1:] for r in buyers.campaign_lift(shop).collect()} == want


def test_recommendations_follow_what_is_bought_together(shop):
    baskets, bought = defaultdict(set), defaultdict(set)
    for order, user, product in shop.fact:
        baskets[order].add(product)
        bought[user].add(product)
    orders = Counter(p for basket in baskets.values() for p in basket)
    both = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    similar = defaultdict(dict)
    for (a, b), n in both.items():
        similar[a][b] = similar[b][a] = n / (orders[a] + orders[b] - n)
    nearest = {a: sorted(others, key=lambda b: (-others[b], b))[:4] for a, others in similar.items()}
    want = []
    for user, products in bought.items():
        votes = defaultdict(list)
        for product in products:
            for other in nearest.get(product, ()):
                if other not in products:
                    votes[other].append(similar[product][other])
        ranked = sorted(votes, key=lambda p: (-len(votes[p]), -max(votes[p]), p))[:3]
        want += [(user, i, p, len(votes[p]), max(votes[p])) for i, p in enumerate(ranked, 1)]
    assert want and rows(buyers.product_recommendations(shop, k=3, neighbours=4)) == sorted(want, key=repr)


def test_shared_traits_fit_many_customers(shop):
    people = {u: ((c or "").strip().upper() or None, None if b == "Invalid Data" else int(b[:3]) * 10, (g or "").strip().upper() or None)
              for u, c, g, b in shop.people}
    traits = {u: people.get(u, (None, None, None)) for _, u, _ in shop.headers}
    for blank in (2, 1, 0, None):
        crowd = Counter(traits.values())
        rare = {u for u, t in traits.items() if crowd[t] < 6}
        traits = {u: tuple(None if i == blank else v for i, v in enumerate(t)) if u in rare else t
                  for u, t in traits.items() if blank is not None or u not in rare}
    units = Counter()
    for order, product, _, quantity in shop.lines:
        units[order] += quantity if product in shop.known else 0
    placed = defaultdict(list)
    for order, user, day in shop.headers:
        placed[order, user] += [day] if day else []
    want = [(min(days).replace(day=1) if days else None, *traits[user], units[order]) for (order, user), days in placed.items() if user in traits]
    got = buyers.shareable_orders(shop, secret="made up", at_least=6).collect()
    assert sorted((tuple(r)[1:] for r in got), key=repr) == sorted(want, key=repr)
    assert len({r.customer for r in got}) == len(traits) and min(Counter(traits.values()).values()) >= 6


def test_pseudonyms_depend_on_the_secret(shop):
    names = lambda secret: {r.customer for r in buyers.shareable_orders(shop, secret, at_least=1).select("customer").collect()}
    assert names("one") == names("one") and not names("one") & names("two") and not names(None) & names(None)
    plan = buyers.shareable_orders(shop, "made-up-secret")._jdf.queryExecution().toString()
    assert "made-up-secret" not in plan
