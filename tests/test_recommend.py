"""Recommendations for made-up users with and without tastes of their own."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from activity_lake.operators.recommend import recommend_products
from helpers import store_rows


def _views(taste: bool):
    """Events of 60 users on 40 products in four categories, the low ids of each viewed most."""
    dice = random.Random(5)
    rows = []
    for user in range(60):
        for i in range(12):
            category = user % 4 if taste and dice.random() < 0.9 else dice.randrange(4)
            product = 10 * category + min(dice.randrange(10), dice.randrange(10))
            rows.append((f"2019-10-01 01:00:{i:02d}", "view", product, category, None, None, 1.0, user, "s", "2019-10-01"))
    return rows


def _lists(df):
    found = defaultdict(list)
    for row in df.orderBy("user_id", "position").collect():
        found[row["user_id"]].append(row["product_id"])
    return found


def test_users_with_tastes_get_products_of_their_category(utc):
    rows = _views(taste=True)
    found = _lists(recommend_products(store_rows(utc, rows + rows[:50]), top=5))
    assert len(found) == 60 and all(len(set(products)) == 5 for products in found.values())
    assert all(Counter(p // 10 for p in products).most_common(1)[0][0] == user % 4 for user, products in found.items())
    assert found == _lists(recommend_products(store_rows(utc, rows).repartition(5), top=5))


def test_users_without_tastes_get_what_is_popular(utc):
    rows = _views(taste=False)
    found = _lists(recommend_products(store_rows(utc, rows), top=5))
    viewers = Counter(product for product, _ in {(row[2], row[7]) for row in rows})
    typical = Counter(p for products in found.values() for p in products)
    assert sum(viewers[p] for p, _ in typical.most_common(5)) >= 0.9 * sum(n for _, n in viewers.most_common(5))
    assert recommend_products(store_rows(utc, [])).count() == 0
