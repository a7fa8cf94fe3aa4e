"""Reports, backtests and rules over visits against plain Python counts. All till lines are made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import pytest

from basketlens.functions.names import name_key_text
from basketlens.operators.bundles import bundle_offers
from basketlens.plans import mining, sales
from basketlens.sources.runs import newest
from basketlens.sources.tables import CATALOG_SCHEMA, LINES_SCHEMA, SHOPS_SCHEMA, lines_of

ITEMS = ["Coffee", "Tea", "Bun", "Rye Loaf", "Cake", "Scone", "Jam"]
START = dt.date(2024, 1, 1)


def tables(spark, folder, lines):
    """A tables folder with these lines, a small catalog and two shops."""
    catalog = [("Coffee", "Drinks", 2.0, START, None), ("Tea", "Drinks", 1.5, START, None), ("Bun", "Bread", None, START, None)]
    shops = [(1, "Mill Lane", "Ayton", "North", START), (2, "Quay", "Beeford", "South", START)]
    for name, rows, schema in (("basket_lines", lines, LINES_SCHEMA), ("catalog", catalog, CATALOG_SCHEMA), ("shops", shops, SHOPS_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def lines():
    """Three months of receipts with nulls, bad times, repeats, an unlisted shop and one very busy card."""
    draw, rows = random.Random(6), []
    for txn in range(900):
        day, shop = START + dt.timedelta(days=draw.randint(0, 99)), draw.choice([1, 1, 1, 2, 2, 3])
        card = draw.choice([None, 7, 7, *range(20, 60)])
        when = f"{day:%d-%m-%Y} {draw.randint(8, 12):02}:{draw.choice([0, 30]):02}"
        for item in draw.choices(ITEMS, weights=[9, 4, 5, 2, 2, 1, 1], k=draw.randint(1, 5)):
            item = draw.choice([item] * 12 + [None, f" {item.upper()} "])
            time = draw.choice([when] * 20 + [None, "31-02-2024 10:00"])
            rows.append((txn if draw.random() > 0.01 else None, item, time, shop, card, draw.choice([1.5, 2.0, None, math.nan, math.inf]), dt.datetime(2024, 6, 1)))
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, lines):
    return tables(spark, tmp_path_factory.mktemp("till"), lines)


def sold_at(line):
    try:
        return dt.datetime.strptime(line[2] or "", "%d-%m-%Y %H:%M")
    except ValueError:
        return None


def rows(df):
    """Rows as a multiset, with NaN as text so that it equals itself."""
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_next_visit_rules_equal_a_plain_count(spark, folder, lines):
    visits, held = defaultdict(list), defaultdict(set)
    for line in lines:
        if line[0] is not None and line[4] is not None:
            held[line[4], line[0]] |= {line[1]} - {None}
            if sold_at(line):
                visits[line[4], line[0]].append(sold_at(line))
    by_card = defaultdict(list)
    for (card, txn), times in visits.items():
        by_card[card].append((min(times), txn))
    steps = [(held[c, a], held[c, b]) for c, v in by_card.items() for (_, a), (_, b) in zip(sorted(v), sorted(v)[1:])]
    first, after = Counter(i for a, _ in steps for i in a), Counter(i for _, b in steps for i in b)
    both, total = Counter((i, j) for a, b in steps for i in a for j in b), len(steps)
    want = {k: (n / total, n / first[k[0]], n * total / (first[k[0]] * after[k[1]])) for k, n in both.items() if n / total >= 0.05 and n / first[k[0]] >= 0.3}
    found = {(r[0], r[1]): tuple(r[2:]) for r in mining.next_visit_rules(spark, folder, 0.05, 0.3).collect()}
    assert len(want) > 5 and found.keys() == want.keys()
    for pair, measures in want.items():
        assert found[pair] == pytest.approx(measures)


def test_bundle_offers_equal_a_plain_count(spark, folder, lines):
    listed = {"Coffee": 2.0, "Tea": 1.5, "Bun": None, "Rye Loaf": 3.0, "Cake": 4.0, "Jam": 0.5}
    rows = [(i, "Food", p, START, None) for i, p in listed.items()] + [("Scone", "Food", 1.0, START, START), ("COFFEE ", "Food", 9.0, START, START)]
    names = {name_key_text(i): i for i in listed}
    held = defaultdict(set)
    for line in lines:
        if line[0] is not None:
            held[line[0]] |= {names.get(name_key_text(line[1]))} - {None}
    baskets, want = list(held.values()), {}
    for products in (set(c) for k in range(2, 7) for c in itertools.combinations(listed, k)):
        freq, chance = sum(products <= b for b in baskets), math.prod(sum(p in b for b in baskets) for p in products)
        lifted = freq * len(baskets) ** (len(products) - 1)
        if freq / len(baskets) >= 0.005 and lifted > chance:
            prices = [listed[p] for p in products]
            near = sum(len(products & b) == len(products) - 1 for b in baskets)
            want[tuple(sorted(products))] = freq / len(baskets), lifted / chance, None if None in prices else sum(prices), near
    found = bundle_offers(lines_of(spark, folder), spark.createDataFrame(rows, CATALOG_SCHEMA), 0.005).collect()
    assert {len(p) for p in want} >= {2, 3} and {tuple(r[0]): tuple(r[1:]) for r in found} == {
        k: (pytest.approx(s), pytest.approx(lift), price, near) for k, (s, lift, price, near) in want.items()
    }


def lifts(spark, folder):
    return {(r[0], tuple(r[1]), tuple(r[2])): (r[3], r[4]) for r in mining.rule_lift_by_shop(spark, folder, 0.03, 0.1).collect()}


def test_rule_lift_by_shop_equals_a_plain_count(spark, folder, lines, tmp_path):
    baskets = defaultdict(set)
    for line in lines:
        if line[0] is not None:
            baskets[line[3], line[0]] |= {name_key_text(line[1])} - {None}
    want = {}
    for rule in mining.association_rules(spark, folder, 0.03, 0.1).collect():
        a, c = ({name_key_text(i) for i in rule[side]} for side in ("antecedent", "consequent"))
        for shop in {s for s, _ in baskets}:
            own = [held for (s, _), held in baskets.items() if s == shop]
            n_a, n_c, n = (sum(x <= held for held in own) for x in (a, c, a | c))
            want[shop, tuple(rule["antecedent"]), tuple(rule["consequent"])] = n / len(own), n * len(own) / (n_a * n_c) if n_a * n_c else None
    found = lifts(spark, folder)
    assert len(want) > 20 and found.keys() == want.keys()
    for key, (support, lift) in want.items():
        assert found[key] == (pytest.approx(support), pytest.approx(lift) if lift is not None else None)


def test_letter_case_of_one_shop_changes_no_lift(spark, tmp_path):
    """Shop 2 never decides which rules hold, so only the matching of its names is at stake."""
    big = [(t, i, "01-03-2024 09:00", 1, None, 1.0, dt.datetime(2024, 6, 1)) for t in range(60) for i in ("Coffee", "Bun")[: 1 + t % 2]]
    small = [(t, i, "01-03-2024 09:00", 2, None, 1.0, dt.datetime(2024, 6, 1)) for t in (100, 101) for i in ("Coffee", "Bun")[: t - 99]]
    lower = [(r[0], r[1].lower(), *r[2:]) for r in small]
    one, other = (lifts(spark, tables(spark, tmp_path / name, big + part)) for name, part in (("a", small), ("b", lower)))
    assert one == other and (2, ("Bun",), ("Coffee",)) in one


def test_curated_sales_drop_only_what_was_sent_again(spark, folder, lines, tmp_path):
    valid = [r for r in lines if r[0] is not None and r[1] is not None and sold_at(r)]
    names = {name_key_text(i): (i, c) for i, c in (("Coffee", "Drinks"), ("Tea", "Drinks"), ("Bun", "Bread"))}
    want = Counter(
        (r[0], *names.get(name_key_text(r[1]), (r[1], None)), sold_at(r), r[3], {1: "North", 2: "South"}.get(r[3]), r[4], "nan" if r[5] is not None and math.isnan(r[5]) else r[5])
        for r in valid
    )
    assert rows(sales.curated_sales(spark, folder)) == want
    again = [(*r[:6], r[6] + dt.timedelta(days=3)) for r in lines if r[0] is not None and r[0] % 3 == 0]
    assert rows(sales.curated_sales(spark, tables(spark, tmp_path / "resent", lines + again))) == want


def test_sales_rollup_equals_a_plain_count(spark, folder):
    curated = sales.curated_sales(spark, folder).collect()
    want = defaultdict(lambda: [0, set(), None])
    for r in curated:
        values = {"region": r["region"], "category": r["category"], "month": r["ts"].date().replace(day=1)}
        for mask in range(8):
            by = [k for i, k in enumerate(values) if mask >> i & 1]
            cell = want[(",".join(by), *(values[k] if k in by else None for k in values))]
            cell[0] += 1
            cell[1].add(r["txn_id"])
            if r["price"] is not None and math.isfinite(r["price"]):
                cell[2] = (cell[2] or 0) + r["price"]
    found = {tuple(r[:4]): tuple(r[4:]) for r in sales.sales_rollup(spark, folder).collect()}
    assert found == {k: (n, len(t), pytest.approx(p) if p is not None else None) for k, (n, t, p) in want.items()}


def test_weekly_report_fills_weeks_without_sales(spark, tmp_path):
    at = lambda txn, day, shop: (txn, "Bun", day and f"{day} 09:00", shop, None, 1.0, dt.datetime(2024, 6, 1))
    lines = [at(1, "03-01-2024", 1), at(1, "03-01-2024", 1), at(2, "07-01-2024", 1), at(3, "22-01-2024", 1), at(4, "16-01-2024", 9), at(None, "09-01-2024", 9), at(5, None, 9)]
    folder, out = tables(spark, tmp_path / "in", lines), str(tmp_path / "out")
    day = lambda d: dt.date(2024, 1, d)
    want = Counter([
        (day(1), 1, "Mill Lane", "North", 2, 3, None), (day(8), 1, "Mill Lane", "North", 0, 0, -3), (day(15), 1, "Mill Lane", "North", 0, 0, 0),
        (day(22), 1, "Mill Lane", "North", 1, 1, 1), (day(8), 9, None, None, 0, 0, None), (day(15), 9, None, None, 1, 1, 1), (day(22), 9, None, None, 0, 0, -1),
    ])
    assert rows(sales.weekly_report(spark, folder, out)) == want
    assert rows(sales.weekly_report(spark, folder, out)) == want
    assert rows(newest(spark, out)) == want  # the second run replaces the first


def test_card_retention_equals_a_plain_count(spark, folder, lines):
    months = defaultdict(set)
    for line in lines:
        if line[4] is not None and sold_at(line):
            months[line[4]].add(sold_at(line).month)
    last, want = max(m for some in months.values() for m in some), Counter()
    for start in {min(m) for m in months.values()}:
        group = [m for m in months.values() if min(m) == start]
        for after in range(last - start + 1):
            active = sum(start + after in m for m in group)
            want[dt.date(2024, start, 1), after, len(group), active, active / len(group)] += 1
    assert rows(sales.card_retention(spark, folder)) == want


def test_recommendation_backtest_equals_a_plain_count(spark, folder, lines, tmp_path):
    dated = [r for r in lines if sold_at(r)]
    cut = max(sold_at(r).date() for r in dated) - dt.timedelta(days=30)
    earlier, later = ([r for r in dated if (sold_at(r).date() > cut) == side] for side in (False, True))
    bought = defaultdict(set)
    for r in later:
        if r[4] is not None and r[1] is not None:
            bought[r[4]].add(r[1])
    counts = Counter(r[1] for r in earlier if r[1] is not None)
    top = sorted(counts, key=lambda i: (-counts[i], i))
    known, want = tables(spark, tmp_path / "earlier", earlier), defaultdict(lambda: [0, 0, 0])
    for r in mining.card_recommendations(spark, known, 5, 0.03, 0.1).collect():
        if r["card_id"] in bought:
            cell = want[r["rank"]]
            cell[0] += 1
            cell[1] += bool(bought[r["card_id"]] & set(r["consequent"]))
            cell[2] += top[r["rank"] - 1] in bought[r["card_id"]]
    found = mining.recommendation_backtest(spark, folder, 5, 0.03, 0.1).collect()
    assert len(want) == 5 and {r[0]: tuple(r[1:]) for r in found} == {k: (n, h, h / n, t) for k, (n, h, t) in want.items()}


def test_forecast_backtest_sees_no_later_sales(spark, folder, lines, tmp_path):
    found = {r[0]: tuple(r[1:]) for r in sales.forecast_backtest(spark, folder).collect()}
    daily = defaultdict(Counter)
    for r in lines:
        if sold_at(r):
            daily[r[3]][sold_at(r).date()] += r[0] is not None
    cut = max(d for days in daily.values() for d in days) - dt.timedelta(days=30)
    known = tables(spark, tmp_path / "history", [r for r in lines if sold_at(r) and sold_at(r).date() <= cut])
    ahead = defaultdict(dict)
    for r in sales.shop_sales_forecast(spark, known).collect():
        ahead[r["shop_id"]][r["date"]] = r["forecast"]
    for shop, days in daily.items():
        last = days[max(d for d in days if d <= cut)]
        held = [d for d in days if d > cut and d in ahead[shop]]
        errors = [sum(abs(f - days[d]) for d, f in ((d, guess(d)) for d in held)) / len(held) for guess in (ahead[shop].get, lambda d: last)]
        assert found[shop] == (len(held), pytest.approx(errors[0]), pytest.approx(errors[1]))


def test_basket_matrix_gives_back_every_basket(spark, folder, lines, tmp_path):
    matrix, out = mining.basket_matrix(spark, folder, str(tmp_path / "index")).collect(), newest(spark, str(tmp_path / "index"))
    index = {r["position"]: r["item"] for r in out.collect()}
    want = defaultdict(set)
    for r in lines:
        if r[0] is not None:
            want[r[0]] |= {r[1]} - {None}
    assert [index[i] for i in range(len(index))] == sorted({i for items in want.values() for i in items}, key=str.encode)
    assert {r["txn_id"]: [index[p] for p in r["positions"]] for r in matrix} == {t: sorted(i, key=str.encode) for t, i in want.items()}
