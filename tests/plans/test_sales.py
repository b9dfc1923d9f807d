import re
from collections import Counter
from datetime import date
from decimal import localcontext
from itertools import combinations

import pytest

from loadbay.plans import sales as plans
from tests import rules
from tests.support import assert_rows, group_by, collect_rows


@pytest.fixture(scope="module")
def sales(tables):
    return [
        sale
        for row in tables.sales_csv_lines
        if (sale := rules.parse_sale_fields(row.line_text.split(",")))
    ]


def day_of(sale):
    match = re.match(r"([0-9]{2})/([0-9]{2})/([0-9]{2})( |\Z)", sale.sold_at)
    try:
        return match and date(2000 + int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


def filter_priced_sales(sales):
    return [sale for sale in sales if rules.decimal(sale.price_text) is not None]


def revenue(sales):
    with localcontext(prec=60):
        return sum(sale.quantity * rules.decimal(sale.price_text) for sale in sales)


def test_job_sales_extract(run, sales):
    expected = [
        (f"{sale.product},{rules.double_text(sale.total)},{sale.sold_at}",)
        for sale in sales
    ]
    assert_rows(run(plans.job_sales_extract), expected)


def test_scan_text_lines(run, tables):
    assert_rows(
        run(plans.scan_text_lines), [(row.line_text,) for row in tables.sales_csv_lines]
    )


def test_sales_line_totals(run, tables):
    result = collect_rows(run(plans.sales_line_totals))
    parsed = {
        row.line_no: rules.parse_sale_fields(row.line_text.split(","))
        for row in tables.sales_csv_lines
    }
    expected = [
        (line_no, bool(sale), *(sale[1:6] if sale else [None] * 5))
        for line_no, sale in parsed.items()
    ]
    assert_rows([row[:-1] for row in result], expected)
    assert all(row.error is None if row.ok else row.error for row in result)


def test_recover_quoted_sales(run, tables):
    rejected = [
        row
        for row in tables.sales_csv_lines
        if not rules.parse_sale_fields(row.line_text.split(","))
    ]
    expected = [
        (line_no, *sale[1:6])
        for line_no, text in rejected
        if (sale := rules.parse_sale_fields(rules.split_quoted_fields(text)))
    ]
    assert_rows(run(plans.recover_quoted_sales), expected)


def test_sales_daily_revenue(run, sales):
    groups = group_by(
        filter_priced_sales(sales), lambda sale: (day_of(sale), sale.product)
    )
    expected = [
        (*key, len(group), sum(s.quantity for s in group), revenue(group))
        for key, group in groups.items()
    ]
    assert_rows(run(plans.sales_daily_revenue), expected)


def test_sales_top_products(run, sales):
    expected = []
    for month, group in group_by(
        filter(day_of, filter_priced_sales(sales)),
        lambda sale: day_of(sale).replace(day=1),
    ).items():
        revenues = {
            product: revenue(lines)
            for product, lines in group_by(group, lambda sale: sale.product).items()
        }
        month_total = float(revenue(group))
        for rank, product in enumerate(
            sorted(revenues, key=lambda name: (-revenues[name], name))[:10], 1
        ):
            expected.append(
                (
                    month,
                    rank,
                    product,
                    revenues[product],
                    float(revenues[product]) / month_total if month_total else None,
                )
            )
    assert_rows(run(plans.sales_top_products), expected, digits=10)


def test_products_bought_together(run, sales):
    purchases = [
        sale for sale in sales if sale.quantity > 0 and sale.sale_no and sale.product
    ]
    baskets = [
        sorted({sale.product for sale in group})
        for group in group_by(purchases, lambda s: s.sale_no).values()
    ]
    item_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    assert_rows(run(plans.products_bought_together), expected, digits=10)
