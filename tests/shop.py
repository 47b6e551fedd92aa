"""A shop small enough to work out by hand. Its people, products and orders are made up for the tests."""

from datetime import date, datetime


def customer(customer_id, last_name, customer_key=None, year=2020):
    """Return a raw CRM customer record."""
    return (
        customer_id,
        customer_key or f"K{customer_id}",
        "Kim",
        last_name,
        "S",
        "F",
        date(year, 1, 1),
    )


def product(version_id, product_number, cost, year=2020, category="AA-BB"):
    """Return a raw product version."""
    return (
        version_id,
        f"{category}-{product_number}",
        product_number,
        cost,
        "M",
        datetime(year, 1, 1),
        None,
    )


def make_sale(
    order_number,
    product_number,
    customer_id,
    ordered=20240110,
    shipped=20240112,
    due=20240120,
    quantity=1,
    price=10,
):
    """Return a raw sales line."""
    return (
        order_number,
        product_number,
        customer_id,
        ordered,
        shipped,
        due,
        quantity * price,
        quantity,
        price,
    )


SHOP_TABLES = {
    "crm_cust_info": [customer(2, "Two"), customer(4, "Four")],
    "crm_prd_info": [product(1, "P1", 5), product(2, "P2", 6, year=2021)],
    "crm_sales_details": [
        make_sale("W1", "P1", 2),
        make_sale("W2", "P2", 4, ordered=20240210),
        make_sale("W3", "P3", 1, ordered=20240310),
        make_sale(None, "P1", 1, ordered=20240410),
    ],
    "erp_px_cat_g1v2": [("AA_BB", "Camp", "Tents", "Yes")],
}

DELTAS = {
    "crm_cust_delta": [customer(1, "One"), customer(4, "Married", year=2024)],
    "crm_prd_delta": [product(3, "P1", 7, year=2022), product(4, "P3", 8, year=2019)],
    "crm_sales_delta": [
        make_sale("W2", "P1", 4, ordered=20240510),
        make_sale(None, "P1", 4),
    ],
}
