"""Generate a small star schema of synthetic customers with learnable purchase patterns.

Each customer has a purchase rate, a favourite product and a churn date. Sales peak on weekends
and in December. Some facts are edge cases: zero price, failed status, or no matching customer
or product.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.odd_tables import write_tables

START = datetime(2020, 1, 1)
DAYS = 4 * 365
PRICES = {1: Decimal(100), 2: Decimal(250), 3: Decimal(400)}
EDGE_CASE_OVERRIDES = [
    {"price": Decimal(0)},
    {"transaction_status": "Failed"},
    {"customer_sk": None},
    {"product_id": 9},
]


def write_shopper_tables(data_dir: Path, num_customers: int = 400) -> str:
    """Write the fact, customer and product tables, and return the directory."""
    rng, facts = random.Random(2), []
    for customer_index in range(num_customers):
        purchase_rate = rng.choice([0.005, 0.02, 0.08])
        favourite_product = rng.choice(list(PRICES))
        acquisition_day = rng.randrange(-400, DAYS)
        churn_day = acquisition_day + int(rng.expovariate(1 / 600))
        for day in range(max(acquisition_day, 0), min(churn_day, DAYS)):
            timestamp = START + timedelta(days=day)
            seasonality = (3 if timestamp.weekday() >= 5 else 1) * (
                2 if timestamp.month == 12 else 1
            )
            if rng.random() < purchase_rate * seasonality:
                product_id = rng.choice([favourite_product] * 4 + list(PRICES))
                fact = {
                    "transaction_id": f"T{len(facts)}",
                    "transaction_date": timestamp,
                    "customer_sk": 2 * customer_index + (day > DAYS / 2),
                    "product_id": product_id,
                    "quantity": Decimal(1),
                    "price": PRICES[product_id],
                    "transaction_status": "Completed",
                }
                facts.append(fact | rng.choice(EDGE_CASE_OVERRIDES + [{}] * 60))

    customer_versions = [
        {"customer_sk": key, "customer_id": f"C{key // 2}", "is_current": key % 2 == 1}
        for key in range(2 * num_customers)
    ]
    products = [{"product_id": key, "product_name": f"Product {key}"} for key in PRICES]
    tables = {
        "fact_transactions": facts,
        "dim_customer": customer_versions,
        "dim_product": products,
    }
    return write_tables(data_dir, tables)
