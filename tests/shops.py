"""Small marketplace datasets for the tests. All ids, locations and text values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from buyerscope.sources.schemas import COLUMNS, MONEY, SOURCE_TABLES, TIME

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    MONEY: pa.decimal128(18, 2),
    TIME: pa.timestamp("us"),
}
_DEFAULT_VALUES = {
    "string": "x",
    "double": 1.0,
    MONEY: Decimal(1),
    TIME: datetime(2018, 1, 1),
}
_NON_NULLABLE_COLUMNS = {
    "order_id",
    "order_item_id",
    "payment_sequential",
    "update_id",
    "exported_at",
}

ITEM_HEADER = ",".join(COLUMNS["order_items"])

# Deliberate edge cases: near-duplicate strings, and strings that stress CSV handling and sorting.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "sao paulo ",
    "Sao Paulo",
    "são paulo",
    'a, "b"\\',
    '""',
    "two\r\nlines\n",
    "lone\rreturn",
    "#1",
    "NaN",
    "null",
    "ｚ",
    "📦",
)


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in COLUMNS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


class Shop:
    """Test data builder for all tables. Unspecified columns get a default value."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {table: [] for table in COLUMNS}

    def add(self, table: str, **values: object) -> dict:
        row = {
            name: _DEFAULT_VALUES.get(dtype, 1)
            for name, dtype in COLUMNS[table].items()
        } | values
        assert row.keys() == COLUMNS[table].keys()
        self.rows[table].append(row)
        return row

    def order(
        self,
        person_id: str,
        bought: str = "2018-01-10 12:00",
        payments: Sequence[int | str] = (10,),
        prices: Sequence[int | str] = (10,),
        scores: Sequence[int] = (5,),
        delivery: timedelta = timedelta(days=3),
        **customer_fields: object,
    ) -> str:
        """Add a complete order with its own customer record, and return the order id."""
        if not self.rows["sellers"]:
            for table in ("sellers", "products", "category_translations"):
                self.add(table)
        order_id = f"order-{len(self.rows['shop_orders'])}"
        purchased_at = datetime.fromisoformat(bought)
        self.add(
            "shop_customers",
            customer_id=order_id,
            customer_unique_id=person_id,
            **customer_fields,
        )
        self.add(
            "shop_orders",
            order_id=order_id,
            customer_id=order_id,
            order_purchase_timestamp=purchased_at,
            order_delivered_customer_date=purchased_at + delivery,
        )
        for i, price in enumerate(prices):
            self.add(
                "order_items", order_id=order_id, order_item_id=i, price=Decimal(price)
            )
        for i, amount in enumerate(map(Decimal, payments)):
            self.add(
                "order_payments",
                order_id=order_id,
                payment_sequential=i,
                payment_value=amount,
            )
        for score in scores:
            self.add("order_reviews", order_id=order_id, review_score=score)
        return order_id

    def save(self, folder: Path) -> str:
        for table, rows in self.rows.items():
            write_table(folder / f"{table}.parquet", table, rows)
        return str(folder)


def messy_shop(seed: int, orders: int = 400) -> Shop:
    """Generate data with nulls, NaN, duplicates, orphan and hot keys, ties and negative amounts."""
    rng, shop = random.Random(seed), Shop()

    def random_key(prefix: str, num_keys: int) -> str:
        return f"{prefix}{0 if rng.random() < 0.15 else rng.randrange(num_keys + 1 + num_keys // 30)}"

    def random_timestamp() -> datetime:
        month = rng.choice(
            ["2017-10", "2017-12", "2018-02", "2018-03", "2018-06", "2018-08"]
        )
        offset = timedelta(
            hours=rng.randrange(28 * 24), microseconds=rng.choice([0, 0, 1])
        )
        return datetime.fromisoformat(f"{month}-01") + offset

    def random_value(column: str, dtype: str) -> object:
        choices = {
            "city": ("sao paulo",) * 4 + ("rio de janeiro", *EDGE_CASE_TEXTS),
            "state": ("AA",) * 9 + ("BB",) * 5 + ("aa", "", "É/"),
            "status": ("delivered",) * 5 + ("Delivered", "canceled"),
            "type": ("credit_card", "credit_card", "voucher", ""),
            "prefix": range(12),
            "english": [f"english {i}" for i in range(24)],
            "score": (5, 5, 5, 4, 4, 3, 2, 1, 0),
        }
        suffix = column.rpartition("_")[2]
        if suffix in choices:
            return rng.choice(choices[suffix])
        if dtype == MONEY:
            return (
                Decimal(rng.choice([0, 999, 999, 5000, rng.randrange(-3000, 40000)]))
                / 100
            )
        if dtype == "double":
            return float("nan") if rng.random() < 0.02 else rng.uniform(-40, 40)
        if dtype == TIME:
            return random_timestamp()
        return (
            rng.choice(EDGE_CASE_TEXTS) if dtype == "string" else rng.randrange(-1, 9)
        )

    def add_row(
        table: str, allow_duplicates: bool = False, **overrides: object
    ) -> None:
        row = {
            column: random_value(column, dtype)
            for column, dtype in COLUMNS[table].items()
        } | overrides
        for position, column in enumerate(row):
            nullable = column not in _NON_NULLABLE_COLUMNS and (
                position > 0 or table == "geolocation"
            )
            if nullable and rng.random() < 0.012:
                row[column] = None
        for _ in range(rng.choice([1] * 9 + [2, 3]) if allow_duplicates else 1):
            shop.add(table, **row)

    for i in range(30):
        add_row("category_translations", product_category_name=f"k{i}")
        add_row("sellers", seller_id=f"s{i}")
    for i in range(90):
        add_row(
            "products", product_id=f"p{i}", product_category_name=random_key("k", 30)
        )
        add_row(
            "geolocation",
            allow_duplicates=True,
            geolocation_zip_code_prefix=rng.randrange(2, 40),
        )
    for i in range(orders):
        add_row(
            "shop_customers",
            customer_id=f"c{i}",
            customer_unique_id=random_key("u", orders // 2),
        )
        add_row("shop_orders", order_id=f"o{i}", customer_id=random_key("c", orders))
    for i in range(orders + 10):
        order_id = f"o{i}"
        counts = (
            (12, 7, 3) if i % 50 == 0 else rng.choices([0] + [1] * 12 + [2, 2, 3], k=3)
        )
        for _ in range(counts[0]):
            add_row(
                "order_items",
                True,
                order_id=order_id,
                product_id=random_key("p", 90),
                seller_id=random_key("s", 30),
            )
        for _ in range(counts[1]):
            add_row("order_payments", True, order_id=order_id)
        for _ in range(counts[2]):
            add_row("order_reviews", True, order_id=order_id, review_comment_title=None)
    for i in range(orders // 3):
        exported_at = datetime(2018, 10, rng.randint(1, 3))
        order_id = random_key("o", orders + 60)
        add_row(
            "order_updates",
            True,
            update_id=i,
            exported_at=exported_at,
            order_id=order_id,
        )
    _add_export_lines(shop, rng)
    for rows in shop.rows.values():
        rng.shuffle(rows)
    return shop


def extreme_shop(seed: int) -> Shop:
    """Generate a messy dataset with some values replaced by boundary values of their data type."""
    max_amount = Decimal("9999999999999999.99")
    boundary_values = {
        "smallint": (-(2**15), 2**15 - 1),
        "int": (-(2**31), 2**31 - 1),
        "bigint": (-(2**63), 2**63 - 1),
        "double": (float("-inf"), float("inf"), 1e300, 5e-324, -0.0),
        MONEY: (-max_amount, max_amount, max_amount, Decimal(-1)),
        TIME: (datetime.min, datetime(1582, 10, 10), datetime.max),
    }
    rng = random.Random(seed)
    shop = messy_shop(seed, orders=150)
    for table in SOURCE_TABLES:
        for row in shop.rows[table]:
            for column, dtype in COLUMNS[table].items():
                if dtype in boundary_values and rng.random() < 0.1:
                    row[column] = rng.choice(boundary_values[dtype])
    return shop


def _add_export_lines(shop: Shop, rng: random.Random) -> None:
    # Synthetic headers and fields, some of them deliberately malformed.
    headers = (
        ITEM_HEADER,
        f",{ITEM_HEADER},price.1",
        f"{ITEM_HEADER},price",
        "order_id,price",
        None,
    )
    valid_values = {
        "order_item_id": "007",
        "shipping_limit_date": "2017-10-15 00:30:00",
        "price": "-12.5",
    }
    edge_cases = (
        "",
        "NaN",
        '""',
        " 1",
        "32768",
        "1.234",
        '"1,5"',
        '"a""b"',
        '"open',
        "2018-02-30 10:00:00",
    )
    for i, header in enumerate(headers * 2):
        columns = (header or ITEM_HEADER).split(",")
        rng.shuffle(columns)
        lines = [",".join(columns), ""]
        for _ in range(25):
            quote = rng.choice(["", "", '"'])
            fields = [
                (
                    rng.choice(edge_cases)
                    if rng.random() < 0.1
                    else quote + valid_values.get(name, "3") + quote
                )
                for name in columns + ["extra"]
            ]
            lines.append(
                ",".join(fields[: len(columns) + rng.choice([0] * 8 + [-1, 1])])
            )
        for line_no, text in enumerate(lines, start=1 if header else 2):
            shop.add(
                "item_export_lines",
                file_name=f"{i}.csv",
                line_no=line_no,
                line_text=text,
            )
