"""Input table builders for tests. All people, addresses, orders and data quality issues are synthetic."""

from __future__ import annotations

import csv
import datetime
import io
import json
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.feeds import FEED_SCHEMAS, INPUT_SCHEMAS, ORDERS, PRODUCTS

Tables = dict[str, list[tuple]]

SCHEMAS = {
    **INPUT_SCHEMAS,
    "product_reload": StructType(PRODUCTS.fields[:-1]).add("brand", "string"),
}
NAN = float("nan")
FIRST_DAY = datetime.date(2023, 11, 1)
MALFORMED_DATES = (
    None,
    "",
    "unknown",
    "2024-02-30",
    "2024-1-5",
    "05/01/2024",
    "2024-01-05 10:00:00",
    " 2024-01-05",
)

# A dataset small enough to calculate expected results by hand.
SMALL_SHOP = {
    "orders": """\
order_id,customer_id,product_id,quantity,order_date,status,payment_method,discount_pct,shipped_date
o1,c1,p1,1,2024-01-01,Pending,Card,0.0,
o1,c1,p1,2,2024-01-02,Delivered,Card,0.0,2024-01-04
o2,c2,p2,1,2024-01-02,Shipped,Wallet,0.2,2024-01-05
o3,c3,p3,2,2024-01-08,Delivered,Card,0.0,2024-01-09
o4,c3,p4,2,2024-01-09,Cancelled,Cash,,
o5,c4,p5,1,2024-01-10,shipped,Card,0.5,2024-02-30
o6,c1,p1,1,2024-04-08,Delivered,Wallet,0.1,2024-04-10
o7,c5,p6,1,2024-04-08,Shipped,Card,0.2,2024-04-07
o8,c5,p6,two,2024-04-08,Pending,,0.1,
,c1,p1,1,2024-01-03,Shipped,Card,0.9,
o9,,p1,1,2024-01-03,Shipped,Card,0.9,
o10,c9,p1,1,2024-01-03,Shipped,Card,0.1,
o11,c1,p9,1,2024-01-03,Shipped,Card,0.3,
""",
    "customers": """\
customer_id,name,email,city,state,country,signup_date,segment
c1,Buyer 1,c1@example.com,Town,North,XX,2023-01-01,B2B
c2,Buyer 2,c2@example.com,Town,North,XX,2023-01-01,B2C
c3,Buyer 3,c3@example.com,Town,North,XX,2023-01-01,B2C
c4,Buyer 4,c4@example.com,Port,South,XX,2023-01-01,B2C
c5,Buyer 5,c5@example.com,Port,South,XX,2023-01-01,B2B
c6,Buyer 6,c6@example.com,Port,South,XX,2023-01-01,B2C
""",
    "products": """\
product_id,product_name,category,subcategory,unit_price,cost_price,supplier_id
p1,Drill,Tools,Power,100,60,s1
p2,Saw,Tools,Hand,50,30,s1
p3,Hammer,Tools,Hand,20,12,s1
p4,Pliers,Tools,Hand,10,6,s2
p5,Tape,Tools,Hand,8,4,s2
p6,Manual,Books,Guides,10,5,s3
""",
    "returns": """\
return_id,order_id,return_date,reason_code,refund_amount
r1,o2,2024-01-10,DAMAGED,20
r2,o2,2024-01-11,DAMAGED,20
r3,o4,2024-01-12,OTHER,18
r4,o99,2024-01-12,OTHER,5
""",
}


def write_landing(landing_dir: Path, feeds: Mapping[str, str]) -> str:
    """Write one CSV file per feed and return the landing directory."""
    for feed, text in feeds.items():
        (landing_dir / feed).mkdir(parents=True)
        (landing_dir / feed / f"{feed}.csv").write_text(text, encoding="utf-8")
    return str(landing_dir)


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write every input table as Parquet and return the directory. Tables not in ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def with_late_arrivals(tables: Tables) -> Tables:
    """Add late-arriving returns and erasure requests covering existing, null, unknown and duplicate IDs."""
    noon = datetime.datetime(2024, 6, 1, 12)
    order_ids = [row[0] for row in tables["feed_orders"][::7]]
    order_ids += [row[3] for row in tables.get("order_updates", [])[::3]]
    customer_ids = [row[0] for row in tables["feed_customers"][::4]]
    return {
        **tables,
        "return_updates": [
            (n, n % 2, noon, None, order_id, None, None, None)
            for n, order_id in enumerate([*order_ids, None, "?"] * 2)
        ],
        "erasure_requests": [
            (n, noon - datetime.timedelta(hours=n), customer_id)
            for n, customer_id in enumerate([*customer_ids, None, "?"] * 2)
        ],
    }


def make_order(
    order_id: str | None,
    day: str | None,
    customer: str | None = "c1",
    product: str = "p1",
    **overrides,
) -> tuple:
    """Build a raw order row, using defaults for unspecified columns."""
    row = dict(
        zip(
            ORDERS.names,
            (order_id, customer, product, 1, day, "Shipped", "Card", 0.0, None),
            strict=True,
        )
    )
    return tuple({**row, **overrides}.values())


def make_customer(customer: str, segment: str | None = "B2C") -> tuple:
    """Build a minimal customer row with the given ID and segment."""
    return (customer, "A Buyer", None, None, None, None, None, segment)


# A dataset with one customer and one product. Order IDs describe how later deliveries affect each order.
TINY_SHOP = {
    "feed_orders": [
        make_order("moves", "2024-01-10"),
        make_order("stays", "2024-02-10"),
        make_order("leaves", "2024-03-10"),
        make_order("enters", "2024-03-11", product="unknown"),
        make_order("hidden", "2024-03-12", product="unknown"),
    ],
    "feed_customers": [make_customer("c1")],
    "feed_products": [("p1", "Tape", "Tools", "Hand", 10.0, 4.0, "s1")],
}

# A few orders with boundary values for their data types.
EXTREME_SHOP = {
    "feed_orders": [
        make_order(
            "o1",
            "1900-01-01",
            quantity=2**31 - 1,
            discount_pct=-999.0,
            shipped_date="2099-12-31",
        ),
        make_order("o2", "1582-10-10", quantity=-(2**31)),
        make_order("o3", "2024-03-03", "c2", discount_pct=math.inf),
        make_order(
            "o4", "2024-03-03", "c2", "dear", quantity=2**31 - 1, discount_pct=-0.0
        ),
        make_order("o5", "2024-03-04", "c2", "priceless"),
    ],
    "feed_customers": [
        make_customer("c1"),
        make_customer("c2"),
        make_customer("c2", None),
    ],
    "feed_products": [
        *TINY_SHOP["feed_products"] * 3,
        ("dear", "a`b", "x/y=z", "Hand", 9_999_999_999.0, -9_999_999_999.0, "s1"),
        ("priceless", None, "%", None, math.inf, -math.inf, None),
    ],
}


class DirtyShop:
    """Generate a dataset that combines all the data quality issues under test.

    The data is skewed: one customer, one product and one duplicated row each account for a third of a table.
    """

    def __init__(self, seed: int = 0) -> None:
        self._random = random.Random(seed)

    def tables(self) -> Tables:
        orders = self._with_repeats(
            [self._order(self._random.randrange(1300)) for _ in range(1500)]
        )
        orders += [make_order("o-storm", "2024-02-29", "guest", "p0")] * (
            len(orders) // 2
        )
        self._random.shuffle(orders)
        feeds = {
            "orders": orders,
            "customers": self._with_repeats(
                [self._customer(n) for n in [-1, *range(110), 3, 4, 4]]
            ),
            "products": self._with_repeats(
                [self._product(n) for n in [*range(30), 2, 5]]
            ),
            "returns": self._with_repeats([self._return(n) for n in range(300)]),
        }
        order_updates = self._with_repeats(
            [self._order(self._random.randrange(1100, 1500)) for _ in range(200)]
        )
        customer_updates = self._with_repeats(
            [
                self._customer(self._pick(-1, self._random.randrange(120)))
                for _ in range(200)
            ]
        )
        return {
            **{f"feed_{feed}": rows for feed, rows in feeds.items()},
            "order_updates": [
                (n, 2 + n // 120 * 3, self._moment(), *row)
                for n, row in enumerate(order_updates)
            ],
            "customer_updates": [
                (n, self._moment(), *row) for n, row in enumerate(customer_updates)
            ],
            "product_reload": self._with_repeats(
                [self._product(n) for n in range(3, 34)]
            ),
            "landing_csv": [
                line
                for feed, rows in feeds.items()
                for line in self._csv_lines(feed, rows)
            ],
            "landing_json": self._json_lines(order_updates),
        }

    def _pick(self, *values):
        return self._random.choice(values)

    def _mostly(self, normal_value, *anomalies):
        return (
            self._pick(None, *anomalies)
            if self._random.random() < 0.06
            else normal_value
        )

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self._random.sample(rows, len(rows) // 15)

    def _day(self, day_offset: int) -> str | None:
        return self._mostly(
            str(FIRST_DAY + datetime.timedelta(day_offset)), *MALFORMED_DATES
        )

    def _moment(self) -> datetime.datetime:
        # 02:30 on 2024-03-10 does not exist in New York (daylight saving time gap).
        day = self._pick(
            datetime.date(2024, 3, 10),
            FIRST_DAY + datetime.timedelta(self._random.randrange(0, 240, 9)),
        )
        return datetime.datetime.combine(
            day,
            self._pick(datetime.time(), datetime.time(2, 30), datetime.time(23, 59)),
        )

    def _order(self, index: int) -> tuple:
        # January has no orders.
        day_offset = self._pick(
            self._random.randrange(61), self._random.randrange(92, 240)
        )
        return (
            self._mostly(f"o{index}", "", f"O{index} "),
            self._mostly(
                self._pick(
                    "guest", *(f"c{self._random.randrange(118)}" for _ in range(2))
                ),
                "",
                " C1",
            ),
            self._mostly(
                self._pick("p0", *(f"p{self._random.randrange(33)}" for _ in range(2))),
                "P1",
            ),
            self._mostly(self._random.randint(1, 3), 0, -2, 40_000),
            self._day(day_offset),
            self._mostly(
                self._pick("Delivered", "Shipped", "Pending", "Cancelled"),
                "shipped",
                "Shipped ",
            ),
            self._mostly(self._pick("Card", "Cash", "Wallet"), "card", ""),
            self._mostly(
                self._pick(0.0, 0.05, 0.1, 0.25, 0.5),
                NAN,
                -0.1,
                15.0,
                1.0,
                0.123456,
                5000.0,
            ),
            self._pick(None, self._day(day_offset + self._random.randint(-1, 12))),
        )

    def _customer(self, index: int) -> tuple:
        return (
            "guest" if index < 0 else self._mostly(f"c{index}", ""),
            self._mostly(
                f"Buyer {index % 70}", "Zoë, Ärger", "顧客", "😀", " buyer 1", ""
            ),
            self._mostly(
                self._pick("none@example.com", f"b{index // 3}@example.com"),
                " B1@EXAMPLE.COM",
                "",
            ),
            self._mostly(self._pick("Town", "Port", "Öd"), "town ", ""),
            self._mostly(self._pick("North", "South")),
            self._mostly(self._pick("XX", "YY"), "xx"),
            self._day(self._random.randrange(-60, 120)),
            self._mostly(self._pick("B2B", "B2C"), "b2b", ""),
        )

    def _product(self, index: int) -> tuple:
        return (
            self._mostly(f"p{index}") if index else "p0",
            self._mostly(f"Thing {index % 9}", "Thing, long " * 40),
            self._mostly(self._pick("Tools", "Books", "Toys, Games"), "tools", ""),
            self._mostly(f"kind {index % 7}", "Kind 1"),
            self._mostly(
                self._pick(10.0, 10.0, 1.005, 19.99, 250.125), 0.0, NAN, -3.0, 1e12
            ),
            self._mostly(self._pick(5.0, 12.5), NAN, 1e12),
            self._mostly(f"s{index % 4}"),
        )

    def _return(self, index: int) -> tuple:
        return (
            self._mostly(f"r{index % 280}"),
            self._mostly(
                self._pick(
                    "o-storm", *(f"o{self._random.randrange(1400)}" for _ in range(2))
                ),
                "O7",
            ),
            self._day(self._random.randrange(280)),
            self._mostly(
                self._pick("DAMAGED", "LATE", "OTHER"),
                "damaged",
                "it broke, sadly " * 20,
            ),
            self._mostly(self._pick(5.0, 19.99, 500.0), NAN, -5.0, 1e12),
        )

    def _csv_lines(self, feed: str, rows: Sequence[tuple]) -> list[tuple]:
        columns = FEED_SCHEMAS[feed].names
        header = ",".join(columns)
        lines = [self._damaged(_csv_line(row)) for row in rows]
        files = {
            "large.csv": ["", header, *lines[20:], header, "  "],
            "upper case+1.csv": [header.upper(), *lines[:5]],
            "reordered.csv": [",".join(reversed(columns)), *lines[5:10]],
            "wider.csv": [f"{header},note,,{columns[1]}", *lines[10:15]],
            "keyless.csv": [",".join(columns[1:]), *lines[15:20]],
            "header_only.csv": [header],
            "blank.csv": ["", " "],
        }
        return [
            (name, feed, 3 * n + 1, text)
            for name, file_lines in files.items()
            for n, text in enumerate(file_lines)
        ]

    def _damaged(self, line: str) -> str:
        malformed_lines = (
            f"{line},extra",
            line.split(",")[0],
            "",
            ",,,,,,,,",
            "upload failed",
            line.replace(",1,", ",4.0,"),
        )
        return self._mostly(line, *malformed_lines) or ""

    def _json_lines(self, rows: Sequence[tuple]) -> list[tuple]:
        lines = []
        for row in rows:
            record = {
                name: _nan_to_none(value)
                for name, value in zip(ORDERS.names, row, strict=True)
            }
            overrides = (
                {"quantity": "2"},
                {"quantity": 2.5},
                {"discount_pct": "0.1"},
                {"note": {"text": 'a "b"\n'}},
            )
            text = json.dumps({**record, **self._pick({}, {}, {}, {}, *overrides)})
            lines.append(
                self._mostly(text, text[:40], "  ", "no json", '{"order_id": "only"}')
                or ""
            )
        return [(f"part{n % 2}.json", n + 1, text) for n, text in enumerate(lines)]


def _nan_to_none(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def _csv_line(row: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(map(_nan_to_none, row))
    return buffer.getvalue()
