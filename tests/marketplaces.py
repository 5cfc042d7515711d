"""Two small marketplace test datasets. All rows, including the malformed JSON and CSV text, are synthetic.

Each row is a tuple in the table's column order. Omitted trailing columns are null.
"""

import json
from datetime import datetime
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketyard.model.feeds import FEEDS
from marketyard.model.tables import TABLES

_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "decimal(12,2)": (pa.decimal128(12, 2), lambda value: Decimal(str(value))),
    "decimal(10,7)": (pa.decimal128(10, 7), lambda value: Decimal(str(value))),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "array<string>": (pa.list_(pa.string()), list),
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    columns = (TABLES | FEEDS)[name].columns
    schema = pa.schema(
        [(column, _TYPES[data_type][0]) for column, data_type in columns.items()]
    )
    records = [
        {
            column: _TYPES[columns[column]][1](value)
            for column, value in zip_longest(columns, row)
            if value is not None
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_marketplace(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables and feeds as Parquet. Any missing from `tables` are written empty."""
    for name in TABLES | FEEDS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def make_csv_feed(*files: tuple[str, str, str, list[str]]) -> list[tuple]:
    """Build CSV feed records from (table, file name, arrival time, data lines) tuples, adding a header to each file."""
    lines = [
        (table, file_name, line_no, received_at, text)
        for table, file_name, received_at, data_lines in files
        for line_no, text in enumerate(
            ["\ufeff" + ",".join(TABLES[table].flat_columns), *data_lines], start=1
        )
    ]
    return [(record_id, *line) for record_id, line in enumerate(lines, start=1)]


def make_change(
    change_id, table, operation, key, column=None, value=None, day=1, statement=None
) -> tuple:
    changed_at = f"2019-03-{day:02d} 10:00:00.250"
    received_at = f"2019-03-{day:02d} {9 + change_id % 4:02d}:00:00.250"
    return (
        change_id,
        statement or change_id,
        table,
        operation,
        key,
        column,
        value,
        changed_at,
        received_at,
    )


def document(day: int = 2, **fields) -> str:
    return json.dumps(
        {"updated_at": {"$date": f"2019-03-{day:02d}T00:00:00Z"}} | fields
    )


def add_feed_ids(*documents: tuple[int, str, str]) -> list[tuple]:
    return [(feed_id, *row) for feed_id, row in enumerate(documents, start=1)]


# Satisfies every validation rule and is small enough to compute expected results by hand.
SMALL_DATASET = {
    "category_translation": [("informatica", "computers_accessories")],
    "customers": [
        ("c1", "u1", 100, "santos", "SP"),
        ("c2", "u2", 200, "rio", "RJ"),
        ("c3", "u3"),
        ("c4", "u1", 101, "campinas", "SP"),
    ],
    "sellers": [("s1", 100, "santos", "SP"), ("s2", 300, "londrina", "PR")],
    "products": [("p1", "informatica"), ("p2",), ("p3", "untranslated")],
    "order_headers": [
        (
            "o1",
            "c1",
            "delivered",
            "2018-01-31 23:59:59",
            None,
            None,
            "2018-02-10 23:00",
            "2018-02-10",
        ),
        (
            "o2",
            "c2",
            "delivered",
            "2018-02-01",
            "2018-02-01",
            "2018-02-03",
            "2018-02-14",
            "2018-02-11",
        ),
        ("o3", "c2", "canceled", "2018-02-10"),
        ("o4", "c2", "shipped", "2018-02-20"),
        ("o5", "c3", "delivered", "2019-01-01", None, None, "2019-01-05", "2019-01-20"),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", None, 300, 10),
        ("o1", 2, "p1", "s1", None, 280, 10),
        ("o2", 1, "p2", "s2", None, 50, 5),
        ("o3", 1, "p3", "s2", None, 20, 0),
        ("o5", 1, "p1", None, None, 990, 10),
    ],
    "order_payments": [
        ("o1", 1, "card", 1, 400),
        ("o1", 2, "voucher", 1, 200),
        ("o2", 1, "card", None, 55),
        ("o3", 1, "card", 1, 20),
        ("o5", 1, "card", 10, 1000),
    ],
    "order_reviews": [
        ("r1", "o1", 5),
        ("r2", "o1", 2),
        ("r3", "o2", 1),
        ("r3", "o3", 1),
    ],
    "geolocation": [
        (100, -23.9, -46.3, "santos", "SP"),
        (100, -23.9, -46.3, "santos", "SP"),
        (100, -23.8, -46.4, " SANTOS ", "SP"),
        (200, -22.9, -43.2, "rio", "RJ"),
    ],
}

JSON_TEXTS = [
    '{"color":"black","warranty":null}',
    ' {\r\n"\\u0063olor" : "bl\\u0061ck", "warranty" : 1, "a.b": 1e2, "": 0}\n',
    '{"color":"red","warranty":1,"color":"black"}',
    '{"color":"black","warranty":1,"color":["black"]}',
    '{"box":{"color":"black","color":"red"},"warranty":1,"Color":"black"}',
    '{"color":"black","warranty":1} trailing',
    '{"color":"black","warranty":1}}',
    '{"color":"black","warranty":1}]',
    '{"color":"black","warranty":1},{}',
    '{"color":"black","warranty":NaN}',
    '{"color":"black","warranty":1,}',
    '{"color":"bl\tack"}',
    "{'color':'black'}",
    '{"color":',
    '{"event":"delivery_attempt","result":"failed","at":"2018-11-04 00:30:00"}',
    '[{"event":"delivery_attempt","result":"ok"},{"event":"scan","result":"failed"},3,null,[{"event":"x"}]]',
    '[{"event":"x","event":"delivery_attempt","result":"failed","at":"2018-01-02 03:04:05"},{}]',
    '[{"event":"b","at":"2018-01-01 00:00:00"},{"event":"B","at":"2018-01-01 00:00:00"},'
    '{"event":"b","at":"2018-01-01 00:00:00"},{"event":7,"at":"2018-01-01 00:00:00"},'
    '{"event":"c","at":"2018-01-01"},{"event":"d","at":"2018-02-30 00:00:00"},{"event":"e"}]',
    *("{}", "[]", "[1],[2]", "", " ", "null", "true", "-1.5", "01", '"{}"', "\ufeff{}"),
]

_LONG_TEXT = 'a ""long"", text\\\n' * 3000
_EXTREME_NUMBERS = (
    ',"dimensions":{"weight_g":0.001,"length_cm":100.0,"height_cm":-0.0,"width_cm":1e999},'
    '"specifications":{"a":1e999},"sales_metrics":{"total_orders":1e30,"total_revenue":-1e999}}'
)
_STOCK_IMAGE_BASE_URL = "https://img.shop.example/stock/"

_EDGE_CASE_ROWS = {
    "category_translation": [
        ("pcs", "computers_accessories"),
        ("moda", "Mode/é=1"),
        ("vazia", ""),
    ],
    "customers": [
        ("c5", "u5", 100, " Santos ", "SP"),
        ("c6", "u5", 102, "sa\u0303o vicente", "sp"),
        ("c7", "u7", 102, "São Vicentte", "SP"),
        ("c8", "u8", 999, "", "ABC"),
        ("c9", "u9", 400, None, "SP"),
        ("C1", "u1", 400, "N/A", ""),
        ("～", "u10", 5_000_000_000, "?", "RJ"),
        ("😀", "u10", None, None, "RJ"),
    ],
    "sellers": [
        ("s3", 102, "santo", "SP"),
        ("s4",),
        ("s5", 200, "rio", "Rio"),
        ("s6", 100, "zzz", "SP"),
    ],
    "products": [
        (
            "p4",
            "pcs",
            1,
            2,
            3,
            -1,
            0,
            None,
            -7,
            None,
            [
                f"{_STOCK_IMAGE_BASE_URL}box.jpg",
                None,
                f"{_STOCK_IMAGE_BASE_URL}box.jpg",
            ],
        ),
        (
            "p5",
            "moda",
            1,
            2,
            3,
            4,
            5,
            6,
            7,
            None,
            [
                f"{_STOCK_IMAGE_BASE_URL}size-chart.jpg",
                f"{_STOCK_IMAGE_BASE_URL}box.jpg",
            ],
        ),
        ("p6", "Moda", *[None] * 8, [None]),
        ("p7", "vazia", *[None] * 8, []),
        *(
            (f"pj{index}", "pcs", *[1] * 7, text)
            for index, text in enumerate(JSON_TEXTS)
        ),
    ],
    "order_headers": [
        (
            "o6",
            "c5",
            None,
            "2018-11-04 00:30:00.5",
            None,
            None,
            "2018-11-03",
            "2018-11-01",
        ),
        ("o7", "c6", "Delivered", None, None, None, "2018-05-01", "2018-05-01"),
        ("o8", "ghost", "delivered", "2018-04-01", None, None, "2018-11-05"),
        ("o9", "c8", "delivered ", "2015-12-31 23:59:59.999999"),
        ("o10", "c9", "delivered", "2020-01-01", None, None, None, "2020-01-09"),
        ("o11", "c7", "delivered", "2018-01-01"),
        *(
            (f"oj{index}", "c7", "shipped", "2018-12-01", *[None] * 4, text)
            for index, text in enumerate(JSON_TEXTS)
        ),
    ],
    "order_items": [
        *[("o6", 1, "p5", "s3", "2018-11-04 00:10", 10.01, 1)] * 3,
        ("o7", 1, "p4", "s1", None, None, 2),
        ("o7", 2, "p1", "s1", None, 5, None),
        ("o8", 1, "ghost", "ghost", None, -5, 0),
        ("o9", 1, None, "s5", None, 9999999999.99, 9999999999.99),
        ("o10", 1, "p7", "s4"),
        ("o11", 1, "p1", "s1", None, 7, 1),
        *[("o11", 1, "p5", "s2", None, -7, 1)] * 2,
        ("o11", 2, "p4", "s3", None, 7, 1),
        *[("o11", 3, "p6", "s3", None, 7, 1)] * 2,
        ("o11", 4, "ghost", "ghost", None, 7, 1),
        ("ghost", 1, "p1", "s1", None, 1, 1),
    ],
    "order_payments": [
        *[("o6", 1, "card", 1, 300)] * 2,
        ("o7", 1, None, -1, None),
        ("o9", 1, "NA", 0, -0.01),
        ("o11", 1, "card", 1, 20),
        ("o11", 1, "Card", 1, 21),
        ("oj0", 1, "", 1, 0),
        ("ghost", 1, "card", 1, 1),
    ],
    "order_reviews": [
        *[
            (
                "r4",
                "o6",
                4,
                "NA",
                'say "hi",\r\nback\\slash\\" 📦',
                "2018-11-04",
                "2018-11-04 00:30",
            )
        ]
        * 2,
        ("r5", "o11", 1, None, "nada bom", "2018-01-05"),
        ("r5", "o11", 2, "", "  ", "2018-01-04", "2018-01-06"),
        ("r5", "o11", 6, "#", "\\", "2018-01-09", "2018-01-09"),
        ("r6", "o7", 0),
        ("r7", "o7"),
        ("r8", "ghost", 2, " x ", _LONG_TEXT, "2019-01-01"),
    ],
    "geolocation": [
        (100, 50, 100, "são vicente", "SP"),
        (100, None, -46.3, "santos", "SP"),
        (102, -23.95, -46.39, "São Vicente", "SP"),
        (102, -23.96, -46.38, "s. vicente", "SP"),
        (102, -23.96, -46.38, "s. vicente", "sp"),
        (103, None, None, "sa\u0303o vicente", "SP"),
        (101, -22.9, None, "campinas", "SP"),
        (400, 0, 0, None, None),
        (400, 0, 0.0000001, "", "SPX"),
        (400, 0, 0.0000002, " ", None),
    ],
    "csv_records": make_csv_feed(
        (
            "customers",
            "c.csv",
            "2019-03-01",
            ["c1,u,x,,", '"n1",u,1,a,SP', "n1,,,,", "NA,u,1,a,SP", "n2,u", "a0,,,,"],
        ),
        (
            "order_headers",
            "o-late.csv",
            "2019-03-09",
            [
                "o1,c2,shipped,2018-11-04 00:30:00,,NULL,,",
                "n1,c1,a,2019-03-01,,,,",
                "n1,c1,b,2019-03-01,,,,",
            ],
        ),
        (
            "order_headers",
            "o-early.csv",
            "2019-03-02",
            [
                "o1,c1,created,2019-03-01,,,,",
                "o2,ghost,created,2019-03-01,,,,",
                "n2,,created,2019-03-01,,,,",
                "n3,c1,,2019-03-01,,,,",
                ",c1,created,2019-03-01,,,,",
                "n4,c1,x,2019-02-30,2019-3-1,2019-03-01T00:00:00, 2019-03-01,0000-01-01",
                'n5,c1,x,0001-01-01,2019-03-01 24:00:00,2019-03-01 00:00:60,"2019-03-01\n",2020-02-29',
                "",
            ],
        ),
        (
            "order_items",
            "i.csv",
            "2019-03-03",
            [
                "o1,-007,p1,s1,2019-03-01,1.005,-1.005",
                "o1,2147483648,p1,s1,soon,9999999999.995,9999999999.994",
                "o1,+1,NaN,N/A,,1e2,.5",
                'o1,"1.0"," p",na,null,5.,١',
                "o1,1,p1,s1,,1,1,",
            ],
        ),
        (
            "order_payments",
            "good.csv",
            "2018-11-04 00:30",
            ["o4,1,card,,10.005", '"o4","2","card","1","-0.004"'],
        ),
        (
            "order_payments",
            "again.csv",
            "2019-03-04",
            ["o4,3,card,1,1", "o4,02,card,1,1", "o1,1,card,1,1"],
        ),
        ("order_payments", "shadowed.csv", "2019-03-04", ["o4,3,card,1,1"]),
        (
            "order_payments",
            "bad.csv",
            "2019-03-05",
            ["o4,4,c,-1,1", "o4,x,,1,1", "o4,5,,1,-1", "g,1,c,1,1", '"o4'],
        ),
        ("order_payments", "after-bad.csv", "2019-03-05", ["o4,4,card,1,1"]),
        ("order_payments", "header-only.csv", "2019-03-05", []),
        (
            "order_reviews",
            "r.csv",
            "2019-03-06",
            [
                f'r1,o1,9,"","{_LONG_TEXT}",2019-03-01,x',
                'r2,o1,4.5,"NA", 📦 \\,,',
                'r3,o1,1,"""",""",""",,',
                'r4,o1,1,a"b,c,,',
                'r5,o1,1,"a"b,c,,',
                'r6,o1,1, "a",c,,',
                'r7,o1,1,"open,c,,',
            ],
        ),
    ),
    "row_changes": [
        make_change(1, "order_headers", "update", "o1", "order_status", "late", day=5),
        *[
            make_change(
                2, "order_headers", "update", "o1", "order_status", "tied", day=5
            )
        ]
        * 2,
        make_change(3, "order_headers", "update", "o1", "order_status", "early", day=2),
        make_change(4, "order_headers", "update", "o1", "order_status", None, day=9),
        make_change(
            5, "order_headers", "update", "o1", "order_delivered_customer_date", None
        ),
        make_change(
            6, "order_headers", "update", "o1", "order_approved_at", "2019-02-30", day=9
        ),
        make_change(7, "order_headers", "update", "o1", "customer_id", "c2", day=9),
        make_change(8, "order_headers", "update", "o1", None, "x", day=9),
        make_change(
            9, "order_headers", "update", "o5", "order_purchase_timestamp", "2017-06-15"
        ),
        make_change(
            10,
            "order_headers",
            "update",
            "o5",
            "order_purchase_timestamp",
            "never",
            day=2,
        ),
        make_change(
            11,
            "order_headers",
            "update",
            "o7",
            "order_purchase_timestamp",
            "2018-01-01 00:00:00",
        ),
        make_change(12, "order_headers", "update", "ghost", "order_status", "x"),
        make_change(13, "order_headers", "delete", "o2"),
        make_change(
            14, "order_headers", "update", "o2", "order_status", "revived", day=8
        ),
        make_change(
            15,
            "order_headers",
            "update",
            "o2",
            "order_purchase_timestamp",
            "2017-01-01",
            day=8,
        ),
        make_change(16, "order_headers", "delete", "ghost"),
        make_change(17, "order_headers", "update", "o3", "order_status", ""),
        make_change(20, "customers", "delete", "c4", statement=100),
        make_change(21, "customers", "delete", "c1", statement=100),
        make_change(22, "customers", "delete", "c1", statement=100),
        make_change(23, "customers", "delete", "ghost", statement=101),
        make_change(24, "customers", "delete", "C1", statement=101),
        make_change(25, "sellers", "delete", "s6", statement=100),
        make_change(26, "products", "delete", "p1"),
        make_change(27, "category_translation", "delete", "moda"),
        make_change(28, "category_translation", "delete", "untranslated"),
        make_change(30, "products", "rekey", "p1", "product_id", "q0"),
        *[make_change(31, "products", "rekey", "p1", "product_id", "q1", day=2)] * 2,
        make_change(32, "products", "rekey", "p2", "product_id", "p1"),
        make_change(33, "products", "rekey", "p3", "product_id", "q2"),
        make_change(34, "products", "rekey", "p4", "product_id", "q2"),
        make_change(35, "products", "rekey", "p5", "product_id", None),
        make_change(36, "products", "rekey", "ghost", "product_id", "q1"),
        make_change(37, "products", "rekey", "q1", "product_id", "q3"),
        make_change(40, "products", "update", "p1", "product_weight_g", "-1", day=3),
        make_change(41, "products", "update", "p2", "product_category_name", "pcs"),
        make_change(42, "products", "update", "p5", "product_weight_g", "250"),
        make_change(43, "customers", "update", "c1", "customer_state", "ABC"),
        make_change(44, "customers", "update", "c1", "customer_city", None),
        (
            45,
            45,
            "sellers",
            "update",
            "s1",
            "seller_city",
            "x",
            "2018-11-04 00:30",
            "2018-11-04 01:30:01",
        ),
    ],
    "document_feed": add_feed_ids(
        (2, "product_catalog", document(product_id="p1", note="tie, later batch")),
        (
            1,
            "product_catalog",
            document(product_id="p1", photos=[], category={"name": None}),
        ),
        (3, "product_catalog", document(1, product_id="p1", note="stale")),
        (
            1,
            "product_catalog",
            document(product_id="p2", dimensions={"weight_g": 1.5, "width_cm": 1e30}),
        ),
        (1, "product_catalog", document(product_id="p2", note="tie, later row")),
        (
            1,
            "product_catalog",
            document(
                product_id="ghost", updated_at={"$date": "2018-11-04T00:30:00Z", "x": 1}
            ),
        ),
        (
            1,
            "product_catalog",
            document(product_id="p3", updated_at={"$date": "2031-01-01T00:00:00Z"}),
        ),
        (
            2,
            "product_catalog",
            '{"product_id":7,"specifications":{"a":1,"a":2},'
            + document(product_id="p5")[1:],
        ),
        (
            2,
            "product_catalog",
            document(
                9,
                product_id="p1",
                category=None,
                photos=["a", None],
                specifications="{}",
            ),
        ),
        (
            2,
            "product_catalog",
            document(
                Product_ID="p1", category={"name": 1}, dimensions={"weight_g": "1"}
            ),
        ),
        (
            2,
            "product_catalog",
            document(product_id=None, updated_at="2019-03-02T00:00:00Z", photos="a"),
        ),
        (
            2,
            "product_catalog",
            document(product_id="p1", updated_at={"$date": "2019-02-30T00:00:00Z"}),
        ),
        (
            2,
            "product_catalog",
            document(
                product_id="p1", updated_at={"$date": "2019-03-01T00:00:00+01:00"}
            ),
        ),
        (2, "product_catalog", document(product_id="p6", **{"category.name": 1})),
        (3, "product_catalog", document(product_id="p7")[:-1] + _EXTREME_NUMBERS),
        *((4, "product_catalog", text) for text in JSON_TEXTS),
        (
            1,
            "customer_profiles",
            document(customer_id="c1", segment=None, location={"zip_code_prefix": "x"}),
        ),
        (1, "customer_profiles", document(customer_id="c2", location=[], segment=True)),
        (
            1,
            "seller_performance",
            document(seller_id="s1", monthly_metrics=[{}, {"sales_month": 1}]),
        ),
        (1, "seller_performance", document(seller_id="s2", monthly_metrics=[{}, []])),
        (1, "geo_analytics", document(geo_key="SP:santos", state=None)),
        (1, "geo_analytics", document(geo_key="", updated_at=None)),
        (
            1,
            "review_documents",
            document(review_id="a|b", order_id="c", review_score=1),
        ),
        (
            1,
            "review_documents",
            document(
                review_id="a", order_id="b|c", review_score=5, comment={"title": None}
            ),
        ),
        (
            1,
            "review_documents",
            document(review_id="r1", order_id="o1", review_score=3),
        ),
        (1, "review_documents", document(review_id="r1")),
        *(
            (
                2,
                "review_documents",
                document(review_id="r1", order_id="o1", review_score=score),
            )
            for score in (0, 6, -1, 4.0, 4.5, "5", True, None, 2**31, 10**25)
        ),
        (1, "elsewhere", "not even JSON"),
    ),
}

# The small dataset plus nulls, duplicates, conflicts, orphan rows, ties, boundary values and malformed text.
EDGE_CASE_DATASET = {
    name: SMALL_DATASET.get(name, []) + rows for name, rows in _EDGE_CASE_ROWS.items()
}
