"""Declared table definitions of the delivery service.

Each table has a declared column list with Spark types, the columns that must
not be null, text length limits, a primary key, unique columns, foreign keys,
non-negativity checks and the two value domains (``price`` and ``percent``).
Spark does not enforce any of these on Parquet tables, so the audit operators
in :mod:`larder.operators.audits` evaluate them as jobs.

Tables are listed in load order: every parent comes before its children.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 2)
PERCENT = T.DecimalType(5, 4)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    primary_key: tuple[str, ...]
    required: tuple[str, ...] = ()
    lengths: tuple[tuple[str, int], ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    nonnegative: tuple[str, ...] = ()
    price_columns: tuple[str, ...] = ()
    percent_columns: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def not_null_columns(self) -> list[str]:
        """Key columns first, then the other required columns, without repeats."""
        out: list[str] = []
        for c in (*self.primary_key, *self.required):
            if c not in out:
                out.append(c)
        return out

    def check_rule(self, column: str) -> str:
        return f"ck_{self.name}_{column}_nonnegative"


S = T.StringType()
L = T.LongType()
I = T.IntegerType()
F = T.FloatType()
B = T.BooleanType()
TS = T.TimestampNTZType()

CITY = TableSpec(
    "city",
    (("id", L), ("name", S)),
    primary_key=("id",),
    required=("name",),
    lengths=(("name", 100),),
    unique=("name",),
)

ADDRESS = TableSpec(
    "address",
    (("id", L), ("street", S), ("building", S), ("entrance", S), ("floor", S),
     ("flat", S), ("comment", S), ("cityid", L)),
    primary_key=("id",),
    required=("street", "building", "cityid"),
    lengths=(("street", 100), ("building", 20), ("entrance", 20), ("floor", 20),
             ("flat", 20), ("comment", 500)),
    foreign_keys=(ForeignKey("cityid", "city"),),
)

BUYER = TableSpec(
    "buyer",
    (("id", L), ("firstname", S), ("lastname", S), ("phone", S), ("addressid", L),
     ("cityid", L)),
    primary_key=("id",),
    required=("firstname", "lastname", "phone", "cityid"),
    lengths=(("firstname", 100), ("lastname", 100), ("phone", 20)),
    unique=("phone",),
    foreign_keys=(ForeignKey("cityid", "city"), ForeignKey("addressid", "address")),
)

COURIER = TableSpec(
    "courier",
    (("id", L), ("firstname", S), ("lastname", S), ("phone", S), ("ratingavg", F),
     ("cityid", L)),
    primary_key=("id",),
    required=("firstname", "lastname", "phone", "ratingavg", "cityid"),
    lengths=(("firstname", 100), ("lastname", 100), ("phone", 20)),
    unique=("phone",),
    foreign_keys=(ForeignKey("cityid", "city"),),
)

MEAL = TableSpec(
    "meal",
    (("id", L), ("name", S), ("price", PRICE), ("description", S), ("ingredients", S),
     ("volume", S), ("fats", F), ("carbs", F), ("protein", F), ("calories", F)),
    primary_key=("id",),
    required=("name",),
    lengths=(("name", 100), ("description", 3000), ("ingredients", 3000), ("volume", 50)),
    nonnegative=("calories", "carbs", "fats", "protein"),
    price_columns=("price",),
    defaults={"price": 0},
)

# Promotions arrive as raw text; PROMOCODE_TYPED is the declared, converted form.
PROMOCODE = TableSpec(
    "promocode",
    (("id", L), ("code", S), ("discount", S), ("isactive", B), ("rules", S),
     ("validfrom", S), ("validuntil", S), ("description", S)),
    primary_key=("id",),
    required=("code", "isactive"),
    lengths=(("code", 50), ("description", 3000)),
    percent_columns=("discount",),
    defaults={"discount": 0},
)

PROMOCODE_TYPED_SCHEMA = T.StructType([
    T.StructField("id", L), T.StructField("code", S), T.StructField("discount", PERCENT),
    T.StructField("isactive", B), T.StructField("rules", S),
    T.StructField("validfrom", TS), T.StructField("validuntil", TS),
    T.StructField("description", S),
])

FOOD_ORDER = TableSpec(
    "food_order",
    (("id", L), ("createdat", TS), ("iscompleted", B), ("iscancelled", B),
     ("customerid", L), ("addressid", L), ("desiredtime", TS), ("comment", S),
     ("totalprice", PRICE), ("totaldiscount", PERCENT)),
    primary_key=("id",),
    required=("createdat", "iscompleted", "iscancelled", "customerid", "addressid"),
    lengths=(("comment", 3000),),
    foreign_keys=(ForeignKey("customerid", "buyer"), ForeignKey("addressid", "address")),
    price_columns=("totalprice",),
    percent_columns=("totaldiscount",),
    defaults={"totalprice": 0, "totaldiscount": 0},
)

BASKET = TableSpec(
    "basket",
    (("orderid", L), ("mealid", L), ("quantity", I), ("positionprice", PRICE)),
    primary_key=("orderid", "mealid"),
    required=("quantity",),
    foreign_keys=(ForeignKey("orderid", "food_order"), ForeignKey("mealid", "meal")),
    nonnegative=("quantity",),
    price_columns=("positionprice",),
    defaults={"positionprice": 0},
)

PAYMENT = TableSpec(
    "payment",
    (("orderid", L), ("paymentstatus", I), ("recipe", S), ("date", TS)),
    primary_key=("orderid",),
    required=("paymentstatus",),
    foreign_keys=(ForeignKey("orderid", "food_order"),),
)

FEEDBACK = TableSpec(
    "feedback",
    (("orderid", L), ("orderrating", I), ("courierrating", I), ("text", S)),
    primary_key=("orderid",),
    required=("orderrating", "courierrating"),
    lengths=(("text", 300),),
    foreign_keys=(ForeignKey("orderid", "food_order"),),
    nonnegative=("courierrating", "orderrating"),
)

ORDER_QUEUE = TableSpec(
    "order_queue",
    (("orderid", L), ("estimatedtime", TS), ("orderstatus", I), ("courierid", L)),
    primary_key=("orderid",),
    required=("estimatedtime", "orderstatus"),
    foreign_keys=(ForeignKey("orderid", "food_order"), ForeignKey("courierid", "courier")),
)

APPLIED_PROMOCODE = TableSpec(
    "applied_promocode",
    (("orderid", L), ("promocodeid", L)),
    primary_key=("orderid", "promocodeid"),
    foreign_keys=(ForeignKey("orderid", "food_order"), ForeignKey("promocodeid", "promocode")),
)

TABLES: tuple[TableSpec, ...] = (
    CITY, ADDRESS, BUYER, COURIER, MEAL, PROMOCODE, FOOD_ORDER, BASKET, PAYMENT,
    FEEDBACK, ORDER_QUEUE, APPLIED_PROMOCODE,
)

SPECS: dict[str, TableSpec] = {t.name: t for t in TABLES}

# Order and payment status codes and their labels.
ORDER_STATUS_LABELS = {
    0: "awaiting confirmation",
    1: "preparing",
    2: "delivering",
    3: "completed",
    4: "cancelled",
}
PAYMENT_STATUS_LABELS = {
    -1: "error",
    0: "unpaid",
    1: "paid",
    2: "processing",
    3: "refunded",
}
ORDER_COMPLETED = 3
ORDER_PREPARING = 1
ORDER_DELIVERING = 2
PAYMENT_PAID = 1
