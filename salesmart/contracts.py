"""Table contracts: the declared schema, key, date and money columns of each table.

A contract exists in two shapes. The *bronze* shape is what the source sends:
dates as ``YYYY-MM-DD HH:MM:SS`` text and money as 4-byte floats. The
*warehouse* shape is the conformed one: dates become ``timestamp_ntz`` and
money ``decimal(18,2)``. ``conform`` turns the first into the second.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.money import to_cents
from salesmart.functions.timestamps import parse_timestamp_lenient

S, I, FL, TS = T.StringType(), T.IntegerType(), T.FloatType(), T.TimestampNTZType()
CENTS = T.DecimalType(18, 2)


@dataclass(frozen=True)
class TableContract:
    """Declared columns, primary key, text-date columns and money columns."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...] = ()
    datetime_columns: tuple[str, ...] = ()
    money_columns: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def non_keys(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    @property
    def warehouse_schema(self) -> T.StructType:
        fields = []
        for f in self.schema.fields:
            if f.name in self.datetime_columns:
                fields.append(T.StructField(f.name, TS, True))
            elif f.name in self.money_columns:
                fields.append(T.StructField(f.name, CENTS, True))
            else:
                fields.append(T.StructField(f.name, f.dataType, True))
        return T.StructType(fields)

    def ddl(self, warehouse: bool = True) -> str:
        schema = self.warehouse_schema if warehouse else self.schema
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ORDER_DATE_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Declared text lengths of the source database, in characters.
ID_LENGTH = 32
STATUS_LENGTH = 16
CATEGORY_LENGTH = 64
DATE_TEXT_LENGTH = 32

ORDERS = TableContract(
    name="shop_orders",
    schema=_schema(("order_id", S), ("customer_id", S), ("order_status", S),
                   *[(c, S) for c in ORDER_DATE_COLUMNS]),
    keys=("order_id",),
    datetime_columns=ORDER_DATE_COLUMNS,
    lengths={"order_id": ID_LENGTH, "customer_id": ID_LENGTH, "order_status": STATUS_LENGTH,
             **{c: DATE_TEXT_LENGTH for c in ORDER_DATE_COLUMNS}},
)

LINES = TableContract(
    name="order_lines",
    schema=_schema(("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
                   ("shipping_limit_date", S), ("price", FL), ("freight_value", FL),
                   ("created_at", TS), ("updated_at", TS)),
    keys=("order_id", "order_item_id", "product_id", "seller_id"),
    datetime_columns=("shipping_limit_date",),
    money_columns=("price", "freight_value"),
    lengths={"order_id": ID_LENGTH, "product_id": ID_LENGTH, "seller_id": ID_LENGTH,
             "shipping_limit_date": DATE_TEXT_LENGTH},
)

PAYMENTS = TableContract(
    name="order_payments",
    schema=_schema(("order_id", S), ("payment_sequential", I), ("payment_type", S),
                   ("payment_installments", I), ("payment_value", FL)),
    keys=("order_id", "payment_sequential"),
    money_columns=("payment_value",),
    lengths={"order_id": ID_LENGTH, "payment_type": STATUS_LENGTH},
)

PRODUCTS = TableContract(
    name="products",
    schema=_schema(("product_id", S), ("product_category_name", S),
                   ("product_name_lenght", I), ("product_description_lenght", I),
                   ("product_photos_qty", I), ("product_weight_g", I),
                   ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I)),
    keys=("product_id",),
    lengths={"product_id": ID_LENGTH, "product_category_name": CATEGORY_LENGTH},
)

TRANSLATION = TableContract(
    name="category_translation",
    schema=_schema(("product_category_name", S), ("product_category_name_english", S)),
    keys=("product_category_name",),
    lengths={"product_category_name": CATEGORY_LENGTH,
             "product_category_name_english": CATEGORY_LENGTH},
)

ORDER_UPDATES = TableContract(
    name="order_updates",
    schema=T.StructType(ORDERS.schema.fields + [T.StructField("extracted_at", TS, True)]),
    datetime_columns=ORDER_DATE_COLUMNS,
)

SELLERS = TableContract(
    name="sellers",
    schema=_schema(("seller_id", S), ("seller_city", S), ("seller_state", S)),
    keys=("seller_id",),
)

REVIEWS = TableContract(
    name="order_reviews",
    schema=_schema(("review_id", S), ("order_id", S), ("review_score", I),
                   ("review_creation_date", S), ("review_answer_timestamp", S)),
    keys=("review_id",),
    datetime_columns=("review_creation_date", "review_answer_timestamp"),
)

CONTACT_CARDS = TableContract(
    name="contact_cards",
    schema=T.StructType([
        T.StructField("first_name", S, True),
        T.StructField("last_name", S, True),
        T.StructField("is_alive", T.BooleanType(), True),
        T.StructField("age", T.LongType(), True),
        T.StructField("address", T.StructType([
            T.StructField("street_address", S, True),
            T.StructField("city", S, True),
            T.StructField("state", S, True),
            T.StructField("postal_code", S, True),
        ]), True),
        T.StructField("phone_numbers", T.ArrayType(T.StructType([
            T.StructField("type", S, True),
            T.StructField("number", S, True),
        ]), True), True),
        T.StructField("children", T.ArrayType(S, True), True),
        T.StructField("spouse", S, True),
    ]),
)

#: The five keyed source tables, parents before children (load order).
SOURCE_TABLES: tuple[TableContract, ...] = (TRANSLATION, PRODUCTS, ORDERS, LINES, PAYMENTS)
ALL_TABLES: dict[str, TableContract] = {
    c.name: c for c in (*SOURCE_TABLES, ORDER_UPDATES, SELLERS, REVIEWS, CONTACT_CARDS)
}


def project_contract(df: DataFrame, contract: TableContract) -> DataFrame:
    """Keep the contract's columns in its order; a missing column is an error."""
    missing = [c for c in contract.columns if c not in df.columns]
    if missing:
        raise ValueError(f"{contract.name}: missing columns {missing}")
    return df.select(*contract.columns)


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Bronze to warehouse shape: parse date text leniently, round money to cents."""
    cols: list[Column] = []
    for name in contract.columns:
        if name in contract.datetime_columns:
            cols.append(parse_timestamp_lenient(F.col(name)).alias(name))
        elif name in contract.money_columns:
            cols.append(to_cents(F.col(name)).alias(name))
        else:
            cols.append(F.col(name).cast(contract.schema[name].dataType).alias(name))
    return project_contract(df, contract).select(*cols)
