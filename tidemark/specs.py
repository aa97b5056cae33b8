"""Schema registry of the captured marketplace tables.

Every decoder, typing step, state resolver and audit in the package is driven
by these specs, so adding a captured table means adding one ``TableSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
# Sums of money keep two decimals and gain ten integer digits, as Spark does.
MONEY_SUM = T.DecimalType(22, 2)

STRING = T.StringType()
INT = T.IntegerType()
TS = T.TimestampType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    # NOT NULL at the source database.
    source_required: bool = True

    @property
    def is_time(self) -> bool:
        return isinstance(self.dtype, T.TimestampType)

    @property
    def typing_required(self) -> bool:
        """A change event whose image has a null here fails typing.

        The replica keeps every business time nullable, so only non-time
        columns that the source declares NOT NULL are enforced.
        """
        return self.source_required and not self.is_time


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[Column, ...]
    soft_delete: str | None = None
    # value-list rules: column -> allowed values (exact text)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    # numeric rules: column -> (operator, bound), e.g. (">=", 0)
    bounds: dict[str, tuple[str, int]] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def state_schema(self) -> T.StructType:
        """Columns of a resolved current-state row."""
        return T.StructType(
            list(self.schema.fields)
            + [
                T.StructField("is_deleted", INT, True),
                T.StructField("version", T.LongType(), True),
                T.StructField("kafka_offset", T.LongType(), True),
            ]
        )


def _c(name, dtype=STRING, required=True):
    return Column(name, dtype, required)


# Allowed values of the source CHECK constraints, as declared by the source schema.
CUSTOMER_STATUSES = ("ACTIVE", "INACTIVE")
SELLER_STATUSES = ("ACTIVE", "SUSPENDED", "INACTIVE")
PRODUCT_STATUSES = ("ACTIVE", "INACTIVE", "OUT_OF_STOCK")
ORDER_STATUSES = ("CREATED", "PAID", "PACKED", "SHIPPED", "DELIVERED", "CANCELLED")
MOVEMENT_TYPES = ("SALE", "RESTOCK", "ADJUSTMENT", "CANCELLATION", "REFUND")
PAYMENT_STATUSES = ("PENDING", "SUCCESS", "FAILED", "REFUNDED")
PAYMENT_METHODS = ("CARD", "BANK_TRANSFER", "WALLET", "COD")
SHIPMENT_STATUSES = ("PENDING", "SHIPPED", "DELIVERED", "RETURNED")
REFUND_STATUSES = ("REQUESTED", "APPROVED", "REJECTED", "COMPLETED")


CUSTOMERS = TableSpec(
    "customers",
    "customer_id",
    (
        _c("customer_id"),
        _c("email"),
        _c("full_name"),
        _c("status"),
        _c("created_at", TS),
        _c("updated_at", TS),
        _c("deleted_at", TS, False),
    ),
    soft_delete="deleted_at",
    domains={"status": CUSTOMER_STATUSES},
)

SELLERS = TableSpec(
    "sellers",
    "seller_id",
    (
        _c("seller_id"),
        _c("seller_name"),
        _c("status"),
        _c("created_at", TS),
        _c("updated_at", TS),
        _c("deleted_at", TS, False),
    ),
    soft_delete="deleted_at",
    domains={"status": SELLER_STATUSES},
)

PRODUCTS = TableSpec(
    "products",
    "product_id",
    (
        _c("product_id"),
        _c("seller_id"),
        _c("sku"),
        _c("product_name"),
        _c("category"),
        _c("price", MONEY),
        _c("status"),
        _c("created_at", TS),
        _c("updated_at", TS),
        _c("deleted_at", TS, False),
    ),
    soft_delete="deleted_at",
    domains={"status": PRODUCT_STATUSES},
    bounds={"price": (">=", 0)},
)

INVENTORY = TableSpec(
    "inventory",
    "inventory_id",
    (
        _c("inventory_id"),
        _c("product_id"),
        _c("quantity_on_hand", INT),
        _c("reserved_quantity", INT),
        _c("low_stock_threshold", INT),
        _c("updated_at", TS),
    ),
    bounds={
        "quantity_on_hand": (">=", 0),
        "reserved_quantity": (">=", 0),
        "low_stock_threshold": (">=", 0),
    },
)

ORDERS = TableSpec(
    "orders",
    "order_id",
    (
        _c("order_id"),
        _c("customer_id"),
        _c("seller_id"),
        _c("order_status"),
        _c("order_total", MONEY),
        _c("currency"),
        _c("created_at", TS),
        _c("updated_at", TS),
        _c("cancelled_at", TS, False),
        _c("deleted_at", TS, False),
    ),
    soft_delete="deleted_at",
    domains={"order_status": ORDER_STATUSES},
    bounds={"order_total": (">=", 0)},
)

ORDER_ITEMS = TableSpec(
    "order_items",
    "order_item_id",
    (
        _c("order_item_id"),
        _c("order_id"),
        _c("product_id"),
        _c("quantity", INT),
        _c("unit_price", MONEY),
        _c("line_total", MONEY),
        _c("created_at", TS),
    ),
    bounds={"quantity": (">", 0), "unit_price": (">=", 0), "line_total": (">=", 0)},
)

STOCK_MOVEMENTS = TableSpec(
    "stock_movements",
    "movement_id",
    (
        _c("movement_id"),
        _c("product_id"),
        _c("movement_type"),
        _c("quantity_delta", INT),
        _c("reason"),
        _c("order_id", STRING, False),
        _c("created_at", TS),
    ),
    domains={"movement_type": MOVEMENT_TYPES},
    bounds={"quantity_delta": ("<>", 0)},
)

PAYMENTS = TableSpec(
    "payments",
    "payment_id",
    (
        _c("payment_id"),
        _c("order_id"),
        _c("payment_status"),
        _c("payment_method"),
        _c("amount", MONEY),
        _c("paid_at", TS, False),
        _c("failed_at", TS, False),
        _c("created_at", TS),
        _c("updated_at", TS),
    ),
    domains={"payment_status": PAYMENT_STATUSES, "payment_method": PAYMENT_METHODS},
    bounds={"amount": (">=", 0)},
)

SHIPMENTS = TableSpec(
    "shipments",
    "shipment_id",
    (
        _c("shipment_id"),
        _c("order_id"),
        _c("shipment_status"),
        _c("carrier", STRING, False),
        _c("tracking_number", STRING, False),
        _c("shipped_at", TS, False),
        _c("delivered_at", TS, False),
        _c("updated_at", TS),
    ),
    domains={"shipment_status": SHIPMENT_STATUSES},
)

REFUNDS = TableSpec(
    "refunds",
    "refund_id",
    (
        _c("refund_id"),
        _c("payment_id"),
        _c("order_id"),
        _c("refund_status"),
        _c("refund_amount", MONEY),
        _c("reason"),
        _c("refunded_at", TS, False),
        _c("created_at", TS),
        _c("updated_at", TS),
    ),
    domains={"refund_status": REFUND_STATUSES},
    bounds={"refund_amount": (">=", 0)},
)

TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        CUSTOMERS,
        SELLERS,
        PRODUCTS,
        INVENTORY,
        ORDERS,
        ORDER_ITEMS,
        STOCK_MOVEMENTS,
        PAYMENTS,
        SHIPMENTS,
        REFUNDS,
    )
}

# Primary key column of each captured table.
KEY_COLUMNS: dict[str, str] = {name: spec.key for name, spec in TABLES.items()}

# Foreign keys of the source schema: (child table, child column, parent table).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("products", "seller_id", "sellers"),
    ("orders", "seller_id", "sellers"),
    ("inventory", "product_id", "products"),
    ("order_items", "product_id", "products"),
    ("stock_movements", "product_id", "products"),
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("stock_movements", "order_id", "orders"),
    ("payments", "order_id", "orders"),
    ("shipments", "order_id", "orders"),
    ("refunds", "order_id", "orders"),
    ("refunds", "payment_id", "payments"),
)

# Unique constraints of the source schema besides primary keys:
# check name -> (table, columns).
UNIQUE_CONSTRAINTS: dict[str, tuple[str, tuple[str, ...]]] = {
    "customers.email": ("customers", ("email",)),
    "products.seller_sku": ("products", ("seller_id", "sku")),
    "inventory.product_id": ("inventory", ("product_id",)),
}


def spec(name: str) -> TableSpec:
    try:
        return TABLES[name]
    except KeyError:
        raise KeyError(f"not a captured table: {name}") from None


def all_columns() -> list[Column]:
    """The declared columns of all tables, each name once: a name has one type in every table."""
    return list({c.name: c for spec in TABLES.values() for c in spec.columns}.values())
