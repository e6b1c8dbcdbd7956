"""Inventory audit rows: typed old and new stock images, quarantine, latest state.

Each audit row records an ``INSERT`` (new image only), ``UPDATE`` (previous and new
image) or ``DELETE`` (old image only) of a stock record, as JSON text.  Each image is
parsed once into Spark's VARIANT type and converted to a struct of text fields, which
are then cast to their declared types, so a number stored as a string still reads as a
number and unknown extra fields are ignored.  Rows whose needed image is missing or
malformed (not a JSON object), or whose fields do not convert, are quarantined with
their reasons instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasbook.functions.columns import conform
from kasbook.functions.frames import drop_copies

# Fields of a stock image and their types.
IMAGE_FIELDS = (
    ("id", "bigint"), ("sku_id", "bigint"), ("sku", "string"), ("warehouse_id", "int"),
    ("team_id", "int"), ("product_name", "string"), ("stock_ready", "int"), ("stock_pending", "int"),
    ("stock_broken", "int"), ("stock_lost", "int"), ("price", "decimal(18,2)"),
    ("updated_by", "bigint"), ("note", "string"),
)
IMAGE_TYPE = "struct<" + ",".join(f"{n}:{t}" for n, t in IMAGE_FIELDS) + ">"
ACTIONS = ("INSERT", "UPDATE", "DELETE")

INVENTORY_CHANGES = (
    f"id bigint, action string, change_at timestamp, sku_id bigint, old_image {IMAGE_TYPE}, "
    f"new_image {IMAGE_TYPE}, reasons array<string>"
)
INVENTORY_LATEST_STATE = (
    "sku_id bigint, warehouse_id int, team_id int, product_name string, stock_ready int, "
    "stock_pending int, stock_broken int, stock_lost int, price decimal(18,2), change_at timestamp, "
    "log_id bigint"
)


# Every image field read as text first: numbers keep their digits, nested values their JSON.
TEXT_IMAGE = "struct<" + ",".join(f"{n}:string" for n, _ in IMAGE_FIELDS) + ">"


def _typed_image(text: Column) -> tuple[Column, Column]:
    """The typed image from its text fields, and whether a present field failed to convert."""
    typed, bad = [], []
    for name, dtype in IMAGE_FIELDS:
        raw = text[name]
        value = raw if dtype == "string" else raw.try_cast(dtype)
        typed.append(value.alias(name))
        bad.append(raw.isNotNull() & value.isNull())
    any_bad = bad[0]
    for flag in bad[1:]:
        any_bad = any_bad | flag
    return F.when(text.isNotNull(), F.struct(*typed)), F.coalesce(any_bad, F.lit(False))


def inventory_changes(inventory_log: DataFrame) -> DataFrame:
    """Distinct audit rows with typed images, the SKU they change and quarantine reasons.

    Each image is parsed once and converted in one step to a struct of text fields,
    which the typed image then casts field by field.
    """
    rows = drop_copies(inventory_log).select(
        "id", "action", "change_at", "old_data", "new_data",
        F.try_variant_get(F.try_parse_json("old_data"), "$", TEXT_IMAGE).alias("_old"),
        F.try_variant_get(F.try_parse_json("new_data"), "$", TEXT_IMAGE).alias("_new"),
    )
    old_image, old_bad = _typed_image(F.col("_old"))
    new_image, new_bad = _typed_image(F.col("_new"))
    action = F.col("action")
    needs_new = action.isin("INSERT", "UPDATE")
    needs_old = action == F.lit("DELETE")
    typed = rows.select(
        "id", "action", "change_at", "old_data", "new_data", "_old", "_new",
        old_image.alias("old_image"), new_image.alias("new_image"),
        old_bad.alias("_old_bad"), new_bad.alias("_new_bad"),
    )
    sku = F.when(needs_old, F.col("old_image.sku_id")).otherwise(F.col("new_image.sku_id"))
    reasons = F.array(
        F.when(~action.isin(*ACTIONS), F.lit("unknown_action")),
        F.when(needs_new & F.col("new_data").isNull(), F.lit("missing_new_image")),
        F.when(needs_new & F.col("new_data").isNotNull() & F.col("_new").isNull(), F.lit("invalid_new_image")),
        F.when(needs_old & F.col("old_data").isNull(), F.lit("missing_old_image")),
        F.when(needs_old & F.col("old_data").isNotNull() & F.col("_old").isNull(), F.lit("invalid_old_image")),
        F.when((needs_new & F.col("_new_bad")) | (needs_old & F.col("_old_bad")), F.lit("bad_field")),
        F.when(action.isin(*ACTIONS) & sku.isNull()
               & ~(needs_new & F.col("_new").isNull()) & ~(needs_old & F.col("_old").isNull()),
               F.lit("missing_sku_id")),
    )
    out = typed.withColumn("sku_id", sku).withColumn(
        "reasons", F.array_sort(F.filter(reasons, lambda r: r.isNotNull()))
    )
    return conform(out, INVENTORY_CHANGES)


def inventory_latest_state(changes: DataFrame) -> DataFrame:
    """Current stock record per SKU: the latest clean row (by change time, then id),
    unless it is a delete.

    The latest row is found with a ``max`` of a struct per SKU, which aggregates
    map-side, so a SKU holding a large share of rows does not load one task.  Only clean
    rows enter the ``max``; a condition inside the aggregate (not a filter before it)
    keeps the image parsing in one projection instead of repeating it in a pushed-down
    filter.
    """
    clean = (F.size("reasons") == 0) & F.col("sku_id").isNotNull()
    latest = changes.groupBy("sku_id").agg(
        F.max(F.when(clean, F.struct("change_at", "id", "action", "new_image"))).alias("_latest")
    )
    current = latest.where(F.col("_latest").isNotNull() & (F.col("_latest.action") != F.lit("DELETE")))
    image = F.col("_latest.new_image")
    return conform(
        current.select(
            "sku_id", image["warehouse_id"].alias("warehouse_id"), image["team_id"].alias("team_id"),
            image["product_name"].alias("product_name"), image["stock_ready"].alias("stock_ready"),
            image["stock_pending"].alias("stock_pending"), image["stock_broken"].alias("stock_broken"),
            image["stock_lost"].alias("stock_lost"), image["price"].alias("price"),
            F.col("_latest.change_at").alias("change_at"), F.col("_latest.id").alias("log_id"),
        ),
        INVENTORY_LATEST_STATE,
    )
