"""Spark schemas of the stored tables and of the records the jobs emit."""

from pyspark.sql import types as T

PAGE_VIEWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("page_view_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CART_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

PAYMENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("payee", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 18)),
    T.StructField("received_at", T.TimestampType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("received_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("discount", T.DecimalType(18, 2)),
])

USER_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("data", T.StringType()),
    T.StructField("is_last", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

SESSION_SEEDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("data", T.StringType()),
    T.StructField("is_last", T.BooleanType()),
])

ADDRESS_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

RAW_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

# The element type of a session: one user event.
USER_EVENT_STRUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("data", T.StringType()),
    T.StructField("is_last", T.BooleanType()),
])

# Avro export record of a cleaned page view: five non-null fields.
PAGE_VIEW_EXPORT_AVRO = """{
  "type": "record",
  "name": "ExportedPageView",
  "namespace": "shopflow.export",
  "fields": [
    {"name": "page_view_id", "type": "int"},
    {"name": "user_id", "type": "string"},
    {"name": "url", "type": "string"},
    {"name": "event_timestamp", "type": "double"},
    {"name": "views_counter", "type": "int"}
  ]
}"""

TABLES = {
    "page_views": PAGE_VIEWS,
    "cart_events": CART_EVENTS,
    "payments": PAYMENTS,
    "transactions": TRANSACTIONS,
    "products": PRODUCTS,
    "user_events": USER_EVENTS,
    "session_seeds": SESSION_SEEDS,
    "address_updates": ADDRESS_UPDATES,
    "raw_messages": RAW_MESSAGES,
    "documents": DOCUMENTS,
}
