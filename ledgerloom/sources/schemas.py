"""Declared schemas of the raw input tables, as the exports deliver them."""

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BOOKS = _schema(
    ("isbn", _S), ("title", _S), ("author", _S), ("year_text", _S), ("publisher", _S),
    ("image_url_s", _S), ("image_url_m", _S), ("image_url_l", _S),
)
RATINGS = _schema(
    ("user_id", _L), ("isbn", _S), ("rating", _I), ("rated_at", _TS), ("ingested_at", _TS)
)
LINES = _schema(("file_name", _S), ("line_no", _L), ("value", _S))
STORES = _schema(("store_id", _S), ("store_name", _S), ("store_type", _S), ("city", _S))
STORE_TYPES = _schema(("type_code", _S), ("description", _S))
STORE_TXNS = _schema(
    ("store_id", _S), ("txn_date", _S), ("amount", _S), ("type_code", _S), ("ref_id", _S)
)
PEOPLE = _schema(
    ("person_id", _L), ("name", _S), ("nick_name", _S), ("age", _S), ("gender", _S),
    ("degree", _S), ("city", _S), ("company", _S), ("score", _S),
)
CELL_CHANGES = _schema(
    ("row_key", _S), ("family", _S), ("qualifier", _S), ("seq", _L), ("value", _S), ("op", _S)
)

INPUT_SCHEMAS = {
    "books": BOOKS,
    "ratings": RATINGS,
    "car_lines": LINES,
    "weather_lines": LINES,
    "text_lines": LINES,
    "stores": STORES,
    "store_types": STORE_TYPES,
    "store_txns": STORE_TXNS,
    "people": PEOPLE,
    "cell_changes": CELL_CHANGES,
}
