"""Declared schemas of the raw tables.

Reading with a declared schema means a changed upstream file fails loudly at
the scan instead of silently changing a report, and it saves schema inference.
Every column is nullable: the raw data is not cleaned.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # recipe-delivery business
    "us_cities": _schema(
        ("city_name", _S), ("state_abbr", _S), ("county_name", _S), ("lat", _D), ("long", _D),
        ("geo_location", _schema(("lon", _D), ("lat", _D)))),
    "customer_data": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S)),
    "customer_address": _schema(
        ("address_id", _L), ("customer_id", _L), ("street_address", _S),
        ("customer_city", _S), ("customer_state", _S), ("zip_code", _S)),
    "customer_survey": _schema(
        ("customer_id", _L), ("preference", _S), ("is_active", _B), ("answered_at", _TS)),
    "supplier_info": _schema(
        ("supplier_id", _L), ("supplier_name", _S), ("supplier_city", _S), ("supplier_state", _S)),
    "recipe": _schema(
        ("recipe_id", _S), ("recipe_name", _S), ("minutes", _I), ("n_steps", _I),
        ("ingredients", T.ArrayType(_S)), ("tags", T.ArrayType(_S)), ("submitted_at", _TS)),
    "website_activity": _schema(
        ("event_id", _L), ("session_id", _S), ("event_timestamp", _TS),
        ("event_details", _S), ("received_at", _TS)),
    "session_login": _schema(
        ("login_id", _L), ("session_id", _S), ("customer_id", _L), ("login_at", _TS), ("method", _S)),
    # order tables in the TPC-H layout
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
        ("c_mktsegment", _S)),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
        ("o_orderdate", _TS), ("o_orderpriority", _S)),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
        ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
        ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS)),
    "part": _schema(
        ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I),
        ("p_retailprice", _D)),
}
