"""Raw JSON requests: parse bodies with a declared schema, flag malformed ones.

A request body is ``{"key": {...}, "value": {...}}``.  Bodies are parsed
with one declared schema holding the fields of all three kinds, so a field
that belongs to another kind is read if present and other members are
ignored.  A body is malformed when it is null, empty, not JSON, or JSON
that is not an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUEST_SCHEMA = T.StructType([
    T.StructField("key", T.StructType([
        T.StructField("personId", T.StringType()),
        T.StructField("type", T.StringType()),
    ])),
    T.StructField("value", T.StructType([
        T.StructField("address", T.StringType()),
        T.StructField("phoneNumber", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
    ])),
])

# Parsed field paths and the column names they become.
FIELDS = {
    "person_id": "key.personId",
    "type": "key.type",
    "address": "value.address",
    "phone_number": "value.phoneNumber",
    "first_name": "value.firstName",
    "last_name": "value.lastName",
}


STRICT = {"allowSingleQuotes": "false"}
_WRAPPED = "_body array<struct<_none:string>>, _end int"


def is_malformed(body: Column) -> Column:
    """Null, empty, not JSON, or JSON that is not an object.

    A parser that finds an object stops reading, so text after it would pass.
    The body is therefore parsed inside a list with a member after it: it is one
    object exactly if the list has one object and the parser gets to that member.
    """
    wrapped = F.from_json(F.concat(F.lit('{"_body": ['), body, F.lit('\n], "_end": 1}')), _WRAPPED, STRICT)
    return ~F.coalesce((F.size(wrapped["_body"]) == 1) & F.get(wrapped["_body"], F.lit(0)).isNotNull()
                       & (wrapped["_end"] == 1), F.lit(False))


def parse_bodies(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``is_malformed``, the parsed ``_req`` struct (null when malformed) and flat fields.

    The parse runs inside a one-row generator: filters on the parsed fields
    (validity, reasons) then stay above it instead of being pushed below and
    re-parsing the body once per field they mention.
    """
    bad = is_malformed(F.col(body))
    parsed = F.struct(bad.alias("is_malformed"),
                      F.when(~bad, F.from_json(F.col(body), REQUEST_SCHEMA, STRICT)).alias("_req"))
    out = requests.select("*", F.inline(F.array(parsed)))
    return out.withColumns({name: F.col(f"_req.{path}") for name, path in FIELDS.items()})
