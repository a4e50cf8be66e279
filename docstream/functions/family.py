"""The typed family document: its schema and its XML form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docstream.functions.xml import DECLARATION, root_name, with_xml_document

# Fields of a family document, in their stored order.
FAMILY_FIELDS = ["id", "lastName", "district", "parents", "children", "address", "isRegistered"]

FAMILY_SCHEMA = (
    "id STRING, lastName STRING, district STRING, "
    "parents ARRAY<STRUCT<familyName: STRING, firstName: STRING>>, "
    "children ARRAY<STRUCT<familyName: STRING, firstName: STRING, gender: STRING, grade: INT, "
    "pets: ARRAY<STRUCT<givenName: STRING>>>>, "
    "address STRUCT<state: STRING, county: STRING, city: STRING>, "
    "isRegistered BOOLEAN"
)
# Read as text, so that only the words true and false are taken for it.
_READ_SCHEMA = FAMILY_SCHEMA.replace("isRegistered BOOLEAN", "isRegistered STRING")

# The root element a family message must have, alone and without a prefix.
FAMILY_ROOT = "family"

_TYPED_OPTIONS = {"attributePrefix": "", "valueTag": "_text", "ignoreSurroundingSpaces": "true"}


def _text(c: Column) -> Column:
    """Element text: an empty element gives null."""
    return F.when(c != "", c)


def _at(value: Column, *path: str) -> Column:
    return F.try_variant_get(value, "$" + "".join(f".{p}" for p in path), "variant")


def _plain(value: Column, *fields: str) -> Column:
    """True when each field is missing or holds one text, without elements inside."""
    def fits(field: Column) -> Column:
        kind = F.schema_of_variant(field)
        return F.coalesce(~kind.startswith("ARRAY") & (
            ~kind.startswith("OBJECT") | _at(field, "content").isNotNull()), F.lit(True))

    return reduce(Column.__and__, [fits(_at(value, f)) for f in fields])


def _each(value: Column) -> Column:
    """The occurrences of an element that may occur once or more."""
    return F.when(F.schema_of_variant(value).startswith("ARRAY"), value.try_cast("array<variant>")).otherwise(
        F.array(value))


def _fits_schema(family: Column) -> Column:
    """Whether the texts of a schemaless family document are where the schema has them."""
    people = lambda name, *fields: F.coalesce(F.forall(_each(_at(family, name)), lambda p: _plain(p, *fields)),
                                              F.lit(True))
    return (_plain(family, "id", "lastName", "district", "isRegistered")
            & ~F.coalesce(F.schema_of_variant(_at(family, "address")).startswith("ARRAY"), F.lit(False))
            & _plain(_at(family, "address"), "state", "county", "city")
            & people("parents", "familyName", "firstName")
            & people("children", "familyName", "firstName", "gender", "grade"))


def with_family_row(df: DataFrame, text_col: str = "value_text") -> DataFrame:
    """Add the family fields and ``reason`` for XML family payloads.

    ``reason`` is the schemaless conversion's reason, else ``not_a_family``
    unless the payload's only top-level element is ``family``, else
    ``malformed`` when a value does not fit its type, else null. Fields come
    from elements or attributes of the same name; ``parents``, ``children`` and
    ``pets`` are arrays however often their element occurs; a missing or empty
    ``grade`` is 0 and a missing ``isRegistered`` is false (the typed defaults).
    Fields are null when ``reason`` is set.
    """
    text = F.col(text_col)
    conv = with_xml_document(df, text_col)
    single = ~F.schema_of_variant(F.try_variant_get(F.col("doc"), f"$.{FAMILY_ROOT}", "variant")
                                  ).startswith("ARRAY")
    root_ok = (root_name(F.col("doc")) == FAMILY_ROOT) & single
    body = F.regexp_replace(text, DECLARATION, "")
    typed = F.from_xml(F.when(F.col("reason").isNull() & root_ok, body),
                       f"{_READ_SCHEMA}, _corrupt_record STRING", _TYPED_OPTIONS)
    family = _at(F.col("doc"), FAMILY_ROOT)
    staged = (conv.withColumn("_root_ok", root_ok).withColumn("_fam", typed)
              .withColumn("_fits", _fits_schema(family))
              .withColumn("_has_address", F.coalesce(
                  F.schema_of_variant(_at(family, "address")).startswith("OBJECT"), F.lit(False))))
    registered = F.lower(F.trim(_text(F.col("_fam.isRegistered"))))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(~F.col("_root_ok"), F.lit("not_a_family"))
              .when(F.col("_fam._corrupt_record").isNotNull() | ~F.col("_fits")
                    | ~F.coalesce(registered, F.lit("false")).isin("true", "false"), F.lit("malformed")))
    children = F.transform(
        F.col("_fam.children"),
        lambda c: F.struct(_text(c["familyName"]).alias("familyName"),
                           _text(c["firstName"]).alias("firstName"),
                           _text(c["gender"]).alias("gender"),
                           F.coalesce(c["grade"], F.lit(0)).alias("grade"),
                           F.transform(c["pets"], lambda p: F.struct(
                               _text(p["givenName"]).alias("givenName"))).alias("pets")))
    parents = F.transform(
        F.col("_fam.parents"),
        lambda p: F.struct(_text(p["familyName"]).alias("familyName"),
                           _text(p["firstName"]).alias("firstName")))
    address = F.col("_fam.address")
    fields = {
        "id": _text(F.col("_fam.id")),
        "lastName": _text(F.col("_fam.lastName")),
        "district": _text(F.col("_fam.district")),
        "parents": parents,
        "children": children,
        "address": F.when(F.col("_has_address"), F.struct(
            *[_text(address[f]).alias(f) for f in ("state", "county", "city")])),
        "isRegistered": F.coalesce(registered == "true", F.lit(False)),
    }
    out = staged.withColumn("_reason", reason)
    cols = [F.when(F.col("_reason").isNull(), v).alias(k) for k, v in fields.items()]
    keep = [c for c in df.columns]
    return out.select(*keep, *cols, F.col("_reason").alias("reason"))
