"""A typed schema for schemaless documents, derived from all of them, and their table."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docstream.operators.documents import shape
from docstream.session import materialize

CONTENT = "content"  # where a plain value goes that elsewhere is an object

# Every value of every document with its keys from the top; list elements stand at the path of their list.
VALUE_KINDS_SQL = """
WITH RECURSIVE nodes(path, v) AS (
  SELECT array(e.key), e.value FROM {docs} d, LATERAL variant_explode(d.doc) e
  UNION ALL
  SELECT CASE WHEN e.key IS NULL THEN n.path ELSE concat(n.path, array(e.key)) END, e.value
  FROM nodes n, LATERAL variant_explode(n.v) e
)
SELECT path, regexp_extract(schema_of_variant(v), '^[A-Z]+([(][0-9,]+[)])?', 0) AS kind,
       coalesce(try_variant_get(v, '$', 'double') % 1 = 0, false) AS whole
FROM nodes GROUP BY ALL
"""


@dataclass
class Field:
    """What the documents hold at one path: kinds of values, and the fields below."""

    kinds: set[tuple[str, bool]] = field(default_factory=set)
    repeated: bool = False
    fields: dict[str, "Field"] = field(default_factory=dict)

    @property
    def type(self) -> str | None:
        """The narrowest of object, boolean, integer, number and string that holds all values."""
        names = {kind.split("(")[0] for kind, _ in self.kinds}
        if self.fields or "OBJECT" in names:
            return "object"
        if names <= {"BOOLEAN"}:
            return "boolean" if names else None
        if names <= {"BIGINT", "DECIMAL", "DOUBLE", "FLOAT"}:
            return "integer" if all(whole for _, whole in self.kinds) else "number"
        return "string"

    def column_type(self) -> str:
        """The Spark type of a plain field: decimal numbers as wide as the widest, so that no digit is lost."""
        if self.type not in ("integer", "number"):
            return self.type or "string"
        names = {kind.split("(")[0] for kind, _ in self.kinds}
        if names == {"BIGINT"}:
            return "bigint"
        sizes = [tuple(map(int, m.groups())) for kind, _ in self.kinds if (m := re.search(r"\((\d+),(\d+)\)", kind))]
        sizes += [(19, 0)] if "BIGINT" in names else []
        scale = max((s for _, s in sizes), default=0)
        digits = max((p - s for p, s in sizes), default=0) + scale
        return f"decimal({digits},{scale})" if digits <= 38 and names <= {"BIGINT", "DECIMAL"} else "double"


def document_fields(documents: DataFrame) -> Field:
    """The fields of all ``documents`` (doc, VARIANT) as a tree; only distinct paths and kinds leave the tables."""
    spark = documents.sparkSession
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    root = Field()
    # Documents alike but for their texts have the same fields and kinds, and are walked once.
    shapes = materialize(documents.select(shape(F.col("doc")).alias("json")).distinct()).select(F.parse_json("json").alias("doc"))
    for row in spark.sql(VALUE_KINDS_SQL, docs=shapes).collect():
        at = root
        for name in row.path:
            at = at.fields.setdefault(name, Field())
        if row.kind == "ARRAY":
            at.repeated = True
        elif row.kind != "VOID":
            at.kinds.add((row.kind, row.whole))
    _move_plain_values(root)
    return root


def _move_plain_values(at: Field) -> None:
    plain = {k for k in at.kinds if k[0] != "OBJECT"}
    if at.type == "object" and plain:
        at.fields.setdefault(CONTENT, Field()).kinds |= plain
    for child in at.fields.values():
        _move_plain_values(child)


def field_rows(at: Field, path: str = "") -> list[tuple[str, str | None, bool]]:
    """path, type and repeated of every field below ``at``."""
    rows = []
    for name, child in at.fields.items():
        rows += [(f"{path}{name}", child.type, child.repeated), *field_rows(child, f"{path}{name}/")]
    return rows


def typed_value(value: Column, at: Field) -> Column:
    """A VARIANT as a value of the derived type: a list where any document has one, absent fields null."""
    kind = F.schema_of_variant(value)
    if at.repeated:
        single = Field(at.kinds, False, at.fields)
        items = F.when(kind.startswith("ARRAY"), value.try_cast("array<variant>")).otherwise(F.array(value))
        return F.when(value.isNotNull() & (kind != "VOID"), F.transform(items, lambda v: typed_value(v, single)))
    if at.type != "object":
        return F.try_variant_get(value, "$", at.column_type())
    inside = lambda name: F.try_variant_get(value, f"$['{name}']", "variant")
    parts = [typed_value(F.when(kind.startswith("OBJECT"), inside(name)).otherwise(value) if name == CONTENT else inside(name),
                         child).alias(name) for name, child in at.fields.items()]
    return F.when(value.isNotNull() & (kind != "VOID"), F.struct(*parts) if parts else F.struct(F.lit(None).cast("string").alias(CONTENT)))


def typed_documents(documents: DataFrame, fields: Field, key: list[str]) -> DataFrame:
    """``documents`` with their fields as typed columns of ``doc``."""
    return documents.select(*key, F.struct(*[typed_value(F.try_variant_get("doc", f"$['{name}']", "variant"), child).alias(name)
                                             for name, child in fields.fields.items()]).alias("doc"))
