"""XML payloads to schemaless documents, with a reason for each rejected payload.

The conversion is Spark's own ``from_xml`` into a VARIANT, so it runs in the
JVM with no Python per row. Rules of the conversion:

* each top-level element name is a key of the document; several top-level
  elements are allowed;
* an element with no attributes and no child elements is its trimmed text,
  typed: numbers (leading zeros, ``+`` and thousands commas allowed), ``true``
  and ``false`` in any case, otherwise a string; empty text gives null. Commas
  anywhere else, as in ``1,5``, leave a string;
* any other element is an object: attributes as plain keys, child elements as
  keys, remaining text under ``content``; a repeated name becomes an array in
  document order;
* names keep case and namespace prefixes; the declaration and comments vanish;
  CDATA and entities become text.

Rejected payloads get a reason, checked in this order: ``null_payload`` (no
value), ``not_a_document`` (text without ``<``), ``malformed`` (not
well-formed: mismatched or unclosed tags, bare ``&``, undeclared entities,
DOCTYPE, unquoted attributes, truncation) and ``not_a_document`` (well-formed
text that holds no element). Element names that differ only in case stay apart
only when ``spark.sql.caseSensitive`` is true (see ``docstream.session``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A leading byte-order mark and XML declaration are dropped before wrapping.
DECLARATION = r"^\x{FEFF}?(\s*<\?xml[^>]*\?>)?"
DOCUMENT_OPTIONS = {"attributePrefix": "", "valueTag": "content"}

# A whole value that would be a number but for commas that do not group thousands,
# cut at its first comma.
_TAIL = r"(?:\.[0-9]*+)?(?:[eE][+-]?[0-9]++)?\s*+[<\"']"
_UNGROUPED = (rf"""([>"']\s*+[+-]?(?![0-9]{{1,3}}(?:,[0-9]{{3}})++{_TAIL})[0-9.]*+,)"""
              r"""(?=[0-9,.]*+(?:[eE][+-]?[0-9]++)?\s*+[<"'])""")


def _unused_name(text: Column) -> Column:
    """A name made from a hash of the payload, which therefore cannot hold it."""
    return F.concat(F.lit("_"), F.hex(F.xxhash64(text)))


# The payload's own element. A payload that closes it early has to open it again, and so makes two.
_PAYLOAD = "_payload"
_PARSED = f"{_PAYLOAD} ARRAY<VARIANT>, _corrupt_record STRING"
_ROOTS = f"{_PAYLOAD} ARRAY<MAP<STRING, STRING>>, _corrupt_record STRING"

# ``from_xml`` tries to read each text as a number, and an attempt that fails costs many times
# the parsing. A word that is an element's only content is therefore read as the name of an
# empty element, <a>word</a> as <a><_word-word/></a>, and put back into the JSON text.
_WORD = "_word-"
_WORD_ELEMENT = r"<([\w:.-]++)>(?!(?i:true|false)<)([a-zA-Z][\w.-]{0,200}+)</"
_WORD_OBJECT = rf'\{{"{_WORD}([^"]*+)":null\}}'
_CDATA_WITH_MARKUP = r"<!\[CDATA\[[^<\]]*+(?!\]\]>)"


def _wrapped(text: Column, payload: Column | None = None) -> Column:
    """The payload inside one element, so that each top-level element becomes a key of the document.

    ``from_xml`` drops the outermost element, which therefore stands around it.
    """
    name = _unused_name(text)
    return F.concat(F.lit("<"), name, F.lit(f"><{_PAYLOAD}>"),
                    F.regexp_replace(text, DECLARATION, "") if payload is None else payload,
                    F.lit(f"</{_PAYLOAD}></"), name, F.lit(">"))


def _ungrouped(text: Column) -> Column:
    return text.contains(",") & _wrapped(text).rlike(_UNGROUPED)


# Parts that may hold "<" without an element.
_NO_ELEMENT = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"


def _words_named(text: Column) -> Column:
    """Whether words can be read as names: the payload has no such name, nor markup that is text."""
    return ~text.contains(_WORD) & ~text.rlike(_CDATA_WITH_MARKUP)


def _parsed(text: Column) -> Column:
    """The payload read once: its VARIANT, or the note that it is not well-formed.

    ``from_xml`` ignores every comma in a number. A mark after the comma of an
    ungrouped one keeps that value a string until ``_json`` removes it.
    """
    body = F.regexp_replace(text, DECLARATION, "")
    payload = _wrapped(text, F.when(_words_named(text), F.regexp_replace(
        body, _WORD_ELEMENT, f"<$1><{_WORD}$2/></")).otherwise(body))
    return F.from_xml(F.when(_ungrouped(text), F.regexp_replace(payload, F.lit(_UNGROUPED), F.concat(
        F.lit("$1"), _unused_name(text)))).otherwise(payload), _PARSED, DOCUMENT_OPTIONS)


def _json(text: Column, parsed: Column) -> Column:
    """The JSON text of a well-formed payload."""
    json = F.to_json(F.get(parsed[_PAYLOAD], F.lit(0)))
    whole = F.when(text.contains(","), F.replace(json, _unused_name(text), F.lit(""))).otherwise(json)
    return F.when(_words_named(text), F.regexp_replace(whole, _WORD_OBJECT, '"$1"')).otherwise(whole)


# Parts in which nothing is mended, and the DOCTYPE declaration with its internal subset.
_VERBATIM = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>"
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_DOCTYPE = (rf"""<!DOCTYPE(?:[^\[>"']++|{_QUOTED})*+"""
            rf"""(?:\[(?:<!--.*?-->|<\?.*?\?>|[^\]"'<]++|{_QUOTED}|<)*+\]\s*+)?+>""")
_BARE_AMPERSAND = r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)"


def mended(text: Column) -> Column:
    """``text`` without DOCTYPE declarations and with each bare ``&`` escaped.

    An ``&`` is bare unless it begins a predefined entity or a numeric character
    reference. Comments and CDATA sections stay as they are.
    """
    special = F.lit(f"(?s){_VERBATIM}|{_DOCTYPE}")
    between = F.transform(F.split(text, f"(?s){_VERBATIM}|{_DOCTYPE}", -1),
                          lambda part: F.regexp_replace(part, _BARE_AMPERSAND, "&amp;"))
    kept = F.transform(F.regexp_extract_all(text, special, F.lit(0)),
                       lambda part: F.when(part.startswith("<!DOCTYPE"), "").otherwise(part))
    return F.array_join(F.zip_with(between, kept, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _well_formed(parsed: Column) -> Column:
    return parsed["_corrupt_record"].isNull() & (F.size(parsed[_PAYLOAD]) == 1)


def _reason(text: Column, well_formed: Column) -> Column:
    # Most payloads begin with an element; in the others it is looked for.
    has_element = text.rlike(rf"{DECLARATION}[^<]*+<[^!?]") | F.regexp_replace(text, _NO_ELEMENT, "").contains("<")
    return (F.when(text.isNull(), F.lit("null_payload"))
            .when(~text.contains("<"), F.lit("not_a_document"))
            .when(~well_formed, F.lit("malformed"))
            .when(~has_element, F.lit("not_a_document")))


def with_xml_json(df: DataFrame, text_col: str = "value_text") -> DataFrame:
    """Add ``json`` (the document's canonical JSON text, null when rejected) and ``reason`` to ``df``.

    Each payload is parsed once. The result is emitted through a generator so
    that later filters on ``reason`` or ``json`` cannot be pushed below it and
    parse the payload again.
    """
    text, json = F.col(text_col), F.col("_xml_json")
    staged = df.withColumn("_xml_parsed", _parsed(text)).withColumn(
        "_xml_ok", _well_formed(F.col("_xml_parsed"))).withColumn(
        "_xml_json", F.when(F.col("_xml_ok"), _json(text, F.col("_xml_parsed"))))
    reason = _reason(text, F.col("_xml_ok"))
    conv = F.struct(F.when(reason.isNull(), json).alias("json"), reason.alias("reason"))
    return staged.select("*", F.inline(F.array(conv))).drop("_xml_parsed", "_xml_ok", "_xml_json")


def with_xml_document(df: DataFrame, text_col: str = "value_text") -> DataFrame:
    """Add ``doc`` (VARIANT, null when rejected) and ``reason`` to ``df``."""
    return with_xml_json(df, text_col).select(*df.columns, F.parse_json("json").alias("doc"), "reason")


def with_xml_roots(df: DataFrame, text_col: str = "value_text") -> DataFrame:
    """Add ``roots`` (distinct names of the top-level elements) and ``reason`` to ``df``.

    For jobs that need no more of a document: values are not typed, which is most of the conversion.
    Text beside the elements counts as one named ``content``, as in the document.
    """
    text, parsed = F.col(text_col), F.col("_xml_parsed")
    first = _unused_name(text)  # from_xml takes no map that begins with text
    payload = F.concat(F.lit("<"), first, F.lit("/>"), F.regexp_replace(text, DECLARATION, ""))
    staged = df.withColumn("_xml_parsed", F.from_xml(_wrapped(text, payload), _ROOTS, DOCUMENT_OPTIONS)).withColumn(
        "_xml_roots", F.array_except(F.map_keys(F.get(parsed[_PAYLOAD], F.lit(0))), F.array(first)))
    reason = _reason(text, _well_formed(parsed))
    conv = F.struct(F.when(reason.isNull(), F.col("_xml_roots")).alias("roots"), reason.alias("reason"))
    return staged.select("*", F.inline(F.array(conv))).drop("_xml_parsed", "_xml_roots")


def single_root(roots: Column) -> Column:
    """The only one of a document's top-level keys, or ``(several)`` when it has more."""
    return F.when(F.size(roots) == 1, F.get(roots, F.lit(0))).otherwise(F.lit("(several)"))


def root_name(doc: Column) -> Column:
    """The document's only top-level key, or ``(several)`` when it has more."""
    return single_root(F.map_keys(doc.try_cast("map<string,variant>")))
