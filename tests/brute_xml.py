"""Plain-Python XML-to-document conversion used to check the Spark conversion."""
import re
import xml.parsers.expat
from decimal import Decimal

_DECL = re.compile(r"^\s*<\?xml[^>]*\?>")
_NUM = re.compile(r"^[+-]?(\d{1,3}(?:,\d{3})+|\d+)?(\.\d*)?([eE][+-]?\d+)?$")
_WRAP = "brute_force_wrapper"


def typed(text):
    t = text.strip()
    if t == "":
        return None
    if t.lower() in ("true", "false"):
        return t.lower() == "true"
    if _NUM.match(t) and any(c.isdigit() for c in t):
        v = Decimal(t.replace(",", ""))
        if v == v.to_integral_value():
            return int(v)
        return float(v)
    return t


class _Node:
    def __init__(self, name, attrs):
        self.name, self.attrs, self.items = name, attrs, []


def _add(obj, multi, key, value):
    if key in obj:
        if key not in multi:
            obj[key] = [obj[key]]
            multi.add(key)
        obj[key].append(value)
    else:
        obj[key] = value


def _value(node):
    kids = [i for i in node.items if isinstance(i, _Node)]
    if not node.attrs and not kids:
        return typed("".join(node.items))
    obj, multi = {}, set()
    for k, a in node.attrs.items():
        _add(obj, multi, k, typed(a))
    text = []
    for item in node.items + [None]:
        if isinstance(item, str):
            text.append(item)
            continue
        seg = "".join(text)
        text = []
        if seg.strip():
            _add(obj, multi, "content", typed(seg))
        if item is not None:
            _add(obj, multi, item.name, _value(item))
    return obj


def convert(payload):
    """Return (doc, reason) for one payload."""
    if payload is None:
        return None, "null_payload"
    if "<" not in payload:
        return None, "not_a_document"
    body = _DECL.sub("", payload, count=1)
    root = _Node(_WRAP, {})
    stack = [root]

    def start(name, attrs):
        n = _Node(name, attrs)
        stack[-1].items.append(n)
        stack.append(n)

    def end(name):
        stack.pop()

    def chars(data):
        stack[-1].items.append(data)

    p = xml.parsers.expat.ParserCreate()
    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    try:
        p.Parse("<%s>%s</%s>" % (_WRAP, body, _WRAP), True)
    except xml.parsers.expat.ExpatError:
        return None, "malformed"
    doc = _value(root)
    if isinstance(doc, dict):
        doc = doc.get(_WRAP, doc)
    if not isinstance(doc, dict):
        return None, "not_a_document"
    return doc, None
