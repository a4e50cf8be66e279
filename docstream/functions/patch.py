"""Differences of two JSON values as a JSON Patch (RFC 6902), and its application."""

from __future__ import annotations

import json
from typing import Any


def _same(a: Any, b: Any) -> bool:
    return json.dumps(a, sort_keys=True) == json.dumps(b, sort_keys=True)  # tells true from 1, unlike ==


def _alignment(a: list, b: list) -> list[tuple[int | None, int | None]]:
    """Pairs of positions that turn ``a`` into ``b`` with the fewest elements added, removed or changed."""
    start = 0
    while start < min(len(a), len(b)) and _same(a[start], b[start]):
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and _same(a[-1 - end], b[-1 - end]):
        end += 1
    rows, columns = len(a) - start - end, len(b) - start - end
    cost = [[i + j for j in range(columns + 1)] for i in range(rows + 1)]
    changed = [[not _same(x, y) for y in b[start:start + columns]] for x in a[start:start + rows]]
    for i in range(1, rows + 1):
        for j in range(1, columns + 1):
            cost[i][j] = min(cost[i - 1][j] + 1, cost[i][j - 1] + 1, cost[i - 1][j - 1] + changed[i - 1][j - 1])
    pairs, i, j = [], rows, columns
    while i or j:
        if i and j and cost[i][j] == cost[i - 1][j - 1] + changed[i - 1][j - 1]:
            i, j = i - 1, j - 1
            pairs.append((start + i, start + j))
        elif i and cost[i][j] == cost[i - 1][j] + 1:
            i -= 1
            pairs.append((start + i, None))
        else:
            j -= 1
            pairs.append((None, start + j))
    return pairs[::-1]


def diff(a: Any, b: Any, path: str = "") -> list[dict]:
    """Operations that turn ``a`` into ``b``: objects field by field, lists with as few changed elements as possible."""
    if _same(a, b):
        return []
    ops = []
    if isinstance(a, dict) and isinstance(b, dict):
        at = lambda key: f"{path}/{key.replace('~', '~0').replace('/', '~1')}"
        ops += [{"op": "remove", "path": at(key)} for key in a if key not in b]
        for key, value in b.items():
            ops += diff(a[key], value, at(key)) if key in a else [{"op": "add", "path": at(key), "value": value}]
    elif isinstance(a, list) and isinstance(b, list):
        place = min(len(a), len(b))
        pairs = _alignment(a, b)
        if pairs:
            place = pairs[0][0] if pairs[0][0] is not None else pairs[0][1]
        for i, j in pairs:  # places count as they are once the operations before are done
            if j is None:
                ops.append({"op": "remove", "path": f"{path}/{place}"})
                continue
            ops += [{"op": "add", "path": f"{path}/{place}", "value": b[j]}] if i is None else diff(a[i], b[j], f"{path}/{place}")
            place += 1
    else:
        ops.append({"op": "replace", "path": path, "value": b})
    return ops


def apply_patch(value: Any, patch: list[dict]) -> Any:
    """``value`` after the add, remove and replace operations of ``patch``."""
    value = json.loads(json.dumps(value))
    for op in patch:
        *parents, last = op["path"].split("/")[1:] or [None]
        if last is None:
            value = op["value"]
            continue
        key = lambda holder, name: int(name) if isinstance(holder, list) else name.replace("~1", "/").replace("~0", "~")
        holder = value
        for name in parents:
            holder = holder[key(holder, name)]
        if op["op"] == "remove":
            del holder[key(holder, last)]
        elif op["op"] == "add" and isinstance(holder, list):
            holder.insert(int(last), op["value"])
        else:
            holder[key(holder, last)] = op["value"]
    return value
