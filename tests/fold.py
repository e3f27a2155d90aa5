"""A plain Python fold of a change log over a keyed table: the brute-force statement of what
applying the log in change_id order returns."""

from __future__ import annotations


def fold_changes(rows, changes, columns, key="ID"):
    """rows: list of dicts (the table); changes: list of dicts with change_id, op, ID, fields.

    Returns {key: row dict} after applying accepted changes in change_id order.
    """
    lower = {c.lower(): c for c in columns}
    table = {r[key]: dict(r) for r in rows}
    seen = set()
    for ch in sorted(changes, key=lambda c: c["change_id"]):
        if ch["change_id"] in seen:
            continue
        seen.add(ch["change_id"])
        k, op, fields = ch[key], ch["op"], ch["fields"] or []
        if k is None or op not in ("UPSERT", "DELETE"):
            continue
        if op == "UPSERT" and any(f["name"] is None or f["name"].lower() not in lower for f in fields):
            continue
        if op == "DELETE":
            table.pop(k, None)
            continue
        row = table.get(k) or {c: None for c in columns}
        row[key] = k
        for f in fields:
            col = lower[f["name"].lower()]
            if col == key:
                continue
            v = f["value"]
            row[col] = None if v == "" else v
        table[k] = row
    return table
