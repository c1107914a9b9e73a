"""Brute-force statements of the history rules, applied step by step in pandas."""

from __future__ import annotations

import hashlib

import pandas as pd


def _rank_key(row) -> tuple:
    ext = row["extraction_date"]
    null_ext = pd.isna(ext)
    return (
        1 if null_ext else 0,
        pd.Timestamp.min if null_ext else pd.Timestamp(ext),
        row["last_updated_datetime"],
        row["source_file"],
        -row["source_line"],
        row["batch_id"],
    )


def scd_id(key: str, ts) -> str:
    return hashlib.md5(f"{key}|{pd.Timestamp(ts).strftime('%Y-%m-%d %H:%M:%S')}".encode()).hexdigest()


def merge_once(history: dict, current: dict) -> None:
    """Apply one current state (key -> row dict with row_hash) to ``history`` (key -> list of versions)."""
    for key, row in current.items():
        ext = row["extraction_date"]
        if key is None or pd.isna(ext):
            continue
        versions = history.setdefault(key, [])
        open_rows = [v for v in versions if v["valid_to"] is None]
        if not open_rows:
            versions.append({**row, "valid_from": ext, "valid_to": None})
            continue
        o = open_rows[0]
        if row["row_hash"] != o["row_hash"] and pd.Timestamp(ext) > pd.Timestamp(o["valid_from"]):
            o["valid_to"] = ext
            versions.append({**row, "valid_from": ext, "valid_to": None})


def replay_by_batch(rows: pd.DataFrame, key: str, eligible=None) -> list[dict]:
    """History after merging the current state of all rows loaded so far, batch by batch."""
    first = rows.groupby("batch_id")["last_updated_datetime"].min().reset_index().sort_values(["last_updated_datetime", "batch_id"])
    rows = rows[rows[key].notna()]
    history: dict = {}
    best: dict = {}
    for batch, _ in first.itertuples(index=False):
        part = rows[rows["batch_id"] == batch]
        for rec in part.to_dict("records"):
            k = rec[key]
            if k not in best or _rank_key(rec) > _rank_key(best[k]):
                best[k] = rec
        current = {k: r for k, r in best.items() if eligible is None or eligible(r)}
        merge_once(history, current)
    out = []
    for k, versions in history.items():
        for v in versions:
            out.append({**v, "scd_id": scd_id(k, v["valid_from"]), "updated_at": v["valid_from"]})
    return out
