"""Small builders for hand-made test rows."""

from __future__ import annotations

from changerisk.config import NUMERIC_FEATURES


def change_rows(spark, rows, project="p"):
    """A current-change table from dicts; unspecified features are 1.0."""
    full = []
    for r in rows:
        d = {"change_id": r["change_id"], "project": r.get("project", project),
             "commit_hash": "0" * 40, "timestamp": r.get("timestamp", 0), "fix": r.get("fix", 0)}
        for f in NUMERIC_FEATURES:
            d[f] = float(r.get(f, 1.0)) if r.get(f, 1.0) is not None else None
        d["target"] = r.get("target", 0)
        d["daystofix"] = r.get("daystofix")
        full.append(d)
    schema = ("change_id long, project string, commit_hash string, timestamp long, fix int, "
              + ", ".join(f"{f} double" for f in NUMERIC_FEATURES)
              + ", target int, daystofix double")
    return spark.createDataFrame(full, schema)
