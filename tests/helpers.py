"""Small helpers for building tables and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from marketlens.sources.tables import SCHEMAS, MarketTables


def frames(spark, **rows):
    """Build raw tables from lists of dicts; missing columns are NULL."""
    out = {}
    for name, items in rows.items():
        schema = SCHEMAS[name]
        data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in items]
        out[name] = spark.createDataFrame(data, schema)
    for name, schema in SCHEMAS.items():
        if name not in out:
            out[name] = spark.createDataFrame([], schema)
    return MarketTables(spark, "/nonexistent", out)


def _coerce(v, t):
    if v is None:
        return None
    if t.typeName() == "decimal":
        return Decimal(str(v))
    return v


def normalise(rows, digits=6):
    out = []
    for r in rows:
        vals = []
        for v in (r.values() if isinstance(r, dict) else r):
            if isinstance(v, float):
                vals.append(None if math.isnan(v) else round(v, digits))
            elif isinstance(v, Decimal):
                vals.append(round(float(v), digits))
            elif isinstance(v, dt.datetime):
                vals.append(v.replace(tzinfo=None))
            elif isinstance(v, list):
                vals.append(tuple(v))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return out


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)
