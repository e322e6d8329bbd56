"""Small hand-built raw tables: each row names only the columns it sets; the rest are NULL."""

import datetime as dt

from ledgerline.sources.tables import raw_schema

_DEFAULTS = {
    "created_at": dt.datetime(2024, 1, 1),
    "modified_at": dt.datetime(2024, 1, 1),
    "_load_id": "1767243600",
}


def table(spark, name, rows):
    schema = raw_schema(name)
    data = []
    for i, r in enumerate(rows):
        full = {}
        for f in schema.fields:
            if f.name in r:
                full[f.name] = r[f.name]
            elif f.name == "_row_id":
                full[f.name] = f"r{i:04d}"
            elif f.name == "version":
                full[f.name] = 1
            else:
                full[f.name] = _DEFAULTS.get(f.name)
        data.append(tuple(full[f.name] for f in schema.fields))
    return spark.createDataFrame(data, schema)


def d(text):
    return dt.date.fromisoformat(text)


def ts(text):
    return dt.datetime.fromisoformat(text)
