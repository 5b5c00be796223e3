"""Small builders for hand-made test inputs."""

from __future__ import annotations

import datetime as dt
import json

from emporia.sources.tables import TOPIC_SCHEMA

ARRIVED = dt.datetime(2025, 3, 15, 12, 0, 0)


def topic(spark, values, partition=0, start_offset=0):
    """Topic rows with consecutive offsets; ``values`` are dicts (encoded) or raw text."""
    rows = []
    for i, v in enumerate(values):
        body = v if (v is None or isinstance(v, str)) else json.dumps(v, ensure_ascii=False)
        rows.append((partition, start_offset + i, ARRIVED, body))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def common(mid="mid_1", uid="7", ar="3"):
    return {"mid": mid, "uid": uid, "ar": ar, "ch": "web", "is_new": "0", "md": "m",
            "os": "iOS", "vc": "v1", "ba": "b"}


def ms(y, mo, d, h=0, mi=0, s=0):
    return int(dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc).timestamp() * 1000)
