"""Small builders of test rows."""

from datetime import datetime

from pyspark.sql import SparkSession

JAM_DDL = (
    "city_prefix string, georss_date timestamp_ntz, poll_day date, position int, batch_key string, "
    "the_geom array<struct<x:double,y:double>>, level int, date timestamp_ntz, street string, uuid string"
)


def ts(text: str) -> datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else ("%Y-%m-%d %H:%M:%S" if ":" in text else "%Y-%m-%d")
    return datetime.strptime(text, fmt)


def line(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def jams(spark: SparkSession, rows, city="tst"):
    """rows: (date, street, level, uuid, line[, georss_date])"""
    out = []
    for i, r in enumerate(rows):
        d, street, level, uuid, geom = r[:5]
        poll = ts(r[5]) if len(r) > 5 else ts(d)
        out.append((city, poll, poll.date(), i, "b1", geom, level, ts(d), street, uuid))
    return spark.createDataFrame(out, JAM_DDL)
