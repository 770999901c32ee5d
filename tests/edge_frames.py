"""Edge tables from tuples, and pair tables as sets."""

from __future__ import annotations


def pairs(df, cols=("src", "dst")) -> set:
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def edge_frame(spark, edges, extra=None):
    """DataFrame ``src, dst`` (plus optional extra string columns) from tuples."""
    if extra:
        schema = "src string, dst string, " + ", ".join(f"{c} string" for c in extra)
    else:
        schema = "src string, dst string"
    return spark.createDataFrame(list(edges), schema)
