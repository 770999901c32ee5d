"""Node ids of the captured provenance graph and the predicates over them.

Edges point from effect to cause.  With one combiner pass, every path from a
result to an input line has six edges::

    result -> final sum -> partial result -> partial sum -> token -> map call -> input line

Ids follow the capture format used by the notification logs:

=============  ==================================================
input line     ``{file}_{offset}``
map call       ``task_{run}_m_{task}_{file}_{offset}``
token          ``{file}_{offset}_out{n}`` (n counts emitted tokens from 0)
partial sum    ``attempt_{run}_m_{task}_0_{key}``
final sum      ``attempt_{run}_r_{reducer}_0_{key}``
sum output     the sum's id with ``_out`` appended (``hadoop`` style), or
               ``out_`` prepended (``safe`` style, the default)
=============  ==================================================

The ``hadoop`` output style can collide: the output of key ``x`` has the same
id as the sum of key ``x_out``.  The ``safe`` style puts the marker in front,
where no sum id can have it, and keeps every other id unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_STYLES = ("safe", "hadoop")


def line_id(file: Column, offset: Column) -> Column:
    return F.concat(file, F.lit("_"), offset.cast("string"))


def task_number(*parts: Column) -> Column:
    """Stable 16-hex-digit task number derived from the task's data."""
    return F.lpad(F.lower(F.hex(F.xxhash64(*parts))), 16, "0")


def reducer_number(key: Column, n_reducers: int) -> Column:
    """Six-digit reduce task number that owns a key."""
    return F.lpad(F.pmod(F.xxhash64(key), F.lit(n_reducers)).cast("string"), 6, "0")


def map_call_id(run_id: str, task: Column, input_id: Column) -> Column:
    return F.concat(F.lit(f"task_{run_id}_m_"), task, F.lit("_"), input_id)


def token_id(input_id: Column, n: Column) -> Column:
    return F.concat(input_id, F.lit("_out"), n.cast("string"))


def partial_sum_id(run_id: str, task: Column, key: Column) -> Column:
    return F.concat(F.lit(f"attempt_{run_id}_m_"), task, F.lit("_0_"), key)


def final_sum_id(run_id: str, reducer: Column, key: Column) -> Column:
    return F.concat(F.lit(f"attempt_{run_id}_r_"), reducer, F.lit("_0_"), key)


def output_id(activity: Column, style: str = "safe") -> Column:
    if style == "hadoop":
        return F.concat(activity, F.lit("_out"))
    if style == "safe":
        return F.concat(F.lit("out_"), activity)
    raise ValueError(f"unknown id style {style!r}; expected one of {ID_STYLES}")


def result_key(result: Column, run_id: str, style: str = "safe") -> Column:
    """The key a final-sum output id stands for."""
    prefix = rf"attempt_{run_id}_r_[0-9]{{6}}_0_"
    if style == "hadoop":
        pattern = rf"(?s)^{prefix}(.*)_out\z"
    else:
        pattern = rf"(?s)^out_{prefix}(.*)\z"
    return F.regexp_extract(result, pattern, 1)


def input_file(input_id: Column) -> Column:
    """File name of an input-line id: everything before the last ``_``."""
    return F.regexp_extract(input_id, r"(?s)^(.*)_([0-9]+)\z", 1)


def input_offset(input_id: Column) -> Column:
    """Byte offset of an input-line id: the digits after the last ``_``."""
    return F.regexp_extract(input_id, r"(?s)^(.*)_([0-9]+)\z", 2).cast("bigint")


def is_map_call(node: Column) -> Column:
    """A map-call id: starts with ``task_`` and contains ``_m_``.

    Plain ``startswith``/``contains``, not ``LIKE``, where ``_`` would be a
    wildcard.  Case matters.
    """
    return node.startswith("task_") & node.contains("_m_")


def is_input_default(node: Column) -> Column:
    """Default test for an input-line id: exactly one ``_`` in it."""
    return (F.length(node) - F.length(F.replace(node, F.lit("_"), F.lit("")))) == 1
