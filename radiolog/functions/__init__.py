"""Column expressions shared by the jobs. All are built-in Spark expressions, so
they stay inside whole-stage code generation; none is a Python UDF."""

from radiolog.functions.calltime import call_time, call_time_valid, local_year, with_call_time
from radiolog.functions.ids import dmr_id, parse_int32
from radiolog.functions.numbers import leading_number, loss_rate_value, whole_number
from radiolog.functions.talkgroup import ROUTING_SUFFIX, TALKGROUP_ALIASES, talkgroup
from radiolog.functions.text import csv_field, csv_line, json_object, title_case

__all__ = [
    "ROUTING_SUFFIX",
    "TALKGROUP_ALIASES",
    "call_time",
    "call_time_valid",
    "csv_field",
    "csv_line",
    "dmr_id",
    "json_object",
    "leading_number",
    "local_year",
    "loss_rate_value",
    "parse_int32",
    "talkgroup",
    "title_case",
    "whole_number",
    "with_call_time",
]
