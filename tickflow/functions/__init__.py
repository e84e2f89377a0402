"""Column expressions shared by the operators: JSON codecs, time grids, number parsing."""

from tickflow.functions.codec import encode_json, message_text, parse_value, with_decoded
from tickflow.functions.numbers import correlation, finite_decimal, is_finite
from tickflow.functions.timegrid import epoch_micros, floor_to_grid, micros_to_timestamp

__all__ = [
    "parse_value",
    "with_decoded",
    "encode_json",
    "message_text",
    "correlation",
    "finite_decimal",
    "is_finite",
    "epoch_micros",
    "floor_to_grid",
    "micros_to_timestamp",
]
