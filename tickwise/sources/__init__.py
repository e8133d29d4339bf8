"""Readers and writers: price files, rankings, tuned parameters and models."""

from tickwise.sources.prices import read_prices, read_table, write_panel
from tickwise.sources.params import write_params, read_params

__all__ = [
    "read_prices",
    "read_table",
    "write_panel",
    "write_params",
    "read_params",
]
