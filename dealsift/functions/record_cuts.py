"""Finds record boundaries in one block of a JSON or CSV file, using vectorized operations.

Whether a comma or line break is a record boundary (a *cut*) depends on all preceding text, so each format has two
functions. One summarizes a block for every possible start state; the other finds the boundaries once it is known.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE, _LINE_FEED, _SPACE = b'"\n '
_LEVEL = "struct<level: long, cuts: long>"
_SCAN_RESULT = f"struct<depth_change: long, as_array: {_LEVEL}, as_lines: {_LEVEL}>"

JSON_SUMMARY = f"struct<first_byte: int, quotes: long, readings: array<{_SCAN_RESULT}>>"
CSV_SUMMARY = "struct<readings: array<struct<ends_quoted: boolean, cuts: long>>>"


def summarize_json(block: bytes) -> dict:
    """Summarize a JSON block for both start states: outside a string and inside one.

    Levels are relative to the nesting depth at the start of the block. Only minimum-depth separators can be boundaries.
    """

    def summarize_min_level(levels: np.ndarray) -> dict:
        min_level = int(levels.min()) if len(levels) else None
        return {"level": min_level, "cuts": int((levels == min_level).sum())}

    data, punct_positions, quote_parity, quote_count = _scan_json_punctuation(block)
    scans = []
    for in_string in (False, True):
        positions = punct_positions[quote_parity == in_string]
        as_array, as_lines = (
            summarize_min_level(_json_separators(data, positions, is_array)[1])
            for is_array in (True, False)
        )
        scans.append(
            {
                "depth_change": int(_depth_deltas(data[positions]).sum()),
                "as_array": as_array,
                "as_lines": as_lines,
            }
        )
    return {
        "first_byte": next(iter(block.lstrip(b" \t\r\n")), None),
        "quotes": quote_count,
        "readings": scans,
    }


def json_cuts(block: bytes, in_string: bool, depth: int, is_array: bool) -> np.ndarray:
    """Return the positions of a top-level array's brackets and commas, or of line feeds between top-level values."""
    data, punct_positions, quote_parity, _ = _scan_json_punctuation(block)
    positions, levels = _json_separators(
        data, punct_positions[quote_parity == in_string], is_array
    )
    return positions[levels + depth == 0]


def summarize_csv(block: bytes) -> dict:
    """Summarize a CSV block for both start states: at the start of a record and inside a quoted value."""
    scans = (_scan_csv(block, quoted) for quoted in (False, True))
    return {
        "readings": [
            {"ends_quoted": ends_quoted, "cuts": len(boundaries)}
            for boundaries, ends_quoted in scans
        ]
    }


def csv_cuts(block: bytes, quoted: bool) -> np.ndarray:
    """Return the positions of the carriage returns and line feeds outside quoted values."""
    return _scan_csv(block, quoted)[0]


def _is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in byte_values])


def _scan_json_punctuation(
    block: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the bytes, the punctuation positions, the quote parity at each (True if odd), and the quote count."""
    data = np.frombuffer(block.replace(b"\\\\", b"..").replace(b'\\"', b".."), np.uint8)
    positions = np.flatnonzero(_is_any_of(data, b'"[]{},\n'))
    is_quote = data[positions] == _QUOTE
    return (
        data,
        positions[~is_quote],
        np.logical_xor.accumulate(is_quote)[~is_quote],
        int(is_quote.sum()),
    )


def _depth_deltas(punctuation: np.ndarray) -> np.ndarray:
    return _is_any_of(punctuation, b"[{").astype(np.int64) - _is_any_of(
        punctuation, b"]}"
    )


def _json_separators(
    data: np.ndarray, positions: np.ndarray, is_array: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate record separators in unquoted punctuation, each with the depth outside its enclosing list."""
    punctuation = data[positions]
    depths = np.cumsum(_depth_deltas(punctuation))
    if is_array:
        separators = _is_any_of(punctuation, b"[,]")
        return (
            positions[separators],
            (depths - _is_any_of(punctuation, b"[,"))[separators],
        )
    separators = np.flatnonzero(punctuation == _LINE_FEED)
    before_nonblank_line = separators[
        np.maximum.reduceat(data, positions[separators]) > _SPACE
    ]
    return positions[before_nonblank_line], depths[before_nonblank_line]


def _scan_csv(block: bytes, quoted: bool) -> tuple[np.ndarray, bool]:
    """Return the record boundaries, and whether the block ends inside a quoted value.

    An even run of quotes never changes the state. An odd run closes a quoted value. Outside of one it opens a value at
    the start of a field and is literal text elsewhere. So it toggles the state after a delimiter, and otherwise resets it.
    """
    data = np.frombuffer(block, np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(data == _QUOTE, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    odd_run_starts = starts[(ends - starts) % 2 == 1]
    is_toggle = (odd_run_starts == 0) | _is_any_of(data[odd_run_starts - 1], b",\r\n")
    n_toggles = np.cumsum(is_toggle) + quoted
    states = np.concatenate(
        [
            [quoted],
            (n_toggles - np.maximum.accumulate(np.where(is_toggle, 0, n_toggles))) % 2
            == 1,
        ]
    )
    line_breaks = np.flatnonzero(_is_any_of(data, b"\r\n"))
    return line_breaks[~states[np.searchsorted(odd_run_starts, line_breaks)]], bool(
        states[-1]
    )
