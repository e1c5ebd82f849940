"""Readers for landed tables and feeds, batch and streaming."""

from tickline.sources.tables import (
    read_table,
    stream_frame_lines,
    stream_frames_json,
    stream_table,
    symbol_list,
)

__all__ = ["read_table", "stream_frame_lines", "stream_frames_json", "stream_table", "symbol_list"]
