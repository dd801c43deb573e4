"""Parse and serialize web archive records (WARC, ISO 28500)."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = "WARC/1.1"
VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\r?\n")
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
END_OF_RECORD = b"\r\n\r\n"
# Read in chunks so that a corrupt Content-Length cannot trigger one huge allocation.
READ_BYTES = 1 << 24


class Record(NamedTuple):
    """A WARC record: the raw header, its fields keyed by lowercase name, and the content block."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if any. Transfer and content encodings are not decoded."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        header_end = HEADER_END_PATTERN.search(self.block)
        return self.block[header_end.end() :] if header_end else b""

    def to_bytes(self) -> bytes:
        return self.head + self.block + END_OF_RECORD


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = [
        VERSION,
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + END_OF_RECORD
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream. Raises ValueError or EOFError on corrupt or truncated input."""
    while line := stream.readline(len(VERSION) + 8):
        if line.isspace():
            continue
        if not VERSION_LINE_PATTERN.fullmatch(line):
            raise ValueError(f"a record starts with {line!r}")
        lines = [line]
        while lines[-1] not in (b"\r\n", b"\n"):
            lines.append(stream.readline())
            if not lines[-1]:
                raise EOFError("the stream ends within a record's head")
        header = b"".join(lines)
        unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
        fields = {
            name.lower(): value.strip()
            for name, value in re.findall(r"(?m)^([^:\s]+):(.*)", unfolded)
        }
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        yield Record(
            header, fields, _read_exactly(stream, int(fields["content-length"]))
        )


def _read_exactly(stream: BinaryIO, remaining_bytes: int) -> bytes:
    chunks = []
    while remaining_bytes:
        chunks.append(stream.read(min(remaining_bytes, READ_BYTES)))
        if not chunks[-1]:
            raise EOFError("the stream ends within a record's block")
        remaining_bytes -= len(chunks[-1])
    return b"".join(chunks)
