"""A plain-Python statement of the raw-line parsing rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import re

EDGE = "".join(chr(c) for c in [*range(0x00, 0x21), *range(0x7F, 0xA0)])
NUMBER = re.compile(r"([+-]?)([0-9]+(?:\.[0-9]*)?|\.[0-9]+)")
TIMESTAMP = re.compile(
    r"(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d{1,9}))?)?"
    r"(Z|[+-]\d{2}:\d{2})?"
)

# (position, name, kind) of the kept fields; kind is 'ts', 'int', 'long' or 'str'.
FIELDS = [
    (0, "timeCreate", "ts"), (1, "cookieCreate", "ts"), (2, "browserCode", "int"),
    (3, "browserVer", "str"), (4, "osCode", "int"), (5, "osVer", "str"), (6, "ip", "long"),
    (7, "locId", "int"), (8, "domain", "str"), (9, "siteId", "int"), (10, "cId", "int"),
    (11, "path", "str"), (12, "referer", "str"), (13, "guid", "long"), (14, "flashVersion", "str"),
    (15, "jre", "str"), (16, "sr", "str"), (17, "sc", "str"), (18, "geographic", "int"),
    (23, "category", "str"),
]


def integral(s: str | None, bits: int):
    if s is None:
        return None
    m = NUMBER.fullmatch(s.strip(EDGE))
    if not m:
        return None
    whole = m.group(2).split(".")[0] or "0"
    v = int(m.group(1) + whole)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def timestamp(s: str | None):
    if s is None:
        return None
    m = TIMESTAMP.fullmatch(s.strip(EDGE))
    if not m:
        return None
    y, mo, d, h, mi, se, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0),
                            int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def value(s: str | None, kind: str):
    if kind == "ts":
        return timestamp(s)
    if kind == "int":
        return integral(s, 32)
    if kind == "long":
        return integral(s, 64)
    return s


def parse(line: str | None) -> tuple:
    if line is None:
        return tuple(None for _ in FIELDS)
    parts = line.split("\t")
    return tuple(value(parts[pos] if pos < len(parts) else None, kind) for pos, _, kind in FIELDS)


def reason(line: str) -> str | None:
    parts = line.split("\t")
    if line.strip(EDGE) == "":
        return "blank"
    if len(parts) < 24:
        return "short"
    if timestamp(parts[0]) is None:
        return "bad_time"
    for pos, _, kind in FIELDS:
        if kind in ("int", "long") and parts[pos].strip(EDGE) != "" and value(parts[pos], kind) is None:
            return "bad_number"
    return None
