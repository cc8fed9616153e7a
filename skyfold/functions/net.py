"""IPv4 addresses and CIDR blocks as integer ranges, so containment is a range test."""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfold.functions.casts import col_of

__all__ = ["ipv4_to_long", "cidr_bounds", "cidr_lo_hi"]

_IPV4 = r"^(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}$"


def ipv4_to_long(c) -> Column:
    """A dotted IPv4 address as a number; null when malformed."""
    ip = F.trim(col_of(c))
    parts = F.split(ip, r"\.")
    value = (F.get(parts, 0).cast("long") * 16777216 + F.get(parts, 1).cast("long") * 65536
             + F.get(parts, 2).cast("long") * 256 + F.get(parts, 3).cast("long"))
    return F.when(ip.rlike(_IPV4), value)


def cidr_bounds(c) -> tuple[Column, Column]:
    """First and last address of an 'a.b.c.d/n' block as numbers; null when malformed."""
    text = F.trim(col_of(c))
    ok = text.rlike(r"^[0-9.]+/([0-9]|[12][0-9]|3[0-2])$")
    base = ipv4_to_long(F.substring_index(text, "/", 1))
    bits = F.substring_index(text, "/", -1).try_cast("int")
    size = F.pow(F.lit(2), F.lit(32) - bits).cast("long")
    lo = F.when(ok, base - F.pmod(base, size))
    return lo, F.when(ok, lo + size - 1)


def cidr_lo_hi(block: str) -> tuple[int, int]:
    net = ipaddress.ip_network(block, strict=False)
    return int(net.network_address), int(net.broadcast_address)
