"""Column expressions on host addresses: the network they belong to, and pseudonyms.

All are built-in Spark expressions, so no address leaves the JVM.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OTHER_NETWORK = "other"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUPS = r"[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*"


def network_of(address: Column) -> Column:
    """The /24 of an IPv4 address, the /64 of an IPv6 one, or ``other``; spaces around it are ignored.

    IPv6 addresses may be written in any way that RFC 4291 allows: in upper or
    lower case, with leading zeros, with ``::`` for groups of zeros, or with the
    last two groups as an IPv4 address.  All spellings of an address give one
    network, such as ``2001:db8:0:53::/64``.
    """
    text = F.trim(address)
    v4 = F.concat(F.substring_index(text, ".", 3), F.lit(".0/24"))
    # Only the first four groups count, so an IPv4 address at the end may become any two groups.
    groups = F.regexp_replace(F.lower(text), rf"(?<=:){_IPV4}\z", "0:0")
    missing = F.lit(8) - F.regexp_count(groups, F.lit("[0-9a-f]+"))
    whole = groups.rlike(rf"^{_GROUPS}\z") & (missing == 0)
    shortened = groups.rlike(rf"^(?:{_GROUPS})?::(?:{_GROUPS})?\z") & (missing > 0)
    zeros = F.concat(F.lit(":"), F.repeat(F.lit("0:"), missing))
    written_out = F.when(whole, groups).when(shortened, F.ltrim(F.replace(groups, F.lit("::"), zeros), F.lit(":")))
    first_four = ":".join([r"0*([0-9a-f]+)"] * 4)
    v6 = F.regexp_replace(written_out, f"^{first_four}:.*", "$1:$2:$3:$4::/64")
    return F.when(text.rlike(rf"^{_IPV4}\z"), v4).otherwise(
        F.coalesce(F.when(text.contains(":"), v6), F.lit(OTHER_NETWORK)))


def secret_pads(spark: SparkSession, secret: bytes) -> DataFrame:
    """One row with the two keys that HMAC derives from a secret.

    They travel as data, so neither plans nor event logs show them.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    pads = [tuple(bytes(b ^ mask for b in key) for mask in (0x36, 0x5C))]
    return spark.createDataFrame(pads, "inner_pad binary, outer_pad binary")


def pseudonym(address: Column, pads: DataFrame) -> Column:
    """HMAC-SHA256 of an address in hex: equal for equal addresses, and out of reach without the secret."""
    inner_pad, outer_pad = (pads.select(name).scalar() for name in ("inner_pad", "outer_pad"))
    inner = F.unhex(F.sha2(F.concat(inner_pad, address.cast("binary")), 256))
    return F.sha2(F.concat(outer_pad, inner), 256)
