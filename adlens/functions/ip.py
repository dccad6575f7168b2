"""IPv4 text to number, as used by the geolocation join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_QUAD = r"\A([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(ip: Column | str) -> Column:
    """Fold dot-separated decimal parts left to right: ``n = (n << 8) | part``.

    There is no range check, so ``'1.2.3'`` gives 66051 and ``'300.12.4.1'``
    gives 5033952257.  NULL text, an empty part, a part holding anything but
    ASCII digits, or a part too large for a 64-bit number gives NULL; the
    expression never raises on bad input.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip
    parts = F.split(ip, r"\.", -1)
    folded = F.aggregate(
        parts,
        F.lit(0).cast("long"),
        lambda acc, part: F.shiftleft(acc, 8).bitwiseOR(part.try_cast("long")),
    )
    # Plain tests, without a repeated group: these take any length of text in one pass.
    empty_part = (ip == "") | ip.startswith(".") | ip.endswith(".") | ip.contains("..")
    return F.when(~empty_part & ~ip.rlike("[^0-9.]"), folded)


def is_dotted_quad(ip: Column | str) -> Column:
    """True for exactly four parts of one to three ASCII digits, each at most 255."""
    ip = F.col(ip) if isinstance(ip, str) else ip
    octets = [F.regexp_extract(ip, _DOTTED_QUAD, i).try_cast("int") for i in range(1, 5)]
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    return F.coalesce(ip.rlike(_DOTTED_QUAD) & in_range, F.lit(False))
