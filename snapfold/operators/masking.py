"""Stand-ins for personal data that still join: equal values stay equal, different ones different.

Text becomes 32 hexadecimal digits of a keyed SHA-256, ids a keyed permutation.
The secret is part of the query plan, so keep plans and event logs of such runs as safe as the secret.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfold.functions.text import is_blank

ID_BITS = 60
_HALF = (1 << ID_BITS // 2) - 1


def masked_text(value: Column, field: str, secret: str) -> Column:
    """The stand-in of a text within ``field``; NULL and blank text stay as they are."""
    return F.when(is_blank(value), value).when(value.isNotNull(), F.substring(F.sha2(F.concat(F.lit(f"{secret}\0{field}\0"), value), 256), 1, 32))


def masked_id(value: Column, field: str, secret: str, rounds: int = 6) -> Column:
    """The stand-in of a number from 0 to 2**60 - 1: another one from 2**60 on, so it is never an original.

    Halves of the number are mixed in turn (a Feistel network), which no two numbers survive as
    equals. A number out of range is an error, as it couldn't be told from a stand-in.
    """

    def mix(pair: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("\0", F.lit(secret), F.lit(field), step.cast("string"), pair["right"].cast("string")), 256)
        noise = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").bitwiseAND(F.lit(_HALF))
        return F.struct(pair["right"].alias("left"), pair["left"].bitwiseXOR(noise).alias("right"))

    halves = F.struct(F.shiftright(value, ID_BITS // 2).alias("left"), value.bitwiseAND(F.lit(_HALF).cast("long")).alias("right"))
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), halves, mix, lambda p: F.shiftleft(p["left"], ID_BITS // 2) + p["right"])
    fits = value.between(0, (1 << ID_BITS) - 1)
    return F.when(fits, mixed + F.lit(1 << ID_BITS)).when(value.isNotNull(), F.raise_error(F.lit(f"{field} outside 0 to 2**{ID_BITS} - 1")).cast("long"))
