"""Deterministic random numbers and Z-order keys."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    from_json,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)


def uniform(seed: int, *key: Column | str) -> Column:
    """Hash the seed and key to a uniform value in [0, 1) that is stable across task retries and row order."""
    return shiftrightunsigned(xxhash64(lit(seed), *key), 11) / float(1 << 53)


def z_order(columns: Sequence[str], bits: int) -> Column:
    """Interleave the low ``bits`` bits of integer columns into a Z-order key, so nearby points sort close together."""
    # Parsing a number's binary digits in base 2 ** n spaces its bits n positions apart.
    spread_bits = [int(f"{value:b}", 2 ** len(columns)) for value in range(2**bits)]
    lookup_table = from_json(lit(json.dumps(spread_bits)), "array<bigint>")
    return sum(
        get(lookup_table, expr(f"int({name} & {2**bits - 1})")) * 2**index
        for index, name in enumerate(columns)
    )
