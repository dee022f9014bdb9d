"""Seeded, repeatable selection of rows by key.

``unit_hash(seed, *cols)`` maps a key to a number in [0, 1) that depends only
on the seed and the key's values, never on row order, partitioning or the
number of executors. Thresholds on it give samples and splits that are
repeatable across runs and that keep every copy of a repeated key together.

The rule: take the MD5 of the seed and the key parts joined by the control
character U+0001 (each part is ``'v' || value`` or ``'n'`` for NULL, so NULL and
the empty string differ), read its first 8 hex digits as an unsigned number,
and divide by 2^32. The same rule is easy to state in SQL engines that have
``md5``, which keeps samples comparable across engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEP = "\u0001"
_TWO_POW_32 = 4294967296.0


def _part(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat(F.lit("v"), c.cast("string")), F.lit("n"))


def unit_hash(seed: int | str, *cols: Column | str) -> Column:
    """Uniform number in [0, 1) determined by ``seed`` and the key columns."""
    text = F.concat_ws(_SEP, F.lit(str(seed)), *[_part(c) for c in cols])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def unit_hash_sql(seed: int | str, *cols: str) -> str:
    """The same rule written in DuckDB SQL, for checking results."""
    parts = ", ".join(f"coalesce('v' || CAST({c} AS VARCHAR), 'n')" for c in cols)
    return (
        f"(('0x' || substr(md5(concat_ws(chr(1), '{seed}', {parts})), 1, 8))::BIGINT"
        f" / {_TWO_POW_32})"
    )
