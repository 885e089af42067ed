"""Row hashes and deterministic pseudo-random values.

Results depend only on column values, never on partitioning or row order, so a retried task
reproduces its output exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.columns import column


def row_hash(names: Iterable[str], seed: int = 0) -> Column:
    """Return a fast 64-bit row hash for ordering and sketches. Too collision-prone for equality."""
    cols = [column(name) for name in names]
    # Spark's hash skips nulls, which would make (null, 'a') and ('a', null) collide.
    return F.xxhash64(F.lit(seed), *cols, *(col.isNull() for col in cols))


def fingerprint(names: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 digest of non-nested columns, for use in equality comparisons.

    Each value is length-prefixed, so different rows never produce the same hash input.
    """
    string_cols = [column(name).cast("string") for name in names]
    encoded_cols = [
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in string_cols
    ]
    return F.unhex(F.sha2(F.concat(*encoded_cols), 256))


def seeded_randint(key: Column, seed: int, purpose: str, low: int, high: int) -> Column:
    """Return a uniform integer in ``[low, high]``. Each ``purpose`` gives an independent draw."""
    key_hash = F.xxhash64(F.lit(seed), F.lit(purpose), key)
    return (F.pmod(key_hash, F.lit(high - low + 1)) + low).cast("int")


def seeded_choice(
    key: Column, seed: int, purpose: str, choices: Sequence[str]
) -> Column:
    """Return a uniformly sampled element of ``choices``."""
    return F.get(
        F.lit(list(choices)), seeded_randint(key, seed, purpose, 0, len(choices) - 1)
    )


def seeded_uuid(key: Column, seed: int) -> Column:
    """Return a version 4 UUID derived deterministically from ``key`` and ``seed``."""
    hex_digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
