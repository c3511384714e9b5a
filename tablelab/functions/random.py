"""Reproducible random numbers as pure functions of (seed, stream, keys).

``F.rand`` depends on how rows are partitioned; these do not.  The seed and
a stream label are first folded into one 64-bit constant on the driver (a
BLAKE2b digest, the same in every process); per row, a 64-bit xxHash of that
constant and the row's keys gives 53 random bits, mapped to the open
interval (0, 1).  Hashing one number instead of the seed and the label text
keeps the per-row work small.  Normals use Box-Muller on two streams.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def stream_key(seed: int, stream: str) -> int:
    """The signed 64-bit constant that stands for (seed, stream)."""
    digest = hashlib.blake2b(f"{int(seed)}:{stream}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def uniform(seed: int, stream: str, *keys: Column) -> Column:
    """Uniform on (0, 1), fixed by the seed, the stream label and the keys."""
    h = F.xxhash64(F.lit(stream_key(seed, stream)), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def normal(seed: int, stream: str, *keys: Column) -> Column:
    """Standard normal by Box-Muller from two independent uniforms."""
    u1 = uniform(seed, stream + ":a", *keys)
    u2 = uniform(seed, stream + ":b", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def normal_pair(seed: int, stream: str, *keys: Column) -> tuple[Column, Column]:
    """Two independent standard normals from one Box-Muller pair (cosine and sine)."""
    u1 = uniform(seed, stream + ":a", *keys)
    u2 = uniform(seed, stream + ":b", *keys)
    r = F.sqrt(F.lit(-2.0) * F.log(u1))
    angle = F.lit(2.0 * math.pi) * u2
    return r * F.cos(angle), r * F.sin(angle)


def inverse_gamma_3_2(seed: int, stream: str, *keys: Column) -> Column:
    """InverseGamma(shape 3, scale 2): 2 / Gamma(3, 1), the gamma being a sum
    of three unit exponentials."""
    prod = (
        uniform(seed, stream + ":1", *keys)
        * uniform(seed, stream + ":2", *keys)
        * uniform(seed, stream + ":3", *keys)
    )
    return F.lit(2.0) / (-F.log(prod))
