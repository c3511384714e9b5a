"""Bootstrap resampling: exactly n of n values with replacement per replicate.

Values are numbered (globally, in value order) and cut into blocks of at most
``block_size`` values.  For each replicate the number of draws falling in each
block is multinomial (block sizes over n); those counts are generated per
replicate in a vectorised task.  Each block's values are then co-grouped with
its (replicate, count) rows and sampled in one vectorised step, seeded by the
block, giving one partial sum per replicate.  Only the values (once) and the
small count table are shuffled; nothing of size replicates x n moves, and no
group holds more than one block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.operators.numbering import number_rows


def sums_of_draws(values: np.ndarray, draws: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each number in ``draws``, the sum of so many values drawn with replacement.

    One sum is drawn at a time, so memory does not grow with their number.
    """
    return np.array([np.add.reduceat(values[rng.integers(0, len(values), n)], [0])[0] for n in draws.tolist()])


def bootstrap_means(values: DataFrame, value: str, replicates: int = 1000, seed: int = 1, block_size: int | None = None) -> DataFrame:
    """One row per replicate 1..B: n and the mean of n values drawn with replacement.

    Blocks hold at most ``block_size`` values; by default 64 blocks of
    256 to 65536 values each, and more once they are full.  Their size depends
    on the number of values alone, so a seed gives the same rows on any cluster.
    """
    spark = values.sparkSession
    v = values.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    numbered, n = number_rows(v, ["v"])
    if n == 0:
        return spark.createDataFrame([], "replicate long, n long, mean double")
    if block_size is None:
        block_size = int(min(65536, max(256, -(-n // 64))))
    k_blocks = -(-n // block_size)
    sizes = np.full(k_blocks, block_size, dtype=np.int64)
    sizes[-1] = n - block_size * (k_blocks - 1)
    p = sizes / n

    def draw_counts(batches):
        for pdf in batches:
            for b in pdf["id"].to_numpy():
                rng = np.random.default_rng([int(seed), int(b)])
                m = rng.multinomial(n, p)
                nz = np.nonzero(m)[0]
                yield pd.DataFrame({"block": nz.astype(np.int64), "replicate": np.full(len(nz), b + 1, dtype=np.int64), "m": m[nz].astype(np.int64)})

    counts = spark.range(replicates).mapInPandas(draw_counts, "block long, replicate long, m long")
    blocks = numbered.select(((F.col("rn") - 1) / block_size).cast("long").alias("block"), "rn", "v")

    def sample_block(vals: pd.DataFrame, cnt: pd.DataFrame) -> pd.DataFrame:
        if vals.empty or cnt.empty:
            return pd.DataFrame({"replicate": pd.Series([], dtype="int64"), "s": pd.Series([], dtype="float64")})
        x = vals.sort_values("rn")["v"].to_numpy(dtype=float)
        cnt = cnt.sort_values("replicate")
        m = cnt["m"].to_numpy(dtype=np.int64)
        rng = np.random.default_rng([int(seed), 7, int(vals["block"].iloc[0])])
        return pd.DataFrame({"replicate": cnt["replicate"].to_numpy(dtype=np.int64), "s": sums_of_draws(x, m, rng)})

    partial = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(sample_block, "replicate long, s double")
    return partial.groupBy("replicate").agg((F.sum("s") / F.lit(float(n))).alias("mean")).select(
        "replicate", F.lit(n).cast("long").alias("n"), "mean"
    )
