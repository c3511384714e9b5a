"""Document fingerprints by a homomorphic multiset hash.

A text is cut into passages: its lines, and inside a line the stretches
between punctuation marks.  Each passage is hashed to a wide vector of zeros
and ones, and the fingerprint is the sum of these vectors, modulo a power of
two.  The order of the passages does not matter, a passage is inserted or
deleted by adding or subtracting its vector, and because every lane is a
random projection of the passage counts, the cosine of two centred
fingerprints estimates how many passages two texts share.

A fingerprint is ``array<bigint>``: the passage count, two sums of whole
hashes modulo 2^60 that tell any two texts apart, then 20 words of three
20-bit lanes each.  ``to_hex`` gives its text form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.sources.tables import read_table

LANE_BITS = 20
LANES = 3
LANE_SEED = 11
SUM_SEEDS = (23, 47)
FIRST_LANE = 2 + len(SUM_SEEDS)
MASK = (1 << (LANE_BITS * LANES)) - 1
ONES = sum(1 << (LANE_BITS * k) for k in range(LANES))
PASSAGE_END = r"(?:[.!?:;|*#$%&]\s|\n)\s*"


def passages(text: Column) -> Column:
    """Trimmed, non-empty passages of a text, with repeats."""
    return F.filter(F.split(F.trim(text), PASSAGE_END), lambda p: F.length(p) > 0)


def add_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``name``; a null or blank text gives all zeros."""
    items = f"_{name}_items"
    hashes = {seed: f"_{name}_{seed}" for seed in (LANE_SEED, *SUM_SEEDS)}
    rows = rows.withColumn(items, F.coalesce(passages(F.col(text)), F.array().cast("array<string>")))

    def hashed(seed: int) -> Column:
        return F.transform(items, lambda p: F.xxhash64(F.lit(seed), p))

    def total(seed: int, shift: int, bits: int) -> Column:
        return F.aggregate(
            hashes[seed],
            F.lit(0).cast("long"),
            lambda so_far, h: (so_far + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(bits))).bitwiseAND(F.lit(MASK)),
        )

    rows = rows.withColumns({column: hashed(seed) for seed, column in hashes.items()})
    sums = [total(seed, 0, MASK) for seed in SUM_SEEDS] + [total(LANE_SEED, shift, ONES) for shift in range(LANE_BITS)]
    return rows.withColumn(name, F.array(F.size(items).cast("long"), *sums)).drop(items, *hashes.values())


def insert(left: Column, right: Column) -> Column:
    """Fingerprint of the passages of both sides together."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(MASK)))


def delete(left: Column, right: Column) -> Column:
    """Fingerprint of ``left`` without the passages of ``right``."""
    return F.zip_with(left, right, lambda a, b: (a - b).bitwiseAND(F.lit(MASK)))


def to_hex(prints: Column) -> Column:
    """Fingerprint as one lower-case hexadecimal string of fixed length."""
    return F.lower(F.array_join(F.transform(prints, lambda w: F.lpad(F.hex(w), LANE_BITS * LANES // 4, "0")), ""))


def _centred(prints: Column) -> Column:
    """Lanes as floats with mean zero over random passages."""
    count = F.element_at(prints, 1)
    lane = F.lit((1 << LANE_BITS) - 1)
    return F.flatten(
        F.transform(
            F.slice(prints, FIRST_LANE, LANE_BITS),
            lambda w: F.array(*[
                (F.shiftrightunsigned(w, LANE_BITS * k).bitwiseAND(lane) * 2 - count).cast("double") for k in range(LANES)
            ]),
        )
    )


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def add_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add one column per entry of ``pairs``: the likeness of two fingerprint columns, from 0 to 1.

    It estimates the cosine of the passage counts of the two texts.  Equal
    fingerprints give 1 (two empty texts included), an empty text and any
    other give 0.
    """
    used = sorted({c for pair in pairs.values() for c in pair})
    rows = rows.withColumns({f"_c_{c}": _centred(F.col(c)) for c in used})
    rows = rows.withColumns({f"_n_{c}": F.sqrt(_dot(f"_c_{c}", f"_c_{c}")) for c in used})
    rows = rows.withColumns({f"_d_{name}": _dot(f"_c_{a}", f"_c_{b}") for name, (a, b) in pairs.items()})
    for name, (a, b) in pairs.items():
        norm = F.col(f"_n_{a}") * F.col(f"_n_{b}")
        cosine = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col(f"_d_{name}") / norm))
        rows = rows.withColumn(name, F.when(F.col(a) == F.col(b), 1.0).when(norm > 0, cosine).otherwise(0.0))
    return rows.drop(*[f"_{k}_{c}" for k in "cn" for c in used], *[f"_d_{name}" for name in pairs])


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the following row in ascending ``key``; the last row gets the first row's.

    Rows are dealt into key ranges that start at existing keys, so the row
    after a range's last one is the first row of the next range; only rows
    with such a starting key are sent to two ranges.  Rows with equal keys
    follow each other in the order of ``columns``, null keys come first.
    """
    spark = rows.sparkSession
    ranges = max(2, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = rows.agg(
        F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 100 * ranges).alias("starts"),
        F.min(key).alias("least"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("nulls"),
    ).first()
    starts = sorted({x for x in found["starts"] or [] if x > found["least"]})
    kind = rows.schema[key].dataType
    bounds = F.lit(starts).cast(T.ArrayType(kind)) if starts else F.array().cast(T.ArrayType(kind))
    # Binary search for the number of range starts that are not above the key.
    steps = [1 << b for b in reversed(range(len(starts).bit_length()))]
    place = F.aggregate(
        F.array(*[F.lit(s) for s in steps]).cast("array<int>"),
        F.lit(0),
        lambda at, step: at + F.when(F.coalesce(F.get(bounds, at + step - 1) <= F.col(key), F.lit(False)), step).otherwise(0),
    )
    first = F.col(key).isNull() if found["nulls"] else F.col(key) == F.lit(found["least"])
    starts_range = (F.get(bounds, F.col("_range") - 1) == F.col(key)) if starts else F.lit(False)
    targets = F.array(
        F.struct(F.col("_range").alias("part"), F.lit(0).alias("after")),
        F.when(starts_range, F.struct((F.col("_range") - 1).alias("part"), F.lit(1).alias("after"))),
        F.when(F.coalesce(first, F.lit(False)), F.struct(F.lit(len(starts)).alias("part"), F.lit(2).alias("after"))),
    )
    dealt = (
        rows.withColumn("_range", place)
        .withColumn("_to", F.explode(F.filter(targets, lambda t: t.isNotNull())))
        .select(key, *columns, F.col("_to.part").alias("_part"), F.col("_to.after").alias("_after"))
    )
    window = Window.partitionBy("_part").orderBy("_after", key, *columns)
    return (
        dealt.withColumns({f"next_{c}": F.lead(c).over(window) for c in columns})
        .where(F.col("_after") == 0)
        .drop("_part", "_after")
    )


def edited_fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of the text with its second half replaced.

    The last ``floor(n_chars / 2)`` code points are replaced by as many from
    the start of the next document (or all it has), in ascending ``key``;
    the document after the last is the first.  A null text counts as empty.
    Rows with equal keys follow each other in the order of their texts, null
    keys come first, and a table of one row is followed by itself.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = with_next(add_fingerprint(rows, "text", "print"), "key", ["text", "print"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("key", size.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    rows = add_fingerprint(rows, "edited", "edited_print").withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")
    rows = add_likeness(rows, {"near_edited": ("print", "edited_print"), "near_next": ("print", "next_print")})
    return rows.select(
        F.col("key").alias(key),
        "n_chars",
        "edited_sha256",
        to_hex(F.col("print")).alias("fingerprint"),
        to_hex(F.col("edited_print")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def document_fingerprints_query(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return edited_fingerprints(read_table(spark, root, "documents"))
