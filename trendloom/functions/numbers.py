"""Numeric expressions: literals, checksums, deterministic random sampling and the sigmoid function.

Random values are derived by hashing a seed and a row key. Unlike ``rand``, they do not depend on
partitioning, so a retried task or a replayed micro-batch produces the same values.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def checksum(row: Column) -> Column:
    """Aggregate non-null structs into an order-independent checksum, as a string of digits."""
    # Serialize first: hashing the struct directly would miss a value swapped with a null field.
    row_json = F.to_json(row, {"timeZone": "UTC"})
    row_hash = F.when(row.isNotNull(), F.shiftrightunsigned(F.xxhash64(row_json), 1))
    return F.zeroifnull(F.sum(row_hash.cast("decimal(20)"))).cast("string")


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1), independently across seeds, salts and keys."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), *key_cols), 12)
    return (bits + 0.5) / 2.0**52


def random_laplace(
    scale: float, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Sample from a zero-mean Laplace distribution using its inverse CDF."""
    centred = uniform(seed, salt, *key_cols) - 0.5
    return -scale * F.signum(centred) * F.log1p(-2 * F.abs(centred))


def random_bit(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample 0 or 1 with equal probability."""
    return (uniform(seed, salt, *key_cols) < 0.5).cast("int")


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))
