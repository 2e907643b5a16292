"""Deterministic pseudorandom numbers, keyed by seed and date.

Values are derived from a hash, so they are unaffected by partitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

from doortally.functions import ColumnLike, to_column


def daily_fraction(seed: int, date: ColumnLike = "open_date") -> Column:
    """Return a uniform random value in [0, 1) for the date."""
    return _hash_word(seed, date, 0) / float(2**32)


def daily_choice(seed: int, num_choices: int, date: ColumnLike = "open_date") -> Column:
    """Return a random integer in ``[0, num_choices)`` for the date, independent of :func:`daily_fraction`."""
    return (_hash_word(seed, date, 1) % num_choices).cast("int")


def _hash_word(seed: int, date: ColumnLike, word_index: int) -> Column:
    """Extract one 32-bit word from the MD5 digest of ``seed|yyyy-mm-dd``."""
    digest = md5(concat(lit(f"{seed}|"), to_column(date).cast("string")))
    return conv(substring(digest, 8 * word_index + 1, 8), 16, 10).cast("long")
