"""Deterministic pseudorandom values derived from a seed and a row key.

``rand`` and ``randn`` return different values when partitioning or row order changes, for example
after executor loss. Hashing the key makes the values reproducible across clusters and retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _uniform_sql(key: str, seed: int, draw_index: int) -> str:
    """Build a SQL expression that maps the top 52 bits of a hash to a double in the open interval (0, 1)."""
    bits = f"shiftrightunsigned(xxhash64(xxhash64({seed:d}L, `{key}`), {draw_index:d}), 12)"
    return f"(({bits} + 0.5D) / {2**52}D)"


def uniform(key: str, seed: int) -> Column:
    """Return one sample from the uniform distribution on (0, 1) for each value of ``key``."""
    return expr(_uniform_sql(key, seed, 0))


def normal_vector(key: str, width: int, seed: int) -> Column:
    """Generate an array of ``width`` independent standard normal floats using the Box-Muller transform.

    The values are also independent of ``uniform`` with the same key and seed. The expression is
    unrolled to allow code generation; a ``transform`` over indices would be interpreted.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    values = []
    for position in range(0, width, 2):
        radius = f"sqrt(-2 * ln({_uniform_sql(key, seed, position + 1)}))"
        angle = f"2 * pi() * {_uniform_sql(key, seed, position + 2)}"
        values += [f"float({radius} * cos({angle}))", f"float({radius} * sin({angle}))"]
    return expr(f"array({', '.join(values[:width])})")
