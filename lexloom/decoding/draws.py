"""Pseudorandom number generation for sampling, with matching NumPy and Spark SQL implementations.

The RNG state is a 32-bit integer. A key is mixed in by adding it and applying two xorshift-multiply
rounds. No product exceeds 59 bits, so 64-bit arithmetic is exact in both implementations.
"""

import numpy as np

N_STATES = 1 << 32
_MULTIPLIER = 0x45D9F3B


def mix(states: np.ndarray, keys: np.ndarray | int) -> np.ndarray:
    states = (states + keys) % N_STATES
    for _ in range(2):
        states = (states ^ (states >> 16)) * _MULTIPLIER % N_STATES
    return states


def mix_in_sql(state: str, key: str) -> str:
    return _xorshift_multiply_sql(
        _xorshift_multiply_sql(f"pmod({state} + {key}, {N_STATES})")
    )


def mix_each_in_sql(state: str, keys: str) -> str:
    """Build the equivalent of ``mix_in_sql`` for each element of the array ``keys``.

    Each round is a separate ``transform`` because Spark would re-evaluate common subexpressions within one lambda.
    """
    states = f"transform({keys}, _key -> ({state} + _key) & {N_STATES - 1})"
    for _ in range(2):
        states = f"transform({states}, _state -> {_xorshift_multiply_sql('_state')})"
    return states


def _xorshift_multiply_sql(state: str) -> str:
    return f"((({state} ^ shiftright({state}, 16)) * {_MULTIPLIER}) & {N_STATES - 1})"


def gumbel(states: np.ndarray) -> np.ndarray:
    return -np.log(-np.log((states + 0.5) / N_STATES))


def gumbel_in_sql(state: str) -> str:
    return f"-ln(-ln(({state} + 0.5D) / {N_STATES}))"


def key_in_sql(*expressions: str) -> str:
    """Build SQL that hashes the given expressions into a 62-bit key."""
    return f"shiftrightunsigned(xxhash64({', '.join(expressions)}), 2)"
