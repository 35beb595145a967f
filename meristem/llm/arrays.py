"""NumPy helpers for hashing and ragged arrays."""

import numpy as np
import pyarrow as pa
import xxhash

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio, odd and with well-mixed bits.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The five primes of the XXH64 hash function.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_SPARK_SEED = 42


def hash_longs(*columns: np.ndarray | int) -> np.ndarray:
    """Reproduce Spark's ``xxhash64`` for BIGINT columns, so that NumPy and Spark keys match."""
    state = np.array([_SPARK_SEED], np.uint64)
    for column in columns:
        lane = (
            _rotate_left(np.atleast_1d(column).astype(np.uint64) * _PRIME_2, 31)
            * _PRIME_1
        )
        state = _rotate_left((state + _PRIME_5 + 8) ^ lane, 27) * _PRIME_1 + _PRIME_4
        state = (state ^ (state >> 33)) * _PRIME_2
        state = (state ^ (state >> 29)) * _PRIME_3
        state ^= state >> 32
    return state.view(np.int64)


def hash_bytes(values: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each non-null string or binary value."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(values)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def get_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null string or binary values, with their offsets."""
    binary_array = values.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each segment as one element."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def factorize(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and the indices into them."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
