import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows):
    """Rows as a sorted list of tuples, for order-free comparison."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
