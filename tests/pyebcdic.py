"""A plain-Python decoder of the same field rules, written independently of
the Spark expressions, used as a reference in tests."""

from decimal import Decimal

CP037 = bytes(range(256)).decode("cp037")


def text(b: bytes) -> str:
    chars = "".join(" " if x < 0x40 else CP037[x] for x in b)
    return chars.strip(" ")


def zoned(b: bytes):
    i = 0
    while i < len(b) and b[i] == 0x40:
        i += 1
    rest = b[i:]
    if not rest or any(not (0xF0 <= x <= 0xF9) for x in rest):
        return None
    return int("".join(str(x - 0xF0) for x in rest))


def packed(b: bytes, scale: int = 0, signed: bool = True):
    nibbles = []
    for x in b:
        nibbles += [x >> 4, x & 0xF]
    digits, sign = nibbles[:-1], nibbles[-1]
    if any(d > 9 for d in digits):
        return None
    if sign not in ((0xC, 0xD, 0xF) if signed else (0xC, 0xF)):
        return None
    value = int("".join(map(str, digits)))
    if sign == 0xD:
        value = -value
    return Decimal(value).scaleb(-scale) if scale else value
