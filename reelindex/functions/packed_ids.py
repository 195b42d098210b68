"""Compact, lossless binary encoding of string ids to reduce shuffle size.

A canonical UUID is packed into 16 bytes, since shuffle compression cannot shrink its 36 random
characters. Other ids keep their bytes, plus a padding byte at 16 bytes or more to avoid collisions.
"""

from reelindex.functions import literals

_UUID_PATTERN = literals.string(
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)


def pack_id(key: str) -> str:
    """Encode a string id as binary."""
    return f"""CASE WHEN {key} RLIKE {_UUID_PATTERN} THEN unhex(replace({key}, '-', ''))
        WHEN octet_length({key}) < 16 THEN binary({key}) ELSE concat(binary({key}), X'00') END"""


def unpacked(key: str) -> str:
    """Decode the output of `pack_id` back to the original id."""
    uuid_format_args = "'(.{8})(.{4})(.{4})(.{4})(.{12})', '$1-$2-$3-$4-$5'"
    return f"""if(length({key}) = 16, regexp_replace(lower(hex({key})), {uuid_format_args}),
        string(substr({key}, 1, length({key}) - int(length({key}) > 16))))"""
