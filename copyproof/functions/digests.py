"""Hash expressions over canonical text.

Reported checksums use the 32-bit row hash because any database can reproduce it. Row-level
comparisons use a 128-bit fingerprint instead, since 32-bit hashes collide across billions of rows.
"""

HASH_CHUNK_DIGITS = 3
FINGERPRINT = ("fingerprint_high", "fingerprint_low")


def md5_prefix(text: str, n_digits: int) -> str:
    """Return the first ``n_digits`` hex digits of the MD5 digest as a non-negative integer."""
    return f"CAST(conv(substr(md5({text}), 1, {n_digits}), 16, 10) AS BIGINT)"


def row_hash(text: str) -> str:
    """Return the first 32 bits of the MD5 digest as a signed integer."""
    return f"shiftright(shiftleft({md5_prefix(text, 8)}, 32), 32)"


def hash_chunk(row_key: str) -> str:
    """Hash a row key to a deterministic chunk number from 1 to 4,096."""
    return f"{md5_prefix(row_key, HASH_CHUNK_DIGITS)} + 1"


def fingerprint(text: str) -> list[str]:
    """Build the two ``FINGERPRINT`` columns. They are numeric so Spark can use hash aggregation."""
    return [
        f"xxhash64({seed}, {text}) AS {name}" for seed, name in enumerate(FINGERPRINT)
    ]
