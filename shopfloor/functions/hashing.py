"""Stable hashes: buckets, repeatable pseudo-random draws and row digests.

Everything here is a pure function of column values, so a retried task, a
rerun or a different partition count gives the same result. Two families:

* ``md5`` prefix hashes, which any SQL engine can reproduce, for generated
  data whose values must be checkable outside Spark;
* ``xxhash64``, Spark's fastest built-in hash, for salts and buckets that
  only Spark needs to agree on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# md5 hex digits used for a portable 32-bit hash.
_MD5_PREFIX_DIGITS = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_hash32(key: Column | str, salt: str) -> Column:
    """Unsigned 32-bit hash of ``key`` and a literal salt: md5 of ``key:salt``.

    Each column of a generated table uses its own salt, so draws for
    different columns of one row are independent.
    """
    text = F.concat(_col(key).cast("string"), F.lit(":" + salt))
    return F.conv(F.substring(F.md5(text), 1, _MD5_PREFIX_DIGITS), 16, 10).cast("long")


def md5_bucket(key: Column | str, n: int, salt: str) -> Column:
    """Bucket in ``[0, n)`` from the portable md5 hash."""
    return F.pmod(md5_hash32(key, salt), F.lit(n).cast("long"))


def md5_uniform_fraction(key: Column | str, salt: str) -> Column:
    """Repeatable draw in ``[0, 1)`` from the portable md5 hash."""
    return md5_hash32(key, salt).cast("double") / F.lit(float(2**32))


def hash_bucket(cols: list[Column | str], n: int, salt: str | None = None) -> Column:
    """Bucket in ``[0, n)`` from Spark's xxhash64 of the columns (and a salt)."""
    parts = [_col(c) for c in cols]
    if salt is not None:
        parts.append(F.lit(salt))
    return F.pmod(F.xxhash64(*parts), F.lit(n).cast("long")).cast("int")


def row_salt(cols: list[Column | str], buckets: int) -> Column:
    """A salt in ``[0, buckets)`` computed from row content.

    Rows of one key differ in their other columns, so they spread over the
    buckets; the same row always gets the same salt, so retries agree.
    """
    return hash_bucket(cols, buckets, salt="salt")


# Every digit that a timestamp holds, so that rows a microsecond apart differ.
_DIGEST_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_digest(cols: list[Column | str]) -> Column:
    """128-bit digest of whole rows (as hex) that tells NULL from empty text.

    Serialising the row as JSON keeps field boundaries and NULLs apart;
    de-duplicating on the digest keeps streaming state small.
    """
    return F.md5(F.to_json(F.struct(*[_col(c) for c in cols]), _DIGEST_OPTIONS))
