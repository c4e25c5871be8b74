"""HMAC-based pseudonymization that keeps identifiers usable as join keys."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, concat, lit, sha2, unhex, when

from furrow.workspace import create_small_df

# Maps a plaintext key column to its stored representation.
KeyFunction = Callable[[Column], Column]

_HASH_ALGORITHMS = {"blake2b": hashlib.blake2b, "sha256": hashlib.sha256}


def clear_text(message: Column) -> Column:
    """Return the column unchanged, for keys that are hashed later or never leave the job."""
    return message


@dataclass(frozen=True)
class Pseudonymizer:
    """A ``KeyFunction`` that computes a string's lowercase hex HMAC (RFC 2104), preserving nulls.

    ``blake2b`` runs in an Arrow UDF because Spark has no built-in for it. ``sha256`` runs in the
    JVM. In both cases the key is sent to executors as data, so it never appears in query plans
    or event logs.
    """

    secret: str = field(repr=False)
    algorithm: str = "blake2b"

    def __post_init__(self):
        if not self.secret:
            raise ValueError("The secret must not be empty.")
        if self.algorithm not in _HASH_ALGORITHMS:
            raise ValueError(
                f"Unknown algorithm {self.algorithm!r}; use one of {list(_HASH_ALGORITHMS)}."
            )

    @classmethod
    def resolve(
        cls,
        secret: str | None = None,
        key_file: str | None = None,
        algorithm: str = "blake2b",
    ) -> Pseudonymizer:
        """Use ``secret`` if it is given, otherwise the first line of the local ``key_file``."""
        if secret is None:
            if key_file is None:
                raise ValueError("Give either a secret or a key file.")
            with open(key_file, encoding="utf-8") as file:
                secret = file.readline().removesuffix("\n")
        return cls(secret, algorithm)

    @property
    def fingerprint(self) -> str:
        """A digest that identifies the secret and reveals no more about it than a pseudonym."""
        key = self.secret.encode()
        return hmac.new(
            key, b"key fingerprint", _HASH_ALGORITHMS[self.algorithm]
        ).hexdigest()[:32]

    def __call__(self, message: Column) -> Column:
        hmac_fn = _hmac_blake2b if self.algorithm == "blake2b" else _hmac_sha256
        digest = hmac_fn(self.secret.encode(), message)
        # Explicit null handling lets Spark evaluate IS NULL without computing the hash.
        return when(message.isNotNull(), coalesce(digest, lit("")))


def _derive_padded_keys(key: bytes, algorithm: str) -> list[bytes]:
    """Return the inner and outer padded HMAC keys (key XOR ipad, key XOR opad)."""
    block_size = _HASH_ALGORITHMS[algorithm]().block_size
    if len(key) > block_size:
        key = _HASH_ALGORITHMS[algorithm](key).digest()
    return [
        bytes(byte ^ pad for byte in key.ljust(block_size, b"\0"))
        for pad in (0x36, 0x5C)
    ]


def _hmac_blake2b(key: bytes, message: Column) -> Column:
    padded_keys = _derive_padded_keys(key, "blake2b")

    @arrow_udf("string")
    def pseudonym(messages: pa.Array) -> pa.Array:
        # Use hashlib directly: for short strings, copying an hmac object costs more than both hashes.
        copy_inner, copy_outer = (
            hashlib.blake2b(padded_key).copy for padded_key in padded_keys
        )
        encoded = messages.dictionary_encode()
        digests = []
        for text in encoded.dictionary.to_numpy(zero_copy_only=False):
            inner, outer = copy_inner(), copy_outer()
            inner.update(text.encode())
            outer.update(inner.digest())
            digests.append(outer.hexdigest())
        return pa.array(digests, pa.string()).take(encoded.indices)

    return pseudonym(message)


def _hmac_sha256(key: bytes, message: Column) -> Column:
    inner_key, outer_key = map(_redacted_literal, _derive_padded_keys(key, "sha256"))
    inner_digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)


def _redacted_literal(value: bytes) -> Column:
    """Wrap a constant in a scalar subquery, since query plans print literals but not row data."""
    return create_small_df(SparkSession.active(), [(value,)], "hidden binary").scalar()


# Demo keys for running the jobs on synthetic data. They are public and provide no security.
DEMO_KEY = Pseudonymizer("fixture-key-not-a-secret-0123456789")
SECOND_DEMO_KEY = Pseudonymizer("second-key-not-a-secret-9876543210")
