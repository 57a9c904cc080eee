"""Hash functions for Count-Min sketches and Count Sketches.

See Cormode and Muthukrishnan, "An Improved Data Stream Summary" (2005), and Charikar, Chen and
Farach-Colton, "Finding Frequent Items in Data Streams" (2002).
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fairstream.arguments import require_int

COUNT_MIN = "count_min"
COUNT_SKETCH = "count_sketch"
SKETCH_KINDS = (COUNT_MIN, COUNT_SKETCH)

# Column name prefix for each sketch kind, as in cm_estimate and cs_error.
PREFIXES = {COUNT_MIN: "cm", COUNT_SKETCH: "cs"}

# Items that are equal modulo the prime collide in every row, so large key spaces need the large
# prime. It is also the upper limit, which keeps a * item + b from overflowing 64 bits.
SMALL_PRIME = 8191
LARGE_PRIME = 2**31 - 1


class Coefficients(NamedTuple):
    """Per-row hash coefficients (a, b) for the Count-Min cell and Count Sketch cell and sign."""

    cm_a: int
    cm_b: int
    cs_a: int
    cs_b: int
    sign_a: int
    sign_b: int


class RowHash(NamedTuple):
    """Hash function for one sketch row: ``((a * item + b) mod prime) mod width``.

    (a, b) determines the cell. The sign is +1 if the hash with (sign_a, sign_b) is even and -1
    otherwise, so a Count-Min row is a row with sign coefficients (0, 0). When generating SQL, the
    fields may be column names.
    """

    prime: int | str
    a: int | str
    b: int | str
    sign_a: int | str
    sign_b: int | str
    width: int | str

    def cells(self, items: np.ndarray) -> np.ndarray:
        """Hash 64-bit items to cell indices."""
        return self._hash(self.a, self.b, items)

    def signs(self, items: np.ndarray) -> np.ndarray | int:
        """Hash 64-bit items to signs (+1 or -1)."""
        if self.sign_a == self.sign_b == 0:
            return 1
        return 1 - 2 * (self._hash(self.sign_a, self.sign_b, items) & 1)

    def cell_sql(self, item_col: str) -> str:
        """Return a SQL expression that hashes ``item_col`` to a cell index."""
        return self._hash_sql(self.a, self.b, item_col)

    def sign_sql(self, item_col: str) -> str:
        """Return a SQL expression that hashes ``item_col`` to a sign."""
        return f"(1 - 2 * ({self._hash_sql(self.sign_a, self.sign_b, item_col)} & 1))"

    def _hash(self, a: int, b: int, items: np.ndarray) -> np.ndarray:
        return _modulo(
            _modulo(a * _modulo(items, self.prime) + b, self.prime), self.width
        )

    def _hash_sql(self, a: int | str, b: int | str, item_col: str) -> str:
        residue = f"pmod(bigint({item_col}), {self.prime})"
        return f"(int(({a} * {residue} + {b}) % {self.prime}) % {self.width})"


@dataclass(frozen=True)
class SketchSpec:
    """The shape and coefficients of a pair of sketches. Equal specs make sketches mergeable."""

    prime: int
    width: int
    rows: tuple[Coefficients, ...]

    def __post_init__(self):
        require_int("depth", self.depth)
        require_int("width", self.width)
        if require_int("prime", self.prime, 2) > LARGE_PRIME:
            raise ValueError(f"prime must be at most {LARGE_PRIME}, got {self.prime}")
        if not all(0 <= value < self.prime for row in self.rows for value in row):
            raise ValueError(
                "hash coefficients must be non-negative and below the prime"
            )

    @classmethod
    def draw(
        cls, depth: int, width: int, seed: int, prime: int = SMALL_PRIME
    ) -> SketchSpec:
        """Create a spec with independent random coefficients generated from ``seed``."""
        rng = random.Random(seed)
        rows = (
            Coefficients(
                *(rng.randrange(lower_bound, prime) for lower_bound in (1, 0) * 3)
            )
            for _ in range(require_int("depth", depth))
        )
        return cls(prime, width, tuple(rows))

    @classmethod
    def from_json(cls, text: str) -> SketchSpec:
        """Deserialize a spec produced by ``to_json``."""
        data = json.loads(text)
        return cls(
            data["prime"], data["width"], tuple(map(Coefficients._make, data["rows"]))
        )

    def to_json(self) -> str:
        """Serialize the spec to JSON for storage alongside its sketches."""
        return json.dumps({"prime": self.prime, "width": self.width, "rows": self.rows})

    @property
    def depth(self) -> int:
        """The number of rows in each sketch."""
        return len(self.rows)

    def hashes(self, kind: str) -> list[RowHash]:
        """Return the per-row hash functions for the given sketch ``kind``."""
        coefficients = {
            COUNT_MIN: [(row.cm_a, row.cm_b, 0, 0) for row in self.rows],
            COUNT_SKETCH: [
                (row.cs_a, row.cs_b, row.sign_a, row.sign_b) for row in self.rows
            ],
        }
        return [RowHash(self.prime, *row, self.width) for row in coefficients[kind]]


def list_row_hashes(
    specs: Sequence[SketchSpec], kinds: Sequence[str]
) -> list[tuple[dict, RowHash]]:
    """List all row hashes, each labeled with its ``spec_no``, ``sketch`` and ``row_no``."""
    return [
        ({"spec_no": spec_no, "sketch": kind, "row_no": row_no}, row_hash)
        for spec_no, spec in enumerate(specs)
        for kind in kinds
        for row_no, row_hash in enumerate(spec.hashes(kind))
    ]


def structs_sql(records: Iterable[Mapping[str, int | str]]) -> str:
    """Build a SQL array literal with one struct per record."""
    fields = (
        ", ".join(f"{value!r} AS {name}" for name, value in r.items()) for r in records
    )
    return f"array({', '.join(f'struct({struct})' for struct in fields)})"


def _modulo(values: np.ndarray, divisor: int) -> np.ndarray:
    """Return the non-negative remainder using floor division, which NumPy vectorizes, unlike %."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)
