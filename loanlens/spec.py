"""Column roles of the intake table.

A :class:`ColumnSpec` is a plain value handed to operators: which raw column
becomes which clean column, which features are continuous, which are codes with
a set of legal values, which column is the binary target and which columns are
junk to drop.  Operators never hard-code the credit schema; they read it from a
spec built from the ``column_spec`` table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

CONTINUOUS = "continuous"
CODE = "code"
TARGET = "target"
DROP = "drop"


@dataclass(frozen=True)
class ColumnSpec:
    raw_names: tuple[str, ...]
    clean_names: dict[str, str]
    roles: dict[str, str]
    legal_values: dict[str, tuple[float, ...]] = field(default_factory=dict)

    @classmethod
    def from_rows(cls, rows) -> "ColumnSpec":
        rows = sorted(rows, key=lambda r: r["position"])
        raw = tuple(r["raw_name"] for r in rows)
        clean = {r["raw_name"]: r["clean_name"] for r in rows if r["clean_name"]}
        roles = {r["raw_name"]: r["role"] for r in rows}
        legal = {
            r["clean_name"]: tuple(float(v) for v in r["legal_values"])
            for r in rows
            if r["legal_values"] is not None and r["clean_name"]
        }
        return cls(raw, clean, roles, legal)

    @classmethod
    def from_table(cls, df: DataFrame) -> "ColumnSpec":
        """Build from a ``column_spec`` table.  It is a fixed, small table (one
        row per raw column), so collecting it is bounded."""
        cols = ["position", "raw_name", "clean_name", "role", "legal_values"]
        return cls.from_rows([r.asDict() for r in df.select(*cols).collect()])

    def _clean_with_role(self, role: str) -> tuple[str, ...]:
        return tuple(self.clean_names[r] for r in self.raw_names if self.roles[r] == role)

    @property
    def continuous(self) -> tuple[str, ...]:
        return self._clean_with_role(CONTINUOUS)

    @property
    def codes(self) -> tuple[str, ...]:
        return self._clean_with_role(CODE)

    @property
    def code_legal(self) -> dict:
        """Legal values of the coded features only (not the target).  A code
        column whose legal values are not given is not checked."""
        return {c: self.legal_values[c] for c in self.codes if c in self.legal_values}

    @property
    def target(self) -> str:
        (t,) = self._clean_with_role(TARGET)
        return t

    @property
    def raw_target(self) -> str:
        (t,) = (r for r in self.raw_names if self.roles[r] == TARGET)
        return t

    @property
    def features(self) -> tuple[str, ...]:
        """Continuous and code features, in raw column order."""
        return tuple(
            self.clean_names[r] for r in self.raw_names if self.roles[r] in (CONTINUOUS, CODE)
        )

    @property
    def clean_columns(self) -> tuple[str, ...]:
        """Features then target: the columns of a cleaned row."""
        return self.features + (self.target,)

    @property
    def dropped(self) -> tuple[str, ...]:
        return tuple(r for r in self.raw_names if self.roles[r] == DROP)

    @property
    def kept_raw(self) -> tuple[str, ...]:
        return tuple(r for r in self.raw_names if self.roles[r] != DROP)
