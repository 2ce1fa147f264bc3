"""Column roles of a claim table and the numbering of its features.

A claim row holds an id, categorical columns, continuous columns and a label. Features
carry a *global id*: categorical columns first, numbered from 0 in column order, then the
continuous columns. Within its group a feature also has a *group index* from 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    id: str
    categorical: tuple[str, ...]
    continuous: tuple[str, ...]
    label: str
    sep: str = ";"
    # Global ids excluded from the default search pool.
    excluded_ids: tuple[int, ...] = field(default=())

    @property
    def n_cat(self) -> int:
        return len(self.categorical)

    @property
    def n_cont(self) -> int:
        return len(self.continuous)

    @property
    def width(self) -> int:
        """Number of features (categorical plus continuous)."""
        return self.n_cat + self.n_cont

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.continuous

    @property
    def columns(self) -> tuple[str, ...]:
        label = (self.label,) if self.label else ()
        return (self.id,) + self.categorical + self.continuous + label

    @property
    def header(self) -> str:
        """The header line of a delivery file."""
        return self.sep.join(self.columns)

    def feature_id(self, name: str) -> int:
        return self.features.index(name)

    def feature_name(self, fid: int) -> str:
        return self.features[fid]

    @property
    def pool(self) -> tuple[int, ...]:
        """Default search pool: all global ids without the excluded ones."""
        ex = set(self.excluded_ids)
        return tuple(i for i in range(self.width) if i not in ex)

    def ddl(self, with_label: bool = True) -> str:
        parts = [f"{self.id} BIGINT"]
        parts += [f"{c} STRING" for c in self.categorical]
        parts += [f"{c} DOUBLE" for c in self.continuous]
        if with_label:
            parts.append(f"{self.label} DOUBLE")
        return ", ".join(parts)


def claims_spec(n_cat: int = 116, n_cont: int = 14) -> TableSpec:
    """The claim table layout: id, cat1..catN, cont1..contM, loss.

    cat2..cat8 and cat96 (global ids 1..7 and 95) are left out of the default search pool,
    as the default search pool does.
    """
    excluded = tuple(i for i in (1, 2, 3, 4, 5, 6, 7, 95) if i < n_cat)
    return TableSpec(
        id="id",
        categorical=tuple(f"cat{k}" for k in range(1, n_cat + 1)),
        continuous=tuple(f"cont{k}" for k in range(1, n_cont + 1)),
        label="loss",
        excluded_ids=excluded,
    )


CLAIMS = claims_spec()
