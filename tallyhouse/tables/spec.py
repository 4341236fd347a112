"""Table specifications: columns, constraints, defaults, serial id and storage layout."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import Columns, quote
from tallyhouse.errors import SchemaError
from tallyhouse.operators.quality import Check, not_null

# Range ids are clamped to [0, LAST_RANGE], so outliers can't create an unbounded number of partitions.
LAST_RANGE = 2**16


@dataclass(frozen=True)
class Unique:
    """A unique constraint: no two rows may have the same values in all of ``columns``."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """A non-null ``column`` must match the unique ``parent_column`` of a table in the same namespace."""

    name: str
    column: str
    parent: str
    parent_column: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The constrained columns of the child table."""
        return (self.column,)


Rule = Check | Unique | ForeignKey

_RULE_TYPES = {rule_cls.__name__: rule_cls for rule_cls in (Check, Unique, ForeignKey)}


def primary_key(column: str) -> tuple[Rule, Rule]:
    """Return the not-null and unique constraints for a single-column primary key."""
    return not_null(column), Unique(f"{column}_unique", (column,))


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing by ``column`` into ``count`` sorted buckets, so joins on that column don't shuffle the table."""

    column: str
    count: int


@dataclass(frozen=True)
class Ranges:
    """Range partitioning by ``column``, so a change rewrites only the affected partitions.

    Each range spans ``width`` values of an integer column, or ``width`` days of a date or timestamp column.
    """

    column: str
    width: int

    def number(self, df: DataFrame) -> Column:
        """Return an expression for the range id of each row in ``df``."""
        value_expr = quote(self.column)
        if not dict(df.dtypes)[self.column].endswith("int"):
            value_expr = f"unix_date(date({value_expr}))"
        return F.expr(
            f"int(least(greatest({value_expr} DIV {self.width}, 0), {LAST_RANGE}))"
        )


@dataclass(frozen=True)
class TableSpec:
    """A table specification. ``serial`` names the bigint column that is auto-incremented on insert."""

    columns: Columns
    rules: tuple[Rule, ...] = ()
    defaults: Mapping[str, str | int | float | bool] = field(default_factory=dict)
    serial: str | None = None
    buckets: Buckets | None = None
    ranges: Ranges | None = None

    def __post_init__(self) -> None:
        if self.buckets and self.ranges:
            raise SchemaError("a table has either buckets or ranges")
        if len(self.rule_names) < len(self.rules):
            raise SchemaError("two rules have the same name")
        unknown_columns = {
            column for rule in self.rules for column in rule.columns
        } - set(self.columns)
        if unknown_columns:
            raise SchemaError(
                f"rules use unknown columns: {', '.join(sorted(unknown_columns))}"
            )

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a spec from the schema of ``df``, with no constraints."""
        return cls(dict(df.dtypes))

    @property
    def rule_names(self) -> set[str]:
        """The names of the table's constraints."""
        return {rule.name for rule in self.rules}

    @property
    def checks(self) -> list[Check]:
        """The row-level check constraints."""
        return [rule for rule in self.rules if isinstance(rule, Check)]

    @property
    def unique_keys(self) -> list[Unique]:
        """The unique constraints."""
        return [rule for rule in self.rules if isinstance(rule, Unique)]

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        """The foreign key constraints."""
        return [rule for rule in self.rules if isinstance(rule, ForeignKey)]

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's bucketing, if any. Spark skips the shuffle if it already matches."""
        return (
            df.repartition(self.buckets.count, self.buckets.column)
            if self.buckets
            else df
        )

    def to_dict(self) -> dict[str, Any]:
        """Serialize the spec to a JSON-compatible dict."""
        return asdict(self) | {
            "rules": [
                {"kind": type(rule).__name__, **asdict(rule)} for rule in self.rules
            ]
        }

    @classmethod
    def from_dict(cls, spec_dict: Mapping[str, Any]) -> Self:
        """Deserialize a spec from the output of :meth:`to_dict`."""
        rules = tuple(_deserialize_rule(**rule) for rule in spec_dict["rules"])
        layout = {
            name: layout_cls(**spec_dict[name])
            for name, layout_cls in (("buckets", Buckets), ("ranges", Ranges))
            if spec_dict.get(name)
        }
        return cls(**{**spec_dict, "rules": rules, **layout})


def find_referencing_foreign_keys(
    parent: str, specs: Mapping[str, TableSpec]
) -> list[tuple[str, ForeignKey]]:
    """Return a (child table name, foreign key) pair for each foreign key that references the table ``parent``."""
    return [
        (name, key)
        for name, spec in specs.items()
        for key in spec.foreign_keys
        if key.parent == parent
    ]


def _deserialize_rule(kind: str, **fields: Any) -> Rule:
    if "columns" in fields:
        fields["columns"] = tuple(fields["columns"])
    return _RULE_TYPES[kind](**fields)
