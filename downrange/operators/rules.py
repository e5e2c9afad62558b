"""Data quality checks that flag invalid rows for inspection instead of failing the job."""

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct, to_json

from downrange.functions.text import names_where
from downrange.operators.joins import join_lookup, union_all
from downrange.operators.upsert import size_up

_REFERENCE = ["_rule", "_value"]


@dataclass(frozen=True)
class Checks:
    """Named row-level validation rules for one table.

    `key` is the column that identifies a row in the report; foreign key rules need it to be unique.
    Each builder method returns a new `Checks` with the rule added.
    """

    rows: DataFrame
    key: str
    conditions: dict[str, Column] = field(default_factory=dict)
    parents: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def rules(self) -> list[str]:
        """The names of all rules."""
        return [*self.conditions, *self.parents]

    def forbid(self, rule: str, condition: Column) -> "Checks":
        """Add a rule that flags rows where `condition` is true."""
        return replace(self, conditions={**self.conditions, rule: condition})

    def not_null(self, column: str) -> "Checks":
        """Add a not-null rule named `<column>_not_null`."""
        return self.forbid(f"{column}_not_null", col(column).isNull())

    def accepted(self, rule: str, column: str, values: tuple) -> "Checks":
        """Require `column` to hold one of the accepted `values`. Null is a violation."""
        return self.forbid(rule, col(column).isNull() | ~col(column).isin(*values))

    def foreign_key(self, rule: str, column: str, parent_keys: DataFrame) -> "Checks":
        """Require each non-null value of `column` to exist in the single-column `parent_keys`."""
        return replace(self, parents={**self.parents, rule: parent_keys.toDF(column)})

    def violations(self, row_count: Column | None = None) -> DataFrame:
        """Return one row per violation, with `rule_name`, `row_key`, `row_json` and `copies`."""
        invalid_rows = self.rows.withColumn(
            "_rule", explode(names_where(self.conditions))
        )
        if self.parents:
            invalid_rows = invalid_rows.unionByName(self._orphans().drop("_value"))
        row_struct = struct(
            *(name for name in self.rows.columns if not name.startswith("_"))
        )
        return invalid_rows.select(
            col("_rule").alias("rule_name"),
            col(self.key).cast("string").alias("row_key"),
            to_json(row_struct, {"ignoreNullFields": "false", "timeZone": "UTC"}).alias(
                "row_json"
            ),
            (lit(1) if row_count is None else row_count).cast("bigint").alias("copies"),
        )

    def _orphans(self) -> DataFrame:
        """Anti-join distinct foreign key values to their parents, then look up the orphan rows."""
        fk_structs = [
            struct(lit(rule), col(*keys.columns).cast("string"))
            for rule, keys in self.parents.items()
        ]
        parent_values = union_all(
            *(
                keys.select(inline(array(fk_struct)).alias(*_REFERENCE))
                for keys, fk_struct in zip(self.parents.values(), fk_structs)
            )
        )
        child_rows = self.rows.select(
            "*", inline(array(*fk_structs)).alias(*_REFERENCE)
        )
        child_values = child_rows.select(*_REFERENCE).dropna().distinct()
        missing = size_up(
            child_values.join(parent_values.distinct(), _REFERENCE, "anti")
        )
        if missing.is_small:
            return child_rows.join(missing.lookup, _REFERENCE, "semi")
        orphan_keys = join_lookup(
            child_rows.select(self.key, *_REFERENCE), missing.rows, _REFERENCE, "semi"
        )
        return self.rows.join(orphan_keys, self.key)
