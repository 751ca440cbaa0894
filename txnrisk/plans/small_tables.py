"""Size-limited lookup tables inlined as query plan literals, avoiding both a join and a shuffle."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from txnrisk.functions.values import evaluate_once

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SmallTable:
    """Rows sorted in ascending order and stored as JSON, which Spark constant-folds into an array literal."""

    json_rows: Sequence[str]
    schema: StructType

    @classmethod
    def first_rows(cls, df: DataFrame, limit: int) -> "SmallTable":
        rows = (
            df.limit(limit)
            .orderBy(*df.columns)
            .select(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS))
            .collect()
        )
        return cls([json_row for (json_row,) in rows], df.schema.toNullable())

    @classmethod
    def if_at_most(cls, df: DataFrame, max_rows: int) -> "SmallTable | None":
        """Collect `df` into a `SmallTable`, or return None if it has more than `max_rows` rows."""
        table = cls.first_rows(df, max_rows + 1)
        return table if table.size <= max_rows else None

    @property
    def size(self) -> int:
        return len(self.json_rows)

    def values(self, column: str) -> list:
        return [json.loads(json_row).get(column) for json_row in self.json_rows]

    def array(self) -> Column:
        """Return the rows as an array of structs."""
        return _json_rows_to_array(self.json_rows, self.schema)

    def with_count_up_to(
        self, df: DataFrame, output_col: str, search_key: Sequence[Column]
    ) -> DataFrame:
        """Add a column counting this table's rows whose leading columns sort at or before `search_key`.

        This is an unrolled binary search with one projection per step, each resolving one bit of the count.
        A loop written with `F.aggregate` would disable whole-stage code generation.
        """
        key_schema = self.schema[: len(search_key)]
        target = F.struct(
            *(
                value.alias(column)
                for value, column in zip(search_key, key_schema.names, strict=True)
            )
        )
        result = df.withColumns({"_target": target, output_col: F.lit(0)})
        count_prefix = F.col(output_col)
        for bit in reversed(range(self.size.bit_length())):
            midpoints = _json_rows_to_array(
                self.json_rows[2**bit - 1 :: 2 ** (bit + 1)], key_schema
            )
            next_bit = F.when(
                F.get(midpoints, count_prefix) <= F.col("_target"), 1
            ).otherwise(0)
            result = result.withColumn(output_col, count_prefix * 2 + next_bit)
        return result.drop("_target").withColumn(
            output_col, evaluate_once(count_prefix)
        )


def _json_rows_to_array(json_rows: Sequence[str], schema: StructType) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(json_rows)}]"), ArrayType(schema), _LOSSLESS_JSON_OPTIONS
    )
