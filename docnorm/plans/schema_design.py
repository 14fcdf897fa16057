"""What the design of the target database needs to know: which fields refer to which, how large each column is, and which columns identify a row."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, TimestampType

from docnorm.mappings import COLLECTIONS
from docnorm.operators.normalize import normalize
from docnorm.plans import catalog
from docnorm.session import checkpoint_root

# References ------------------------------------------------------------------------------------


def _texts(get: Callable[[str], Column], struct: StructType, path: str, outer: Column, names: list[str]) -> Column:
    """An array of ``(field, value, owner)`` of all texts inside an object; appends the fields' names to ``names``."""
    owner = F.coalesce(get("id"), outer) if "id" in struct.fieldNames() else outer
    own, parts = [], []
    for f in struct.fields:
        value, name, kind = get(f.name), f"{path}.{f.name}", f.dataType
        if isinstance(kind, StringType):
            own.append(F.struct(F.lit(len(names)).alias("field"), value.alias("value"), owner.alias("owner")))
            names.append(name)
        elif isinstance(kind, StructType):
            parts.append(_texts(value.getField, kind, name, owner, names))
        elif isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
            inner = F.transform(value, lambda x: _texts(x.getField, kind.elementType, name, owner, names))
            parts.append(F.coalesce(F.flatten(inner), F.array().cast("array<struct<field:int,value:string,owner:string>>")))
    return F.concat(F.array(*own), *parts)


def text_values(collections: dict[str, DataFrame]) -> tuple[DataFrame, list[str]]:
    """Every text of the collections as ``field, value, owner``, and the names that the numbers in ``field`` stand for.

    ``owner`` is the id of the innermost object around the text that has one.
    """
    names: list[str] = []
    found = [
        docs.select(F.explode(_texts(F.col, docs.schema, name, F.lit(None).cast("string"), names)).alias("t")).select("t.*").where("value IS NOT NULL")
        for name, docs in collections.items()
    ]
    return reduce(DataFrame.unionAll, found), names


def references_between(collections: dict[str, DataFrame], least_single: int = 95, least_found: int = 80) -> DataFrame:
    """Pairs of text fields of which the second seems to identify what the first refers to.

    A field can be a target when at least ``least_single`` percent of its distinct values
    occur in one object only.  It is a reference's target when it holds at least
    ``least_found`` percent of the other field's distinct values.  Values are compared exactly.

    All fields are compared at once: each value is reduced to the set of fields that hold it,
    and equal sets are counted, so that pairs are formed from a few sets instead of values.
    """
    values, names = text_values(collections)
    spark = values.sparkSession
    owned = values.groupBy("field", "value").agg((F.min("owner") == F.max("owner")).alias("single"))
    fields = owned.groupBy("value").agg(F.sort_array(F.collect_list(F.struct("field", "single"))).alias("fields"))
    checkpoint_root(spark)
    sets = fields.groupBy("fields").agg(F.count("*").alias("n")).checkpoint()
    each = sets.select("n", "fields", F.inline("fields"))
    sizes = each.groupBy("field").agg(F.sum("n").alias("field_values"), F.sum(F.when(F.col("single"), F.col("n")).otherwise(0)).alias("singles"))
    targets = sizes.where(F.col("singles") * 100 >= F.col("field_values") * least_single).select(F.col("field").alias("target"))
    both = each.select("field", "n", F.explode("fields.field").alias("target")).where("field <> target")
    found = both.groupBy("field", "target").agg(F.sum("n").alias("found")).join(targets, "target").join(sizes, "field")
    name = lambda number: F.element_at(F.array(*map(F.lit, names)), F.col(number) + 1).alias(number)
    return found.where(F.col("found") * 100 >= F.col("field_values") * least_found).select(
        name("field"), name("target"), "field_values", "found", (F.col("found") / F.col("field_values")).alias("coverage")
    )


def discover_references(spark: SparkSession, root: str) -> DataFrame:
    """Fields of all collections whose values another field identifies, found without being told."""
    return references_between({name: catalog.load(spark, root, name) for name in COLLECTIONS})


# Column sizes ----------------------------------------------------------------------------------


def _column_values(table: str, df: DataFrame) -> DataFrame:
    """``table_name, place, value, characters`` of every value; ``value`` tells different values apart."""
    def entry(i: int) -> Column:
        c, kind = F.col(f"`{df.columns[i]}`"), df.schema[i].dataType
        length = F.length(c) if isinstance(kind, StringType) else F.lit(None).cast("int")
        text = (F.unix_micros(c) if isinstance(kind, TimestampType) else c).cast("string")
        # Long texts travel as their digest, which no short text can equal.
        return F.struct(F.lit(i).alias("place"), F.when(F.length(text) > 64, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text).alias("value"), length.alias("characters"))

    return df.select(F.lit(table).alias("table_name"), F.inline(F.array(*(entry(i) for i in range(len(df.columns))))))


def column_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, type, rows, nulls, distinct_values, max_characters`` of every column of some flat tables.

    Equal values are counted where they are read, before they meet those of other tasks.
    """
    spark = next(iter(tables.values())).sparkSession
    values = reduce(DataFrame.unionAll, [_column_values(name, df) for name, df in tables.items()])
    counted = values.groupBy("table_name", "place", "value").agg(F.count("*").alias("n"), F.max("characters").alias("characters"))
    sizes = counted.groupBy("table_name", "place").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.max("characters").alias("max_characters"),
    )
    columns = [(t, i, f.name, f.dataType.simpleString()) for t, df in tables.items() for i, f in enumerate(df.schema.fields)]
    named = spark.createDataFrame(columns, "table_name STRING, place INT, column_name STRING, type STRING")
    return named.join(sizes, ["table_name", "place"], "left").na.fill(0, ["rows", "nulls", "distinct_values"]).select(
        "table_name", "column_name", "type", "rows", "nulls", "distinct_values", "max_characters"
    )


def target_column_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, distinct values and longest text of every column of the 26 destination tables, before they are created."""
    return column_sizes({
        table: df for name, collection in COLLECTIONS.items() for table, df in normalize(catalog.load(spark, root, name), collection.mapping).items()
    })


# Keys ------------------------------------------------------------------------------------------


def _judged(tables: dict[str, DataFrame], candidates: list[tuple[str, tuple[str, ...]]]) -> dict[tuple[str, tuple[str, ...]], bool]:
    """Whether each of the ``(table, columns)`` identifies the rows of its table; those of empty tables are left out."""
    parts = []
    for name, df in tables.items():
        columns = {c: F.col(f"`{c}`") for c in df.columns}
        tried = [(i, [columns[c] for c in key]) for i, (table, key) in enumerate(candidates) if table == name]
        if tried:
            row = F.xxhash64(*columns.values(), *(c.isNull() for c in columns.values()))
            blank = lambda key: reduce(Column.__or__, [c.isNull() for c in key])
            entries = [
                F.struct(F.lit(i).alias("candidate"), F.xxhash64(*key).alias("a"), F.xxhash64(F.lit(1), *key).alias("b"), blank(key).alias("blank"))
                for i, key in tried
            ]
            parts.append(df.select(row.alias("row"), F.inline(F.array(*entries))))
    if not parts:
        return {}
    values = reduce(DataFrame.unionAll, parts).groupBy("candidate", "a", "b").agg(
        ((F.min("row") == F.max("row")) & ~F.bool_or("blank")).alias("single")
    )
    return {candidates[r.candidate]: r.single for r in values.groupBy("candidate").agg(F.bool_and("single").alias("single")).collect()}


def minimal_keys(tables: dict[str, DataFrame], most: int = 2, first_rows: int = 1000) -> DataFrame:
    """``table_name, key_columns``: the smallest sets of up to ``most`` columns that identify the rows of flat tables.

    Key columns are never null, and rows with the same key are copies of each other.  No
    part of a key is a key itself.  An empty table has no keys.

    Sets of one size are tried at once.  Most of them already fail on ``first_rows`` rows, so
    that only the few others are tried on all rows.
    """
    spark = next(iter(tables.values())).sparkSession
    few = {name: df.limit(first_rows) for name, df in tables.items()}
    keys: list[tuple[str, tuple[str, ...]]] = []
    for size in range(1, most + 1):
        known = {name: [set(key) for table, key in keys if table == name] for name in tables}
        candidates = [
            (name, key) for name, df in tables.items() for key in combinations(df.columns, size) if not any(k <= set(key) for k in known[name])
        ]
        hopeful = [c for c, single in _judged(few, candidates).items() if single]
        keys += [c for c, single in _judged(tables, hopeful).items() if single]
    return spark.createDataFrame([(table, list(key)) for table, key in keys], "table_name STRING, key_columns ARRAY<STRING>")


def discover_keys(spark: SparkSession, root: str) -> DataFrame:
    """Columns, or pairs of columns, that could be the primary key of each destination table."""
    return minimal_keys({
        table: df for name, collection in COLLECTIONS.items() for table, df in normalize(catalog.load(spark, root, name), collection.mapping).items()
    })
