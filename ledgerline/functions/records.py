"""Reading fields of raw feed records held as ``VARIANT``.

Export keys drift between files (``UserId``/``userId``, ``createTime``/
``create_time`` ...) and differ only by case, so a record stays one variant
value and each field is looked up under its list of alternative keys. A
variant keeps JSON types, so numeric 0 and the text ``"0"`` stay apart.

A field takes the value under the first of its keys whose value is truthy:
absent keys, JSON null, numeric 0, false and ``""`` are skipped, ``"0"`` is
not. In a workbook export every header exists on every row and a blank cell
is a null that ends the search with no value.

Resolution runs as a few stacked projections (key types and texts, then
their truthiness, then the picks, then typed values), so every expression
refers to plain columns and the generated code stays small however many
aliases a field has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cleaning import number_text, to_decimal

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_number(kind: Column) -> Column:
    return kind.isin(list(_NUMERIC_TYPES)) | kind.startswith("DECIMAL")


def truthy(kind: Column, text: Column) -> Column:
    """Truthiness of a JSON value from its type name and text.

    Absent keys (no type) and JSON null are false, as are numeric zero,
    false, the empty string and empty arrays and objects.
    """
    return (
        F.when(kind.isNull() | (kind == "VOID"), F.lit(False))
        .when(kind == "STRING", text != "")
        .when(kind == "BOOLEAN", text == "true")
        .when(_is_number(kind), F.coalesce(text.try_cast("double") != 0, F.lit(True)))
        .when(kind.startswith("ARRAY"), text != "[]")
        .when(kind.startswith("OBJECT"), text != "{}")
        .otherwise(F.lit(True))
    )


class KeyResolver:
    """Resolve fields of a variant record column under alternative keys.

    ``add_keys`` extracts every key in one cast of the record to a struct of
    variants (absent keys become SQL NULL, JSON null stays a null variant),
    then keeps for each key only its type name and its text. ``pick`` builds
    the first-truthy choice of type and text from those columns, so the
    conversions that follow never touch the variant again.
    """

    def __init__(self, record_col: str, workbook_col: str):
        self.record_col = record_col
        self.workbook_col = workbook_col
        self.names: dict[str, str] = {}

    def add_keys(self, df: DataFrame, keys) -> DataFrame:
        new = [k for k in dict.fromkeys(keys) if k not in self.names]
        for k in new:
            self.names[k] = f"_k{len(self.names)}"
        struct_type = "struct<" + ",".join(f"`{k}`:variant" for k in new) + ">"
        df = df.select("*", F.try_variant_get(F.col(self.record_col), "$", struct_type).alias("_ks"))
        cols = df.columns
        df = df.select("*", "_ks.*").toDF(*cols, *[self.names[k] for k in new]).drop("_ks")
        parts = []
        for k in new:
            v = F.col(self.names[k])
            parts.append(F.schema_of_variant(v).alias(self.names[k] + "_kind"))
            parts.append(F.try_variant_get(v, "$", "string").alias(self.names[k] + "_txt"))
        df = df.select(*[c for c in df.columns if c not in {self.names[k] for k in new}], *parts)
        wb = F.col(self.workbook_col)
        flags = []
        for k in new:
            n = self.names[k]
            kind, text = F.col(n + "_kind"), F.col(n + "_txt")
            flags.append(truthy(kind, text).alias(n + "_t"))
            flags.append((wb & (kind == "VOID")).alias(n + "_s"))
        return df.select("*", *flags)

    def pick(self, keys: list[str], part: str) -> Column:
        """The ``part`` (``kind`` or ``txt``) of the first truthy key, or NULL."""
        out = None
        for k in keys:
            n = self.names[k]
            take, stop = F.col(n + "_t"), F.col(n + "_s")
            out = F.when(take, F.col(f"{n}_{part}")) if out is None else out.when(take, F.col(f"{n}_{part}"))
            out = out.when(stop, F.lit(None).cast("string"))
        return out

    def drop_keys(self, df: DataFrame) -> DataFrame:
        cols = [c for n in self.names.values() for c in (n + "_kind", n + "_txt", n + "_t", n + "_s")]
        return df.drop(*cols)


def value_text(kind: Column, text: Column) -> Column:
    """Text of a JSON value: strings as they are, numbers without a trailing ``.0``."""
    return (
        F.when(kind.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(kind == "STRING", text)
        .when(_is_number(kind), number_text(text))
        .when(kind == "BOOLEAN", F.when(text == "true", F.lit("True")).otherwise(F.lit("False")))
        .otherwise(text)
    )


def value_decimal(kind: Column, text: Column) -> Column:
    """A number or numeric text as decimal(38,10); NULL otherwise (``nan``, ``1,000``, words)."""
    return F.when((kind == "STRING") | _is_number(kind), to_decimal(text))


def value_time_text(kind: Column, text: Column) -> Column:
    """The text of a string value; times given as numbers are not accepted."""
    return F.when(kind == "STRING", text)


def money_or_zero(dec: Column) -> Column:
    """Money rounded half away from zero to cents; 0 when unusable or out of range."""
    return F.coalesce(dec.try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
