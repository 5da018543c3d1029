"""General table operators: joins with clash suffixes and null-safe keys, keep-first/last per key,
mixed aggregates, pattern recodes, casts and time slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_with_suffixes(left: DataFrame, right: DataFrame, on: list[str], how: str = "left",
                       suffixes: tuple[str, str] = ("_left", "_right"), null_safe: bool = False) -> DataFrame:
    """Join on `on`; other columns present on both sides get `_left` / `_right`. With `null_safe`,
    null keys match each other (as a pandas merge does)."""
    clash = (set(left.columns) & set(right.columns)) - set(on)
    l = left.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns])
    r = right.select(*[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c).alias(f"__r_{c}") if c in on
                       else F.col(c) for c in right.columns])
    cond = None
    for k in on:
        e = l[k].eqNullSafe(r[f"__r_{k}"]) if null_safe else (l[k] == r[f"__r_{k}"])
        cond = e if cond is None else cond & e
    j = l.join(r, cond, how)
    keys = [F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) if how in ("full", "outer", "right") else F.col(k) for k in on]
    rest = [c for c in j.columns if c not in on and not c.startswith("__r_")]
    return j.select(*keys, *rest)


def full_join_prefer(left: DataFrame, right: DataFrame, on: list[str], prefer: str = "left") -> DataFrame:
    """Full outer join where each shared column takes the preferred side's value when it has one."""
    shared = [c for c in left.columns if c in right.columns and c not in on]
    j = left.alias("l").join(right.alias("r"), on, "full")
    first, second = ("l", "r") if prefer == "left" else ("r", "l")
    return j.select(*on, *[F.coalesce(F.col(f"{first}.{c}"), F.col(f"{second}.{c}")).alias(c) for c in shared],
                    *[F.col(f"l.{c}") for c in left.columns if c not in on and c not in shared],
                    *[F.col(f"r.{c}") for c in right.columns if c not in on and c not in shared])


def expand_grid(df: DataFrame, key: str, values: list, name: str) -> DataFrame:
    """Every distinct `key` paired with every value of a fixed list (e.g. student x expected part):
    a generator over a literal array, not a join."""
    return df.select(key).distinct().select(key, F.explode(F.array(*[F.lit(v) for v in values])).alias(name))


def keep_per_key(df: DataFrame, keys: list[str], order: list[str], last: bool = True) -> DataFrame:
    """The first or last row per key in `order` (which must break ties), as one grouped aggregate
    with map-side partial aggregation; `dropDuplicates` would keep an arbitrary row."""
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    return df.groupBy(*keys).agg(pick(F.struct(*rest), F.struct(*order)).alias("_row")).select(*keys, "_row.*")


def aggregate_mixed(df: DataFrame, key: list[str], join: dict[str, str] | None = None, distinct_join: list[str] = (),
                    first: dict[str, str] | None = None, total: list[str] = (), order: str | None = None) -> DataFrame:
    """Per key: comma-joined values (ordered; optionally distinct), the first value by `order`, sums."""
    aggs = []
    for c, sep in (join or {}).items():
        values = F.array_distinct(F.collect_list(c)) if c in distinct_join else F.collect_list(c)
        aggs.append(F.array_join(F.array_sort(values), sep).alias(c))
    for c, by in (first or {}).items():
        aggs.append(F.min_by(c, by).alias(c))
    aggs += [F.sum(c).alias(c) for c in total]
    return df.groupBy(*key).agg(*aggs)


def recode_by_pattern(df: DataFrame, source: str, target: str, patterns: list[str], value: str) -> DataFrame:
    """Set `target` to `value` where `source` matches any of the unanchored patterns."""
    rx = "|".join(f"(?:{p})" for p in patterns)
    return df.withColumn(target, F.when(F.col(source).rlike(rx), F.lit(value)).otherwise(F.col(target)))


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast listed columns; values that do not convert become null instead of failing the job.
    Integers written with a fraction ('1.0') go through a decimal first."""
    out = {}
    for c, t in types.items():
        col = F.col(c)
        if t in ("int", "bigint", "smallint"):
            col = col.try_cast("decimal(38,10)").try_cast(t)
        else:
            col = col.try_cast(t)
        out[c] = col
    return df.withColumns(out)


def time_slices(start_ms, end_ms, step: str = "1 hour") -> Column:
    """Slice boundaries from start to end (epoch ms) every `step`, as an array of epoch ms."""
    seq = F.sequence(F.timestamp_millis(start_ms), F.timestamp_millis(end_ms), F.expr(f"INTERVAL {step}"))
    return F.transform(seq, lambda t: F.unix_millis(t))
