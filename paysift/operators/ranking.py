"""Exact ranks, order statistics and running sums without a global window.

An unpartitioned window or a full sort to one task does not scale, so these
helpers narrow down with bounded bucket counts instead:

* `kth_by_hash` finds the k-th row of a hash order by counting rows per hash
  prefix (at most 4,096 buckets a pass) until few candidates are left.
* `order_statistics` finds exact k-th smallest values by counting rows per
  equal-width value bin inside a shrinking range.
* `running_totals` gives in-order positions and running sums per group by
  totalling quantile buckets, turning those few totals into offsets and
  running the window inside each bucket only.

Only the bucket tables, whose size is fixed by the bucket count, reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_DIGITS = 4            # hex digits of the buckets of hash_positions: 65,536
NARROWING_DIGITS = 3         # hex digits per narrowing pass of kth_by_hash: 4,096 buckets
BROADCAST_ROWS = 100_000     # largest small side broadcast after a count
FINAL_CANDIDATES = 2_000     # rows ranked by a top-k at the end, which the driver merges
VALUE_BINS = 1024            # bins per narrowing pass of order_statistics


def kth_by_hash(df: DataFrame, hash_col: str, id_col: str, k: int,
                total: int | None = None) -> tuple[str, int] | None:
    """The (hash, id) pair of the k-th row (1-based) in (hash, id) order.

    None when k is 0; ValueError when k exceeds the row count.
    """
    if k <= 0:
        return None
    base = df.select(hash_col, id_col)
    n = base.count() if total is None else total
    if k > n:
        raise ValueError(f"k={k} exceeds the {n} rows available")
    prefix, rank, cand = "", k, n
    while cand > FINAL_CANDIDATES and len(prefix) < 32:
        scope = base.where(F.col(hash_col).startswith(prefix)) if prefix else base
        start = len(prefix) + 1
        counts = (scope.groupBy(F.substring(hash_col, start, NARROWING_DIGITS).alias("b"))
                  .count().collect())
        before = 0
        for row in sorted(counts, key=lambda r: r["b"]):
            if before + row["count"] >= rank:
                prefix, rank, cand = prefix + row["b"], rank - before, row["count"]
                break
            before += row["count"]
    scope = base.where(F.col(hash_col).startswith(prefix)) if prefix else base
    row = (scope.orderBy(hash_col, id_col).offset(rank - 1).limit(1).collect())[0]
    return row[hash_col], row[id_col]


def within_first(hash_col: str, id_col: str, cut: tuple[str, int] | None) -> Column:
    """True for rows at or before the cut in (hash, id) order."""
    if cut is None:
        return F.lit(False)
    h, i = cut
    return (F.col(hash_col) < F.lit(h)) | ((F.col(hash_col) == F.lit(h)) & (F.col(id_col) <= F.lit(i)))


def order_statistics(long_df: DataFrame, group_col: str, value_col: str,
                     targets: list[tuple[str, int]]) -> dict[tuple[str, int], float]:
    """Exact k-th smallest value (1-based k) for each (group, k) target.

    long_df holds (group, value) rows with non-null values.  Each pass joins
    the rows to the small table of open value ranges (targets sharing a range
    share it) and counts them per bin of the range; the bin holding rank k
    becomes the target's next range.  A range narrowed to one value is the
    answer.
    """
    spark = long_df.sparkSession
    if not targets:
        return {}
    bounds = {r[group_col]: (r["lo"], r["hi"]) for r in
              long_df.groupBy(group_col).agg(F.min(value_col).alias("lo"),
                                            F.max(value_col).alias("hi")).collect()}
    state = {}
    for tid, (g, k) in enumerate(targets):
        lo, hi = bounds[g]
        state[tid] = {"g": g, "k": k, "lo": lo, "hi": hi, "r": k, "done": lo if lo == hi else None}
    for _ in range(80):
        open_ids = [t for t, s in state.items() if s["done"] is None]
        if not open_ids:
            break
        # Targets whose ranges coincide share one histogram.
        ranges: dict[tuple, int] = {}
        for t in open_ids:
            ranges.setdefault((state[t]["g"], float(state[t]["lo"]), float(state[t]["hi"])), len(ranges))
        tgt = spark.createDataFrame([(rid, g, lo, hi) for (g, lo, hi), rid in ranges.items()],
                                    f"rid int, {group_col} string, lo double, hi double")
        v = F.col(value_col)
        width = F.col("hi") - F.col("lo")
        raw_bin = F.floor((v - F.col("lo")) / width * F.lit(VALUE_BINS))
        rows = (long_df.join(F.broadcast(tgt), group_col)
                .where((v >= F.col("lo")) & (v <= F.col("hi")))
                .withColumn("bin", F.least(F.greatest(raw_bin, F.lit(0)), F.lit(VALUE_BINS - 1)))
                .groupBy("rid", "bin")
                .agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("vmin"), F.max(v).alias("vmax"))
                .collect())
        per = {}
        for row in rows:
            per.setdefault(row["rid"], []).append(row)
        for t in open_ids:
            s = state[t]
            rid = ranges[(s["g"], float(s["lo"]), float(s["hi"]))]
            before = 0
            for row in sorted(per.get(rid, []), key=lambda r: r["bin"]):
                if before + row["n"] >= s["r"]:
                    s["r"] -= before
                    s["lo"], s["hi"] = row["vmin"], row["vmax"]
                    if row["vmin"] == row["vmax"]:
                        s["done"] = row["vmin"]
                    break
                before += row["n"]
            else:
                raise RuntimeError("rank not found while narrowing")
    for t, s in state.items():
        if s["done"] is None:
            rows = (long_df.where((F.col(group_col) == s["g"]) & (F.col(value_col) >= s["lo"])
                                  & (F.col(value_col) <= s["hi"]))
                    .orderBy(value_col).offset(s["r"] - 1).limit(1).collect())
            s["done"] = rows[0][value_col]
    return {targets[t]: s["done"] for t, s in state.items()}


def interpolated_quantiles(long_df: DataFrame, group_col: str, value_col: str,
                           counts: dict[str, int], probs: list[float]) -> dict[tuple[str, float], float]:
    """Interpolated quantiles of the values of each group."""
    return interpolated(counts, probs, lambda targets: order_statistics(long_df, group_col, value_col, targets))


def interpolated(counts: dict[str, int], probs: list[float],
                 select: Callable[[list[tuple[str, int]]], dict[tuple[str, int], float]]) -> dict[tuple[str, float], float]:
    """Quantiles by linear interpolation between order statistics: with n
    sorted values v0..v(n-1), the q-quantile sits at position (n-1)q.  select
    finds the k-th smallest value for each (group, k)."""
    needed = set()
    for g, n in counts.items():
        if n <= 0:
            continue
        for q in probs:
            pos = (n - 1) * q
            needed.add((g, math.floor(pos) + 1))
            needed.add((g, math.ceil(pos) + 1))
    stats = select(sorted(needed))
    out = {}
    for g, n in counts.items():
        for q in probs:
            if n <= 0:
                out[(g, q)] = None
                continue
            pos = (n - 1) * q
            lo_v, hi_v = stats[(g, math.floor(pos) + 1)], stats[(g, math.ceil(pos) + 1)]
            frac = pos - math.floor(pos)
            out[(g, q)] = lo_v + (hi_v - lo_v) * frac if frac else lo_v
    return out


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """df marked for broadcast when a count shows it has at most max_rows
    rows; otherwise left to a shuffle join (and AQE's skew handling)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def quantile_buckets(df: DataFrame, part_cols: list[str], order_col: str,
                     n_buckets: int = 256, accuracy: int = 10_000) -> DataFrame:
    """Adds `_bucket`: the approximate-quantile bucket of order_col within its
    partition.  Buckets are contiguous in order_col, so they can carry offsets."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = (df.groupBy(*part_cols)
              .agg(F.percentile_approx(order_col, probs, accuracy).alias("_bounds")))
    x = F.col(order_col)
    return (df.join(small_side(bounds), part_cols, "left")
              .withColumn("_bucket", F.size(F.array_distinct(
                  F.filter("_bounds", lambda b: b < x))))
              .drop("_bounds"))


def running_totals(df: DataFrame, part_cols: list[str], order_col: str,
                   sum_cols: list[str], descending: bool = True,
                   n_buckets: int = 256, position_col: str = "pos") -> DataFrame:
    """Adds `position_col` (1-based position by order_col within the partition; order_col
    must be unique per partition) and `cum_<c>` (inclusive running sum) for
    each sum column, in ascending or descending order."""
    b = quantile_buckets(df, part_cols, order_col, n_buckets)
    tot = b.groupBy(*part_cols, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    prior = Window.partitionBy(*part_cols).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = tot.select(
        *part_cols, "_bucket",
        F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{c}").over(prior), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])
    row_order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inner = Window.partitionBy(*part_cols, "_bucket").orderBy(row_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = b.join(small_side(offsets), [*part_cols, "_bucket"])
    out = out.withColumn(position_col, (F.row_number().over(
        Window.partitionBy(*part_cols, "_bucket").orderBy(row_order)) + F.col("_off_n")).cast("int"))
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(inner) + F.col(f"_off_{c}"))
    return out.drop("_bucket", "_off_n", *[f"_off_{c}" for c in sum_cols])


def hash_positions(df: DataFrame, hash_col: str, id_col: str) -> DataFrame:
    """Adds `pos`, the 1-based position in (hash, id) order, by offsets of
    16-bit hash-prefix buckets (hashes are uniform, so buckets are even)."""
    b = df.withColumn("_bucket", F.substring(hash_col, 1, PREFIX_DIGITS))
    prior = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .select("_bucket", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off")))
    w = Window.partitionBy("_bucket").orderBy(hash_col, id_col)
    # At most 65,536 offset rows, whatever the input size.
    return (b.join(F.broadcast(offsets), "_bucket")
             .withColumn("pos", (F.row_number().over(w) + F.col("_off")).cast("int"))
             .drop("_bucket", "_off"))
