"""Ridge regression per series and horizon: fit, score, save, backtest.

Objective per group: sum over rows of (label - c - x.b)^2 + alpha * |b|^2,
intercept c unpenalized, features unscaled, nulls imputed by the group's
training medians. The closed form on centred data is

    (Xc'Xc + alpha * I) b = Xc'yc,   c = mean(label) - mean(x).b

Fitting is a map-side combine: each task reduces its imputed rows to one
record of centred moments per group (count, means, p x p Gram matrix), the
shuffle moves only those records, and a grouped step merges them with the
pairwise moment update and solves the p x p system. Scoring is a join of the
feature rows with the one-row-per-group model table and a JVM-side linear
expression -- no Python on the scoring path.

The walk-forward backtest refits at every fold on a growing prefix of one
series; it runs as ``applyInPandas`` over (series, horizon) groups, each a
single series' daily history (bounded by days, not by raw volume), with
the prefix medians and the small solves done in NumPy inside the task.
"""

from __future__ import annotations

import datetime as dt
import json
import warnings
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayline.functions.parse import null_non_finite
from dayline.operators.align import spread
from dayline.operators.medians import checked_exact_median

INTERCEPT = "(intercept)"


def stack_horizons(features: DataFrame, keys: Sequence[str], feats: Sequence[str],
                   horizons: Sequence[int], label_prefix: str = "target_t",
                   require_label: bool = True) -> DataFrame:
    """``(*keys, horizon, date, feats..., label)``: one row per series day and horizon.

    Features are cast to double with NaN and infinities nulled.
    """
    per_h = F.explode(F.array(*[
        F.struct(F.lit(h).cast("int").alias("horizon"), F.col(f"{label_prefix}{h}").cast("double").alias("label"))
        for h in horizons])).alias("_h")
    out = features.select(*keys, "date", *[null_non_finite(F.col(c).cast("double")).alias(c) for c in feats], per_h)
    out = out.select(*keys, "_h.horizon", "date", *feats, "_h.label")
    return out.where(F.col("label").isNotNull()) if require_label else out


def group_medians(stacked: DataFrame, group: Sequence[str], feats: Sequence[str],
                  pooled: bool = False) -> DataFrame:
    """Wide medians ``(*group, m_<feat>...)`` over each group's rows.

    Per-series groups are bounded by the calendar, so ``F.median`` is used;
    pooled groups (all series together) use the bounded-memory two-pass median.
    """
    if not pooled:
        return stacked.groupBy(*group).agg(*[F.median(c).alias(f"m_{c}") for c in feats])
    long = stacked.select(*group, *feats).unpivot(list(group), list(feats), "feature", "value")
    med = checked_exact_median(long, [*group, "feature"])
    wide = med.groupBy(*group).pivot("feature", list(feats)).agg(F.first("median"))
    groups = stacked.select(*group).distinct()
    wide = groups.join(wide, list(group), "left")
    return wide.select(*group, *[F.col(c).alias(f"m_{c}") for c in feats])


def impute(df: DataFrame, medians: DataFrame, group: Sequence[str], feats: Sequence[str]) -> DataFrame:
    joined = df.join(medians, list(group))
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"m_{c}")) for c in feats})


def _partial_schema(stacked: DataFrame, group: Sequence[str]) -> T.StructType:
    arr = T.ArrayType(T.DoubleType())
    return T.StructType([stacked.schema[k] for k in group] + [
        T.StructField("n", T.LongType()), T.StructField("mean_x", arr), T.StructField("mean_y", T.DoubleType()),
        T.StructField("m2", arr), T.StructField("mxy", arr)])


def gram_partials(imputed: DataFrame, group: Sequence[str], feats: Sequence[str]) -> DataFrame:
    """Per Arrow batch and group: count, means and centred cross-products.

    This is the map side of the fit: each task reduces its rows to one small
    record per group (p means, p x p centred Gram matrix, p label products),
    so the shuffle carries O(partitions x groups x p^2) numbers, never rows.
    A feature null on a whole group (median null) enters as 0 and is dropped
    when solving.
    """
    schema = _partial_schema(imputed, group)
    cols = list(feats)

    def partials(batches):
        for pdf in batches:
            out = []
            for key, g in pdf.groupby(list(group), sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                X = np.nan_to_num(g[cols].to_numpy(dtype=float, na_value=np.nan), nan=0.0)
                y = g["label"].to_numpy(dtype=float)
                mx, my = X.mean(axis=0), y.mean()
                Xc, yc = X - mx, y - my
                out.append((*key, len(g), mx.tolist(), float(my), (Xc.T @ Xc).ravel().tolist(),
                            (Xc.T @ yc).tolist()))
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return imputed.select(*group, *cols, "label").mapInPandas(partials, schema)


def merge_partials(parts: pd.DataFrame, p: int) -> tuple[int, np.ndarray, float, np.ndarray, np.ndarray]:
    """Combine partial moments (pairwise update of Chan, Golub and LeVeque)."""
    n, mx, my = 0, np.zeros(p), 0.0
    m2, mxy = np.zeros((p, p)), np.zeros(p)
    for rec in parts.itertuples(index=False):
        nb = int(rec.n)
        mxb, myb = np.asarray(rec.mean_x, float), float(rec.mean_y)
        m2b, mxyb = np.asarray(rec.m2, float).reshape(p, p), np.asarray(rec.mxy, float)
        tot = n + nb
        dx, dy = mxb - mx, myb - my
        w = n * nb / tot
        m2 = m2 + m2b + np.outer(dx, dx) * w
        mxy = mxy + mxyb + dx * dy * w
        mx = mx + dx * nb / tot
        my = my + dy * nb / tot
        n = tot
    return n, mx, my, m2, mxy


def merged_partials(parts: DataFrame, group: Sequence[str], p: int, ways: int = 1000) -> DataFrame:
    """The same moments in at most ``ways`` records per group, each merged by a task of its own."""
    schema = parts.schema

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        n, mx, my, m2, mxy = merge_partials(pdf, p)
        row = (*[pdf[k].iloc[0] for k in group], n, mx.tolist(), my, m2.ravel().tolist(), mxy.tolist())
        return pd.DataFrame([row], columns=schema.names)

    spread = F.pmod(F.xxhash64("mean_x", "mean_y", "n"), F.lit(ways))
    return parts.withColumn("_way", spread).groupBy(*group, "_way").applyInPandas(merge, schema)


def fit_ridge(features: DataFrame, keys: Sequence[str], feats: Sequence[str], horizons: Sequence[int],
              alpha: float = 1.0, pooled: bool = False) -> DataFrame:
    """Fit one ridge model per (*keys, horizon); returns the wide model table.

    Model table: ``(*keys, horizon, n_train, intercept, b_<feat>..., m_<feat>...)``.
    A feature whose median is null (null on every training row) is left out:
    its coefficient is null.
    """
    group = [*keys, "horizon"]
    stacked = stack_horizons(features, keys, feats, horizons)
    med = group_medians(stacked, group, feats, pooled=pooled)
    parts = gram_partials(impute(stacked, med, group, feats), group, feats)
    p = len(feats)
    if pooled:
        parts = merged_partials(parts, group, p)
    schema = T.StructType(
        [stacked.schema[k] for k in group]
        + [T.StructField("n_train", T.LongType()), T.StructField("intercept", T.DoubleType())]
        + [T.StructField(f"b_{c}", T.DoubleType()) for c in feats]
        + [T.StructField(f"m_{c}", T.DoubleType()) for c in feats])
    names = [f.name for f in schema.fields]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        meds = np.array([np.nan if first[f"m_{c}"] is None else first[f"m_{c}"] for c in feats], float)
        idx = np.flatnonzero(~np.isnan(meds))
        n, mx, my, m2, mxy = merge_partials(pdf, p)
        b = np.linalg.solve(m2[np.ix_(idx, idx)] + alpha * np.eye(len(idx)), mxy[idx])
        coefs = np.full(p, np.nan)
        coefs[idx] = b
        row = {k: first[k] for k in group}
        row.update({"n_train": n, "intercept": float(my - mx[idx] @ b)})
        row.update({f"b_{f}": (None if np.isnan(v) else float(v)) for f, v in zip(feats, coefs)})
        row.update({f"m_{f}": (None if np.isnan(v) else float(v)) for f, v in zip(feats, meds)})
        return pd.DataFrame([row], columns=names)

    return parts.join(med, group).groupBy(*group).applyInPandas(solve, schema)


def coefficient_table(model: DataFrame, keys: Sequence[str], feats: Sequence[str]) -> DataFrame:
    """Long coefficients ``(*keys, horizon, feature, coefficient)`` plus the intercept row."""
    long = model.select(*keys, "horizon", F.lit(INTERCEPT).alias("feature"),
                        F.col("intercept").alias("coefficient"))
    coefs = model.select(*keys, "horizon", *[F.col(f"b_{c}").alias(c) for c in feats]).unpivot(
        [*keys, "horizon"], list(feats), "feature", "coefficient").where(F.col("coefficient").isNotNull())
    return long.unionByName(coefs)


def prediction(feats: Sequence[str]):
    """Linear prediction from model columns joined onto feature rows."""
    terms = [F.coalesce(F.col(f"b_{c}") * F.coalesce(null_non_finite(F.col(c).cast("double")), F.col(f"m_{c}")),
                        F.lit(0.0)) for c in feats]
    total = F.col("intercept")
    for t in terms:
        total = total + t
    return total


def score(rows: DataFrame, model: DataFrame, keys: Sequence[str], feats: Sequence[str],
          horizons: Sequence[int] | None = None) -> DataFrame:
    """``(*keys, horizon, date_input, target_date, y_hat)`` for every row and model horizon."""
    joined = rows.join(model, list(keys))
    if horizons is not None:
        joined = joined.where(F.col("horizon").isin(list(horizons)))
    return joined.select(*keys, "horizon", F.col("date").alias("date_input"),
                         F.date_add("date", F.col("horizon")).alias("target_date"),
                         prediction(feats).alias("y_hat"))


def save_model(model: DataFrame, path: str, keys: Sequence[str], feats: Sequence[str], alpha: float,
               extra: dict | None = None) -> str:
    """Store a fitted model table with its medians, feature order and horizons.

    Layout: ``<path>/params`` (Parquet, partitioned by horizon) and
    ``<path>/model.json`` (feature order, keys, alpha, UTC fit time).
    """
    spark = model.sparkSession
    model.write.mode("overwrite").partitionBy("horizon").parquet(f"{path}/params")
    meta = {"kind": "ridge", "keys": list(keys), "features": list(feats), "alpha": alpha,
            "fitted_at": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")}
    meta.update(extra or {})
    _write_text(spark, f"{path}/model.json", json.dumps(meta))
    return path


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    meta = json.loads(_read_text(spark, f"{path}/model.json"))
    params = spark.read.parquet(f"{path}/params")
    cols = [*meta["keys"], "horizon", "n_train", "intercept", *[f"b_{c}" for c in meta["features"]],
            *[f"m_{c}" for c in meta["features"]]]
    return params.select(*cols).withColumn("horizon", F.col("horizon").cast("int")), meta


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first().value


# ------------------------------------------------------------------ backtest

def _ridge_np(X: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, float]:
    xm = X.mean(axis=0)
    ym = y.mean()
    Xc = X - xm
    b = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(X.shape[1]), Xc.T @ (y - ym)) if X.shape[1] else np.zeros(0)
    return b, float(ym - xm @ b)


def walk_forward_ridge(stacked: DataFrame, keys: Sequence[str], feats: Sequence[str], start: int,
                       step: int, alpha: float = 1.0, gap: bool = False) -> DataFrame:
    """Walk-forward ridge backtest per (*keys, horizon).

    Rows r = 0..n-1 by date; fold starts i = start, start+step, ... while
    i < n-1; each fold fits medians and ridge on rows 0..i-1 (``gap=True``:
    rows 0..i-H, so no training label postdates the first test day) and scores
    rows i..min(i+step, n)-1.
    """
    group = [*keys, "horizon"]
    key_fields = [stacked.schema[k] for k in group]
    schema = T.StructType(key_fields + [
        T.StructField("date_input", T.DateType()), T.StructField("target_date", T.DateType()),
        T.StructField("y_true", T.DoubleType()), T.StructField("y_hat", T.DoubleType())])
    cols = list(feats)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date").reset_index(drop=True)
        n = len(pdf)
        horizon = int(pdf["horizon"].iloc[0])
        X = pdf[cols].to_numpy(dtype=float, na_value=np.nan)
        y = pdf["label"].to_numpy(dtype=float)
        out_idx, preds = [], []
        for i in range(start, n - 1, step):
            end = i - horizon + 1 if gap else i
            if end <= 0:
                continue
            Xt = X[:end]
            with np.errstate(all="ignore"), warnings.catch_warnings():
                warnings.simplefilter("ignore", RuntimeWarning)
                med = np.nanmedian(Xt, axis=0)
            use = ~np.isnan(med)
            Xi = np.where(np.isnan(Xt), med, Xt)[:, use]
            b, c = _ridge_np(Xi, y[:end], alpha)
            test = slice(i, min(i + step, n))
            Xs = np.where(np.isnan(X[test]), med, X[test])[:, use]
            preds.extend((Xs @ b + c).tolist())
            out_idx.extend(range(test.start, test.stop))
        if not out_idx:  # too short a history for a single fold
            return pd.DataFrame(columns=[f.name for f in schema.fields], dtype=object)
        res = pdf.loc[out_idx, group + ["date"]].copy()
        res["target_date"] = [d + dt.timedelta(days=horizon) for d in res["date"]]
        res["y_true"] = y[out_idx]
        res["y_hat"] = preds
        res = res.rename(columns={"date": "date_input"})
        return res[[f.name for f in schema.fields]]

    return spread(stacked, *group).groupBy(*group).applyInPandas(run, schema)
