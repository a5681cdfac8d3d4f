"""Expert weight files: ``{"regime": {"expert": weight}}`` JSON versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from barwise.sources.messages import is_json_object

# A weight table has one row per version, regime and expert; versions are
# few (they are written by hand or by an offline job), so the lookups below
# broadcast it up to this many rows.
MAX_WEIGHT_VERSIONS = 100_000

WEIGHT_SCHEMA = "map<string,map<string,double>>"


def parse_weight_files(files: DataFrame) -> DataFrame:
    """``(version_id, written_at, regime_id, expert_id, weight)`` rows.

    A body that is empty, cut off, not JSON, not an object of objects, or
    ``{}`` gives no rows. Regime keys become integers (other keys are
    dropped); expert ids keep their case.
    """
    parsed = files.select(
        "version_id",
        "written_at",
        F.from_json(F.col("body"), WEIGHT_SCHEMA, {"mode": "PERMISSIVE"}).alias("m"),
        is_json_object(F.col("body")).alias("_valid"),
    ).filter(F.col("_valid") & F.col("m").isNotNull())
    regimes = parsed.select(
        "version_id", "written_at", F.explode(F.col("m")).alias("regime_key", "experts")
    ).filter(F.col("experts").isNotNull())
    rows = regimes.select(
        "version_id",
        "written_at",
        F.col("regime_key").try_cast("int").alias("regime_id"),
        F.explode(F.col("experts")).alias("expert_id", "weight"),
    )
    return rows.filter(F.col("regime_id").isNotNull() & F.col("weight").isNotNull()).select(
        F.col("version_id").cast("long"),
        "written_at",
        F.col("regime_id").cast("int"),
        "expert_id",
        F.col("weight").cast("double"),
    )


def write_weight_version(weights: DataFrame, path: str, version_id: int) -> None:
    """Adds ``(regime_id, expert_id, weight)`` rows as a new version of the weight file.

    The version is one row in one new file, which appears at once when it is
    complete; until then the version before it holds.
    """
    experts = weights.groupBy(F.col("regime_id").cast("string").alias("regime")).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("expert_id", "weight")))).alias("experts")
    )
    body = F.to_json(F.map_from_entries(F.collect_list(F.struct("regime", "experts"))))
    version = experts.agg(body.alias("body")).select(F.lit(version_id).cast("long").alias("version_id"), F.current_timestamp().alias("written_at"), "body")
    version.coalesce(1).write.mode("append").parquet(path)


def version_intervals(weights: DataFrame) -> DataFrame:
    """``(version_id, valid_from, valid_to)``: each valid, non-empty version is
    in force from its ``written_at`` until the next one is written."""
    versions = weights.select("version_id", "written_at").distinct()
    w = Window.orderBy("written_at", "version_id")
    return versions.select(
        "version_id",
        F.col("written_at").alias("valid_from"),
        F.lead("written_at").over(w).alias("valid_to"),
    )


def broadcast_if_small(df: DataFrame, limit: int) -> DataFrame:
    """Broadcast a table of at most ``limit`` rows; a larger one is joined by key."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


MAX_VERSION_DAYS = 100_000


def attach_version(df: DataFrame, weights: DataFrame, time_col: str = "ts") -> DataFrame:
    """Adds ``version_id``: the weight version in force at ``time_col`` (the
    latest valid version written at or before it), null when none.

    Each version interval is expanded to the UTC days it covers (a small
    table: days spanned plus versions). Rows join
    it on their day, clamped to the covered range, and keep the interval that
    contains their time, so each row meets only the versions of its day.
    """
    intervals = version_intervals(weights)
    bounds = intervals.agg(F.min(F.to_date("valid_from")), F.max(F.to_date("valid_from"))).first()
    if bounds[0] is None:
        return df.withColumn("version_id", F.lit(None).cast("long"))
    first_day, last_day = bounds
    days = intervals.select(
        F.col("version_id").alias("_wv_version"),
        F.col("valid_from").alias("_wv_from"),
        F.col("valid_to").alias("_wv_to"),
        F.explode(
            F.sequence(
                F.to_date("valid_from"),
                F.greatest(F.to_date("valid_from"), F.least(F.coalesce(F.to_date("valid_to"), F.lit(last_day)), F.lit(last_day))),
            )
        ).alias("_wv_day"),
    )
    days = broadcast_if_small(days, MAX_VERSION_DAYS)
    t = F.col(time_col)
    day = F.least(F.greatest(F.to_date(t), F.lit(first_day)), F.lit(last_day))
    keyed = df.withColumn("_row_day", day)
    cond = (
        (F.col("_row_day") == F.col("_wv_day"))
        & (t >= F.col("_wv_from"))
        & (F.col("_wv_to").isNull() | (t < F.col("_wv_to")))
    )
    return keyed.join(days, cond, "left").select(
        *[F.col(f"`{c}`") for c in df.columns], F.col("_wv_version").alias("version_id")
    )


def weight_columns(weights: DataFrame, experts: list[str]) -> DataFrame:
    """``(version_id, regime_id, w_<expert>...)``: one row per version and
    regime with a weight per expert (null when that version lacks it)."""
    return (
        weights.filter(F.col("expert_id").isin(experts))
        .groupBy("version_id", "regime_id")
        .pivot("expert_id", experts)
        .agg(F.first("weight"))
        .select("version_id", "regime_id", *[F.col(e).alias(f"w_{e}") for e in experts])
    )


def attach_weights(
    df: DataFrame,
    weights: DataFrame,
    experts: list[str],
    time_col: str = "ts",
    regime_col: str = "regime_id",
) -> DataFrame:
    """Adds ``w_<expert>`` columns: the weight in force at each row's time for
    its regime, 1.0 when missing or when no version applies."""
    with_version = attach_version(df, weights, time_col)
    table = broadcast_if_small(weight_columns(weights, experts), MAX_WEIGHT_VERSIONS)
    table = table.select(
        F.col("version_id").alias("_wt_version"),
        F.col("regime_id").alias("_wt_regime"),
        *[F.col(f"w_{e}").alias(f"_wt_{e}") for e in experts],
    )
    joined = with_version.join(
        table,
        (F.col("version_id") == F.col("_wt_version")) & (F.col(regime_col) == F.col("_wt_regime")),
        "left",
    )
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[F.coalesce(F.col(f"_wt_{e}"), F.lit(1.0)).alias(f"w_{e}") for e in experts],
    )
