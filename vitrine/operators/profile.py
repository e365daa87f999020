"""Diagnostics of a sales load: column profile, copies, statistics and a preview."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.ordering import null_positions, with_start_positions
from vitrine.schema import DESCRIBED_MEASURES

QUARTILES = (0.25, 0.5, 0.75)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: name, position, Spark type, non-null count, row count.

    One aggregate computes every count; NaN counts as a value.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_linhas"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("coluna"), F.lit(i + 1).alias("posicao"),
                 F.lit(f.dataType.simpleString()).alias("tipo"),
                 F.col(f"_c{i}").alias("nao_nulos"))
        for i, f in enumerate(fields)
    ])
    return (counts.select(F.inline(entries), F.col("_linhas").alias("linhas"))
            .select("coluna", "posicao", "tipo", "nao_nulos", "linhas"))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row in every column (NULL = NULL, NaN = NaN), and all rows.

    Rows are compared by 128 bits of hash, so 16 bytes of each travel instead of the row: among ten billion different
    rows the odds that any two agree are below one in 10^18.  The second hash reads the columns in reverse.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    nulls = null_positions(columns)
    hashes = df.select(F.xxhash64(*columns, nulls).alias("_h1"), F.xxhash64(nulls, *reversed(columns)).alias("_h2"))
    groups = hashes.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg((F.sum("_n") - F.count(F.lit(1))).alias("duplicadas"),
                      F.sum("_n").alias("linhas")).select(
        F.coalesce("duplicadas", F.lit(0)).cast("bigint").alias("duplicadas"),
        F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"))


def preview_head(df: DataFrame, order_col: str = "venda_id", n: int = 10) -> DataFrame:
    """The first n rows in load order, numbered 1..n.

    Planned as a per-task top-n (``TakeOrderedAndProject``); the numbering
    window then runs over those n rows only.
    """
    first = df.orderBy(F.col(order_col)).limit(n)
    return (first.withColumn("posicao", F.row_number().over(Window.orderBy(order_col)).cast("int"))
            .select("posicao", *df.columns))


def measure_values(treated: DataFrame, measures: Sequence[str] = DESCRIBED_MEASURES) -> DataFrame:
    """(medida, v) pairs of the non-null values of the measures."""
    pairs = ", ".join(f"'{m}', cast(`{m}` as double)" for m in measures)
    return (treated.selectExpr(f"stack({len(measures)}, {pairs}) as (medida, v)")
            .where(F.col("v").isNotNull()))


def _moments(values: DataFrame) -> DataFrame:
    return values.groupBy("medida").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))


def _all_measures(spark: SparkSession, measures: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(m, i) for i, m in enumerate(measures)], "medida string, _ord int")


def _assemble(spark: SparkSession, measures, moments: DataFrame, quartiles: DataFrame) -> DataFrame:
    return (_all_measures(spark, measures)
            .join(moments, "medida", "left").join(quartiles, "medida", "left")
            .select("medida", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "q25", "q50", "q75", "max")
            .orderBy(F.col("medida")))


def describe_approx(treated: DataFrame, measures: Sequence[str] = DESCRIBED_MEASURES,
                    accuracy: int = 1_000) -> DataFrame:
    """count, mean, std, min, max exact; quartiles from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per task, so the rank error of
    each quartile is at most count / accuracy (0.1 % by default, well inside
    the 1 % this report promises); a small accuracy keeps the sketches that
    are merged per measure small.
    """
    values = measure_values(treated, measures)
    q = F.percentile_approx("v", list(QUARTILES), accuracy)
    quartiles = values.groupBy("medida").agg(q.alias("_q")).select(
        "medida", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))])
    return _assemble(treated.sparkSession, measures, _moments(values), quartiles)


def describe_exact(treated: DataFrame, measures: Sequence[str] = DESCRIBED_MEASURES,
                   max_buckets: int = 256, sample_size: int = 20_000) -> DataFrame:
    """Summary statistics with exact, linearly interpolated quartiles.

    Exact order statistics without sorting all values in one task: the values
    of each measure are range-bucketed by a quantile grid read from a bounded
    sample (a binary search, Spark ML's ``Bucketizer``) and counted by bucket,
    which tells the few buckets that hold the wanted ranks.  Only their values
    travel, reduced to distinct values with counts (a very common value, such
    as a zero fee, becomes one row), and each gets its cumulative count from
    bucket offsets plus a running sum inside its bucket.  The rows holding the
    wanted ranks are then picked by a join with a table of at most
    3 x 2 ranks per measure.
    """
    spark = treated.sparkSession
    values = measure_values(treated, measures)
    # One aggregate of small partial states gives the exact moments; the driver
    # receives one row per measure, then a bounded sample for the bucket grid.
    plan = {r["medida"]: r for r in (
        values.groupBy("medida")
        .agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
             F.min("v").alias("min"), F.max("v").alias("max"))
        .collect())}
    moments = spark.createDataFrame(
        [(m, r["n"], r["mean"], r["std"], r["min"], r["max"]) for m, r in plan.items()],
        "medida string, count bigint, mean double, std double, min double, max double")
    total = sum(r["n"] for r in plan.values())
    fraction = min(1.0, 1.5 * sample_size * max(len(plan), 1) / max(total, 1))
    sampled = values.sample(fraction=fraction, seed=17) if fraction < 1.0 else values
    by_measure: dict[str, list] = {m: [] for m in measures}
    for r in sampled.where(~F.isnan("v")).limit(3 * sample_size * len(measures)).collect():
        by_measure[r["medida"]].append(r["v"])
    grids = {}
    for m, vs in by_measure.items():
        vs.sort()
        grids[m] = [vs[min(len(vs) - 1, (i * len(vs)) // max_buckets)] for i in range(1, max_buckets)] if vs else []
    ranks = []
    for medida, row in plan.items():
        n = row["n"]
        for p in QUARTILES:
            pos = p * (n - 1)
            lo = math.floor(pos)
            ranks.append((medida, p, lo, min(lo + 1, n - 1), pos - lo))

    splits = []
    for m in measures:
        grid = sorted(set(grids[m]))
        splits.append([float("-inf"), *(grid or [0.0]), float("inf")])
    wide = treated.select(*[F.col(m).cast("double").alias(m) for m in measures])
    bucketed = Bucketizer(splitsArray=splits, inputCols=list(measures),
                          outputCols=[f"_b_{m}" for m in measures], handleInvalid="keep").transform(wide)
    pairs = ", ".join(f"'{m}', `{m}`, `_b_{m}`" for m in measures)
    valued = (bucketed.selectExpr(f"stack({len(measures)}, {pairs}) as (medida, v, _b)")
              .where(F.col("v").isNotNull()))
    totals = sorted(tuple(r) for r in valued.groupBy("medida", "_b").agg(F.count(F.lit(1)).alias("_t")).collect())
    holds_rank = F.lit(False)
    for m in plan:
        inside, start = [], 0
        for _, bucket, n in (t for t in totals if t[0] == m):
            if any(start <= r < start + n for medida, _, lo, hi, _ in ranks if medida == m for r in (lo, hi)):
                inside.append(bucket)
            start += n
        holds_rank = holds_rank | ((F.col("medida") == m) & F.col("_b").isin(inside))
    distinct_values = valued.where(holds_rank).groupBy("medida", "_b", "v").agg(F.count(F.lit(1)).alias("_w"))
    positioned = with_start_positions(distinct_values, ["medida", "_b"], [F.col("v")], "_w",
                                      totals=spark.createDataFrame(totals, "medida string, _b double, _t long"),
                                      group_cols=["medida"])
    wanted = spark.createDataFrame(ranks, T.StructType([
        T.StructField("medida", T.StringType()), T.StructField("p", T.DoubleType()),
        T.StructField("r_lo", T.LongType()), T.StructField("r_hi", T.LongType()),
        T.StructField("frac", T.DoubleType())]))
    targets = wanted.select("medida", F.explode(F.array("r_lo", "r_hi")).alias("r")).distinct()
    hits = (positioned.join(F.broadcast(targets),
                            (positioned["medida"] == targets["medida"])
                            & (targets["r"] >= positioned["_start"])
                            & (targets["r"] < positioned["_start"] + positioned["_w"]))
            .select(targets["medida"], targets["r"], positioned["v"]))
    hits = spark.createDataFrame(hits.collect(), "medida string, r long, v double")  # a row per rank, read twice below
    lo_hits = hits.select("medida", F.col("r").alias("r_lo"), F.col("v").alias("v_lo"))
    hi_hits = hits.select("medida", F.col("r").alias("r_hi"), F.col("v").alias("v_hi"))
    diff = F.col("v_hi") - F.col("v_lo")
    # Linear interpolation written as numpy does it, from the nearer end.
    interpolated = F.when(F.col("frac") >= 0.5, F.col("v_hi") - diff * (F.lit(1.0) - F.col("frac"))) \
        .otherwise(F.col("v_lo") + diff * F.col("frac"))
    per_p = (wanted.join(lo_hits, ["medida", "r_lo"]).join(hi_hits, ["medida", "r_hi"])
             .select("medida", "p", interpolated.alias("q")))
    quartiles = per_p.groupBy("medida").agg(
        *[F.max(F.when(F.col("p") == F.lit(p), F.col("q"))).alias(name)
          for p, name in zip(QUARTILES, ("q25", "q50", "q75"), strict=True)])
    return _assemble(spark, measures, moments, quartiles)


def load_issues(raw: DataFrame) -> DataFrame:
    """Per raw column, how many values the ETL has to repair or cannot use, from one aggregate.

    One row per (coluna, problema) with the number of rows (linhas) and their
    percentage of all rows.  The problems are: missing values (nulo); text
    with white space at its edges (espacos_nas_bordas); dates that are not a
    valid ISO date or date-time (data_invalida); regions whose case differs
    from the title-cased form (caixa_variante); categories outside the tax
    table, which pay the default rate (sem_aliquota_propria); payment methods
    without a fee rate (sem_taxa_pagamento); NaN prices or costs (nan); and
    quantities below one (quantidade_nao_positiva).
    """
    from vitrine.functions.dates import parse_sale_date
    from vitrine.functions.text import strip_space, title_case_words
    from vitrine.operators.enrich import FEE_RATES, TAX_RATES

    checks = [("data_venda", "nulo", F.col("data_venda").isNull()),
              ("data_venda", "data_invalida", F.col("data_venda").isNotNull()
               & parse_sale_date("data_venda").isNull())]
    for c in ("cliente", "loja", "produto", "categoria", "forma_pagamento", "cidade", "estado"):
        checks.append((c, "nulo", F.col(c).isNull()))
        checks.append((c, "espacos_nas_bordas", F.col(c) != strip_space(c)))
    # A missing category pays the default tax and a missing method has no fee rate.
    checks += [("regiao", "nulo", F.col("regiao").isNull()),
               ("regiao", "espacos_nas_bordas", F.col("regiao") != strip_space("regiao")),
               ("regiao", "caixa_variante", F.col("regiao") != title_case_words("regiao")),
               ("categoria", "sem_aliquota_propria",
                ~F.coalesce(F.col("categoria").isin(list(TAX_RATES)), F.lit(False))),
               ("forma_pagamento", "sem_taxa_pagamento",
                ~F.coalesce(F.col("forma_pagamento").isin(list(FEE_RATES)), F.lit(False)))]
    for c in ("preco_unitario", "custo_unitario"):
        checks.append((c, "nulo", F.col(c).isNull()))
        checks.append((c, "nan", F.isnan(c)))
    checks += [("quantidade", "nulo", F.col("quantidade").isNull()),
               ("quantidade", "quantidade_nao_positiva", F.col("quantidade") < 1)]
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_k{i}")
                       for i, (_, _, cond) in enumerate(checks)])
    entries = F.array(*[F.struct(F.lit(c).alias("coluna"), F.lit(problem).alias("problema"),
                                 F.col(f"_k{i}").alias("linhas"))
                        for i, (c, problem, _) in enumerate(checks)])
    return (counts.select(F.inline(entries), F.col("_rows"))
            .select("coluna", "problema", "linhas",
                    (F.try_divide(F.col("linhas"), F.col("_rows")) * F.lit(100.0)).alias("percentual")))
