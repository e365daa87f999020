"""Dashboard and notebook aggregates over treated sales rows.

All sums of money use :func:`vitrine.functions.money.money_sum` (exact cents,
0 for an empty group) and all ratios are NULL on a zero denominator.  Every
aggregate is a single ``groupBy`` with partial (map-side) aggregation, so only
one row per group and task crosses the shuffle; hot groups such as the
anonymous customer or the busiest store cost nothing extra.

Rankings run over the aggregated result (one row per store, product,
category or payment method), which stays small as the data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import money_sum, safe_ratio
from vitrine.operators.customers import named_customer
from vitrine.operators.ordering import rank_groups, rank_many, rank_within, running_totals

GROSS = "total_venda"
PROFIT = "lucro_venda"
COST = "custo_venda"
NET = "faturamento"


def _pct(numerator, denominator):
    return safe_ratio(numerator, denominator) * F.lit(100.0)


def kpi_totals(rows: DataFrame) -> DataFrame:
    """Total profit, total gross and number of rows (copies and NULLs included)."""
    return rows.agg(
        money_sum(PROFIT).alias("lucro_total"),
        money_sum(GROSS).alias("faturamento_total"),
        F.count(F.lit(1)).alias("vendas"),
    )


def kpi_margin(rows: DataFrame) -> DataFrame:
    """Ratio of sums: total profit / total gross x 100; NULL when gross is 0."""
    return rows.agg(_pct(money_sum(PROFIT), money_sum(GROSS)).alias("margem_pct"))


def year_change(base, current):
    """(current - base) / base x 100 with the signed base; 0 when the base is 0."""
    return F.when(base == 0, F.lit(0.0)).otherwise((current - base) / base * F.lit(100.0))


def profit_in_year(year: int):
    return money_sum(F.when(F.year("data_venda") == F.lit(year), F.col(PROFIT)))


def kpi_yoy_profit(rows: DataFrame, base_year: int = 2023, current_year: int = 2024) -> DataFrame:
    """Profit of the base and current calendar years and the percentage change."""
    return (
        rows.agg(profit_in_year(base_year).alias("lucro_base"),
                 profit_in_year(current_year).alias("lucro_atual"))
        .withColumn("variacao_pct", year_change(F.col("lucro_base"), F.col("lucro_atual")))
    )


def yoy_profit_by_store(rows: DataFrame, base_year: int = 2023,
                        current_year: int = 2024) -> DataFrame:
    """Per store: profit in the base and current years and the percentage change."""
    return (
        rows.groupBy("loja")
        .agg(profit_in_year(base_year).alias("lucro_base"),
             profit_in_year(current_year).alias("lucro_atual"))
        .withColumn("variacao_pct", year_change(F.col("lucro_base"), F.col("lucro_atual")))
        .orderBy("loja")
    )


def _month_end(date_col: str = "data_venda"):
    return F.last_day(F.col(date_col))


def monthly_revenue(rows: DataFrame) -> DataFrame:
    """Gross per calendar month (labelled by its last day), every month of the span present.

    Months are first aggregated (one row per month that has sales), then a
    calendar from the first to the last month is exploded from a single row
    and left-joined, so empty months show 0.
    """
    per_month = (rows.where(F.col("data_venda").isNotNull())
                 .groupBy(_month_end().alias("mes")).agg(money_sum(GROSS).alias("faturamento")))
    calendar = (per_month.agg(F.min("mes").alias("lo"), F.max("mes").alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                             F.expr("interval 1 month"))).alias("inicio"))
                .select(F.last_day("inicio").alias("mes")))
    return (calendar.join(per_month, "mes", "left")
            .select("mes", F.coalesce("faturamento", F.lit(0.0)).alias("faturamento"))
            .orderBy("mes"))


def monthly_by(rows: DataFrame, key: str, sums: dict[str, str],
               counts: tuple[str, ...] = ()) -> DataFrame:
    """Money sums per ``key`` value and calendar month over the global span, empty months as 0.

    ``sums`` maps output names to money columns; each name in ``counts`` gets
    the number of dated rows.  The span comes from one row per key value (its
    first and last sale), so each value's calendar is exploded from that small
    table and left-joined to the per-(key, month) sums.
    """
    dated = rows.where(F.col("data_venda").isNotNull())
    per_cell = (dated.groupBy(key, _month_end().alias("mes"))
                .agg(*[money_sum(c).alias(name) for name, c in sums.items()],
                     *[F.count(F.lit(1)).alias(name) for name in counts]))
    values = rows.groupBy(key).agg(F.min("data_venda").alias("lo"), F.max("data_venda").alias("hi"))
    every_value = Window.partitionBy()
    calendar = (values.select(key, F.min("lo").over(every_value).alias("lo"),
                              F.max("hi").over(every_value).alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(key, F.explode(F.sequence(F.trunc(F.to_date("lo"), "month"),
                                                  F.trunc(F.to_date("hi"), "month"),
                                                  F.expr("interval 1 month"))).alias("inicio"))
                .select(key, F.last_day("inicio").alias("mes")))
    return (calendar.join(per_cell, [key, "mes"], "left")
            .select(key, "mes", *[F.coalesce(name, F.lit(0.0)).alias(name) for name in sums],
                    *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in counts])
            .orderBy(key, "mes"))


def monthly_revenue_by_store(rows: DataFrame) -> DataFrame:
    """Gross per store and calendar month over the global span, empty months as 0."""
    return monthly_by(rows, "loja", {"faturamento": GROSS})


def category_monthly_margin(rows: DataFrame) -> DataFrame:
    """Gross, cost, profit and margin per category and calendar month, empty months as 0."""
    return (monthly_by(rows, "categoria", {"faturamento": GROSS, "custo": COST, "lucro": PROFIT})
            .withColumn("margem_pct", _pct(F.col("lucro"), F.col("faturamento"))))


def _ranked(grouped: DataFrame, measure: str, key: str, columns: list[str]) -> DataFrame:
    return (rank_groups(grouped, measure, key).select("posicao", *columns)
            .orderBy("posicao"))


def revenue_by_product(rows: DataFrame) -> DataFrame:
    """Gross of every product, highest first."""
    grouped = rows.groupBy("produto").agg(money_sum(GROSS).alias("faturamento"))
    return (rank_many(grouped, "faturamento", "produto").select("posicao", "produto", "faturamento")
            .orderBy("posicao"))


def product_summary(selected: DataFrame) -> DataFrame:
    """Units, gross and profit per product of a selection, by gross descending."""
    grouped = selected.groupBy("produto").agg(
        F.coalesce(F.sum("quantidade"), F.lit(0)).cast("bigint").alias("quantidade"),
        money_sum(GROSS).alias("faturamento"),
        money_sum(PROFIT).alias("lucro"),
    )
    return (rank_many(grouped, "faturamento", "produto")
            .select("posicao", "produto", "quantidade", "faturamento", "lucro").orderBy("posicao"))


def store_scorecard(rows: DataFrame) -> DataFrame:
    """Per store: sales with a gross value, gross, cost, profit and margin; by profit."""
    grouped = rows.groupBy("loja").agg(
        F.count(GROSS).alias("vendas"),
        money_sum(GROSS).alias("faturamento"),
        money_sum(COST).alias("custo"),
        money_sum(PROFIT).alias("lucro"),
    ).withColumn("margem_pct", _pct(F.col("lucro"), F.col("faturamento")))
    return _ranked(grouped, "lucro", "loja",
                   ["loja", "vendas", "faturamento", "custo", "lucro", "margem_pct"])


def category_cost_profit(rows: DataFrame) -> DataFrame:
    """Per category: gross, cost, profit and margin; by gross."""
    grouped = rows.groupBy("categoria").agg(
        money_sum(GROSS).alias("faturamento"),
        money_sum(COST).alias("custo"),
        money_sum(PROFIT).alias("lucro"),
    ).withColumn("margem_pct", _pct(F.col("lucro"), F.col("faturamento")))
    return _ranked(grouped, "faturamento", "categoria",
                   ["categoria", "faturamento", "custo", "lucro", "margem_pct"])


def profit_by_store(treated: DataFrame) -> DataFrame:
    """Profit per untrimmed store text, NULL store left out; by profit."""
    grouped = (treated.where(F.col("loja").isNotNull())
               .groupBy("loja").agg(money_sum(PROFIT).alias("lucro")))
    return _ranked(grouped, "lucro", "loja", ["loja", "lucro"])


def payment_counts(treated: DataFrame) -> DataFrame:
    """Rows per untrimmed payment text, NULL left out; most frequent first."""
    grouped = (treated.where(F.col("forma_pagamento").isNotNull())
               .groupBy("forma_pagamento").agg(F.count(F.lit(1)).alias("quantidade")))
    return _ranked(grouped, "quantidade", "forma_pagamento", ["forma_pagamento", "quantidade"])


def payment_count_share(treated: DataFrame) -> DataFrame:
    """Payment counts with each method's percentage of all counted transactions."""
    everything = Window.partitionBy()
    return (payment_counts(treated)
            .withColumn("percentual",
                        _pct(F.col("quantidade"), F.sum("quantidade").over(everything)))
            .orderBy("posicao"))


def payment_revenue_share(rows: DataFrame) -> DataFrame:
    """Gross per (trimmed) payment method and its percentage of all gross."""
    everything = Window.partitionBy()
    grouped = (rows.groupBy("forma_pagamento").agg(money_sum(GROSS).alias("faturamento"))
               .withColumn("percentual",
                           _pct(F.col("faturamento"), F.sum("faturamento").over(everything))))
    return _ranked(grouped, "faturamento", "forma_pagamento",
                   ["forma_pagamento", "faturamento", "percentual"])


def top_products(rows: DataFrame, measure: str, k: int = 8, drop_null_product: bool = False) -> DataFrame:
    """The k products with the largest sum of ``measure``; ties by product name.

    Planned as a partial aggregate, a shuffle of one row per product and task,
    and ``TakeOrderedAndProject`` (a per-task top-k), never a full sort.
    """
    source = rows.where(F.col("produto").isNotNull()) if drop_null_product else rows
    top = (source.groupBy("produto").agg(money_sum(measure).alias("faturamento"))
           .orderBy(F.desc_nulls_last("faturamento"), F.asc_nulls_first("produto")).limit(k))
    return _ranked(top, "faturamento", "produto", ["produto", "faturamento"])


def top_products_gross(rows: DataFrame, k: int = 8) -> DataFrame:
    return top_products(rows, GROSS, k)


def top_products_net(treated: DataFrame, k: int = 8) -> DataFrame:
    return top_products(treated, NET, k, drop_null_product=True)


def region_store_ranking(rows: DataFrame) -> DataFrame:
    """Stores ranked by profit within each region."""
    grouped = rows.groupBy("regiao", "loja").agg(
        money_sum(GROSS).alias("faturamento"), money_sum(PROFIT).alias("lucro"))
    w = Window.partitionBy("regiao").orderBy(F.desc_nulls_last("lucro"), F.asc("loja"))
    return (grouped.withColumn("posicao", F.row_number().over(w).cast("int"))
            .orderBy("regiao", "posicao"))


def selection_metrics(selected: DataFrame) -> DataFrame:
    """Rows, gross, profit and mean gross (average ticket) of a selection."""
    return selected.agg(
        F.count(F.lit(1)).alias("registros"),
        money_sum(GROSS).alias("faturamento"),
        money_sum(PROFIT).alias("lucro"),
        safe_ratio(money_sum(GROSS), F.count(GROSS)).alias("ticket_medio"),
    )


def selection_vs_total(rows: DataFrame, predicate) -> DataFrame:
    """Selected rows against all rows, in one pass."""
    return rows.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias("selecionadas"),
                    F.count(F.lit(1)).alias("total"))


def column_bounds(treated: DataFrame) -> DataFrame:
    """Earliest and latest sale date and the largest gross value."""
    return treated.agg(
        F.to_date(F.min("data_venda")).alias("data_min"),
        F.to_date(F.max("data_venda")).alias("data_max"),
        F.max(GROSS).alias("total_max"),
    )


def distinct_sorted_dimensions(rows: DataFrame,
                               dimensions: tuple[str, ...] = ("categoria", "loja", "regiao")) -> DataFrame:
    """Distinct values of each filter dimension, in code-point order.

    One pass over the rows: the dimensions are stacked into (dimensao, valor)
    pairs and de-duplicated by a single aggregate.
    """
    pairs = ", ".join(f"'{d}', `{d}`" for d in dimensions)
    stacked = rows.selectExpr(f"stack({len(dimensions)}, {pairs}) as (dimensao, valor)").distinct()
    w = Window.partitionBy("dimensao").orderBy("valor")
    return (stacked.withColumn("posicao", F.row_number().over(w).cast("int"))
            .orderBy("dimensao", "posicao"))


def fees_by_store(rows: DataFrame) -> DataFrame:
    """Payment fees per store and payment method, with their share of the gross they were charged on.

    taxa_total sums the fees; faturamento the gross of the rows with a fee;
    percentual = taxa_total / faturamento x 100 (NULL on zero gross);
    sem_taxa counts rows without a fee (unknown method or no gross).
    """
    return (rows.groupBy("loja", "forma_pagamento")
            .agg(money_sum("taxa_pagamento_pago").alias("taxa_total"),
                 money_sum(F.when(F.col("taxa_pagamento_pago").isNotNull(), F.col(GROSS))).alias("faturamento"),
                 F.count_if(F.col("taxa_pagamento_pago").isNull()).alias("sem_taxa"))
            .withColumn("percentual", _pct(F.col("taxa_total"), F.col("faturamento")))
            .select("loja", "forma_pagamento", "taxa_total", "faturamento", "percentual", "sem_taxa")
            .orderBy("loja", "forma_pagamento"))


# Delay bands of late_arrivals: label, order, first and last day of delay.
DELAY_BANDS = [
    ("antes da venda", 0, None, -1),
    ("mesmo dia", 1, 0, 0),
    ("1 a 7 dias", 2, 1, 7),
    ("8 a 30 dias", 3, 8, 30),
    ("31 a 120 dias", 4, 31, 120),
    ("mais de 120 dias", 5, 121, None),
]


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Rows per store and delay band between the sale date and its arrival (carregado_em).

    Only rows with a valid sale date count.  One aggregate; the band is a
    CASE over the day difference.
    """
    delay = F.datediff(F.to_date("carregado_em"), F.to_date("data_venda"))
    band, order = None, None
    for label, rank, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (delay >= lo)
        if hi is not None:
            cond = cond & (delay <= hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
        order = F.when(cond, F.lit(rank)) if order is None else order.when(cond, F.lit(rank))
    return (rows.where(F.col("data_venda").isNotNull())
            .groupBy("loja", band.alias("faixa_atraso"), order.cast("int").alias("ordem_faixa"))
            .agg(F.count(F.lit(1)).alias("linhas"), F.max(delay).alias("atraso_max_dias"))
            .orderBy("loja", "ordem_faixa"))


# The anonymous walk-in customer of the sales records.
WALK_IN_CUSTOMER = "Consumidor Final"


def store_customer_mix(rows: DataFrame, walk_in: str = WALK_IN_CUSTOMER) -> DataFrame:
    """Per store: sales to the anonymous walk-in customer against named customers.

    vendas_anonimas, vendas_identificadas and sem_cliente count rows whose
    customer is the walk-in text (exactly), any other text, or missing;
    faturamento_anonimo and faturamento_total are gross sums, and
    percentual_anonimo the walk-in share of gross (NULL on zero gross).
    One aggregate: the walk-in customer, a tenth of all rows, is a column of
    counts, never a group.
    """
    anonymous = F.coalesce(F.col("cliente") == F.lit(walk_in), F.lit(False))
    return (rows.groupBy("loja")
            .agg(F.count_if(anonymous).alias("vendas_anonimas"),
                 F.count_if(F.col("cliente").isNotNull() & ~anonymous).alias("vendas_identificadas"),
                 F.count_if(F.col("cliente").isNull()).alias("sem_cliente"),
                 money_sum(F.when(anonymous, F.col(GROSS))).alias("faturamento_anonimo"),
                 money_sum(GROSS).alias("faturamento_total"))
            .withColumn("percentual_anonimo", _pct(F.col("faturamento_anonimo"), F.col("faturamento_total")))
            .orderBy("loja"))


def payment_method_monthly(rows: DataFrame) -> DataFrame:
    """Gross and dated rows per payment method and calendar month, empty months as 0."""
    return monthly_by(rows, "forma_pagamento", {"faturamento": GROSS}, counts=("vendas",))


def product_margins(rows: DataFrame) -> DataFrame:
    """Per category and product: gross, cost and profit."""
    return rows.groupBy("categoria", "produto").agg(
        money_sum(GROSS).alias("faturamento"), money_sum(COST).alias("custo"), money_sum(PROFIT).alias("lucro"))


def product_margin_ranking(rows: DataFrame) -> DataFrame:
    """Per category and product: gross, cost, profit, margin and the product's place in its category by margin.

    Margins are compared to six decimals; products without gross have no margin and come last.
    """
    margins = (product_margins(rows).withColumn("margem_pct", _pct(F.col("lucro"), F.col("faturamento")))
               .withColumn("_margin", F.round("margem_pct", 6)))
    return rank_within(margins, "categoria", "_margin", "produto").drop("_margin")


# Cumulative share of gross, in percent, at which the classes A and B end.
CLASS_A_END, CLASS_B_END = 80.0, 95.0


def product_abc_curve(rows: DataFrame) -> DataFrame:
    """Products by gross with their cumulative share and class.

    A product's class depends on the share of those before it: A below 80 %, B below 95 %, else C.  Share and class
    are NULL when all gross adds up to 0.
    """
    products = (rows.groupBy("produto").agg(money_sum(GROSS).alias("faturamento"))
                .withColumn("_cents", F.rint(F.col("faturamento") * 100).cast("bigint")))
    placed = running_totals(products, "_cents", "produto", before_col="_before")
    total = placed.select(F.sum("_cents")).scalar()
    share_before = _pct(F.col("_before"), total)
    return placed.select(
        "posicao", "produto", "faturamento", _pct(F.col("_before") + F.col("_cents"), total).alias("acumulado_pct"),
        F.when(share_before < CLASS_A_END, "A").when(share_before < CLASS_B_END, "B")
        .when(share_before.isNotNull(), "C").alias("classe"))


def _share_of_all(column: str):
    return _pct(F.col(column), F.sum(column).over(Window.partitionBy()))


def category_leaders(rows: DataFrame) -> DataFrame:
    """Per category: gross, its share, margin, number of products, those sold at a loss, and the leading product."""
    return (product_margins(rows).groupBy("categoria")
            .agg(money_sum("faturamento").alias("faturamento"), money_sum("lucro").alias("_profit"),
                 F.count(F.lit(1)).alias("produtos"), F.count_if(F.col("lucro") < 0).alias("deficitarios"),
                 F.min_by("produto", F.struct(-F.col("faturamento"), "produto")).alias("produto_lider"))
            .select("categoria", "faturamento", _share_of_all("faturamento").alias("percentual"),
                    _pct(F.col("_profit"), F.col("faturamento")).alias("margem_pct"),
                    "produtos", "deficitarios", "produto_lider"))


def state_map(rows: DataFrame) -> DataFrame:
    """Per state (NULL is one of them): gross, profit, share of gross, margin and the most profitable store."""
    return (rows.groupBy("estado", "loja").agg(money_sum(GROSS).alias("faturamento"), money_sum(PROFIT).alias("lucro"))
            .groupBy("estado")
            .agg(money_sum("faturamento").alias("faturamento"), F.min_by("loja", F.struct(-F.col("lucro"), "loja")).alias("loja_lider"),
                 money_sum("lucro").alias("lucro"))
            .select("estado", "faturamento", "lucro", _share_of_all("faturamento").alias("percentual"),
                    _pct(F.col("lucro"), F.col("faturamento")).alias("margem_pct"), "loja_lider"))


def sales_totals_cube(rows: DataFrame) -> DataFrame:
    """Sales by region, store and category at every level of detail; NULL in one of these columns means all.

    Amounts are summed per finest group before they are grouped in eight ways.  Customers are dealt out by name, so the
    eight groups of each purchase are made and their repeats dropped in place, and only counts travel on.
    """
    levels = ["regiao", "loja", "categoria"]
    sums = {"faturamento": GROSS, "lucro": PROFIT}
    # Bit i of a way of grouping is set when level i is summed up; it tells a missing value from "all".
    ways = F.explode(F.array(*[F.struct(F.lit(way).alias("_way"), *[F.when(F.lit(not way >> i & 1), F.col(c)).alias(c)
                                                                    for i, c in enumerate(levels)])
                               for way in range(2 ** len(levels))])).alias("g")
    finest = rows.groupBy(*levels).agg(F.count(F.lit(1)).alias("vendas"), *[money_sum(c).alias(name) for name, c in sums.items()])
    sales = finest.select(ways, "vendas", *sums, F.lit(0).cast("bigint").alias("clientes"))
    visits = rows.select(*levels, named_customer().alias("cliente")).where(F.col("cliente").isNotNull()).distinct()
    customers = (visits.repartition("cliente").select("cliente", ways).select("cliente", "g.*").distinct()
                 .groupBy("_way", *levels).agg(F.count(F.lit(1)).alias("clientes"))
                 .select(F.struct("_way", *levels).alias("g"), F.lit(0).cast("bigint").alias("vendas"),
                         *[F.lit(0.0).alias(name) for name in sums], "clientes"))
    totals = sales.unionByName(customers).select("g.*", "vendas", *sums, "clientes").groupBy("_way", *levels).agg(
        F.sum("vendas").alias("vendas"), *[money_sum(name).alias(name) for name in sums], F.sum("clientes").alias("clientes"))
    return totals.select(*levels, "vendas", *sums, _pct(F.col("lucro"), F.col("faturamento")).alias("margem_pct"), "clientes")


def product_discounts(rows: DataFrame) -> DataFrame:
    """Per product: its usual (most frequent) price, the sales below and above it, and the revenue given away below it.

    Of equally frequent prices the higher one is usual.  Rows are first counted by product and price.
    """
    prices = (rows.where(F.col("produto") != "nan").groupBy("produto", "preco_unitario")
              .agg(F.count("preco_unitario").alias("n"), F.sum("quantidade").alias("quantidade")))
    usual = prices.groupBy(F.col("produto").alias("_produto")).agg(
        F.max(F.when(F.col("preco_unitario").isNotNull(), F.struct("n", "preco_unitario")))["preco_unitario"].alias("preco_usual"))
    below, above = F.col("preco_unitario") < F.col("preco_usual"), F.col("preco_unitario") > F.col("preco_usual")
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0).cast("bigint"))
    given = F.when(below, (F.col("preco_usual") - F.col("preco_unitario")) * F.col("quantidade"))
    return (prices.join(usual, F.col("produto") == F.col("_produto")).groupBy("produto", "preco_usual")
            .agg(F.sum("n").alias("vendas"), count(below).alias("abaixo"), count(above).alias("acima"),
                 money_sum(given, scale=1_000_000).alias("desconto")))
