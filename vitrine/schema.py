"""Schemas and column lists of the sales, sheet and weather tables."""

from pyspark.sql import types as T

RAW_SALES_SCHEMA = T.StructType([
    T.StructField("venda_id", T.LongType()),
    T.StructField("data_venda", T.StringType()),
    T.StructField("cliente", T.StringType()),
    T.StructField("loja", T.StringType()),
    T.StructField("produto", T.StringType()),
    T.StructField("categoria", T.StringType()),
    T.StructField("quantidade", T.LongType()),
    T.StructField("preco_unitario", T.DoubleType()),
    T.StructField("custo_unitario", T.DoubleType()),
    T.StructField("forma_pagamento", T.StringType()),
    T.StructField("cidade", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("regiao", T.StringType()),
    T.StructField("carregado_em", T.TimestampNTZType()),
])
RAW_SALES_COLUMNS = [f.name for f in RAW_SALES_SCHEMA.fields]

# The eight text columns of a sale, cast to string by the cleaning step.
TEXT_COLUMNS = ["cliente", "loja", "produto", "categoria", "cidade", "estado", "regiao",
                "forma_pagamento"]

# Money columns that may hold NaN in raw data; NaN is read as a missing value.
RAW_MONEY_COLUMNS = ["preco_unitario", "custo_unitario"]

# Derived columns of the treated table, in the order the ETL adds them.
DERIVED_COLUMNS = [
    "total_venda", "imposto_porcentagem", "imposto_pago", "taxa_pagamento_porcentagem",
    "taxa_pagamento_pago", "custo_produtos", "custo_venda", "lucro_venda", "faturamento",
]

TREATED_SALES_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(f.name, T.TimestampNTZType() if f.name == "data_venda" else f.dataType)
       for f in RAW_SALES_SCHEMA.fields]
    + [T.StructField(c, T.DoubleType()) for c in DERIVED_COLUMNS]
)
TREATED_SALES_COLUMNS = [f.name for f in TREATED_SALES_SCHEMA.fields]

# Dimensions the dashboard trims, with missing values shown as the text 'nan'.
DASHBOARD_DIMENSIONS = ["loja", "categoria", "forma_pagamento", "regiao", "produto"]

# Summary-statistics measures of the treated table.
DESCRIBED_MEASURES = ["total_venda", "imposto_pago", "taxa_pagamento_pago", "custo_venda",
                      "lucro_venda"]

SHEET_SCHEMA = T.StructType([
    T.StructField("registro", T.LongType()),
    T.StructField("meses", T.StringType()),
    T.StructField("vendas", T.LongType()),
    T.StructField("lojas", T.StringType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("medicao_id", T.LongType()),
    T.StructField("temperatura", T.LongType()),
    T.StructField("umidade", T.LongType()),
    T.StructField("alvo", T.IntegerType()),
])

WEATHER_QUERY_SCHEMA = T.StructType([
    T.StructField("consulta_id", T.LongType()),
    T.StructField("temperatura", T.LongType()),
    T.StructField("umidade", T.LongType()),
])
