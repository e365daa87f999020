"""Raw sales with their known defects repaired, and the records that cannot be repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_any_sale_date
from vitrine.functions.text import known_spelling, strip_space
from vitrine.operators.cleaning import nan_as_null
from vitrine.operators.enrich import derive_measures
from vitrine.session import fresh_folder
from vitrine.sources.tables import read_raw_sales, write_page

# The right spelling of each value of these columns.
SPELLINGS = {
    "categoria": ["Eletrônicos", "Móveis", "Acessórios"],
    "forma_pagamento": ["Boleto", "Pix", "Crédito", "Débito"],
    "regiao": ["Sudeste", "Sul", "Nordeste", "Centro-Oeste"],
}

# A record without one of these cannot be used.
NEEDED = ["data_venda", "quantidade", "preco_unitario", "custo_unitario"]

REPAIRED_COLUMNS = ["venda_id", "data_venda", "loja", "produto", "categoria", "forma_pagamento", "regiao",
                    "quantidade", "total_venda", "imposto_pago", "taxa_pagamento_pago", "custo_venda", "lucro_venda"]


def repair_values(raw: DataFrame) -> DataFrame:
    """Dates in both layouts, trimmed names and known spellings; NaN money becomes NULL."""
    return (nan_as_null(raw)
            .withColumn("data_venda", parse_any_sale_date("data_venda"))
            .withColumns({c: strip_space(c) for c in ("loja", "produto")})
            .withColumns({c: known_spelling(strip_space(c), names) for c, names in SPELLINGS.items()}))


def missing_values(raw: DataFrame) -> Column:
    """The needed columns of a raw record that hold no usable value, comma-joined; empty when none."""
    usable = {"data_venda": parse_any_sale_date("data_venda"), "quantidade": F.col("quantidade"),
              **{c: F.nanvl(c, F.lit(None).cast("double")) for c in ("preco_unitario", "custo_unitario")}}
    return F.concat_ws(",", *[F.when(usable[c].isNull(), F.lit(c)) for c in NEEDED])


def sales_repair_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each usable record once, repaired, with its amounts; unknown payment methods pay no fee.

    ``folder`` (by default a new one under the checkpoint directory) gets the repaired table and, unchanged but for
    the column ``motivo`` naming what they lack, the records set aside.  The single records are stored there first,
    so that both tables split the same rows.
    """
    folder = folder or fresh_folder(spark, "repair")
    raw = read_raw_sales(spark, data_dir).dropDuplicates(["venda_id"])
    raw.withColumn("motivo", missing_values(raw)).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    usable = F.col("motivo") == ""
    repaired = derive_measures(repair_values(records.where(usable).drop("motivo")), default_fee_rate=0.0)
    write_page({"repaired": repaired.select(*REPAIRED_COLUMNS), "set_aside": records.where(~usable)}, folder)
    return spark.read.parquet(f"{folder}/repaired")
